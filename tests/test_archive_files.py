"""Compressed archive files, whole and damaged, loaded at once and as a stream.

The events are made up for the test.
"""

import gzip
import json
from quarry.operators import tables as TB
from quarry.sources import archive as A
from quarry.sources.views import declare_view, write_files
from quarry.streaming import archive_stream, file_stream


def event(event_id, second=0, login="ann"):
    return json.dumps({"id": event_id, "type": "PushEvent", "actor": {"id": 7, "login": login},
                       "created_at": f"2024-05-01T10:00:{second:02}Z", "payload": {}}).encode() + b"\n"


WHOLE = gzip.compress(event("1", 5) + event("1", 3, "bob") + event("2"))
FILES = {
    "2024-05-01-9.json.gz": WHOLE,
    "2024-05-01-10.json.gz": gzip.compress(event("2", 1, "new")) + gzip.compress(event("3").rstrip(b"\n")),
    "2024-05-01-11.json.gz": gzip.compress(event("4") * 50)[:-20],
    "2024-05-01-12.json.gz": gzip.compress(b""),
    "2024-05-01-13.json.gz": b"",
    "2024-05-01-14.json.gz": gzip.compress(event("5") + b"\n"),
    "2024-05-01-15.json.gz": gzip.compress(event("6") + b'{"type": "\xff"}\n'),
    "2024-05-01-16.json.gz": WHOLE + b"no gzip",
}


def write(folder, names):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_bytes(FILES[name])


def landed(spark, path):
    return sorted((r.id, r.actor_login, r.file_name) for r in archive_stream.landing_view(spark, str(path)).collect())


def test_files_are_accepted_or_rejected_whole(spark, tmp_path):
    write(tmp_path / "files", FILES)
    verdicts = file_stream.load_folder(spark, str(tmp_path / "files"), str(tmp_path / "landing"), str(tmp_path / "bad"))
    found = {r.file_hour: (r.n_lines, r.n_blank, r.n_invalid, r.damage is not None, r.accepted) for r in verdicts.collect()}
    assert found == {9: (3, 0, 0, False, True), 10: (2, 0, 0, False, True), 11: (found[11][0], 0, 0, True, False),
                     12: (0, 0, 0, False, True), 14: (2, 1, 0, False, False),
                     15: (2, 0, 1, False, False), 16: (found[16][0], 0, 0, True, False)}
    assert landed(spark, tmp_path / "landing") == [
        ("1", "bob", "2024-05-01-9.json.gz"), ("2", "new", "2024-05-01-10.json.gz"), ("3", "ann", "2024-05-01-10.json.gz")]
    reasons = {r.file_hour: r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert reasons[14] == "blank lines" and reasons[15] == "invalid lines" and reasons[11].startswith("damaged: ")
    assert file_stream.latest_file_view(spark, str(tmp_path / "files"), verdicts.where("file_hour < 12")).count() == 2
    assert file_stream.latest_file_view(spark, str(tmp_path / "files"), verdicts.where("NOT accepted")) is None


def test_stream_stopped_midway_ends_like_the_batch(spark, tmp_path, monkeypatch):
    names = list(FILES)

    def run():
        query = file_stream.start_file_stream(spark, *[str(tmp_path / name) for name in ("files", "landing", "bad", "check")])
        query.awaitTermination()

    write(tmp_path / "files", names[:1])
    run()
    write(tmp_path / "files", names[1:])
    swap_in = TB._swap_in
    monkeypatch.setattr(TB, "_swap_in", lambda *_: 1 / 0)
    try:
        run()
    except Exception as stopped:
        assert "ZeroDivisionError" in str(stopped)
    monkeypatch.setattr(TB, "_swap_in", swap_in)
    run()
    file_stream.load_folder(spark, str(tmp_path / "files"), str(tmp_path / "other"), str(tmp_path / "other-bad"))
    assert landed(spark, tmp_path / "landing") == landed(spark, tmp_path / "other")
    assert len(landed(spark, tmp_path / "landing")) == 3


def test_line_numbers_follow_the_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(A, "PART", 10)
    write(tmp_path / "files", ["2024-05-01-9.json.gz"])
    lines = A.unpack_files(spark.read.format("binaryFile").load(str(tmp_path / "files"))).collect()
    assert [r.line_no for r in lines] == [1, 2, 3, None]
    assert lines[1].line.encode() + b"\n" == event("1", 3, "bob")


def test_views_over_files_keep_text_as_it_is(spark, tmp_path):
    texts = [None, "", " both ", 'a "quoted", text', "back\\slash\\", "line\nbreak\r\nand\ttab", "null", '""', "é漢", "#x", "\\N"]
    rows = spark.createDataFrame([(i, text, "one" if i % 2 else "two") for i, text in enumerate(texts)],
                                 "n int, body string, name string")
    for file_format in ("json", "csv"):
        write_files(rows, str(tmp_path / file_format), file_format, "name")
        declare_view(spark, f"texts_{file_format}", str(tmp_path / file_format), file_format, "n int, body string, name string")
        read = spark.sql(f"SELECT body FROM texts_{file_format} ORDER BY n").collect()
        assert [r.body for r in read] == texts, file_format
