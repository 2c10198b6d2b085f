"""The text operators on small tables made up for these tests.

Keys, passwords, card numbers, addresses and chats below are invented.
"""

import math
import random
import re
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    byte_pairs, chat, components, decontamination, language_model, near_duplicates, pseudonyms, quality, secret_scan,
    toxicity, vector_search)


def documents(spark, texts):
    """Texts with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, text, f"owner{i % 4}", "x", 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, block string, score double")


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("ka ti mo re su la ne").strip() + draw.choice(["ban", "dor", "fel", "gim"]) + str(draw.randrange(50))
            for _ in range(n)]


# ------------------------------------------------------------ pseudonyms


def test_pseudonyms_keep_formats_and_links(spark):
    card = "4111 1111 1111 1111"
    texts = [f"ann.b@mail.example.com {card} on 2024-02-29", f"{card}; +1 (017) 555-7713, 10.2.3.4", "2023-02-30 1234567890123456",
             None, "", "x" * 50_000 + " 10.2.3.4"]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key", count="n").orderBy("doc_id").collect()
    new = [row["text"] for row in rows]
    assert [row["n"] for row in rows] == [3, 3, 0, 0, 0, 1]
    assert new[2:5] == texts[2:5]
    first = re.fullmatch(r"([a-z]{3}\.[a-z])@mail\.example\.com (\d{4} \d{4} \d{4} \d{4}) on \d{4}-\d\d-\d\d", new[0])
    digits = [int(d) for d in first[2].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert first[2] in new[1] and first[2] != card
    assert new[1].split(", ")[1] == new[5].split()[1] != "10.2.3.4"


def test_values_beside_other_numbers_are_replaced(spark):
    card, social = "4111111111111111", "123-45-6789"
    spaced = "4111 1111 1111 1111"
    texts = [card, f"{card} 12/27", f"{spaced} 123", f"2023 {social}", f"{social}", f"2023 {spaced} {spaced}", f"{card} 10.2.3.4",
             "1234567890123 7ann@mail.example.com", "1234567890123@mail.example.com", "4111 1111 1111 1112 123", "7 " * 20_000]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key", count="n").orderBy("doc_id").collect()
    new = [row["text"] for row in rows]
    assert [row["n"] for row in rows] == [1, 1, 1, 1, 1, 2, 2, 1, 1, 0, 0]
    other = new[0]
    grouped = " ".join(other[i:i + 4] for i in range(0, 16, 4))
    assert other != card and new[4] != social
    assert new[1:4] == [f"{other} 12/27", f"{grouped} 123", f"2023 {new[4]}"]
    assert new[5] == f"2023 {grouped} {grouped}"
    assert new[6].startswith(f"{other} ") and "10.2.3.4" not in new[6]
    assert new[7].startswith("1234567890123 ") and "7ann" not in new[7]
    assert "1234567890123" not in new[8] and new[9:] == texts[9:]


def test_pseudonyms_are_valid_in_their_format(spark):
    socials = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in range(1, 100)]
    world = ["+49 30 12345678", "+33 6 12 34 56 78", "+442071234567"]
    texts = socials + world + ["a@" + "b." * 50_000 + "com", "123-45-6789 " * 5_000]
    new = [r["text"] for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    valid = [re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text) for text in new[:len(socials)]]
    assert all(valid) and len(set(new[:len(socials)])) == len(socials)
    for old, text in zip(world, new[len(socials):], strict=False):
        assert text != old and text[:3] == old[:3] and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", old)
    assert new[-2][1:] == texts[-2][1:] and len(set(new[-1].split())) == 1


def test_digit_permutation_is_one_to_one(spark):
    column = pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test")
    new = [row[0] for row in spark.range(1000).select(column).collect()]
    assert sorted(new) == [f"{i:03}" for i in range(1000)]


# --------------------------------------------------------------- secrets


def test_secrets_are_judged_by_owners(spark):
    copied, own = "a1" * 12, "b2" * 12
    texts = [f"é token = '{copied}'", f"x {copied}", f"SECRET:{copied}", f"password={own}", None, "", "password: abc",
             "AKIA" + "Q" * 16 + " und Zx9" + "aB3" * 8]
    rows = secret_scan.scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"], r["n_live"], r["n_copied"]) for r in rows] == [
        (1, 0, 1, 0, 2), (0, 0, 1, 0, 1), (1, 0, 1, 0, 2), (1, 0, 1, 2, 0), (0,) * 5, (0,) * 5, (0,) * 5, (0, 1, 0, 2, 0)]
    assert rows[0]["spans"] == "assign:2:35,hex:11:35"
    assert rows[0]["base_sha256"] == sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert rows[7]["spans"] == "access:0:20,random:25:52"


def test_secrets_are_judged_by_repositories_too(spark):
    manual, shared = "c3" * 12, "Zx9" + "aB3" * 8
    rows = [(i, manual, "one owner") for i in range(6)] + [(6, shared, "first"), (7, shared, "second")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = secret_scan.scan_secrets(docs).orderBy("doc_id").collect()
    assert [(r["n_live"], r["n_copied"], r["owners"], r["repositories"]) for r in found] == (
        [(0, 1, [1], [6])] * 6 + [(1, 0, [2], [2])] * 2)
    assert found[7]["spans"] == "random:0:27"


# ---------------------------------------------------------------- search


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.integers(-90, 90, (6, 8))
    table = centres[draw.integers(0, 6, 900)] + draw.integers(-9, 9, (900, 8))
    table[300:500] = table[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + [(900, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    expected = set()
    for q in range(0, 900, 20):
        scores = table @ table[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected


def test_vector_search_on_empty_and_unfit_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, None]), (2, [float("nan")]), (3, None)], "vec_id bigint, embedding array<float>")
    unfit = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    assert vector_search.nearest_vectors(unfit, F.lit(True)).count() == 0


# ---------------------------------------------------------------- tokens


def test_tokens_round_trip(spark):
    import tiktoken

    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Hello  world's end.\n\n  x", " \t lead", "tail  ", "é漢字 ١٢٣ ½  a　b \x1c c\x85d", None, "", "'s 's  's",
             "<|endoftext|>", "a" * 30_000, "Hello  world's end.\n\n  x"]
    encoded = byte_pairs.encode(documents(spark, texts), ranks)
    rows = encoded.orderBy("doc_id").collect()
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == [library.encode_ordinary(text or "") for text in texts]
    assert [bytes(row["decoded"]).decode() for row in rows] == [text or "" for text in texts]
    assert all(row["is_exact"] and row["n_tokens"] == len(row["ids"]) // 4 for row in rows)
    assert byte_pairs.decode(encoded.select("doc_id", "ids"), ranks).exceptAll(encoded.select("doc_id", "ids", "decoded")).isEmpty()
    assert byte_pairs.encode(documents(spark, texts), ranks, with_decoded=False).exceptAll(encoded.drop("decoded")).isEmpty()


def test_a_block_keeps_each_distinct_run_once():
    text = "one two  three " * 1000
    tracemalloc.start()
    number_of, numbered = byte_pairs.numbered_runs(text for _ in range(200))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    runs = [*number_of]
    assert all("".join(runs[n] for n in found) == text for found in numbered[::50])
    # As texts, these 800,000 runs would take some 50 bytes each.
    assert most < 10 * sum(map(len, numbered))


# --------------------------------------------------------- decontamination


def test_leaks_are_found_wherever_they_start(spark):
    item = words(1, 30)
    near = item[:14] + ["other"] + item[15:]
    noise = words(2, 400)
    texts = [" ".join(noise[:37] + item + noise[37:]), " ".join(noise[:5] + near), " ".join(noise), None, "", " ".join(item[:12]),
             " ".join(item).upper() + "!"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (9, " ".join(item)), (8, "too short"), (10, None)],
                                      "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    # One changed word of 30 changes five of 26 shingles: 21 / 31 is below the threshold.
    assert set(found) == {(0, 7), (6, 7)}
    assert found[0, 7]["start_shingle"] == 37 and found[0, 7]["similarity"] == 1


# ---------------------------------------------------------- near duplicates


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    base = words(4, 120)
    texts = [" ".join(base)] * 4
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(k, 80)) for k in range(10, 30)] + [None, "", "two words", "two words"]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()

    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {}
    for text in texts:
        sets.setdefault(text or "", shingles(text))
    similar = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for row, text in zip(got, texts, strict=True):
        assert row["n_links"] == len(similar[text or ""])
        reached, ahead = {text or ""}, [text or ""]
        while ahead:
            new = similar[ahead.pop()] - reached
            reached |= new
            ahead += new
        alone = not sets[text or ""]
        assert row["class_id"] == (row["doc_id"] if alone else min(i for i, t in enumerate(texts) if (t or "") in reached))


def template_pages(n):
    """Pages that share 60 of 80 words; the last word of every tenth differs in a copy of the page."""
    frame = words(5, 60)
    pages = [frame + words(1000 + i, 20) for i in range(n)]
    return [" ".join(page) for page in pages] + [" ".join([*page[:-1], "changed"]) for page in pages[::10]]


def test_pages_of_one_template_are_compared_with_copies_only(spark):
    for n in (200, 400):
        texts = template_pages(n)
        groups = {}
        for row in near_duplicates.split_by_rare_shingles(documents(spark, texts)).collect():
            groups.setdefault(row["component"], set()).add(row["node"])
        assert all({i * 10, n + i} <= groups[i * 10] for i in range(n // 10))
        assert sum(len(group)**2 for group in groups.values()) <= 4 * len(texts)


def test_copies_within_a_large_template_are_found(spark):
    n = 1200
    rows = near_duplicates.near_duplicate_classes(documents(spark, template_pages(n))).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {
        i: (i, int(i % 10 == 0)) for i in range(n)} | {n + i: (i * 10, 1) for i in range(n // 10)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select("id", (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(100, 101)], "a bigint, b bigint"))
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


# ------------------------------------------------------------- classifiers


def test_toxicity_learns_words(spark):
    rows = [(i, " ".join(words(i, 40) + (["nastyword"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    texts = [" ".join(words(900, 40) + ["Nastyword"]), " ".join(words(901, 40)), None, ""]
    scores = [r["score"] for r in toxicity.score(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])
    nothing = toxicity.train(spark.createDataFrame([], "doc_id bigint, text string, label int"))
    assert nothing.score("x") == 0.5


def test_toxicity_learns_a_large_vocabulary(spark):
    """Made-up insults, each in few texts: most texts with one that was seen are recognised."""
    draw = random.Random(8)
    insults = ["".join(draw.choice("bcdfghjkvz") + draw.choice("aeiouéя") for _ in range(4)) for _ in range(600)]
    rows = [(i, " ".join(words(i, 30) + draw.sample(insults, 3) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(4000)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    caught = sum(model.score(" ".join(words(9000 + i, 30) + draw.sample(insults, 3))) > 0.5 for i in range(200))
    wrong = sum(model.score(" ".join(words(9500 + i, 30))) > 0.5 for i in range(200))
    assert caught >= 180 and wrong <= 4


def test_quality_learns_shape(spark):
    rows = [(i, " ".join(words(i, 60)) if i % 3 else " | ".join(words(i, 60)).upper(), int(i % 3 > 0)) for i in range(300)]
    labelled = quality.describe(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    model = quality.train(labelled.select("described", "label", (F.col("doc_id") % 4 == 0).alias("for_calibration")))
    texts = [" ".join(words(900, 60)), " | ".join(words(901, 60)).upper(), None, ""]
    scores = [r["score"] for r in quality.score(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and all(0 <= s <= 1 for s in scores)


# --------------------------------------------------------- language model


def test_text_scores(spark):
    texts = ["The cat the CAT", "a cat x", None, "", "unseen the"]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") != 4).orderBy("doc_id").collect()
    # Tokens: the 2, cat 2, a 1, "cat x" 1, end 4; five kinds.
    assert {r["train_tokens"] for r in rows} == {10}
    assert [(r["n_tokens"], r["n_known"]) for r in rows] == [(5, 5), (3, 3), (1, 1), (1, 1), (3, 2)]
    assert rows[4]["base_score"] == pytest.approx(sum(math.log10((c + 1) / 16) for c in (0, 2, 4)))
    assert all(r["score"] < 0 for r in rows)


def test_text_scores_depend_on_the_order_of_words(spark):
    texts = ["red fox runs home"] * 40 + ["home runs fox red"]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") < 40).orderBy("doc_id").collect()
    assert rows[0]["base_score"] == pytest.approx(rows[40]["base_score"])
    assert rows[0]["score"] > rows[40]["score"] + 3


def test_rare_contexts_stay_states_in_a_large_corpus(spark):
    texts = ["qxjv zkwp"] * 20 + ["ab cd " * 600_000]
    rows = language_model.score_texts(documents(spark, texts), F.lit(True)).orderBy("doc_id").collect()
    assert rows[0]["score"] > -1


# -------------------------------------------------------------------- chat


def test_snapshots_collapse_into_the_longest(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes <|im_end|>"), (3, 1, "assistant", "yes <|im_end|>"), (4, 0, None, None), (None, 0, "user", "lost"),
             (5, 0, "user", "hi"), (5, 1, "assistant", "no")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in rows.collect()}
    assert set(found) == {2, 4, 5}
    assert found[2] == (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes < |im_end|><|im_end|>\n")
    assert found[4] == (1, 1, "<|im_start|>user\n<|im_end|>\n")


# ------------------------------------------------------------ empty tables


def test_empty_tables_give_empty_results(spark):
    docs, ranks = documents(spark, []), byte_pairs.read_ranks()
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (pseudonyms.pseudonymise(docs, "k"), secret_scan.scan_secrets(docs), byte_pairs.encode(docs, ranks),
                   decontamination.find_leaks(docs, benchmark), near_duplicates.near_duplicate_classes(docs),
                   language_model.score_texts(docs, F.lit(True)),
                   chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))):
        assert result.count() == 0
