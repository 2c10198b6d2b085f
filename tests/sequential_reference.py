"""A brute-force, one-step-at-a-time replay of merges and scheduled builds
in DuckDB, written directly from the rules (SQL DELETE/INSERT per run or per
file), used to check the Spark jobs' closed forms and partition rewrites."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from quarry.jobs import reference_sql as R

FACT_COLS = "id, event_type, public, repo_id, actor_id, org_id, created_at, load_timestamp"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("landing_events", "archive_lines", "build_runs"):
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE TABLE src_{t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("CREATE VIEW archive_lines AS SELECT * FROM src_archive_lines")
    con.execute("CREATE VIEW build_runs AS SELECT * FROM src_build_runs")
    return con


def _landing_where(con, cond: str) -> None:
    con.execute(f"CREATE OR REPLACE VIEW landing_events AS "
                f"SELECT * FROM src_landing_events WHERE {cond}")


def runs(con) -> list[tuple]:
    return con.execute("SELECT run_id, run_ts AT TIME ZONE 'UTC' FROM src_build_runs "
                       "ORDER BY run_ts, run_id").fetchall()


def _ts(v: dt.datetime) -> str:
    return f"TIMESTAMP '{v:%Y-%m-%d %H:%M:%S.%f}'"


def _vis(run_ts) -> str:
    return f"load_timestamp AT TIME ZONE 'UTC' <= {_ts(run_ts)}"


# ------------------------------------------------------------------ builds

class Replay:
    """Original-rule incremental build, run by run."""

    def __init__(self, con):
        self.con = con
        _landing_where(con, "false")
        con.execute(f"CREATE TABLE fact AS SELECT * FROM ({R.FACT_EVENTS_SQL}) WHERE false")
        con.execute(f"CREATE TABLE dim_user AS SELECT * FROM ({R.DIM_USER_SQL}) WHERE false")
        con.execute(f"CREATE TABLE dim_repo AS SELECT * FROM ({R.DIM_REPO_SQL}) WHERE false")
        con.execute("CREATE TABLE mart AS SELECT * FROM ("
                    + R.EVENT_MART_SQL.replace(f"({R.FACT_EVENTS_SQL}) f", "fact f")
                    .replace(f"({R.DIM_USER_SQL}) u", "dim_user u")
                    .replace(f"({R.DIM_REPO_SQL}) r", "dim_repo r") + ") WHERE false")
        self.mart_sql = (R.EVENT_MART_SQL.replace(f"({R.FACT_EVENTS_SQL}) f", "fact_new f")
                         .replace(f"({R.DIM_USER_SQL}) u", "dim_user u")
                         .replace(f"({R.DIM_REPO_SQL}) r", "dim_repo r"))
        self.metric_sql = {
            "daily": (R.DAILY_EVENTS_BY_TYPE_SQL, "event_date, event_type"),
            "pushers": (R.ACTIVE_PUSHERS_SQL, "event_date, username"),
            "popular": (R.POPULAR_REPOS_SQL, "event_date, repo_name"),
        }
        for name, (sql, _) in self.metric_sql.items():
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM ({sql.replace(f'({R.EVENT_MART_SQL})', 'mart')}) WHERE false")

    def _merge(self, table: str, slice_sql: str, key: str) -> None:
        self.con.execute(f"CREATE OR REPLACE TEMP TABLE s AS {slice_sql}")
        self.con.execute(f"DELETE FROM {table} WHERE {key} IN "
                         f"(SELECT {key} FROM s WHERE {key} IS NOT NULL)")
        self.con.execute(f"INSERT INTO {table} SELECT * FROM s")

    def run(self, run_ts, retry: bool = False) -> None:
        con = self.con
        if not retry:
            self._core(run_ts)
        self._mart_and_metrics(run_ts)

    def _core(self, run_ts) -> None:
        con = self.con
        # fact: per-type load marks
        marks = con.execute("SELECT event_type, max(load_timestamp) FROM fact GROUP BY 1").fetchall()
        marked = ", ".join(repr(t) for t, _ in marks if t is not None)
        cond = [f"NOT (type IN ({marked}))" if marked else "true"]
        cond += [f"(type = '{t}' AND load_timestamp AT TIME ZONE 'UTC' > {_ts(m)})"
                 for t, m in marks if m is not None]
        _landing_where(con, f"{_vis(run_ts)} AND ({' OR '.join(cond)})")
        self._merge("fact", R.FACT_EVENTS_SQL, "id")
        # user dimension: one load mark
        m = con.execute("SELECT max(load_timestamp) FROM dim_user").fetchone()[0]
        extra = f" AND load_timestamp AT TIME ZONE 'UTC' > {_ts(m)}" if m else ""
        _landing_where(con, _vis(run_ts) + extra)
        self._merge("dim_user", R.DIM_USER_SQL, "user_id")
        # repository dimension: event-time mark
        m = con.execute("SELECT max(updated_at) FROM dim_repo").fetchone()[0]
        extra = f" AND created_at AT TIME ZONE 'UTC' > {_ts(m)}" if m else ""
        _landing_where(con, _vis(run_ts) + extra)
        self._merge("dim_repo", R.DIM_REPO_SQL, "repo_id")

    def _mart_and_metrics(self, run_ts) -> None:
        con = self.con
        # mart: inclusive event-time mark, append
        m = con.execute("SELECT max(event_date), count(*) FROM mart").fetchone()
        where = "true" if m[1] == 0 else (f"created_at >= {_ts(m[0])}" if m[0] else "false")
        con.execute(f"CREATE OR REPLACE TEMP TABLE fact_new AS SELECT * FROM fact WHERE {where}")
        con.execute(f"INSERT INTO mart {self.mart_sql}")
        # metrics: reopen the last stored day, upsert
        for name, (sql, key) in self.metric_sql.items():
            m = con.execute(f"SELECT max(event_date), count(*) FROM {name}").fetchone()
            body = sql.replace(f"({R.EVENT_MART_SQL})", "mart")
            where = "true" if m[1] == 0 else f"event_date >= DATE '{m[0]}'"
            con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM ({body}) WHERE {where}")
            con.execute(f"DELETE FROM {name} WHERE ({key}) IN (SELECT ({key}) FROM s)")
            con.execute(f"INSERT INTO {name} SELECT * FROM s")
        self.last_run_ts = run_ts

    def hourly_exact(self) -> list[tuple]:
        sql = (R.HOURLY_ACTIVITY_EXACT_SQL.replace(f"({R.EVENT_MART_SQL})", "mart")
               .replace("(SELECT max(run_ts) AT TIME ZONE 'UTC' FROM build_runs)",
                        _ts(self.last_run_ts)))
        return self.con.execute(sql).fetchall()


def original_replay(folder: str) -> Replay:
    con = connect(folder)
    r = Replay(con)
    prev = None
    for _, run_ts in runs(con):
        r.run(run_ts, retry=prev is not None and prev >= run_ts)
        prev = run_ts
    return r


def corrected_fact(folder: str) -> list[tuple]:
    """Corrected fact: each run takes rows loaded since the previous run;
    the earliest copy wins, the earlier run on ties."""
    con = connect(folder)
    _landing_where(con, "false")
    con.execute(f"CREATE TABLE fact AS SELECT * FROM ({R.FACT_EVENTS_ALL_TYPES_SQL}) WHERE false")
    prev = None
    for _, run_ts in runs(con):
        if prev is not None and prev >= run_ts:
            continue
        cond = _vis(run_ts) + (f" AND load_timestamp AT TIME ZONE 'UTC' > {_ts(prev)}"
                               if prev else "")
        _landing_where(con, cond)
        con.execute(f"CREATE OR REPLACE TEMP TABLE s AS {R.FACT_EVENTS_ALL_TYPES_SQL}")
        con.execute("""CREATE OR REPLACE TEMP TABLE w AS SELECT s.* FROM s LEFT JOIN fact f USING (id)
                       WHERE f.id IS NULL
                          OR (s.created_at IS NULL AND f.created_at IS NOT NULL)
                          OR (s.created_at < f.created_at)""")
        con.execute("DELETE FROM fact WHERE id IN (SELECT id FROM w)")
        con.execute("INSERT INTO fact SELECT * FROM w")
        prev = run_ts
    return con.execute(f"SELECT {FACT_COLS} FROM fact").fetchall()


# ------------------------------------------------------------ landing merges

LANDING_OUT = ("id, type, public, repo_id, actor_id, org_id, created_at, has_payload, "
               "load_timestamp")


def landing_after_merges(folder: str, files: list[str], load_times: list, types=None):
    """Merge the accepted files one after another as SQL MERGE does; returns
    (landing rows, per-file (file_name, n_loaded, n_matched))."""
    con = connect(folder)
    con.execute(f"""CREATE TABLE landing AS SELECT id, type, public, struct_extract(repo, 'id') AS repo_id,
        struct_extract(actor, 'id') AS actor_id, struct_extract(org, 'id') AS org_id,
        created_at AT TIME ZONE 'UTC' AS created_at, payload IS NOT NULL AS has_payload,
        load_timestamp AT TIME ZONE 'UTC' AS load_timestamp FROM src_landing_events""")
    con.execute(f"CREATE TABLE ev AS {R.ACCEPTED_EVENTS_SQL}")
    stats = []
    for name, ts in zip(files, load_times):
        type_filter = f" AND type IN ({', '.join(repr(t) for t in types)})" if types else ""
        con.execute(f"CREATE OR REPLACE TEMP TABLE l AS SELECT * FROM ev "
                    f"WHERE file_name = '{name}'{type_filter}")
        dup = con.execute("""SELECT count(*) FROM (SELECT id FROM l WHERE id IS NOT NULL
                             GROUP BY id HAVING count(*) > 1) d
                             WHERE id IN (SELECT id FROM landing)""").fetchone()[0]
        assert dup == 0, "merge conflict"
        n_loaded = con.execute("SELECT count(*) FROM l").fetchone()[0]
        n_matched = con.execute("SELECT count(*) FROM landing WHERE id IN "
                                "(SELECT id FROM l WHERE id IS NOT NULL)").fetchone()[0]
        con.execute(f"""UPDATE landing SET type = l.type, public = l.public, repo_id = l.repo_id,
            actor_id = l.actor_id, org_id = l.org_id, created_at = l.created_at,
            has_payload = l.has_payload, load_timestamp = {_ts(ts)}
            FROM l WHERE landing.id = l.id""")
        con.execute(f"""INSERT INTO landing SELECT id, type, public, repo_id, actor_id, org_id,
            created_at, has_payload, {_ts(ts)} FROM l
            WHERE id IS NULL OR id NOT IN (SELECT id FROM landing WHERE id IS NOT NULL)""")
        stats.append((name, n_loaded, n_matched))
    return con.execute(f"SELECT {LANDING_OUT} FROM landing").fetchall(), stats, con
