"""DuckDB SQL that states what the model jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names (landing_events, build_runs).  They are written
independently of the Spark plans (window ranks instead of struct
aggregates, one UNION ALL branch per payload role) and serve as the
reference the tests compare the jobs with.  Times are rendered in UTC.
"""

from __future__ import annotations

from quarry.plans.models import REPO_ROLES, USER_ROLES, USER_ROLES_CORRECTED
from quarry.schema import FACT_TYPES, REGISTERED_TYPES, REPO_FIELDS, repo_column


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _json(path: str) -> str:
    return (f"CASE WHEN json_valid(payload) THEN json_extract(payload, '{path}') END")


def _lax_int(j: str) -> str:
    text = f"({j} ->> '$')"
    return (f"(CASE json_type({j}) "
            f"WHEN 'BIGINT' THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(round(CAST({j} AS DOUBLE)) AS BIGINT) "
            f"WHEN 'VARCHAR' THEN TRY_CAST(COALESCE(TRY_CAST({text} AS DECIMAL(38,0)), "
            f"round(TRY_CAST({text} AS DOUBLE))) AS BIGINT) "
            f"WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS BOOLEAN) THEN 1 ELSE 0 END END)")


def _lax_string(j: str) -> str:
    return (f"(CASE json_type({j}) WHEN 'VARCHAR' THEN ({j} ->> '$') "
            f"WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL "
            f"ELSE CAST({j} AS VARCHAR) END)")


def _lax_bool(j: str) -> str:
    return (f"(CASE json_type({j}) WHEN 'BOOLEAN' THEN CAST({j} AS BOOLEAN) "
            f"WHEN 'VARCHAR' THEN CASE lower({j} ->> '$') WHEN 'true' THEN true "
            f"WHEN 'false' THEN false END "
            f"WHEN 'BIGINT' THEN CAST({j} AS DOUBLE) <> 0 "
            f"WHEN 'UBIGINT' THEN CAST({j} AS DOUBLE) <> 0 "
            f"WHEN 'DOUBLE' THEN CAST({j} AS DOUBLE) <> 0 END)")


_LAX = {"int": _lax_int, "str": _lax_string, "bool": _lax_bool}

_UTC = "AT TIME ZONE 'UTC'"


def _fact_sql(types, drop_null_ids: bool) -> str:
    null_filter = "AND id IS NOT NULL" if drop_null_ids else ""
    return f"""
SELECT id, event_type, public, repo_id, actor_id, org_id, created_at, load_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY created_at ASC NULLS FIRST, load_timestamp DESC,
             event_type ASC NULLS FIRST, public ASC NULLS FIRST, repo_id ASC NULLS FIRST,
             actor_id ASC NULLS FIRST, org_id ASC NULLS FIRST) AS rn
  FROM (
    SELECT id, type AS event_type, public, struct_extract(repo, 'id') AS repo_id,
           struct_extract(actor, 'id') AS actor_id, struct_extract(org, 'id') AS org_id,
           created_at {_UTC} AS created_at, load_timestamp {_UTC} AS load_timestamp
    FROM landing_events WHERE type IN ({_in_list(types)}) {null_filter}
  )
) WHERE rn = 1"""


FACT_EVENTS_SQL = _fact_sql(FACT_TYPES, False)
FACT_EVENTS_ALL_TYPES_SQL = _fact_sql(REGISTERED_TYPES, True)


def _user_observations_sql(roles) -> str:
    branches = []
    for role, event_type, path in roles:
        branches.append(f"""
  SELECT id, {role} AS role,
         {_lax_int(_json(path + '.id'))} AS user_id,
         {_lax_string(_json(path + '.login'))} AS username,
         {_lax_string(_json(path + '.type'))} AS user_type,
         created_at {_UTC} AS updated_at, load_timestamp {_UTC} AS load_timestamp
  FROM landing_events WHERE type = '{event_type}'""")
    return "\n  UNION ALL".join(branches)


PAYLOAD_USERS_SQL = _user_observations_sql(USER_ROLES)


def _repo_observations_sql() -> str:
    branches = []
    for role, event_type, path in REPO_ROLES:
        cols = ",\n         ".join(
            f"{_LAX[kind](_json(path + '.' + field))} AS {repo_column(field)}"
            for field, kind in REPO_FIELDS)
        branches.append(f"""
  SELECT id, {role} AS role,
         {cols},
         created_at {_UTC} AS updated_at, load_timestamp {_UTC} AS load_timestamp
  FROM landing_events WHERE type = '{event_type}'""")
    return ("SELECT * FROM (" + "\n  UNION ALL".join(branches)
            + "\n) WHERE repo_id IS NOT NULL")


PAYLOAD_REPOS_SQL = _repo_observations_sql()


def _latest_sql(observations: str, key: str, name: str, columns, where: str = "") -> str:
    cols = ", ".join(columns)
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in columns
                     if c not in (key, name, "updated_at", "load_timestamp"))
    rest = (", " + rest) if rest else ""
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {key}
    ORDER BY updated_at DESC NULLS LAST, ({name} IS NOT NULL) DESC,
             length(id) DESC NULLS LAST, id DESC NULLS LAST, role ASC,
             load_timestamp DESC, {name} DESC NULLS LAST{rest}) AS rn
  FROM ({observations}) {where}
) WHERE rn = 1"""


_USER_COLS = ("user_id", "username", "user_type", "updated_at", "load_timestamp")
_REPO_COLS = tuple(repo_column(f) for f, _ in REPO_FIELDS) + ("updated_at", "load_timestamp")

DIM_USER_SQL = _latest_sql(PAYLOAD_USERS_SQL, "user_id", "username", _USER_COLS)
DIM_USER_CORRECTED_SQL = _latest_sql(_user_observations_sql(USER_ROLES_CORRECTED),
                                     "user_id", "username", _USER_COLS,
                                     "WHERE user_id IS NOT NULL")
DIM_REPO_SQL = _latest_sql(PAYLOAD_REPOS_SQL, "repo_id", "repo_name", _REPO_COLS)

_REPO_ATTRS = ", ".join(f"r.{repo_column(f)}" for f, _ in REPO_FIELDS[1:])

EVENT_MART_SQL = f"""
SELECT f.id, f.event_type, f.public, f.created_at AS event_date, f.repo_id, f.actor_id,
       u.username, u.user_type, {_REPO_ATTRS},
       strftime(f.created_at, '%Y') AS event_year, strftime(f.created_at, '%m') AS event_month,
       strftime(f.created_at, '%a') AS weekday_short
FROM ({FACT_EVENTS_SQL}) f
LEFT JOIN ({DIM_USER_SQL}) u ON f.actor_id = u.user_id
LEFT JOIN ({DIM_REPO_SQL}) r ON f.repo_id = r.repo_id"""

DAILY_EVENTS_BY_TYPE_SQL = f"""
SELECT CAST(event_date AS DATE) AS event_date, event_type, count(*) AS total_events
FROM ({EVENT_MART_SQL}) GROUP BY ALL"""


def _hourly_sql() -> str:
    return f"""
SELECT CAST(event_date AS DATE) AS event_date, strftime(event_date, '%H') AS event_hour,
       event_type, count(*) AS num_events, count(DISTINCT username) AS num_distinct_users
FROM ({EVENT_MART_SQL})
WHERE event_date > (SELECT max(run_ts) {_UTC} FROM build_runs) - INTERVAL 7 DAY
GROUP BY ALL"""


HOURLY_ACTIVITY_EXACT_SQL = _hourly_sql()

ACTIVE_PUSHERS_SQL = f"""
SELECT CAST(event_date AS DATE) AS event_date, username, count(*) AS total_pushes
FROM ({EVENT_MART_SQL})
WHERE event_type = 'PushEvent' AND user_type = 'User' AND username IS NOT NULL
  AND lower(username) NOT LIKE '%bot%'
GROUP BY ALL"""

POPULAR_REPOS_SQL = f"""
SELECT CAST(event_date AS DATE) AS event_date, repo_name,
       max(repo_stargazers_count) AS total_stargazers, max(repo_watchers_count) AS total_watchers,
       max(repo_forks_count) AS total_forks, max(repo_open_issues_count) AS total_open_issues
FROM ({EVENT_MART_SQL}) WHERE repo_name IS NOT NULL GROUP BY ALL"""

TOP_PUSHERS_PER_DAY_SQL = f"""
SELECT event_date, username, total_pushes, CAST(day_rank AS INTEGER) AS day_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_pushes DESC,
                                username ASC) AS day_rank
  FROM ({ACTIVE_PUSHERS_SQL})) WHERE day_rank <= 100"""

TOP_REPOS_PER_DAY_SQL = f"""
SELECT event_date, repo_full_name, num_events, total_stargazers, total_watchers, total_forks,
       total_open_issues, CAST(day_rank AS INTEGER) AS day_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY num_events DESC,
                                repo_full_name ASC) AS day_rank
  FROM (SELECT CAST(event_date AS DATE) AS event_date, repo_full_name, count(*) AS num_events,
               max(repo_stargazers_count) AS total_stargazers,
               max(repo_watchers_count) AS total_watchers,
               max(repo_forks_count) AS total_forks,
               max(repo_open_issues_count) AS total_open_issues
        FROM ({EVENT_MART_SQL}) WHERE repo_full_name IS NOT NULL GROUP BY ALL))
WHERE day_rank <= 100"""

SLICE_DAILY_COUNTS_SQL = f"""
SELECT * FROM ({DAILY_EVENTS_BY_TYPE_SQL})
WHERE event_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
  AND event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent')"""

RANGE_TOP_PUSHERS_SQL = f"""
SELECT username, total_pushes,
       CAST(row_number() OVER (ORDER BY total_pushes DESC, username ASC) AS INTEGER) AS range_rank
FROM (SELECT username, sum(total_pushes) AS total_pushes FROM ({ACTIVE_PUSHERS_SQL})
      WHERE event_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-21' GROUP BY username)
ORDER BY total_pushes DESC, username ASC LIMIT 10"""

RANGE_POPULAR_REPOS_SQL = f"""
SELECT repo_name, max_stargazers, active_days,
       CAST(row_number() OVER (ORDER BY max_stargazers DESC, repo_name ASC) AS INTEGER)
         AS range_rank
FROM (SELECT repo_name, max(total_stargazers) AS max_stargazers, count(*) AS active_days
      FROM ({POPULAR_REPOS_SQL})
      WHERE event_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-21'
      GROUP BY repo_name HAVING max(total_stargazers) IS NOT NULL)
ORDER BY max_stargazers DESC, repo_name ASC LIMIT 10"""

FLATTEN_LANDING_EVENTS_SQL = f"""
SELECT id, type AS event_type, public, created_at {_UTC} AS created_at,
       struct_extract(repo, 'id') AS repo_id, struct_extract(repo, 'name') AS repo_name,
       struct_extract(repo, 'url') AS repo_url, struct_extract(actor, 'id') AS actor_id,
       struct_extract(actor, 'login') AS actor_login, struct_extract(actor, 'url') AS actor_url,
       struct_extract(org, 'id') AS org_id, struct_extract(org, 'login') AS org_login,
       struct_extract(org, 'url') AS org_url, load_timestamp {_UTC} AS load_timestamp
FROM landing_events"""

PULL_REQUEST_ROLES_SQL = f"""
SELECT id, type AS event_type, created_at {_UTC} AS created_at,
       {_lax_int(_json('$.pull_request.user.id'))} AS author_id,
       {_lax_int(_json('$.pull_request.base.user.id'))} AS base_user_id,
       {_lax_int(_json('$.pull_request.head.user.id'))} AS head_user_id,
       {_lax_int(_json('$.pull_request.merged_by.id'))} AS merged_by_id,
       {_lax_int(_json('$.pull_request.base.repo.id'))} AS base_repo_id,
       {_lax_int(_json('$.pull_request.head.repo.id'))} AS head_repo_id
FROM landing_events WHERE type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent')"""


def _checks_sql() -> str:
    def unique(table, sql, col):
        return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, "
                f"(SELECT count(*) FROM (SELECT {col} FROM ({sql}) WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)) AS violations")

    def not_null(table, sql, col):
        return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                f"'not_null' AS check_name, "
                f"(SELECT count(*) FROM ({sql}) WHERE {col} IS NULL) AS violations")

    parts = [unique("fact", FACT_EVENTS_SQL, "id"), not_null("fact", FACT_EVENTS_SQL, "id"),
             not_null("fact", FACT_EVENTS_SQL, "event_type"),
             unique("dim_user", DIM_USER_SQL, "user_id"),
             not_null("dim_user", DIM_USER_SQL, "user_id"),
             not_null("dim_repo", DIM_REPO_SQL, "repo_id"),
             unique("dim_repo", DIM_REPO_SQL, "repo_id")]
    return ("SELECT *, violations = 0 AS passed FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


MODEL_KEY_CHECKS_SQL = _checks_sql()

ORPHAN_EVENT_REFS_SQL = f"""
SELECT CAST(f.created_at AS DATE) AS event_date, f.event_type, count(*) AS n_events,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ({DIM_USER_SQL}) u
                                          WHERE u.user_id = f.actor_id)) AS n_no_user,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ({DIM_REPO_SQL}) r
                                          WHERE r.repo_id = f.repo_id)) AS n_no_repo
FROM ({FACT_EVENTS_SQL}) f GROUP BY ALL"""

REPO_SHORT_NAME_COLLISIONS_SQL = f"""
SELECT repo_name, count(DISTINCT repo_id) AS n_repos, count(DISTINCT repo_full_name) AS n_owners,
       max(repo_stargazers_count) AS max_stargazers
FROM ({DIM_REPO_SQL}) WHERE repo_name IS NOT NULL
GROUP BY repo_name HAVING count(DISTINCT repo_id) >= 2"""

LANDING_TYPE_SUMMARY_SQL = f"""
SELECT type, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       type IN ({_in_list(REGISTERED_TYPES)}) AS registered,
       type IN ({_in_list(FACT_TYPES)}) AS in_fact,
       min(created_at) {_UTC} AS first_created, max(created_at) {_UTC} AS last_created,
       max(load_timestamp) {_UTC} AS last_load
FROM landing_events GROUP BY type"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT load_timestamp) AS n_loads,
       min(load_timestamp) AT TIME ZONE 'UTC' AS first_load,
       max(load_timestamp) AT TIME ZONE 'UTC' AS last_load,
       count(DISTINCT (type, public, payload, repo, actor, org, created_at, other)) = 1
         AS same_content
FROM landing_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

LATE_ARRIVALS_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS n_events,
       count(*) FILTER (WHERE first_load > created_at + INTERVAL 48 HOUR) AS n_late,
       max(CAST(floor(epoch_us(first_load) / 1e6 - epoch_us(created_at) / 1e6) AS BIGINT))
         AS max_lag_seconds
FROM (SELECT id, min(created_at) AS created_at, min(load_timestamp) AS first_load
      FROM landing_events WHERE id IS NOT NULL GROUP BY id)
WHERE created_at IS NOT NULL GROUP BY ALL"""

LOAD_AUDIT_SQL = """
SELECT load_timestamp AT TIME ZONE 'UTC' AS load_timestamp, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT type)) AS types,
       min(created_at) AT TIME ZONE 'UTC' AS first_created,
       max(created_at) AT TIME ZONE 'UTC' AS last_created,
       CAST(floor((epoch_us(load_timestamp) - epoch_us(min(created_at))) / 3600e6) AS BIGINT)
         AS max_lag_hours
FROM landing_events GROUP BY load_timestamp"""

PAYLOAD_SCHEMA_PROFILE_SQL = """
SELECT type AS event_type, k AS member,
       CASE json_type(payload, '$."' || replace(k, '"', '\\"') || '"')
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS n_rows
FROM (SELECT type, payload, unnest(json_keys(payload)) AS k FROM landing_events
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
GROUP BY ALL"""


# ------------------------------------------------------------ archive lines

_FILE_RE = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def _account_ok(member: str) -> str:
    obj = f"json_extract(line, '$.{member}')"
    return (f"(coalesce(json_type(line, '$.{member}'), 'NULL') = 'NULL' OR "
            f"(json_type(line, '$.{member}') = 'OBJECT' AND coalesce(list_bool_and("
            f"list_transform(json_keys({obj}), lambda k: CASE WHEN k = 'id' "
            f"THEN json_type({obj} -> k) = 'NULL' OR (json_type({obj} -> k) IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST({obj} -> k AS BIGINT) IS NOT NULL) "
            f"ELSE json_type({obj} -> k) IN ('VARCHAR', 'NULL') END)), true)))")


LINE_REASON_SQL = f"""CASE
  WHEN regexp_full_match(line, '\\s*') THEN 'blank'
  WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
  WHEN json_type(line, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
  WHEN NOT (coalesce(json_type(line, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(line, '$.public'), 'NULL') IN ('BOOLEAN', 'NULL')
            AND (coalesce(json_type(line, '$.created_at'), 'NULL') = 'NULL'
                 OR (json_type(line, '$.created_at') = 'VARCHAR'
                     AND TRY_CAST(line ->> '$.created_at' AS TIMESTAMPTZ) IS NOT NULL))
            AND {_account_ok('repo')} AND {_account_ok('actor')} AND {_account_ok('org')})
    THEN 'bad_field'
END"""

CLASSIFIED_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CAST(regexp_extract(file_name, '{_FILE_RE}', 1) AS DATE) AS file_date,
       CAST(regexp_extract(file_name, '{_FILE_RE}', 2) AS INTEGER) AS file_hour,
       {LINE_REASON_SQL} AS reason
FROM archive_lines"""

VALIDATE_ARCHIVE_FILES_SQL = f"""
SELECT file_name, file_date, file_hour, count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'blank') AS n_invalid,
       count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS accepted
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY ALL"""

QUARANTINE_ARCHIVE_LINES_SQL = f"""
SELECT file_name, line_no, reason, CAST(length(line) AS BIGINT) AS line_length
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL"""


def _present(path: str) -> str:
    return (f"(coalesce(json_type(line, '{path}'), 'NULL') <> 'NULL' AND NOT "
            f"(json_type(line, '{path}') = 'OBJECT' "
            f"AND len(json_keys(json_extract(line, '{path}'))) = 0))")


PARSED_LINES_SQL = f"""
SELECT file_name, line_no, file_date, file_hour, line ->> '$.id' AS id,
       line ->> '$.type' AS type, CAST(json_extract(line, '$.public') AS BOOLEAN) AS public,
       CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
       line ->> '$.repo.name' AS repo_name,
       CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
       line ->> '$.actor.login' AS actor_login,
       CAST(json_extract(line, '$.org.id') AS BIGINT) AS org_id,
       TRY_CAST(line ->> '$.created_at' AS TIMESTAMPTZ) {_UTC} AS created_at,
       {_present('$.payload')} AS has_payload, {_present('$.other')} AS has_other
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL"""

PARSE_ARCHIVE_EVENTS_SQL = f"""
SELECT file_name, line_no, id, type, public, repo_id, repo_name, actor_id, actor_login,
       org_id, created_at, has_payload, has_other
FROM ({PARSED_LINES_SQL})"""

ACCEPTED_EVENTS_SQL = f"""
SELECT * FROM ({PARSED_LINES_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({CLASSIFIED_LINES_SQL}) c
                  WHERE c.file_name = p.file_name AND c.reason IS NOT NULL)"""

SPLIT_EVENTS_TO_LAKE_SQL = f"""
SELECT file_date, file_hour, type AS event_type, count(*) AS n_events
FROM ({ACCEPTED_EVENTS_SQL}) GROUP BY ALL"""

LAKE_INGEST_MANIFEST_SQL = f"""
WITH ev AS ({ACCEPTED_EVENTS_SQL}),
latest AS (SELECT file_name, file_date, file_hour FROM ev
           ORDER BY file_date DESC, file_hour DESC LIMIT 1)
SELECT type AS event_type, ev.file_name,
       strftime(ev.file_date, '%Y-%m-%d') || '/' || strftime(ev.file_date, '%Y-%m-%d') || '-'
         || CAST(ev.file_hour AS VARCHAR) || '-' || type || '.json' AS lake_path,
       count(*) AS n_events
FROM ev JOIN latest USING (file_name) GROUP BY ALL"""

# ------------------------------------------------------------- histories


def _known_when_sql(observations: str, key: str, fact_key: str, name: str, columns) -> str:
    """Each fact id with the latest observation at or before its time."""
    rest = ", ".join(f"o.{c} DESC NULLS LAST" for c in columns)
    return f"""
SELECT * FROM (
  SELECT f.id AS fact_id, {', '.join(f'o.{c}' for c in columns)}, row_number() OVER (
    PARTITION BY f.id ORDER BY o.updated_at DESC, (o.{name} IS NOT NULL) DESC, length(o.id) DESC NULLS LAST,
             o.id DESC NULLS LAST, o.role ASC, o.load_timestamp DESC, {rest}) AS rn
  FROM ({FACT_EVENTS_ALL_TYPES_SQL}) f
  JOIN ({observations}) o ON o.{key} = f.{fact_key} AND o.updated_at <= f.created_at
) WHERE rn = 1"""


_PAYLOAD_USERS_CORRECTED_SQL = _user_observations_sql(USER_ROLES_CORRECTED)

EVENT_MART_AS_OF_SQL = f"""
SELECT f.id, f.event_type, f.public, f.created_at AS event_date, f.repo_id, f.actor_id,
       u.username, u.user_type, {_REPO_ATTRS},
       strftime(f.created_at, '%Y') AS event_year, strftime(f.created_at, '%m') AS event_month,
       strftime(f.created_at, '%a') AS weekday_short
FROM ({FACT_EVENTS_ALL_TYPES_SQL}) f
LEFT JOIN ({_known_when_sql(_PAYLOAD_USERS_CORRECTED_SQL, 'user_id', 'actor_id', 'username',
                            ('username', 'user_type'))}) u ON u.fact_id = f.id
LEFT JOIN ({_known_when_sql(PAYLOAD_REPOS_SQL, 'repo_id', 'repo_id', 'repo_name', _REPO_COLS[1:-2])}) r
  ON r.fact_id = f.id"""

_TEXT = "CASE WHEN json_type(c, '{0}') = 'VARCHAR' THEN c ->> '{0}' END"

COMMIT_FACT_SQL = f"""
SELECT sha, event_id, repo_id, actor_id, pushed_at, author_name, author_email, message FROM (
  SELECT *, row_number() OVER (PARTITION BY sha ORDER BY pushed_at NULLS LAST, event_id NULLS LAST,
    repo_id NULLS LAST, actor_id NULLS LAST, author_name NULLS LAST, author_email NULLS LAST, message NULLS LAST) AS rn
  FROM (
    SELECT {_TEXT.format('$.sha')} AS sha, id AS event_id, repo_id, actor_id, pushed_at,
           {_TEXT.format('$.author.name')} AS author_name, {_TEXT.format('$.author.email')} AS author_email,
           {_TEXT.format('$.message')} AS message
    FROM (SELECT id, struct_extract(repo, 'id') AS repo_id, struct_extract(actor, 'id') AS actor_id,
                 created_at {_UTC} AS pushed_at,
                 unnest(CASE WHEN json_type({_json('$.commits')}) = 'ARRAY'
                        THEN CAST({_json('$.commits')} AS JSON[]) END) AS c
          FROM landing_events WHERE type = 'PushEvent'))
  WHERE sha IS NOT NULL) WHERE rn = 1"""

USER_LOGIN_HISTORY_SQL = f"""
SELECT user_id, username AS login, min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM ({_PAYLOAD_USERS_CORRECTED_SQL}) WHERE user_id IS NOT NULL AND username IS NOT NULL GROUP BY ALL"""

REPO_NAME_HISTORY_SQL = f"""
SELECT repo_id, full_name, split_part(full_name, '/', -1) AS short_name,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM (SELECT struct_extract(repo, 'id') AS repo_id, struct_extract(repo, 'name') AS full_name,
             created_at {_UTC} AS seen FROM landing_events
      UNION ALL SELECT repo_id, repo_full_name, updated_at FROM ({PAYLOAD_REPOS_SQL}))
WHERE repo_id IS NOT NULL AND full_name IS NOT NULL GROUP BY ALL"""

PULL_REQUEST_LIFECYCLE_SQL = f"""
SELECT repo_id, pr_number,
       min(created_at) FILTER (WHERE own AND action = 'opened') AS opened_at,
       max(created_at) FILTER (WHERE own AND action = 'closed') AS closed_at,
       coalesce(bool_or(own AND action = 'closed' AND merged), false) AS merged,
       count(DISTINCT id) FILTER (WHERE NOT own) AS n_review_comments,
       count(DISTINCT actor_id) AS n_participants
FROM (SELECT id, struct_extract(repo, 'id') AS repo_id, struct_extract(actor, 'id') AS actor_id,
             created_at {_UTC} AS created_at, type = 'PullRequestEvent' AS own,
             {_lax_int(_json('$.pull_request.number'))} AS pr_number,
             CASE WHEN json_type({_json('$.action')}) = 'VARCHAR' THEN {_json('$.action')} ->> '$' END AS action,
             coalesce(json_type({_json('$.pull_request.merged')}) = 'BOOLEAN'
                      AND CAST({_json('$.pull_request.merged')} AS VARCHAR) = 'true', false) AS merged
      FROM landing_events WHERE type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent'))
WHERE repo_id IS NOT NULL AND pr_number IS NOT NULL GROUP BY ALL"""

ACTIVE_USERS_SQL = f"""
WITH seen AS (SELECT DISTINCT CAST(event_date AS DATE) AS day, username FROM ({EVENT_MART_SQL})
              WHERE event_date IS NOT NULL)
SELECT d.day AS event_date, count(DISTINCT s.username) FILTER (WHERE s.day = d.day) AS daily_users,
       count(DISTINCT s.username) AS weekly_users
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 6 AND d.day GROUP BY d.day"""

RECONCILE_ARCHIVE_LANDING_SQL = f"""
SELECT v.file_name, v.accepted, count(DISTINCT p.id) AS n_ids,
       count(DISTINCT p.id) FILTER (WHERE p.id NOT IN (SELECT id FROM landing_events WHERE id IS NOT NULL)) AS n_missing
FROM ({VALIDATE_ARCHIVE_FILES_SQL}) v LEFT JOIN ({PARSED_LINES_SQL}) p ON p.file_name = v.file_name
GROUP BY ALL"""

FILES_IN_LANDING_SQL = f"""
SELECT id, type, public, repo_id, repo_name, actor_id, actor_login, org_id, created_at, has_payload, has_other, file_name
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC,
                                   created_at ASC NULLS LAST, line_no ASC) AS rn
      FROM ({ACCEPTED_EVENTS_SQL}) WHERE id IS NOT NULL)
WHERE rn = 1"""

WEEKLY_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at) AS DATE) AS week
                FROM ({FACT_EVENTS_ALL_TYPES_SQL}) WHERE actor_id IS NOT NULL AND created_at IS NOT NULL),
cohort AS (SELECT actor_id, min(week) AS cohort_week FROM active GROUP BY actor_id),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active_accounts
FROM active JOIN cohort USING (actor_id) JOIN size USING (cohort_week) GROUP BY ALL"""

# Every build's fact is ranked anew over the rows it sees.
DAILY_COUNT_RESTATEMENTS_SQL = f"""
WITH runs AS (SELECT run_id, run_ts, row_number() OVER (ORDER BY run_ts, run_id) AS k FROM build_runs),
figures AS (
  SELECT k, day, event_type, count(*) AS n FROM (
    SELECT k, CAST(created_at {_UTC} AS DATE) AS day, type AS event_type, row_number() OVER (
      PARTITION BY k, id ORDER BY created_at ASC NULLS FIRST, load_timestamp DESC, type ASC) AS rn
    FROM landing_events JOIN runs ON load_timestamp <= run_ts
    WHERE id IS NOT NULL AND type IN ({_in_list(REGISTERED_TYPES)})) WHERE rn = 1 GROUP BY ALL),
keys AS (SELECT DISTINCT day, event_type FROM figures),
published AS (
  SELECT run_id, runs.k, keys.day, keys.event_type, coalesce(n, 0) AS n
  FROM runs CROSS JOIN keys LEFT JOIN figures f
    ON f.k = runs.k AND f.day IS NOT DISTINCT FROM keys.day AND f.event_type = keys.event_type)
SELECT run_id, day AS event_date, event_type, previous AS previous_events, n AS total_events
FROM (SELECT *, coalesce(lag(n) OVER (PARTITION BY day, event_type ORDER BY k), 0) AS previous FROM published)
WHERE n <> previous"""
