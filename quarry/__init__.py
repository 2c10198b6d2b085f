"""quarry: an hourly event-analytics pipeline on Spark.

Hourly archives of public code-hosting activity events (pushes, pull requests,
issues, stars, ...) are validated, split into a lake, merged into a landing
table and modelled into a deduplicated event fact, latest-wins user and
repository dimensions, a wide event mart and daily/hourly activity metrics,
in full or incremental builds, batch or streaming.

Subpackages:

- ``sources``    reading landing tables and raw archive lines/files.
- ``functions``  column expressions: lax JSON coercions, payload handling,
                 calendar labels.
- ``operators``  generic DataFrame operators: keep-one-per-key, top-k per
                 group, key checks, partitioned table writes and upserts.
- ``plans``      the models, metrics, profiles, ingest jobs and incremental
                 schedules built from those operators.
- ``streaming``  Structured Streaming versions of the ingest and metrics.
"""

__all__ = ["session", "schema"]
