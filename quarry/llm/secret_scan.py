"""Find credentials in texts and tell live ones from copied examples.

A key that many owners or many repositories show is an example from some
manual; any other is likely live.  So every candidate is hashed, the hashes are
counted over the whole corpus by distinct repository and owner, and both counts
judge the candidates.

Kinds of candidates, in reporting order:

- assign: a value of 6 or more signs assigned to a name such as password or token
- access: an access key id, AKIA and at least 16 capitals or digits
- hex: a run of 24 or more lower-case hexadecimal digits
- random: a word of 20 or more signs that mixes capitals, small letters and
  digits; such words may be anything, so only those that are no copied examples
  are reported, outside the other candidates
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
# From this many owners on, or this many repositories of any owners, a value is a copied example.
COPIED_OWNERS = 3
COPIED_REPOSITORIES = 5

SPAN = "struct<start:int,kind:int,end:int,hash:string>"


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """Candidates of one text: start, number of the kind, end, hash of the value."""
    text = text or ""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    sure = list(found)
    for m in RANDOM.finditer(text):
        mixed = all(re.search(signs, m[0]) for signs in ("[A-Z]", "[a-z]", "[0-9]"))
        if mixed and not any(start < m.end() and m.start() < end for start, _, end, _ in sure):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted((start, kind, end, sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:32])
                  for start, kind, end, value in found)


def _as_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: its secrets and how many of them look live.

    ``docs`` has doc_id, text and the columns that name the repository and the
    owner of a document (a null owner counts as one of its own); others are
    ignored.  Positions count code points, ends are exclusive.  The result:

    - doc_id; n_assign, n_access, n_hex: spans of those kinds
    - base_sha256: hash of their spans, written kind:start:end and comma-joined
    - spans: all spans, those of kind random included
    - owners, repositories: how many have the value of each span, in the order of spans
    - n_copied: spans whose value COPIED_OWNERS or COPIED_REPOSITORIES or more have
    - n_live: all other spans

    A null text counts as empty; a text without secrets gives zeros.
    """
    @F.pandas_udf(f"array<{SPAN}>")
    def find_candidates(texts: pd.Series) -> pd.Series:
        return texts.map(candidates)

    scanned = stored(docs.select(
        "doc_id", F.col(repository).cast("string").alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        find_candidates("text").alias("found")), "secret-candidates")
    single = scanned.where("size(found) > 0").select("doc_id", "repository", "owner", F.explode("found").alias("span"))
    # Each level adds up before it is shuffled, so a value copied everywhere is no hot key.
    frequency = (single.groupBy(F.col("span.hash").alias("hash"), "owner", "repository").agg(F.lit(1))
                 .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
                 .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (single.withColumn("hash", F.col("span.hash")).join(frequency, "hash")
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(
                  F.struct("span.start", "span.kind", "span.end", "owners", "repositories"))).alias("judged")))
    all_docs = scanned.select("doc_id").join(judged, "doc_id", "left")

    def copied(s: Column) -> Column:
        return (s["owners"] >= COPIED_OWNERS) | (s["repositories"] >= COPIED_REPOSITORIES)

    judged = F.coalesce("judged", F.array().cast(
        "array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint>>"))
    reported = F.filter(judged, lambda s: (s["kind"] < 3) | ~copied(s))
    base = F.filter(judged, lambda s: s["kind"] < 3)

    def number(condition) -> Column:
        return F.size(F.filter(reported, condition)).cast("bigint")

    def of_kind(kind: int) -> Column:
        return number(lambda s: s["kind"] == kind)

    return all_docs.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_as_text(base), 256).alias("base_sha256"), _as_text(reported).alias("spans"),
        reported["owners"].alias("owners"), reported["repositories"].alias("repositories"),
        number(lambda s: ~copied(s)).alias("n_live"), number(copied).alias("n_copied"))
