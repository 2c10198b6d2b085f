"""Find benchmark items copied into training documents.

A document leaks an item when some stretch of it as long as the item reads
like the item: the two, as five-word shingles weighted by how often each
occurs, have a Jaccard similarity of at least 0.8.  The search narrows down
without losing such a stretch:

1. Windows.  A similar stretch shares shingles with the item, and starting it
   at its first shared shingle never makes it less similar.  So item-sized
   windows are taken wherever a document has a shingle of the item.
2. Fingerprints.  Each window and item gets a 64-bit SimHash.  The bits are cut
   into radius + 1 blocks; two fingerprints within the radius agree in at least
   one block, so an equality join on the blocks finds all of them.
3. The exact weighted similarity decides.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import small_enough, stored

WORDS = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8 about 10 bits differ, with a deviation of 3.
RADIUS = 19


def _with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``: a hash of every five words in a row, in order.

    Words are runs of letters, marks and digits in lower case.  Texts of fewer
    than five words, and null ones, have an empty array.
    """
    letters = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{M}\p{N}]+", "")
    words = F.split(letters, r"[^\p{L}\p{M}\p{N}]+")
    # A trailing separator leaves one empty word at the end.
    words = F.filter(F.transform(words, lambda w: F.xxhash64(w)), lambda h: h != F.xxhash64(F.lit("")))
    # Exploding a one-element array keeps the words computed once per row.
    rows = rows.withColumn("words", F.explode(F.array(words)))
    places = F.when(F.size("words") >= WORDS, F.sequence(F.lit(0), F.size("words") - WORDS))
    shingles = F.transform(places, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WORDS)]))
    return rows.withColumn("shingles", F.coalesce(shingles, F.array().cast("array<bigint>"))).drop("words")


def simhash(shingles: Column) -> Column:
    """A 64-bit number; each bit is the majority of that bit among the shingles."""
    def add_bit(number: Column, bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(ones * 2 > F.size(shingles),
                      number.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
                      ).otherwise(number)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), add_bit)


def _block(fingerprint: Column, number: Column) -> Column:
    """One of RADIUS + 1 cuts of the fingerprint, nearly equal in length."""
    start = F.floor(number * 64 / (RADIUS + 1)).cast("int")
    end = F.floor((number + 1) * 64 / (RADIUS + 1)).cast("int")
    bits = F.call_function("shiftrightunsigned", fingerprint, start)
    return bits.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), end - start) - 1)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two shingle arrays, each shingle as often as it occurs."""
    common = F.array_intersect(a, b)
    def times(shingle: Column, among: Column) -> Column:
        return F.size(F.filter(among, lambda other: other == shingle))
    no_repeats = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    shared = F.when(no_repeats, F.size(common)).otherwise(F.aggregate(
        common, F.lit(0), lambda n, h: n + F.least(times(h, a), times(h, b))))
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaked items: doc_id, item_id, start_shingle, n_shingles, similarity.

    One row per document and item, with the most similar window (the first of
    equals).  ``docs`` has doc_id and text, ``benchmark`` item_id and text;
    other columns are ignored.  Items of equal wording count as the one with
    the smallest id.  Items and texts of fewer than five words, null and empty
    ones match nothing.
    """
    items = (_with_shingles(benchmark.select("item_id", "text"), "text").where("size(shingles) > 0")
             .groupBy("shingles").agg(F.min("item_id").alias("item_id"))
             .select("item_id", F.size("shingles").alias("n_shingles"),
                     F.col("shingles").alias("item"), simhash(F.col("shingles")).alias("item_print")))
    items = stored(items, "benchmark-items")
    sizes = stored(items.select(F.explode("item").alias("shingle"), "n_shingles").distinct(),
                   "benchmark-shingles")

    texts = docs.select("doc_id", "text")
    hits = (_with_shingles(texts, "text").select("doc_id", F.posexplode("shingles").alias("start", "shingle"))
            .join(small_enough(sizes), "shingle").select("doc_id", "start", "n_shingles"))
    starts = stored(hits.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "n_shingles")).alias("starts")), "window-starts")

    windows = (_with_shingles(texts.join(small_enough(starts, "size(starts)"), "doc_id"), "text")
               .select("doc_id", "shingles", F.explode("starts").alias("at"))
               .select("doc_id", "at.start", "at.n_shingles",
                       F.slice("shingles", F.col("at.start") + 1, F.col("at.n_shingles")).alias("window"))
               .withColumn("print", F.explode(F.array(simhash(F.col("window"))))))
    numbers = F.sequence(F.lit(0), F.lit(RADIUS))
    near = (windows.withColumn("number", F.explode(numbers))
            .withColumn("bits", _block(F.col("print"), F.col("number")))
            .join(small_enough(stored(items.drop("item").withColumn("number", F.explode(numbers)).withColumn(
                "bits", _block(F.col("item_print"), F.col("number"))), "benchmark-blocks")),
                ["n_shingles", "number", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            # A pair that agrees in several blocks counts in the first of them.
            .where(~F.exists(numbers, lambda k: (k < F.col("number")) & (
                _block(F.col("print"), k) == _block(F.col("item_print"), k))))
            .join(items.select("item_id", "item"), "item_id"))
    similarity = weighted_similarity(F.col("window"), F.col("item"))
    return (near.withColumn("similarity", similarity).where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_shingles")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start_shingle"),
                    "best.n_shingles", "best.similarity"))
