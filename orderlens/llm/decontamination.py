"""Documents that contain benchmark items, found with DataFrame operations only.

A document is read in windows as long as a benchmark item, wherever enough of its five-word
shingles occur in items of that length.  Every such window gets a 64-bit SimHash of its words, and
a multi-index search finds every item of that length within a fixed Hamming distance: two
fingerprints that differ in at most 23 bits agree in at least one of 24 blocks.  The exact
similarity of the weighted shingles then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import settle, small

SHINGLE = 5
SIMILARITY = 0.75
#: Windows at the edge of the similarity differ in about 10 bits, and in over 23 about once in 100,000 times.
RADIUS = 23
#: First bit and size of each block: 16 of three bits and 8 of two.
BLOCKS = [*((3 * k, 3) for k in range(16)), *((48 + 2 * k, 2) for k in range(8))]
_LANES = 0x0001000100010001


def _words(df: DataFrame) -> DataFrame:
    """Add ``words``, the lower-case words of ``text``."""
    plain = F.btrim(F.regexp_replace(F.lower("text"), " *[\t-\r][\t-\r ]*|  +", " "))
    return df.withColumn("words", F.split(plain, " "))


def _shingles(df: DataFrame, *keep: str) -> DataFrame:
    """One row per five-word shingle of ``words``: its position ``at`` and its hash.

    Positions are listed by an outer explode: from an inner one Spark infers a filter that
    would split every text again.
    """
    places = df.select(*keep, "words", F.explode_outer(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    word = [F.get("words", F.col("at") + k) for k in range(SHINGLE)]
    return places.where(F.col("at") <= F.size("words") - SHINGLE).select(*keep, "at", F.xxhash64(*word).alias("shingle"))


def _fingerprint(words: Column) -> Column:
    """The SimHash of some words: per bit, the majority over the hashes of all words.

    Sixteen sums count four bits each, in lanes of 16 bits; a bias lifts a majority to bit 14.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    bias = (F.lit(0x3FFF) - F.floor(F.size(words) / 2)) * F.lit(_LANES)

    def majorities(k: int) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)))
        return F.shiftleft(F.shiftrightunsigned(ones + bias, 14).bitwiseAND(F.lit(_LANES)), k)

    return reduce(Column.bitwiseOR, map(majorities, range(16)))


def _block(fingerprint: Column, start: int, size: int) -> Column:
    return F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << size) - 1))


def _blocks(fingerprint: str) -> Column:
    found = (F.struct(F.lit(k).alias("block"), _block(F.col(fingerprint), *b).alias("bits")) for k, b in enumerate(BLOCKS))
    return F.explode_outer(F.array(*found)).alias("b")


def _first_equal(one: str, other: str) -> Column:
    """The first block in which two fingerprints agree, so that a pair is checked once."""
    differ = F.col(one).bitwiseXOR(F.col(other))
    return F.coalesce(*(F.when(_block(differ, *b) == 0, F.lit(k)) for k, b in enumerate(BLOCKS)))


def _shingle_list(words: Column) -> Column:
    """The five-word shingles of a short word list."""
    places = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.transform(places, lambda at: F.xxhash64(F.slice(words, at, F.lit(SHINGLE))))


def _similarity(one: str, other: str) -> Column:
    """Weighted Jaccard similarity: shared shingles over all, each as often as it occurs."""
    times = lambda shingles, s: F.size(F.filter(shingles, lambda x: x == s))
    shared = F.aggregate(F.array_intersect(one, other), F.lit(0), lambda n, s: n + F.least(times(one, s), times(other, s)))
    return shared / (F.size(one) + F.size(other) - shared)


def _starts(hits: Column, length: Column) -> Column:
    """Where windows of ``length`` words start that hold enough of the sorted shingle places ``hits``.

    A similar window shares three quarters of the item's shingles or more.  From its first hit on,
    that many must follow within the window.
    """
    size = length - SHINGLE + 1
    least = F.ceil(size * SIMILARITY).cast("int")

    def around(at: Column, k: Column) -> Column:
        last = F.get(hits, k + least - 1)
        return F.when(last - at < size, F.sequence(F.greatest(last - size + 1, at - size + least), at)).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(hits, around)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, similarity)`` for each document and item it contains.

    An item is contained if a window of its length has a weighted shingle similarity of 0.75
    or more; ``start`` is the word where the most similar window begins.  A text shorter than the
    item is one window.  Letter case and white space do not matter.  Missing texts, texts under
    five words and rows without an id match nothing.
    """
    items = settle(
        _words(benchmark.where("item_id is not null").select("item_id", "text").distinct())
        .where(F.size("words") >= SHINGLE)
        .select("item_id", F.col("words").alias("item"), F.size("words").alias("length"), _fingerprint(F.col("words")).alias("known"))
    )
    held = _shingles(items.withColumnRenamed("item", "words"), "length").select("length", "shingle").distinct()
    texts = _words(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    windows = settle(
        _shingles(texts, "doc_id")
        .join(small(settle(held)), "shingle")
        .groupBy("doc_id", "length")
        .agg(F.array_sort(F.collect_set("at")).alias("hits"))
        .select("doc_id", "length", _starts(F.col("hits"), F.col("length")).alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("length", "starts")).alias("windows"))
    )
    start = F.greatest(F.least("start", F.size("words") - F.col("length")), F.lit(0))
    seen = settle(
        texts.join(small(windows), "doc_id")
        .select("doc_id", "words", F.explode_outer("windows").alias("w"))
        .select("doc_id", "words", "w.length", F.explode_outer("w.starts").alias("start"))
        .select("doc_id", "length", start.alias("start"), F.slice("words", start + 1, F.col("length")).alias("words"))
        .where(F.size("words") >= SHINGLE)
        .withColumn("fingerprint", _fingerprint(F.col("words")))
    )
    pairs = (
        seen.select("*", _blocks("fingerprint"))
        .select("*", "b.*")
        .drop("b")
        .join(small(items.select("*", _blocks("known")).select("*", "b.*").drop("b")), ["length", "block", "bits"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("known"))) <= RADIUS)
        .where(F.col("block") == _first_equal("fingerprint", "known"))
        .select("doc_id", "item_id", "start", _shingle_list(F.col("words")).alias("one"), _shingle_list(F.col("item")).alias("other"))
    )
    best = F.max(F.struct(_similarity("one", "other").alias("similarity"), (-F.col("start")).alias("at")))
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.at")).alias("start"), "best.similarity")
        .where(F.col("similarity") >= SIMILARITY)
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of ``benchmark``, with the item and its place."""
    return find_benchmark_items(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
