"""Near-duplicate documents by one-permutation MinHash.

Documents are compared as sets of distinct five-word shingles.  Equal sets are folded into
one class first, so a group of copies costs one row however large it is.  Each class gets a
one-permutation sketch: the smallest shingle hash in each of 128 bins, empty bins borrowing
by optimal densification.  Bands of the sketch form buckets.  Two hubs of each bucket are first
compared with its other members, which gathers most copies in few groups.  Where a bucket still
holds several groups, every member outside the largest one is compared with all others, in blocks
of bounded size.  All comparisons use the full sets, so no link inside a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.graph import components
from orderlens.llm.storage import settle
from orderlens.llm.textbytes import mix, pieces, windows, words

SHINGLE = 5
PERCENT = 75
BINS = 128
BAND_ROWS = 4
#: Size of the blocks in which members of a bucket are compared: shingles, plus a share per member.
BLOCK = 1 << 18
MEMBER = 256
_BOUNDS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = words(texts, lower=True)
    runs = windows(found.hashes, SHINGLE)
    for start, stop in zip(found.first[:-1], found.first[1:], strict=True):
        if stop - start >= SHINGLE:
            yield np.unique(runs[start : stop - SHINGLE + 1])
        else:
            yield windows(found.hashes[start:stop], max(1, stop - start)) + np.uint64(stop - start)


def _densify(sketch: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin on its own fixed random walk."""
    attempt = np.uint64(0)
    rows, bins = np.nonzero(~filled)
    while len(rows):
        attempt += np.uint64(1)
        source = (mix(bins.astype(np.uint64) + attempt * np.uint64(BINS)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, source]
        sketch[rows[found], bins[found]] = sketch[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return sketch


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sizes = np.zeros(len(batch), np.int64)
        digests = np.zeros((2, len(batch)), np.uint64)
        sketch = np.zeros((len(batch), BINS), np.uint64)
        filled = np.ones((len(batch), BINS), bool)
        for row, found in enumerate(shingle_sets(batch.column("text"))):
            if len(found):
                sizes[row] = len(found)
                digests[:, row] = mix(found).sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()
                at = found.searchsorted(_BOUNDS)
                filled[row] = np.diff(at, append=len(found)) > 0
                sketch[row] = found[np.minimum(at, len(found) - 1)]
        sketch = _densify(sketch, filled).reshape(len(batch), -1, BAND_ROWS)
        bands = np.broadcast_to(np.arange(sketch.shape[1], dtype=np.uint64), sketch.shape[:2])
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, k])
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands.shape[1])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(digests[0].view(np.int64)),
                pa.array(digests[1].view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "digest", "digest2", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            if len(a) > len(b):
                a, b = b, a
            shared = int((b[np.minimum(b.searchsorted(a), len(b) - 1)] == a).sum())
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _overlaps(sets: list[np.ndarray], rare: int = 32, width: int = 4096) -> np.ndarray:
    """How many values each two sets share, for each row and the rows after it."""
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)))
    often = times[column] > rare
    rows, columns = row[often], np.unique(column[often], return_inverse=True)[1]
    for start in range(0, int(columns.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(columns, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        shared += held @ held.T
    values, row = values[~often], row[~often]
    for step in range(1, rare):
        same = values[step:] == values[:-step]
        if not same.any():
            break
        np.add.at(shared, (row[:-step][same], row[step:][same]), 1)
    return np.triu(shared, 1)


def _compare(members: pa.Table) -> pa.Table:
    """Compare all members of different groups; linked ones hang on the first of them."""
    ids, group = members["class_id"].to_numpy(), members["component"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members["shingles"]]
    sizes = np.array([len(s) for s in sets])
    shared = _overlaps(sets)
    linked = (100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)) & (group[:, None] != group)
    linked |= linked.T
    left, found = linked.any(axis=0), []
    while left.any():
        first = int(left.argmax())
        reached, new = np.zeros(len(ids), bool), np.arange(len(ids)) == first
        while new.any():
            reached |= new
            new = linked[new].any(axis=0) & ~reached
        left &= ~reached
        found.append((np.full(reached.sum(), ids[first]), ids[reached]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal the members of buckets with several groups into pairs of blocks ``(bucket, i, j)``.

    The largest group has blocks of its own, which meet only those of the other members.
    """
    weight, mark = F.col("n_shingles") + MEMBER, F.xxhash64("class_id")
    groups = rows.groupBy("bucket", "component").agg(F.sum(weight).alias("w"), F.count("*").alias("n"), F.bit_xor(mark).alias("mark"))
    buckets = groups.groupBy("bucket").agg(
        F.max(F.struct("w", "component")).alias("main"), F.sum("w").alias("w"), F.sum("n").alias("n"), F.count("*").alias("groups"), F.bit_xor("mark").alias("mark")
    )
    # the two hubs have met all others, which settles three members; equal buckets are compared once
    mixed = buckets.where("groups > 1 and n > 3").groupBy("mark", "n", "w", "main").agg(F.min("bucket").alias("bucket"))
    mixed = mixed.select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil((F.col("w") - F.col("main.w")) / BLOCK).alias("others"),
        F.ceil(F.col("main.w") / BLOCK).alias("mains"),
    )
    inside = F.col("component") == F.col("main")
    own = F.when(inside, F.col("others") + F.pmod(mark, "mains")).otherwise(F.pmod(mark, "others"))
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    dealt = rows.join(mixed, "bucket").select("class_id", "component", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("met"))
    return dealt.select("class_id", "component", "bucket", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document id that links reach)
    and ``kept`` (whether this document is that smallest one).  A missing, empty or blank text
    has no shingles and links to nothing.  Rows that repeat an id count as copies of one
    document.  A row without an id takes no part: its component is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = settle(
        texts.mapInArrow(_profiles, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")
    )
    usable = profiles.where("doc_id is not null and n_shingles > 0")
    same = ["digest", "digest2", "n_shingles"]
    classes = usable.groupBy(*same).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class_id"))
    classes = settle(classes)
    rows = classes.select("class_id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    rank = F.struct(F.xxhash64("class_id").alias("r"), F.col("class_id").alias("id"))
    hubs = rows.groupBy("bucket").agg(F.min(rank)["id"].alias("low"), F.max(rank)["id"].alias("high")).where("low <> high")
    rows = settle(rows.join(hubs, "bucket"))
    wanted = rows.select(F.col("class_id").alias("doc_id")).distinct()
    sets = settle(
        texts.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
        .mapInArrow(_sets, "doc_id long, shingles binary")
        .dropDuplicates(["doc_id"])
    )

    pairs = rows.select("class_id", F.explode(F.array("low", "high")).alias("hub"))
    pairs = pairs.select(F.least("class_id", "hub").alias("a"), F.greatest("class_id", "hub").alias("b")).where("a <> b").distinct()
    pairs = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    groups = settle(components(pairs.mapInArrow(_confirm, "a long, b long")).toDF("class_id", "component"))
    named = rows.select("class_id", "n_shingles", "bucket").join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    members = _blocks(settle(named)).join(sets.withColumnRenamed("doc_id", "class_id"), "class_id")
    more = settle(members.groupBy("bucket", "i", "j").applyInArrow(_compare, "a long, b long"))
    if not more.isEmpty():
        # the groups so far are stars already, which leaves little to contract
        groups = components(groups.toDF("a", "b").unionByName(more)).toDF("class_id", "component")
    named = classes.drop("bands").join(groups, "class_id", "left")
    return (
        profiles.drop("bands")
        .join(named, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
