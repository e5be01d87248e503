"""Finding every window of a fixed length that occurs more than once, across all documents.

Works on sequences of bytes or of words.  The smallest hashed gram inside a window is its
anchor.  Equal windows have equal anchors at equal places, so each maximal run of windows with
one anchor forms a segment, and only segments with the same anchor gram can share a window.
Segments whose anchor occurs once are dropped by hash alone; equal segments are counted by
digest; the text of one example of each remaining kind goes to a ``locate`` function, which
compares the segments of one anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import settle
from orderlens.llm.textbytes import BYTES, buffers, mix, pieces, powers, windows, words

CHUNK_BYTES = 1 << 20


class Segment(NamedTuple):
    """The text of one example of a kind of segment."""

    anchor: int
    digest: int
    data: bytes


class Rule(NamedTuple):
    """Windows of ``window`` bytes or words, with anchors of ``gram``."""

    unit: str
    window: int
    gram: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One number per unit of all texts, and the first unit of each text."""
        if self.unit == "words":
            found = words(texts)
            return found.hashes, found.first
        data, bounds = buffers(texts)
        return BYTES[data], bounds

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Row, first and last unit (exclusive), anchor hash and digest of every segment."""
        values, first = self.read(texts)
        span = self.window - self.gram + 1
        count = len(values) - self.window + 1
        if count <= 0:
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        grams = windows(values, self.gram)
        low = np.uint64((1 << len(grams).bit_length()) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        owner = (least & low).astype(np.int64)
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        whole = row[:count] == row[self.window - 1 :]
        starts = np.flatnonzero(whole)
        owner, row = owner[starts], row[starts]
        begin = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        a, b = starts[begin], starts[np.append(begin[1:], len(starts)) - 1] + self.window if len(begin) else starts[:0]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
        digest = mix((sums[b] - sums[a]) * powers(len(sums), inverse=True)[a] + (b - a).astype(np.uint64))
        row, anchor = row[begin], grams[owner[begin]]
        return row, a - first[row], b - first[row], anchor.view(np.int64), digest.view(np.int64)

    def cut(self, text: str, starts: list[int], stops: list[int]) -> list[bytes]:
        """The bytes of some unit ranges of a text; words are joined by single spaces."""
        if self.unit == "words":
            found = words(pa.array([text]))
            data = found.data.tobytes()
            return [b" ".join([data[x:y] for x, y in zip(found.starts[a:b], found.ends[a:b], strict=True)]) for a, b in zip(starts, stops, strict=True)]
        data = text.encode()
        return [data[a:b] for a, b in zip(starts, stops, strict=True)]


Locate = Callable[[list[Segment], Rule], list[list[tuple[int, int]]]]


def _rows(docs: DataFrame) -> DataFrame:
    """Whole documents dealt out by id.

    Texts are needed twice, to cut out examples and to apply the spans.  Both steps read this
    same exchange, so Spark moves the texts once.  Rows without an id are left out.
    """
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row")).repartition("doc_id")


def repeated_spans(docs: DataFrame, rule: Rule, locate: Locate) -> DataFrame:
    """``(doc_id, spans)``: the unit ranges of each document that repeated windows cover.

    Spans may overlap.  Documents without any are left out, and so are rows without an id.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, start, stop, anchor, digest = rule.segments(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(anchor), pa.array(digest)],
                names=["doc_id", "start", "stop", "anchor", "digest"],
            )

    found = texts.mapInArrow(find, "doc_id long, start int, stop int, anchor long, digest long").repartition("anchor")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = settle(found.join(often.hint("shuffle_hash"), "anchor", "left_semi"))

    kind = ["anchor", "digest"]
    example = F.min(F.struct("doc_id", "start", "stop")).alias("example")
    kinds = settle(found.groupBy(*kind).agg(F.count("*").alias("n"), example))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    wanted = settle(
        kinds.join(several, "anchor", "left_semi")
        .groupBy("example.doc_id")
        .agg(F.collect_list(F.struct("anchor", "digest", "example.start", "example.stop")).alias("wanted"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("row").field("text"), batch.column("wanted"), strict=True):
                parts = parts.values
                pairs = [parts.field(k).to_pylist() for k in ("start", "stop")]
                yield pa.RecordBatch.from_arrays(
                    [parts.field("anchor"), parts.field("digest"), pa.array(rule.cut(text.as_py(), *pairs), pa.binary())],
                    names=["anchor", "digest", "data"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _chunks(batches):
            located = [merge([{"start": a, "stop": b} for a, b in spans]) for spans in locate(group, rule)]
            rows = [(s.anchor, s.digest, [{"start": a, "stop": b} for a, b in spans]) for s, spans in zip(group, located, strict=True) if spans]
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["anchor", "digest", "parts"])

    partial = (
        _rows(docs)
        .join(wanted.hint("shuffle_hash"), "doc_id")
        .select("row", "wanted")
        .mapInArrow(cut, "anchor long, digest long, data binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(compare, "anchor long, digest long, parts array<struct<start:int,stop:int>>")
    )
    whole = F.struct(F.lit(0).alias("start"), (F.col("example.stop") - F.col("example.start")).alias("stop"))
    entire = kinds.where("n > 1").select(*kind, F.array(whole).alias("parts"))
    # one row per kind, so that a segment meets its covered parts once, however many they are
    covered = partial.unionByName(entire).groupBy(*kind).agg(F.flatten(F.collect_list("parts")).alias("parts"))
    return (
        found.join(covered, kind)
        .select("doc_id", F.expr("transform(parts, p -> struct(start + p.start as start, start + p.stop as stop))").alias("spans"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Segment]]:
    """Sorted segments in lists that never split an anchor's segments."""
    held: list[Segment] = []
    size = 0
    for batch in batches:
        for anchor, digest, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "data")), strict=True):
            if size > CHUNK_BYTES and held[-1].anchor != anchor:
                yield held
                held, size = [], 0
            held.append(Segment(anchor, digest, data))
            size += len(data)
    if held:
        yield held


def merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted disjoint ranges covering the same units; touching ranges become one."""
    merged: list[tuple[int, int]] = []
    for span in sorted((s["start"], s["stop"]) for s in spans or ()):
        if merged and span[0] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All documents with one more column at the end: the spans of each, or null."""
    name = "spans"
    while name in docs.columns:
        name += "_"
    spans = spans.select("doc_id", F.col("spans").alias(name))
    found = _rows(docs).join(spans.hint("shuffle_hash"), "doc_id", "left").select("row.*", name)
    nameless = docs.where("doc_id is null").withColumn(name, F.lit(None).cast(spans.schema[name].dataType))
    return found.unionByName(nameless)
