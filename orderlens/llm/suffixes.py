"""Removal of repeated byte strings with suffix arrays.

The suffixes of all segments that share an anchor are sorted, those with a common start of 200
bytes side by side, with the common-prefix length of neighbours.  A stack scan walks the tree of
common-prefix intervals.  An interval whose suffixes are preceded by different bytes is a maximal
repeat; if they are all preceded by one byte, the repeat reaches further left and is reported
there.  Each maximal repeat comes with all of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Rule, Segment, merge, repeated_spans, with_spans
from orderlens.llm.textbytes import BYTES, pieces, windows

RULE = Rule("bytes", 200, 32)


def _common(one: bytes, other: bytes) -> int:
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(suffixes: list[bytes], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(length, first, last)`` of every maximal repeat among sorted suffixes.

    ``left`` holds what precedes each suffix.  Open intervals wait on a stack until a shorter
    common prefix closes them; the scan passes up whether all their suffixes have one left
    neighbour (its value) or several (None).
    """
    stack: list[tuple[int, int, int | None]] = []
    for i in range(1, len(suffixes) + 1):
        common = _common(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else -1
        first, before = i - 1, left[i - 1]
        while stack and stack[-1][0] >= common:
            length, start, other = stack[-1]
            before = before if before == other else None
            if length == common:
                stack[-1] = length, start, before
                break
            stack.pop()
            first = start
            if before is None:
                yield length, first, i - 1
        else:
            if common >= 0:
                stack.append((common, first, before))


def locate_repeats(segments: list[Segment], rule: Rule) -> list[list[tuple[int, int]]]:
    """The byte ranges of each segment that maximal repeats of ``rule.window`` bytes or more cover."""
    spans: list[list[tuple[int, int]]] = [[] for _ in segments]
    data = b"".join([s.data for s in segments])
    ends = np.cumsum([len(s.data) for s in segments])
    owner = np.repeat(np.arange(len(segments)), np.diff(ends, prepend=0))
    marks = windows(BYTES[np.frombuffer(data, np.uint8)], rule.window)
    starts = np.flatnonzero(owner[: len(marks)] == owner[rule.window - 1 :])
    starts = starts[np.argsort(marks[starts], kind="stable")]
    marks = marks[starts]
    fresh = np.append(np.flatnonzero(np.diff(marks, prepend=~marks[:1]) != 0), len(marks))
    before = np.frombuffer(data, np.uint8)[starts - 1].astype(np.int64)
    edge = starts == (ends - np.diff(ends, prepend=0))[owner[starts]]
    before[edge] = -1 - starts[edge]
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    several = changes[fresh[1:] - 1] > changes[fresh[:-1]]
    for a, b in zip(fresh[:-1][several].tolist(), fresh[1:][several].tolist(), strict=True):
        places = starts[a:b].tolist()
        homes = owner[starts[a:b]].tolist()
        suffixes = [data[p + rule.window : ends[h]] for p, h in zip(places, homes, strict=True)]
        order = sorted(range(b - a), key=suffixes.__getitem__)
        longest = np.full(b - a, -1)
        found = maximal_repeats([suffixes[k] for k in order], [int(before[a + k]) for k in order])
        for length, first, last in sorted(found):
            longest[first : last + 1] = length
        for k, length in zip(order, longest.tolist(), strict=True):
            if length >= 0:
                at = places[k] - int(ends[homes[k]]) + len(segments[homes[k]].data)
                spans[homes[k]].append((at, at + rule.window + length))
    return spans


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: byte ranges covered by 200-byte strings that start elsewhere too."""
    return repeated_spans(docs, RULE, locate_repeats)


def _rest(data: bytes, removed: list[tuple[int, int]]) -> bytes:
    stops = [0, *(b for _, b in removed)]
    return b"".join([data[a:b] for a, b in zip(stops, [*(a for a, _ in removed), len(data)], strict=True)])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, removed = (text or "").encode(), merge(spans)
            rows.append((len(data), sum(b - a for a, b in removed), len(removed), hashlib.sha256(_rest(data, removed)).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            text if not spans else _rest(text.encode(), merge(spans)).decode(errors="ignore")
            for text, spans in zip(batch.column("text").to_pylist(), batch.columns[-1].to_pylist(), strict=True)
        ]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(list(range(batch.num_columns - 1)))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The documents without the bytes that repeated 200-byte strings cover.

    Every occurrence goes, the first included.  Characters cut in two at an edge go as well.
    Missing texts stay missing; columns stay as they are.
    """
    return with_spans(docs, repeated_bytes(docs)).mapInArrow(_edited, docs.schema)


def repeated_byte_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated byte strings leaves of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(docs, repeated_bytes(docs)).mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
