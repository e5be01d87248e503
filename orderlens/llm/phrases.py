"""Removal of repeated passages of words, located by Aho-Corasick automata.

Segments that share an anchor meet in one task.  Windows of 35 words that occur more than once
there confirm the recurring passages, which are compiled into an automaton for this share of the
corpus.  The segments then stream through it, which finds every occurrence of every passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.repeats import Rule, Segment, merge, repeated_spans, with_spans
from orderlens.llm.textbytes import pieces, windows, words

RULE = Rule("words", 35, 8)


def recurring_passages(segments: list[Segment], window: int) -> dict[str, int]:
    """Maximal runs of words in which every window occurs more than once, with their lengths."""
    found = words(pa.array([s.data for s in segments], pa.binary()).cast(pa.string()))
    marks = windows(found.hashes, window)
    starts = np.flatnonzero(found.whole(window))
    _, group, times = np.unique(marks[starts], return_inverse=True, return_counts=True)
    starts = starts[times[group] > 1]
    home = np.searchsorted(found.first, starts, "right")
    begin = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(home, prepend=-1) != 0))
    data = found.data.tobytes()
    passages = {}
    for a, b in zip(starts[begin], starts[np.append(begin[1:], len(starts)) - 1] + window if len(begin) else [], strict=True):
        passages[data[found.starts[a] : found.ends[b - 1]].decode()] = int(b - a)
    return passages


def locate_passages(segments: list[Segment], rule: Rule) -> list[list[tuple[int, int]]]:
    """The word ranges of each segment that recurring passages cover."""
    passages = recurring_passages(segments, rule.window)
    if not passages:
        return [[] for _ in segments]
    automaton = ahocorasick.Automaton()
    for passage, length in passages.items():
        automaton.add_word(f" {passage} ", length)
    automaton.make_automaton()
    spans = []
    for segment in segments:
        text = f" {segment.data.decode()} "
        matches = list(automaton.iter(text))
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32) if matches else ()
        stops = np.searchsorted(gaps, [end for end, _ in matches]).tolist() if matches else []
        spans.append([(stop - length, stop) for stop, (_, length) in zip(stops, matches, strict=True)])
    return spans


def repeated_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: word ranges covered by 35-word windows that start elsewhere too."""
    return repeated_spans(docs, RULE, locate_passages)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = words(batch.column("text"))
        data = found.data.tobytes()
        rows = []
        for first, stop, spans in zip(found.first[:-1].tolist(), found.first[1:].tolist(), batch.column("spans").to_pylist(), strict=True):
            keep = np.ones(stop - first, bool)
            for a, b in merge(spans):
                keep[a:b] = False
            at = first + np.flatnonzero(keep)
            kept = b" ".join([data[a:b] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)])
            rows.append((stop - first, stop - first - len(at), hashlib.sha256(kept).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_word_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as words joined by spaces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(docs, repeated_words(docs)).mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
