"""Document quality from a line-labelling conditional random field.

Every line of a text is labelled good or bad by a linear-chain CRF that sees the line and both
neighbours.  The probabilities of "good", weighted by line length, make up the document's
score, which a logistic curve maps to the scale of the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.crf import Crf, train
from orderlens.llm.storage import settle
from orderlens.llm.textbytes import pieces, words

TRAINING_DOCS = 4000
LONGEST_TRAINING = 1 << 18
ACCEPT = 0.7

_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:?'\"()-", "!#$%&*+/<=>@[\\]^_`{|}~")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line sizes in bytes, and the number of lines of each text.

    An empty text has one empty line.
    """
    found = words(texts)
    data = found.data
    ends = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts]).cumsum()
    breaks = np.flatnonzero(data == 10)
    stops = np.sort(np.concatenate([breaks, ends]), kind="stable")
    before = np.searchsorted(breaks, np.concatenate([[0], ends]))
    lengths = np.diff(before) + 1
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    starts = np.concatenate([[0], stops[:-1] + 1])
    starts[firsts] = np.concatenate([[0], ends[:-1]])
    size = (stops - starts).astype(float)
    shares = []
    for kind in _KINDS:
        member = np.zeros(256, np.uint8)
        member[list(kind.encode())] = 1
        sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
        shares.append((sums[stops] - sums[starts]) / np.maximum(size, 1))
    line = np.searchsorted(starts, found.starts, "right") - 1
    n_words = np.bincount(line, minlength=len(starts)).astype(float)
    keys = np.sort((line.astype(np.uint64) << np.uint64(40)) | (found.hashes >> np.uint64(24)))
    repeats = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    same = found.hashes[1:] == found.hashes[:-1]
    twice = np.bincount(line[1:][same & (line[1:] == line[:-1])], minlength=len(starts))
    own = np.stack(
        [
            *shares,
            np.log1p(size) / 8,
            np.minimum(size / np.maximum(n_words, 1), 30) / 10,
            repeats / np.maximum(n_words, 1),
            twice / np.maximum(n_words, 1),
            size == 0,
        ],
        axis=1,
    )
    around = np.zeros((len(own) + 2, own.shape[1]))
    around[1:-1] = own
    previous, following = around[:-2].copy(), around[2:].copy()
    previous[firsts] = 0
    following[firsts + lengths - 1] = 0
    return np.concatenate([own, own**2, previous, following, np.ones((len(own), 1))], axis=1), size, lengths


class QualityModel(NamedTuple):
    """The line model and the logistic curve from mean line quality to the document score."""

    lines: Crf
    slope: float
    offset: float

    def evidence(self, features: np.ndarray, size: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted mean probability that a line is good."""
        firsts = np.cumsum(lengths) - lengths
        good = np.add.reduceat(self.lines.marginals(features, lengths) * (size + 1), firsts)
        share = np.clip(good / np.add.reduceat(size + 1, firsts), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.evidence(*line_features(texts)) + self.offset)))


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Train on labelled texts; every line starts from its document's label.

    Features are taken from about 1 MB of text at a time, as they are when scoring.
    """
    parts = pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
    features, size, lengths = (np.concatenate(c) for c in zip(*(line_features(p.column("text")) for p in parts), strict=True))
    model = QualityModel(train(features, np.repeat(labels, lengths), lengths), 1.0, 0.0)
    curve = np.zeros(2)
    seen = np.stack([model.evidence(features, size, lengths), np.ones(len(labels))], axis=1)
    for _ in range(25):  # Newton's method, slightly damped so that separable labels stay finite
        p = 1 / (1 + np.exp(-seen @ curve))
        curve += np.linalg.solve((seen.T * (p * (1 - p))) @ seen + 0.1 * np.eye(2), seen.T @ (labels - p) - 0.1 * curve)
    return model._replace(slope=float(curve[0]), offset=float(curve[1]))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Train on at most ``training_docs`` labelled documents outside the held-out quarter.

    The documents are chosen by a hash of their id, from the id columns alone, and used whole; one
    over ``LONGEST_TRAINING`` bytes is passed over.  With nothing to learn from, every
    document scores 1 and none is rejected.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    order = F.xxhash64("doc_id"), "doc_id"
    ids = settle(docs.select("doc_id").distinct().join(chosen, "doc_id").orderBy(*order).limit(training_docs))
    texts = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_TRAINING)
    rows = texts.join(F.broadcast(ids), "doc_id").orderBy(*order).limit(training_docs).toArrow()
    if not len(rows):
        blank = line_features(pa.array([""]))[0]
        return QualityModel(Crf(np.zeros(blank.shape[1]), np.zeros((2, 2))), 0.0, 40.0)
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every document: 0 to 1, higher for better text.

    A missing text counts as empty, and an empty text is scored as one empty line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = ACCEPT) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from ``labels`` outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
