"""Sampled subword segmentation with a SentencePiece vocabulary, and lossless decoding.

The lattice of a text holds every way to spell it in pieces.  Forward filtering sums the weight
of all spellings up to each position; backward sampling then draws one spelling in proportion
to its weight.  No piece crosses the gap before a space, so the lattice falls into one small
lattice per word, which is filtered once however often the word occurs.  The draws are a
function of the row's key and the position, so the same row always gets the same pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.textbytes import BYTES, buffers, mix, pieces, powers

MODEL = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 20
MOST_EDGES = 6_000_000
LATTICE_BYTES = 1 << 14
_SLOT_BITS = 20


class Vocabulary(NamedTuple):
    """Piece texts by id, and sorted piece hashes with their ids and weights."""

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    filled: np.ndarray
    longest: int
    byte_ids: np.ndarray


def _hash(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return (sums[stops] - sums[starts]) * powers(len(sums), inverse=True)[starts]


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(len(data)))])


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a byte-fallback model; a piece of merge rank r weighs ``(r + 2) ** -sharpness``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, known, byte_ids = [], [], np.zeros(256, np.int32)
    for k in range(model.vocab_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[3:5], 16)] = k
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            known.append((k, -model.get_score(k)))
    ids = np.array([k for k, _ in known], np.int32)
    data = np.frombuffer(b"".join(texts[k] for k in ids), np.uint8)
    stops = np.cumsum([len(texts[k]) for k in ids])
    hashes = _hash(_sums(data), np.concatenate([[0], stops[:-1]]), stops)
    order = np.argsort(hashes)
    filled = np.zeros(1 << _SLOT_BITS, bool)
    filled[hashes >> np.uint64(64 - _SLOT_BITS)] = True
    weights = (np.maximum([rank for _, rank in known], 0) + 2.0) ** -sharpness
    return Vocabulary(texts, hashes[order], ids[order], weights[order], filled, max(len(texts[k]) for k in ids), byte_ids)


def _lattice(data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-filter words laid end to end.

    Returns the edges ordered by the node they end in, as running shares (node number times
    2**32, plus the probability of the node's edges so far in units of 2**-32), their sizes in
    bytes and their piece ids.  Node n is the position after byte n.
    """
    sums, width = _sums(data), vocabulary.longest
    stops = np.cumsum(lengths)
    left = np.repeat(stops, lengths) - np.arange(len(data))
    weight = np.zeros((len(data), width))  # [n, k]: the piece of k + 1 bytes that ends in node n
    piece = np.zeros((len(data), width), np.int32)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    character = np.diff(starts, append=len(data))
    spelled = np.zeros(len(data), bool)
    begins = starts
    for size in range(1, width + 1):
        begins = begins[left[begins] >= size]
        hashes = _hash(sums, begins, begins + size)
        maybe = vocabulary.filled[hashes >> np.uint64(64 - _SLOT_BITS)]
        hashes, at = hashes[maybe], begins[maybe]
        place = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        hit = vocabulary.hashes[place] == hashes
        at, place = at[hit], place[hit]
        weight[at + size - 1, size - 1] = vocabulary.weights[place]
        piece[at + size - 1, size - 1] = vocabulary.ids[place]
        if size <= 4:
            spelled[at] |= character[np.searchsorted(starts, at)] == size
    alone = np.flatnonzero(~np.repeat(spelled[starts], character))  # bytes of characters without a piece
    weight[alone, 0], piece[alone, 0] = 1, vocabulary.byte_ids[data[alone]]

    total = np.ones(len(data))  # summed weight of all spellings up to a node
    order = np.argsort(-lengths, kind="stable")
    firsts = (stops - lengths)[order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    for depth, count in enumerate(alive):
        node = firsts[:count] + depth
        ways = weight[node, : depth + 1]
        inner = min(depth, width)
        ways[:, :inner] *= total[node[:, None] - np.arange(1, inner + 1)]
        summed = ways.sum(axis=1)
        weight[node, : depth + 1] = ways / np.where(summed > 0, summed, 1)[:, None]
        total[node] = summed
        if depth % 16 == 15:  # only ratios matter, so keep the last sums near 1
            recent = node[:, None] - np.arange(min(depth + 1, width))
            total[recent] /= total[recent].max(axis=1)[:, None]
    node, size = np.nonzero(weight)
    share = np.cumsum((weight[node, size] * 2.0**32).astype(np.int64))
    first = np.flatnonzero(np.diff(node, prepend=-1))
    share -= np.repeat(np.append(0, share[first[1:] - 1]), np.diff(first, append=len(node)))
    share[np.append(first[1:], len(node)) - 1] = 1 << 32
    return (node << 32) + np.minimum(share, 1 << 32), (size + 1).astype(np.uint8), piece[node, size]


class Segmenter:
    """Samples segmentations, keeping the lattices of words seen before, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.words, self.bases, self.nodes = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        self.edges = np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.int32)

    def lattices(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The first node of each of some distinct words, given by sorted hash and place in ``data``."""
        if len(self.edges[0]) > MOST_EDGES:
            self.forget()
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            size = lengths[new]
            ends = np.cumsum(size)
            spelled = data[np.repeat(starts[new] - ends + size, size) + np.arange(ends[-1])]
            parts, at = [self.edges], 0
            while at < len(size):  # a bounded number of bytes at a time, or one longer word
                done = ends[at] - size[at]
                upto = max(at + 1, int(np.searchsorted(ends, done + LATTICE_BYTES, "right")))
                shares, *rest = _lattice(spelled[done : ends[upto - 1]], size[at:upto], self.vocabulary)
                parts.append((shares + ((self.nodes + int(done)) << 32), *rest))
                at = upto
            self.edges = tuple(np.concatenate(c) for c in zip(*parts, strict=True))
            known = np.concatenate([self.words, words[new]])
            order = np.argsort(known)
            self.words, self.bases = known[order], np.concatenate([self.bases, self.nodes + ends - size])[order]
            self.nodes += int(ends[-1])
        return self.bases[np.searchsorted(self.words, words)]

    def segment(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts end to end, and the number of pieces up to each text.

        Like the vocabulary's own encoder, it puts one space before a text that is not empty.
        """
        data, bounds = buffers(texts)
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 32)
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(0, np.int32), bounds
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(data))
        hashes = _hash(_sums(data), starts, stops)
        order = np.argsort(hashes)  # equal words side by side, which also keeps the draws below local
        starts, stops, hashes = starts[order], stops[order], hashes[order]
        fresh = np.append(True, hashes[1:] != hashes[:-1])
        first, word = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        base = self.lattices(data, hashes[first], starts[first], (stops - starts)[first])[word]
        shares, sizes, ids = self.edges

        seeds = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(1))
        text = np.searchsorted(bounds, starts, "right") - 1
        seed, offset = seeds[text], starts - bounds[text]
        chosen = np.zeros(len(data), np.int32)
        left, active = stops - starts, np.arange(len(starts))
        while len(active):
            draw = mix(seed[active] + (offset[active] + left[active]).astype(np.uint64)) >> np.uint64(32)
            node = base[active] + left[active] - 1
            edge = np.searchsorted(shares, (node << 32) + draw.astype(np.int64), "right")
            left[active] -= sizes[edge]
            chosen[starts[active] + left[active]] = ids[edge]
            active = active[left[active] > 0]
        places = np.flatnonzero(chosen)
        return chosen[places], np.searchsorted(places, bounds)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that the pieces spell, without the space put before it."""
    return b"".join([vocabulary.texts[k] for k in ids])[1:].decode()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, n_pieces, lossless)``: sampled piece ids of every text.

    ``lossless`` says that decoding the ids gave the text back.  A missing or empty text has no
    pieces.  Rows are seeded by ``doc_id``, a missing one counting as 0, so rows with equal id
    and text get equal pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Segmenter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared.value
        known = segmenter.vocabulary
        for batch in pieces(batches, size=BATCH_BYTES):
            texts = batch.column("text")
            ids, bounds = segmenter.segment(texts, batch.column("doc_id").fill_null(0).to_numpy())
            listed = ids.tolist()
            same = [decode(listed[a:b], known) == (text or "") for a, b, text in zip(bounds[:-1], bounds[1:], texts.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(same),
                ],
                names=["doc_id", "ids", "n_pieces", "lossless"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled subword ids of every document; the folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), load_vocabulary(os.path.join(folder, MODEL)))
