"""Text probability from online logistic mixing of hashed-context predictors.

A text is a sequence of lower-case words and one end.  The million most common words are short
strings of bits by their rank; any other is an escape bit and a smoothed share of the rest, but
counts as a context like all words.  Three predictors estimate every bit, from the bits before it alone
and together with the previous word or the previous two.  Their log-odds are summed with weights
that depend on how much each predictor has seen and on whether the last four words occur elsewhere,
as in copied text.  The weights are learnt online, and a last adaptive table corrects what the mix
gets systematically wrong.

What the predictors have seen is never held in one place.  Words meet the words that follow the same
previous word in one part; the number of parts grows with the corpus.  A part counts its contexts,
learns the weights from its training words and returns the probability of each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import settle
from orderlens.llm.textbytes import buffers, mix, pieces, words

DIGITS = 20
KNOWN = (1 << DIGITS) - 1
WIDTH = DIGITS + 5
PART_BYTES = 4 << 20
FREQUENT = 1 << 18
BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 16
_END = np.uint64(0x2545F4914F6CDD1D)
GATES = 50
_LEVELS = np.array([0, 1, 1, 2, 2, 2, 2, 2, 3] + [3] * 23 + [4], np.int32)


class Words(NamedTuple):
    """Counts and ranks of common words by sorted hash, and sums over all words.

    ``below[r]`` counts the training words with a rank below r; ``rest`` is the smoothed number of
    words without a rank.
    """

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    below: np.ndarray
    total: int
    distinct: int
    rest: float

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The position of each token, or -1."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, -1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after each text, and where each text starts."""
    found = words(texts, lower=True)
    return np.insert(found.hashes, found.first[1:], _END), found.first[:-1] + np.arange(len(texts))


def rank_codes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each rank, filled up with zeros to ``WIDTH``, and how many there are.

    Five bits of magnitude and the digits of the rank; words without a rank are five ones.
    """
    number = np.minimum(ranks, KNOWN - 1) + 1
    size = np.frexp(number)[1].astype(np.int64) - 1
    codes = size << DIGITS | (number - (1 << size)) << DIGITS - size
    return np.where(ranks < KNOWN, codes, 31 << DIGITS), np.where(ranks < KNOWN, 5 + size, 5)


def _words_below(codes: np.ndarray, known: Words) -> np.ndarray:
    """How many training words have bits that come before ``codes``."""
    size = np.minimum(codes >> DIGITS, DIGITS)
    number = (1 << size) + ((codes & KNOWN) >> DIGITS - size)
    return known.below[np.minimum(number, len(known.below)) - 1]


def _bit_counts(keys: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bit of the codes: how often it was 0 and 1 in the same context after the same bits.

    ``keys`` are sorted and end in the code, so equal beginnings lie side by side.  Codes that have
    ended are left out.
    """
    sums = np.zeros(len(times) + 1, times.dtype)
    np.cumsum(times, out=sums[1:])
    context = np.flatnonzero(np.diff(keys >> np.uint64(WIDTH), prepend=~keys[:1]) != 0).astype(np.int32)
    length = np.diff(context, append=np.int32(len(keys)))
    first, last = np.repeat(context, length), np.repeat(context + length, length)
    at = np.arange(len(keys), dtype=np.int32)
    for depth in range(WIDTH):
        live = sizes[at] > depth
        if not live.all():
            at, first, last = at[live], first[live], last[live]
        one = (keys & np.uint64(1 << WIDTH - 1 - depth)) != 0
        zeros = np.zeros(len(keys) + 1, np.int32)
        np.cumsum(~one, out=zeros[1:])
        middle = first + zeros[last] - zeros[first]
        left, centre, right = sums[first], sums[middle], sums[last]
        yield centre - left, right - centre
        one = one[at]
        first, last = np.where(one, middle, first), np.where(one, last, middle)


class BitMixer:
    """Mixes the predictions of one bit position."""

    def __init__(self) -> None:
        self.weights = np.tile(np.array([0.4, 0.4, 0.3], np.float32), (GATES, 1))
        self.final = np.zeros(50, np.float32)

    @staticmethod
    def inputs(seen: list[tuple[np.ndarray, np.ndarray]], copied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each predictor, and the gate: how much the two longer contexts have seen, and ``copied``."""
        few = np.float32(0.4)
        odds = [np.log((ones.astype(np.float32) + few) / (zeros.astype(np.float32) + few)) for zeros, ones in seen]
        levels = [_LEVELS[np.minimum(zeros + ones, 32)] for zeros, ones in seen[1:]]
        return np.stack(odds), levels[0] * 5 + levels[1] + copied * 25

    def odds(self, values: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(np.take(w, gate) * v for w, v in zip(self.weights.T.copy(), values, strict=True)), -11.9, 11.9)

    def learn(self, seen: list[tuple[np.ndarray, np.ndarray]], copied: np.ndarray, bit: np.ndarray, times: np.ndarray, batch: int = 1 << 15) -> None:
        """Learn online, each bit left out of the counts that predict it."""
        values, gate = self.inputs([(zeros - ~bit, ones - bit) for zeros, ones in seen], copied)
        energy, times = np.ones(GATES), times.astype(np.float32)
        odds = np.zeros(len(bit), np.float32)
        for a in range(0, len(bit), batch):
            x, g, n = values[:, a : a + batch], gate[a : a + batch], times[a : a + batch]
            odds[a : a + batch] = guess = self.odds(x, g)
            missed = n * (bit[a : a + batch] - 1 / (1 + np.exp(-guess)))
            energy = 0.9 * energy + np.bincount(g, n * (x**2).sum(axis=0) / 4, GATES)
            self.weights += np.stack([np.bincount(g, missed * v, GATES) for v in x], axis=1) / (energy[:, None] + 10)
        cell = (2 * odds + 24.5).astype(np.int64)
        hits, n, expected = (np.bincount(cell, times * v, 50) for v in (bit, 1, 1 / (1 + np.exp(-odds))))
        self.final = (np.log((hits + 5) / (expected + 5)) - np.log((n - hits + 5) / (n - expected + 5))).astype(np.float32)

    def log_probability(self, seen: list[tuple[np.ndarray, np.ndarray]], copied: np.ndarray, bit: np.ndarray) -> np.ndarray:
        odds = self.odds(*self.inputs(seen, copied))
        odds += self.final[(2 * odds + 24.5).astype(np.int64)]
        return -np.log1p(np.exp(np.where(bit, -odds, odds)))


def code_log10(one: np.ndarray, two: np.ndarray, four: np.ndarray, ranks: np.ndarray, train: np.ndarray, known: Words) -> np.ndarray:
    """The log10 probability of each rank after its contexts of one, two and four words.

    Contexts are hashes of 32 bits; of the one of four words, 8 bits tell apart what comes before the
    same two words.  ``train`` marks the words to learn from.  Equal cases are
    worked out once.
    """
    codes, sizes = rank_codes(ranks)
    _, place = np.unique(two.astype(np.uint64) << np.uint64(8) | four, return_inverse=True)
    others = np.bincount(place, train)[place]
    copied = (others > 0).astype(np.uint64) << np.uint64(1) | (others > train)
    case = (two.astype(np.uint64) << np.uint64(WIDTH) | codes.astype(np.uint64)) << np.uint64(2) | copied
    kinds, first, which = np.unique(case, return_index=True, return_inverse=True)
    times = np.bincount(which, train, len(kinds)).astype(np.int32)
    codes, sizes, copied = codes[first], sizes[first].astype(np.int8), (kinds & np.uint64(3)).astype(np.int32)
    longer = kinds >> np.uint64(2)
    shorter = one[first].astype(np.uint64) << np.uint64(WIDTH) | codes.astype(np.uint64)
    order = np.argsort(shorter)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    total = np.zeros(len(kinds), np.float32)
    by_one, by_two = _bit_counts(shorter[order], sizes[order], times[order]), _bit_counts(longer, sizes, times)
    at = np.arange(len(kinds))
    left, right = np.zeros(len(kinds), np.int64), np.full(len(kinds), known.total)  # training words before and up to the end of the same bits
    for depth in range(int(sizes.max(initial=0))):
        live = sizes[at] > depth
        if not live.all():
            rank = np.cumsum(sizes[order] > depth, dtype=np.int32) - 1
            at, left, right = at[live], left[live], right[live]
            place[order] = rank
        half = 1 << WIDTH - 1 - depth
        bit = (codes[at] & half) > 0
        middle = _words_below((codes[at] & -2 * half) + half, known)
        seen = [(middle - left, right - middle), tuple(c[place[at]] for c in next(by_one)), next(by_two)]
        mixer = BitMixer()
        own = times[at] > 0
        mixer.learn([(zeros[own], ones[own]) for zeros, ones in seen], copied[at[own]] & 1, bit[own], times[at[own]])
        total[at] += mixer.log_probability(seen, copied[at] >> 1, bit)
        left, right = np.where(bit, middle, left), np.where(bit, right, middle)
    return (total / np.log(10))[which]


def held_out(doc_id: str) -> Column:
    """A tenth of all documents, by a checksum of the id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def fold() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([hashes, *waiting])
        times = np.concatenate([counts, np.ones(len(every) - len(hashes), np.int64)])
        order = np.argsort(every)
        every, first = every[order], np.flatnonzero(np.append(True, np.diff(every[order]) != 0)[: len(order)])
        return every[first], np.add.reduceat(times[order], first) if len(first) else counts

    for batch in pieces(batches):
        waiting.append(tokens(batch.column("text"))[0])
        if sum(map(len, waiting)) > 1 << 20:
            hashes, counts = fold()
            waiting = []
            if len(hashes) > 1 << 21:  # bounded memory; the rest is summed after the shuffle
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["word", "n"])
                hashes, counts = hashes[:0], counts[:0]
    hashes, counts = fold()
    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _common_words(counts: DataFrame) -> Words:
    """All words above the lowest count that keeps the table within ``KNOWN`` words."""
    bucket = F.floor(F.log2("n") * 4)
    steps = counts.groupBy(bucket.alias("b")).agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("b")).collect()
    total, distinct = sum(s.n for s in steps), sum(s.k for s in steps)
    least, held = None, 0
    for step in steps:
        held += step.k
        if held > KNOWN:
            break
        least = step.least
    chosen = counts.where(F.col("n") >= least).toArrow() if least is not None else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    hashes, n = chosen["word"].to_numpy().view(np.uint64), chosen["n"].to_numpy()
    order = np.lexsort((hashes, -n))
    ranks = np.empty(len(n), np.int64)
    ranks[order] = np.arange(len(n))
    below = np.append(0, np.cumsum(n[order]))
    by_hash = np.argsort(hashes)
    rest = total - int(below[-1]) + 0.1 * (distinct - len(n) + 1)
    return Words(hashes[by_hash], n[by_hash], ranks[by_hash], below, total, distinct, rest)


def _pack(columns: list[tuple[np.ndarray, int]], bounds: np.ndarray) -> pa.Array:
    """One compressed value per range: whole numbers in the given number of bytes, byte by byte."""
    planes = np.concatenate([c.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :size].T for c, size in columns])
    codec = pa.Codec("zstd", 1)
    return pa.array([codec.compress(planes[:, a:b].tobytes(), asbytes=True) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())


def _unpack(packed: pa.ChunkedArray, counts: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The columns of all ranges end to end; ``counts`` are the lengths of the ranges."""
    codec, width = pa.Codec("zstd"), sum(sizes)
    ranges = [np.frombuffer(codec.decompress(x, n * width, asbytes=True), np.uint8).reshape(width, n) for x, n in zip(packed.to_pylist(), counts.tolist(), strict=True)]
    planes, columns = np.concatenate(ranges, axis=1), []
    for start, size in zip(np.cumsum([0, *sizes]).tolist(), sizes, strict=False):
        wide = np.zeros((planes.shape[1], 4), np.uint8)
        wide[:, :size] = planes[start : start + size].T
        columns.append(wide.view("<u4").ravel())
    return columns


def _pack_scores(doc: np.ndarray, score: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One compressed value per range: its scores in half precision, by document.

    In this order the documents are small steps, which take a fraction of the space.
    """
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts)
    rows |= doc.astype(np.uint64) << np.uint64(16)
    rows |= score.astype(np.float16).view(np.uint16)
    rows.sort()
    starts = np.cumsum(np.append(0, counts))
    doc = (rows >> np.uint64(16)).astype(np.uint16)
    return _pack([(rows.astype(np.uint16), 2), (doc - _before(doc, starts[:-1], 0), 2)], starts)


def _unpack_scores(packed: pa.ChunkedArray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document and the score of each word of all ranges."""
    score, step = _unpack(packed, counts, [2, 2])
    reached = np.append(0, np.cumsum(step, dtype=np.int64))
    doc = reached[1:] - np.repeat(reached[np.cumsum(counts) - counts], counts)
    return doc, score.astype(np.uint16).view(np.float16)


def _before(values: np.ndarray, starts: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """The value of the word before each word; ``end`` before the first of a text."""
    found = np.append(np.asarray([end], values.dtype), values[:-1])
    found[starts] = end
    return found


def _spread(one: np.ndarray, two: np.ndarray, often: tuple[np.ndarray, np.ndarray], doc: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word, chosen by the word before it.

    What follows a frequent word is split by the word before that, and if that one is frequent as
    well, by document.  Each share then still holds about ``FREQUENT`` words to learn from.
    """
    split, other = (np.maximum(n, 0).astype(np.uint64) // np.uint64(FREQUENT) + np.uint64(1) for n in often)
    mark = mix(one) + mix(two) % split * np.uint64(0x9E3779B97F4A7C15) + mix(doc) % np.minimum(split, other) * np.uint64(0xD6E8FEB86659FD93)
    return (mix(mark) % np.uint64(parts)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], known: Words, parts: int) -> Iterator[pa.RecordBatch]:
    """Deal the words of some documents out to parts; the first row also says what the documents are."""
    task, count = TaskContext.get().partitionId(), 0
    common = known.find(np.array([_END]))[0]
    ends = int(known.counts[common]) if common >= 0 else 0
    small = (b.slice(k, BLOCK_ROWS) for b in batches for k in range(0, len(b), BLOCK_ROWS))
    for batch in pieces(small, size=BLOCK_BYTES):
        found, starts = tokens(batch.column("text"))
        at = known.find(found)
        n = np.where(at >= 0, known.counts[at] if len(known.counts) else 0, 0)
        ranks = np.where(at >= 0, known.ranks[at] if len(known.ranks) else 0, KNOWN)
        sizes = np.diff(np.append(starts, len(found)))
        doc = np.repeat(np.arange(len(sizes)), sizes)

        frequency = np.where(at >= 0, np.log10(n + 0.1), 0)
        rare = np.flatnonzero(at < 0)
        about = pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(np.add.reduceat((at >= 0).astype(np.int64), starts)),
                pa.array(np.diff(buffers(batch.column("text"))[1])),
                pa.array(np.add.reduceat(frequency, starts) - sizes * np.log10(known.total + 0.1 * (known.distinct + 1))),
                pa.array(np.add.reduceat((at < 0) * -np.log10(known.rest), starts)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(starts, len(found))).astype(np.int32)), pa.array(found[rare].view(np.int64))),
            ],
            names=["doc_id", "n_tokens", "n_known", "n_bytes", "base_score", "score", "rare"],
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, about.schema) as stream:
            stream.write_batch(about)

        one = _before(found, starts, _END)
        two = _before(one, starts, _END)
        often = _before(n, starts, ends)
        block = task << 32 | count
        part = _spread(one, two, (often, _before(often, starts, ends)), (doc + (block << 16)).astype(np.uint64), parts)
        three = _before(two, starts, _END)
        four = mix(three + mix(_before(three, starts, _END)))
        one, two, four = (mix(h) >> np.uint64(32) for h in (one, two, four))
        order = np.argsort(part << 40 | (one >> np.uint64(8)).astype(np.int64) << 16 | doc)
        part = part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.append(first, len(part))
        ranks |= batch.column("learn").to_numpy(zero_copy_only=False)[doc].astype(np.int64) << DIGITS
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part[first]),
                pa.array(np.full(len(first), block)),
                pa.array(np.diff(bounds), pa.int32()),
                _pack([(one[order], 4), (two[order], 3), (four[order], 1), (ranks[order], 3)], bounds),
                _pack([(doc[order], 2)], bounds),
                pa.array([sink.getvalue().to_pybytes(), *[None] * (len(first) - 1)], pa.binary()),
            ],
            names=["part", "block", "n", "words", "doc", "about"],
        )
        count += 1


def _gather(block: pa.Table) -> pa.Table:
    """Add up the words of each document of a block."""
    (about,) = (x for x in block["about"].to_pylist() if x is not None)
    docs = pa.ipc.open_stream(about).read_all()
    n = block["n"].to_numpy()
    sums = np.bincount(*_unpack_scores(block["score"], n), len(docs))
    return docs.set_column(docs.schema.get_field_index("score"), "score", pa.array(docs["score"].to_numpy() + sums))


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every text with a model learnt from the rows where ``learn_from`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (a smoothed word frequency model) and ``score`` (the mixed model), both log10
    probabilities of the whole text, and ``bits_per_byte`` of the latter (null without any bytes).
    A missing or empty text is just an end.  Counts, contexts and weights come from the whole
    training share.
    """
    learn = F.coalesce(learn_from, F.lit(False)).alias("learn")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn)
    counts = settle(texts.where("learn").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    known = _common_words(counts)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, shared.value, parts)

    def score(part: pa.Table) -> pa.Table:
        n = part["n"].to_numpy()
        one, two, four, ranks = _unpack(part["words"], n, [4, 3, 1, 3])
        two = (mix(one.astype(np.uint64) << np.uint64(32) | two) >> np.uint64(32)).astype(np.uint32)
        found = code_log10(one, two, four, ranks.astype(np.int64) & KNOWN, ranks >> DIGITS, shared.value)
        (doc,) = _unpack(part["doc"], n, [2])
        return pa.table([part["block"], part["n"], _pack_scores(doc, found, n), part["about"]], names=["block", "n", "score", "about"])

    dealt = texts.mapInArrow(deal, "part long, block long, n int, words binary, doc binary, about binary")
    mixed = dealt.groupBy("part").applyInArrow(score, "block long, n int, score binary, about binary")
    scored = mixed.groupBy("block").applyInArrow(
        _gather, "doc_id long, n_tokens long, n_known long, n_bytes long, base_score double, score double, rare array<long>"
    )
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()))
    extra = (  # words outside the common table are looked up by a join
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1).cast("double"))).alias("extra"))
    )
    score_sum = F.col("score") + F.coalesce("extra", F.lit(0.0))
    return scored.join(extra, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("extra", F.lit(0.0))).alias("base_score"),
        score_sum.alias("score"),
        F.when(F.col("n_bytes") > 0, -score_sum * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document, learnt from all but the held-out tenth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, ~held_out("doc_id")).withColumn("held_out", held_out("doc_id"))
