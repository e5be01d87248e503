"""Fill-in-the-middle transformation of whole texts.

A text is cut at two of its line ends and its parts are reordered behind markers, so that a model
learns to fill a gap.  Lines are counted and found 8 bytes at a time: the UTF-8 bytes are viewed as
64-bit words, arithmetic marks the bytes that end a line, and the k-th mark is found from running
counts per word and a selection within one word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.textbytes import buffers, pieces

MARKERS = ("<P>", "<S>", "<M>")
SEED = 7
TRANSFORMED = 100
SUFFIX_FIRST = 50

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words; zeros fill up the last, and one more word follows."""
    padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of every byte that equals ``byte``."""
    x = words ^ (_ONES * np.uint64(byte))
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def continuation_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a code point."""
    return words & ~(words << _ONE) & _HIGH


class Marks:
    """Marked bytes with running counts, to count and find them."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.until = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        word, inside = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        later = np.bitwise_count(self.words[word] >> inside)
        return self.until[word] - later

    def find(self, rank: np.ndarray) -> np.ndarray:
        """The position of the marked byte that has ``rank`` marked ones before it."""
        word = np.searchsorted(self.until, rank, "right")
        bits = self.words[word]
        skip = rank - (self.until[word] - np.bitwise_count(bits))
        for step in range(7):  # a word holds 8 marks at most
            bits = np.where(skip > step, bits & (bits - _ONE), bits)
        return word * 8 + (np.bitwise_count((bits & -bits) - _ONE) >> 3)


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def fill_in_middle(
    docs: DataFrame,
    markers: Sequence[str] = MARKERS,
    seed: int = SEED,
    transformed: int = TRANSFORMED,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``n`` is the number of lines and ``markers`` announce prefix, suffix and middle.  The two cuts,
    the ``transformed`` percent of texts and the ``suffix_first`` percent of those in the order
    suffix, prefix, middle (``spm``, else ``psm``) follow from ``seed`` and the id alone.  A text that
    is missing, empty or holds a marker stays as it is (``plain``, no part sizes).  Repeated ids
    draw the same numbers, and a missing id counts as an empty one.  Other columns are not read.
    """
    p, s, m = (marker.encode() for marker in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, bounds = buffers(batch.column("text"))
            words = as_words(data)
            ends, inner = Marks(equal_bytes(words, 10)), Marks(continuation_bytes(words))
            starts, stops = bounds[:-1], bounds[1:]
            first = ends.before(starts)
            filled = stops > starts
            unended = filled.copy()
            unended[filled] = data[stops[filled] - 1] != 10
            n = ends.before(stops) - first + unended
            draws = np.array([_draws(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
            plain = ~filled | (draws[:, 2] % 100 >= transformed)
            for marker in markers:
                plain |= pc.fill_null(pc.match_substring(batch.column("text"), marker), False).to_numpy(zero_copy_only=False)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            at = np.where(cuts == 0, starts[:, None], stops[:, None])
            inside = (cuts > 0) & (cuts < n[:, None])
            at[inside] = ends.find((first[:, None] + cuts - 1)[inside]) + 1
            chars = [b - a - (inner.before(b) - inner.before(a)) for a, b in ((starts, at[:, 0]), (at[:, 0], at[:, 1]))]
            form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
            raw, output = data.tobytes(), []
            for kind, a, b, c, d in zip(form.tolist(), starts.tolist(), *at.T.tolist(), stops.tolist(), strict=True):
                prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                if kind == "plain":
                    output.append(raw[a:d])
                elif kind == "spm":
                    output.append(b"".join((s, suffix, p, prefix, m, middle)))
                else:
                    output.append(b"".join((p, prefix, s, suffix, m, middle)))
            columns = [batch.column("doc_id"), pa.array(n), pa.array(form), *(pa.array(c, mask=plain) for c in chars), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(f"\\Q{marker}\\E" for marker in markers))
    prefix, suffix = (F.when(form == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was transformed, with digests of the result and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digests = F.sha2("output", 256), F.sha2(restored(F.col("output"), F.col("form")), 256)
    return made.select(*made.columns[:-1], digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"))
