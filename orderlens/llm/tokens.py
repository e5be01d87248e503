"""Token counts of whole texts for byte-level BPE tokenizers.

No merge of such a tokenizer crosses a pre-token, so a text has as many tokens as its
pre-tokens together.  A sketch over the whole table finds the frequent pre-tokens; their lengths
are broadcast as one small table.  Each Python worker encodes the others when it first meets them
and remembers them, so no pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.textbytes import pieces

TOKENIZER = "byte_bpe_50k.json"
FREQUENT = 16384
TRACKED = 65536
LONGEST = 32
WORKER_ENTRIES = 1 << 19
SPAN = 1 << 18
LIMIT = 1024

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRE_TOKENS = regex.compile(PATTERN)
_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Blocks in which all versions of Unicode in use agree on letters, digits and spaces.
_SETTLED = regex.compile("[\0-՗ೠ-₎₠-ꟍ가-￿\U0001f000-\U0001faff]*+")


def spans(text: str, size: int = SPAN) -> Iterator[str]:
    """Cut a long text before single spaces, where a pre-token always starts."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter(dict):
    """Tokens per pre-token: frequent ones are given, others are encoded once and kept.

    At ``WORKER_ENTRIES`` entries the table starts again from the frequent ones.
    """

    def __init__(self, tokenizer: str, frequent: dict[str, int]) -> None:
        plan = json.loads(tokenizer)
        splitter = plan["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) or plan["normalizer"]:
            raise ValueError("only plain byte-level tokenizers can be counted by pre-token")
        if any(token[rule] for token in plan["added_tokens"] for rule in ("lstrip", "rstrip", "single_word")):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        super().__init__(frequent)
        self.frequent = frequent
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        special = sorted((token["content"] for token in plan["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= WORKER_ENTRIES:
            self.clear()
            self.update(self.frequent)
        n = len(self.library.encode(piece, add_special_tokens=False))
        if len(piece) <= LONGEST:
            self[piece] = n
        return n

    def pre_tokens(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return _PRE_TOKENS.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string inside it counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pre_tokens(span))) for part in parts for span in spans(part))


def frequent_pre_tokens(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """About the ``most`` frequent short pre-tokens of all texts, from sketches of bounded size.

    They only save work: counts are the same whichever pre-tokens are found.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("piece"))
    sketches = (
        found.where(F.length("piece") <= LONGEST)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(64)))
        .agg(F.expr(f"approx_top_k_accumulate(piece, {TRACKED})").alias("sketch"))
    )
    combined = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    found = combined.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})"))).collect()
    return [row["item"] for row in found]


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  Counts equal its library's, without
    tokens added around the text.  A missing or empty text has none.  Rows keep their id, also a
    repeated or missing one; other columns are not read.
    """
    counter = TokenCounter(tokenizer, {})
    table = {piece: counter[piece] for piece in frequent_pre_tokens(docs)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        if key not in _counters:  # kept for all later tasks of this worker
            _counters.clear()
            _counters[key] = TokenCounter(*shared.value)
        count = _counters[key].count
        for batch in pieces(batches):
            texts = pc.fill_null(batch.column("text"), "")
            columns = [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array([count(t.as_py()) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        counted = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
