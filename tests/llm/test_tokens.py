"""Token counts against the tokenizer's own library. All texts are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from orderlens.llm import tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    pool = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "'s", "'ll", "the", " of", "Straße", "你好", "12", "½", "!!", "🙂", "՘", "\U00016ea0", "<|endoftext|>", "<|"]
    mixed = ["".join(rng.choice(pool) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "<|endoftext|>", "x" * 5000, "word " * 3000, "  \n  x" * 2000, *mixed, mixed[0]]


def test_counts_equal_the_library(spark, tokenizer, texts):
    library = Tokenizer.from_str(tokenizer)
    rows = [*enumerate(texts), (0, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_tokens int").repartition(3)
    got = sorted((r.doc_id is None, r.doc_id, r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, tokenizer).collect())
    want = sorted((i is None, i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows)
    assert got == want
    assert tokens.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_long_texts_are_cut_where_a_pre_token_starts(tokenizer, texts):
    library, counter = Tokenizer.from_str(tokenizer), tokens.TokenCounter(tokenizer, {})
    for text in filter(None, texts):
        parts = list(tokens.spans(text, size=7))
        assert "".join(parts) == text
        assert sum(len(library.encode(p, add_special_tokens=False)) for p in parts if "<" not in text) in (0, counter.count(text))


def test_pattern_splits_settled_characters_like_the_library(tokenizer):
    counter = tokens.TokenCounter(tokenizer, {})
    settled = [chr(c) for c in range(0x1FB00) if not 0xD800 <= c < 0xE000 and tokens._SETTLED.fullmatch(chr(c))]
    assert len(settled) > 50_000
    for k in range(0, len(settled), 2048):
        text = "".join(f"a{c}1{c}!{c}x " for c in settled[k : k + 2048])
        assert tokens._PRE_TOKENS.findall(text) == [text[a:b] for _, (a, b) in counter.library.pre_tokenizer.pre_tokenize_str(text)]


def test_worker_table_starts_again_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "WORKER_ENTRIES", 3)
    counter = tokens.TokenCounter(tokenizer, {" the": 1})
    assert counter.count("a b c d e the the") == 7
    assert len(counter) <= 3 and counter[" the"] == 1


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        tokens.TokenCounter(file.read(), {})
