"""The mixed word model: context counts against brute force, held-out texts, proper probabilities.

All texts are made up for the tests.
"""

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import scoring


def known_words(counts):
    n = np.array(sorted(counts, reverse=True))
    hashes = np.arange(1, len(n) + 1).astype(np.uint64)
    return scoring.Words(hashes, n, np.arange(len(n)), np.append(0, np.cumsum(n)), int(n.sum()) + 5, len(n) + 3, 5.3)


def bits(rank):
    code, size = (int(x[0]) for x in scoring.rank_codes(np.array([rank])))
    return f"{code:0{scoring.WIDTH}b}"[:size]


def test_no_code_begins_another():
    codes = sorted(bits(r) for r in [*range(300), 65535, scoring.KNOWN - 1, scoring.KNOWN])
    assert not any(b.startswith(a) for a, b in zip(codes, codes[1:], strict=False))


def test_bit_counts_equal_brute_force():
    rng = random.Random(4)
    words = sorted((rng.randrange(5), rng.randrange(9)) for _ in range(200))
    times = np.array([rng.choice([0, 1, 3 << 31]) for _ in words])  # counts pass 32 bits
    codes = scoring.rank_codes(np.array([r for _, r in words]))[0]
    keys = np.array([c for c, _ in words], np.uint64) << np.uint64(scoring.WIDTH) | codes.astype(np.uint64)
    order = np.argsort(keys)
    contexts, texts = [words[k][0] for k in order], [f"{codes[k]:0{scoring.WIDTH}b}" for k in order]
    want = collections.Counter()
    for c, text, n in zip(contexts, texts, times.tolist(), strict=True):
        for depth in range(scoring.WIDTH):
            want[c, text[: depth + 1]] += n
    sizes = scoring.rank_codes(np.array([words[k][1] for k in order]))[1]
    for depth, (zeros, ones) in enumerate(scoring._bit_counts(keys[order], sizes, times)):
        live = [(c, t[:depth]) for c, t, size in zip(contexts, texts, sizes, strict=True) if size > depth]
        assert zeros.tolist() == [want[c, t + "0"] for c, t in live]
        assert ones.tolist() == [want[c, t + "1"] for c, t in live]


def test_probabilities_of_all_words_add_up_to_one():
    rng = np.random.default_rng(2)
    known = known_words([40, 20, 9, 9, 5, 2, 1])  # codes of up to 3 digits: ranks 0 to 6 fill the tree below a magnitude of 3
    seen, ranks = rng.integers(0, 3, 500), rng.integers(0, 7, 500)
    every = np.append(np.arange(7), scoring.KNOWN)
    one = np.append(seen, np.ones(8)).astype(np.uint32)
    four = np.append(rng.integers(0, 200, 500), np.full(8, 255)).astype(np.uint32)  # all eight words follow the same ones
    found = scoring.code_log10(one, one, four, np.append(ranks, every), np.arange(508) < 500, known)
    assert 0.9 < (10 ** found[500:]).sum() <= 1  # what is missing belongs to ranks that no word has


def test_held_out_texts_are_likelier_than_by_frequency(spark):
    rng = random.Random(8)
    after = {w: [f"w{rng.randrange(300)}" for _ in range(4)] for w in (f"w{k}" for k in range(300))}

    def text():
        words = [f"w{rng.randrange(300)}"]
        while len(words) < 200:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)

    rows = [(k, text()) for k in range(300)] + [(7, None), (7, None), (None, "w1 w2"), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clashes"))
    got = scoring.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(k) for k, _ in rows)
    fresh = [r for r in got if r.n_tokens == 201 and r.doc_id % 5 == 0]
    assert len(fresh) == 60 and all(r.score > 0.7 * r.base_score for r in fresh)
    assert all(r.bits_per_byte == pytest.approx(-r.score * np.log2(10) / len(rows[r.doc_id][1])) for r in fresh)
    assert {r.bits_per_byte for r in got if r.n_tokens == 1} == {None}


def test_frequent_contexts_are_dealt_to_several_parts():
    n = 1 << 16
    one = np.full(n, 7, np.uint64)
    often = np.full(n, scoring.FREQUENT * 40)
    same = scoring._spread(one, one, (often, often), np.arange(n).astype(np.uint64), 64)
    assert np.bincount(same, minlength=64).max() < n / 8
    rare = scoring._spread(one, one, (often // 50, often), np.arange(n).astype(np.uint64), 64)
    assert len(set(rare.tolist())) == 1


def test_scores_travel_by_document_in_little_space():
    rng = np.random.default_rng(6)
    counts = rng.integers(1, 6000, 20)
    doc = np.concatenate([rng.integers(0, 500, n) for n in counts])
    score = -rng.gamma(2, 1.2, counts.sum())
    packed = scoring._pack_scores(doc, score, counts)
    assert packed.nbytes < 2.2 * counts.sum()  # the scores alone are two bytes each
    got_doc, got = scoring._unpack_scores(pa.chunked_array([packed]), counts)
    block = np.repeat(np.arange(20), counts) * 500
    assert np.array_equal(np.bincount(block + got_doc, got, 10000), np.bincount(block + doc, score.astype(np.float16), 10000))
