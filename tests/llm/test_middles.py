"""The fill-in-the-middle transformation against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import middles


def plain_version(doc_id, text, transformed=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= transformed:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def some_rows():
    rng = random.Random(2)
    pool = ["\n", "\n", "\n\n", "word", " é", "漢字", "🙂", "<", "P>", "<S", "\r\n", " ", "\0", "\\E", "$1", "\x8a"]
    rows = [(k, "".join(rng.choice(pool) for _ in range(rng.randint(0, 40)))) for k in range(400)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "one line"), (504, "a <M> inside\n"), (505, "long line\n" * 30_000), (3, "same id\nagain\n"), (None, "no\nid\n")]
    return [*rows, rows[0], (506, "x" * 300_000)]


def test_texts_are_transformed_as_the_plain_version_does(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, output string").repartition(3)
    key = lambda r: tuple((v is not None, v) for v in r)
    for share in (100, 40):
        made = middles.fill_in_middle(docs, transformed=share)
        assert sorted((tuple(r) for r in made.collect()), key=key) == sorted((plain_version(*r, share) for r in rows), key=key)
    texts = made.withColumn("back", middles.restored(F.col("output"), F.col("form"))).select("doc_id", "back").collect()
    assert sorted((tuple(r) for r in texts), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert middles.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_are_counted_and_found_like_bytes():
    rng = np.random.default_rng(3)
    for size in (0, 1, 7, 8, 9, 500):
        data = rng.choice(np.array([10, 11, 9, 138, 128, 0, 255], np.uint8), size)
        marks = middles.Marks(middles.equal_bytes(middles.as_words(data), 10))
        at = np.flatnonzero(data == 10)
        assert marks.find(np.arange(len(at))).tolist() == at.tolist()
        assert marks.before(np.arange(size + 1)).tolist() == [int((data[:k] == 10).sum()) for k in range(size + 1)]
        inner = middles.Marks(middles.continuation_bytes(middles.as_words(data)))
        assert inner.before(np.array([size]))[0] == ((data & 0xC0) == 0x80).sum()
