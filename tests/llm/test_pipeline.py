"""The staged corpus pipeline and the digest queries on small made-up documents."""

import hashlib
import os
import random
import re

import pytest
from orderlens.llm import chat, neardup, phrases, quality, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def say(rng, n):
    return " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 7))) for _ in range(n))


def prose(rng, n):
    return "\n".join(say(rng, 12).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad texts, a near copy, a passage in two texts and a text around a benchmark item."""
    rng = random.Random(1)
    rows = [(k, prose(rng, 6) if k % 4 else f"{say(rng, 1).upper()}!! " * 60) for k in range(300)]
    item, shared = say(rng, 20), prose(rng, 4)
    copied = rows[1][1].split(" ")
    copied[30] = "changed"
    rows += [(1001, " ".join(copied)), (1002, f"{prose(rng, 4)}\n{shared}"), (1003, f"{shared}\n{prose(rng, 4)}"), (1004, f"{prose(rng, 3)}\n{item}\n{prose(rng, 3)}"), (1005, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(rows), shared


def test_digests_of_what_is_kept(spark, corpus):
    folder, texts, shared = corpus
    found = {r.doc_id: r for r in suffixes.repeated_byte_digests(spark, folder).collect()}
    text = texts[1002].encode()
    cut = f"\n{shared}".encode() if texts[1003].startswith(shared) else b""
    assert found[2].kept_sha256 == hashlib.sha256(texts[2].encode()).hexdigest() and found[2].n_removed == 0
    assert found[1002].n_spans == 1 and found[1002].n_removed == len(cut) - 1
    assert found[1002].kept_sha256 == hashlib.sha256(text[: -(len(cut) - 1)]).hexdigest()
    words = {r.doc_id: r for r in phrases.repeated_word_digests(spark, folder).collect()}
    own = WORD.findall(texts[1002])[: -len(WORD.findall(shared))]
    assert words[1002].kept_sha256 == hashlib.sha256(" ".join(own).encode()).hexdigest()
    assert {r.doc_id: r.component_id for r in neardup.document_components(spark, folder).collect()}[1001] == 1


def test_digest_of_turns(spark):
    turns = [("User", "hello"), ("assistant", "hi </turn>")]
    messages = spark.createDataFrame([(5, k, 0, *t) for k, t in enumerate(turns)], "conv_id long, message long, copy long, role string, text string")
    (got,) = chat.conversation_digests(chat.format_messages(messages)).collect()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def test_quality_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [1, 1]
    assert quality.keep_good(docs, model).count() == 2 and quality.score_quality(docs.limit(0), model).count() == 0
