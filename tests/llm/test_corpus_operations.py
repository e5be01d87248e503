"""Each operation against a brute-force version, an exact round trip or held-out accuracy.

All texts, pages and chats are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from orderlens.llm import chat, decontamination, extraction, neardup, phrases, quality, repeats, scoring, subwords, suffixes, topk

DOC = "doc_id long, text string, spans int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def say(rng, n, letters="abcdefghijkl"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd white space, missing and long texts."""
    rng = random.Random(3)
    base, shared = say(rng, 120), say(rng, 60)
    found = [None, "", " \n\t", "one two", "One  TWO\n", "é " * 300, "x" * 700, base, base, base.upper()]
    for k in range(25):
        words = base.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "zz" + str(k)
        found.append(" ".join(words))
        found.append(f"{say(rng, rng.randint(0, 90))}\n{shared if k % 3 else shared[50:]} {say(rng, rng.randint(0, 30))}")
    return dict(enumerate(found)) | {900: say(rng, 5000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1) for k, t in texts.items()], DOC).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def repeated(units, size):
    """Which units lie in a window that occurs more than once."""
    times = collections.Counter(u[i : i + size] for u in units.values() for i in range(len(u) - size + 1))
    marks = {}
    for key, u in units.items():
        marks[key] = [False] * len(u)
        for i in range(len(u) - size + 1):
            if times[u[i : i + size]] > 1:
                marks[key][i : i + size] = [True] * size
    return marks


def covered(found, units):
    marks = {key: [False] * len(u) for key, u in units.items()}
    for row in found.collect():
        for a, b in row.spans:
            marks[row.doc_id][a:b] = [True] * (b - a)
    return marks


def test_repeated_bytes(docs, texts, nothing):
    units = {k: (t or "").encode() for k, t in texts.items()}
    want = repeated(units, 200)
    assert covered(suffixes.repeated_bytes(docs), units) == want
    cut = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert len(cut) == len(texts) and cut[0].text is None and cut[900].spans == 1
    kept = bytes(b for b, gone in zip(units[11], want[11], strict=True) if not gone)
    assert cut[11].text == kept.decode()
    assert suffixes.remove_repeated_bytes(nothing).count() == 0


def test_repeated_words(docs, texts, nothing):
    units = {k: tuple(WORD.findall(t or "")) for k, t in texts.items()}
    assert covered(phrases.repeated_words(docs), units) == repeated(units, 35)
    assert phrases.repeated_words(nothing).count() == 0


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcabcyabc"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    found = suffixes.maximal_repeats([text[i:] for i in order], [text[i - 1] if i else -1 for i in order])
    got = {(text[order[a] :][:n], b - a + 1) for n, a, b in found if n}
    assert got == {(b"abc", 3)}


def test_near_duplicates(docs, texts, nothing):
    sets = {}
    for k, t in texts.items():
        w = [x.lower() for x in WORD.findall(t or "")]
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    got = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == root
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert neardup.near_duplicates(nothing).count() == 0


def test_near_duplicates_among_many_variants(spark):
    rng = random.Random(12)
    base, texts = say(rng, 200).split(), []
    for _ in range(600):
        words = list(base)
        for at in rng.sample(range(200), 5):
            words[at] = say(rng, 1, "mnopqrst")
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(196)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root[:], 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_overlaps_of_rare_and_common_values():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.zipf(1.3, 60) % 5000).astype(np.uint64) for _ in range(90)]
    want = [[len(np.intersect1d(a, b)) if j > i else 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert neardup._overlaps(sets, rare=8, width=16).tolist() == want


def test_exact_top_k(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(0, 0.3, (300, 6)), 2)
    values[50:90] = values[50]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in topk.exact_top_k(vectors, vectors.where("vec_id % 10 = 0")).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(values * 256).astype(int)
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        assert got[q] == [(k, scores[k]) for k in sorted(set(range(300)) - {q}, key=lambda k: (-scores[k], k))[:5]]
    few = vectors.where("vec_id in (1, 2)")
    assert topk.exact_top_k(few, few).count() == 2


def test_chat_events_fold_and_render_reversibly(spark):
    tricky = "\\### User: </turn>\\"
    events = [
        (1, 0, 0, 0, "message", "user", "typo"), (1, 0, 0, 1, "edit", None, tricky), (1, 1, 0, 0, "message", "assistant", "draft"),
        (1, 1, 0, 1, "regenerate", None, None), (1, 1, 0, 2, "delta", None, "fin"), (1, 1, 0, 3, "delta", None, tricky), (2, 0, 0, 0, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, copy long, seq long, kind string, role string, text string")
    formatted = chat.format_messages(chat.fold_events(log.orderBy(F.desc("seq"))))
    whole = "".join(r.formatted for r in formatted.where("conv_id = 1").orderBy("message").collect())
    assert chat.parse(whole) == [("user", tricky), ("assistant", "fin" + tricky)]
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert got[1].loss_sha256 == hashlib.sha256(("fin" + tricky).encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].formatted_chars, got[2].n_turns) == (2, 3 + len(tricky), len(whole), 1)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for k in range(400):
        good = k % 4 > 0
        line = lambda: say(rng, 12).capitalize() + "." if good else f"{say(rng, 1).upper()}!! " * 9
        rows.append((k, "\n".join(line() for _ in range(rng.randint(1, 6))), int(good)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality"))
    scored = quality.score_quality(table, model).join(table, "doc_id").where(quality.held_out("doc_id")).where("quality is not null").collect()
    assert len(scored) > 50 and np.mean([(r.score >= 0.7) == bool(r.quality) for r in scored]) > 0.97
    assert quality.score_quality(table, model).where("score between 0 and 1").count() == 402


@pytest.fixture(scope="module")
def extract():
    return extraction.MainText(extraction.fit_extractor(extraction.labelled_pages()))


def test_main_text(extract):
    page = """<body><nav><a href=1>Home</a></nav><article><h1>Title &amp; more</h1><p>First   <b>bold</b>
    text.<p>Second text.<script>no()</script></article><div class="comments"><p>I disagree.</p></div><footer>&copy; us</footer>"""
    assert extract([None, page, "", "<script>x</script>"]) == ["", "Title & more\n\nFirst bold text.\n\nSecond text.", "", ""]


def test_main_text_without_end_of_head(extract):
    article = "<article><h1>Title</h1><p>First text of some length.</p></article>"
    for start in ("<head><title>Name</title><body>", "<head><meta charset=utf-8><noscript><p>no</p></noscript>", "<head><title>Name</title></head>"):
        assert extract([f"<html>{start}{article}"]) == ["Title\n\nFirst text of some length."]
    assert [b[0] for b in extraction.blocks("<head><title>Name</title> Plain text")] == ["Plain text"]


def test_hint_after_many_class_names():
    page = '<div class="{}sidebar"><p>Text</p></div>'
    assert extraction.blocks(page.format("xyz " * 100)) == extraction.blocks(page.format(""))


def test_benchmark_items(spark, nothing):
    rng = random.Random(4)
    items = [say(rng, n) for n in (5, 20, 40, 59)]
    edited = items[3].split()
    edited[30] = "changed"
    texts = ["x " + items[0], say(rng, 50) + "\n" + items[1].upper().replace(" ", "  ") + " end", items[2][: len(items[2]) // 2], " ".join(edited), None, "", say(rng, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (3, 3)}
    assert got[1, 1].start == 50 and got[1, 1].similarity == 1 and 0.75 <= got[3, 3].similarity < 1
    assert decontamination.find_benchmark_items(nothing, benchmark).count() == 0


def test_benchmark_items_at_the_edge_of_similarity(spark):
    rng = random.Random(9)
    items = [say(rng, 39) for _ in range(400)]
    # 5 of 35 shingles differ, which leaves 30 of 40
    texts = [" ".join(item.split()[:34]) + " " + say(rng, 5, "mnopqrst") for item in items]
    docs, benchmark = (spark.createDataFrame(list(enumerate(t)), f"{key} long, text string") for t, key in ((texts, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id, r.start, r.similarity) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert got == {(k, k, 0, 0.75) for k in range(400)}


def test_word_scores(docs, texts, nothing):
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {k: [*WORD.findall((t or "").translate(fold)), None] for k, t in texts.items()}
    counts = collections.Counter(w for k, t in tokens.items() if k % 5 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for k, t in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
    assert scoring.score_texts(nothing, F.lit(True)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_subwords_decode_to_the_same_text(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    vocabulary, model = subwords.load_vocabulary(path), SentencePieceProcessor(model_file=path)
    once, again = ({r.doc_id: r for r in subwords.encode_texts(d, vocabulary).collect()} for d in (docs, docs.repartition(1)))
    for k, text in texts.items():
        assert once[k].lossless and model.decode(once[k].ids) == (text or "")
        assert once[k].ids == again[k].ids
    assert once[8].ids != once[7].ids  # equal texts, different rows


@pytest.mark.parametrize(
    "layout",
    [
        '<body class="has-sidebar"><article>{}</article>',
        '<body class="search-enabled"><article>{}</article>',
        '<div class="no-ads"><article>{}</article></div>',
        "<form><article>{}</article></form>",
        '<article class="post info">{}</article>',
    ],
)
@pytest.mark.parametrize("comments", [0, 12, 40])
def test_names_around_an_article_do_not_hide_it(extract, layout, comments):
    article = "<h1>A title</h1><p>First text of the article, with some length.</p><p>Second text, which is a little longer than the first.</p>"
    after = '<div class="comments">' + "<p>I think that this is not quite right, but thanks.</p>" * comments + "</div>" if comments else ""
    page = f'<nav><a href="/">Home</a></nav>{layout.format(article)}{after}<footer>© 2024 Nobody</footer>'
    want = "A title\n\nFirst text of the article, with some length.\n\nSecond text, which is a little longer than the first."
    assert extract([page]) == [want]


def test_roles_are_read_back_as_written():
    for role in ("user", "User", "USER", "Assistant", "assistant", "a: b", "\\User", "", "Tool</turn>", "tOOL"):
        for text in ("", "x", "\\### User: </turn>\n"):
            assert chat.parse(chat.render(role, text)[0]) == [(role, text)]


def test_benchmark_items_equal_brute_force(spark):
    """Every window of an item's length, for items that were reordered, cut into or given new ends."""
    rng = random.Random(10)
    items = [say(rng, n).split() for n in (5, 9, 11, 12, 18, 25, 40, 40, 47, 59) for _ in range(4)]
    texts = []
    for item in items:
        half, edge = len(item) // 2, max(1, (len(item) - 4) // 7)
        changed = list(item)
        changed[half] = "new"
        for words in (item, item[half:] + item[:half], item[:-edge] + say(rng, edge).split(), say(rng, edge).split() + item[edge:], changed, item * 2):
            texts.append(say(rng, rng.randint(0, 9)).split() + words + say(rng, rng.randint(0, 9)).split())
    shingles = lambda w: collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            known = shingles(item)
            for at in range(len(text) - len(item) + 1):
                window = shingles(text[at : at + len(item)])
                similarity = (window & known).total() / (window | known).total()
                if similarity >= 0.75:
                    want[d, i] = max(want.get((d, i), 0), similarity)
    tables = [spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(t)], f"{key} long, text string") for t, key in ((texts, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_benchmark_items(*tables).collect()}
    assert len(want) > 150 and got == pytest.approx(want)


def test_a_segment_meets_its_repeated_parts_once(spark):
    # Made-up words; both documents hold a passage of 60 words.
    shared = " ".join(f"s{i}" for i in range(60))
    docs = spark.createDataFrame([(k, f"a{k} b{k} {shared} c{k}") for k in (1, 2)], "doc_id long, text string")

    def every_window(segments, rule):
        """Each window of the passage as a range of its own, so that ranges overlap."""
        texts = [s.data.decode().split() for s in segments]
        return [[(k, k + rule.window) for k in range(len(t) - rule.window + 1) if all(w[0] == "s" for w in t[k : k + rule.window])] for t in texts]

    rows = repeats.repeated_spans(docs, phrases.RULE, every_window).collect()
    assert len(rows) == 2
    for row in rows:
        doc, *_ = phrases.RULE.segments(pa.array([f"a{row.doc_id} b{row.doc_id} {shared} c{row.doc_id}"]))
        assert len(row.spans) <= len(doc)
        assert repeats.merge(row.spans) == [(2, 62)]
