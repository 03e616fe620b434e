"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small rows.

All texts, chats and pages here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import bpe, chat, html_text, jobs, language_id, mixing, near_duplicates, repeated_passages, url_rules, vector_duplicates, vector_search, vectors

DOCS = "doc_id long, text string, source string, lang string"


def _prose(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, repeats inside a text, and rows that are null, empty or short."""
    rng = random.Random(1)
    base, shared = _prose(rng, 300), _prose(rng, 60)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in range(5, 200, 39)]
    texts = [" ".join(t) for t in [base, base, *near, _prose(rng, 40) + shared, shared + _prose(rng, 90), _prose(rng, 7) * 30, _prose(rng, 3)]]
    rows = [(i, t, f"s{i % 3}", "xx") for i, t in enumerate([*texts, None, "", " \n ", "word"])]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], DOCS)


def _texts(docs):
    return {r.doc_id: (r.text or "").split() for r in docs.collect() if r.doc_id is not None}


def test_near_duplicates_equal_all_pairs(docs):
    bags = {i: collections.Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for i, w in _texts(docs).items() if w}
    group = {i: i for i in _texts(docs)}
    for _ in group:
        for a, x in bags.items():
            for b, y in bags.items():
                both = (x & y).total()
                if both >= 0.8 * (x.total() + y.total() - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == group and len(got) == len(group)
    kept = near_duplicates.drop_near_duplicates(docs.where("doc_id is not null")).select("doc_id").distinct().collect()
    assert {r.doc_id for r in kept} == set(group.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_buckets_compared_in_blocks_equal_all_pairs(spark, monkeypatch):
    """Many texts just around the threshold, in blocks so small that every bucket is split."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 80_000)
    rng = random.Random(5)
    base = _prose(rng, 120)
    texts = [[rng.choice("xyz") if rng.random() < 0.02 else w for w in base] for _ in range(150)]
    bags = [collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in texts]
    group = list(range(len(texts)))
    for _ in range(9):
        for a, x in enumerate(bags):
            for b, y in enumerate(bags[:a]):
                both = (x & y).total()
                if both >= 0.8 * (x.total() + y.total() - both):
                    group[a] = group[b] = min(group[a], group[b])
    assert 1 < len(set(group)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def _repeated_words(words):
    """Positions of each text's words that lie in 50 words of a text with a smaller doc_id."""
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    covered = collections.defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                covered[i].update(range(k, k + 50))
    return covered


def test_repeated_passages_equal_all_windows(docs):
    words = _texts(docs)
    covered = _repeated_words(words)
    got = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: {p for x in r.passages for p in range(x.begin, x.end)} for r in got} == covered
    left = {r.doc_id: (r.text or "").split() for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert all(left.get(i, []) == [x for k, x in enumerate(w) if k not in covered[i]] for i, w in words.items())
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_passages_are_found_where_the_first_document_has_a_part(spark, coalesce):
    """Quotes shorter than a passage come first; without coalescing, range bounds split the passage's suffixes."""
    rng = random.Random(6)
    shared = _prose(rng, 55)
    parts = [shared[:45], shared[8:47], shared[10:], *[shared] * 120, shared[:52], shared[3:]]
    words = {i: _prose(rng, rng.randrange(30)) + part + _prose(rng, rng.randrange(30)) for i, part in enumerate(parts)}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = repeated_passages.repeated_passages(frame).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r.doc_id: {p for x in r.passages for p in range(x.begin, x.end)} for r in got} == _repeated_words(words)


def test_tokens_equal_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.load(path)
    rng = random.Random(2)
    odd = "aAbehlotTs' 123.,!\n\t ́éΣ中\U0001f600\x1c"
    texts = ["".join(rng.choices(odd, k=rng.randrange(60))) for _ in range(500)] + ["aaaa haha " * 99, "<|endoftext|>it's<|startoftext|>", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.decode(bpe.encode(frame, vocabulary), vocabulary).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == known.decode(ids, skip_special_tokens=False)


def test_language_is_told_on_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_prose(rng, 30, "aeioulmn" if i % 2 else "krstxzug")), None, "xx" if i % 2 else "yy") for i in range(200)]
    frame = spark.createDataFrame([*rows, (900, None, None, "xx"), (901, "12 !?", None, None)], DOCS)
    network = language_id.fit(frame.where("doc_id < 100"))
    got = {r.doc_id: r for r in language_id.predict(frame, network).collect()}
    assert np.mean([got[i].lang_pred == rows[i][3] for i in range(100, 200)]) > 0.95
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901))
    assert {r.lang_pred for r in language_id.predict(frame, language_id.fit(frame.limit(0))).collect()} == {"und"}


def test_training_draws_from_whole_texts_and_takes_copies_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id.ByteNetwork, "train", lambda self, windows, labels: seen.extend(zip(map(bytes, windows), labels.tolist(), strict=True)))
    texts = [(f"{lang}{i:03}" + "".join(f"{k:03}" + "." * 253 for k in range(40))[5:], lang) for lang in ("xx", "yy") for i in range(20)]
    language_id.fit(spark.createDataFrame(texts * 30, "text string, lang string"), per_language=20, per_text=10)
    assert collections.Counter(label for _, label in seen) == {0: 200, 1: 200}
    places = {int(w[:3]) for w, _ in seen if w[:3].isdigit()}
    assert min(places) < 10 and max(places) > 30


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 17), ("a", "b", "c", None)[(i % 10 > 5) + (i % 10 > 7) + (i % 10 > 8)], None) for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame([*rows, (5000, None, "d", None)], DOCS)).collect()
    size, total = collections.Counter(), collections.Counter()
    for r in got:
        size[r.source] += r.size
        total[r.source] += r.taken
        assert r.taken <= 3 * r.size
    weight, free, left = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2), strict=True)), set(size), sum(size.values())
    target = {}
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * size[s]]:
        for s in over:
            target[s] = 3 * size[s]
        free -= set(over)
        left = sum(size.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source]
    assert all(abs(total[s] - target[s]) <= 17 for s in size)


def test_mix_joins_labels_without_texts(spark, tmp_path):
    """Labels join sizes: no shuffle or sort carries the texts."""
    spark.createDataFrame([(i, "a b c", "s", None) for i in range(50)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = jobs.source_mix(spark, str(tmp_path))
    below = mixed._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1:]
    assert below and all("regexp" in part.split("Relation")[0] for part in below)
    assert sum(r.taken for r in mixed.collect()) == 150


def test_mix_takes_documents_without_an_id(spark):
    """Weights 5 and 2 over equal sources: 10/7 of the first and 4/7 of the second."""
    rows = [(i if i % 2 else None, f"{i} w w w w", "ab"[i >= 200], None) for i in range(400)]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")).collect()
    size = collections.Counter(r.source for r in got)
    assert abs(size["a"] - 2000 / 7) <= 1 and abs(size["b"] - 800 / 7) <= 1
    assert {r.text for r in got if r.source == "a"} == {t for _, t, s, _ in rows if s == "a"}


def test_main_text_of_odd_pages(spark):
    page = "<nav>menu</nav><div class='cookie-notice'>ok?</div><article><h1>T &amp; x</h1><p>one <b>t</b>wo<br>three<p>four<div class=comments>hi</div></article><footer>f"
    site = [(i, "http://h/", f"<div><p>About us</p></div><p>Story {i}</p>") for i in range(12)]
    frame = spark.createDataFrame([*site, (90, None, page), (91, "x", None), (92, "x", ""), (93, "x", "<p>a" * 3000)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert got[90] == "T & x one two three four" and got[91] == got[92] == "" and len(got[93]) == 5999
    assert got[3] == "Story 3"


def test_recurring_parts_of_articles_are_left_out(spark):
    """A block without a telling name on all pages, a paragraph that a third of the pages quote, and pages whose article is empty."""
    block, quote = "<div><p>Read our daily letter</p></div>", "<p>As they said</p>"
    marked = [(i, "http://a/", f"<article><p>Story {i}</p>{quote if i % 3 == 0 else ''}{block}</article>") for i in range(36)]
    empty = [(100 + i, "http://b/", f"<article hidden>no</article><main></main>{block}<p>Tale {i}</p>") for i in range(12)]
    frame = spark.createDataFrame([*marked, *empty], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert got == {i: f"Story {i}" + " As they said" * (i % 3 == 0) for i in range(36)} | {100 + i: f"Tale {i}" for i in range(12)}


def test_chats_are_read_back_exactly(spark):
    nasty = ["\\### Assistant: </turn> ok", "a\\", "<|image|>", "", None, "x: y\n</turn>\\\\</turn>"]
    for text in nasty:
        made = chat.render("assistant", ({"text": text},), len)
        assert chat.read_turn(made["formatted"]) == ("assistant", text or "")
        assert chat.unescape(made["formatted"][made["learn_from"]:made["learn_to"]]) == (text or "")
    parts = [{"kind": "text", "text": "see"}, {"kind": "image", "ref": "i.png", "units": 2}, {"kind": "audio", "ref": "a.wav"}]
    made = chat.render("user", parts, len)
    assert "see<|image|><|audio|>" in made["formatted"] and [a["tokens"] for a in made["attachments"]] == [512, 25]
    turns = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(nasty)], "conv_id long, turn long, role string, text string")
    [row] = chat.conversation_digests(chat.format_turns(turns)).collect()
    assert row.n_turns == len(nasty) and row.loss_chars == sum(len(t or "") for t in nasty)


def test_url_verdicts_equal_trying_every_rule(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("org", "/x/yy", "block"), ("b.a.org", "/", "block")]
    rng = random.Random(4)
    urls = [f"http://{rng.choice(['', 'b.', 'c.b.'])}{rng.choice(['a.org', 'A.ORG', 'org', 'aorg', 'x.com'])}{rng.choice(['', '/', '/x', '/x/', '/x/y', '/x/yy?q', '/x/z#f'])}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate([*urls, None, "a.org/x"])), "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), least_rows=8).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        fit = [(len(h + p), h + p, v) for h, p, v in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow")), r


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(400, 16))
    rows[100:160] = rows[99] + rng.normal(size=(60, 16)) * 0.1
    rows[200:230] = rows[199]
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    near = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(frame).collect()}
    assert [near[i].n_links for i in range(400)] == (cosine >= 0.95).sum(axis=1).tolist()
    assert all(near[i].component_id == i and near[i].n_links == 0 for i in (900, 901, 902))
    found = vector_search.search(frame, "vec_id % 20 = 0", k=5).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = [len(set(np.lexsort((np.arange(400), -cosine[r.query_id].round(12)))[:5]) & set(r.ids)) for r in found]
    assert len(found) == 20 and sum(hits) >= 0.9 * 100


def test_vectors_are_compared_by_landmark(spark):
    """Thousands of vectors with pairs at just the threshold and a dense group, in parts; few are compared with all."""
    rng = np.random.default_rng(8)
    rows = vectors.unit(rng.normal(size=(6000, 32)))
    aside = rng.normal(size=(1000, 32))
    aside -= (aside * rows[:1000]).sum(axis=1, keepdims=True) * rows[:1000]
    rows[1000:2000] = 0.951 * rows[:1000] + np.sqrt(1 - 0.951**2) * vectors.unit(aside)
    rows[2000:2600] = rows[2000] + rng.normal(size=(600, 32)) * 0.03
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    unit = vectors.unit(rows)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(frame, part_rows=500).collect()}
    found = np.array([got[i].n_links for i in range(6000)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() and (found[:2000] == links[:2000]).mean() >= 0.99
    assert {got[i].component_id for i in range(2000, 2600)} == {2000} and sum(got[i].component_id == i - 1000 for i in range(1000, 2000)) >= 990
    graph = vector_duplicates.landmark_graph(rows[2600:], 0.95)
    assert len(graph.rows) > 1000 and graph.nearest(unit[:10], 8).shape == (10, 8)


def test_vectors_of_two_lengths_and_no_queries(spark):
    rng = np.random.default_rng(6)
    long, short = rng.normal(size=(30, 8)), rng.normal(size=(20, 3))
    data = [(i, r.tolist()) for i, r in enumerate([*long, *long[:5], *short, *short[:4]])]
    frame = spark.createDataFrame([*data, data[0]], "vec_id long, embedding array<double>")
    near = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(frame).collect()}
    want = {}
    for i, a in data:
        same = [j for j, b in data if len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95]
        want[i] = len(same) - 1
    assert {i: n for i, (n, _) in near.items()} == want and near[30] == (want[30], near[0][1])
    found = vector_search.search(frame, "vec_id % 10 = 0", k=3).collect()
    size = {i: len(v) for i, v in data}
    assert len(found) == 3 * len([i for i in size if i % 10 == 0]) and all(size[r.query_id] == size[r.vec_id] for r in found)
    assert vector_search.search(frame, "vec_id < 0").count() == vector_search.search(frame.limit(0), "vec_id % 10 = 0").count() == 0
    assert vector_duplicates.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_minimisers_beyond_any_position(monkeypatch):
    """Long texts are searched in sections; a run has the same minimiser wherever it stands."""
    rng = np.random.default_rng(7)
    run = rng.integers(0, 2**63, 60, np.uint64)
    hashes = np.concatenate([run, rng.integers(0, 2**63, (1 << 24) + 1000, np.uint64), run])
    start, core = repeated_passages.minimisers(hashes, np.array([0, len(hashes)]))
    assert (start == np.arange(len(start))).all() and ((core >= start) & (core < start + repeated_passages.WINDOW)).all()
    assert (core[-11:] - start[-11:] == core[:11] - start[:11]).all()
    some = hashes[:5000]
    whole = repeated_passages.minimisers(some, np.array([0, 5000]))[1]
    monkeypatch.setattr(repeated_passages, "_SECTION", 77)
    assert (repeated_passages.minimisers(some, np.array([0, 5000]))[1] == whole).all()


def test_pages_with_an_open_head_a_form_around_them_and_telling_names(spark):
    pages = {
        "<html><head><title>t</title><body><article><p>One</p></article>": "One",
        "<head><title>t</title><div><p>Two</p></div>": "Two",
        "<form id=f><header>top</header><main><p>Three</p><input value=x><button>go</button></main></form>": "Three",
        "<p>Four</p><form><label>Mail</label><p>Join us</p></form>": "Four",
        "<article><p class='share-price'>Five</p><p class='share-buttons'>tell all</p><div class='comment-list'>hi</div><p class='site-notice'>!</p></article>": "Five",
    }
    assert {html: html_text.main_text(html) for html in pages} == pages
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
