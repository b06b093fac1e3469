"""Corpus operators against brute force, on small documents made up here.

``ODD`` has null, empty, blank, very long and repeated texts, nulls in every
column, and columns whose names clash with those that operators add.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrisk.llm import exact_dedup, nearest, repeats
from payrisk.llm.exact_dedup import drop_copies, find_copies
from payrisk.llm.html_text import extract_pages, main_text
from payrisk.llm.language import UNDETERMINED, identify_languages, keep_identified, learn_languages
from payrisk.llm.mixing import find_exponent, mix_sources
from payrisk.llm.nearest import nearest_vectors
from payrisk.llm.packing import optimal_limits, pack_documents
from payrisk.llm.repeats import remove_repeats
from payrisk.llm.sharding import minimax_cuts, shard_documents
from payrisk.llm.similar import link_sets, similar_documents
from payrisk.llm.tries import PatriciaTrie
from payrisk.llm.urls import host_reputation, judge_urls
from payrisk.plans.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, mark int"
WORDS = ("der die und ist nicht", "the and that was with", "les une est dans pour")
LANGS = ("de", "en", "fr")


def _text(rng, words, n):
    return " ".join(rng.choice(words.split()) + rng.choice("abcdefgh") for _ in range(n))


def _documents():
    rng = random.Random(4)
    texts = [(_text(rng, WORDS[i % 3], 60), LANGS[i % 3]) for i in range(30)]
    base = texts[0][0].split()
    texts += [(" ".join(base[:-1]), "de"), (" ".join(base[1:]), "de"), (texts[1][0].upper(), "en"),
              (texts[2][0].replace(" ", " \n\t"), "fr"), (texts[3][0], "de"), (texts[3][0], None),
              (None, "en"), (None, None), ("", "en"), (" \n ", "fr"), ("42 + 17", "en"), ("one", "en"),
              ("One", "en"), ("two words", "en"), ("ab" * 700, None), (_text(rng, WORDS[1], 20_000), "en"),
              (texts[5][0] + " " + texts[7][0], "fr"), ("ü" * 150 + texts[9][0], "de")]
    return [(i, text, lang, None if i % 7 == 0 else f"s{i % 3 * (i % 2)}", None, "x", 1)
            for i, (text, lang) in enumerate(texts)]


ODD = _documents()


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r[0]: r for r in df.collect()}


def test_operators_take_empty_tables(nothing):
    for operator in (find_copies, drop_copies, identify_languages, mix_sources, pack_documents,
                     remove_repeats, shard_documents, similar_documents):
        assert operator(nothing).collect() == [], operator.__name__


def test_exact_copies(odd):
    groups = {}
    for doc_id, text, *_ in ODD:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    got = _by_id(find_copies(odd))
    assert len(got) == len(ODD)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i][1:]) == (ids[0], len(ids), i == ids[0],
                                         hashlib.sha256(text.encode()).hexdigest())
    assert sorted(r[0] for r in drop_copies(odd).collect()) == sorted(ids[0] for ids in groups.values())


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c"), (None, "a"), (None, None), (3, "d d"),
            (3, "d  d"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, " ".join((r.text or "").split())) for r in drop_copies(docs).collect()]
    assert sorted(got, key=str) == [(1, "a"), (1, "b"), (3, "d d"), (4, ""), (None, "c")]


def test_trie_holds_prefixes_and_the_empty_string():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b""]
    trie = PatriciaTrie()
    for i, text in enumerate(texts):
        trie.add(text, 10 - i)
    assert {t: (o, n) for t, o, n in trie.strings()} == {
        t: (10 - max(i for i, u in enumerate(texts) if u == t), n) for t, n in Counter(texts).items()}


def test_full_tries_are_written_between_texts(monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 2000)
    monkeypatch.setattr(exact_dedup, "BATCH_BYTES", 1000)
    rng = random.Random(3)
    rows = sorted((rng.choice(["", "x" * 300, "long shared beginning " * 9]).encode() + bytes([rng.randrange(40)]),
                   i, rng.randint(1, 3)) for i in range(500))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + 7])], ["text", "owner", "copies"])
               for i in range(0, len(rows), 7)]
    assert len(list(exact_dedup._full_tries(iter(batches)))) > 5
    got = [tuple(r.values()) for batch in exact_dedup._merged(exact_dedup._COPIES)(iter(batches))
           for r in batch.to_pylist()]
    assert sorted(got, key=lambda r: r[2]) == [
        (len(text), hashlib.sha256(text).hexdigest(), text, min(i for t, i, _ in rows if t == text),
         sum(n for t, _, n in rows if t == text)) for text in sorted({t for t, *_ in rows})]


def _shingles(text, n):
    words = re.findall("[^ \t-\r]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_similar_documents_match_all_pairs(odd):
    sets = {doc_id: _shingles(text, 4) for doc_id, text, *_ in ODD}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert {r[0]: tuple(r[1:]) for r in similar_documents(odd).collect()} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_prefix_tree_finds_the_components_of_all_pairs():
    rng = np.random.default_rng(3)
    base = [rng.choice(2000, 60, replace=False) for _ in range(6)]
    sets = [np.unique(np.concatenate([rng.permutation(base[i % 6])[:60 - i % 9], rng.choice(2000, i % 5)]))
            .astype(np.uint64) for i in range(90)]
    group = list(range(90))
    for a, b in combinations(range(90), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    got = link_sets(sets, 85)
    assert len(set(zip(got, group))) == len(set(got)) == len(set(group))


def test_connected_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 41)}, 50: 50, 51: 50}


def _without_repeats(rows, length=100):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)),
                       bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("frequent", [20_000, 1])
def test_repeated_passages(odd, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeats(odd).collect()}
    assert got == _without_repeats(ODD)


def test_languages_of_held_out_documents(odd):
    got = _by_id(identify_languages(odd))
    assert len(got) == len(ODD)
    for doc_id, text, lang, *_ in ODD:
        if not re.search("[A-Za-zü]", text or ""):
            assert got[doc_id][2:] == (UNDETERMINED, 0.0)
        elif doc_id < 30:
            assert got[doc_id][2] == lang and 0.5 < got[doc_id][3] <= 1


def test_languages_are_learned_from_different_texts(spark):
    def learned(copies):
        rng = random.Random(6)
        rows = [(_text(rng, WORDS[i % 3], 20), LANGS[i % 3]) for i in range(60)]
        return learn_languages(spark.createDataFrame(rows + rows[:3] * copies, "text string, lang string"),
                               docs_per_language=20)
    once, often = learned(0), learned(500)
    assert often.languages == list(LANGS)
    assert all(np.array_equal(a, b) for a, b in zip(once.grams + once.costs, often.grams + often.costs))


def test_documents_without_any_lang_are_kept(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in keep_identified(unlabelled).collect()) == [
        doc_id for doc_id, text, *_ in ODD if re.search("[A-Za-zü]", text or "")]


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First\n  line<br>goes <b>on</b>.<p>Second<!-- <p>no</p> -->
<aside>Aside</aside><div class=ad><div>Buy</div> now</div><p>x &lt;p&gt; y</p>
<section id="comments"><p>Great post</p></section></article><form>Search</form><footer>&copy;</footer>"""


def test_main_text():
    assert main_text(PAGE) == "A & B\nFirst line goes on.\nSecond\nx <p> y"
    text = "A paragraph that is long enough to mark the surge into a main text, as articles have them."
    assert main_text(f"<div>Top</div><nav>a</nav><div>{text}</div><p>Short.</p><nav>b</nav>End") == f"{text}\nShort."
    assert [main_text(x) for x in (None, "", "<p>", "<", "<!--")] == ["", "", "", "<", ""]


def test_adverts_do_not_end_a_text():
    text = "A paragraph that is long enough to mark the surge into a main text, as articles have them."
    advert = "<div class=ad><p>Buy</p></div>"
    page = "<body><div>Site</div><nav>a</nav><div>{}</div><footer>f</footer><div>Imprint</div></body>"
    for inner in (f"<p>{text}</p>{advert}<p>The end.</p>", f"<div>{text}</div>{advert}<div>The end.</div>",
                  f"<p>{text}</p>{advert}The end.", f"{text}{advert}<ul><li>The end.</ul>"):
        assert main_text(page.format(inner)) == f"{text}\nThe end."
    page_of_paragraphs = f"<body>Skip<nav>a</nav><p>{text}</p>{advert}<p>The end.</p><nav>b</nav>Imprint</body>"
    assert main_text(page_of_paragraphs) == f"{text}\nThe end."
    inner = f"<p>So it began.</p>{advert}<div><div>Note</div></div>{advert}<p>{text}</p>{advert}<p>The end.</p>"
    assert main_text(page.format(inner)) == f"So it began.\nNote\n{text}\nThe end."


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0)],
                                  "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.n_chars) for r in extract_pages(pages).collect()) == [(1, 40), (1, 40), (2, 0)]


def test_url_rules_and_reputation(spark):
    urls = ["http://Example.com/en/x?q", "https://www.example.com/en/", "http://a.net/es/1", "http://b.com",
            "b.com/x", None, "x://notexample.com/en/#f", "http://spam.org/1", "http://good.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = [(f"http://{host}.org/{i}", bad) for host, bad in (("spam", True), ("good", False)) for i in range(40)]
    outcomes = spark.createDataFrame([*known, ("http://good.org", None)], "url string, is_bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes).collect()}
    assert got == {0: ("example.com", "/en/x", "example.com/en/", "block"),
                   1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   2: ("a.net", "/es/1", "net/es/", "block"), 3: ("b.com", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("notexample.com", "/en/", "com/", "allow"),
                   7: ("spam.org", "/1", None, "block"), 8: ("good.org", "/1", None, "allow")}


def test_domains_below_a_country_suffix_have_their_own_reputation(spark):
    hosts = [f"{i}.{name}.co.uk" for name in ("spam", "good") for i in range(6)]
    known = [(f"http://{host}/{page}", "spam" in host) for host in hosts for page in range(5)]
    pages = spark.createDataFrame([(f"http://new.{name}.co.uk/",) for name in ("spam", "good")], "url string")
    share = {r.host: r.bad / (r.bad + r.good) for r in host_reputation(
        pages, spark.createDataFrame(known, "url string, is_bad boolean")).collect()}
    assert share["new.spam.co.uk"] > 0.8 and share["new.good.co.uk"] < 0.2


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 1.0]), (5, [2.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(vectors, vectors).collect()}
    assert got == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)))]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 16), (403, [float("nan")] * 16), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), block_rows=150).collect()
    units = np.array([v for _, v in rows[:401]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for q in range(0, 401, 20):
        scores = units @ units[q]
        scores[q] = -2
        best = np.lexsort((np.arange(401), -scores.round(12)))[:5].tolist()
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        assert len(mine) == 5 and q not in mine
        hits += len(set(mine) & set(best))
    assert hits >= 0.9 * 5 * 21


def test_tasks_get_a_bounded_number_of_queries(spark, monkeypatch):
    def sizes(*_):
        return lambda block: pd.DataFrame({"query_id": [0], "vec_id": [0], "score": [float(block["is_query"].sum())]})
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))],
                                    "vec_id long, embedding array<double>")
    whole = nearest_vectors(vectors, vectors, block_rows=1000).collect()
    parts = nearest_vectors(vectors, vectors, block_rows=100).collect()
    assert len(whole) == len(parts) == 5 * 600
    assert len({(r.query_id, r.vec_id) for r in parts}) == len(parts)
    monkeypatch.setattr(nearest, "_search_block", sizes)
    assert max(r.score for r in nearest_vectors(vectors, vectors, block_rows=100).collect()) < 200


def test_shards_and_cuts(odd):
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 3, 50]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        cuts = [0, *minimax_cuts(sizes, shards), len(sizes)]
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes))))
                   for c in combinations(sorted(list(range(len(sizes) + 1)) * shards), shards - 1))
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best
    rows = shard_documents(odd, shards=5).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in ODD}
    assert len(rows) == len(ODD) and all(r.size == len(texts[r.doc_id].encode()) + 16 for r in rows)
    for k in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == len(set(texts.values()))


def test_packing(odd):
    lengths = {1: 5, 2: 1, 7: 4, 8: 9, 20: 1, 21: 3}
    padding = lambda limits: sum(n * (min(x for x in limits if x >= size) - size) for size, n in lengths.items())
    assert padding(optimal_limits(lengths, 3)) == min(padding((*c, 21)) for c in combinations(lengths, 2))
    rows = pack_documents(odd, max_tokens=512, buckets=4, batch_tokens=2048).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        assert r.n_tokens <= r.padded_to <= 512
    assert tokens == {doc_id: len((text or "").encode()) + 1 for doc_id, text, *_ in ODD}
    batches = Counter()
    for r in rows:
        batches[r.bucket, r.batch] += r.padded_to
    assert max(batches.values()) <= 2048
    assert len({(r.bucket, r.batch, r.row) for r in rows}) == len(rows)


def test_mixing(odd):
    assert find_exponent([(1, 900.0), (1, 100.0)], entropy=1.0) == pytest.approx(0, abs=1e-6)
    rows = mix_sources(odd, max_passes=2.0).collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == {doc_id for doc_id, *_ in ODD} and max(times.values()) <= 3
    budget = 20_000
    rows = mix_sources(odd, entropy=1.0, budget=budget).collect()
    weights = {r.source: r.mix_weight for r in rows}
    read = Counter()
    for r in rows:
        read[r.source] += len((r.text or "").encode()) + 1
    assert sum(weights.values()) == pytest.approx(1, abs=1e-3)
    longest = max(len(text or "") for _, text, *_ in ODD) + 1
    assert all(budget * w - 1 <= read[s] <= budget * w + longest for s, w in weights.items())


def test_pipeline_keeps_what_is_clean(spark, tmp_path, odd):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert set(range(1, 30)) <= kept and not kept & {34, 35, 36, 37, 38, 39, 40}
    assert packed.where(F.col("n_tokens") < 1).isEmpty()
