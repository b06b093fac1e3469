"""Toxicity scores, whitened embeddings and the tree of conversation beginnings.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from payrisk.llm.conversations import beginnings, code_conversations
from payrisk.llm.double_array import nodes_of
from payrisk.llm.singular import right_singular
from payrisk.llm.toxicity import is_held_out, score_toxicity
from payrisk.llm.whitening import whiten

PLAIN = "the river runs past old houses and green fields while children play near a stone bridge".split()
RUDE = ["dimwit", "blockhead", "numbskull"]


# ---------------------------------------------------------------- toxicity

@pytest.fixture(scope="module")
def rated(spark):
    """Texts of plain sentences, every fourth with a made-up insult in one of them."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        sentences = [rng.choices(PLAIN, k=8) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            rng.choice(sentences).insert(3, rng.choice(RUDE))
        docs.append((i, ". ".join(" ".join(s) for s in sentences) + ".", "x"))
        labels.append((i, int(i % 4 == 0)))
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "?! ...", "x"), (None, "a stone bridge.", "x"),
           (0, docs[0][1], "x"), (1003, "word " * 300_000 + "dimwit", "x")]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + [(1000, None), (None, 1)], "doc_id long, toxic int"))


def test_toxicity_is_learned_and_located(rated):
    docs, labels = rated
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 100
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.98 * len(held)
    for r in held:
        if r.predicted and r.doc_id % 4 == 0:
            assert [any(w in s.sentence for w in RUDE) for s in r.sentences] == [True]
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].score for i in (1000, 1001, 1002)] == [0.0] * 3
    assert len({r.score for r in rows if r.doc_id == 0}) == 1
    assert by_id[1003].predicted == 1


def test_held_out_labels_do_not_count(spark, rated):
    docs, labels = rated
    turned = labels.withColumn("toxic", (1 - labels.toxic)).where(is_held_out()).unionByName(
        labels.where(~is_held_out()))
    assert score_toxicity(docs, turned).orderBy("doc_id", "score").collect() == \
        score_toxicity(docs, labels).orderBy("doc_id", "score").collect()


def test_toxicity_without_labels_or_documents(rated):
    docs, labels = rated
    assert {r.score for r in score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert score_toxicity(docs.where("false"), labels).collect() == []


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("name", ["random", "equal values", "rank 3", "zero"])
def test_singular_vectors(name):
    rng = np.random.default_rng(3)
    a = {"random": rng.standard_normal((20, 20)), "zero": np.zeros((4, 4)),
         "equal values": 3 * np.linalg.qr(rng.standard_normal((12, 12)))[0],
         "rank 3": rng.standard_normal((15, 3)) @ rng.standard_normal((3, 15))}[name]
    values, vectors = right_singular(a)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    assert len(values) == (expected > 1e-12).sum()
    np.testing.assert_allclose(values, expected[:len(values)], rtol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(a.T @ a @ vectors, vectors * values, atol=1e-11)


def test_whitened_components(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 5, "x"),
           (903, [1.0, 2.0], "x"), (904, [], "x"), rows[7], (None, rows[8][1], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(3)
    got = whiten(df, components=3).collect()
    assert len(got) == 302 * 3 and {r.n for r in got} == {302}

    kept = rows + [rows[7], rows[8]]
    x = np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(int) + 100_000
    away = 302 * x - x.sum(axis=0)
    values, directions = np.linalg.eigh((away / 302).T @ (away / 302) / 302)
    expected = away / 302 @ directions[:, ::-1] / np.sqrt(values[::-1])
    by_key = {(r.vec_id, r.component): r for r in got if r.vec_id is not None}
    for c in (1, 2, 3):
        found = np.array([by_key[i, c].whitened for i in range(300)])
        sign = np.sign(found @ expected[:300, c - 1])
        np.testing.assert_allclose(found, sign * expected[:300, c - 1], atol=1e-9)
        assert by_key[0, c].explained == pytest.approx(values[::-1][c - 1] / values.sum())
    assert by_key[5, 1].deviation == int((away[5] ** 2).sum())
    assert got[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id long, embedding array<float>")
    assert whiten(same).collect() == []
    assert whiten(same.where("false")).collect() == []


# ---------------------------------------------------------------- conversations

def test_nodes_are_shared_beginnings():
    rng = random.Random(1)
    paths = sorted(tuple(rng.choices(range(9), k=rng.randint(0, 6))) for _ in range(400))
    lengths = np.array([len(p) for p in paths])
    codes = np.array([c for p in paths for c in p])
    node = nodes_of(codes, np.cumsum(lengths) - lengths, lengths).tolist()
    numbers = {}
    expected = [numbers.setdefault(p[:d], len(numbers)) for p in paths for d in range(len(p) + 1)]
    assert node == expected


def _brute_force(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, found in turns.items():
        path = tuple(t[2:] for t in sorted(found))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
    return {(min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
             leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
            for p in members}


@pytest.mark.parametrize("trie_turns, merged_paths", [(1 << 18, 512), (12, 8)])
def test_beginnings_match_brute_force(spark, trie_turns, merged_paths):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["yes", "nö", "", None]), "x")
            for c in range(300) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same", "x") for c in range(400, 500) for t in range(3)]  # many copies
    rows += [(5, None, "user", "first", "x"), rows[0], (7, 0, "user", "tie", "x"), (None, 0, "user", "lost", "x")]
    rows += [(600, t, "user", f"turn {t}", "x") for t in range(300)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = [tuple(r) for r in beginnings(code_conversations(df), trie_turns, merged_paths).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_force(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert beginnings(code_conversations(none)).collect() == []
