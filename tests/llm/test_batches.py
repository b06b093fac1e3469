"""Batches with repeated documents, texts without letters, and very long texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import subprocess
import sys
import time
from collections import Counter

import numpy as np
import pytest

from payrisk.llm import shingles
from payrisk.llm.html_text import main_text
from payrisk.llm.language import UNDETERMINED, identify_languages, keep_identified
from payrisk.llm.packing import pack_documents


def test_no_batch_reads_a_document_twice(spark):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices("abü ", k=rng.randint(0, 90))) for i in range(400)}
    rows = [(i, text) for i, text in texts.items() for _ in range(1 + i % 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, max_tokens=64, buckets=2, batch_tokens=640, with_text=True).collect()
    read = Counter((r.bucket, r.batch, r.doc_id, r.start) for r in packed)
    assert max(read.values()) == 1
    pieces = {}
    for r in packed:
        assert len(r.text) in (r.n_tokens, r.n_tokens - 1)
        pieces.setdefault(r.doc_id, {})[r.start] = bytes(r.text)
    assert {i: b"".join(p[s] for s in sorted(p)).decode() for i, p in pieces.items()} == texts
    assert len(packed) == sum(len(pieces[i]) * (1 + i % 3) for i in texts)


def test_numbers_are_no_letters_and_missing_languages_are_named(spark):
    rows = [(i, "the cat sat on the mat and saw that it was good", "en") for i in range(20)]
    rows += [(i, "der hund und die katze sind nicht im haus", "de") for i in range(20, 40)]
    rows += [(50, "½ ² ①", "en"), (51, "the dog and the cat", None), (52, "½ das haus und die katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert found[50].lang_pred == UNDETERMINED and found[50].score == 0
    kept = {r.doc_id: r.lang for r in keep_identified(docs).collect()}
    assert kept == {r[0]: r[2] for r in rows[:40]} | {51: "en", 52: "de"}


@pytest.mark.parametrize("chunk", [64, 100, 1000])
def test_shingles_do_not_depend_on_the_chunk(monkeypatch, chunk):
    rng = random.Random(1)
    texts = [b" ".join(bytes(rng.choices(b"ABcdef\xc3", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 60)))
             for _ in range(100)] + [None, b"", b" \n", b"x" * 5000, b"\n a b"]
    whole = list(shingles.shingle_sets(texts, 4))
    monkeypatch.setattr(shingles, "CHUNK", chunk)
    assert all(np.array_equal(a, b) for a, b in zip(whole, shingles.shingle_sets(texts, 4), strict=True))


def test_a_long_text_takes_little_memory():
    code = """
import resource, random
from payrisk.llm.shingles import shingle_sets
rng = random.Random(1)
text = b" ".join(rng.randbytes(5).hex().encode() for _ in range(3_600_000))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
next(shingle_sets([text], 5))
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    extra = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(extra.stdout) < 300


LONG = "A paragraph that is long enough to mark the surge into a main text, as most articles have them."


@pytest.mark.parametrize("page, text", [
    (f"<article><p title=don't>{LONG}</p><p>Second's one.</p><p>Third.</p></article>",
     f"{LONG}\nSecond's one.\nThird."),
    (f"<article><p>{LONG}</p><section class=discussion><p>We discuss.</p></section>"
     f"<div class='notice-period'>Three months.</div><p class=sideEffects>Headache.</p>"
     f"<div class='cookie-notice-box'>Accept</div><div id=commentList><p>{LONG}</p></div></article>",
     f"{LONG}\nWe discuss.\nThree months.\nHeadache."),
    (f"<article><a href=x>Read more</a></article><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    (f"<nav>Top</nav><article><p>Short.</p></article><div>Side</div>", "Short.")])
def test_what_belongs_to_an_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("broken", ["<p class=\"x' ", "<a href='x", "<p ", "<div class=\"ad\"", "<p a=", "<!-", "</"])
def test_broken_pages_take_linear_time(broken):
    page = broken * (1_000_000 // len(broken))
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 2
