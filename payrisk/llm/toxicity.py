"""Score texts for toxicity and point at the sentences that cause it.

Only whole documents are labelled, yet a document is toxic because of a few of
its sentences. Multiple-instance learning closes that gap: a linear model gives
every sentence a probability, the noisy-or of a text's sentences is the text's
probability (it is clean only if each of them is), and the weights are fitted to
the documents' labels. Evidence in one sentence is enough, and sentences of a
clean document all count as clean.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table

#: From this probability on a text, and a sentence, is called toxic.
THRESHOLD = 0.3

#: Besides itself a word is told by its beginnings of these many letters, for inflected forms.
STEMS = range(4, 9)

#: Words whose weights a task remembers.
REMEMBERED = 200_000

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"\w+")


def _features(word: str) -> list[str]:
    """A word and its beginnings, which end in ``-``."""
    return [word, *(word[:n] + "-" for n in STEMS if n <= len(word))]


def _sentences(text: str | None) -> list[tuple[int, str]]:
    """(start, sentence) of each sentence that has a word."""
    return [(m.start(), m.group()) for m in _SENTENCE.finditer(text or "") if _WORD.search(m.group())]


class ToxicityModel:
    """Weights of words and word beginnings in a sentence."""

    def __init__(self, bias: float, weights: dict[str, float]) -> None:
        self.bias, self.weights = bias, weights
        self._words: dict[str, float] = {}

    def _word(self, word: str) -> float:
        found = self._words.get(word)
        if found is None:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            found = self._words[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return found

    def sentence(self, sentence: str) -> float:
        """How much a sentence adds to -log(probability that its text is clean)."""
        z = self.bias + sum(map(self._word, _WORD.findall(sentence.lower())))
        return float(np.logaddexp(0.0, z))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, float, str]]]:
        """The text's probability and (start, probability, sentence) of its toxic sentences."""
        total, toxic = 0.0, []
        for start, sentence in _sentences(text):
            evidence = self.sentence(sentence)
            total += evidence
            if (p := -np.expm1(-evidence)) >= THRESHOLD:
                toxic.append((start, float(p), sentence.strip()))
        return float(-np.expm1(-total)), toxic


def _telling(toxic: Counter[str], clean: Counter[str], n_toxic: int, n_clean: int,
             evidence: float) -> list[str]:
    """Features whose share of texts differs between the classes by a likelihood ratio test."""
    names = sorted(toxic.keys() | clean.keys())
    seen = np.array([[toxic[f], clean[f]] for f in names], dtype=float).reshape(-1, 2)
    texts = np.array([n_toxic, n_clean], dtype=float)
    ratio = np.zeros(len(names))
    for counts, total in ((seen, seen.sum(1)), (texts - seen, (texts - seen).sum(1))):
        expected = total[:, None] * texts / texts.sum()
        ratio += 2 * (counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))).sum(1)
    return [names[i] for i in np.flatnonzero(ratio >= evidence)]


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, rounds: int = 200,
        evidence: float = 20.0, penalty: float = 1e-5, rate: float = 0.2) -> ToxicityModel:
    """Fit the sentence weights to labelled texts by gradient descent on the noisy-or likelihood.

    Only words and beginnings take part that are more, or less, common in toxic
    texts than chance would have it (``evidence`` is the least log-likelihood ratio).
    """
    numbers: dict[str, int] = {}
    words, ends, text_of = array("i"), array("i"), array("i")
    seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    for i, text in enumerate(texts):
        vocabulary: set[str] = set()
        for _, sentence in _sentences(text):
            found = _WORD.findall(sentence.lower())
            vocabulary.update(found)
            words.extend(numbers.setdefault(word, len(numbers)) for word in found)
            ends.append(len(words))
            text_of.append(i)
        seen[not toxic[i]].update({f for word in vocabulary for f in _features(word)})
    telling = _telling(*seen, int(toxic.sum()), int((~toxic).sum()), evidence)
    index = {f: i for i, f in enumerate(telling)}
    of_word = [[index[f] for f in _features(word) if f in index] for word in numbers]

    # The telling features of all sentences in one row after the other; most words have none.
    has_any = np.array([bool(found) for found in of_word], dtype=bool)
    places = np.flatnonzero(has_any[np.array(words)]) if len(words) else np.zeros(0, int)
    found = [of_word[words[place]] for place in places]
    features = np.fromiter(chain.from_iterable(found), np.int64)
    row_of = np.repeat(np.searchsorted(np.array(ends), places, "right"),
                       np.array([len(f) for f in found], dtype=int))
    rows, text_of = len(ends), np.array(text_of, dtype=int)

    weight = weight / weight.sum()
    expected = float(np.clip((weight * toxic).sum(), 1e-4, 0.9999))
    per_text = max(rows / len(texts), 1.0)
    # A last entry holds the bias; at first every sentence is as suspicious as any other.
    w = np.zeros(len(index) + 1)
    w[-1] = np.log(expected / per_text)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        z = w[-1] + np.bincount(row_of, w[features], rows)
        total = np.bincount(text_of, np.logaddexp(0.0, z), len(texts))
        # Slope of the loss in a text's evidence: clean texts want none, toxic ones enough.
        slope = weight * np.where(toxic, -1.0 / np.expm1(np.clip(total, 1e-9, 500.0)), 1.0)
        pull = slope[text_of] / (1.0 + np.exp(-np.clip(z, -500, 500)))
        gradient = np.append(np.bincount(features, pull[row_of], len(index)), pull.sum())
        gradient[:-1] += penalty * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(float(w[-1]), {f: float(w[i]) for f, i in index.items()})


def _fit_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(text, toxic, weight) rows to (feature, weight) rows; the bias has no feature."""
    rows = pd.concat([pd.DataFrame({"text": [], "toxic": [], "weight": []}), *batches])
    if len(rows):
        rows = rows.sort_values("text")
        model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(bool), rows["weight"].to_numpy(float))
        yield pd.DataFrame({"feature": [None, *model.weights], "weight": [model.bias, *model.weights.values()]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = 3000,
                   max_chars: int = 200_000) -> ToxicityModel | None:
    """Learn from a sample of labelled documents; None if there are none.

    About ``texts_per_class`` documents of each label are drawn by a hash of their
    doc_id and read whole; those of over ``max_chars`` characters are not learned
    from. These two bounds hold at every size of the tables, so one task fits the
    model. Copies of a text count once, as toxic if any of them is.
    """
    known = (labels.where("toxic is not null and doc_id is not null")
                   .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for label, n in sizes.items()
                           for x in (label, min(1.0, texts_per_class / n))])[F.col("toxic")]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(drawn < share).select("doc_id", "toxic", (1 / share).alias("weight"))
    learned = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
                   .join(F.broadcast(sample), "doc_id")
                   .groupBy("text").agg(F.max("toxic").alias("toxic"), F.max("weight").alias("weight"))
                   .coalesce(1).mapInPandas(_fit_task, "feature string, weight double").toPandas())
    if learned.empty:
        return None
    weights = dict(zip(learned["feature"], learned["weight"]))
    return ToxicityModel(weights.pop(None), weights)


def judged(model: ToxicityModel | None, text: str | Column = "text") -> Column:
    """Struct (score, sentences) for a text column."""
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [model.score(text) if model else (0.0, []) for text in texts]
        return pd.DataFrame({"score": [score for score, _ in found],
                             "sentences": [[{"start": s, "score": p, "sentence": t} for s, p, t in toxic]
                                           for _, toxic in found]})
    kind = "score double, sentences array<struct<start: int, score: double, sentence: string>>"
    return F.pandas_udf(judge, kind)(text)


def is_held_out() -> Column:
    """Documents whose labels are not learned from, by the checksum of their doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted and its toxic sentences.

    ``labels`` has a toxic flag for some doc_ids; those held out are not learned
    from. A null text, or one without words, has score 0; so has every text if no
    label can be learned from. Equal texts get equal scores, repeated rows stay and
    an empty table gives none. Other columns are ignored.
    """
    model = learn_toxicity(docs, labels.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), judged(model).alias("found"))
                .select("doc_id", "held_out", "found.score",
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                        "found.sentences"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from the labels that are not held out."""
    return score_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
