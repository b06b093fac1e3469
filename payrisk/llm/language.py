"""Identify the language of a text by how briefly each language's model would code it.

Prediction by partial matching: for each language the bytes that follow every
context of up to ``order`` bytes are counted. A byte not seen after a context is
coded by an escape and the next shorter context. Once learned the counts are
frozen, so the cost of a byte depends on its context alone: the costs of all
byte strings seen in training are worked out once, and a text's exact code
length is a sum of looked-up costs. The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table

UNDETERMINED = "und"

#: Bytes of a text that are coded at a time, to bound memory on very long texts.
CHUNK = 1 << 20


def _has_letters(text: str | None) -> bool:
    """Whether a text has a letter; numbers such as a half, or 1 in a circle, are none."""
    return text is not None and any(map(str.isalpha, text))


def _grams(data: np.ndarray, n: int) -> np.ndarray:
    """Each run of ``n`` bytes as one number, the last byte lowest."""
    grams = np.zeros(max(len(data) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        grams = (grams << np.uint64(8)) | data[i:len(data) - n + 1 + i]
    return grams


def _count_grams(order: int):
    """Count runs of order + 1 bytes in batches of (lang, text); texts begin after zero bytes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = np.concatenate([_grams(np.frombuffer(b"\0" * order + text.encode(), np.uint8),
                                               order + 1) for text in texts])
                grams, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "count": counts})
    return count


@dataclass
class LanguageModel:
    """Frozen code lengths, in bits, of every byte string seen in training.

    ``costs[k]`` has a row for each string of k + 1 bytes in ``grams[k]`` and
    ``escapes[k]`` one for each context of k bytes in ``contexts[k]``; a column
    is a language.
    """
    languages: list[str]
    order: int
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def _cost(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Bits of the last byte of each string of k + 1 bytes; a column a language."""
        if k < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        at = np.minimum(np.searchsorted(self.grams[k], grams), len(self.grams[k]) - 1)
        cost = self.costs[k][at]
        new = np.flatnonzero(self.grams[k][at] != grams)
        if len(new):
            shorter = grams[new] & np.uint64((1 << 8 * k) - 1)
            cost[new] = self._escape(grams[new] >> np.uint64(8), k) + self._cost(shorter, k - 1)
        return cost

    def _escape(self, contexts: np.ndarray, k: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.contexts[k], contexts), len(self.contexts[k]) - 1)
        return np.where((self.contexts[k][at] == contexts)[:, None], self.escapes[k][at], 0.0)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        data = b"\0" * self.order + text.encode()
        bits = np.zeros(len(self.languages))
        for start in range(0, len(data) - self.order, CHUNK):
            part = np.frombuffer(data[start:start + CHUNK + self.order], np.uint8)
            grams = np.sort(_grams(part, self.order + 1))
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            counts = np.diff(first, append=len(grams))
            bits += counts @ self._cost(grams[first], self.order)
        return bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all are equally likely beforehand."""
        if not _has_letters(text):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        likely = np.exp2(np.maximum(bits.min() - bits, -1000))
        return self.languages[int(bits.argmin())], float(1 / likely.sum())


def build_model(counted: pd.DataFrame, order: int) -> LanguageModel:
    """A model from the count of each (lang, gram of order + 1 bytes)."""
    languages = sorted(counted["lang"].unique())
    column = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    grams, counts = counted["gram"].to_numpy().astype(np.uint64), counted["count"].to_numpy()
    model = LanguageModel(languages, order, [], [], [], [])
    for k in range(order + 1):
        strings, row = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        seen = np.zeros((len(strings), len(languages)))
        np.add.at(seen, (row, column), counts)
        contexts, of = np.unique(strings >> np.uint64(8), return_inverse=True)
        total = np.zeros((len(contexts), len(languages)))
        distinct = np.zeros_like(total)
        np.add.at(total, of, seen)
        np.add.at(distinct, of, seen > 0)
        every = np.maximum(total + distinct, 1)
        # A context that a language has never seen costs it nothing to leave.
        escapes = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / every), 0.0)
        shorter = model._cost(strings & np.uint64((1 << 8 * k) - 1), k - 1)
        costs = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / every[of]), escapes[of] + shorter)
        model.grams.append(strings)
        model.costs.append(costs)
        model.contexts.append(contexts)
        model.escapes.append(escapes)
    return model


def learn_languages(docs: DataFrame, docs_per_language: int = 400, order: int = 3) -> LanguageModel | None:
    """Learn from the text and lang of a sample of ``docs``; None if no row has both.

    About ``docs_per_language`` different texts of each language are read whole,
    picked by their hash; that bounds the model, whatever the table's size. A
    text counts once in a language, however many copies it has.
    """
    known = docs.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r.lang: r.texts for r in
             known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, docs_per_language / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    counted = (known.where(drawn < share[F.col("lang")]).distinct()
                    .mapInPandas(_count_grams(order), "lang string, gram long, count long")
                    .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    frame = counted.toPandas()
    return build_model(frame, order) if len(frame) else None


def predicted(model: LanguageModel | None, text: str | Column = "text") -> Column:
    """Struct (lang_pred, score) for a text column."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(text) if model else (UNDETERMINED, 0.0) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])
    # Not to be evaluated again for a filter on the result.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def is_held_out() -> Column:
    """Documents kept out of the learning sets, by the checksum of their doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    The models learn from the documents that are not held out and have a lang.
    A null text, or one without letters, is ``und`` with score 0; so is every
    text if nothing can be learned. Equal texts get equal rows, repeated rows
    stay and an empty table gives none. Other columns are ignored.
    """
    model = learn_languages(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), predicted(model).alias("found"))
                .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; a null lang becomes the predicted one.

    Null texts and those without letters go; all others stay, also if no document
    has a lang to learn from (it then stays null). Other columns stay as they are.
    """
    model = learn_languages(docs.where(~is_held_out()))
    if model is None:
        def lettered(texts: pd.Series) -> pd.Series:
            return texts.map(_has_letters).astype(bool)
        return docs.where(F.pandas_udf(lettered, "boolean")("text"))
    found = F.col("__found.lang_pred")
    return (docs.withColumn("__found", predicted(model)).where(found != UNDETERMINED)
                .withColumn("lang", F.coalesce("lang", found)).select(docs.columns))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents."""
    return identify_languages(table(spark, sf_dir, "documents"))
