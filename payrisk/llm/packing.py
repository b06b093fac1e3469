"""Batch documents for training with as little padding as possible.

Sequences are padded to the upper length of their bucket. Dynamic programming
over the global histogram of lengths picks the bucket limits that minimise the
padding; each bucket's sequences then fill batches up to a token budget.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import byte_tokens, table, with_slots


def optimal_limits(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding in all."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    rows = np.concatenate([[0], np.cumsum(counts)])
    n = len(lengths)
    # best[j]: padded tokens of the j shortest lengths; the real tokens are the
    # same for every choice of limits.
    best = np.concatenate([[0], lengths * rows[1:]]) if n else np.zeros(1, np.int64)
    cut_at = []
    for _ in range(min(buckets, n) - 1):
        cut = np.zeros(n + 1, dtype=np.int64)
        lower = best.copy()
        for j in range(1, n + 1):
            padded = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            cut[j] = padded.argmin()
            lower[j] = padded[cut[j]]
        cut_at.append(cut)
        best = lower
    limits, j = [], n
    while j:
        limits.append(int(lengths[j - 1]))
        j = int(cut_at.pop()[j]) if cut_at else 0
    return limits[::-1]


#: Places in a bucket's order, and the cells in which they are numbered.
_PLACES, _CELLS = 1 << 52, 256


def pack_documents(docs: DataFrame, max_tokens: int = 4096, buckets: int = 16,
                   batch_tokens: int = 65_536, seed: int = 0, with_text: bool = False) -> DataFrame:
    """One row per sequence: doc_id, start, n_tokens, bucket, padded_to, batch, row.

    Tokens are UTF-8 bytes and an end token, so a null or empty text is one
    sequence of one token. A text of over ``max_tokens`` becomes several
    sequences; ``start`` is the first token of each, and nothing is dropped.
    ``batch`` counts from 0 in each bucket and ``row`` from 0 in each batch;
    rows times ``padded_to`` stay within ``batch_tokens``. Batches mix documents
    at random, but copies of a document lie as far apart as a bucket allows, so
    that none is read twice in a batch where there are enough. ``with_text`` adds
    the sequence's own bytes as ``text``, without the end token. An empty table
    gives no rows. Other columns are ignored. The driver sees one count for each
    length.
    """
    if batch_tokens < max_tokens:
        raise ValueError("batch_tokens must hold at least one sequence of max_tokens")
    # 128 bits tell a document's copies from all others.
    same = F.struct(F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text"))
    rows = docs.select("doc_id", "text", byte_tokens().alias("tokens"), same.alias("__same"))
    copies = rows.groupBy("doc_id", "tokens", "__same").agg(F.count(F.lit(1)).alias("copies"))
    sequences = (copies.select("*", F.explode(F.sequence(
                            F.lit(0).cast("long"), F.col("tokens") - 1,
                            F.lit(max_tokens).cast("long"))).alias("start"))
                       .withColumn("n_tokens", F.least(F.col("tokens") - F.col("start"), F.lit(max_tokens))))
    histogram = {r.n_tokens: r.n for r in
                 sequences.groupBy("n_tokens").agg(F.sum("copies").alias("n")).collect()}
    limits = optimal_limits(histogram, buckets) or [max_tokens]
    bucket = reduce(lambda a, b: a + b, [(F.col("n_tokens") > F.lit(limit)).cast("int")
                                         for limit in limits[:-1]], F.lit(0))
    padded = F.element_at(F.array(*map(F.lit, limits)), F.col("bucket") + 1)
    # The copies of a sequence divide the bucket's order evenly, from a random place on.
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    place = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(_PLACES)) \
        + F.floor(F.col("__copy") * (F.lit(float(_PLACES)) / F.col("copies")))
    placed = with_slots(sequences.withColumn("bucket", bucket).withColumn("__copy", copy)
                                 .withColumn("__place", F.pmod(place, F.lit(_PLACES))),
                        "bucket", ["__place", "doc_id", "start"],
                        cell=F.floor(F.col("__place") / (_PLACES // _CELLS)))
    per_batch = F.floor(F.lit(batch_tokens) / F.col("padded_to")).cast("long")
    packed = placed.withColumn("padded_to", padded).select(
        "__same", "doc_id", "start", "n_tokens", "bucket", "padded_to",
        F.floor(F.col("slot") / per_batch).alias("batch"),
        F.pmod(F.col("slot"), per_batch).cast("int").alias("row"))
    if not with_text:
        return packed.drop("__same")
    texts = rows.groupBy("__same").agg(F.first(F.col("text").cast("binary")).alias("text"))
    piece = F.expr("coalesce(substring(text, cast(start + 1 as int), cast(n_tokens as int)), cast('' as binary))")
    return packed.join(texts, "__same").withColumn("text", piece).drop("__same")


def length_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into batches of 65,536 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"))
