"""Mix a corpus's sources to target weights.

Temperature mixing: a source's share of the tokens is raised to an exponent
between 0 (all sources equal) and 1 (as they are) and normalised. The exponent
is found by bisection, so that the mix reaches a wanted entropy or that no
source is repeated more than a limit. Every source then gets its part of the
token budget as passes over its documents, each pass in its own permutation of
blocks; the last pass ends where the source's budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.common import byte_tokens, table

#: Sources whose sizes agree to about one part in this many share a bin when the exponent is sought.
BINS_PER_OCTAVE = 1000


def _weights(bins: list[tuple[int, float]], exponent: float) -> list[float]:
    """The weight of one source of each bin (sources, tokens of each)."""
    total = sum(count * tokens for count, tokens in bins)
    powers = [(tokens / total) ** exponent for _, tokens in bins]
    norm = sum(count * p for (count, _), p in zip(bins, powers))
    return [p / norm for p in powers]


def _budget(bins: list[tuple[int, float]], weights: list[float]) -> float:
    """The smallest budget under which every source is read once at least."""
    return max(tokens / w for (_, tokens), w in zip(bins, weights))


def find_exponent(bins: list[tuple[int, float]], entropy: float | None = None,
                  max_passes: float | None = None, budget: float | None = None) -> float:
    """Bisect the exponent for a mix of ``entropy`` bits, or of at most ``max_passes`` passes.

    The largest exponent that reaches the target is returned: the mix stays as
    near to the corpus's own shares as it can under an entropy target, while a
    repetition limit gives the flattest mix that keeps within it. Targets out
    of reach give the nearest end, 0 or 1.
    """
    def meets(exponent: float) -> bool:
        weights = _weights(bins, exponent)
        if entropy is not None:
            return -sum(c * w * math.log2(w) for (c, _), w in zip(bins, weights)) >= entropy
        tokens = budget or _budget(bins, weights)
        return max(tokens * w / t for (_, t), w in zip(bins, weights)) > max_passes

    low, high = 0.0, 1.0
    if meets(high):
        return high
    if not meets(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if meets(middle) else (low, middle)
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, entropy: float | None = None, max_passes: float = 2.0,
                budget: int | None = None, blocks: int = 1024, seed: int = 0) -> DataFrame:
    """``docs`` as the mix reads it, with columns mix_weight, mix_pass and mix_turn added.

    Give ``entropy`` in bits, or leave it out to flatten the mix as far as no
    source is read more than ``max_passes`` times. ``budget`` is the mix's size
    in tokens (UTF-8 bytes and an end token each); without one it is the least
    that holds every document once, so that none is left out. A document comes
    once for each pass (``mix_pass``, from 0) that reaches it. ``mix_turn`` runs
    from 0 to 1 over each source's budget: reading in its order keeps the
    weights all along. Null is a source like any other, a repeated row counts
    as often as it occurs and an empty table gives no rows. Columns of ``docs``
    that have one of the added names are replaced. The driver sees sources only
    in bins of equal size; no source is held in one task.
    """
    docs = docs.drop("mix_weight", "mix_pass", "mix_turn")
    rows = (docs.withColumn("__source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")),
                                                   F.lit("")))
                .withColumn("__tokens", byte_tokens())
                .withColumn("__block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks))))
    sizes = rows.groupBy("__source", "__block").agg(F.sum("__tokens").alias("__size"))
    sources = sizes.groupBy("__source").agg(F.sum("__size").alias("__all"))
    bins = [(r.n, r.tokens / r.n) for r in
            sources.groupBy(F.round(F.log2("__all") * BINS_PER_OCTAVE).alias("bin"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("__all").alias("tokens"))
                   .orderBy("bin").collect()]
    if not bins:
        return (docs.withColumn("mix_weight", F.lit(0.0)).withColumn("mix_pass", F.lit(0))
                    .withColumn("mix_turn", F.lit(0.0)))
    exponent = find_exponent(bins, entropy, None if entropy is not None else max_passes, budget)
    weights = _weights(bins, exponent)
    total = sum(count * tokens for count, tokens in bins)
    norm = sum(count * (tokens / total) ** exponent for count, tokens in bins)
    tokens = float(budget or _budget(bins, weights))

    # Without a given budget each document is due once at least, whatever rounding does.
    least = F.lit(0) if budget else F.col("__all")
    plan = (sources.withColumn("mix_weight", F.pow(F.col("__all") / total, F.lit(exponent)) / norm)
                   .withColumn("__wanted", F.greatest(F.floor(F.col("mix_weight") * tokens), least)))
    before = (Window.partitionBy("__source", "mix_pass")
                    .orderBy(F.xxhash64("__block", "mix_pass", F.lit(seed)), "__block")
                    .rowsBetween(Window.unboundedPreceding, -1))
    turns = (sizes.join(plan, "__source")
                  .withColumn("mix_pass", F.explode(F.sequence(
                      F.lit(0), F.greatest(F.ceil(F.col("__wanted") / F.col("__all")).cast("int") - 1,
                                           F.lit(0)))))
                  .withColumn("__begin", F.col("mix_pass") * F.col("__all")
                              + F.coalesce(F.sum("__size").over(before), F.lit(0)))
                  .where(F.col("__begin") < F.col("__wanted"))
                  .select("__source", "__block", "mix_weight", "mix_pass", "__begin", "__wanted"))
    read = (Window.partitionBy("__source", "__block", "mix_pass")
                  .orderBy(F.xxhash64("doc_id", "mix_pass", F.lit(seed)), "doc_id")
                  .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.col("__begin") + F.coalesce(F.sum("__tokens").over(read), F.lit(0))
    return (rows.join(turns, ["__source", "__block"])
                .withColumn("__at", begin)
                .where(F.col("__at") < F.col("__wanted"))
                .withColumn("mix_turn", F.col("__at") / F.col("__wanted"))
                .select(*docs.columns, "mix_weight", "mix_pass", "mix_turn"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the sources of all documents, with at most two passes over any source."""
    mixed = mix_sources(table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_weight", "mix_pass", "mix_turn")
