"""Score story features as debt predictors, for all sources at once.

Every evaluation works on the long table of eligible scores: one row per story
and predictor with a usable score and both labels. A story is predicted
positive at threshold t when its score is strictly greater than t.

Curves are computed in one pass instead of one scan per threshold: each score
is given the index of the highest grid threshold below it (its bucket), labels
are counted per bucket with partial aggregation, and a cumulative sum from the
top of the small (group x step) table gives the confusion matrix at every step.
The bucket is found arithmetically and then checked against the exact grid
values, so a score equal to a threshold is never counted on the wrong side.

The best-threshold search refines a 101-point grid to the right of the best
point until the step is small enough; each round runs for every group still
refining. After the first round the scores are narrowed to the part that can
still move a group's counts, so later rounds read a small fraction of them.
"""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, risk_horizon, safe_div
from payrisk.plans.broadcast import broadcast_if_small
from payrisk.plans.materialize import materialize
from payrisk.plans.quantiles import grouped_quantiles_counted
from payrisk.schemas import (ENT, LABELS, MIN_PAYMENTS_OTHER, MIN_PAYMENTS_SLOPE, PREDICTORS,
                             SLOPE_PREDICTORS, SRC)

GROUP = [SRC, "predictor", "label"]
# What the evaluation needs of a story, besides its source.
STORY_SCORES = ["story_id", "payments_count", *LABELS, *PREDICTORS]
# Side tables here have one row per (source, predictor, label[, step]).
SIDE_ROWS = 5_000_000
# How far a score must be above a threshold when two periods are compared.
CLEARLY = 1e-9


# ---------------------------------------------------------------- story level

def story_stats(stories: DataFrame) -> DataFrame:
    """Per source: story count, mean length in bills, mean duration, stories per payer."""
    return stories.groupBy(SRC).agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("payments_count").alias("mean_payments"),
        F.avg("story_duration_days").alias("mean_duration_days"),
        safe_div(F.count(F.lit(1)), F.countDistinct(ENT)).alias("stories_per_entity"))


def story_risk_rate(stories: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Per source and label: share of all the source's stories with the label."""
    rates = stories.groupBy(SRC).agg(*[F.avg(F.col(y).cast("double")).alias(y) for y in labels])
    return rates.unpivot([SRC], labels, "label", "risk_rate")


def min_payments_for(predictor: Column, chosen: dict[str, int] | None = None) -> Column:
    """The least number of payments a story needs for a predictor, ``chosen`` or by default."""
    least = F.when(predictor.isin(*SLOPE_PREDICTORS), F.lit(MIN_PAYMENTS_SLOPE)) \
             .otherwise(F.lit(MIN_PAYMENTS_OTHER))
    for name, payments in (chosen or {}).items():
        least = F.when(predictor == name, F.lit(payments)).otherwise(least)
    return least


def eligible_scores(stories: DataFrame, predictors: list[str] = PREDICTORS,
                    labels: list[str] = LABELS, min_payments: dict[str, int] | None = None) -> DataFrame:
    """One row per story and predictor with a usable score, labels kept.

    A score is usable when it is neither null nor NaN and its story has at
    least three payments for a slope and two for any other predictor, or as many
    as ``min_payments`` asks for the predictor.
    """
    long = stories.select(SRC, "story_id", "payments_count", *labels,
                          *[F.col(p).cast("double").alias(p) for p in predictors]) \
                  .unpivot([SRC, "story_id", "payments_count", *labels], predictors,
                           "predictor", "score")
    return (long.where(F.col("score").isNotNull() & ~F.isnan("score")
                       & (F.col("payments_count") >= min_payments_for(F.col("predictor"), min_payments)))
                .select(SRC, "story_id", "predictor", "score", *labels))


def labelled(eligible: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Eligible scores in long form over labels: (src, predictor, label, score, y)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(y).alias("label"), F.col(y).alias("y"))
                                for y in labels]))
    return eligible.select(SRC, "predictor", "score", pairs.alias("__l")) \
                   .select(SRC, "predictor", F.col("__l.label").alias("label"), "score",
                           F.col("__l.y").alias("y"))


def score_stats(eligible: DataFrame, *more: Column) -> DataFrame:
    """Per source and predictor: count, min, max, mean and population stddev of the scores,
    which one aggregation gives without sorting them; ``more`` adds aggregates."""
    return eligible.groupBy(SRC, "predictor").agg(
        F.count(F.lit(1)).alias("score_count"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
        F.avg("score").alias("score_mean"),
        F.stddev_pop("score").alias("score_stddev"), *more)


def _medians(eligible: DataFrame) -> DataFrame:
    """The exact median score per source and predictor.

    The scores are counted in bins a tenth of their size wide, which suits any spread of
    them, and only those in the bins with the middle ranks are sorted.
    """
    keys = [SRC, "predictor"]
    # Sizes outside e**-8 to e**8 share a bin, so the bins keep the order of all scores.
    size = F.floor(10 * F.least(F.greatest(F.ln(F.abs("score")), F.lit(-8.0)), F.lit(8.0))) + 81
    at = F.when(F.col("score") > 0, size).when(F.col("score") < 0, -size).otherwise(F.lit(0))
    binned = eligible.select(*keys, "score", at.cast("int").alias("__bin"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (F.col("__all") - 1) / 2
    wanted = (binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("__n"))
              .select(*keys, "__bin", (F.sum("__n").over(upto) - F.col("__n")).alias("__below"),
                      F.sum("__n").over(upto).alias("__upto"), F.sum("__n").over(group).alias("__all"))
              .where((F.col("__below") <= F.ceil(middle)) & (F.col("__upto") > F.floor(middle))))
    wanted = broadcast_if_small(wanted, SIDE_ROWS)
    return grouped_quantiles_counted(
        binned.join(wanted.select(*keys, "__bin"), [*keys, "__bin"]), keys, "score", {"score_median": 0.5},
        part_of=wanted.groupBy(*keys).agg(F.min("__below").alias("__below"), F.max("__all").alias("__all")))


def predictor_stats(eligible: DataFrame, exact_median: bool = True,
                    accuracy: int = 10000, stats: DataFrame | None = None) -> DataFrame:
    """Per source and predictor: count, min, max, mean, median, population stddev.

    ``stats``: the ``score_stats`` of the same scores, if they are there already."""
    if exact_median:
        base = stats or score_stats(eligible)
        base = base.join(_medians(eligible), [SRC, "predictor"], "left")
    else:
        base = score_stats(eligible, F.percentile_approx("score", 0.5, accuracy).alias("score_median"))
    return base.select(SRC, "predictor", "score_count", "score_min", "score_max", "score_mean",
                       "score_median", "score_stddev")


def source_predictors(stories: DataFrame, predictors: list[str] = PREDICTORS) -> DataFrame:
    """Every (source with stories, predictor) pair."""
    return stories.select(SRC).distinct() \
                  .select(SRC, F.explode(F.array(*[F.lit(p) for p in predictors])).alias("predictor"))


def default_bounds(stories: DataFrame, stats: DataFrame, lo: float | None = None,
                   hi: float | None = None) -> DataFrame:
    """Per (source, predictor): grid bounds, by default mean -/+ 3 stddev, or 1
    and 1 when the predictor has no eligible score."""
    s = source_predictors(stories).join(stats.select(SRC, "predictor", "score_mean",
                                                     "score_stddev"),
                                        [SRC, "predictor"], "left")
    known = F.col("score_mean").isNotNull() & F.col("score_stddev").isNotNull()
    lo_c = F.lit(float(lo)) if lo is not None else \
        F.when(known, F.col("score_mean") - 3 * F.col("score_stddev")).otherwise(F.lit(1.0))
    hi_c = F.lit(float(hi)) if hi is not None else \
        F.when(known, F.col("score_mean") + 3 * F.col("score_stddev")).otherwise(F.lit(1.0))
    return s.select(SRC, "predictor", lo_c.alias("lo"), hi_c.alias("hi"))


# ---------------------------------------------------------------- thresholds

def grid_threshold(lo: Column, hi: Column, i: Column, steps: int, mode: str) -> Column:
    """Threshold i of a grid: ``ratio`` is lo + i*(hi-lo)/steps (curves),
    ``step`` is lo + i*((hi-lo)/steps) (best-threshold search)."""
    i = i.cast("double")
    if mode == "ratio":
        return lo + (i * (hi - lo)) / F.lit(float(steps))
    return lo + i * ((hi - lo) / F.lit(float(steps)))


def threshold_grid(bounds: DataFrame, steps: int = 100, mode: str = "ratio") -> DataFrame:
    """Explode bounds into steps 0..steps with their thresholds."""
    return bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step")) \
                 .withColumn("threshold", grid_threshold(F.col("lo"), F.col("hi"), F.col("step"),
                                                         steps, mode))


def _bucket(score: Column, lo: Column, hi: Column, steps: int, mode: str) -> Column:
    """Highest step i with threshold_i < score, or -1; exact.

    An arithmetic guess is widened to a window of candidates whose thresholds
    are compared exactly; if the window does not bracket the score (a
    degenerate grid), an exact count over all steps is used instead.
    """
    def t(i: Column) -> Column:
        return grid_threshold(lo, hi, i, steps, mode)

    width = hi - lo
    ratio = F.try_divide(score - lo, width) * F.lit(float(steps))
    guess = F.when(width > 0, F.ceil(ratio) - 1).otherwise(F.lit(-1))
    base = F.least(F.greatest(guess - 2, F.lit(-1)), F.lit(steps)).cast("int")
    inc = F.lit(0)
    for j in range(1, 5):
        c = base + j
        inc = inc + F.when((c <= steps) & (t(c) < score), F.lit(1)).otherwise(F.lit(0))
    fast = base + inc
    ok_low = (base < 0) | (t(base) < score)
    ok_high = (base + 5 > steps) | (t(base + 5) >= score)
    exact = F.size(F.filter(F.sequence(F.lit(0), F.lit(steps)),
                            lambda i: grid_threshold(lo, hi, i, steps, mode) < score)) - 1
    # A zero-width grid has every threshold equal to lo.
    flat = F.when(score > lo, F.lit(steps)).otherwise(F.lit(-1))
    return F.when(width == 0, flat).when(ok_low & ok_high, fast).otherwise(exact)


def confusion_sweep(scored: DataFrame, bounds: DataFrame, steps: int = 100,
                    mode: str = "ratio", measured: bool = False) -> DataFrame:
    """Confusion counts at every grid step of every group.

    ``scored``: (src, predictor, label, score, y[, w]); an optional ``w`` is
    the number of scores a row stands for. ``bounds``: one row per
    group (src, predictor, label) with lo and hi; every group gets all steps,
    with zero counts when it has no scores.
    Returns group, step, threshold, tp, fn, fp, tn.
    """
    # ``measured``: the caller has already counted the bounds table.
    b = bounds if measured else broadcast_if_small(bounds.select(*GROUP, "lo", "hi"), SIDE_ROWS)
    bucketed = scored.join(b, GROUP).withColumn(
        "__b", _bucket(F.col("score"), F.col("lo"), F.col("hi"), steps, mode))
    if "w" in scored.columns:
        # Weighted rows: each stands for ``w`` scores on the same side of every threshold.
        pos = F.sum(F.when(F.col("y"), F.col("w")).otherwise(F.lit(0)))
        neg = F.sum(F.when(~F.col("y"), F.col("w")).otherwise(F.lit(0)))
    else:
        pos, neg = count_if(F.col("y")), count_if(~F.col("y"))
    counts = bucketed.groupBy(*GROUP, "__b").agg(pos.alias("__pos"), neg.alias("__neg"))
    grid = threshold_grid(bounds.select(*GROUP, "lo", "hi"), steps, mode)
    # Step -1 holds the scores at or below every threshold: it only adds to the
    # class totals, which a whole-group frame of the same window gives.
    below = bounds.select(*GROUP, "lo", "hi", F.lit(-1).alias("step"),
                          F.lit(None).cast("double").alias("threshold"))
    ordered = Window.partitionBy(*GROUP).orderBy(F.col("step").desc())
    top = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos_b, neg_b = F.coalesce("__pos", F.lit(0)), F.coalesce("__neg", F.lit(0))
    swept = (grid.unionByName(below)
                 .join(counts.withColumnRenamed("__b", "step"), [*GROUP, "step"], "left")
                 .withColumn("tp", F.sum(pos_b).over(top).cast("long"))
                 .withColumn("fp", F.sum(neg_b).over(top).cast("long"))
                 .withColumn("__P", F.sum(pos_b).over(whole).cast("long"))
                 .withColumn("__N", F.sum(neg_b).over(whole).cast("long"))
                 .where(F.col("step") >= 0))
    return swept.select(*GROUP, "step", "threshold", "lo", "hi", "tp",
                        (F.col("__P") - F.col("tp")).alias("fn"), "fp",
                        (F.col("__N") - F.col("fp")).alias("tn"))


def with_metrics(counts: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Add recall, fpr, accuracy, precision, f1 and (given risk rates) kappa.

    recall and fpr are 0 on an empty class; accuracy is null on no rows;
    precision is null when nothing is predicted positive; f1 is null when tp
    is 0. kappa = (accuracy - r) / (1 - r) with r the share of *all* stories
    carrying the label (the source's base rate, not the chance agreement of
    Cohen's kappa); null when accuracy is null or r is 1.
    """
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    out = (counts
           .withColumn("recall", F.coalesce(safe_div(tp, tp + fn), F.lit(0.0)))
           .withColumn("fpr", F.coalesce(safe_div(fp, fp + tn), F.lit(0.0)))
           .withColumn("accuracy", safe_div(tp + tn, tp + fn + fp + tn))
           .withColumn("precision", safe_div(tp, tp + fp))
           .withColumn("f1", F.when(tp > 0, safe_div(2 * tp, 2 * tp + fp + fn))))
    if rates is not None:
        out = out.join(rates, [SRC, "label"], "left").withColumn(
            "kappa", safe_div(F.col("accuracy") - F.col("risk_rate"),
                              F.lit(1.0) - F.col("risk_rate")))
    return out


def group_bounds(stories: DataFrame, stats: DataFrame, lo: float | None = None,
                 hi: float | None = None, labels: list[str] = LABELS) -> DataFrame:
    """Default bounds per (source, predictor) repeated for every label."""
    return default_bounds(stories, stats, lo, hi).select(
        "*", F.explode(F.array(*[F.lit(y) for y in labels])).alias("label"))


def roc_curve(swept: DataFrame) -> DataFrame:
    return with_metrics(swept).select(*GROUP, "step", "threshold", "fpr", "recall")


def roc_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area over the grid points only, summed from the highest
    threshold to the lowest (the curve is not closed at (0,0) or (1,1))."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("step").desc())
    prev_f = F.lag("fpr").over(w)
    prev_r = F.lag("recall").over(w)
    term = (F.col("fpr") - prev_f) * (prev_r + F.col("recall")) / F.lit(2.0)
    terms = curve.withColumn("__term", term).where(F.col("__term").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("step")).alias("k"),
                                                   F.col("__term").alias("v"))))
    summed = F.aggregate(ordered, F.lit(0.0), lambda acc, e: acc + e["v"])
    return (curve.select(*GROUP).distinct()
            .join(terms.groupBy(*GROUP).agg(summed.alias("roc_auc")), GROUP, "left")
            .select(*GROUP, F.coalesce("roc_auc", F.lit(0.0)).alias("roc_auc")))


def threshold_metrics(scored: DataFrame, groups: DataFrame, rates: DataFrame,
                      threshold: float, round_scores: int | None = None) -> DataFrame:
    """Confusion matrix and metrics at one threshold per (source, predictor, label).

    ``groups`` lists every group to report, so groups without scores get zero
    counts. ``round_scores`` compares rounded scores (for sign tests).
    """
    s = F.col("score") if round_scores is None else F.round("score", round_scores)
    pos = s > F.lit(float(threshold))
    counts = scored.groupBy(*GROUP).agg(
        count_if(pos & F.col("y")).alias("tp"), count_if(~pos & F.col("y")).alias("fn"),
        count_if(pos & ~F.col("y")).alias("fp"), count_if(~pos & ~F.col("y")).alias("tn"))
    full = groups.select(*GROUP).join(counts, GROUP, "left").fillna(0, ["tp", "fn", "fp", "tn"])
    return with_metrics(full, rates)


# ---------------------------------------------------------------- best threshold

def refine_best(scored: DataFrame, bounds: DataFrame, rates: DataFrame | None, metric: str = "f1",
                min_precision: float = 0.001) -> DataFrame:
    """Best metric value and its threshold per group by the refining grid search.

    Each round evaluates lo + i*step, i = 0..100, step = (hi - lo)/100, and
    keeps the first point with the highest non-null value (or lo with a null
    value when there is none). A group stops when step <= min_precision;
    otherwise it searches [best, best + step] next. Only the right side of the
    best point is refined, so the result is not a global optimum.

    From the second round on, the scores are first narrowed to the group's
    window (see ``narrow_scores``): only the first round and that one
    narrowing read every score, later rounds read about 3% of the previous one.
    """
    steps = 100
    state = (bounds.select(*GROUP, "lo", "hi")
             .withColumn("done", F.lit(False))
             .withColumn("best_value", F.lit(None).cast("double"))
             .withColumn("best_threshold", F.lit(None).cast("double")))
    state = materialize(state, "search")
    pool = scored.select(*GROUP, "score", "y")
    for round_no in count():  # every round divides the steps by their number
        active = state.where(~F.col("done")).select(*GROUP, "lo", "hi")
        groups = active.count()
        if groups == 0:
            break
        side = F.broadcast(active) if groups <= SIDE_ROWS else active
        if round_no > 0:
            pool = materialize(narrow_scores(pool, side, steps), "search-scores")
        swept = with_metrics(confusion_sweep(pool, side, steps, "step", measured=True), rates)
        order = Window.partitionBy(*GROUP).orderBy(F.col(metric).desc_nulls_last(), "step")
        best = (swept.withColumn("__r", F.row_number().over(order)).where(F.col("__r") == 1)
                .select(*GROUP, "lo", "hi", F.col(metric).alias("__v"),
                        F.col("threshold").alias("__t")))
        step_size = (F.col("hi") - F.col("lo")) / F.lit(float(steps))
        finished = step_size <= F.lit(float(min_precision))
        advanced = best.select(
            *GROUP,
            F.when(finished, F.col("lo")).otherwise(F.col("__t")).alias("lo"),
            F.when(finished, F.col("hi")).otherwise(F.col("__t") + step_size).alias("hi"),
            finished.alias("done"),
            F.col("__v").alias("best_value"), F.col("__t").alias("best_threshold"))
        state = materialize(state.where(F.col("done")).unionByName(advanced), "search")
    return state.select(*GROUP, "best_value", "best_threshold")


def later_period_test(stories: DataFrame, split: date) -> DataFrame:
    """Thresholds found on the stories settled by ``split``, measured on those begun since.

    A story is settled once its last due date and its horizon are past; the others that
    began before ``split`` take no part. A score counts as above a threshold only if it
    is so by more than ``CLEARLY``, since a tie broken by float noise would not repeat.
    """
    settled = F.date_add("due_date_last", risk_horizon()) <= F.lit(split)
    earlier = materialize(eligible_scores(stories.where(settled)), "earlier-scores")
    later = materialize(eligible_scores(stories.where(F.col("due_date_first") >= F.lit(split))), "later-scores")
    stats = earlier.groupBy(SRC, "predictor").agg(
        F.count(F.lit(1)).alias("earlier_count"), F.avg("score").alias("score_mean"),
        F.stddev_pop("score").alias("score_stddev"))
    stats = materialize(stats, "earlier-stats")
    bounds = group_bounds(earlier, stats).join(stats.select(SRC, "predictor"), [SRC, "predictor"], "left_semi")
    clearly = lambda scores: labelled(scores).withColumn("score", F.col("score") - CLEARLY)
    best = refine_best(clearly(earlier), bounds, None, "f1").select(
        *GROUP, F.col("best_threshold").alias("threshold"), F.col("best_value").alias("earlier_f1"))
    best = materialize(best, "earlier-thresholds")
    counts = later.groupBy(SRC, "predictor").agg(F.count(F.lit(1)).alias("later_count"))
    return (metrics_at(clearly(later), best).join(best.drop("threshold"), GROUP)
            .join(stats, [SRC, "predictor"]).join(counts, [SRC, "predictor"], "left")
            .select(*GROUP, "earlier_count", F.coalesce("later_count", F.lit(0)).alias("later_count"),
                    "threshold", "earlier_f1", "tp", "fn", "fp", "tn", "recall", "precision", "accuracy", "f1"))


def narrow_scores(pool: DataFrame, windows: DataFrame, steps: int = 100) -> DataFrame:
    """Shrink the scores of each group still searching to what its later rounds can tell apart.

    ``pool``: (src, predictor, label, score, y[, w]); ``windows``: (src,
    predictor, label, lo, hi) of the groups still searching; other groups'
    rows are dropped. Every later grid point lies in [lo, cut]: a round's grid
    starts at one of the previous grid's points and ends one previous step
    beyond it, so the points never pass hi + (1 + 1/100 + ...) * step, and
    ``cut`` adds a further step and a relative float margin. Scores at or below
    lo are predicted negative at every later point, scores above cut positive,
    so each side collapses to one weighted row per (group, label value) whose
    score is its member nearest the window. Equal scores in the window merge too.
    """
    step = (F.col("hi") - F.col("lo")) / F.lit(float(steps))
    cut = (F.col("hi") + F.lit(2.0) * step
           + F.lit(1e-9) * (F.abs(F.col("lo")) + F.abs(F.col("hi"))))
    w = F.col("w") if "w" in pool.columns else F.lit(1).cast("long")
    side = F.when(F.col("score") <= F.col("lo"), F.lit(-1)) \
            .when(F.col("score") > cut, F.lit(1)).otherwise(F.lit(0))
    # Window scores keep their value as key; each outside side is one key.
    key = F.when(side == 0, F.col("score"))
    return (pool.join(windows.select(*GROUP, "lo", "hi"), GROUP)
                .groupBy(*GROUP, "y", side.alias("__side"), key.alias("__key"))
                .agg(F.when(F.col("__side") == 1, F.min("score"))
                      .otherwise(F.max("score")).alias("score"),
                     F.sum(w).cast("long").alias("w"))
                .select(*GROUP, "score", "y", "w"))


def metrics_at(scored: DataFrame, thresholds: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Confusion matrix and metrics of each group at its own threshold.

    ``thresholds``: one row per (src, predictor, label) with ``threshold``;
    groups without scores get zero counts.
    """
    t = broadcast_if_small(thresholds.select(*GROUP, "threshold"), SIDE_ROWS)
    pos = F.col("score") > F.col("threshold")
    counts = scored.join(t, GROUP).groupBy(*GROUP).agg(
        count_if(pos & F.col("y")).alias("tp"), count_if(~pos & F.col("y")).alias("fn"),
        count_if(pos & ~F.col("y")).alias("fp"), count_if(~pos & ~F.col("y")).alias("tn"))
    full = thresholds.select(*GROUP, "threshold").join(counts, GROUP, "left") \
                     .fillna(0, ["tp", "fn", "fp", "tn"])
    return with_metrics(full, rates)
