"""Jobs that evaluate the story predictors against the debt labels per source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.chain import Chain
from payrisk.jobs.common import written
from payrisk.jobs.stories import STORIES_CTE
from payrisk.operators import evaluate as ev
from payrisk.plans.materialize import work_tables
from payrisk.schemas import PREDICTORS, SLOPE_PREDICTORS, SRC

GROUP = ev.GROUP


def story_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: stories, mean bills and days per story, stories per payer."""
    return ev.story_stats(Chain(spark, root).stories)


STORY_STATS_SQL = f"""WITH {STORIES_CTE}
SELECT data_source_id, count(*) AS stories, avg(payments_count) AS mean_payments,
       avg(story_duration_days) AS mean_duration_days,
       count(*) / count(DISTINCT legal_entity_id) AS stories_per_entity
FROM stories GROUP BY data_source_id"""


def story_risk_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per source and label: share of stories carrying the label."""
    return Chain(spark, root).rates


STORY_RISK_RATE_SQL = f"""WITH {STORIES_CTE}
SELECT data_source_id, 'denotes_any_risk' AS label,
       avg(CAST(denotes_any_risk AS DOUBLE)) AS risk_rate FROM stories GROUP BY data_source_id
UNION ALL
SELECT data_source_id, 'denotes_significant_risk',
       avg(CAST(denotes_significant_risk AS DOUBLE)) FROM stories GROUP BY data_source_id"""

_ELIGIBLE_UNION = "\nUNION ALL\n".join(
    f"""SELECT data_source_id, story_id, '{p}' AS predictor, {p} AS score, denotes_any_risk,
       denotes_significant_risk FROM stories
WHERE {p} IS NOT NULL AND NOT isnan({p})
  AND payments_count >= {3 if p in SLOPE_PREDICTORS else 2}"""
    for p in PREDICTORS)

ELIGIBLE_CTE = STORIES_CTE + f""",
eligible AS (
{_ELIGIBLE_UNION}),
scored AS (
  SELECT data_source_id, predictor, 'denotes_any_risk' AS label, score, denotes_any_risk AS y
  FROM eligible
  UNION ALL
  SELECT data_source_id, predictor, 'denotes_significant_risk', score, denotes_significant_risk
  FROM eligible),
rates AS (
  SELECT data_source_id, 'denotes_any_risk' AS label,
         avg(CAST(denotes_any_risk AS DOUBLE)) AS risk_rate FROM stories GROUP BY data_source_id
  UNION ALL
  SELECT data_source_id, 'denotes_significant_risk',
         avg(CAST(denotes_significant_risk AS DOUBLE)) FROM stories GROUP BY data_source_id),
pstats AS (
  SELECT data_source_id, predictor, count(*) AS score_count, min(score) AS score_min,
         max(score) AS score_max, avg(score) AS score_mean,
         quantile_cont(score, 0.5) AS score_median, stddev_pop(score) AS score_stddev
  FROM eligible GROUP BY data_source_id, predictor),
pairs AS (
  SELECT s.data_source_id, p.predictor
  FROM (SELECT DISTINCT data_source_id FROM stories) s
  CROSS JOIN (VALUES {", ".join(f"('{p}')" for p in PREDICTORS)}) p(predictor)),
bounds AS (
  SELECT p.data_source_id, p.predictor,
         CASE WHEN s.score_mean IS NOT NULL AND s.score_stddev IS NOT NULL
              THEN s.score_mean - 3 * s.score_stddev ELSE 1.0 END AS lo,
         CASE WHEN s.score_mean IS NOT NULL AND s.score_stddev IS NOT NULL
              THEN s.score_mean + 3 * s.score_stddev ELSE 1.0 END AS hi
  FROM pairs p LEFT JOIN pstats s USING (data_source_id, predictor)),
grid AS (
  SELECT data_source_id, predictor, CAST(i AS INTEGER) AS step,
         lo + (i * (hi - lo)) / 100.0 AS threshold
  FROM bounds, range(0, 101) t(i)),
labelled_grid AS (
  SELECT g.*, l.label FROM grid g
  CROSS JOIN (VALUES ('denotes_any_risk'), ('denotes_significant_risk')) l(label)),
sweep AS (
  SELECT g.data_source_id, g.predictor, g.label, g.step, g.threshold,
         count(s.score) FILTER (WHERE s.score > g.threshold AND s.y) AS tp,
         count(s.score) FILTER (WHERE NOT (s.score > g.threshold) AND s.y) AS fn,
         count(s.score) FILTER (WHERE s.score > g.threshold AND NOT s.y) AS fp,
         count(s.score) FILTER (WHERE NOT (s.score > g.threshold) AND NOT s.y) AS tn
  FROM labelled_grid g LEFT JOIN scored s
    ON s.data_source_id = g.data_source_id AND s.predictor = g.predictor AND s.label = g.label
  GROUP BY g.data_source_id, g.predictor, g.label, g.step, g.threshold),
sweep_metrics AS (
  SELECT w.*,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
         CASE WHEN tp + fn + fp + tn = 0 THEN NULL ELSE (tp + tn) / (tp + fn + fp + tn) END
             AS accuracy,
         CASE WHEN tp = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
         r.risk_rate
  FROM sweep w LEFT JOIN rates r USING (data_source_id, label))"""


def eligible_scores(spark: SparkSession, root: str,
                    min_payments: dict[str, int] | None = None) -> DataFrame:
    """One row per story and predictor with a usable score, both labels kept.

    ``min_payments`` sets the least story length of chosen predictors.
    """
    return ev.eligible_scores(Chain(spark, root).stories, min_payments=min_payments)


ELIGIBLE_SCORES_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, story_id, predictor, score, denotes_any_risk, denotes_significant_risk
FROM eligible"""


def predictor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source and predictor: count, extremes, mean, exact median, stddev."""
    return Chain(spark, root).predictor_stats


PREDICTOR_STATS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, predictor, score_count, score_min, score_max, score_mean, score_median,
       score_stddev FROM pstats"""


def predictor_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per source and predictor: exact count and a bounded-memory median estimate."""
    stats = ev.predictor_stats(Chain(spark, root).eligible, exact_median=False)
    return stats.select(SRC, "predictor", "score_count",
                        F.col("score_median").alias("score_median_approx"))


def threshold_grid(spark: SparkSession, root: str, steps: int = 100, lo: float | None = None,
                   hi: float | None = None) -> DataFrame:
    """Per source and predictor: the curve thresholds, mean -/+ 3 stddev by default."""
    chain = Chain(spark, root)
    bounds = ev.default_bounds(chain.stories, chain.score_stats, lo, hi)
    return ev.threshold_grid(bounds, steps).select(SRC, "predictor", "step", "threshold")


THRESHOLD_GRID_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, predictor, step, threshold FROM grid"""


def threshold_metrics(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Confusion matrix and metrics of every predictor and label at threshold t."""
    chain = Chain(spark, root)
    m = ev.threshold_metrics(chain.scored, chain.bounds, chain.rates, t)
    return m.select(*GROUP, "tp", "fn", "fp", "tn", "recall", "fpr", "accuracy", "precision",
                    "f1", "kappa")


THRESHOLD_METRICS_SQL = f"""WITH {ELIGIBLE_CTE},
at_t AS (
  SELECT g.data_source_id, g.predictor, l.label,
         count(s.score) FILTER (WHERE s.score > 0.5 AND s.y) AS tp,
         count(s.score) FILTER (WHERE NOT (s.score > 0.5) AND s.y) AS fn,
         count(s.score) FILTER (WHERE s.score > 0.5 AND NOT s.y) AS fp,
         count(s.score) FILTER (WHERE NOT (s.score > 0.5) AND NOT s.y) AS tn
  FROM pairs g CROSS JOIN (VALUES ('denotes_any_risk'), ('denotes_significant_risk')) l(label)
  LEFT JOIN scored s ON s.data_source_id = g.data_source_id AND s.predictor = g.predictor
                    AND s.label = l.label
  GROUP BY g.data_source_id, g.predictor, l.label)
SELECT a.data_source_id, a.predictor, a.label, a.tp, a.fn, a.fp, a.tn,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN tp + fn + fp + tn = 0 THEN NULL ELSE (tp + tn) / (tp + fn + fp + tn) END
           AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn + fp + tn = 0 OR r.risk_rate = 1 THEN NULL
            ELSE ((tp + tn) / (tp + fn + fp + tn) - r.risk_rate) / (1 - r.risk_rate) END AS kappa
FROM at_t a LEFT JOIN rates r USING (data_source_id, label)"""


def _bounds(chain: Chain, lo: float | None, hi: float | None) -> DataFrame:
    """The caller's threshold range, or each group's own where an end is left out."""
    if lo is None and hi is None:
        return chain.bounds
    return ev.group_bounds(chain.stories, chain.score_stats, lo, hi)


def roc_curve(spark: SparkSession, root: str, lo: float | None = None,
              hi: float | None = None) -> DataFrame:
    """ROC points (fpr, recall) of every predictor and label over the default or a given range."""
    chain = Chain(spark, root)
    return ev.roc_curve(ev.confusion_sweep(chain.scored, _bounds(chain, lo, hi)))


ROC_CURVE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, predictor, label, step, threshold, fpr, recall FROM sweep_metrics"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under each ROC curve, over the grid points only."""
    return Chain(spark, root).roc_auc


ROC_AUC_SQL = f"""WITH {ELIGIBLE_CTE},
terms AS (
  SELECT data_source_id, predictor, label,
         (fpr - lag(fpr) OVER w) * (lag(recall) OVER w + recall) / 2 AS term
  FROM sweep_metrics
  WINDOW w AS (PARTITION BY data_source_id, predictor, label ORDER BY step DESC))
SELECT data_source_id, predictor, label, coalesce(sum(term), 0.0) AS roc_auc
FROM terms GROUP BY data_source_id, predictor, label"""


def threshold_sweep(spark: SparkSession, root: str, steps: int = 100, lo: float | None = None,
                    hi: float | None = None) -> DataFrame:
    """F1, accuracy and kappa of every predictor and label along the grid."""
    chain = Chain(spark, root)
    bounds = ev.group_bounds(chain.stories, chain.score_stats, lo, hi)
    swept = ev.with_metrics(ev.confusion_sweep(chain.scored, bounds, steps), chain.rates)
    return swept.select(*GROUP, "step", "threshold", "tp", "tn", "f1", "accuracy", "kappa")


THRESHOLD_SWEEP_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, predictor, label, step, threshold, tp, tn, f1, accuracy,
       CASE WHEN accuracy IS NULL OR risk_rate = 1 THEN NULL
            ELSE (accuracy - risk_rate) / (1 - risk_rate) END AS kappa
FROM sweep_metrics"""


def kappa_curve(spark: SparkSession, root: str, steps: int = 100, lo: float | None = None,
                hi: float | None = None) -> DataFrame:
    """Kappa of every predictor and label along a grid that the caller may set."""
    return threshold_sweep(spark, root, steps, lo, hi).select(*GROUP, "step", "threshold", "kappa")


KAPPA_CURVE_SQL = f"""
SELECT data_source_id, predictor, label, step, threshold, kappa FROM ({THRESHOLD_SWEEP_SQL})"""


def f1_max(spark: SparkSession, root: str, min_precision: float = 0.001, lo: float | None = None,
           hi: float | None = None) -> DataFrame:
    """Best F1 and its threshold per source, predictor and label (refining search).

    The search starts from the default range or from ``lo`` to ``hi``."""
    chain = Chain(spark, root)
    best = ev.refine_best(chain.scored, _bounds(chain, lo, hi), chain.rates, "f1", min_precision)
    return best.select(*GROUP, F.col("best_value").alias("f1_best"),
                       F.col("best_threshold").alias("f1_best_threshold"))


def kappa_max(spark: SparkSession, root: str, min_precision: float = 0.001, lo: float | None = None,
              hi: float | None = None) -> DataFrame:
    """Best kappa and its threshold per source, predictor and label (refining search)."""
    chain = Chain(spark, root)
    best = ev.refine_best(chain.scored, _bounds(chain, lo, hi), chain.rates, "kappa", min_precision)
    return best.select(*GROUP, F.col("best_value").alias("kappa_best"),
                       F.col("best_threshold").alias("kappa_best_threshold"))


def later_period_test(spark: SparkSession, root: str, split: date = date(2020, 1, 1)) -> DataFrame:
    """How well the best thresholds of the time before ``split`` foretell debts after it."""
    return ev.later_period_test(Chain(spark, root).stories, split)


def slope_sign_f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of 'a rising trend foretells debt' per source, slope predictor and label."""
    return Chain(spark, root).slope_sign_f1()


SLOPE_SIGN_F1_SQL = f"""WITH {ELIGIBLE_CTE},
at_zero AS (
  SELECT g.data_source_id, g.predictor, l.label,
         count(s.score) FILTER (WHERE round(s.score, 12) > 0 AND s.y) AS tp,
         count(s.score) FILTER (WHERE NOT (round(s.score, 12) > 0) AND s.y) AS fn,
         count(s.score) FILTER (WHERE round(s.score, 12) > 0 AND NOT s.y) AS fp
  FROM pairs g CROSS JOIN (VALUES ('denotes_any_risk'), ('denotes_significant_risk')) l(label)
  LEFT JOIN scored s ON s.data_source_id = g.data_source_id AND s.predictor = g.predictor
                    AND s.label = l.label
  WHERE g.predictor IN ('regression_line_a1_for_delay', 'regression_line_a1_for_severity')
  GROUP BY g.data_source_id, g.predictor, l.label)
SELECT data_source_id, predictor, label,
       CASE WHEN tp = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_at_zero
FROM at_zero"""


REPORT_COLUMNS = [*GROUP, "stories", "mean_payments", "mean_duration_days", "stories_per_entity",
                  "risk_rate", "score_count", "score_mean", "score_median", "score_stddev",
                  "roc_auc", "f1_best", "f1_best_threshold", "f1_at_zero"]


def predictor_report(chain: Chain, min_stories: int = 100) -> DataFrame:
    """The predictor report of a chain: one row per source, predictor and label."""
    stats = ev.story_stats(chain.stories).where(F.col("stories") >= min_stories)
    groups = stats.select(SRC).join(chain.bounds.select(*GROUP), SRC)
    pstats = chain.predictor_stats.select(SRC, "predictor", "score_count", "score_mean",
                                          "score_median", "score_stddev")
    return (groups
            .join(stats, SRC)
            .join(chain.rates, [SRC, "label"], "left")
            .join(pstats, [SRC, "predictor"], "left")
            .join(chain.roc_auc, GROUP, "left")
            .join(chain.f1_best, GROUP, "left")
            .join(chain.slope_sign_f1(), GROUP, "left")
            .withColumn("score_count", F.coalesce("score_count", F.lit(0)).cast("long"))
            .withColumn("roc_auc", F.coalesce("roc_auc", F.lit(0.0)))
            .select(REPORT_COLUMNS))


def predictor_evaluation(spark: SparkSession, root: str, min_stories: int = 100,
                         out_path: str | None = None) -> DataFrame:
    """For sources with at least ``min_stories`` stories: how well each of the
    eight predictors foretells each label. Stories are checkpointed before the
    evaluation; the report is written and returned as written."""
    with work_tables(spark):
        report = predictor_report(Chain(spark, root), min_stories)
        return written(spark, report, "report", path=out_path)

