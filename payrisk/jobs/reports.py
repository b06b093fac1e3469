"""Jobs that publish rankings, top lists and plot data from the evaluated chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.chain import GROUPED_COLUMNS, Chain
from payrisk.jobs.evaluation import ELIGIBLE_CTE, predictor_report
from payrisk.jobs.profiling import OVERVIEW_CTE
from payrisk.operators import evaluate as ev
from payrisk.operators import profile as prof
from payrisk.operators import reports as rep
from payrisk.plans.materialize import materialize
from payrisk.schemas import ENT, SRC

ANY = "denotes_any_risk"
FOUR = ["delay_days_scaled_mean", "delay_days_tendency", "severity_mean", "severity_tendency"]


def _report_and_overview(chain: Chain, min_stories: int = 100):
    overview = chain.overview
    return predictor_report(chain, min_stories), overview


def merged_report(spark: SparkSession, root: str) -> DataFrame:
    """Predictor report rows joined with their source's overview figures."""
    chain = Chain(spark, root)
    report, overview = _report_and_overview(chain)
    return rep.merged_report(report, overview)


def source_quality_top(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k largest sources by records with their data-quality figures."""
    return rep.source_quality_top(Chain(spark, root).overview, k)


SOURCE_QUALITY_TOP_SQL = f"""WITH {OVERVIEW_CTE}
SELECT CAST(row_number() OVER (ORDER BY records DESC, data_source_id) AS INTEGER) AS rank,
       data_source_id, records / 1000.0 AS records_k,
       100.0 * (records - records_wo_outliers) / records AS outlier_pct,
       records_wo_outliers / entities AS records_per_entity, delay_mean, delay_stddev,
       100.0 * amount_missing / records_wo_outliers AS amount_missing_pct
FROM overview ORDER BY rank LIMIT 50"""


def auc_biggest_sources(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """Size, stories and ROC AUC of four predictors for the k largest evaluated sources."""
    chain = Chain(spark, root)
    report, overview = _report_and_overview(chain)
    return rep.auc_biggest_sources(rep.merged_report(report, overview), k)


def _scores(chain: Chain, label: str = ANY) -> DataFrame:
    return rep.hypothesis_scores(chain.f1_best, chain.slope_sign_f1(), label)


def f1_best_sources(spark: SparkSession, root: str, k: int = 15, min_valid: int = 2000) -> DataFrame:
    """Sources in the top k of any hypothesis by F1, ranked by their F1 sum."""
    chain = Chain(spark, root)
    valid = chain.score_stats.where(F.col("predictor") == "delay_days_scaled_mean") \
                                 .select(SRC, F.col("score_count").alias("valid"))
    return rep.f1_best_sources(_scores(chain), valid, k, min_valid)


def f1_leaderboard(spark: SparkSession, root: str, k: int = 50, min_stories: int = 1000) -> DataFrame:
    """Top k sources with many stories by best F1 of mean delay, with all six scores."""
    chain = Chain(spark, root)
    return rep.f1_leaderboard(_scores(chain), ev.story_stats(chain.stories), k, min_stories)


def best_thresholds(chain: Chain) -> DataFrame:
    """AUC, best F1 and the metrics at the best-F1 threshold, for four hypotheses."""
    best = chain.f1_best.where((F.col("label") == ANY) & F.col("predictor").isin(*FOUR))
    at = ev.metrics_at(chain.scored, best.withColumnRenamed("f1_best_threshold", "threshold"),
                       chain.rates)
    return (best.join(chain.roc_auc, ev.GROUP, "left")
            .join(at.select(*ev.GROUP, "recall", "precision", "accuracy"), ev.GROUP, "left")
            .select(SRC, "predictor", "roc_auc", "f1_best", "f1_best_threshold", "recall",
                    "precision", "accuracy"))


def fine_curves(chain: Chain, steps: int = 200) -> DataFrame:
    """Fine ROC and F1 curves of four hypotheses with the best-F1 point marked."""
    bounds = chain.bounds.where((F.col("label") == ANY) & F.col("predictor").isin(*FOUR))
    scored = chain.scored.where((F.col("label") == ANY) & F.col("predictor").isin(*FOUR))
    curve = ev.with_metrics(ev.confusion_sweep(scored, bounds, steps))
    best = chain.f1_best.where(F.col("label") == ANY).select(
        SRC, "predictor", F.col("f1_best_threshold").alias("best_threshold"),
        F.col("f1_best").alias("best_f1"))
    return curve.join(best, [SRC, "predictor"], "left").select(
        SRC, "predictor", "step", "threshold", "fpr", "recall", "f1", "best_threshold", "best_f1")


def best_threshold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source: how four hypotheses perform at their best threshold."""
    return best_thresholds(Chain(spark, root))


def hypothesis_curves(spark: SparkSession, root: str, steps: int = 200) -> DataFrame:
    """Per source: the points of four hypotheses' ROC and F1 curves, for plotting."""
    return fine_curves(Chain(spark, root), steps)


def longest_story_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources by mean bills per story, longest first."""
    return rep.longest_story_sources(ev.story_stats(Chain(spark, root).stories))


LONGEST_STORY_SOURCES_SQL = f"""WITH {ELIGIBLE_CTE},
st AS (SELECT data_source_id, avg(payments_count) AS mean_payments, count(*) AS stories
       FROM stories GROUP BY data_source_id)
SELECT CAST(row_number() OVER (ORDER BY mean_payments DESC, data_source_id) AS INTEGER) AS rank,
       data_source_id, mean_payments, stories FROM st"""


def risky_story_examples(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per source, the first k any-risk stories of more than five bills."""
    return rep.risky_story_examples(Chain(spark, root).stories, k)


RISKY_STORY_EXAMPLES_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT data_source_id, story_id, legal_entity_id, payments_count, credit_status_stop,
       later_debts_min_days_to_valid_from, delay_days_scaled_mean
FROM (SELECT *, row_number() OVER (PARTITION BY data_source_id ORDER BY story_id) AS r
      FROM stories WHERE denotes_any_risk AND payments_count > 5) WHERE r <= 100"""


def bills_of_stories(chain: Chain, stories: DataFrame) -> DataFrame:
    """The scaled bills of the given stories."""
    wanted = lambda df: df.join(stories.select(SRC, "story_id"), [SRC, "story_id"], "left_semi")
    return materialize(wanted(chain.scaled_bills_of(wanted(chain.stories))), "chosen-bills")


def story_detail(spark: SparkSession, root: str, chosen: DataFrame | None = None) -> DataFrame:
    """Bill-level plot data of chosen stories (by default the risky examples)."""
    chain = Chain(spark, root)
    picks = chosen if chosen is not None else rep.risky_story_examples(chain.stories)
    return rep.story_detail(bills_of_stories(chain, picks), chain.stories, picks)


def severity_detail(spark: SparkSession, root: str, chosen: DataFrame | None = None) -> DataFrame:
    """Bill-level severity shift of chosen stories (by default the risky examples)."""
    chain = Chain(spark, root)
    picks = chosen if chosen is not None else rep.risky_story_examples(chain.stories)
    return rep.severity_detail(bills_of_stories(chain, picks), picks)


def busiest_payer(chain: Chain) -> int:
    """The payer with the most bills (ties: lowest id)."""
    row = (chain.raw_payments.groupBy(ENT).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(ENT)).first())
    return int(row[ENT])


def entity_history(spark: SparkSession, root: str, entity: int | None = None) -> DataFrame:
    """Every usable bill of one payer (by default the busiest) with story and debts."""
    chain = Chain(spark, root)
    who = busiest_payer(chain) if entity is None else entity
    return chain.grouped.where(F.col(ENT) == F.lit(who)).select(GROUPED_COLUMNS)
