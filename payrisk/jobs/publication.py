"""Jobs that publish: every ranking, table and figure's data in files that name
sources by their pseudonyms only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.chain import Chain
from payrisk.jobs.evaluation import predictor_report
from payrisk.jobs.reports import best_thresholds, bills_of_stories, fine_curves
from payrisk.operators import codenames as names
from payrisk.operators import profile as prof
from payrisk.operators import reports as rep
from payrisk.operators.evaluate import story_stats
from payrisk.plans.broadcast import broadcast_if_small
from payrisk.plans.materialize import materialize
from payrisk.schemas import SRC
from payrisk.session import new_work_dir
from payrisk.sources.stages import export_csv, write_stage


def _codenames(chain: Chain) -> DataFrame:
    return broadcast_if_small(
        names.assign_codenames(chain.raw_payments, chain.codenames).select(SRC, "codename"),
        max_rows=1_000_000)


def _under_codename(df: DataFrame, named: DataFrame) -> DataFrame:
    """The table with the source's pseudonym in place of its id."""
    if SRC not in df.columns:
        return df
    rest = [c for c in df.columns if c != SRC]
    return df.join(named, SRC, "left").select("codename", *rest)


def figure_data(chain: Chain) -> dict[str, DataFrame]:
    """The data behind the prediction figures, each computed once."""
    examples = materialize(rep.risky_story_examples(chain.stories), "examples")
    bills = bills_of_stories(chain, examples)
    tables = {
        "hypothesis_curves": fine_curves(chain),
        "best_threshold": best_thresholds(chain),
        "story_examples": examples,
        "story": rep.story_detail(bills, chain.stories, examples),
        "severity": rep.severity_detail(bills, examples),
    }
    return {name: materialize(df, name.replace("_", "-")) for name, df in tables.items()}


def figure_publication(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write each prediction figure's data and the best-threshold table as headed CSV
    under ``base``, and return all their points in one table.

    Figures: ROC and F1 curves, best thresholds, and the bills of the example
    stories by scaled delay and by severity shift. The story file also holds
    each story's mean, trend line and the day of the ending debt.
    """
    target = base or new_work_dir(spark, "figures")
    chain = Chain(spark, root)
    data = figure_data(chain)
    named = _codenames(chain)
    curves = data["hypothesis_curves"]
    files = {
        "roc_curve": curves.select(SRC, "predictor", "step", "threshold", "fpr", "recall"),
        "f1_curve": curves.select(SRC, "predictor", "step", "threshold", "f1", "best_threshold",
                                  "best_f1"),
        **{name: data[name] for name in ("best_threshold", "story", "severity")},
    }
    for name, df in files.items():
        export_csv(_under_codename(df, named), f"{target}/{name}")

    def points(figure: str, df: DataFrame, series: str, point: Column, x: str, y: str) -> DataFrame:
        return df.select(F.lit(figure).alias("figure"), SRC,
                         F.col(series).cast("string").alias("series"),
                         point.cast("long").alias("point"), F.col(x).cast("double").alias("x"),
                         F.col(y).cast("double").alias("y"))

    return reduce(DataFrame.unionByName, [
        points("roc_curve", curves, "predictor", F.col("step"), "fpr", "recall"),
        points("f1_curve", curves, "predictor", F.col("step"), "threshold", "f1"),
        points("best_threshold", data["best_threshold"], "predictor", F.lit(0),
               "f1_best_threshold", "f1_best"),
        points("story", data["story"], "story_id", F.col("pd_id"), "x", "z"),
        points("severity", data["severity"], "story_id", F.col("pd_id"), "x", "shift"),
    ])


def report_publication(spark: SparkSession, root: str, base: str | None = None,
                       min_stories: int = 100) -> DataFrame:
    """Produce every published ranking, table and figure's data in one run.

    Each table is written as Parquet under ``base``, with codenames instead of
    source ids; the result lists the tables with their row counts and paths.
    """
    target = base or new_work_dir(spark, "publication")
    chain = Chain(spark, root)
    overview = materialize(chain.overview, "overview")
    report = materialize(predictor_report(chain, min_stories), "report")
    stats = story_stats(chain.stories)
    scores = materialize(rep.hypothesis_scores(chain.f1_best, chain.slope_sign_f1()), "hypotheses")
    valid = chain.score_stats.where(F.col("predictor") == "delay_days_scaled_mean") \
                                 .select(SRC, F.col("score_count").alias("valid"))
    named = _codenames(chain)
    tables = {
        "dataset_overview": prof.dataset_overview(chain.raw_payments),
        "source_overview": overview,
        "predictor_report": report,
        "delay_histogram": prof.delay_histogram(chain.raw_payments),
        "delay_histogram_wide": prof.delay_histogram(chain.raw_payments, -60, 179, of_all=True),
        "typical_payer": prof.typical_payer(overview),
        "source_variability": prof.source_variability(overview),
        "source_risk_rates": prof.source_risk_rates(overview),
        "source_quality_top": rep.source_quality_top(overview),
        "auc_biggest_sources": rep.auc_biggest_sources(rep.merged_report(report, overview)),
        "f1_best_sources": rep.f1_best_sources(scores, valid),
        "f1_leaderboard": rep.f1_leaderboard(scores, stats),
        "longest_story_sources": rep.longest_story_sources(stats),
        **figure_data(chain),
    }
    written = []
    for name, df in tables.items():
        write_stage(_under_codename(df, named), f"{target}/{name}")
        written.append((name, spark.read.parquet(f"{target}/{name}").count(), f"{target}/{name}"))
    return spark.createDataFrame(written, "report string, rows long, path string")
