"""The Spark stages against naive DuckDB SQL of the same rules.

The SQL numbers bills with a global row_number, cuts stories with windows per
(source, payer), fits lines with explicit sums and counts each threshold
separately, so it checks the Spark rewrite (dense-id ranges, id blocks, one
sweep per curve) independently. Runs on the smallest snapshot and on the odd
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from payrisk.jobs import evaluation, profiling, stories
from payrisk.jobs.chain import GROUPED_COLUMNS, Chain
from payrisk.operators import evaluate as ev
from payrisk.operators import profile as prof
from payrisk.operators.features import SCALING_COLUMNS, STORY_COLUMNS
from payrisk.schemas import ENT, SRC


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snapshot(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return Chain(spark, root), duck(root)


def test_grouped_payments(snapshot):
    chain, con = snapshot
    assert_matches_sql(chain.grouped.select(GROUPED_COLUMNS), con, stories.GROUPED_PAYMENTS_SQL)
    assert_matches_sql(chain.grouped.select("pd_id", "story_id", "days_since_story_begins"), con,
                       stories.STORY_TIMELINE_SQL)


def test_dividers_and_links(snapshot):
    chain, con = snapshot
    assert_matches_sql(chain.grouped_full.select("pd_id", SRC, ENT, "next_pd_id"), con,
                       stories.NEXT_PAYMENT_SQL)
    assert_matches_sql(chain.grouped_full.select(
        "pd_id", "is_divider", F.col("divider_status").alias("dividing_credit_status"),
        F.col("divider_days").alias("dividing_days_to_debt")), con, stories.STORY_DIVIDERS_SQL)


def test_scaling(snapshot):
    chain, con = snapshot
    assert_matches_sql(chain.params.select(SRC, *SCALING_COLUMNS), con, stories.SCALING_PARAMS_SQL)
    assert_matches_sql(chain.scaled.select("pd_id", "severity"), con, stories.SEVERITY_SQL)
    assert_matches_sql(chain.scaled.select("pd_id", "invoiced_amount_filled"), con,
                       stories.IMPUTE_AMOUNT_SQL)


def test_story_table(snapshot):
    chain, con = snapshot
    assert_matches_sql(chain.stories.select(STORY_COLUMNS), con, stories.STORY_BUILDING_SQL)


def test_evaluation_tables(snapshot):
    chain, con = snapshot
    assert_matches_sql(chain.eligible, con, evaluation.ELIGIBLE_SCORES_SQL)
    assert_matches_sql(chain.predictor_stats, con, evaluation.PREDICTOR_STATS_SQL)
    assert_matches_sql(ev.story_stats(chain.stories), con, evaluation.STORY_STATS_SQL)


def test_curves(snapshot):
    chain, con = snapshot
    assert_matches_sql(ev.roc_curve(chain.roc_swept), con, evaluation.ROC_CURVE_SQL)
    assert_matches_sql(chain.roc_auc, con, evaluation.ROC_AUC_SQL)
    sweep = ev.with_metrics(chain.roc_swept, chain.rates).select(
        *ev.GROUP, "step", "threshold", "tp", "tn", "f1", "accuracy", "kappa")
    assert_matches_sql(sweep, con, evaluation.THRESHOLD_SWEEP_SQL)
    assert_matches_sql(chain.slope_sign_f1(), con, evaluation.SLOPE_SIGN_F1_SQL)


def test_threshold_metrics(snapshot):
    chain, con = snapshot
    m = ev.threshold_metrics(chain.scored, chain.bounds, chain.rates, 0.5).select(
        *ev.GROUP, "tp", "fn", "fp", "tn", "recall", "fpr", "accuracy", "precision", "f1", "kappa")
    assert_matches_sql(m, con, evaluation.THRESHOLD_METRICS_SQL)


def test_whole_set_figures(snapshot):
    chain, con = snapshot
    assert_matches_sql(prof.dataset_overview(chain.raw_payments), con,
                       profiling.DATASET_OVERVIEW_SQL)
    assert_matches_sql(prof.delay_histogram(chain.raw_payments), con,
                       profiling.DELAY_HISTOGRAM_SQL)
    assert_matches_sql(prof.payments_per_entity(chain.raw_payments), con,
                       profiling.PAYMENTS_PER_ENTITY_SQL)
