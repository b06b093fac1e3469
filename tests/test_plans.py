"""Shape of the physical plans of the core stages.

No Python UDF, cartesian product or nested-loop join on bill-sized data; no
window over a whole table except over the small per-range and per-block side
tables; filters and column lists reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from payrisk.jobs.chain import Chain
from payrisk.operators import evaluate as ev
from payrisk.operators.debts import _events, enrich_payments, situation_by_timeline
from payrisk.operators.features import story_table
from payrisk.operators.stories import build_grouped
from payrisk.sources.stages import write_by_source
from payrisk.sources.tables import read_bill_payments

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> int:
    # A window node prints its partition columns after the window expressions:
    # "Window [exprs], [partition], [order]"; an empty partition list is "[]".
    return len(re.findall(r"Window \[.*?\], \[\], \[", plan))


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    return Chain(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("stage", ["enrichment", "stories", "story_table", "sweep"])
def test_core_plans_avoid_slow_and_unbounded_operators(chain, stage):
    if stage == "enrichment":
        df = enrich_payments(chain.payments, chain.debts)
    elif stage == "stories":
        df = build_grouped(chain.usable, chain.block_rows)
    elif stage == "story_table":
        df = story_table(chain.scaled)
    else:
        df = ev.confusion_sweep(chain.scored, chain.bounds)
    plan = plan_of(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{node} in {stage} plan"
    if stage in ("enrichment", "story_table"):
        assert unpartitioned_windows(plan) == 0


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    bills = read_bill_payments(spark, f"{data_dir}/sf0.001")
    df = bills.where(F.col("data_source_id") == 5).select("legal_entity_id", "delay_days")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(data_source_id), EqualTo(data_source_id,5)]" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in scan.split(",")) == {
        "legal_entity_id", "delay_days", "data_source_id"}


def test_stories_are_read_without_dealing_out_bills_again(chain):
    assert "Exchange hashpartitioning" not in plan_of(build_grouped(chain.usable, chain.block_rows))


def test_a_timeline_grows_with_days_not_with_debts(spark):
    keys = spark.createDataFrame([(1, dt.date(2020, 1, 5))] * 50, "legal_entity_id long, due_date date")
    debts = spark.range(1000).select(
        F.lit(1).cast("long").alias("liability_owner"), F.lit(2).alias("credit_status"),
        F.lit(dt.date(2020, 1, 1)).alias("valid_from"), F.lit(dt.date(2020, 2, 1)).alias("valid_to"))
    assert _events(keys, debts).count() == 4  # the key, and the debts' start (later and held) and end
    assert situation_by_timeline(keys, debts).first()["prior_credit_status_max"] == 2


def test_stories_take_only_what_they_need_of_a_bill(spark, data_dir):
    chain = Chain(spark, f"{data_dir}/sf0.001")
    assert "industry" not in plan_of(chain.usable)
    chain.bounds.collect()
    assert not {"enriched", "predictor_stats"} & chain.__dict__.keys()  # no wide bills stored, no scores sorted


def test_bills_in_order_are_written_by_source_as_they_lie(spark, tmp_path):
    bills = spark.range(100, numPartitions=1).select(
        F.col("id").alias("pd_id"), F.floor(F.col("id") / 50).cast("int").alias("data_source_id"))
    write_by_source(bills.repartition(4, F.floor(F.col("pd_id") / 25)).sortWithinPartitions("pd_id"),
                    f"{tmp_path}/out", in_order=True)
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(r.pd_id for r in stored.collect()) == list(range(100))
    assert len(stored.inputFiles()) <= 4
