"""Groups of liable entities, debt-free curves, nested payer files and tests on later periods."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from payrisk.jobs.chain import Chain
from payrisk.operators import evaluate as ev
from payrisk.operators.joined import joined_stories
from payrisk.operators.liability import debt_free_curves, liability_groups
from payrisk.operators.payer_files import BILL, STORY, payer_files, unpack_payer_files


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def chain(spark, root):
    return Chain(spark, root)


def test_a_chain_of_debts_is_one_group(spark):
    # 9 answers for 8, 8 for 7 and so on; 20 has only its own debt; 30 has bills but no debt.
    ties = [(k, k - 1, 1) for k in range(9, 1, -1)] + [(20, 20, 4), (20, 20, 2)]
    debts = spark.createDataFrame(ties, "liability_owner long, legal_entity_id long, credit_status int")
    bills = spark.createDataFrame([(1, 10), (1, 10), (5, 40), (30, 7)], "legal_entity_id long, delay_days int")
    expected = [(k, 1, 9, 8, 1, 3, 20.0) for k in range(1, 10)] + [(20, 20, 1, 2, 4, 0, None)]
    assert_same_rows(liability_groups(debts, bills).collect(), expected)
    swapped = debts.select(F.col("legal_entity_id").alias("liability_owner"),
                           F.col("liability_owner").alias("legal_entity_id"), "credit_status")
    assert_same_rows(liability_groups(swapped, bills).collect(), expected)
    assert liability_groups(debts.limit(0), bills).isEmpty()


def test_debt_free_share_by_hand(spark):
    due = date(2020, 1, 1)
    bills = spark.createDataFrame(
        [(1, due, 5, 3, None), (1, due, 5, 9, 3), (1, due, 5, None, 7), (1, due, 5, None, None),
         (1, due + timedelta(8), 5, None, None), (1, due, 0, 3, None)],
        "data_source_id int, due_date date, delay_days int, later_credit_status_1_min_days_to_valid_from int, "
        "later_credit_status_2_min_days_to_valid_from int") \
        .withColumn("later_credit_status_3_min_days_to_valid_from", F.lit(None).cast("int")) \
        .withColumn("later_credit_status_4_min_days_to_valid_from", F.lit(None).cast("int"))
    debts = spark.createDataFrame([(due + timedelta(10),)], "valid_from date")
    # Late: two debts on day 3 of four watched so long, then one of the last two on day 7.
    assert_same_rows(debt_free_curves(bills, debts).collect(),
                     [(1, "late", 3, 4, 2, 0.5), (1, "late", 7, 2, 1, 0.25), (1, "ontime", 3, 1, 1, 0.0)])
    assert debt_free_curves(bills, debts, max_days=2).isEmpty()


@pytest.mark.parametrize("max_bills", [10_000, 7])
def test_payer_files_hold_every_bill(chain, max_bills):
    files = payer_files(chain.grouped, max_bills)
    columns = ["legal_entity_id", *STORY, *BILL]
    assert_same_rows(unpack_payer_files(files).select(columns).collect(), chain.grouped.select(columns).collect())
    assert files.agg(F.max("bills_count")).first()[0] <= max_bills
    assert files.groupBy("legal_entity_id", "part").count().where("count > 1").isEmpty()


def _search(scores, lo, hi):
    """The refining search for the best F1, point by point."""
    while True:
        step, best = (hi - lo) / 100, (None, lo)
        for i in range(101):
            tp, fp, fn = _counts(scores, lo + i * step)
            if tp and (best[0] is None or 2 * tp / (2 * tp + fp + fn) > best[0]):
                best = 2 * tp / (2 * tp + fp + fn), lo + i * step
        if step <= 0.001:
            return best
        lo, hi = best[1], best[1] + step


def _counts(scores, threshold):
    above = [(s - 1e-9 > threshold, y) for s, y in scores]
    return above.count((True, True)), above.count((True, False)), above.count((False, True))


def test_later_periods_are_judged_by_earlier_thresholds(chain):
    split = date(2020, 1, 1)
    sides = {True: {}, False: {}}
    stories = {(r.data_source_id, r.story_id): r for r in chain.stories.collect()}
    for r in chain.eligible.collect():
        story = stories[r.data_source_id, r.story_id]
        horizon = min(max(story.story_duration_days, 30), 730)
        settled = story.due_date_last + timedelta(horizon) <= split
        if settled or story.due_date_first >= split:
            for label in ("denotes_any_risk", "denotes_significant_risk"):
                sides[settled].setdefault((r.data_source_id, r.predictor, label), []).append((r.score, r[label]))
    got = {tuple(r)[:3]: r for r in ev.later_period_test(chain.stories, split).collect()}
    assert set(got) == set(sides[True])
    for key, earlier in sides[True].items():
        row, later = got[key], sides[False].get(key, [])
        values = [s for s, _ in earlier]
        f1, threshold = _search(earlier, fmean(values) - 3 * pstdev(values), fmean(values) + 3 * pstdev(values))
        assert (row.earlier_count, row.later_count) == (len(earlier), len(later))
        assert row.threshold == pytest.approx(threshold, abs=1e-9) and row.earlier_f1 == pytest.approx(f1)
        assert (row.tp, row.fp, row.fn) == _counts(later, row.threshold)
        assert row.tp + row.fp + row.fn + row.tn == len(later)


def test_one_source_joined_is_the_source_itself(chain):
    source = chain.stories.groupBy("data_source_id").count().orderBy(F.desc("count")).first()[0]
    own = F.col("data_source_id") == source
    names = [c for c in chain.stories.columns if c not in ("data_source_id", "story_id", "pd_id_min")]
    joined = joined_stories(chain.enriched.where(own), chain.params)
    assert_same_rows(joined.select(names).collect(), chain.stories.where(own).select(names).collect())
