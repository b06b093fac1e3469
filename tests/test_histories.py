"""Stories, chosen bills and source figures worked out without storing or numbering every bill.

All bills and debts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from conftest import assert_same_rows
from payrisk.jobs import chain as chains
from payrisk.jobs.chain import Chain
from payrisk.jobs.stories import fitted_bills
from payrisk.operators import evaluate, histories, profile
from payrisk.operators.features import trend_fitted
from payrisk.operators.histories import stories_of
from payrisk.operators.joined import joined_stories
from payrisk.schemas import DEBTS_RAW, PAYMENTS_RAW

DAY = dt.date(2020, 1, 1)


def _tables(spark, statuses):
    draw = random.Random(5)
    day = lambda: DAY + dt.timedelta(days=draw.randrange(60))
    bills = [(draw.randrange(6), day(), draw.choice([None, -200, -3, 0, 4, 9, 400]), draw.choice([None, -1, 0, 5, 70]),
              "RETAIL", draw.randrange(2), 19800101, draw.choice(["MALE", "FEMALE", None])) for _ in range(400)]
    debts = [(draw.randrange(7), 99, "NOTE", draw.choice(statuses), day(), draw.choice([None, day(), day()]))
             for _ in range(12)]
    return {"bills": spark.createDataFrame(bills + bills[:30], PAYMENTS_RAW),
            "debts_raw": spark.createDataFrame(debts, DEBTS_RAW)}


@pytest.mark.parametrize("statuses, history_rows", [([1, 2, 3, 4], 10**6), ([1, 2, 3, 4], 35), ([0, 2, 4, 7], 10**6)])
def test_stories_equal_those_cut_in_blocks(spark, statuses, history_rows):
    tables = _tables(spark, statuses)
    in_blocks, direct = (Chain(spark, "unused", id_offset=50, **tables) for _ in range(2))
    bills = in_blocks.scaled
    got = stories_of(direct.valid_payments, direct.histories, direct.valid_debts, direct.params, history_rows)
    assert_same_rows(got.collect(), in_blocks.stories.collect())
    one = in_blocks.stories.where("legal_entity_id = 3 and data_source_id = 1")
    assert_same_rows(direct.scaled_bills_of(one).select(bills.columns).collect(),
                     bills.where("legal_entity_id = 3 and data_source_id = 1").collect())


@pytest.mark.parametrize("statuses", [[1, 2, 3, 4], [0, 2, 4, 7]])
def test_source_figures_need_no_debts_on_bills(spark, statuses):
    chain = Chain(spark, "unused", **_tables(spark, statuses))
    got = chain.overview.collect()
    assert ("enriched" in chain.__dict__) == (max(statuses) > 4)
    assert_same_rows(got, profile.source_overview(chain.enriched).collect())


def test_stories_are_built_without_storing_bills(spark, monkeypatch):
    stored = []
    for module in (chains, histories):
        keep = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df, name, keep=keep: stored.append(keep(df, name)) or stored[-1])
    chain = Chain(spark, "unused", **_tables(spark, [1, 2, 3, 4]))
    assert chain.stories.count() > 0
    assert not {"payments", "usable", "grouped_full"} & chain.__dict__.keys()
    assert all(table.count() < 200 for table in stored)  # of 430 bills


@pytest.mark.parametrize("history_rows", [10**6, 35])
def test_fitted_trends_are_worked_out_where_the_bills_lie(spark, history_rows):
    tables = _tables(spark, [1, 2, 3, 4])
    in_blocks, direct = (Chain(spark, "unused", **tables) for _ in range(2))
    got = fitted_bills(direct, history_rows).collect()
    assert not {"payments", "grouped_full", "stories"} & direct.__dict__.keys()
    assert_same_rows(got, trend_fitted(in_blocks.scaled, in_blocks.stories).collect())


@pytest.mark.parametrize("history_rows", [10**6, 60])
def test_joined_stories_of_raw_bills_equal_those_of_enriched_ones(spark, monkeypatch, history_rows):
    chain = Chain(spark, "unused", **_tables(spark, [1, 2, 3, 4]))
    monkeypatch.setattr(histories.cut_bills, "__defaults__", (history_rows, ()))
    figures = lambda stories: stories.drop("story_id", "pd_id_min").collect()
    got = figures(joined_stories(chain.valid_payments, chain.params, chain.histories, chain.valid_debts))
    assert "enriched" not in chain.__dict__
    assert_same_rows(got, figures(joined_stories(chain.enriched, chain.params)))


@pytest.mark.parametrize("scores", [[3.0], [1.0, 2.0], [0.0, 0.0, 0.0, 9.0], [-1e6, 1.0, 2.0, 4.0], [5.0, 5.0],
                                    [x * x / 7 for x in range(101)], [1.0] * 50 + [2.0] * 50])
def test_medians_sort_only_the_scores_around_the_middle(spark, monkeypatch, scores):
    sorted_rows = []
    keep = evaluate.grouped_quantiles_counted
    monkeypatch.setattr(evaluate, "grouped_quantiles_counted",
                        lambda df, *a, **k: sorted_rows.append(df.count()) or keep(df, *a, **k))
    rows = spark.createDataFrame([(1, "p", s) for s in scores] + [(2, "p", 8.0)],
                                 "data_source_id int, predictor string, score double")
    got = {r.data_source_id: r.score_median for r in evaluate.predictor_stats(rows).collect()}
    assert got == {1: pytest.approx(statistics.median(scores)), 2: 8.0}
    assert len(set(scores)) < 100 or sorted_rows[0] < 10
