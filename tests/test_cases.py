"""Hand-worked cases for the rules that are easy to misread.

Every input here is made up for the test: one payer per case, bills a fixed
number of days after 2020-01-01, debts given as (status, first day).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from payrisk.jobs.chain import Chain
from payrisk.operators import evaluate as ev
from payrisk.operators.debts import enrich_payments
from payrisk.operators.features import story_table
from payrisk.schemas import DEBTS_RAW, PAYMENTS_RAW

BASE = dt.date(2020, 1, 1)
ROOT = "unused"


def day(n: int) -> dt.date:
    return BASE + dt.timedelta(days=n)


def bills_df(spark, rows):
    """rows: (payer, day, delay, amount, source, birth, sex)."""
    data = [(p, day(d), dl, am, "RETAIL", src, birth, sex)
            for p, d, dl, am, src, birth, sex in rows]
    return spark.createDataFrame(data, PAYMENTS_RAW)


def debts_df(spark, rows):
    """rows: (owner, status, from_day, to_day or None)."""
    data = [(o, o + 1_000_000, "NOTE", st, day(f), None if t is None else day(t))
            for o, st, f, t in rows]
    return spark.createDataFrame(data, DEBTS_RAW)


def chain_for(spark, bill_rows, debt_rows, block_rows=4096):
    return Chain(spark, ROOT, block_rows=block_rows, bills=bills_df(spark, bill_rows),
                 debts_raw=debts_df(spark, debt_rows))


def simple_bills(days, delays=None, payer=7, source=1):
    delays = delays or [0] * len(days)
    return [(payer, d, dl, 100, source, 19800101, "MALE") for d, dl in zip(days, delays)]


# ---------------------------------------------------------------- preparation

def test_outlier_flags_and_amounts(spark):
    rows = [(1, 0, d, a, 1, None, None) for d, a in
            [(-91, -5), (-90, 0), (365, 1), (366, None), (None, 5)]]
    got = chain_for(spark, rows, []).payments.orderBy("pd_id").collect()
    by_delay = {r["delay_days"]: (r["is_outlier"], r["invoiced_amount"]) for r in got}
    assert by_delay[-91] == (True, None)
    assert by_delay[-90] == (False, None)
    assert by_delay[365] == (False, 1)
    assert by_delay[366] == (True, None)
    assert by_delay[None] == (None, 5)


def test_age_in_completed_years(spark):
    born = 19900615
    rows = [(1, (dt.date(2020, 6, 14) - BASE).days, 0, 1, 1, born, "MALE"),
            (1, (dt.date(2020, 6, 15) - BASE).days, 0, 1, 1, born, "MALE"),
            (2, 0, 0, 1, 1, 20991231, None)]
    got = {(r["legal_entity_id"], r["due_date"]): r["age"]
           for r in chain_for(spark, rows, []).payments.collect()}
    assert got[(1, dt.date(2020, 6, 14))] == 29
    assert got[(1, dt.date(2020, 6, 15))] == 30
    assert got[(2, BASE)] == (20200101 - 20991231) // 10000 + 1  # truncation toward zero


def test_ids_are_dense_and_ordered(spark):
    rows = [(p, d, dl, 1, s, None, None) for p, d, dl, s in
            [(5, 3, 0, 2), (5, 1, 0, 2), (4, 9, 0, 2), (9, 0, 0, 1), (9, 0, 0, 1), (9, 0, -1, 1)]]
    got = chain_for(spark, rows, []).payments.orderBy("pd_id").collect()
    assert [r["pd_id"] for r in got] == [1, 2, 3, 4, 5, 6]
    keys = [(r["data_source_id"], r["legal_entity_id"], r["due_date"], r["delay_days"]) for r in got]
    assert keys == sorted(keys)


# ---------------------------------------------------------------- debts

DAY_100_CASES = [
    ([], (None, None, None, [None] * 4)),
    ([(2, 99, 101)], (2, None, None, [None] * 4)),
    ([(2, 100, 200), (3, 50, 100)], (None, None, None, [None] * 4)),
    ([(1, 110, 200), (1, 130, 200), (4, 500, 600)], (None, 4, 3, [10, None, None, 400])),
    ([(3, 50, None)], (None, None, None, [None] * 4)),
    ([(2, 60, 50), (1, 100, 120), (1, 100, 120)], (None, None, None, [None] * 4)),
]


@pytest.mark.parametrize("debts, expected", DAY_100_CASES)
def test_debt_situation_for_day_100(spark, debts, expected):
    c = chain_for(spark, simple_bills([100]), [(7, s, f, t) for s, f, t in debts])
    r = enrich_payments(c.payments, c.debts).first()
    days = [r[f"later_credit_status_{k}_min_days_to_valid_from"] for k in (1, 2, 3, 4)]
    assert (r["prior_credit_status_max"], r["later_credit_status_max"],
            r["later_debts_count"], days) == expected


def test_debts_match_the_liability_owner_only(spark):
    # The debt's registered debtor (owner + 1,000,000) never matches a payer.
    c = chain_for(spark, simple_bills([0], payer=1_000_007), [(7, 2, 10, 20)])
    assert c.enriched.first()["later_debts_count"] is None


# ---------------------------------------------------------------- stories

STORY_CASES = [
    ("no debt", [0, 30, 60], None, [], [(3, 0, None)], [False]),
    ("a debt splits", [0, 30, 60, 90], None, [(2, 40)], [(2, 2, 10), (4, 0, None)],
     [True, False]),
    ("an outlier splits", [0, 30, 60], [0, 400, 0], [], [(1, 0, None), (3, 0, None)],
     [False, False]),
    ("missed debt", [0, 30], None, [(1, 20), (1, 35)], [(2, 1, 5)], [True]),
    ("hidden debt", [0, 30], None, [(1, 35), (4, 2000)], [(2, 4, 1970)], [False]),
    ("strict horizon", [0, 10], None, [(3, 40)], [(2, 3, 30)], [False]),
    ("inside the horizon", [0, 10], None, [(3, 39)], [(2, 3, 29)], [True]),
]


@pytest.mark.parametrize("block_rows", [1, 2, 4096])
@pytest.mark.parametrize("case", STORY_CASES, ids=[c[0] for c in STORY_CASES])
def test_story_cutting(spark, case, block_rows):
    _, days, delays, debts, expected, any_risk = case
    c = chain_for(spark, simple_bills(days, delays), [(7, s, f, f + 3000) for s, f in debts],
                  block_rows=block_rows)
    got = c.stories.orderBy("story_id").collect()
    assert [(r["story_id"], r["credit_status_stop"], r["later_debts_min_days_to_valid_from"])
            for r in got] == expected
    assert [r["denotes_any_risk"] for r in got] == any_risk
    if case[0] == "inside the horizon":
        assert got[0]["denotes_significant_risk"] is True


# ---------------------------------------------------------------- features

def test_delay_scaling(spark):
    rows = [(1, 0, -10, 5, 1, None, None), (2, 0, 10, 5, 1, None, None)]
    got = sorted(r["delay_days_scaled"] for r in chain_for(spark, rows, []).scaled.collect())
    assert got == [-1.0, 1.0]


def test_constant_delays_give_null_scaled_delay(spark):
    rows = [(p, 0, 0, 5, 1, None, None) for p in (1, 2, 3)]
    assert all(r["delay_days_scaled"] is None for r in chain_for(spark, rows, []).scaled.collect())


def test_amount_scaling_and_severity_weights(spark):
    rows = [(p, 0, -10 if p % 2 else 10, a, 1, None, None)
            for p, a in zip(range(1, 6), [10, 20, 30, 40, 50])]
    got = {r["invoiced_amount"]: (r["invoiced_amount_scaled"], r["severity"], r["delay_days_scaled"])
           for r in chain_for(spark, rows, []).scaled.collect()}
    for amount, (scaled, weight) in zip([10, 20, 30, 40, 50],
                                        zip([-1, -0.5, 0, 0.5, 1], [1, 1.5, 2, 2.5, 3])):
        a, sev, z = got[amount]
        assert math.isclose(a, scaled)
        assert math.isclose(sev, z * weight)


@pytest.mark.parametrize("n, filled", [(10, False), (11, True)])
def test_imputation_needs_under_a_tenth_missing(spark, n, filled):
    amounts = [None] + [10 * (i + 1) for i in range(n - 1)]
    rows = [(p, 0, p % 3, a, 1, None, None) for p, a in zip(range(1, n + 1), amounts)]
    got = chain_for(spark, rows, []).scaled.where(F.col("legal_entity_id") == 1).first()
    if filled:
        median = sorted(a for a in amounts if a is not None)[(n - 1) // 2 - 1:(n - 1) // 2 + 1]
        assert got["invoiced_amount_filled"] == int(sum(median) / 2)
    else:
        assert got["invoiced_amount_filled"] is None
        scaled = chain_for(spark, rows, []).scaled.collect()
        assert all(r["invoiced_amount_scaled"] == 0.0 for r in scaled)


def _line_story(spark, xs, ys):
    data = [(1, 100, i + 1, 7, None, 0, None, day(x), x, 0, y, 0.0, y) for i, (x, y) in
            enumerate(zip(xs, ys))]
    schema = ("data_source_id int, story_id long, pd_id long, legal_entity_id long, "
              "prior_credit_status_max int, dividing_credit_status int, dividing_days_to_debt int, "
              "due_date date, days_since_story_begins int, delay_days int, "
              "delay_days_scaled double, invoiced_amount_scaled double, severity double")
    return story_table(spark.createDataFrame(data, schema)).first()


def test_trend_line_fit_and_value(spark):
    s = _line_story(spark, [0, 10, 20], [0.0, 2.0, 1.0])
    assert math.isclose(s["regression_line_a1_for_delay"], 0.05)
    assert math.isclose(s["regression_line_a0_for_delay"], 0.5)
    assert math.isclose(s["delay_days_tendency"], 1.5)
    assert math.isclose(s["delay_days_tendency_minus_mean"], 0.5)
    assert math.isclose(s["regression_line_rsquare_for_delay"], 0.25)


def test_flat_line_has_no_r2(spark):
    s = _line_story(spark, [0, 5], [1.0, 1.0])
    assert s["regression_line_a1_for_delay"] == 0.0
    assert s["regression_line_a0_for_delay"] == 1.0
    assert s["regression_line_rsquare_for_delay"] is None


@pytest.mark.parametrize("xs", [[0], [0, 0, 0]])
def test_degenerate_stories_have_null_trends(spark, xs):
    s = _line_story(spark, xs, [1.0, 2.0, 3.0][:len(xs)])
    for col in ("regression_line_a1_for_delay", "regression_line_a0_for_delay",
                "regression_line_rsquare_for_delay", "delay_days_tendency"):
        assert s[col] is None


# ---------------------------------------------------------------- evaluation

def _scored(spark, scores, labels):
    rows = [(1, "p", "y", float(s), bool(lab)) for s, lab in zip(scores, labels)]
    return spark.createDataFrame(rows, "data_source_id int, predictor string, label string, "
                                       "score double, y boolean")


def _bounds(spark, lo, hi):
    return spark.createDataFrame([(1, "p", "y", float(lo), float(hi))],
                                 "data_source_id int, predictor string, label string, "
                                 "lo double, hi double")


def _rates(spark, r):
    return spark.createDataFrame([(1, "y", float(r))], "data_source_id int, label string, "
                                                       "risk_rate double")


def _default_bounds(scores):
    mean = sum(scores) / len(scores)
    sd = math.sqrt(sum((s - mean) ** 2 for s in scores) / len(scores))
    return mean - 3 * sd, mean + 3 * sd


@pytest.mark.parametrize("t, expected", [
    (2.0, dict(tp=1, fn=1, fp=1, tn=1, recall=0.5, precision=0.5, accuracy=0.5, f1=0.5)),
    (4.0, dict(tp=0, fn=2, fp=0, tn=2, recall=0.0, precision=None, accuracy=0.5, f1=None)),
])
def test_confusion_at_a_threshold(spark, t, expected):
    scored = _scored(spark, [1, 2, 3, 4], [0, 1, 0, 1])
    m = ev.threshold_metrics(scored, _bounds(spark, 0, 1), _rates(spark, 0.5), t).first()
    for k, v in expected.items():
        assert m[k] == v, k


def test_default_grid_auc_and_best_f1(spark):
    scores = [1, 2, 3, 4]
    scored = _scored(spark, scores, [0, 1, 0, 1])
    bounds = _bounds(spark, *_default_bounds(scores))
    auc = ev.roc_auc(ev.roc_curve(ev.confusion_sweep(scored, bounds))).first()["roc_auc"]
    assert math.isclose(auc, 0.75)
    best = ev.refine_best(scored, bounds, _rates(spark, 0.5), "f1").first()
    assert math.isclose(best["best_value"], 0.8)
    assert round(best["best_threshold"], 6) == 1.024195


def test_no_eligible_scores(spark):
    scored = _scored(spark, [1.0], [True]).where(F.lit(False))
    bounds = _bounds(spark, 1.0, 1.0)
    auc = ev.roc_auc(ev.roc_curve(ev.confusion_sweep(scored, bounds))).first()["roc_auc"]
    assert auc == 0.0
    best = ev.refine_best(scored, bounds, _rates(spark, 0.5), "f1").first()
    assert best["best_value"] is None and best["best_threshold"] == 1.0


# ---------------------------------------------------------------- codenames
