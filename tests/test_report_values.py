"""Report queries, drill-downs and options, with every value worked out again in plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, duck
from payrisk.jobs import evaluation, profiling, publication, reports, stories
from payrisk.jobs.chain import Chain
from payrisk.operators import evaluate as ev
from payrisk.schemas import LABELS, PREDICTORS, SRC
from payrisk.session import new_work_dir
from payrisk.sources.stages import scan_sources, write_by_source


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def chain(spark, root):
    return Chain(spark, root)


@pytest.fixture(scope="module")
def scores(chain):
    """(source, predictor, label) -> [(score, has the label)], with groups without scores."""
    found = {(s, p, y): [] for s in {r[0] for r in chain.stories.select(SRC).collect()}
             for p in PREDICTORS for y in LABELS}
    for r in chain.eligible.collect():
        for y in LABELS:
            found[r[SRC], r.predictor, y].append((r.score, r[y]))
    return found


def _metrics(pairs, t):
    tp = sum(s > t and y for s, y in pairs)
    fp = sum(s > t and not y for s, y in pairs)
    fn = sum(s <= t and y for s, y in pairs)
    return tp, fp, fn, len(pairs) - tp - fp - fn


def _ratio(a, b, empty):
    return a / b if b else empty


@pytest.mark.parametrize("query, sql", [
    (stories.timeline_check, stories.TIMELINE_CHECK_SQL),
    (stories.trend_fitted, stories.TREND_FITTED_SQL),
    (profiling.delay_histogram_wide, profiling.DELAY_HISTOGRAM_WIDE_SQL)])
def test_against_sql(spark, root, query, sql):
    assert_matches_sql(query(spark, root), duck(root), sql)


def _best(pairs, rate, lo, hi, metric):
    """The refining search, point by point."""
    while True:
        step, best = (hi - lo) / 100, (None, lo)
        for i in range(101):
            t = lo + i * step
            tp, fp, fn, tn = _metrics(pairs, t)
            value = None if not tp else 2 * tp / (2 * tp + fp + fn)
            if metric == "kappa":
                value = None if not pairs or rate == 1 else ((tp + tn) / len(pairs) - rate) / (1 - rate)
            if value is not None and (best[0] is None or value > best[0]):
                best = (value, t)
        if step <= 0.001:
            return best
        lo, hi = best[1], best[1] + step


@pytest.mark.parametrize("metric, query", [("kappa", evaluation.kappa_max), ("f1", evaluation.f1_max)])
def test_best_threshold_within_given_bounds(spark, root, chain, scores, metric, query):
    rates = {(r[SRC], r.label): r.risk_rate for r in chain.rates.collect()}
    biggest = sorted(scores, key=lambda g: (-len(scores[g]), g))[:6]
    got = {tuple(r[:3]): tuple(r[3:]) for r in query(spark, root, lo=-0.5, hi=1.5).collect()}
    assert set(got) == set(scores)
    for group in biggest:
        value, threshold = _best(scores[group], rates[group[0], group[2]], -0.5, 1.5, metric)
        assert got[group][0] == pytest.approx(value) and got[group][1] == pytest.approx(threshold)


def test_roc_curve_over_a_given_range(spark, root, scores):
    curve = evaluation.roc_curve(spark, root, lo=-1.0, hi=1.0).collect()
    assert len(curve) == 101 * len(scores)
    for r in curve:
        if r.step % 25 == 0:
            assert r.threshold == pytest.approx(-1 + r.step / 50)
            tp, fp, fn, tn = _metrics(scores[r[SRC], r.predictor, r.label], r.threshold)
            assert (r.recall, r.fpr) == pytest.approx((_ratio(tp, tp + fn, 0), _ratio(fp, fp + tn, 0)))


def test_stories_may_have_to_be_longer(spark, root, chain):
    chosen = {"severity_mean": 6}
    long = {r.story_id for r in chain.stories.where("payments_count >= 6").collect()}
    expected = [r for r in chain.eligible.collect() if r.predictor != "severity_mean" or r.story_id in long]
    assert_same_rows(evaluation.eligible_scores(spark, root, chosen).collect(), expected)


def test_predictor_report_values(chain, scores):
    report = evaluation.predictor_report(chain, min_stories=20).collect()
    by_source = defaultdict(list)
    for s in chain.stories.collect():
        by_source[s[SRC]].append(s)
    assert {r[SRC] for r in report} == {s for s, found in by_source.items() if len(found) >= 20}
    assert len(report) == 16 * len({r[SRC] for r in report})
    auc = {tuple(r[:3]): r.roc_auc for r in chain.roc_auc.collect()}
    f1 = {tuple(r[:3]): (r.f1_best, r.f1_best_threshold) for r in chain.f1_best.collect()}
    for r in report:
        group, mine = (r[SRC], r.predictor, r.label), by_source[r[SRC]]
        values = sorted(s for s, _ in scores[group])
        n = len(values)
        mean = sum(values) / n if n else None
        expected = [len(mine), sum(s.payments_count for s in mine) / len(mine),
                    sum(s.story_duration_days for s in mine) / len(mine),
                    len(mine) / len({s.legal_entity_id for s in mine}),
                    sum(s[r.label] for s in mine) / len(mine), n]
        assert [r.stories, r.mean_payments, r.mean_duration_days, r.stories_per_entity, r.risk_rate,
                r.score_count] == pytest.approx(expected)
        if n:
            assert r.score_mean == pytest.approx(mean, abs=1e-9)
            assert r.score_median == pytest.approx((values[(n - 1) // 2] + values[n // 2]) / 2, abs=1e-9)
            assert r.score_stddev == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in values) / n), abs=1e-9)
            assert r.roc_auc == auc[group]
            assert (r.f1_best, r.f1_best_threshold) == f1[group]


def test_metrics_at_the_best_threshold(chain, scores):
    for r in reports.best_thresholds(chain).collect():
        tp, fp, fn, tn = _metrics(scores[r[SRC], r.predictor, reports.ANY], r.f1_best_threshold)
        assert r.f1_best == (pytest.approx(2 * tp / (2 * tp + fp + fn)) if tp else None)
        assert (r.recall, r.precision, r.accuracy) == (
            _ratio(tp, tp + fn, 0), _ratio(tp, tp + fp, None), _ratio(tp + tn, tp + fp + fn + tn, None))


def test_fine_curves(chain, scores):
    best = {(r[SRC], r.predictor): r for r in chain.f1_best.where(F.col("label") == reports.ANY).collect()}
    points = reports.fine_curves(chain, steps=20).collect()
    assert len(points) == 21 * 4 * len({r[0] for r in scores})
    for r in points:
        tp, fp, fn, tn = _metrics(scores[r[SRC], r.predictor, reports.ANY], r.threshold)
        assert (r.recall, r.fpr) == (_ratio(tp, tp + fn, 0), _ratio(fp, fp + tn, 0))
        assert r.f1 == (pytest.approx(2 * tp / (2 * tp + fp + fn)) if tp else None)
        mark = best[r[SRC], r.predictor]
        assert (r.best_threshold, r.best_f1) == (mark.f1_best_threshold, mark.f1_best)


def test_entity_history(spark, root, chain):
    payer = chain.grouped.groupBy("legal_entity_id").count().orderBy("count", "legal_entity_id").first()[0]
    expected = stories.grouped_payments(spark, root).where(F.col("legal_entity_id") == payer)
    assert_same_rows(reports.entity_history(spark, root, payer).collect(), expected.collect())


def test_chosen_sources_of_a_stage(spark, chain, capsys):
    path = new_work_dir(spark, "stage")
    write_by_source(chain.stories, path)
    some = sorted({r[0] for r in chain.stories.select(SRC).collect()})[:2]
    read = scan_sources(spark, path, some)
    assert_same_rows(read.select(chain.stories.columns).collect(),
                     chain.stories.where(F.col(SRC).isin(some)).collect())
    read.explain()
    assert re.search(rf"PartitionFilters: \[.*{SRC}", capsys.readouterr().out)


def test_published_histogram_has_shares_of_all_bills(spark, root):
    made = publication.report_publication(spark, root, min_stories=50).where("report = 'delay_histogram_wide'")
    table = spark.read.parquet(made.first().path)
    assert_same_rows(table.collect(), profiling.delay_histogram_wide(spark, root).collect())
