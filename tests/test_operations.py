"""Properties of the whole chain and of the operational jobs.

Block-size invariance, debt enrichment of a hot owner against a brute-force
version, the refining search against a brute-force version,
curve laws, refresh of one source, resuming a stopped run, stream against
batch enrichment, the reproducible sample and the CSV round trip.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from payrisk.jobs.chain import GROUPED_COLUMNS, Chain
from payrisk.operators import evaluate as ev
from payrisk.operators import sampling
from payrisk.operators.debts import payment_debt_pairs, situation_by_timeline
from payrisk.operators.features import STORY_COLUMNS
from payrisk.plans.quantiles import grouped_quantiles_counted
from payrisk.schemas import DEBTS_RAW, ENT, PAYMENTS_RAW, SRC
from payrisk.session import new_work_dir
from payrisk.sources.stages import export_csv
from payrisk.sources.tables import read_bill_payments, read_debts_csv, read_payments_csv


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def chain(spark, small):
    return Chain(spark, small)


def test_stories_do_not_depend_on_block_size(spark, small, chain):
    tiny = Chain(spark, small, block_rows=5)
    assert_same_rows(tiny.grouped.select(*GROUPED_COLUMNS, "days_since_story_begins").collect(),
                     chain.grouped.select(*GROUPED_COLUMNS, "days_since_story_begins").collect())


def test_enrichment_keeps_rows_and_every_usable_bill_is_in_one_story(chain):
    assert chain.enriched.count() == chain.raw_payments.count()
    usable = chain.enriched.where(F.col("is_outlier") == F.lit(False)).count()
    grouped = chain.grouped
    assert grouped.count() == usable == grouped.select("pd_id").distinct().count()
    top = grouped.groupBy("story_id").agg(F.max("pd_id").alias("m"))
    assert top.where(F.col("m") != F.col("story_id")).count() == 0
    total = chain.stories.agg(F.sum("payments_count")).first()[0]
    assert total == usable


def test_rates_never_rise_and_cells_add_up(chain):
    curve = ev.roc_curve(chain.roc_swept)
    w = Window.partitionBy(*ev.GROUP).orderBy("step")
    bad = curve.withColumn("pf", F.lag("fpr").over(w)).withColumn("pr", F.lag("recall").over(w)) \
               .where((F.col("fpr") > F.col("pf") + 1e-12) | (F.col("recall") > F.col("pr") + 1e-12))
    assert bad.count() == 0
    counts = chain.eligible.groupBy(SRC, "predictor").agg(F.count(F.lit(1)).alias("n"))
    cells = chain.roc_swept.where(F.col("step") == 0).select(
        SRC, "predictor", (F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")).alias("cells"))
    joined = cells.join(counts, [SRC, "predictor"], "left").fillna(0, ["n"])
    assert joined.where(F.col("cells") != F.col("n")).count() == 0


def brute_force_situation(due, debts):
    """The debt situation of one key, straight from the rules."""
    held = [st for st, vf, vt in debts if vt is not None and vf < due < vt]
    later = [(st, vf) for st, vf, vt in debts if vf > due]
    firsts = [min(((vf - due).days for st, vf in later if st == k), default=None)
              for k in (1, 2, 3, 4)]
    return (max(held, default=None), max((st for st, _ in later), default=None),
            len(later) or None, *firsts)


@pytest.mark.parametrize("ranges", [3, 40])
def test_hot_owner_debt_situation_matches_brute_force(spark, ranges):
    import datetime as dt
    rng = random.Random(11)
    day0 = dt.date(2020, 1, 1)
    # Made-up payers: owner 1 holds most keys and debts, with repeated debt
    # records, debts starting or ending on due dates, open-ended and reversed
    # validity, and records with statuses outside 1..4 that overlap.
    debts = {1: [], 2: [], 3: []}
    for owner, n in ((1, 150), (2, 5), (3, 0)):
        for _ in range(n):
            vf = day0 + dt.timedelta(rng.randrange(0, 400, 5))
            vt = rng.choice([None, vf + dt.timedelta(rng.randrange(-10, 120, 5))])
            debts[owner].append((rng.randint(1, 4), vf, vt))
    debts[1] += [debts[1][0]] * 3 + [(5, day0, day0 + dt.timedelta(30))]
    for owner, n in ((1, 12), (2, 3)):
        for _ in range(n):
            vf = day0 + dt.timedelta(rng.randrange(0, 400, 5))
            debts[owner].append((rng.choice([-1, 0, 5, 9]), vf,
                                 rng.choice([None, vf + dt.timedelta(rng.randrange(-10, 90, 5))])))
    keys = [(o, day0 + dt.timedelta(d)) for o, n in ((1, 120), (2, 10), (3, 4))
            for d in sorted(rng.sample(range(-20, 420, 2), n))]
    key_df = spark.createDataFrame(keys, f"{ENT} long, due_date date")
    debt_rows = [(i, o, st, vf, vt) for i, (o, (st, vf, vt)) in enumerate(
        (o, d) for o, ds in debts.items() for d in ds)]
    debt_df = spark.createDataFrame(debt_rows, "debt_id long, liability_owner long, "
                                               "credit_status int, valid_from date, valid_to date")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        by_timeline = situation_by_timeline(key_df, debt_df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = [(o, due, *brute_force_situation(due, debts[o])) for o, due in keys]
    assert_same_rows(by_timeline, expected)


def _quantile(values, p):
    """Linear interpolation between the ranks around (n - 1) * p."""
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("ranges", [2, 30])
def test_counted_quantiles_match_sorted_values(spark, ranges):
    rng = random.Random(5)
    # Made-up amounts: one group holds most rows and repeats few values, a
    # one-row group, a group with a null, a group with only nulls.
    rows = [(1, rng.choice([100, 200, 250, 999, 5000])) for _ in range(400)]
    rows += [(2, rng.randint(-50, 50)) for _ in range(37)] + [(3, 7)] + [(4, 1), (4, None), (4, 3)]
    rows += [(5, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        got = grouped_quantiles_counted(df, ["g"], "v", probs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = []
    for g in sorted({g for g, _ in rows}):
        vals = [v for h, v in rows if h == g and v is not None]
        if vals:
            expected.append((g, *[float(_quantile(vals, p)) for p in probs.values()]))
    assert_same_rows(got, expected)


def _f1(tp, fp, fn):
    return None if tp == 0 else 2 * tp / (2 * tp + fp + fn)


def brute_force_search(scores, labels, lo, hi, min_precision=0.001):
    """Direct transcription of the refining search rules, counting per threshold."""
    while True:
        step = (hi - lo) / 100
        best_v, best_t = None, lo
        for i in range(101):
            t = lo + i * step
            tp = sum(1 for s, y in zip(scores, labels) if s > t and y)
            fp = sum(1 for s, y in zip(scores, labels) if s > t and not y)
            fn = sum(1 for s, y in zip(scores, labels) if not s > t and y)
            v = _f1(tp, fp, fn)
            if v is not None and (best_v is None or v > best_v):
                best_v, best_t = v, t
        if step <= min_precision:
            return best_v, best_t
        lo, hi = best_t, best_t + step


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_refining_search_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up scores: a noisy signal with ties and a few repeated values.
    n = 60
    labels = [rng.random() < 0.4 for _ in range(n)]
    scores = [round(rng.gauss(1.0 if y else 0.0, 1.0), 2) for y in labels]
    rows = [(1, "p", "y", s, y) for s, y in zip(scores, labels)]
    scored = spark.createDataFrame(rows, "data_source_id int, predictor string, label string, "
                                         "score double, y boolean")
    mean = sum(scores) / n
    sd = math.sqrt(sum((s - mean) ** 2 for s in scores) / n)
    lo, hi = mean - 3 * sd, mean + 3 * sd
    bounds = spark.createDataFrame([(1, "p", "y", lo, hi)], "data_source_id int, predictor string, "
                                                            "label string, lo double, hi double")
    rates = spark.createDataFrame([(1, "y", 0.4)], "data_source_id int, label string, "
                                                   "risk_rate double")
    got = ev.refine_best(scored, bounds, rates, "f1").first()
    exp_v, exp_t = brute_force_search(scores, labels, lo, hi)
    assert math.isclose(got["best_value"], exp_v) and got["best_threshold"] == exp_t


def test_refining_search_groups_ending_in_different_rounds(spark):
    rng = random.Random(7)
    # Made-up scores: three groups whose spreads need 1, 3 and 4 refining
    # rounds, with many ties, so narrowed scores and finished groups mix.
    rows, bound_rows, expected = [], [], {}
    for pid, spread in (("narrow", 0.01), ("unit", 1.0), ("wide", 1000.0)):
        labels = [rng.random() < 0.3 for _ in range(150)]
        scores = [round(rng.gauss(spread if y else 0.0, spread), 1 if spread > 1 else 3)
                  for y in labels]
        rows += [(1, pid, "y", s, y) for s, y in zip(scores, labels)]
        mean = sum(scores) / len(scores)
        sd = math.sqrt(sum((s - mean) ** 2 for s in scores) / len(scores))
        bound_rows.append((1, pid, "y", mean - 3 * sd, mean + 3 * sd))
        expected[pid] = brute_force_search(scores, labels, mean - 3 * sd, mean + 3 * sd)
    scored = spark.createDataFrame(rows, "data_source_id int, predictor string, label string, "
                                         "score double, y boolean")
    bounds = spark.createDataFrame(bound_rows, "data_source_id int, predictor string, "
                                               "label string, lo double, hi double")
    rates = spark.createDataFrame([(1, "y", 0.3)], "data_source_id int, label string, "
                                                   "risk_rate double")
    got = {r["predictor"]: r for r in ev.refine_best(scored, bounds, rates, "f1").collect()}
    for pid, (exp_v, exp_t) in expected.items():
        assert math.isclose(got[pid]["best_value"], exp_v), pid
        assert got[pid]["best_threshold"] == exp_t, pid


def test_narrowed_scores_keep_every_count(spark):
    # Made-up scores around a window [0, 1]: each side collapses, totals stay.
    rows = [(1, "p", "y", s, s > 0.5) for s in (-5.0, -1.0, 0.0, 0.0, 0.3, 0.3, 1.0, 1.02, 2.0, 9.0)]
    pool = spark.createDataFrame(rows, "data_source_id int, predictor string, label string, "
                                       "score double, y boolean")
    windows = spark.createDataFrame([(1, "p", "y", 0.0, 1.0)], "data_source_id int, "
                                    "predictor string, label string, lo double, hi double")
    got = sorted((r["score"], r["y"], r["w"]) for r in ev.narrow_scores(pool, windows).collect())
    assert got == [(0.0, False, 4), (0.3, False, 2), (1.0, True, 1), (1.02, True, 1),
                   (2.0, True, 2)]


def test_sample_is_reproducible_and_keeps_whole_payers(spark, small):
    bills = read_bill_payments(spark, small)
    a = sampling.picked_payers(bills, 7, 50).collect()
    b = sampling.picked_payers(bills.repartition(5), 7, 50).collect()
    assert sorted(a) == sorted(b) and 0 < len(a) <= 50
    sample = sampling.sample_bills(bills, spark.createDataFrame(a, f"{ENT} long"))
    picked = {r[ENT] for r in a}
    whole = bills.where(F.col(ENT).isin(list(picked))).count()
    assert sample.count() == whole


def test_csv_round_trip(spark, small):
    base = new_work_dir(spark, "csv-test")
    bills = read_bill_payments(spark, small)
    debts = spark.read.parquet(f"{small}/debt_records.parquet")
    export_csv(bills, f"{base}/bills")
    export_csv(debts, f"{base}/debts")
    assert_same_rows(read_payments_csv(spark, f"{base}/bills").collect(), bills.collect())
    assert_same_rows(read_debts_csv(spark, f"{base}/debts").select(DEBTS_RAW.fieldNames())
                     .collect(), debts.select(DEBTS_RAW.fieldNames()).collect())
    got = read_payments_csv(spark, f"{base}/bills").schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in PAYMENTS_RAW]


def test_pairs_of_a_busy_payer_are_spread_over_tasks(spark):
    """Every bill meets every debt of its payer once, and no task holds most of the pairs."""
    bills = spark.range(1, 3001).selectExpr("id pd_id", f"if(id % 10 = 0, 2 + id % 3, 1L) {ENT}")
    debts = spark.range(1, 42).selectExpr(
        "id debt_id", "if(id = 41, 2L, 1L) liability_owner", f"7L {ENT}", "1 credit_status",
        "date'2020-01-01' valid_from", "date'2021-01-01' valid_to")
    pairs = payment_debt_pairs(bills, debts, part_pairs=4000).withColumn("task", F.spark_partition_id()).cache()
    expected = bills.join(debts.select("debt_id", F.col("liability_owner").alias(ENT)), ENT, "left")
    assert_same_rows(pairs.select("pd_id", "debt_id").collect(), expected.select("pd_id", "debt_id").collect())
    largest = pairs.groupBy("task").count().agg(F.max("count")).first()[0]
    assert largest < 0.6 * pairs.count()
