"""Profile the reporting sources: sizes, outliers, payers, ages, sexes, amounts,
delays and sector.

Two passes cover every statistic. Bill-level figures are conditional
aggregates in one ``groupBy(source)``. Payer-level figures first reduce the
bills to one row per (source, payer) -- with map-side partial aggregation, so a
payer holding a large share of a source costs one partial row per task -- and
then count those rows per source. Statistics other than record and outlier
counts use usable (non-outlier) bills only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, safe_div
from payrisk.schemas import (AGE_MAX, AGE_MIN, AMOUNT_MAX, AMOUNT_MIN, AMOUNT_NULL_SHARE_MAX,
                             DELAY_MAX, DELAY_MIN, ENT, SRC)

BILL_STATS = ["records", "records_wo_outliers", "outliers_below", "outliers_above",
              "amount_mean", "amount_stddev", "amount_missing", "amount_above_limit",
              "delay_mean", "delay_stddev", "late_mean", "late_stddev", "late_count",
              "prepaid_mean", "prepaid_stddev", "prepaid_count", "ontime_count", "industry"]
ENTITY_STATS = ["entities", "entities_with_later_debt", "entities_with_later_status4",
                "age_mean", "age_stddev", "age_skewness", "male_female_ratio",
                "unknown_sex_ratio"]
OVERVIEW_COLUMNS = [SRC, "records", "records_wo_outliers", "outliers_below", "outliers_above",
                    "entities", "entities_with_later_debt", "entities_with_later_status4",
                    "age_mean", "age_stddev", "age_skewness", "male_female_ratio",
                    "unknown_sex_ratio", "amount_mean", "amount_stddev", "amount_missing",
                    "amount_above_limit", "delay_mean", "delay_stddev", "late_mean",
                    "late_stddev", "late_count", "prepaid_mean", "prepaid_stddev",
                    "prepaid_count", "ontime_count", "industry"]


def _usable() -> F.Column:
    return F.col("is_outlier") == F.lit(False)


def bill_stats(enriched: DataFrame) -> DataFrame:
    """Per-source bill-level statistics, from prepared (and enriched) bills."""
    usable = _usable()
    delay = F.col("delay_days")
    amount = F.col("invoiced_amount")
    ordinary = usable & amount.between(AMOUNT_MIN, AMOUNT_MAX)
    late = usable & (delay > 0)
    prepaid = usable & (delay < 0)
    first_usable = F.min(F.when(usable, F.struct("pd_id", "industry")))
    return enriched.groupBy(SRC).agg(
        F.count(F.lit(1)).alias("records"),
        count_if(usable).alias("records_wo_outliers"),
        count_if(delay < DELAY_MIN).alias("outliers_below"),
        count_if(delay > DELAY_MAX).alias("outliers_above"),
        F.avg(F.when(ordinary, amount)).alias("amount_mean"),
        F.stddev_pop(F.when(ordinary, amount)).alias("amount_stddev"),
        count_if(usable & amount.isNull()).alias("amount_missing"),
        count_if(usable & (amount > AMOUNT_MAX)).alias("amount_above_limit"),
        F.avg(F.when(usable, delay)).alias("delay_mean"),
        F.stddev_pop(F.when(usable, delay)).alias("delay_stddev"),
        F.avg(F.when(late, delay)).alias("late_mean"),
        F.stddev_pop(F.when(late, delay)).alias("late_stddev"),
        count_if(late).alias("late_count"),
        F.avg(F.when(prepaid, delay)).alias("prepaid_mean"),
        F.stddev_pop(F.when(prepaid, delay)).alias("prepaid_stddev"),
        count_if(prepaid).alias("prepaid_count"),
        count_if(usable & (delay == 0)).alias("ontime_count"),
        first_usable["industry"].alias("industry"),
    )


def payer_rows(enriched: DataFrame) -> DataFrame:
    """One row per (source, payer) over usable bills, with the payer's flags."""
    sex = F.col("sex")
    age = F.col("age")
    # Prepared bills without debts attached give payers without later debts.
    enriched_cols = set(enriched.columns)
    later = F.col("later_debts_count").isNotNull() \
        if "later_debts_count" in enriched_cols else F.lit(False)
    status4 = F.coalesce(F.col("later_credit_status_max") == 4, F.lit(False)) \
        if "later_credit_status_max" in enriched_cols else F.lit(False)
    return enriched.where(_usable()).groupBy(SRC, ENT).agg(
        F.min("due_date").alias("first_due"),
        F.max(later).alias("has_later_debt"),
        F.max(status4).alias("has_later_status4"),
        F.min(F.when(age.between(AGE_MIN, AGE_MAX), age)).alias("min_age"),
        F.max(F.coalesce(sex == "MALE", F.lit(False))).alias("is_male"),
        F.max(F.coalesce(sex == "FEMALE", F.lit(False))).alias("is_female"),
        F.max(sex.isNull() | ~sex.isin("MALE", "FEMALE")).alias("is_unknown"),
    )


def with_later_debts(payers: DataFrame, debts: DataFrame) -> DataFrame:
    """``payer_rows`` of bills without their debts, with the flags that the debts give.

    A payer has later debts if the last one begins after its first bill, so no bill
    needs its own. No debt may have a status above 4.
    """
    begun = F.col("valid_from")
    last = debts.groupBy(F.col("liability_owner").alias(ENT)).agg(
        F.max(begun).alias("__last"), F.max(F.when(F.col("credit_status") == 4, begun)).alias("__last4"))
    later = lambda day: F.coalesce(F.col("first_due") < F.col(day), F.lit(False))
    return (payers.join(last, ENT, "left").withColumn("has_later_debt", later("__last"))
                  .withColumn("has_later_status4", later("__last4")).drop("__last", "__last4"))


def entity_stats(payers: DataFrame) -> DataFrame:
    """Per-source payer-level statistics from ``payer_rows``.

    Age skewness is (mean - mode) / stddev with the mode's ties going to the
    lowest age, 0 when stddev is 0, null without a valid age.
    """
    modes = (payers.where(F.col("min_age").isNotNull())
             .groupBy(SRC, "min_age").agg(F.count(F.lit(1)).alias("__n"))
             .groupBy(SRC).agg(F.max(F.struct(F.col("__n"), (-F.col("min_age")).alias("__neg")))
                               .alias("__m"))
             .select(SRC, (-F.col("__m.__neg")).alias("age_mode")))
    men = count_if(F.col("is_male"))
    women = count_if(F.col("is_female"))
    unknown = count_if(F.col("is_unknown"))
    stats = payers.groupBy(SRC).agg(
        F.count(F.lit(1)).alias("entities"),
        count_if(F.col("has_later_debt")).alias("entities_with_later_debt"),
        count_if(F.col("has_later_status4")).alias("entities_with_later_status4"),
        F.avg("min_age").alias("age_mean"),
        F.stddev_pop("min_age").alias("age_stddev"),
        F.when((men > 0) & (women > 0), safe_div(men, women)).alias("male_female_ratio"),
        F.when(unknown > 0, safe_div(unknown, men + women + unknown)).alias("unknown_sex_ratio"),
    )
    skew = F.when(F.col("age_stddev") == 0, F.lit(0.0)).otherwise(
        safe_div(F.col("age_mean") - F.col("age_mode"), F.col("age_stddev")))
    return (stats.join(modes, SRC, "left")
                 .withColumn("age_skewness", F.when(F.col("age_mean").isNotNull(), skew))
                 .select(SRC, *ENTITY_STATS))


def entity_counts_approx(enriched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct payer counts per source from HyperLogLog++ sketches (bounded
    memory per source); an empty set still counts 0 exactly."""
    ent = F.col(ENT)
    return enriched.where(_usable()).groupBy(SRC).agg(
        F.approx_count_distinct(ent, rsd).alias("entities"),
        F.approx_count_distinct(F.when(F.col("later_debts_count").isNotNull(), ent), rsd)
        .alias("entities_with_later_debt"),
        F.approx_count_distinct(F.when(F.col("later_credit_status_max") == 4, ent), rsd)
        .alias("entities_with_later_status4"))


def source_overview(enriched: DataFrame, debts: DataFrame | None = None) -> DataFrame:
    """One row of statistics per source present in the bills.

    ``debts``: the debt records, for bills that have not been enriched."""
    bills = bill_stats(enriched)
    payers = payer_rows(enriched)
    ents = entity_stats(payers if debts is None else with_later_debts(payers, debts))
    counts = ["entities", "entities_with_later_debt", "entities_with_later_status4"]
    return (bills.join(ents, SRC, "left")
                 .fillna(0, counts)
                 .select(OVERVIEW_COLUMNS))


def dataset_overview(bills: DataFrame) -> DataFrame:
    """The whole bill set, outliers and repeats included, in one row."""
    n = F.count(F.lit(1))
    return bills.agg(
        n.alias("payments"),
        F.countDistinct(ENT).alias("entities"),
        F.avg("delay_days").alias("delay_mean"),
        (F.lit(100.0) * safe_div(count_if(F.col("delay_days") == 0), n)).alias("zero_delay_pct"),
        (F.lit(100.0) * safe_div(count_if(F.col("invoiced_amount") > 0), n))
        .alias("with_amount_pct"))


def delay_histogram(bills: DataFrame, lo: int = -33, hi: int = 30,
                    of_all: bool = False) -> DataFrame:
    """Bills per one-day delay bin lo..hi+1 with catch-all end bins; empty bins shown.

    Shares are of the bills with a delay, or of all bills with ``of_all``.
    """
    spark = bills.sparkSession
    delays = bills.where(F.col("delay_days").isNotNull())
    binned = delays.select(F.least(F.greatest(F.col("delay_days"), F.lit(lo)), F.lit(hi + 1))
                           .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("payments"))
    axis = spark.range(lo, hi + 2).select(F.col("id").cast("int").alias("bin"))
    # The axis has hi - lo + 2 rows, so one window over it is cheap.
    total = F.lit(bills.count()) if of_all else F.sum("payments").over(Window.partitionBy())
    return (axis.join(counts, "bin", "left")
                .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("long"))
                .withColumn("pct", F.lit(100.0) * safe_div(F.col("payments"), total))
                .select("bin", "payments", "pct"))


def payments_per_entity(bills: DataFrame) -> DataFrame:
    """Bills per payer over all sources, outliers and repeats included."""
    return bills.groupBy(ENT).agg(F.count(F.lit(1)).alias("payments"))


def _amount_share() -> F.Column:
    return safe_div(F.col("amount_missing"), F.col("records_wo_outliers"))


def typical_payer(overview: DataFrame) -> DataFrame:
    """Mean delay, mean amount and size of sources with usable amounts."""
    return overview.where(_amount_share() < AMOUNT_NULL_SHARE_MAX) \
                   .select(SRC, "delay_mean", "amount_mean", "records_wo_outliers")


def source_variability(overview: DataFrame) -> DataFrame:
    """Delay spread of every source; amount spread only where amounts are usable."""
    return overview.select(
        SRC, "delay_mean", "delay_stddev",
        F.when(_amount_share() < AMOUNT_NULL_SHARE_MAX, F.col("amount_stddev")).alias("amount_stddev"),
        "records_wo_outliers")


def source_risk_rates(overview: DataFrame, min_entities: int = 1000) -> DataFrame:
    """Shares of payers with later debts, for sources with many payers."""
    return overview.where(F.col("entities") > min_entities).select(
        SRC,
        (F.lit(100.0) * safe_div("entities_with_later_debt", "entities")).alias("later_debt_pct"),
        (F.lit(100.0) * safe_div("entities_with_later_status4", "entities")).alias("status4_pct"),
        "delay_mean", "records_wo_outliers")
