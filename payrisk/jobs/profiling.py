"""Jobs that profile the sources and the whole bill set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.jobs.chain import Chain
from payrisk.jobs.common import ENRICHED_CTE, written
from payrisk.operators import profile as prof
from payrisk.schemas import SRC


def _overview(spark: SparkSession, root: str) -> DataFrame:
    return Chain(spark, root).overview


OVERVIEW_CTE = ENRICHED_CTE + """,
bill_side AS (
  SELECT data_source_id,
    count(*) AS records,
    count(*) FILTER (WHERE is_outlier = false) AS records_wo_outliers,
    count(*) FILTER (WHERE delay_days < -90) AS outliers_below,
    count(*) FILTER (WHERE delay_days > 365) AS outliers_above,
    avg(invoiced_amount) FILTER (WHERE is_outlier = false
                                 AND invoiced_amount BETWEEN 1 AND 100000) AS amount_mean,
    stddev_pop(invoiced_amount) FILTER (WHERE is_outlier = false
                                        AND invoiced_amount BETWEEN 1 AND 100000) AS amount_stddev,
    count(*) FILTER (WHERE is_outlier = false AND invoiced_amount IS NULL) AS amount_missing,
    count(*) FILTER (WHERE is_outlier = false AND invoiced_amount > 100000) AS amount_above_limit,
    avg(delay_days) FILTER (WHERE is_outlier = false) AS delay_mean,
    stddev_pop(delay_days) FILTER (WHERE is_outlier = false) AS delay_stddev,
    avg(delay_days) FILTER (WHERE is_outlier = false AND delay_days > 0) AS late_mean,
    stddev_pop(delay_days) FILTER (WHERE is_outlier = false AND delay_days > 0) AS late_stddev,
    count(*) FILTER (WHERE is_outlier = false AND delay_days > 0) AS late_count,
    avg(delay_days) FILTER (WHERE is_outlier = false AND delay_days < 0) AS prepaid_mean,
    stddev_pop(delay_days) FILTER (WHERE is_outlier = false AND delay_days < 0) AS prepaid_stddev,
    count(*) FILTER (WHERE is_outlier = false AND delay_days < 0) AS prepaid_count,
    count(*) FILTER (WHERE is_outlier = false AND delay_days = 0) AS ontime_count,
    arg_min(industry, pd_id) FILTER (WHERE is_outlier = false) AS industry
  FROM enriched GROUP BY data_source_id),
payer AS (
  SELECT data_source_id, legal_entity_id,
    bool_or(later_debts_count IS NOT NULL) AS has_later_debt,
    bool_or(coalesce(later_credit_status_max = 4, false)) AS has_later_status4,
    min(age) FILTER (WHERE age BETWEEN 18 AND 100) AS min_age,
    bool_or(coalesce(sex = 'MALE', false)) AS is_male,
    bool_or(coalesce(sex = 'FEMALE', false)) AS is_female,
    bool_or(sex IS NULL OR sex NOT IN ('MALE', 'FEMALE')) AS is_unknown
  FROM enriched WHERE is_outlier = false GROUP BY data_source_id, legal_entity_id),
age_mode AS (
  SELECT data_source_id, min_age AS mode_age FROM (
    SELECT data_source_id, min_age, row_number() OVER (
             PARTITION BY data_source_id ORDER BY count(*) DESC, min_age) AS r
    FROM payer WHERE min_age IS NOT NULL GROUP BY data_source_id, min_age) WHERE r = 1),
payer_side AS (
  SELECT data_source_id, count(*) AS entities,
    count(*) FILTER (WHERE has_later_debt) AS entities_with_later_debt,
    count(*) FILTER (WHERE has_later_status4) AS entities_with_later_status4,
    avg(min_age) AS age_mean, stddev_pop(min_age) AS age_stddev,
    count(*) FILTER (WHERE is_male) AS men, count(*) FILTER (WHERE is_female) AS women,
    count(*) FILTER (WHERE is_unknown) AS unknown
  FROM payer GROUP BY data_source_id),
overview AS (
  SELECT b.data_source_id, b.records, b.records_wo_outliers, b.outliers_below, b.outliers_above,
    coalesce(p.entities, 0) AS entities,
    coalesce(p.entities_with_later_debt, 0) AS entities_with_later_debt,
    coalesce(p.entities_with_later_status4, 0) AS entities_with_later_status4,
    p.age_mean, p.age_stddev,
    CASE WHEN p.age_mean IS NULL THEN NULL WHEN p.age_stddev = 0 THEN 0.0
         ELSE (p.age_mean - m.mode_age) / p.age_stddev END AS age_skewness,
    CASE WHEN p.men > 0 AND p.women > 0 THEN p.men / p.women END AS male_female_ratio,
    CASE WHEN p.unknown > 0 THEN p.unknown / (p.men + p.women + p.unknown) END
        AS unknown_sex_ratio,
    b.amount_mean, b.amount_stddev, b.amount_missing, b.amount_above_limit, b.delay_mean,
    b.delay_stddev, b.late_mean, b.late_stddev, b.late_count, b.prepaid_mean, b.prepaid_stddev,
    b.prepaid_count, b.ontime_count, b.industry
  FROM bill_side b LEFT JOIN payer_side p USING (data_source_id)
       LEFT JOIN age_mode m USING (data_source_id))"""


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(SRC, *cols)


def _sql(cols: list[str], where: str = "") -> str:
    return f"""WITH {OVERVIEW_CTE}
SELECT data_source_id, {", ".join(cols)} FROM overview {where}"""


RECORD_COUNTS = ["records", "records_wo_outliers"]
OUTLIER_COUNTS = ["outliers_below", "outliers_above"]
ENTITY_COUNTS = ["entities", "entities_with_later_debt", "entities_with_later_status4"]
AGE_STATS = ["age_mean", "age_stddev", "age_skewness"]
GENDER_RATIO = ["male_female_ratio", "unknown_sex_ratio"]
AMOUNT_STATS = ["amount_mean", "amount_stddev", "amount_missing", "amount_above_limit"]
DELAY_STATS = ["delay_mean", "delay_stddev"]
TIMING_STATS = ["late_mean", "late_stddev", "late_count", "prepaid_mean", "prepaid_stddev",
                "prepaid_count", "ontime_count"]


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source: bills with and without outliers."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), RECORD_COUNTS)


RECORD_COUNTS_SQL = _sql(RECORD_COUNTS)


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source: bills with delays below -90 and above 365 days."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), OUTLIER_COUNTS)


OUTLIER_COUNTS_SQL = _sql(OUTLIER_COUNTS)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source: distinct payers, those with a later debt, those with a later status 4."""
    payers = prof.payer_rows(Chain(spark, root).enriched)
    return _select(prof.entity_stats(payers), ENTITY_COUNTS)


ENTITY_COUNTS_SQL = _sql(ENTITY_COUNTS, "WHERE records_wo_outliers > 0")


def distinct_payers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per source: sketch estimates of the distinct payer counts."""
    return prof.entity_counts_approx(Chain(spark, root).enriched)


def age_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: mean, spread and mode skewness of payer ages."""
    payers = prof.payer_rows(Chain(spark, root).unnumbered)
    return _select(prof.entity_stats(payers), AGE_STATS)


AGE_STATS_SQL = _sql(AGE_STATS, "WHERE records_wo_outliers > 0")


def gender_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per source: men to women among payers and the share of unknown sex."""
    payers = prof.payer_rows(Chain(spark, root).unnumbered)
    return _select(prof.entity_stats(payers), GENDER_RATIO)


GENDER_RATIO_SQL = _sql(GENDER_RATIO, "WHERE records_wo_outliers > 0")


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: ordinary amount mean and spread, missing and very large amounts."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), AMOUNT_STATS)


AMOUNT_STATS_SQL = _sql(AMOUNT_STATS)


def delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: mean delay and its population standard deviation."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), DELAY_STATS)


DELAY_STATS_SQL = _sql(DELAY_STATS)


def payment_timing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: late, prepaid and on-time bills with their delay figures."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), TIMING_STATS)


PAYMENT_TIMING_STATS_SQL = _sql(TIMING_STATS)


def source_industry(spark: SparkSession, root: str) -> DataFrame:
    """Per source: the industry text of its first usable bill."""
    return _select(prof.bill_stats(Chain(spark, root).unnumbered), ["industry"]) \
        .where("industry IS NOT NULL")


SOURCE_INDUSTRY_SQL = _sql(["industry"], "WHERE industry IS NOT NULL")


def source_profiling(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The source overview report: one row of statistics per source, written."""
    return written(spark, _overview(spark, root), "overview", path=out_path)


SOURCE_PROFILING_SQL = f"""WITH {OVERVIEW_CTE}
SELECT {", ".join(prof.OVERVIEW_COLUMNS)} FROM overview"""


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """The whole bill set in one row: size, payers, mean delay, shares."""
    return prof.dataset_overview(Chain(spark, root).raw_payments)


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS payments, count(DISTINCT legal_entity_id) AS entities,
       avg(delay_days) AS delay_mean,
       100.0 * count(*) FILTER (WHERE delay_days = 0) / count(*) AS zero_delay_pct,
       100.0 * count(*) FILTER (WHERE invoiced_amount > 0) / count(*) AS with_amount_pct
FROM bill_payments"""


def delay_histogram(spark: SparkSession, root: str, lo: int = -33, hi: int = 30) -> DataFrame:
    """Bills per one-day delay bin between lo and hi with catch-all end bins."""
    return prof.delay_histogram(Chain(spark, root).raw_payments, lo, hi)


DELAY_HISTOGRAM_SQL = """
WITH binned AS (
  SELECT least(greatest(delay_days, -33), 31) AS bin FROM bill_payments
  WHERE delay_days IS NOT NULL),
counts AS (SELECT bin, count(*) AS payments FROM binned GROUP BY bin),
axis AS (SELECT CAST(i AS INTEGER) AS bin FROM range(-33, 32) t(i))
SELECT a.bin, coalesce(c.payments, 0) AS payments,
       100.0 * coalesce(c.payments, 0) / (SELECT count(*) FROM binned) AS pct
FROM axis a LEFT JOIN counts c USING (bin)"""


def delay_histogram_wide(spark: SparkSession, root: str) -> DataFrame:
    """All bills per one-day delay bin from -60 to 179 days, as shares of all bills."""
    return prof.delay_histogram(Chain(spark, root).raw_payments, -60, 179, of_all=True)


DELAY_HISTOGRAM_WIDE_SQL = """
WITH counts AS (
  SELECT least(greatest(delay_days, -60), 180) AS bin, count(*) AS payments FROM bill_payments
  WHERE delay_days IS NOT NULL GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, coalesce(payments, 0) AS payments,
       100.0 * coalesce(payments, 0) / (SELECT count(*) FROM bill_payments) AS pct
FROM range(-60, 181) t(i) LEFT JOIN counts ON bin = i"""


def payments_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """Bills per payer over all sources, outliers and repeats included."""
    return prof.payments_per_entity(Chain(spark, root).raw_payments)


PAYMENTS_PER_ENTITY_SQL = """
SELECT legal_entity_id, count(*) AS payments FROM bill_payments GROUP BY legal_entity_id"""


def typical_payer(spark: SparkSession, root: str) -> DataFrame:
    """Typical bill of sources with usable amounts: mean delay, mean amount, size."""
    return prof.typical_payer(_overview(spark, root))


TYPICAL_PAYER_SQL = f"""WITH {OVERVIEW_CTE}
SELECT data_source_id, delay_mean, amount_mean, records_wo_outliers FROM overview
WHERE amount_missing / records_wo_outliers < 0.1"""


def source_variability(spark: SparkSession, root: str) -> DataFrame:
    """Delay spread per source and amount spread where amounts are usable."""
    return prof.source_variability(_overview(spark, root))


SOURCE_VARIABILITY_SQL = f"""WITH {OVERVIEW_CTE}
SELECT data_source_id, delay_mean, delay_stddev,
       CASE WHEN amount_missing / records_wo_outliers < 0.1 THEN amount_stddev END
           AS amount_stddev,
       records_wo_outliers FROM overview"""


def source_risk_rates(spark: SparkSession, root: str, min_entities: int = 1000) -> DataFrame:
    """Shares of payers with later debts for sources with more than min_entities payers."""
    return prof.source_risk_rates(_overview(spark, root), min_entities)


SOURCE_RISK_RATES_SQL = f"""WITH {OVERVIEW_CTE}
SELECT data_source_id, 100.0 * entities_with_later_debt / entities AS later_debt_pct,
       100.0 * entities_with_later_status4 / entities AS status4_pct, delay_mean,
       records_wo_outliers
FROM overview WHERE entities > 1000"""

