"""Jobs that cut histories into stories and derive per-bill and per-story features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.chain import GROUPED_COLUMNS, Chain
from payrisk.jobs.common import GROUPED_CTE, SCALED_CTE, written
from payrisk.operators import features as feat
from payrisk.operators import stories as st
from payrisk.operators.histories import HISTORY_ROWS, cut_bills
from payrisk.operators.payer_files import payer_files as nest_payer_files
from payrisk.plans.materialize import work_tables
from payrisk.schemas import ENT, SRC
from payrisk.session import new_work_dir
from payrisk.sources.stages import write_by_source


def next_payment(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill linked to the payer's directly following usable bill."""
    return Chain(spark, root).grouped_full.select("pd_id", SRC, ENT, "next_pd_id")


NEXT_PAYMENT_SQL = f"""WITH {GROUPED_CTE}
SELECT pd_id, data_source_id, legal_entity_id, next_pd_id FROM dividers"""


def story_dividers(spark: SparkSession, root: str) -> DataFrame:
    """Usable bills marked where a story ends, with the dividing debt."""
    return Chain(spark, root).grouped_full.select(
        "pd_id", "is_divider", F.col("divider_status").alias("dividing_credit_status"),
        F.col("divider_days").alias("dividing_days_to_debt"))


STORY_DIVIDERS_SQL = f"""WITH {GROUPED_CTE}
SELECT pd_id, is_divider, divider_status AS dividing_credit_status,
       divider_days AS dividing_days_to_debt FROM dividers"""


def story_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill with the id of its story (the story's last bill)."""
    return Chain(spark, root).grouped.select("pd_id", SRC, ENT, "story_id")


STORY_IDS_SQL = f"""WITH {GROUPED_CTE}
SELECT pd_id, data_source_id, legal_entity_id, story_id FROM grouped"""


def grouped_payments(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Usable bills with story, dividing status and days, written by source."""
    with work_tables(spark):
        grouped = Chain(spark, root).grouped.select(GROUPED_COLUMNS)
        return written(spark, grouped, "grouped", partition_by=[SRC], path=out_path)


def payer_files(spark: SparkSession, root: str, max_bills: int = 10_000) -> DataFrame:
    """One nested record per payer with all stories and their bills; busy payers have several."""
    return nest_payer_files(Chain(spark, root).grouped, max_bills)


GROUPED_PAYMENTS_SQL = f"""WITH {GROUPED_CTE}
SELECT {", ".join(GROUPED_COLUMNS)} FROM grouped"""


def story_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill's days since its story's first due date."""
    return Chain(spark, root).grouped.select("pd_id", "story_id", "days_since_story_begins")


STORY_TIMELINE_SQL = f"""WITH {GROUPED_CTE}
SELECT pd_id, story_id, days_since_story_begins FROM grouped"""


def timeline_check(spark: SparkSession, root: str) -> DataFrame:
    """Per source: stories checked and stories whose timeline does not start at 0."""
    return st.timeline_check(Chain(spark, root).grouped)


TIMELINE_CHECK_SQL = f"""WITH {GROUPED_CTE}
SELECT data_source_id, count(*) AS stories_checked,
       count(*) FILTER (WHERE x0 <> 0) AS stories_failing
FROM (SELECT data_source_id, story_id, min(days_since_story_begins) AS x0
      FROM grouped GROUP BY data_source_id, story_id) GROUP BY data_source_id"""


def scaling_params(spark: SparkSession, root: str) -> DataFrame:
    """Per-source delay and amount scaling constants (exact quantiles)."""
    return Chain(spark, root).params.select(SRC, *feat.SCALING_COLUMNS)


SCALING_PARAMS_SQL = f"""WITH {SCALED_CTE}
SELECT data_source_id, delay_mean, delay_stddev, amount_median, amount_iqr, amount_null_share
FROM params"""


def scaling_params_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per-source scaling constants with amount quantiles from a bounded sketch."""
    chain = Chain(spark, root)
    return feat.scaling_params(chain.grouped, exact=False).select(
        SRC, "delay_mean", "delay_stddev", "amount_median", "amount_q1", "amount_q3",
        "amount_iqr", "amount_null_share")


def _scaled(spark: SparkSession, root: str) -> DataFrame:
    return Chain(spark, root).scaled


def scale_delay(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill's delay standardised within its source."""
    return _scaled(spark, root).select("pd_id", "delay_days_scaled")


SCALE_DELAY_SQL = f"""WITH {SCALED_CTE}
SELECT pd_id, delay_days_scaled FROM scaled"""


def impute_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill's amount, filled with the truncated source median where
    under a tenth of the source's amounts are missing."""
    return _scaled(spark, root).select("pd_id", "invoiced_amount_filled")


IMPUTE_AMOUNT_SQL = f"""WITH {SCALED_CTE}
SELECT pd_id, invoiced_amount_filled FROM scaled"""


def scale_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill's amount scaled by its source's median and IQR (or 0)."""
    return _scaled(spark, root).select("pd_id", "invoiced_amount_scaled")


SCALE_AMOUNT_SQL = f"""WITH {SCALED_CTE}
SELECT pd_id, invoiced_amount_scaled FROM scaled"""


def severity(spark: SparkSession, root: str) -> DataFrame:
    """Each usable bill's scaled delay weighted by its shifted scaled amount."""
    return _scaled(spark, root).select("pd_id", "severity")


SEVERITY_SQL = f"""WITH {SCALED_CTE}
SELECT pd_id, severity FROM scaled"""


STORIES_CTE = SCALED_CTE + """,
story_agg AS (
  SELECT data_source_id, story_id,
         min(pd_id) AS pd_id_min, max(legal_entity_id) AS legal_entity_id,
         min(prior_credit_status_max) AS credit_status_start,
         max(dividing_credit_status) AS credit_status_stop,
         max(dividing_days_to_debt) AS later_debts_min_days_to_valid_from,
         min(due_date) AS due_date_first, max(due_date) AS due_date_last,
         max(days_since_story_begins + delay_days) AS story_duration_days,
         count(*) AS payments_count,
         avg(delay_days_scaled) AS delay_days_scaled_mean,
         avg(invoiced_amount_scaled) AS invoiced_amount_scaled_mean,
         avg(severity) AS severity_mean,
         avg(days_since_story_begins) AS days_since_begin_mean,
         max(days_since_story_begins) AS x_max,
         -- least squares by explicit sums over rows with a value
         avg(days_since_story_begins) FILTER (WHERE delay_days_scaled IS NOT NULL) AS mxd,
         avg(delay_days_scaled) AS myd,
         avg(days_since_story_begins) FILTER (WHERE severity IS NOT NULL) AS mxs,
         avg(severity) AS mys,
         min(days_since_story_begins) FILTER (WHERE delay_days_scaled IS NOT NULL)
           < max(days_since_story_begins) FILTER (WHERE delay_days_scaled IS NOT NULL) AS okd,
         min(days_since_story_begins) FILTER (WHERE severity IS NOT NULL)
           < max(days_since_story_begins) FILTER (WHERE severity IS NOT NULL) AS oks,
         min(delay_days_scaled) < max(delay_days_scaled) AS vyd,
         min(severity) < max(severity) AS vys
  FROM scaled GROUP BY data_source_id, story_id),
story_fit AS (
  SELECT a.data_source_id, a.story_id,
    CASE WHEN a.okd THEN sum((s.days_since_story_begins - a.mxd) * (s.delay_days_scaled - a.myd))
                         / sum((s.days_since_story_begins - a.mxd) ^ 2)
                              FILTER (WHERE s.delay_days_scaled IS NOT NULL) END AS a1d,
    CASE WHEN a.oks THEN sum((s.days_since_story_begins - a.mxs) * (s.severity - a.mys))
                         / sum((s.days_since_story_begins - a.mxs) ^ 2)
                              FILTER (WHERE s.severity IS NOT NULL) END AS a1s
  FROM story_agg a JOIN scaled s USING (data_source_id, story_id)
  GROUP BY a.data_source_id, a.story_id, a.okd, a.oks, a.mxd, a.myd, a.mxs, a.mys),
story_res AS (
  SELECT a.data_source_id, a.story_id,
    sum((s.delay_days_scaled - (f.a1d * s.days_since_story_begins + (a.myd - f.a1d * a.mxd))) ^ 2)
        AS ssr_d,
    sum((s.delay_days_scaled - a.myd) ^ 2) AS sst_d,
    sum((s.severity - (f.a1s * s.days_since_story_begins + (a.mys - f.a1s * a.mxs))) ^ 2) AS ssr_s,
    sum((s.severity - a.mys) ^ 2) AS sst_s
  FROM story_agg a JOIN story_fit f USING (data_source_id, story_id)
       JOIN scaled s USING (data_source_id, story_id)
  GROUP BY a.data_source_id, a.story_id),
stories AS (
  SELECT a.data_source_id, a.story_id, a.pd_id_min, a.legal_entity_id, a.credit_status_start,
         a.credit_status_stop, a.later_debts_min_days_to_valid_from, a.due_date_first,
         a.due_date_last, a.story_duration_days, a.payments_count, a.delay_days_scaled_mean,
         a.invoiced_amount_scaled_mean, a.severity_mean, a.days_since_begin_mean,
         coalesce(a.later_debts_min_days_to_valid_from
                  < least(greatest(a.story_duration_days, 30), 730)
                  AND a.credit_status_stop > 0, false) AS denotes_any_risk,
         coalesce(a.later_debts_min_days_to_valid_from
                  < least(greatest(a.story_duration_days, 30), 730)
                  AND a.credit_status_stop > 2, false) AS denotes_significant_risk,
         f.a1d AS regression_line_a1_for_delay,
         a.myd - f.a1d * a.mxd AS regression_line_a0_for_delay,
         CASE WHEN f.a1d IS NOT NULL AND a.vyd THEN 1 - r.ssr_d / r.sst_d END
             AS regression_line_rsquare_for_delay,
         f.a1s AS regression_line_a1_for_severity,
         a.mys - f.a1s * a.mxs AS regression_line_a0_for_severity,
         CASE WHEN f.a1s IS NOT NULL AND a.vys THEN 1 - r.ssr_s / r.sst_s END
             AS regression_line_rsquare_for_severity,
         f.a1d * a.x_max + (a.myd - f.a1d * a.mxd) AS delay_days_tendency,
         f.a1s * a.x_max + (a.mys - f.a1s * a.mxs) AS severity_tendency,
         f.a1d * a.x_max + (a.myd - f.a1d * a.mxd) - a.delay_days_scaled_mean
             AS delay_days_tendency_minus_mean,
         f.a1s * a.x_max + (a.mys - f.a1s * a.mxs) - a.severity_mean
             AS severity_tendency_minus_mean
  FROM story_agg a JOIN story_fit f USING (data_source_id, story_id)
       JOIN story_res r USING (data_source_id, story_id))"""


def _stories(spark: SparkSession, root: str) -> DataFrame:
    return Chain(spark, root).stories


def story_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per story: payer, span, length, start and stop status, mean features."""
    return _stories(spark, root).select(*STORY_SUMMARY_COLUMNS)


STORY_SUMMARY_COLUMNS = [
    SRC, "story_id", "pd_id_min", ENT, "credit_status_start", "credit_status_stop",
    "later_debts_min_days_to_valid_from", "due_date_first", "due_date_last",
    "story_duration_days", "payments_count", "delay_days_scaled_mean",
    "invoiced_amount_scaled_mean", "severity_mean", "days_since_begin_mean"]

STORY_SUMMARY_SQL = f"""WITH {STORIES_CTE}
SELECT {", ".join(STORY_SUMMARY_COLUMNS)} FROM stories"""


def risk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per story: whether any debt, and a significant debt, follows within the horizon."""
    return _stories(spark, root).select(SRC, "story_id", "denotes_any_risk",
                                        "denotes_significant_risk")


RISK_LABELS_SQL = f"""WITH {STORIES_CTE}
SELECT data_source_id, story_id, denotes_any_risk, denotes_significant_risk FROM stories"""

TREND_LINE_COLUMNS = [SRC, "story_id", "regression_line_a1_for_delay",
                      "regression_line_a0_for_delay", "regression_line_a1_for_severity",
                      "regression_line_a0_for_severity"]


def trend_line(spark: SparkSession, root: str) -> DataFrame:
    """Per story: least-squares lines of scaled delay and of severity over time."""
    return _stories(spark, root).select(*TREND_LINE_COLUMNS)


TREND_LINE_SQL = f"""WITH {STORIES_CTE}
SELECT {", ".join(TREND_LINE_COLUMNS)} FROM stories"""


def trend_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Per usable bill: fitted value of its story's lines and squared residual."""
    return fitted_bills(Chain(spark, root))


def fitted_bills(chain: Chain, history_rows: int = HISTORY_ROWS) -> DataFrame:
    """``trend_fitted`` of a chain; histories with more than ``history_rows`` bills meet a table of their stories."""
    dealt, *in_blocks = [feat.add_scaled_values(cut, chain.params) for cut in cut_bills(
        chain.valid_payments, chain.histories, chain.valid_debts, history_rows)]
    return reduce(DataFrame.unionByName, [feat.trend_fitted(dealt), *[
        feat.trend_fitted(bills, feat.story_table(bills)) for bills in in_blocks]])


TREND_FITTED_SQL = f"""WITH {STORIES_CTE}
SELECT s.pd_id,
       t.regression_line_a1_for_delay * s.days_since_story_begins
         + t.regression_line_a0_for_delay AS fitted_delay,
       (s.delay_days_scaled - (t.regression_line_a1_for_delay * s.days_since_story_begins
         + t.regression_line_a0_for_delay)) ^ 2 AS residual_sq_delay,
       t.regression_line_a1_for_severity * s.days_since_story_begins
         + t.regression_line_a0_for_severity AS fitted_severity,
       (s.severity - (t.regression_line_a1_for_severity * s.days_since_story_begins
         + t.regression_line_a0_for_severity)) ^ 2 AS residual_sq_severity
FROM scaled s JOIN stories t USING (data_source_id, story_id)"""

TREND_VALUE_COLUMNS = [SRC, "story_id", "delay_days_tendency", "delay_days_tendency_minus_mean",
                       "severity_tendency", "severity_tendency_minus_mean"]


def trend_value(spark: SparkSession, root: str) -> DataFrame:
    """Per story: the lines' value at the story's last day and its excess over the mean."""
    return _stories(spark, root).select(*TREND_VALUE_COLUMNS)


TREND_VALUE_SQL = f"""WITH {STORIES_CTE}
SELECT {", ".join(TREND_VALUE_COLUMNS)} FROM stories"""


def trend_r2(spark: SparkSession, root: str) -> DataFrame:
    """Per story: coefficient of determination of both lines."""
    return _stories(spark, root).select(SRC, "story_id", "regression_line_rsquare_for_delay",
                                        "regression_line_rsquare_for_severity")


TREND_R2_SQL = f"""WITH {STORIES_CTE}
SELECT data_source_id, story_id, regression_line_rsquare_for_delay,
       regression_line_rsquare_for_severity FROM stories"""


def story_building(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write grouped payments (with scaled values and timeline) and the story
    table, both partitioned by source; return the stories as written."""
    chain = Chain(spark, root)
    base = out_path or new_work_dir(spark, "stories")
    with work_tables(spark):
        write_by_source(chain.scaled, f"{base}/grouped", in_order=True)
        write_by_source(chain.stories, f"{base}/stories")
    return spark.read.parquet(f"{base}/stories").select(feat.STORY_COLUMNS)


STORY_BUILDING_SQL = f"""WITH {STORIES_CTE}
SELECT {", ".join(feat.STORY_COLUMNS)} FROM stories"""
