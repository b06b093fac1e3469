"""Per-bill scaled features and per-story summaries, trends and risk labels.

Scaling is per source: delays are standardised by the source's mean and
population standard deviation; amounts are scaled robustly by the source's
median and interquartile range, taken before missing amounts are filled, and
only when under a tenth of the source's amounts are missing (otherwise every
scaled amount is 0). Severity weights the scaled delay by the scaled amount
shifted so that every weight is at least 1.

The per-source constants are one row per source; that table is broadcast back
to the bills only after its size has been checked.

Story aggregates are ordinary grouped aggregates with map-side partial
aggregation, so a story holding a large share of a source's bills costs one
partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from payrisk.functions.columns import risk_horizon, safe_div
from payrisk.plans.broadcast import broadcast_if_small
from payrisk.plans.quantiles import grouped_quantiles_counted
from payrisk.schemas import AMOUNT_NULL_SHARE_MAX, ENT, SRC

SCALING_COLUMNS = ["delay_mean", "delay_stddev", "amount_median", "amount_iqr",
                   "amount_null_share"]


def scaling_params(grouped: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per-source scaling constants over usable bills (repeats included).

    Exact quantiles interpolate linearly between ranks. They come from the
    counts of each distinct (source, amount) placed in balanced ranges, so no
    source's amounts are gathered in one task however large it is.
    ``exact=False`` uses a bounded-memory sketch instead. Both give the 0.25
    and 0.75 quantiles too (amount_q1, amount_q3).
    """
    amount = F.col("invoiced_amount")
    moments = [
        F.avg("delay_days").alias("delay_mean"),
        F.stddev_pop("delay_days").alias("delay_stddev"),
        F.min(amount).alias("amount_min"),
        safe_div(F.count(F.when(amount.isNull(), F.lit(1))), F.count(F.lit(1)))
        .alias("amount_null_share"),
    ]
    if exact:
        df = grouped.groupBy(SRC).agg(*moments).join(
            grouped_quantiles_counted(grouped, [SRC], "invoiced_amount",
                                      {"amount_q1": 0.25, "amount_median": 0.5,
                                       "amount_q3": 0.75}), SRC, "left")
    else:
        qs = F.percentile_approx(amount.cast("double"),
                                 F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        df = grouped.groupBy(SRC).agg(*moments, qs.alias("__q")).select(
            "*", F.col("__q")[0].alias("amount_q1"), F.col("__q")[1].alias("amount_median"),
            F.col("__q")[2].alias("amount_q3"))
    return df.select(
        SRC, "delay_mean", "delay_stddev", "amount_median", "amount_q1", "amount_q3",
        (F.col("amount_q3") - F.col("amount_q1")).alias("amount_iqr"),
        "amount_null_share", "amount_min")


def _usable_amounts() -> F.Column:
    return F.col("amount_null_share") < F.lit(AMOUNT_NULL_SHARE_MAX)


def add_scaled_values(grouped: DataFrame, params: DataFrame, source: str = SRC) -> DataFrame:
    """Add invoiced_amount_filled, delay_days_scaled, invoiced_amount_scaled and
    severity to each usable bill, from the constants of the source in column ``source``."""
    p = broadcast_if_small(params.select(F.col(SRC).alias(source), "delay_mean", "delay_stddev", "amount_median",
                                         "amount_iqr", "amount_null_share", "amount_min"),
                           max_rows=100_000)
    usable = _usable_amounts()
    filled = F.when(usable, F.coalesce(F.col("invoiced_amount"),
                                       F.col("amount_median").cast("int"))) \
              .otherwise(F.col("invoiced_amount"))
    scaled_amount = F.when(usable, safe_div(F.col("invoiced_amount_filled") - F.col("amount_median"),
                                            F.col("amount_iqr"))).otherwise(F.lit(0.0))
    # The lowest scaled amount of the source: scaling is increasing in the
    # amount and the fill value is never below the smallest amount.
    min_scaled = F.when(usable, safe_div(F.col("amount_min") - F.col("amount_median"),
                                         F.col("amount_iqr"))).otherwise(F.lit(0.0))
    out = (grouped.join(p, source, "left")
           .withColumn("invoiced_amount_filled", filled)
           .withColumn("delay_days_scaled",
                       safe_div(F.col("delay_days") - F.col("delay_mean"), F.col("delay_stddev")))
           .withColumn("invoiced_amount_scaled", scaled_amount)
           .withColumn("severity", F.col("delay_days_scaled")
                       * (F.col("invoiced_amount_scaled") + F.abs(min_scaled) + F.lit(1.0))))
    return out.drop("delay_mean", "delay_stddev", "amount_median", "amount_iqr",
                    "amount_null_share", "amount_min")


def _line(y: str, x: str, story: WindowSpec | None = None):
    """Least-squares slope and intercept of y on x over rows where y is set;
    null when fewer than two distinct x remain. With ``story``, each row gets its window's line."""
    of = (lambda figure: figure.over(story)) if story is not None else (lambda figure: figure)
    xs = F.when(F.col(y).isNotNull(), F.col(x))
    distinct_x = of(F.min(xs)) < of(F.max(xs))
    ydbl = F.col(y)
    xdbl = F.col(x).cast("double")
    a1 = F.when(distinct_x, of(F.regr_slope(ydbl, xdbl)))
    a0 = F.when(distinct_x, of(F.regr_intercept(ydbl, xdbl)))
    ys = F.when(F.col(x).isNotNull(), F.col(y))
    r2 = F.when(distinct_x & (of(F.min(ys)) < of(F.max(ys))), of(F.regr_r2(ydbl, xdbl)))
    return a1, a0, r2


def story_table(scaled: DataFrame) -> DataFrame:
    """One row per story: summary, risk labels, trend lines, their fit and
    their value at the story's last day."""
    x = "days_since_story_begins"
    a1d, a0d, r2d = _line("delay_days_scaled", x)
    a1s, a0s, r2s = _line("severity", x)
    agg = scaled.groupBy(SRC, ENT, "story_id").agg(
        F.min("pd_id").alias("pd_id_min"),
        F.min("prior_credit_status_max").alias("credit_status_start"),
        F.max("dividing_credit_status").alias("credit_status_stop"),
        F.max("dividing_days_to_debt").alias("later_debts_min_days_to_valid_from"),
        F.min("due_date").alias("due_date_first"),
        F.max("due_date").alias("due_date_last"),
        F.max(F.col(x) + F.col("delay_days")).alias("story_duration_days"),
        F.count(F.lit(1)).alias("payments_count"),
        F.avg("delay_days_scaled").alias("delay_days_scaled_mean"),
        F.avg("invoiced_amount_scaled").alias("invoiced_amount_scaled_mean"),
        F.avg("severity").alias("severity_mean"),
        F.avg(x).alias("days_since_begin_mean"),
        F.max(x).alias("__x_max"),
        a1d.alias("regression_line_a1_for_delay"),
        a0d.alias("regression_line_a0_for_delay"),
        r2d.alias("regression_line_rsquare_for_delay"),
        a1s.alias("regression_line_a1_for_severity"),
        a0s.alias("regression_line_a0_for_severity"),
        r2s.alias("regression_line_rsquare_for_severity"),
    )
    near = F.col("later_debts_min_days_to_valid_from") < risk_horizon()
    stop = F.col("credit_status_stop")
    tend_d = F.col("regression_line_a1_for_delay") * F.col("__x_max") \
        + F.col("regression_line_a0_for_delay")
    tend_s = F.col("regression_line_a1_for_severity") * F.col("__x_max") \
        + F.col("regression_line_a0_for_severity")
    return (agg
            .withColumn("denotes_any_risk", F.coalesce(near & (stop > 0), F.lit(False)))
            .withColumn("denotes_significant_risk", F.coalesce(near & (stop > 2), F.lit(False)))
            .withColumn("delay_days_tendency", tend_d)
            .withColumn("severity_tendency", tend_s)
            .withColumn("delay_days_tendency_minus_mean",
                        F.col("delay_days_tendency") - F.col("delay_days_scaled_mean"))
            .withColumn("severity_tendency_minus_mean",
                        F.col("severity_tendency") - F.col("severity_mean"))
            .select(*STORY_COLUMNS))


def trend_fitted(scaled: DataFrame, stories: DataFrame | None = None) -> DataFrame:
    """Per usable bill: fitted value of its story's lines and squared residual.

    Stories are joined back on (source, story); AQE splits a story key that is
    heavily skewed. Without ``stories`` the lines are worked out where the bills lie,
    which suits bills dealt out by source and payer: they are not sent again."""
    x = F.col("days_since_story_begins")
    names = ["regression_line_a1_for_delay", "regression_line_a0_for_delay",
             "regression_line_a1_for_severity", "regression_line_a0_for_severity"]
    if stories is not None:
        lined = scaled.join(stories.select(SRC, "story_id", *names), [SRC, "story_id"], "left")
    else:
        story = Window.partitionBy(ENT, SRC, "story_id")
        lines = [line for y in ("delay_days_scaled", "severity")
                 for line in _line(y, "days_since_story_begins", story)[:2]]
        lined = scaled.select("*", *[line.alias(name) for name, line in zip(names, lines)])
    fd = F.col("regression_line_a1_for_delay") * x + F.col("regression_line_a0_for_delay")
    fs = F.col("regression_line_a1_for_severity") * x + F.col("regression_line_a0_for_severity")
    return lined.select("pd_id", fd.alias("fitted_delay"),
                        F.pow(F.col("delay_days_scaled") - fd, 2).alias("residual_sq_delay"),
                        fs.alias("fitted_severity"),
                        F.pow(F.col("severity") - fs, 2).alias("residual_sq_severity"))


STORY_COLUMNS = [
    SRC, "story_id", "pd_id_min", ENT, "credit_status_start", "credit_status_stop",
    "later_debts_min_days_to_valid_from", "due_date_first", "due_date_last",
    "story_duration_days", "payments_count", "delay_days_scaled_mean",
    "invoiced_amount_scaled_mean", "severity_mean", "days_since_begin_mean",
    "denotes_any_risk", "denotes_significant_risk",
    "regression_line_a1_for_delay", "regression_line_a0_for_delay",
    "regression_line_rsquare_for_delay", "regression_line_a1_for_severity",
    "regression_line_a0_for_severity", "regression_line_rsquare_for_severity",
    "delay_days_tendency", "severity_tendency", "delay_days_tendency_minus_mean",
    "severity_tendency_minus_mean",
]
