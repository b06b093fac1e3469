"""Fixed input schemas, column names and the analysis constants.

The constants are the published settings of the method: the delay range that
separates ordinary payments from typing errors, the story horizon bounds used
for risk labels, the profiling limits for ages and amounts, and the imputation
threshold for missing amounts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw bills as delivered by the reporting sources.
PAYMENTS_RAW = T.StructType([
    T.StructField("legal_entity_id", T.LongType(), False),
    T.StructField("due_date", T.DateType(), False),
    T.StructField("delay_days", T.IntegerType(), True),
    T.StructField("invoiced_amount", T.IntegerType(), True),
    T.StructField("industry", T.StringType(), False),
    T.StructField("data_source_id", T.IntegerType(), False),
    T.StructField("birth_date_int", T.LongType(), True),
    T.StructField("sex", T.StringType(), True),
])

# Raw negative credit records.
DEBTS_RAW = T.StructType([
    T.StructField("liability_owner", T.LongType(), False),
    T.StructField("legal_entity_id", T.LongType(), False),
    T.StructField("info_type", T.StringType(), True),
    T.StructField("credit_status", T.IntegerType(), False),
    T.StructField("valid_from", T.DateType(), False),
    T.StructField("valid_to", T.DateType(), True),
])

# Stored source pseudonyms.
CODENAMES = T.StructType([
    T.StructField("data_source_id", T.IntegerType(), False),
    T.StructField("codename", T.StringType(), False),
    T.StructField("assigned_on", T.DateType(), False),
])

SRC = "data_source_id"
ENT = "legal_entity_id"

# Order that numbers bills 1..N (pd_id): source, payer, due date, then every
# other raw column as a full tie-break.
PAYMENT_ORDER = [SRC, ENT, "due_date", "delay_days", "invoiced_amount", "industry",
                 "birth_date_int", "sex"]
# Order that numbers debt records 1..N (debt_id).
DEBT_ORDER = ["liability_owner", "legal_entity_id", "credit_status", "valid_from", "valid_to",
              "info_type"]

# Delays outside [-90, 365] days are typing errors rather than behaviour.
DELAY_MIN = -90
DELAY_MAX = 365
# Risk horizon in days: the story duration clamped to [30, 730].
HORIZON_MIN = 30
HORIZON_MAX = 730
# Profiling limits: plausible payer ages and ordinary bill amounts.
AGE_MIN = 18
AGE_MAX = 100
AMOUNT_MIN = 1
AMOUNT_MAX = 100_000
# Missing amounts are imputed (and amounts used at all) only below this share.
AMOUNT_NULL_SHARE_MAX = 0.1

DEBT_STATUSES = (1, 2, 3, 4)


def days_to_debt_col(k: int) -> str:
    """Column with the days from a bill's due date to the next debt of status k."""
    return f"later_credit_status_{k}_min_days_to_valid_from"


DAYS_TO_DEBT = [days_to_debt_col(k) for k in DEBT_STATUSES]

# The eight story predictors, by story column, and the two labels.
PREDICTORS = [
    "delay_days_scaled_mean",
    "severity_mean",
    "regression_line_a1_for_delay",
    "regression_line_a1_for_severity",
    "delay_days_tendency",
    "severity_tendency",
    "delay_days_tendency_minus_mean",
    "severity_tendency_minus_mean",
]
SLOPE_PREDICTORS = ["regression_line_a1_for_delay", "regression_line_a1_for_severity"]
LABELS = ["denotes_any_risk", "denotes_significant_risk"]
# Slopes need three payments to mean anything; every other predictor needs two.
MIN_PAYMENTS_SLOPE = 3
MIN_PAYMENTS_OTHER = 2
