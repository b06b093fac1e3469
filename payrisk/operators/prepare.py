"""Preparation of raw bills and debt records.

Bills are numbered 1..N (``pd_id``) in source, payer and due-date order with a
full tie-break, so that "the payer's next bill in the source" is simply
``pd_id + 1``; they get the payer's age at the due date, an outlier flag for
implausible delays and a cleaned amount. Debt records are numbered likewise.
Rows are flagged, never dropped, until ``drop_outliers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import age_at, clean_amount, is_outlier
from payrisk.plans.ids import with_dense_ids
from payrisk.schemas import DEBT_ORDER, DEBTS_RAW, PAYMENT_ORDER, PAYMENTS_RAW
from payrisk.sources.tables import require_not_null

PREPARED_PAYMENT_COLUMNS = ["pd_id", "legal_entity_id", "due_date", "delay_days",
                            "invoiced_amount", "industry", "data_source_id", "sex", "age",
                            "is_outlier"]
PREPARED_DEBT_COLUMNS = ["debt_id", "liability_owner", "legal_entity_id", "info_type",
                         "credit_status", "valid_from", "valid_to"]


def assign_payment_ids(raw: DataFrame, offset: int = 0) -> DataFrame:
    """Number bills offset+1..offset+N by source, payer, due date, then all
    other raw columns (ascending, nulls last). Identical rows take consecutive
    ids. ``offset`` lets one source be numbered exactly as in the full table:
    it is the number of bills of all lower source ids."""
    numbered = with_dense_ids(raw, PAYMENT_ORDER, "pd_id")
    return numbered.withColumn("pd_id", F.col("pd_id") + F.lit(offset)) if offset else numbered


def assign_debt_ids(raw: DataFrame) -> DataFrame:
    """Number debt records 1..N by owner, debtor, status, validity and type."""
    return with_dense_ids(raw, DEBT_ORDER, "debt_id")


def add_age(df: DataFrame) -> DataFrame:
    return df.withColumn("age", age_at("due_date", "birth_date_int"))


def flag_outliers(df: DataFrame) -> DataFrame:
    return df.withColumn("is_outlier", is_outlier("delay_days"))


def clean_amounts(df: DataFrame, out_col: str = "invoiced_amount") -> DataFrame:
    return df.withColumn(out_col, clean_amount("invoiced_amount"))


def prepare_payments(raw: DataFrame, id_offset: int = 0) -> DataFrame:
    """Validated, numbered bills with age, outlier flag and cleaned amount; no
    birth date."""
    return (assign_payment_ids(require_not_null(raw, PAYMENTS_RAW, "bill_payments"), id_offset)
            .transform(add_age)
            .transform(flag_outliers)
            .transform(clean_amounts)
            .select(PREPARED_PAYMENT_COLUMNS))


def unnumbered_payments(raw: DataFrame) -> DataFrame:
    """Like ``prepare_payments``, for summaries that need no numbers: ``pd_id``
    holds the sort key that numbering would follow, so nothing is sorted."""
    key = F.struct(*[c for name in PAYMENT_ORDER
                     for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    return (require_not_null(raw, PAYMENTS_RAW, "bill_payments").withColumn("pd_id", key)
            .transform(add_age).transform(flag_outliers).transform(clean_amounts)
            .select(PREPARED_PAYMENT_COLUMNS))


def prepare_debts(raw: DataFrame) -> DataFrame:
    """Validated, numbered debt records; every row kept unchanged."""
    return assign_debt_ids(require_not_null(raw, DEBTS_RAW, "debt_records")) \
        .select(PREPARED_DEBT_COLUMNS)


def drop_outliers(payments: DataFrame) -> DataFrame:
    """Bills usable for analysis: outlier flag false (a null flag is dropped too)."""
    return payments.where(F.col("is_outlier") == F.lit(False))
