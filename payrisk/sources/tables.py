"""Readers for the raw inputs: Parquet tables or headed CSV files.

Columns are matched by name and cast to the fixed schema. A value that a cast
would change or lose (text in a number column, a fraction in a whole number, an
out-of-range number) fails the job, in ANSI mode or not. Ingestion also
fails the job when a column the schema declares never-null holds a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.schemas import CODENAMES, DEBTS_RAW, PAYMENTS_RAW

# Tokens that CSV exports use for a missing number or date.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a snapshot root (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Casts that keep every value.
_WIDENING = {("byte", "int"), ("short", "int"), ("byte", "bigint"), ("short", "bigint"),
             ("int", "bigint"), ("tinyint", "int"), ("smallint", "int"), ("tinyint", "bigint"),
             ("smallint", "bigint"), ("void", "int"), ("void", "string")}


def _fitting(field: T.StructField, source: T.DataType, table: str) -> Column:
    """The column in the field's type; the job fails on a value that does not fit it."""
    col, target = F.col(field.name), field.dataType
    if source == target or (source.simpleString(), target.simpleString()) in _WIDENING:
        return col.cast(target)
    value = col.try_cast(target)
    lost = value.isNull()
    if not isinstance(source, T.StringType):
        lost = lost | (value.try_cast(source) != col)
    message = F.concat(F.lit(f"{table}.{field.name} does not fit {target.simpleString()}: "),
                       col.cast("string"))
    return F.when(col.isNotNull() & lost, F.raise_error(message).cast(target)).otherwise(value)


def apply_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns by name and cast them to the schema's types.

    A missing column raises at analysis time; extra columns are dropped. A cast
    to the type a column already has disappears from the plan, so filters and
    column lists still reach the scan.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    return df.select([_fitting(f, df.schema[f.name].dataType, table).alias(f.name)
                      for f in schema.fields])


def _required(col: Column, field: T.StructField, table: str) -> Column:
    if field.nullable:
        return col.alias(field.name)
    message = f"{table}.{field.name} must not be null"
    return F.when(col.isNull(), F.raise_error(F.lit(message)).cast(field.dataType)) \
        .otherwise(col).alias(field.name)


def require_not_null(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Fail the job when a column the schema declares never-null holds a null.

    The check is an expression in the projection, so it costs no extra pass;
    it is applied where every column is read anyway (ingestion), because it
    would keep filters on those columns from reaching the scan."""
    return df.select([_required(F.col(f.name), f, table) if f.name in df.columns else F.col(f.name)
                      for f in schema.fields if f.name in df.columns]
                     + [F.col(c) for c in df.columns if c not in schema.fieldNames()])


def read_parquet_table(spark: SparkSession, root: str, name: str,
                       schema: T.StructType) -> DataFrame:
    return apply_schema(spark.read.parquet(table_path(root, name)), schema, name)


def read_bill_payments(spark: SparkSession, root: str) -> DataFrame:
    """Raw bills of a snapshot root, validated against the fixed schema."""
    return read_parquet_table(spark, root, "bill_payments", PAYMENTS_RAW)


def read_debt_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw debt records of a snapshot root, validated against the fixed schema."""
    return read_parquet_table(spark, root, "debt_records", DEBTS_RAW)


def read_source_codenames(spark: SparkSession, root: str) -> DataFrame:
    """Stored source pseudonyms of a snapshot root."""
    return read_parquet_table(spark, root, "source_codenames", CODENAMES)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted text of the CSV files goes on in a new line: some line then has an odd quote."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    # Most lines have no quote at all, which is quicker to see than to count none.
    return not spark.read.text(path).where(F.col("value").contains('"')).where(quotes % 2 == 1).isEmpty()


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    # Read every column as text by header name, map the null tokens, then cast
    # by name: Spark would otherwise apply a CSV schema by position. A file is read by
    # many tasks, unless texts with line breaks forbid to cut it.
    raw = (spark.read.option("header", True).option("inferSchema", False)
                .option("multiLine", _has_line_breaks(spark, path)).option("escape", '"').csv(path))
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            raise ValueError(f"{table} CSV lacks column {field.name}")
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            nulled = F.when(text != "", text)
        else:
            nulled = F.when(~F.trim(text).isin(*CSV_NULL_TOKENS), F.trim(text))
        cols.append(nulled.alias(field.name))
    return apply_schema(raw.select(cols), schema, table)


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV of raw bills, cast by column name to the fixed schema."""
    return _read_csv(spark, path, PAYMENTS_RAW, "bill_payments")


def read_debts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV of raw debt records, cast by column name to the fixed schema."""
    return _read_csv(spark, path, DEBTS_RAW, "debt_records")
