"""Reruns, unusual input and values that do not fit: each case on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import  stories
from payrisk.plans.materialize import discard_work, materialize
from payrisk.schemas import DEBTS_RAW, PAYMENTS_RAW, SRC
from payrisk.sources.stages import export_csv
from payrisk.sources.tables import apply_schema, read_payments_csv
from conftest import assert_same_rows


def _rows(schema, rows):
    """Rows of a schema's columns from dicts; what is missing is null."""
    return [tuple(row.get(f.name) for f in schema.fields) for row in rows]


def _bill(source, payer, day, delay=0, **more):
    return {"legal_entity_id": payer, "due_date": dt.date(2020, 1, 1) + dt.timedelta(day),
            "delay_days": delay, "invoiced_amount": 100, "industry": "Retail",
            "data_source_id": source, "sex": "MALE", "birth_date_int": 19800101, **more}


def _snapshot(spark, path, bills):
    spark.createDataFrame(_rows(PAYMENTS_RAW, bills), PAYMENTS_RAW).write.mode("overwrite") \
         .parquet(f"{path}/bill_payments.parquet")
    debt = {"liability_owner": 1, "legal_entity_id": 1, "credit_status": 2,
            "valid_from": dt.date(2020, 6, 1), "valid_to": dt.date(2020, 9, 1)}
    spark.createDataFrame(_rows(DEBTS_RAW, [debt]), DEBTS_RAW).write.mode("overwrite") \
         .parquet(f"{path}/debt_records.parquet")
    return str(path)


BILLS = [_bill(s, p, d, d % 7) for s in (1, 2) for p in (1, 2) for d in range(0, 90, 30)]


@pytest.mark.parametrize("job, table", [
                                        (stories.grouped_payments, ""),
                                        (stories.story_building, "/stories")])
def test_rerun_drops_sources_that_left_the_input(spark, tmp_path, job, table):
    out = str(tmp_path / "out")
    job(spark, _snapshot(spark, tmp_path / "a", BILLS), out_path=out)
    again = job(spark, _snapshot(spark, tmp_path / "b", BILLS[:6]), out_path=out)
    sources = {r[0] for r in spark.read.parquet(out + table).select(SRC).distinct().collect()}
    assert sources == {1} and again.count() > 0


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column, value", [("delay_days", "1.5D"), ("delay_days", "9999999999L"),
                                           ("invoiced_amount", "'many'")])
def test_values_that_do_not_fit_fail(spark, ansi, column, value):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        raw = spark.createDataFrame(_rows(PAYMENTS_RAW, BILLS[:1]), PAYMENTS_RAW)
        with pytest.raises(Exception, match="does not fit"):
            apply_schema(raw.withColumn(column, F.expr(value)), PAYMENTS_RAW, "bills").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    odd = ["NA", "null", " outer ", 'a "quoted", text', "two\nlines", "Größe"]
    bills = [_bill(1, i, 0, industry=text) for i, text in enumerate(odd)]
    raw = spark.createDataFrame(_rows(PAYMENTS_RAW, bills), PAYMENTS_RAW)
    export_csv(raw, str(tmp_path / "csv"))
    assert_same_rows(read_payments_csv(spark, str(tmp_path / "csv")).collect(), raw.collect())


def test_a_csv_file_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    bills = [_bill(1, i, 0, industry='a "quoted", text') for i in range(2000)]
    raw = spark.createDataFrame(_rows(PAYMENTS_RAW, bills), PAYMENTS_RAW).coalesce(1)
    export_csv(raw, str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_payments_csv(spark, str(tmp_path / "csv"))
        assert read.select(F.spark_partition_id()).distinct().count() > 3
        assert_same_rows(read.collect(), raw.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_discarded_work_is_gone(spark):
    kept = materialize(spark.range(3))
    path = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert kept.count() == 3
    discard_work(spark)
    with pytest.raises(Exception):
        spark.read.parquet(path)
