"""Warn each source when a payer that it billed lately gets a debt.

Bills and debts both arrive as streams, in any order: whichever of the two arrives
later finds the other among the rows kept so far. Alerts depend on days only, so
bills are kept as one row per source, payer and due date with their number, and
debts as one row per payer and first day. A payer with a large share of all bills
or debts thus costs as many rows as the calendar has days, and no bill meets a debt
one by one.

Kept under one folder, each by batch:

* ``bills`` and ``starts``: the counted bills and the first days of debts. Files
  follow the dates, so a batch reads only those near its own rows;
* ``found``: the counts of bills that the batch's rows have added to alerts.

Every folder of a batch is named by its number. After a stop Spark repeats the
unfinished batch, which replaces what the first try left.

By default a row counts however late it is. With a ``lateness`` in days, a batch
leaves out what is older than that, counted from the newest date of the batches before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.schemas import ENT, SRC

ALERT_COLUMNS = [SRC, ENT, "valid_from", "credit_status", "bills", "due_date_last"]

_BILLS = f"{SRC} int, {ENT} long, due_date date, bills long, batch long"
_STARTS = f"{ENT} long, valid_from date, credit_status int, batch long"


def counted_bills(bills: DataFrame) -> DataFrame:
    """Bills per source, payer and due date, in files that follow the due dates."""
    keys = ["due_date", ENT, SRC]
    return bills.repartitionByRange(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("bills"))


def debt_starts(debts: DataFrame) -> DataFrame:
    """The days on which a payer's debts start, with the highest status of each."""
    keys = ["valid_from", ENT]
    return (debts.select(F.col("liability_owner").alias(ENT), "valid_from", "credit_status")
                 .repartitionByRange(*keys).groupBy(*keys).agg(F.max("credit_status").alias("credit_status")))


def alerts_between(bills: DataFrame, starts: DataFrame, days: int) -> DataFrame:
    """Per source, payer and start of debts: the bills due in the ``days`` before it.

    A debt that starts on the due date does not count.
    """
    stretch = lambda date: F.floor(F.unix_date(date) / F.lit(days))
    # The days before a start lie in two stretches at most.
    near = starts.select(F.col(ENT).alias("owner"), "valid_from", F.explode(F.sequence(
        stretch(F.date_sub("valid_from", days)), stretch(F.date_sub("valid_from", 1)))).alias("near")).distinct()
    within = (F.col("due_date") < F.col("valid_from")) & (F.col("due_date") >= F.date_sub("valid_from", days))
    return (bills.withColumn("stretch", stretch(F.col("due_date")))
                 .join(near, (F.col(ENT) == F.col("owner")) & (F.col("stretch") == F.col("near")) & within)
                 .groupBy(SRC, ENT, "valid_from")
                 .agg(F.sum("bills").alias("bills"), F.max("due_date").alias("due_date_last")))


def _newest(rows: DataFrame, date: str, batch_id: int) -> object:
    return rows.where(F.col("batch") < batch_id).agg(F.max(date)).first()[0]


def take_in(batch: DataFrame, batch_id: int, base: str, days: int, lateness: int | None) -> None:
    """Keep a batch's bills and debts and write what they add to the alerts."""
    spark = batch.sparkSession
    kept = {"bills": (_BILLS, "due_date"), "starts": (_STARTS, "valid_from")}
    arrived = {"bills": counted_bills(batch.where("bill is not null").select("bill.*")),
               "starts": debt_starts(batch.where("debt is not null").select("debt.*"))}
    for name, rows in arrived.items():
        rows.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
    bills, starts = (spark.read.schema(schema).parquet(f"{base}/{name}").where(F.col("batch") <= batch_id)
                     for name, (schema, _) in kept.items())
    if lateness is not None:
        bills, starts = (
            rows if (newest := _newest(rows, date, batch_id)) is None else
            rows.where((F.col("batch") < batch_id) | (F.col(date) >= F.date_sub(F.lit(newest), lateness)))
            for rows, date in ((bills, "due_date"), (starts, "valid_from")))
    new_bills, new_starts = (rows.where(F.col("batch") == batch_id) for rows in (bills, starts))
    first, last = new_starts.agg(F.min("valid_from"), F.max("valid_from")).first()
    due_first, due_last = new_bills.agg(F.min("due_date"), F.max("due_date")).first()
    # New bills meet all debts so far, earlier bills the new debts only; a start that was
    # known before has met the earlier bills already.
    near_bills = starts.where(F.col("valid_from").between(F.lit(due_first), F.date_add(F.lit(due_last), days)))
    earlier = bills.where((F.col("batch") < batch_id)
                          & F.col("due_date").between(F.date_sub(F.lit(first), days), F.lit(last)))
    known = starts.where((F.col("batch") < batch_id) & F.col("valid_from").between(F.lit(first), F.lit(last)))
    unknown = new_starts.join(known, [ENT, "valid_from"], "left_anti")
    (alerts_between(new_bills, near_bills, days).unionByName(alerts_between(earlier, unknown, days))
     .write.mode("overwrite").parquet(f"{base}/found/batch={batch_id}"))


def current_alerts(found: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per source, payer and day on which debts start, from the counts of all batches."""
    status = starts.groupBy(ENT, "valid_from").agg(F.max("credit_status").alias("credit_status"))
    return (found.groupBy(SRC, ENT, "valid_from")
                 .agg(F.sum("bills").alias("bills"), F.max("due_date_last").alias("due_date_last"))
                 .join(status, [ENT, "valid_from"]).select(ALERT_COLUMNS))


def run_alert_stream(spark: SparkSession, bills: DataFrame, debts: DataFrame, base: str, days: int = 90,
                     lateness: int | None = None) -> DataFrame:
    """Take in all waiting bills and debts, then write and return the alerts so far.

    A restart neither loses nor doubles alerts. ``days`` must stay the same under one ``base``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    bill = F.struct(SRC, ENT, "due_date")
    debt = F.struct("liability_owner", "valid_from", "credit_status")
    both = bills.select(bill.alias("bill")).unionByName(debts.select(debt.alias("debt")), allowMissingColumns=True)
    query = (both.writeStream
             .foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, base, days, lateness))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current_alerts(spark.read.parquet(f"{base}/found"), spark.read.schema(_STARTS).parquet(f"{base}/starts")) \
        .write.mode("overwrite").parquet(f"{base}/alerts")
    return spark.read.parquet(f"{base}/alerts")
