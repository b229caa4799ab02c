"""Incremental ledger jobs with Structured Streaming.

* ``start_legs`` appends the legs of arriving ledger rows to a Parquet table;
  the file sink's commit log and the checkpoint make every row's legs appear
  exactly once across stops and restarts.
* ``start_keyed_aggregate`` keeps per-key aggregates in Spark's state store
  and writes, per micro-batch, the keys that changed into a change log
  partitioned by batch id. A batch replayed after a failure overwrites its own
  partition, so the log stays exactly-once; ``read_keyed_table`` merges it on
  read by taking each key's latest version.

* ``start_screening`` appends every dealing with an alerted account to a table, exactly
  once like legs.
* ``start_activity`` keeps every account's activity profile without a state store: each batch
  writes what it adds, and ``read_activity`` adds the batches up.
* ``start_bursts`` keeps every account's bursts of transfers. Late rows can lengthen or
  join old bursts, so each batch works out anew the accounts that it has rows of.

Dates are calendar dates here, and amounts are not clipped, because neither
the ledger's first day nor its amount cap is known while rows arrive. Late
rows of any age are accepted: aggregates are kept for all history, so no
watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions import text as T
from ledgerlens.functions.stats import short_key
from ledgerlens.operators.bursts import transfer_bursts
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ledger import all_legs
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.sinks import COMPRESSION
from ledgerlens.sources.tables import ALERT_COLUMNS, TRANSACTION_COLUMNS, read_alerts, table_path

STREAM_LEG_COLUMNS = [
    "acct", "counterparty", "txn_date", "txn_amt", "amt_in", "amt_out",
    "is_self_txn_num", "is_our_bank", "channel_type", "currency_bucket",
    "min_of_day", "min5_bin", "is_night", "is_peak",
]


def _schema(columns: dict[str, str]) -> StructType:
    return StructType.fromDDL(", ".join(f"{k} {v}" for k, v in columns.items()))


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, whether it is one file or a folder of files.

    A file stream source needs a folder or a glob; wrapping the last character
    in brackets turns a plain path into a glob without widening it.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, columns: dict[str, str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_legs(rows: DataFrame) -> DataFrame:
    """Legs of arriving ledger rows, with calendar dates and unclipped amounts."""
    m = T.minute_of_day(F.col("txn_time"))
    clean = rows.select(
        T.clean_id(F.col("from_acct")).alias("from_acct"),
        T.clean_id(F.col("to_acct")).alias("to_acct"),
        T.parse_date_text(F.col("txn_date_raw")).alias("txn_date"),
        m.alias("min_of_day"), T.five_minute_bin(m).alias("min5_bin"),
        T.night_flag(m).alias("is_night"), T.peak_flag(m).alias("is_peak"),
        F.col("txn_amt").cast("double").alias("txn_amt"),
        T.self_transfer_code(F.col("is_self_txn")).alias("is_self_txn_num"),
        T.in_bank_flag(F.col("from_acct_type")).alias("from_is_our_bank"),
        T.in_bank_flag(F.col("to_acct_type")).alias("to_is_our_bank"),
        T.currency_bucket(F.col("currency_type")).alias("currency_bucket"),
        T.channel_code(F.col("channel_type")).alias("channel_type"),
    )
    legs = all_legs(clean, day_col="txn_date")
    return (legs.where(F.col("acct").isNotNull() & F.col("txn_date").isNotNull())
            .select(*STREAM_LEG_COLUMNS))


def start_legs(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the legs of arriving rows to the Parquet table at ``out_path``."""
    writer = (stream_legs(rows).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def dealings_with_alerted(legs: DataFrame, alerted: DataFrame) -> DataFrame:
    """Legs whose counterparty is in ``alerted`` (acct, first_alert_date), on or after its first alert date."""
    known = alerted.select(F.col("acct").alias("counterparty"), "first_alert_date")
    days = F.datediff("txn_date", "first_alert_date")
    return (legs.join(known, "counterparty").where(days >= 0)
            .select("acct", "counterparty", "txn_date", "amt_in", "amt_out", "channel_type", "first_alert_date",
                    days.alias("days_since_alert")))


def start_screening(rows: DataFrame, alerted: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append arriving rows' dealings with ``alerted`` accounts to the Parquet table at ``out_path``."""
    hits = dealings_with_alerted(stream_legs(rows), alerted)
    writer = hits.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def _change_log_writer(table_path_: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{table_path_}/batch_id={batch_id}"))
    return write


def start_keyed_aggregate(aggregated: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert the changed keys of a streaming aggregate into the change log at ``table``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_change_log_writer(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_keyed_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Latest version of every key in a change log."""
    log = spark.read.parquet(table)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1)
            .drop("_v", "batch_id"))


def compact_keyed_table(spark: SparkSession, table: str, keys: list[str], out_path: str) -> DataFrame:
    """Write every key's latest version of a change log as one snapshot table at ``out_path``.

    Readers of the snapshot need no merge; the change log itself is left as it is.
    """
    read_keyed_table(spark, table, keys).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def burst_writer(table: str):
    """Writes a batch's legs, then the bursts of its accounts over all legs so far.

    Both go to the batch's own partitions, which a repeated batch overwrites.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{table}/legs/batch_id={batch_id}")
        legs = spark.read.parquet(f"{table}/legs").where(F.col("batch_id") <= batch_id)
        touched = materialize(legs.where(F.col("batch_id") == batch_id).select("acct").distinct())
        of_touched = legs.drop("batch_id").join(broadcast_if_small(touched, touched.count()), "acct", "left_semi")
        transfer_bursts(of_touched).write.mode("overwrite").parquet(f"{table}/bursts/batch_id={batch_id}")
    return write


def read_bursts(spark: SparkSession, table: str) -> DataFrame:
    """Every account's bursts as of the last batch that changed them; an account never loses all of its bursts."""
    log = spark.read.parquet(f"{table}/bursts")
    latest = log.groupBy("acct").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["acct", "batch_id"], "left_semi").drop("batch_id")


def start_bursts(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of bursts at ``table`` up to date with arriving rows."""
    legs = stream_legs(rows).where(F.col("min_of_day").isNotNull()).select(
        "acct", "counterparty", "txn_date", "min_of_day", "amt_in", "amt_out")
    writer = legs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(burst_writer(table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def last_activity_aggregate(legs: DataFrame) -> DataFrame:
    """Per account: latest leg date and leg count."""
    return legs.groupBy("acct").agg(F.max("txn_date").alias("last_txn_date"),
                                    F.count("*").alias("n_legs"))


def alert_aggregate(alerts: DataFrame) -> DataFrame:
    """Per alerted account: earliest valid alert date and counted alert rows."""
    rows = alerts.select(T.clean_id(F.col("acct")).alias("acct"),
                         T.parse_date_text(F.col("event_date_raw")).alias("d"))
    return (rows.where(F.col("acct").isNotNull() & F.col("d").isNotNull())
            .groupBy("acct").agg(F.min("d").alias("first_alert_date"),
                                 F.count("*").alias("n_alerts")))


def activity_of_accounts(legs: DataFrame) -> DataFrame:
    """Per account: legs, and number, mean and variance of its absolute amounts, from which those of several batches follow."""
    amount = F.abs("txn_amt")
    return legs.groupBy("acct").agg(F.count("*").alias("tx_cnt"), F.count(amount).alias("n_amt"),
                                    F.avg(amount).alias("amt_mean"), F.var_pop(amount).alias("amt_var"))


def activity_of_values(legs: DataFrame) -> DataFrame:
    """Per account and counterparty, and per account and time bin: its legs. Short keys stand for the ids."""
    values = F.array(short_key(F.col("counterparty")), F.col("min5_bin").cast("string").cast("binary"))
    rows = legs.select(short_key(F.col("acct")).alias("acct_key"), F.posexplode(values).alias("dim", "value"))
    return (rows.where(F.col("value").isNotNull())
            .groupBy("acct_key", F.col("dim").cast("byte").alias("dim"), "value").agg(F.count("*").alias("n")))


def activity_writer(table: str):
    """Writes what a batch adds to the activity tables to partitions of its own, which a repeated batch overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, added in (("accounts", activity_of_accounts(batch)), ("values", activity_of_values(batch))):
            added.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{table}/{name}/batch_id={batch_id}")
    return write


def start_activity(legs: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the activity tables at ``table`` up to date with arriving legs.

    Batches only add to them, so nothing has to stay in a state store: ``read_activity`` adds the batches up.
    """
    writer = legs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(activity_writer(table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    """The all-history activity profile per account over all batches so far."""
    account = Window.partitionBy("acct")
    mean = F.try_divide(F.sum(F.col("n_amt") * F.col("amt_mean")).over(account), F.sum("n_amt").over(account))
    spread = F.col("n_amt") * (F.col("amt_var") + F.pow(F.col("amt_mean") - F.col("_mean"), F.lit(2)))
    base = (spark.read.parquet(f"{table}/accounts").withColumn("_mean", mean).groupBy("acct")
            .agg(F.sum("tx_cnt").alias("tx_cnt"),
                 F.coalesce(F.sqrt(F.try_divide(F.sum(spread), F.sum("n_amt"))), F.lit(0.0)).alias("amt_abs_std")))
    counts = spark.read.parquet(f"{table}/values").groupBy("acct_key", "dim", "value").agg(F.sum("n").alias("c"))
    of_bin = F.when(F.col("dim") == 1, F.col("c"))
    profile = counts.groupBy("acct_key").agg(F.count_if(F.col("dim") == 0).alias("uniq_ctp"), F.sum(of_bin).alias("_n"),
                                             F.sum(of_bin * F.log(of_bin)).alias("_s"))
    entropy = F.greatest(F.lit(0.0), F.log("_n") - F.col("_s") / F.col("_n"))
    return (base.withColumn("acct_key", short_key(F.col("acct"))).join(profile, "acct_key", "left")
            .select("acct", "tx_cnt", F.coalesce("uniq_ctp", F.lit(0)).cast("long").alias("uniq_ctp"),
                    "amt_abs_std", F.when(F.col("_n") > 0, entropy).otherwise(F.lit(0.0)).alias("bin5_entropy")))


# Runs over a table folder -------------------------------------------------------
def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_legs(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rows = read_stream(spark, source, TRANSACTION_COLUMNS, max_files_per_trigger)
    _run(start_legs(rows, f"{out}/legs", f"{out}/_checkpoint_legs"))
    return spark.read.parquet(f"{out}/legs")


def run_screening(spark: SparkSession, source: str, alerts: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen what has arrived at ``source``; ``alerts`` is read whole beforehand."""
    alerted = materialize(alert_aggregate(read_alerts(spark, alerts)).select("acct", "first_alert_date"))
    rows = read_stream(spark, source, TRANSACTION_COLUMNS, max_files_per_trigger)
    _run(start_screening(rows, broadcast_if_small(alerted, alerted.count()), f"{out}/dealings", f"{out}/_checkpoint_dealings"))
    return spark.read.parquet(f"{out}/dealings")


def run_bursts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rows = read_stream(spark, source, TRANSACTION_COLUMNS, max_files_per_trigger)
    _run(start_bursts(rows, f"{out}/bursts", f"{out}/_checkpoint_bursts"))
    return read_bursts(spark, f"{out}/bursts")


def run_last_activity(spark: SparkSession, source: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    legs = stream_legs(read_stream(spark, source, TRANSACTION_COLUMNS, max_files_per_trigger))
    _run(start_keyed_aggregate(last_activity_aggregate(legs), f"{out}/last_activity",
                               f"{out}/_checkpoint_last_activity"))
    return read_keyed_table(spark, f"{out}/last_activity", ["acct"])


def run_alert_upsert(spark: SparkSession, source: str, out: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    alerts = read_stream(spark, source, ALERT_COLUMNS, max_files_per_trigger)
    _run(start_keyed_aggregate(alert_aggregate(alerts), f"{out}/alerts", f"{out}/_checkpoint_alerts"))
    return read_keyed_table(spark, f"{out}/alerts", ["acct"])


def run_activity_table(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    legs = stream_legs(read_stream(spark, source, TRANSACTION_COLUMNS, max_files_per_trigger))
    _run(start_activity(legs, f"{out}/activity", f"{out}/_checkpoint_activity"))
    return read_activity(spark, f"{out}/activity")


def streaming_ledger_legs_query(spark: SparkSession, base: str) -> DataFrame:
    """Legs of the ledger read as a stream, appended to a table."""
    return run_legs(spark, table_path(base, "acct_transaction"), run_folder(spark, "stream_legs"))


def alerted_party_screening_query(spark: SparkSession, base: str) -> DataFrame:
    """Every dealing with an alerted account on or after its first alert date, appended from a stream."""
    return run_screening(spark, table_path(base, "acct_transaction"), table_path(base, "acct_alert"),
                         run_folder(spark, "stream_screening"))


def transfer_bursts_query(spark: SparkSession, base: str) -> DataFrame:
    """Each account's bursts of transfers in quick succession, kept up to date from a stream."""
    return run_bursts(spark, table_path(base, "acct_transaction"), run_folder(spark, "stream_bursts"))


def streaming_last_activity_query(spark: SparkSession, base: str) -> DataFrame:
    """Last transfer date and leg count per account, upserted from a stream."""
    return run_last_activity(spark, table_path(base, "acct_transaction"), run_folder(spark, "stream_last"))


def alert_upsert_query(spark: SparkSession, base: str) -> DataFrame:
    """Earliest alert date and alert count per account, upserted from a stream."""
    return run_alert_upsert(spark, table_path(base, "acct_alert"), run_folder(spark, "stream_alerts"))


def streaming_activity_table_query(spark: SparkSession, base: str) -> DataFrame:
    """All-history activity profile per account, maintained from a stream."""
    return run_activity_table(spark, table_path(base, "acct_transaction"),
                              run_folder(spark, "stream_activity"))
