"""Structured Streaming versions of the ingestion jobs.

Each job reads a landing location as a file stream, applies the same row rules as its batch counterpart and
keeps its progress in a checkpoint folder, so a stopped job resumes where it left off. By default a run
processes every file that has landed and stops (``availableNow``); pass ``available_now=False`` to keep it
running with a processing-time trigger (the call returns once the files already landed are processed; the query
goes on, and ``spark.streams.active`` lists it).

* ``stream_clean_transactions`` appends cleaned rows through the file sink, whose commit log makes each
  micro-batch visible exactly once, even when a batch is retried after a failure.
* ``stream_state_totals`` keeps running per-state totals in the streaming state store and rewrites the small
  totals table with every batch (complete output), so a replayed batch cannot count twice.
* ``stream_nav_fetches`` upserts the latest fetched price per scheme and day into a price table bucketed by
  scheme. Each batch writes the buckets it touches to a new folder and then publishes them together, so a stop at any
  point leaves whole buckets; the merge keeps the newest answer, so replaying a batch changes nothing.
* ``stream_nav_history`` and ``stream_activity_bursts`` keep the gap-free price series and the bursts of activity of each
  investor in such tables. However late a row is, its bucket is merged and written anew, so there is no watermark
  beyond which rows are lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import exact_decimal, round_mean, round_sum
from fundmart.operators.timeseries import fill_daily
from fundmart.plans import clean
from fundmart.plans.fetches import fetched_prices
from fundmart.plans.investors import PURCHASE_TYPES, REDEMPTION
from fundmart.published import current_folders, new_folder, publish
from fundmart.sources.tables import raw_path
from fundmart.storage import materialize, output_folder

# Buckets of the streamed price table; a micro-batch rewrites only the buckets of the schemes it carries.
PRICE_BUCKETS = 16


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landing_source(spark: SparkSession, data_dir: str, name: str, files_at_once: int | None = 64) -> DataFrame:
    """A file stream over a dataset's landing location: its folder when ``<name>.parquet`` is a folder of part
    files, else every ``<name>*.parquet`` file beside it. The schema is taken from the files already there.

    A micro-batch takes ``files_at_once`` files at most, or with None all that have landed. The latter is for tables of which
    each micro-batch rewrites what it touches: in many small ones, the bytes written would grow with the square of the files.
    """
    path = raw_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if _is_directory(spark, path) else f"{data_dir.rstrip('/')}/{name}*.parquet"
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_at_once) if files_at_once else stream).parquet(source)


def _run(writer, available_now: bool, interval: str = "1 minute"):
    """Start the query. With ``available_now`` it processes what has landed and stops; otherwise it keeps
    running on a processing-time trigger, and this returns once the files already landed are processed."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = output_folder(spark, job, out_dir)
    return out, f"{out}/_checkpoints/{job}"


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Clean transactions as their files land and append them to ``<out>/fact_transactions``; returns the
    table written so far. Repeated raw rows stay repeated, as in the batch cleaner."""
    out, checkpoint = _folders(spark, "stream_clean_transactions", out_dir)
    table = f"{out}/fact_transactions"
    cleaned = clean.clean_transactions(landing_source(spark, data_dir, "investor_transactions"))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    _run(writer.outputMode("append"), available_now)
    return spark.read.parquet(table)


def stream_state_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Running transaction count, amount total and mean per state (null state included) over valid streamed
    transactions; totals and means are exact decimal sums rounded half away from zero."""
    out, checkpoint = _folders(spark, "stream_state_totals", out_dir)
    table = f"{out}/state_totals"
    valid = clean.valid_transactions(clean.clean_transactions(landing_source(spark, data_dir, "investor_transactions")))
    amount = exact_decimal("amount_inr")
    running = valid.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum(amount).alias("amount_sum"), F.count(amount).alias("amount_n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    _run(writer, available_now)
    totals = spark.read.parquet(table)
    return totals.select(
        "state",
        "total_transactions",
        round_sum(F.col("amount_sum"), 2).alias("total_amount_inr"),
        round_mean(F.col("amount_sum"), F.col("amount_n"), 2).alias("avg_amount_inr"),
    )


def best_fetched_prices(fetches: DataFrame) -> DataFrame:
    """Per scheme and day, the valid fetched price of the newest answer (latest ``fetched_at``, then larger
    ``fetch_id``): ``(amfi_code, date, nav, fetched_at, fetch_id)``."""
    return best_of(fetched_prices(fetches))


def merge_buckets(
    spark: SparkSession, updates: DataFrame, table: str, number: Column, buckets: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> None:
    """Merge ``updates`` into the table at ``table``, whose rows are dealt over buckets by ``number``.

    ``merge`` makes the new rows from the stored ones (None at first) and the updates. Only the buckets present in the
    updates are read and written anew.
    """
    bucket = F.pmod(number, F.lit(buckets)).cast("int")
    updates = materialize(updates, "stream_updates")
    touched = [f"bucket={r.bucket}" for r in updates.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    folders = current_folders(spark, table)
    loaded = [folders[name] for name in touched if name in folders]
    merged = merge(spark.read.parquet(*loaded) if loaded else None, updates)
    folder = new_folder("rows")
    merged.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{table}/{folder}")
    publish(spark, table, {name: f"{folder}/{name}" for name in touched})


def upsert_prices(spark: SparkSession, updates: DataFrame, table: str, buckets: int = PRICE_BUCKETS) -> None:
    """Merge ``updates`` into the bucketed price table at ``table``: for every scheme and day the newest answer wins."""
    merge_buckets(spark, updates, table, F.col("amfi_code"), buckets, lambda old, new: best_of(old.unionByName(new)) if old else new)


def best_of(prices: DataFrame) -> DataFrame:
    """Newest answer per scheme and day."""
    best = prices.groupBy("amfi_code", "date").agg(
        F.max_by(F.struct("nav", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("_b")
    )
    return best.select("amfi_code", "date", "_b.nav", "_b.fetched_at", "_b.fetch_id")


def stream_nav_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, available_now: bool = True,
    buckets: int = PRICE_BUCKETS,
) -> DataFrame:
    """Ingest fetch results as they land, keeping the newest valid fetched price per scheme and day in
    ``<out>/fetched_nav``; returns ``(amfi_code, date, nav, fetch_id)`` of the table."""
    out, checkpoint = _folders(spark, "stream_nav_fetches", out_dir)
    table = f"{out}/fetched_nav"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_prices(spark, best_fetched_prices(batch), table, buckets)

    stream = landing_source(spark, data_dir, "nav_fetches", files_at_once=None)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    _run(writer, available_now)
    folders = current_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], "amfi_code bigint, date date, nav double, fetch_id bigint")
    return spark.read.parquet(*folders.values()).select("amfi_code", "date", "nav", "fetch_id")


def _filled_with(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """The price series of the stored and the new prices; carried days are made anew."""
    if old:
        new = old.where(~F.col("is_carried")).select("amfi_code", "date", "nav").unionByName(new)
    own = new.groupBy("amfi_code", "date").agg(F.min("nav").alias("nav"))
    filled = fill_daily(own, "amfi_code", "date", ["nav"], marker="is_own")
    return filled.select("amfi_code", "date", "nav", (~F.col("is_own")).alias("is_carried"))


def stream_nav_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, available_now: bool = True, buckets: int = PRICE_BUCKETS
) -> DataFrame:
    """Keep the gap-free daily price series up to date while prices arrive in any order: ``(amfi_code, date, nav, is_carried)``."""
    out, checkpoint = _folders(spark, "stream_nav_history", out_dir)
    table = f"{out}/nav_history"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(spark, clean.valid_prices(batch), table, F.col("amfi_code"), buckets, _filled_with)

    stream = landing_source(spark, data_dir, "nav_history", files_at_once=None)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), available_now)
    folders = current_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], "amfi_code bigint, date date, nav double, is_carried boolean")
    return spark.read.parquet(*folders.values())


# Days between two transactions of one burst at most, and buckets of investors.
BURST_GAP_DAYS = 7
INVESTOR_BUCKETS = 32
DAY = "transaction_date", "amfi_code", "batch", "n", "bought", "redeemed"


def _bursts_with(gap_days: int, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Bursts of the stored and the new days. A batch that comes again after a stop replaces what it left."""
    if old:
        batch = new.agg(F.max("batch")).first()[0]
        known = old.select("investor_id", F.inline("days")).where(F.col("batch") != batch)
        new = known.unionByName(new.select("investor_id", *DAY))
    order = Window.partitionBy("investor_id").orderBy("transaction_date")
    opens = F.coalesce(F.datediff("transaction_date", F.lag("transaction_date").over(order)) > gap_days, F.lit(True)).cast("int")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(until)).groupBy("investor_id", "burst").agg(
        F.min("transaction_date").alias("start_date"), F.max("transaction_date").alias("end_date"), F.sum("n").alias("n_transactions"),
        F.count_distinct("amfi_code").alias("n_schemes"), F.sum("bought").alias("bought_inr"), F.sum("redeemed").alias("redeemed_inr"),
        F.collect_list(F.struct(*DAY)).alias("days"),
    ).drop("burst")


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, available_now: bool = True, gap_days: int = BURST_GAP_DAYS
) -> DataFrame:
    """Runs of an investor's transactions at most ``gap_days`` apart, kept up to date while transactions arrive in any order.

    Transactions are summed per investor, scheme and day first. Each burst keeps these sums, from which a late row can join it to another.
    """
    out, checkpoint = _folders(spark, "stream_activity_bursts", out_dir)
    table = f"{out}/activity_bursts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        kind, amount = F.col("transaction_type"), F.col("amount_inr")
        days = clean.valid_transactions(clean.clean_transactions(batch)).groupBy("investor_id", "transaction_date", "amfi_code").agg(
            F.lit(batch_id).cast("long").alias("batch"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(kind.isin(PURCHASE_TYPES), amount).otherwise(0.0)).alias("bought"),
            F.sum(F.when(kind == REDEMPTION, amount).otherwise(0.0)).alias("redeemed"),
        )
        merge_buckets(spark, days, table, F.xxhash64("investor_id"), INVESTOR_BUCKETS, partial(_bursts_with, gap_days))

    stream = landing_source(spark, data_dir, "investor_transactions", files_at_once=None)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), available_now)
    folders = current_folders(spark, table)
    columns = "investor_id string, start_date date, end_date date, n_transactions bigint, n_schemes bigint, bought_inr double, redeemed_inr double"
    if not folders:
        return spark.createDataFrame([], columns)
    return spark.read.parquet(*folders.values()).drop("days")
