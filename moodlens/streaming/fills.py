"""Structured Streaming over fill exports: daily metrics, account totals and
enriched trades kept current as fills arrive late and repeated.

Every stream reads a folder of fill files with ``readStream`` (``maxFilesPerTrigger``
bounds each micro-batch) and handles each micro-batch in ``foreachBatch``:

1. rows with a missing or invalid time are written to the quarantine, in a
   folder named by the batch id, so a replayed batch overwrites its own output;
2. valid rows are fingerprinted (``fill_key``); the fills whose (day, key) no
   earlier batch has loaded are the batch's *new* fills.  They are written to the
   batch's own folder of the trade table, by month, so that reads prune to the
   touched months;
3. the job's own table is brought up to date from the new fills.

Progress lives in the query's checkpoint folder, so a stopped job resumes from
the first unfinished batch.  A batch that was cut short is replayed with the
same id and finds the same new fills.  It writes its own folders anew, whatever
part of them was there, and tables that many batches change are versioned, so
the replay neither loses nor repeats rows.

The trade table is the de-duplication state: it is bounded by the data itself,
not by a watermark, which is why no late fill is ever dropped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from moodlens.functions.timeparse import parse_day_first_time
from moodlens.operators.daily import ENRICHED_COLUMNS
from moodlens.operators.incremental import MONTH, month_of, refresh_daily_table
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast, checkpoint_root, path_exists
from moodlens.sources.fills import TRADE_COLUMNS, keyed_trades, quarantine
from moodlens.sources.versions import VersionedTable

# Accounts are spread over this many partitions of the account table, so an
# update rewrites only the buckets of the accounts it touches.
ACCOUNT_BUCKETS = 64


class FillStream:
    """Folders of one streaming job: trade table, quarantine, output, progress."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        checkpoint_root(spark)
        root = state_dir.rstrip("/")
        self.trades = f"{root}/trades"
        self.quarantine = f"{root}/quarantine"
        self.output = f"{root}/output"
        self.progress = f"{root}/progress"

    def loaded(self) -> DataFrame:
        """All trades of all batches, with their ``month`` and ``batch``."""
        return self.spark.read.schema(self.schema).parquet(self.trades)

    def absorb(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine bad rows, store the new fills; returns them (checkpointed)."""
        raw = batch.checkpoint()
        quarantine(raw).write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        keyed = keyed_trades(raw).select("fill_key", *TRADE_COLUMNS, month_of("date").alias(MONTH))
        self.schema = StructType([*keyed.schema.fields, StructField("batch", LongType())])
        if path_exists(self.spark, self.trades):
            # Taken from the raw times, so that only the join below works out fingerprints.
            dates = raw.select(parse_day_first_time("timestamp_ist").cast("date").alias("date")).where("date is not null")
            months = bounded_broadcast(dates.select(month_of("date").alias(MONTH)).distinct(), MAX_DAY_ROWS)
            earlier = self.loaded().where(F.col("batch") < batch_id).join(months, MONTH).select("date", "fill_key")
            keyed = keyed.join(earlier, ["date", "fill_key"], "left_anti")
        added = keyed.checkpoint()
        added.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(f"{self.trades}/batch={batch_id}")
        return added

    def run(
        self,
        source_dir: str,
        schema,
        handle: Callable[[DataFrame, int], None],
        files_per_batch: int = 1,
        max_batches: int | None = None,
    ) -> None:
        """Process the files of ``source_dir``: all of them, or stop after ``max_batches``."""
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir)
        )
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", self.progress)
        if max_batches is None:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            _raise_if_failed(query)
            return
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while query.isActive:
                progress = query.lastProgress
                if progress is not None and int(progress["batchId"]) + 1 >= max_batches:
                    break
                time.sleep(0.1)
        finally:
            query.stop()
        _raise_if_failed(query)


def _raise_if_failed(query: StreamingQuery) -> None:
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming job failed: {err}")


def daily_metrics_stream(spark: SparkSession, source_dir: str, schema, state_dir: str, **run) -> str:
    """Keep the daily metrics table current; returns its path.

    The days that received new fills are recomputed from the trade table and
    their months replaced; other days keep their rows.
    """
    fs = FillStream(spark, state_dir)
    daily = VersionedTable(spark, fs.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = fs.absorb(batch, batch_id)
        refresh_daily_table(spark, fs.loaded(), added.select("date"), daily)

    fs.run(source_dir, schema, handle, **run)
    return fs.output


def account_totals_stream(spark: SparkSession, source_dir: str, schema, state_dir: str, **run) -> str:
    """Keep running per-account totals current; returns the account table's path.

    The new fills of a batch are reduced to per-account deltas (sums, counts and
    the latest time, all mergeable) and folded into the buckets of the accounts
    they touch.  Money is carried as an exact decimal, so the order of batches
    does not change a total.
    """
    fs = FillStream(spark, state_dir)
    totals = VersionedTable(spark, fs.output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = fs.absorb(batch, batch_id)
        delta = added.groupBy("account").agg(
            F.sum(F.col("closed_pnl").cast("decimal(38,8)")).alias("pnl"),
            F.count("closed_pnl").alias("n"),
            F.sum("size_usd").alias("vol"),
            F.max("ts").alias("last"),
        )
        delta = delta.withColumn("bucket", F.pmod(F.xxhash64("account"), F.lit(ACCOUNT_BUCKETS))).checkpoint()
        buckets = [str(r["bucket"]) for r in delta.select("bucket").distinct().collect()]
        last = totals.mark()
        if not buckets or (last is not None and last >= batch_id):
            return  # nothing new, or this batch is counted already
        both = totals.read(buckets).unionByName(delta) if totals.exists() else delta
        folded = both.groupBy("bucket", "account").agg(
            F.sum("pnl").cast("decimal(38,8)").alias("pnl"), F.sum("n").alias("n"), F.sum("vol").alias("vol"), F.max("last").alias("last")
        )
        totals.replace(folded, F.col("bucket"), buckets, mark=batch_id)

    fs.run(source_dir, schema, handle, **run)
    return fs.output


def read_account_totals(spark: SparkSession, path: str) -> DataFrame:
    """The account table in its published columns."""
    return VersionedTable(spark, path).read().select(
        "account",
        F.coalesce(F.col("pnl").cast("double"), F.lit(0.0)).alias("total_pnl"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_trades"),
        F.coalesce(F.col("vol"), F.lit(0.0)).alias("total_volume"),
        F.col("last").alias("last_trade_ts"),
    )


def enriched_trades_stream(
    spark: SparkSession, source_dir: str, schema, index: DataFrame, state_dir: str, **run
) -> str:
    """Append each new trade, tagged with its day's score and band; returns the table path."""
    fs = FillStream(spark, state_dir)
    idx = bounded_broadcast(index.select("date", "value", "classification").checkpoint(), MAX_DAY_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = fs.absorb(batch, batch_id)
        out = added.join(idx, "date", "left").select(
            "account",
            "ts",
            "date",
            "side",
            "size_usd",
            "closed_pnl",
            F.coalesce((F.col("closed_pnl") > 0).cast("int"), F.lit(0)).alias("profitable_trade"),
            "value",
            "classification",
            MONTH,
        )
        out.write.mode("overwrite").partitionBy(MONTH).parquet(f"{fs.output}/batch={batch_id}")

    fs.run(source_dir, schema, handle, **run)
    return fs.output


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)
