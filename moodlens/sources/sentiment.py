"""The daily sentiment index: read, clean, write and upsert.

The publisher's file has one row per publication of a day's score.  Days can be
missing, repeated (exact copies) or corrected (a later row with another score
and band), and backfilled days are appended out of order.  The clean index keeps
one row per date: the row of that date that appears latest in the file, so
copies collapse and corrections win.  The published band is kept as it is, even
where the analysis bands of the score would name another.

File order is taken from Parquet's row position (``_metadata.row_index``) and,
across several files, the file path, so the result does not depend on how Spark
splits the input into tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.session import MAX_DAY_ROWS, bounded_broadcast

INDEX_COLUMNS = ["date", "value", "classification"]
ORDER_COLUMNS = ["_file", "_row"]

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


@dataclass
class SentimentLoad:
    """Result of cleaning one index export."""

    index: DataFrame  # date, value, classification: one row per date
    rejected: DataFrame  # raw rows that failed validation, with a reason
    date_stats: DataFrame  # one row: dates, repeated_dates, corrected_dates


def read_sentiment_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw index rows with their position in the input (file path, row number)."""
    return spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _validated(raw: DataFrame) -> DataFrame:
    date_text = F.col("date").cast("string")
    parsed = F.when(date_text.rlike(DATE_PATTERN), F.try_to_date(date_text, "yyyy-MM-dd"))
    value = F.col("value").cast("int")
    reason = (
        F.when(parsed.isNull(), F.lit("bad_date"))
        .when(value.isNull(), F.lit("missing_value"))
        .when((value < 0) | (value > 100), F.lit("value_out_of_range"))
    )
    return raw.select(
        date_text.alias("raw_date"),
        parsed.alias("date"),
        value.alias("value"),
        F.col("classification").cast("string").alias("classification"),
        *ORDER_COLUMNS,
        reason.alias("reason"),
    )


def clean_sentiment_index(raw: DataFrame) -> SentimentLoad:
    """One row per valid date, taken from the latest row of that date.

    ``raw`` needs ``date``, ``value``, ``classification`` and the order columns
    ``_file`` and ``_row`` (see :func:`read_sentiment_raw`).
    """
    checked = _validated(raw)
    valid = checked.where(F.col("reason").isNull())
    rejected = checked.where(F.col("reason").isNotNull()).select(
        F.col("raw_date").alias("date"), "value", "classification", "reason", *ORDER_COLUMNS
    )
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    version = F.struct("value", "classification")
    per_date = valid.groupBy("date").agg(
        F.max_by(version, order).alias("latest"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
    )
    index = per_date.select(
        "date",
        F.col("latest.value").alias("value"),
        F.col("latest.classification").alias("classification"),
    )
    stats = per_date.agg(
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.col("copies") > 1).alias("repeated_dates"),
        F.count_if(F.col("versions") > 1).alias("corrected_dates"),
    )
    return SentimentLoad(index=index, rejected=rejected, date_stats=stats)


def write_sentiment_index(load: SentimentLoad, folder: str) -> dict[str, str]:
    """Write the clean index, the rejected rows and the date counts under ``folder``."""
    paths = {
        "index": f"{folder}/index",
        "rejected": f"{folder}/rejected",
        "date_stats": f"{folder}/date_stats",
    }
    load.index.write.mode("overwrite").parquet(paths["index"])
    load.rejected.write.mode("overwrite").parquet(paths["rejected"])
    load.date_stats.write.mode("overwrite").parquet(paths["date_stats"])
    return paths


def upsert_sentiment_index(index: DataFrame, batch_raw: DataFrame) -> SentimentLoad:
    """Merge a new batch of publications into a clean index.

    The batch counts as later than every row already in the index: a date in
    the batch takes the batch's last valid row for it, other dates keep their
    row.  Applying the same batch twice changes nothing.  The returned load's
    ``rejected`` holds the batch rows that failed validation.
    """
    batch = clean_sentiment_index(batch_raw)
    batch_dates = bounded_broadcast(batch.index.select("date"), MAX_DAY_ROWS)
    kept = index.select(*INDEX_COLUMNS).join(batch_dates, "date", "left_anti")
    merged = kept.unionByName(batch.index.select(*INDEX_COLUMNS))
    return SentimentLoad(index=merged, rejected=batch.rejected, date_stats=batch.date_stats)
