"""Report tables and their export.

The report's content is a handful of small tables: a one-row header, the key
findings, the recommended regime and the model leaderboard.  ``export_tables``
writes them under a folder named by the run time and reads every table back to
check it before returning a manifest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.rounding import round_half_even
from moodlens.session import checkpoint_root

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def executive_summary(days: DataFrame, generated_at: datetime | None = None) -> DataFrame:
    """One row: run time, first and last day, number of days, win rate (1 decimal)."""
    when = generated_at or datetime.now()
    return days.agg(
        F.min("date").alias("period_start"),
        F.max("date").alias("period_end"),
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("profitable_day").alias("_rate"),
    ).select(
        F.lit(when).cast("timestamp").alias("generated_at"),
        "period_start",
        "period_end",
        "trading_days",
        round_half_even(F.col("_rate") * 100.0, 1).alias("win_rate"),
    )


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def export_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, run_time: datetime, fmt: str = "parquet"
) -> DataFrame:
    """Write each table under ``root/<yyyyMMdd_HHmmss>/<name>``, verify it, return a manifest.

    The manifest has one row per table: ``table_name``, ``row_count`` and
    ``path``.  A table that does not read back equal raises ``ValueError``.
    """
    checkpoint_root(spark)
    folder = f"{root.rstrip('/')}/{run_time.strftime(RUN_STAMP_FORMAT)}"
    rows = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        snapshot = df.checkpoint()
        snapshot.write.mode("overwrite").format(fmt).save(path)
        back = spark.read.format(fmt).load(path)
        if not _same_rows(snapshot, back):
            raise ValueError(f"table {name} did not read back equal from {path}")
        rows.append((name, back.count(), path))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")
