"""The mood index and the fill log from headered CSV files.

Columns are bound by name, never by place: a header names the column that it
equals once case is ignored and spaces are read as underscores, so
``Timestamp IST`` is ``timestamp_ist``.  Further columns are ignored; a missing
one is an error, and so is a part file whose header differs from the others'.

An empty field is null, quoted or not.  Quoted fields may hold commas, doubled
quotes and line breaks, for which a file has to be read by one task: deliver
large exports as a folder of part files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.fills import DOUBLE_COLUMNS, RAW_COLUMNS, keyed_trades, quarantine, read_trade_table, write_trade_table
from moodlens.sources.sentiment import SentimentLoad, clean_sentiment_index, write_sentiment_index

INDEX_TYPES = {"date": "string", "value": "int", "classification": "string", "timestamp": "bigint"}
FILL_TYPES = {name: "double" if name in DOUBLE_COLUMNS else "string" for name in RAW_COLUMNS} | {
    "order_id": "bigint", "trade_id": "bigint", "timestamp": "bigint", "crossed": "boolean",
}


def column_name(header: str) -> str:
    """The column that a header names."""
    return header.removeprefix("﻿").replace(" ", "_").lower()


def _value(header: str, kind: str) -> Column:
    text = F.col(f"`{header.replace('`', '``')}`")
    filled = F.when(text != "", text)
    if kind in ("int", "bigint"):
        # Tables with gaps are often exported with whole numbers as 12.0 or 1.2E9.
        return filled.cast("decimal(38,4)").cast(kind)
    return filled.cast(kind)


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """The columns of ``types`` from a CSV file or folder, with each row's file and place in it.

    Text keeps its case and spaces.  A number that cannot be read is an error.
    """
    rows = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    headers: dict[str, str] = {}
    for header in rows.columns:
        name = column_name(header)
        if name in types and name in headers:
            raise ValueError(f"{path} has more than one column {name!r}")
        headers[name] = header
    if missing := [name for name in types if name not in headers]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return rows.select(
        *(_value(headers[name], kind).alias(name) for name, kind in types.items()),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),  # a file is read by one task, from its start
    )


def read_sentiment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw index rows of a CSV export, in the form that ``clean_sentiment_index`` takes."""
    return read_csv(spark, path, INDEX_TYPES)


def read_fills_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw fills of a CSV export, with the columns of the Parquet export."""
    return read_csv(spark, path, FILL_TYPES).select(*RAW_COLUMNS)


def load_exports(spark: SparkSession, index_path: str, fills_path: str, folder: str) -> tuple[SentimentLoad, DataFrame]:
    """Load both files into tables under ``folder``; returns the index load and the trade table.

    Writes the clean index with its rejected rows under ``sentiment``, the trades
    by trade day under ``trades`` and fills with a missing or bad time under
    ``quarantine``.  Both headers are checked before anything is written, and
    loading the same files again gives the same tables.
    """
    index, fills = read_sentiment_csv(spark, index_path), read_fills_csv(spark, fills_path)
    load = clean_sentiment_index(index)
    write_sentiment_index(load, f"{folder}/sentiment")
    write_trade_table(keyed_trades(fills), f"{folder}/trades")
    quarantine(fills).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return load, read_trade_table(spark, f"{folder}/trades")
