"""The exchange fill export: validation, de-duplication, quarantine and loading.

A *trade* is a raw fill row whose ``timestamp_ist`` is a valid day-first
wall-clock time.  Rows exported twice (all columns equal, NaN equal to NaN)
count once.  Rows with a missing or invalid time are never dropped silently:
they go to the quarantine with a reason.

The de-duplication is one hash aggregation over the columns a job needs and a
digest of the whole row, so the other columns are read but never shuffled.  It
spreads evenly over tasks, because a hot account or a busy day has as many
digests as it has different rows.  The trade table is written partitioned by trade
day, and every stored row carries ``fill_key``, a SHA-256 fingerprint of its raw
row, so later exports merge without duplicating fills already loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.timeparse import is_blank, is_padded_time, parse_day_first_time

# Columns of the raw export, in file order.
RAW_COLUMNS = [
    "account",
    "coin",
    "execution_price",
    "size_tokens",
    "size_usd",
    "side",
    "timestamp_ist",
    "start_position",
    "direction",
    "closed_pnl",
    "transaction_hash",
    "order_id",
    "crossed",
    "fee",
    "trade_id",
    "timestamp",
]

DOUBLE_COLUMNS = [
    "execution_price",
    "size_tokens",
    "size_usd",
    "start_position",
    "closed_pnl",
    "fee",
]

# Columns of the loaded trade table, in order.
TRADE_COLUMNS = [
    "account",
    "ts",
    "date",
    "coin",
    "side",
    "direction",
    "size_usd",
    "closed_pnl",
    "fee",
    "order_id",
    "trade_id",
]

QUARANTINE_COLUMNS = ["account", "timestamp_ist", "order_id", "trade_id", "reason"]


def read_fills(spark: SparkSession, path: str) -> DataFrame:
    """The raw export with its own schema."""
    return spark.read.parquet(path)


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null (NaN compares greater than all)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def fill_fingerprint() -> Column:
    """SHA-256 of a canonical text of the whole raw row.

    Negative zero is folded into zero so that the fingerprint agrees with SQL
    equality; NaN is written as ``NaN`` and so equals NaN, like the grouping
    used for de-duplication.
    """
    fields = []
    for name in RAW_COLUMNS:
        c = F.col(name)
        if name in DOUBLE_COLUMNS:
            c = c + F.lit(0.0)
        fields.append(c.alias(name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def row_digest() -> dict[str, Column]:
    """Columns that tell raw rows apart: two hashes of all values and which of them are null.

    The hashes take the columns in opposite orders, so rows that collide in one
    do not collide in the other.  Like SQL equality they treat zero and negative
    zero, and any two NaN, as equal.  They skip nulls, hence the third column.
    """
    nulls = sum((F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(RAW_COLUMNS)), F.lit(0))
    return {"_forward": F.xxhash64(*RAW_COLUMNS), "_backward": F.xxhash64(*reversed(RAW_COLUMNS)), "_nulls": nulls}


def distinct_valid_fills(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Raw rows with a valid time, each distinct row once: ``columns`` of them, ``ts`` and ``date``."""
    digest = row_digest()
    return (
        raw.select(*columns, parse_day_first_time("timestamp_ist").alias("ts"), *(c.alias(n) for n, c in digest.items()))
        .where("ts is not null")
        .dropDuplicates()
        .drop(*digest)
        .withColumn("date", F.col("ts").cast("date"))
    )


def trades_from_fills(fills: DataFrame) -> DataFrame:
    """Project de-duplicated valid fills to the trade columns, NaN turned into null."""
    return fills.select(
        "account",
        "ts",
        "date",
        "coin",
        "side",
        "direction",
        nan_to_null("size_usd").alias("size_usd"),
        nan_to_null("closed_pnl").alias("closed_pnl"),
        nan_to_null("fee").alias("fee"),
        "order_id",
        "trade_id",
    )


def clean_trades(raw: DataFrame) -> DataFrame:
    """The trade table of an export: distinct valid fills, NaN money as null."""
    return trades_from_fills(distinct_valid_fills(raw, [c for c in TRADE_COLUMNS if c in RAW_COLUMNS]))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows with a missing or invalid time, repeats kept, with the reason."""
    ts = parse_day_first_time("timestamp_ist")
    reason = F.when(is_blank("timestamp_ist"), F.lit("missing_time")).otherwise(F.lit("bad_time"))
    return raw.where(ts.isNull()).select(
        "account", "timestamp_ist", "order_id", "trade_id", reason.alias("reason")
    )


def keyed_trades(raw: DataFrame) -> DataFrame:
    """Trades with the ``fill_key`` fingerprint, one row per distinct raw row."""
    fills = raw.withColumns({"fill_key": fill_fingerprint(), "ts": parse_day_first_time("timestamp_ist")})
    fills = fills.where("ts is not null").withColumn("date", F.col("ts").cast("date"))
    money = ("size_usd", "closed_pnl", "fee")
    return fills.select("fill_key", *(nan_to_null(c).alias(c) if c in money else c for c in TRADE_COLUMNS)).dropDuplicates()


def write_trade_table(keyed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write keyed trades partitioned by trade day.

    The ``rebalance`` hint lets adaptive execution gather each day's rows into
    few files while splitting a busy day over several tasks, so neither small
    files nor one oversized task appear.
    """
    keyed.hint("rebalance", "date").write.mode(mode).partitionBy("date").parquet(path)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """A trade table written by :func:`write_trade_table`, keyed, in column order."""
    return spark.read.parquet(path).select("fill_key", *TRADE_COLUMNS)


def fill_quality(raw: DataFrame) -> DataFrame:
    """Rows failing each data check of an export, and their share of all rows.

    Checks: missing or bad time, valid but unpadded time, side other than the
    exact ``BUY`` or ``SELL``, missing PnL (null or NaN), missing or zero size,
    and repeated rows (rows beyond the first of each group of equal rows).
    """
    ts = parse_day_first_time("timestamp_ist")
    blank = is_blank("timestamp_ist")
    checks = {
        "missing_time": blank,
        "bad_time": ~blank & ts.isNull(),
        "unpadded_time": ts.isNotNull() & ~is_padded_time("timestamp_ist"),
        "side_not_canonical": ~F.coalesce(F.col("side").isin("BUY", "SELL"), F.lit(False)),
        "pnl_missing": F.col("closed_pnl").isNull() | F.isnan("closed_pnl"),
        "size_missing_or_zero": F.col("size_usd").isNull()
        | F.isnan("size_usd")
        | (F.col("size_usd") == 0),
    }
    single_pass = raw.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    stack_args = ", ".join(f"'{name}', `{name}`" for name in checks)
    per_check = single_pass.selectExpr(
        "total", f"stack({len(checks)}, {stack_args}) as (check, rows)"
    )
    groups = raw.groupBy(*(c.alias(n) for n, c in row_digest().items())).count()
    repeats = groups.agg(
        F.sum("count").alias("total"),
        F.sum(F.col("count") - 1).alias("rows"),
    ).select("total", F.lit("repeated_row").alias("check"), "rows")
    out = per_check.unionByName(repeats)
    return out.select(
        "check",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("total").cast("double")).alias("share"),
    )
