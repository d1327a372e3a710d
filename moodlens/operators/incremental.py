"""Incremental maintenance of the trade, daily and day tables.

The trade table is partitioned by trade day and every row carries ``fill_key``,
the fingerprint of its raw row.  A new export is merged by keeping only the
fills whose (day, key) is not yet in the table: the anti-join reads only the
partitions of the days the export touches (dynamic partition pruning on the
broadcast list of days), and the new rows are appended to those partitions
alone.  Merging the same export twice adds nothing, and the order of merges does
not matter.

The other tables change through :class:`moodlens.sources.versions.VersionedTable`:
new content is written beside the old and takes its place at once, so a job that
stops halfway loses nothing and is repeated as a whole.  The daily and day-feature
tables are partitioned by month (a day partition would hold one small row).  A
refresh recomputes only the touched days and carries over the rest of their
months.  Day features depend on earlier rows through their moving windows, so they
are rewritten from the earliest touched day onward, reading only the 29 joined
rows before that day as window context.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.daily import (
    DAILY_COLUMNS,
    DAY_FEATURE_COLUMNS,
    daily_metrics,
    day_features,
    enrich_trades,
    join_daily_sentiment,
    sentiment_days,
)
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast, checkpoint_root, path_exists
from moodlens.sources.fills import TRADE_COLUMNS, keyed_trades, quarantine
from moodlens.sources.sentiment import INDEX_COLUMNS, SentimentLoad, upsert_sentiment_index
from moodlens.sources.versions import VersionedTable

# Rows before the first rewritten day that the longest window (30 rows) needs.
WINDOW_CONTEXT_ROWS = 29
MONTH = "month"


def month_of(col: str = "date"):
    """The ``yyyy-MM`` month of a date column, the partition key of the monthly tables."""
    return F.date_format(F.col(col), "yyyy-MM")


@dataclass
class MergeResult:
    added: DataFrame  # the keyed trades appended by this merge (checkpointed)
    touched_dates: DataFrame  # one column ``date``: all days of the export


def merge_fill_export(
    spark: SparkSession, table_path: str, new_raw: DataFrame, quarantine_path: str | None = None
) -> MergeResult:
    """Append the fills of ``new_raw`` not yet in the trade table at ``table_path``.

    Merging an export again changes nothing, so an interrupted merge is simply
    repeated.  The touched days are those of the whole export, including fills that
    an interrupted merge already appended, so that a refresh after the repeat
    still covers them.  Each export's bad rows have a folder of their own in the
    quarantine.
    """
    checkpoint_root(spark)
    keyed = keyed_trades(new_raw)
    touched = keyed.select("date").distinct().checkpoint()
    if path_exists(spark, table_path):
        loaded = spark.read.parquet(table_path).select("date", "fill_key").join(
            bounded_broadcast(touched, MAX_DAY_ROWS), "date"
        )
        fresh = keyed.join(loaded, ["date", "fill_key"], "left_anti")
    else:
        fresh = keyed
    fresh = fresh.select("fill_key", *TRADE_COLUMNS).checkpoint()
    fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(table_path)
    if quarantine_path is not None:
        bad = quarantine(new_raw)
        rows, digest = bad.agg(
            F.count("*"), F.sum(F.xxhash64(*bad.columns).cast("decimal(38,0)"))
        ).first()
        if rows:
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/export={rows}_{digest}")
    return MergeResult(added=fresh, touched_dates=touched)


def _values(rows: DataFrame, key: Column) -> list[str]:
    """The distinct partitions of some days or buckets, as text."""
    return [r[0] for r in rows.select(key.cast("string")).distinct().collect()]


def refresh_daily_table(spark: SparkSession, trades: DataFrame, touched_dates: DataFrame, daily: VersionedTable) -> None:
    """Recompute the touched days' metrics from all ``trades`` of these days; replace only the months holding them.

    ``trades`` may have a ``month`` partition column, which is then used to read less.
    """
    dates = touched_dates.select("date").distinct()
    days = bounded_broadcast(dates, MAX_DAY_ROWS)
    months = _values(dates, month_of())
    if not months:
        return
    if MONTH in trades.columns:
        trades = trades.where(F.col(MONTH).isin(months))
    fresh = daily_metrics(trades.join(days, "date")).select(*DAILY_COLUMNS)
    if daily.exists():
        fresh = daily.read(months).join(days, "date", "left_anti").select(*DAILY_COLUMNS).unionByName(fresh)
    daily.replace(fresh, month_of(), months)


def _rewritten_days(joined: DataFrame, since: date | None) -> DataFrame:
    """Day features from ``since`` on, read from as few of the ``joined`` rows as the windows need."""
    if since is not None:
        before = joined.where(F.col("date") < F.lit(since)).select("date").orderBy(F.desc("date")).limit(WINDOW_CONTEXT_ROWS)
        start = before.agg(F.min("date")).first()[0] or since
        joined = joined.where(F.col("date") >= F.lit(start))
    features = day_features(joined).select(*DAY_FEATURE_COLUMNS)
    return features if since is None else features.where(F.col("date") >= F.lit(since))


def _replace_days(features: DataFrame, day_table: VersionedTable, since: date | None) -> None:
    """Put ``features`` in place of the day table's rows from ``since`` on."""
    if since is None or not day_table.exists():
        day_table.replace(features, month_of())
        return
    present = day_table.read().select(*DAY_FEATURE_COLUMNS)
    months = set(_values(present.where(F.col("date") >= F.lit(since)), month_of())) | set(_values(features, month_of())) | {since.strftime("%Y-%m")}
    kept = day_table.read(months).select(*DAY_FEATURE_COLUMNS).where(F.col("date") < F.lit(since))
    day_table.replace(kept.unionByName(features), month_of(), months)


def refresh_day_table(spark: SparkSession, daily: VersionedTable, index: DataFrame, day_table: VersionedTable, since: date | None) -> None:
    """Rewrite the day-feature table from ``since`` onward (None: rewrite it all)."""
    joined = join_daily_sentiment(daily.read().select(*DAILY_COLUMNS), index)
    _replace_days(_rewritten_days(joined, since).checkpoint(), day_table, since)


@dataclass
class IndexedTables:
    """Tables that hold index scores: the index itself, the day features and the tagged trades."""

    index: VersionedTable
    days: VersionedTable
    trades: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> IndexedTables:
        return cls(*(VersionedTable(spark, f"{folder}/{name}") for name in ("index", "days", "trades")))

    def build(self, trades: DataFrame, index: DataFrame) -> None:
        """Write all three tables from whole inputs; the trades have a partition for each day."""
        self.days.replace(sentiment_days(trades, index).select(*DAY_FEATURE_COLUMNS), month_of())
        self.trades.replace(enrich_trades(trades, index), F.col("date"))
        self.index.replace(index.select(*INDEX_COLUMNS), F.lit("all"))

    def correct(self, batch: DataFrame) -> SentimentLoad:
        """Bring all tables up to date with newly published or corrected index rows.

        Only trades of days whose score or band changed are tagged anew, and day
        features are rewritten from the earliest such day.  The index table is
        replaced last: if the job stops before that, the same days still count as
        changed when it runs again.  Applying a batch twice changes nothing.
        """
        known = self.index.read()
        load = upsert_sentiment_index(known, batch)
        index = load.index.select(*INDEX_COLUMNS).checkpoint()
        changed = index.subtract(known.select(*INDEX_COLUMNS)).select("date").checkpoint()
        since = earliest_date(changed)
        if since is None:
            return load
        dates = _values(changed, F.col("date"))
        own = self.trades.read(dates).drop("value", "classification", "profitable_trade")
        tagged = enrich_trades(own, index)
        self.trades.replace(tagged, F.col("date"), dates)
        # A day that had no score is not in the day table yet; its metrics come from its trades.
        present = self.days.read().select(*DAILY_COLUMNS).join(bounded_broadcast(changed, MAX_DAY_ROWS), "date", "left_anti")
        metrics = present.unionByName(daily_metrics(own).select(*DAILY_COLUMNS))
        _replace_days(_rewritten_days(join_daily_sentiment(metrics, index), since).checkpoint(), self.days, since)
        self.index.replace(index, F.lit("all"))
        return load


def earliest_date(dates: DataFrame):
    """The smallest ``date`` of a table of days, or None when empty."""
    return dates.agg(F.min("date")).first()[0]
