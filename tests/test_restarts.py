"""Jobs that stop halfway and run again: no row is lost or counted twice.  All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from builders import FILL_SCHEMA, HAND_FILLS, HAND_SENTIMENT, fills, sentiment
from moodlens.operators.daily import DAILY_COLUMNS, DAY_FEATURE_COLUMNS, daily_metrics, enrich_trades, sentiment_days
from moodlens.operators.incremental import IndexedTables
from moodlens.session import fresh_folder
from moodlens.sources.fills import clean_trades
from moodlens.sources.sentiment import clean_sentiment_index
from moodlens.sources.versions import VersionedTable
from moodlens.streaming.fills import (
    account_totals_stream,
    daily_metrics_stream,
    enriched_trades_stream,
    read_account_totals,
    read_enriched,
)


def texts(df):
    return sorted(str([None if v is None else round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_a_change_appears_whole_or_not_at_all(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v int")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1), ("b", 2)), F.col("k"))
    table.replace(table.read(["a"]).withColumn("v", F.col("v") + 10), F.col("k"), ["a"], mark=7)
    assert texts(table.read()) == ["['a', 11]", "['b', 2]"] and table.mark() == 7
    # A change that stopped before its list was complete.
    table.replace(rows(("a", 99)), F.col("k"), ["a"])
    os.remove(tmp_path / "t" / "lists" / "3" / "_SUCCESS")
    assert texts(table.read()) == ["['a', 11]", "['b', 2]"]
    table.replace(rows(), F.col("k"), ["b"])
    assert texts(table.read()) == ["['a', 11]"] and table.read(["b"]).count() == 0
    with pytest.raises(ValueError):
        table.replace(rows(("c", 1)), F.col("k"), ["a"])


@pytest.mark.parametrize("cut", [0, 1, 4])
def test_index_corrections_equal_a_rebuild(spark, monkeypatch, cut):
    late = [("2024-01-07", 70, "Greed"), ("2024-01-02", 35, "Fear"), ("2024-01-04", 60, "Greed")]
    raw = sentiment(spark, HAND_SENTIMENT + late)
    order = {r["_row"]: i for i, r in enumerate(sorted(raw.collect(), key=lambda r: r["_row"]))}
    first = [k for k, i in order.items() if i < cut]
    trades = clean_trades(fills(spark, HAND_FILLS))
    tables = IndexedTables.under(spark, fresh_folder(spark, "test-index"))
    tables.build(trades, clean_sentiment_index(raw.where(F.col("_row").isin(first))).index)
    batch = raw.where(~F.col("_row").isin(first))
    index = clean_sentiment_index(raw).index
    # The first run stops before the index table itself is replaced.
    whole = VersionedTable.replace

    def stop_at_index(self, *args, **kwargs):
        if self.path.endswith("/index"):
            raise KeyboardInterrupt
        whole(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", stop_at_index)
    with pytest.raises(KeyboardInterrupt):
        tables.correct(batch)
    monkeypatch.setattr(VersionedTable, "replace", whole)
    for _ in range(2):
        tables.correct(batch)
        assert texts(tables.days.read()) == texts(sentiment_days(trades, index).select(*DAY_FEATURE_COLUMNS))
        assert texts(tables.trades.read()) == texts(enrich_trades(trades, index))
    assert len(tables.index._versions()) == 2  # the second time nothing changed


def test_streams_replay_a_half_written_batch(spark, tmp_path):
    many = [(f"a{i % 7}", f"{i % 27 + 1:02d}-0{i % 3 + 1}-2024 10:{i % 60:02d}", "BUY", 10.0 + i, float(i % 5 - 2)) for i in range(200)]
    everything = fills(spark, many)
    for i in range(2):
        part = everything.where((F.col("order_id") >= 90 * i) & (F.col("order_id") < 100 + 100 * i))  # some rows come twice
        part.coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
    source, schema = str(tmp_path / "in" / "*" / "*.parquet"), spark.createDataFrame([], FILL_SCHEMA).schema
    trades = clean_trades(everything)
    index = spark.createDataFrame([("2024-01-05", 20, "Fear")], "date string, value int, classification string").withColumn("date", F.to_date("date"))
    jobs = {
        "daily": (lambda s: daily_metrics_stream(spark, source, schema, s), lambda p: VersionedTable(spark, p).read().select(*DAILY_COLUMNS), daily_metrics(trades).select(*DAILY_COLUMNS)),
        "totals": (lambda s: account_totals_stream(spark, source, schema, s), lambda p: read_account_totals(spark, p).select("account", "total_pnl", "num_trades"),
                   trades.groupBy("account").agg(F.sum("closed_pnl"), F.count("closed_pnl"))),
        "enriched": (lambda s: enriched_trades_stream(spark, source, schema, index, s), lambda p: read_enriched(spark, p), enrich_trades(trades, index)),
    }
    for name, (run, read, expected) in jobs.items():
        state = tmp_path / name
        output = run(str(state))
        assert texts(read(output)) == texts(expected), name
        # The last batch did not finish: some of its files are missing and it is not recorded as done.
        for half in [state / "trades" / "batch=1", *([state / "output" / "batch=1"] if name == "enriched" else [])]:
            files = sorted(half.rglob("*.parquet"))
            assert len(files) > 1
            os.remove(files[0])
        for record in (state / "progress" / "commits").glob("*1*"):
            os.remove(record)
        run(str(state))
        assert texts(read(output)) == texts(expected), name
