"""CSV exports, made up for the test, load like the same rows from anywhere else."""

import csv
import datetime as dt

import pytest

from moodlens.sources import csvfiles
from moodlens.sources.fills import RAW_COLUMNS

FILL = {
    "account": "0xa", "coin": "BTC", "execution_price": "1.5", "size_tokens": "2", "size_usd": "3.0000000000000004", "side": " buy ",
    "timestamp_ist": "09-01-2023 07:36", "start_position": "0", "direction": "Open Long", "closed_pnl": "NaN", "transaction_hash": "0x0",
    "order_id": "9007199254740993", "crossed": "true", "fee": "", "trade_id": "7.0", "timestamp": "1.67E12",
}
INDEX = [("2023-01-09", "20", "Fear"), ("2023-01-10", "50", "Neutral"), ("2023-01-09", "24", "Extreme Fear"), ("2023-02-31", "5", "Fear")]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])
    return str(path)


def load(spark, tmp_path, name, fills, names=RAW_COLUMNS, extra=False):
    header = [n.replace("_", " ").title() for n in names] + ["Note"] * extra
    path = write(tmp_path / f"{name}.csv", header, [[row[n] for n in names] + ["x"] * extra for row in fills])
    index = write(tmp_path / f"{name}-index.csv", ["Date", "Value", "Classification", "Timestamp"], [(*r, "0") for r in INDEX])
    return csvfiles.load_exports(spark, index, path, str(tmp_path / name))


def test_columns_bind_by_name_and_values_survive(spark, tmp_path):
    odd = 'a "quoted", name\nof two lines'
    fills = [FILL, FILL, FILL | {"coin": odd}, FILL | {"coin": ""}, FILL | {"timestamp_ist": "31-02-2023 07:36"}, FILL | {"timestamp_ist": ""}]
    index, trades = load(spark, tmp_path, "plain", fills)
    first = sorted(map(str, trades.collect()))
    rows = {tuple(r) for r in trades.drop("fill_key").collect()}
    time = dt.datetime(2023, 1, 9, 7, 36)
    assert rows == {
        ("0xa", time, time.date(), coin, " buy ", "Open Long", 3.0000000000000004, None, None, 9007199254740993, 7) for coin in ("BTC", odd, None)
    }
    bad = spark.read.parquet(str(tmp_path / "plain" / "quarantine")).collect()
    assert sorted(r.reason for r in bad) == ["bad_time", "missing_time"]
    days = {(str(r.date), r.value, r.classification) for r in spark.read.parquet(str(tmp_path / "plain" / "sentiment" / "index")).collect()}
    assert days == {("2023-01-09", 24, "Extreme Fear"), ("2023-01-10", 50, "Neutral")}
    _, moved = load(spark, tmp_path, "moved", fills, RAW_COLUMNS[::-1], extra=True)
    _, again = load(spark, tmp_path, "plain", fills)
    for other in (moved, again):
        assert sorted(map(str, other.collect())) == first


def test_a_missing_or_doubled_column_is_an_error_before_anything_is_written(spark, tmp_path):
    with pytest.raises(ValueError, match="closed_pnl"):
        load(spark, tmp_path, "short", [FILL], [n for n in RAW_COLUMNS if n != "closed_pnl"])
    with pytest.raises(ValueError):
        load(spark, tmp_path, "double", [FILL], [*RAW_COLUMNS, "side"])
    assert not (tmp_path / "short").exists() and not (tmp_path / "double").exists()


def test_part_files_with_different_headers_are_an_error(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    write(tmp_path / "parts" / "a.csv", ["date", "value", "classification", "timestamp"], [("2023-01-09", 1, "Fear", 0)])
    write(tmp_path / "parts" / "b.csv", ["value", "date", "classification", "timestamp"], [(1, "2023-01-09", "Fear", 0)])
    with pytest.raises(Exception, match="(?i)header"):
        csvfiles.read_sentiment_csv(spark, str(tmp_path / "parts")).collect()


def test_later_files_and_rows_win(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    for name, value in (("b.csv", 3), ("a.csv", 2)):
        rows = [("2023-01-09", value * 10 + i, "Fear", 0) for i in range(3)]
        write(tmp_path / "parts" / name, ["date", "value", "classification", "timestamp"], rows)
    raw = csvfiles.read_sentiment_csv(spark, str(tmp_path / "parts"))
    assert [r.value for r in csvfiles.clean_sentiment_index(raw).index.collect()] == [32]
