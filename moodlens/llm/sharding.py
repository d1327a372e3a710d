"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.session import written

# Rows per numbering block: small enough to sort in one task's memory.
BLOCK_ROWS = 50_000


def shard_of(key: Column, weights: Sequence[float] | Mapping[int, float]) -> Column:
    """The shard whose weighted draw for this key is the highest.

    Shard ``s`` draws ``-weight / ln(u)``, with ``u`` in (0, 1) from a hash of
    the key and ``s`` alone.  Adding a shard therefore takes records only into
    the new shard, and raising a weight only into the raised shard.  Ties go to
    the lower shard number; a null key counts as a key of its own.
    """
    named = dict(weights) if isinstance(weights, Mapping) else dict(enumerate(weights))
    if not named or any(w <= 0 for w in named.values()):
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in sorted(named.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        u = (bits.cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((F.lit(-float(weight)) / F.log(u)).alias("draw"), F.lit(-shard).alias("s")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["s"]).cast("int")


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Gapless numbers from 0 within each ``group``, without one task per group.

    Rows are dealt by hash into blocks of about ``BLOCK_ROWS``; a block's rows
    are numbered among themselves and shifted by the sizes of the blocks before
    it.  ``df`` should be a stored table, since it is read twice.
    """
    blocks = max(1, -(-df.count() // BLOCK_ROWS))
    spread = df.withColumn("_block", F.pmod(F.xxhash64(*order, F.lit("block")), F.lit(blocks)).cast("int"))
    sizes = spread.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = sizes.selectExpr(
        group, "_block",
        f"sum(_n) over (partition by {group} order by _block rows between unbounded preceding and current row) - _n as _before",
    )
    ranked = spread.selectExpr(
        "*", f"row_number() over (partition by {group}, _block order by {', '.join(order)}) - 1 as _at"
    )
    return (
        ranked.join(before, [group, "_block"])
        .withColumn(name, (F.col("_before") + F.col("_at")).cast("long"))
        .drop("_block", "_before", "_at")
    )


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document with its shard, its place there and its next home.

    Only ``doc_id`` and ``text`` are read, so further columns do not matter.
    ``size`` is the text's UTF-8 bytes plus 16 (a null text counts as empty),
    ``text_crc32`` its checksum.  ``grown_shard`` is the shard the record would
    have with one more shard: its present one or the new one.  Records of equal
    id share a shard.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, [1.0] * shards).alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    placed = written(spark, placed, "shards")
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
