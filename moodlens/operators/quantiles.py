"""Exact quantiles of columns and groups of any size, from distributed ranks.

Equal values are counted first, so ties never pile up in one task.  The counts are
dealt by range, summed within each part and shifted by the sizes of the parts
before it.  That gives every value its ranks, and only the values at the wanted
ranks leave the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.session import written


def exact_group_quantiles(df: DataFrame, group: str, col: str, probs: list[float]) -> dict:
    """Linear-interpolation quantiles of ``col`` per ``group``, as {group: (n, [q...])}.

    The quantile ``p`` of ``n`` values lies at position ``p * (n - 1)``.  Null
    values and groups are ignored; groups without values are absent.
    """
    if not all(0.0 <= p <= 1.0 for p in probs):
        raise ValueError("quantiles must be between 0 and 1")
    counts = (
        df.select(F.col(group).alias("g"), F.col(col).cast("double").alias("v"))
        .where("g is not null and v is not null")
        .groupBy("g", "v")
        .agg(F.count("*").alias("n"))
    )
    parts = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id())
    parts = written(df.sparkSession, parts, "value-counts")
    sizes = parts.groupBy("g", "part").agg(F.sum("n").alias("size")).selectExpr(
        "g", "part",
        "sum(size) over (partition by g order by part) - size as before",
        "sum(size) over (partition by g) as total",
    )
    upto = F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    ranked = parts.withColumn("upto", upto).join(sizes, ["g", "part"]).withColumn("upto", F.col("upto") + F.col("before"))
    wanted = F.lit(False)
    for p in probs:
        position = F.lit(float(p)) * (F.col("total") - 1)
        for rank in (F.floor(position), F.ceil(position)):
            wanted |= (rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto"))
    found: dict = {}
    for r in ranked.where(wanted).select("g", "v", "upto", "total").orderBy("g", "upto").collect():
        found.setdefault(r["g"], []).append(r)

    def at(rows: list, rank: int) -> float:
        return next(r["v"] for r in rows if rank < r["upto"])

    out = {}
    for g, rows in found.items():
        n = rows[0]["total"]
        low = [(math.floor(p * (n - 1)), p * (n - 1)) for p in probs]
        ends = [(at(rows, k), at(rows, math.ceil(position)), position - k) for k, position in low]
        out[g] = (n, [a + (b - a) * part if part else a for a, b, part in ends])
    return out


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Linear-interpolation quantile of all non-null values; null only if there are none."""
    found = exact_group_quantiles(df.select(F.lit(0).alias("_all"), col), "_all", col, [p])
    return found[0][1][0] if found else None


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median: the mean of the two middle values for an even count."""
    return exact_quantile(df, col, 0.5)
