"""Connected components of a large edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import written


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``root``.

    ``edges`` has two columns ``a`` and ``b`` of one ordered type; direction,
    repeats and self-loops do not matter.  ``root`` is the smallest node of the
    component.  Each round hangs every node's larger neighbours on its smallest
    neighbour, then every node and its smaller neighbours on the smallest of
    them.  Edges never grow in number, and the rounds needed follow the
    logarithm of the longest path, so a long chain settles as well as a dense
    group.  A node's neighbourhood is only reduced to its minimum and joined
    back, never gathered, so a hub is spread over tasks like any skewed join.
    Rows with a null end are ignored; an empty edge list gives no rows.
    """
    spark = edges.sparkSession
    links = (
        edges.select("a", "b")
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links = written(spark, links, name)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        hung = (
            both.where("b > a")
            .join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.where("low < a").select("a", F.col("low").alias("b")))
            .distinct()
        )
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = written(
            spark,
            hung.join(least, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("low").alias("b"))
            .distinct(),
            name,
        )
        # A forest of stars is the fixed point: every node has one parent, and no
        # parent has a parent.  The sums change whenever an edge does.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
