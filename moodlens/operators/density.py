"""Density clustering (DBSCAN) of points in a few dimensions, as Spark jobs.

Definitions: the neighbours of a point are all points within distance ``eps``
(Euclidean, inclusive), itself included, identical points counted separately; a
point is *core* with at least ``min_points`` neighbours; core points within
``eps`` of each other share a cluster, transitively; another point with a core
neighbour joins the cluster of one such neighbour; the rest is noise (-1).

Space is cut into subcells so small that all points of one are neighbours.  Two
things follow, and they keep crowded places from costing the square of their
points:

1. A subcell with ``min_points`` points has core points only.  Distances are
   measured just for the points of thinner subcells, of which a given volume
   holds a bounded number.
2. The core points of a subcell share a cluster, so clusters are components of
   subcells.  Two crowded subcells are compared by the boxes around their
   points.  Where boxes cannot tell, and no other way connects the two, both are
   halved until their boxes can or their points are few enough to measure.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.operators.traders import position_within
from moodlens.session import checkpoint_root, ship_package

# Points that one task compares with others at once.
DEFAULT_BLOCK = 2048
BOX = ("node", "n", "lo", "hi")


def _boxes(rows: DataFrame, dims: int, *keys: str) -> DataFrame:
    """Per group: its smallest point id as ``node``, its size and the tightest box around its points."""
    x = [F.col("x")[i] for i in range(dims)]
    return rows.groupBy(*keys).agg(
        F.min("id").alias("node"), F.count("*").alias("n"), F.array(*map(F.min, x)).alias("lo"), F.array(*map(F.max, x)).alias("hi")
    )


def _side(boxes: DataFrame, side: str, *more: str) -> DataFrame:
    """``boxes`` as one side of a pair: every column name gets the suffix ``side``."""
    return boxes.select(*(F.col(c).alias(f"{c}_{side}") for c in (*BOX, *more)))


def _renewed(rows: DataFrame) -> DataFrame:
    """``rows`` under column ids of their own, so that they can be grouped beside a table they came from."""
    return rows.select(*(F.col(c).alias(c) for c in rows.columns))


def _compared(pairs: DataFrame, dims: int, eps: float) -> DataFrame:
    """Pairs of boxes that may hold neighbours; ``linked`` where all their points are."""

    def squared(sides: list[Column]) -> Column:
        return sum((s * s for s in sides[1:]), sides[0] * sides[0])

    gaps = [(F.col("lo_b")[i] - F.col("hi_a")[i], F.col("lo_a")[i] - F.col("hi_b")[i]) for i in range(dims)]
    least = squared([F.greatest(F.lit(0.0), *gap) for gap in gaps])
    most = squared([F.least(*gap) for gap in gaps])
    return pairs.where(least <= eps * eps).withColumn("linked", most <= eps * eps)


def _near(queries: pd.DataFrame, points: pd.DataFrame, eps: float) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """A few ``queries`` at a time, with the matrix of which ``points`` are their neighbours."""
    if len(queries) and len(points):
        a, b = (np.array(rows["x"].tolist(), float) for rows in (queries, points))
        for start in range(0, len(a), 256):
            part = a[start : start + 256]
            yield queries.iloc[start : start + 256], sum((part[:, None, k] - b[:, k]) ** 2 for k in range(b.shape[1])) <= eps * eps


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with the ``root`` that its component shares; ``links`` has the columns ``a`` and ``b``.

    In every round each node moves to the neighbour that comes first in a fresh
    random order, itself included, and links move along.  About half of the
    nodes remain, so the rounds follow the logarithm of the number of nodes.
    """
    roots = nodes.select("node", F.col("node").alias("root"))
    links = links.where("a <> b").distinct().checkpoint()
    for turn in itertools.count():
        if links.isEmpty():
            return roots
        both = links.union(links.select("b", "a"))
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("to"))
        moves = both.groupBy("a").agg(F.min(place("b")).alias("first")).select("a", F.least("first", place("a"))["to"].alias("to")).checkpoint()
        links = links.join(moves, "a").select(F.col("to").alias("from"), "b").join(moves.withColumnRenamed("a", "b"), "b").select(
            F.col("from").alias("a"), F.col("to").alias("b")
        ).where("a <> b").distinct().checkpoint()
        roots = roots.join(moves.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()


def _touching(unsure: DataFrame, members: DataFrame, dims: int, eps: float, block: int) -> DataFrame:
    """Pairs ``a``, ``b`` of crowded subcells that hold neighbours, among those whose boxes cannot tell.

    Larger pieces than ``block`` points are halved along their longest side, and
    the halves' boxes compared, until none is left; the rest is measured.
    """
    pairs = unsure.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), *(f"{c}_{s}" for s in "ab" for c in BOX)).checkpoint()
    found = pairs.select("a", "b").limit(0)
    while not pairs.where(F.greatest("n_a", "n_b") > block).isEmpty():
        sides = [F.col("hi")[i] - F.col("lo")[i] for i in range(dims)]
        longest = F.array_position(F.array(*sides), F.greatest(*sides, F.lit(0.0))).cast("int") - 1
        low, high = F.get("lo", longest), F.get("hi", longest)
        middle = F.when((low + high) / 2 < high, (low + high) / 2).otherwise(low)
        pieces = pairs.select(*(F.col(f"{c}_a").alias(c) for c in BOX)).union(pairs.select(*(f"{c}_b" for c in BOX))).distinct()
        pieces = pieces.select("node", longest.alias("along"), middle.alias("middle"))
        halved = members.join(pieces, "node").select("id", "x", F.col("node").alias("whole"), (F.get("x", F.col("along")) > F.col("middle")).alias("upper"))
        halves = _boxes(halved, dims, "whole", "upper").checkpoint()
        members = halved.join(halves.select("whole", "upper", "node"), ["whole", "upper"]).select("id", "x", "node").checkpoint()
        pairs = pairs.select("a", "b", F.col("node_a").alias("whole_a"), F.col("node_b").alias("whole_b"))
        pairs = pairs.join(_side(halves, "a", "whole"), "whole_a").join(_side(halves, "b", "whole"), "whole_b").drop("whole_a", "whole_b")
        pairs = _compared(pairs, dims, eps).checkpoint()
        sure = pairs.where("linked").select("a", "b").distinct()
        found = found.union(sure)
        pairs = pairs.join(sure, ["a", "b"], "left_anti").drop("linked").checkpoint()

    def measure(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        touching = any(near.any() for _, near in _near(left, right, eps))
        return pd.DataFrame([key[:2]] if touching else [], columns=["a", "b"], dtype="int64")

    keys = ["a", "b", "node_a", "node_b"]
    left, right = (
        _renewed(pairs.select(*keys).join(members.select(F.col("node").alias(f"node_{s}"), "x"), f"node_{s}")).groupBy(*keys) for s in "ab"
    )
    return found.union(left.cogroup(right).applyInPandas(measure, "a long, b long")).distinct()


def dbscan(
    points: DataFrame,
    cols: list[str],
    eps: float = 0.5,
    min_points: int = 5,
    key: str = "account",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per point (``key``): ``is_core`` and ``cluster`` (0, 1, ..., or -1 for noise).

    Points with a null, NaN or infinite coordinate are noise and nobody's neighbour.
    """
    if eps <= 0 or min_points < 1:
        raise ValueError("eps must be positive and min_points at least 1")
    spark, dims = points.sparkSession, len(cols)
    ship_package(spark)
    checkpoint_root(spark)
    everyone = points.select(F.col(key), F.array(*(F.col(c).cast("double") for c in cols)).alias("x"))
    everyone = everyone.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    # A cell is ``span`` subcells wide, a little over eps: neighbours lie in the same cell or in adjacent ones.
    width, span = eps / math.sqrt(dims) * (1 - 1e-9), math.ceil(math.sqrt(dims) * (1 + 1e-8))
    rows = everyone.where(F.forall("x", lambda v: F.coalesce(F.abs(v) < math.inf, F.lit(False)))).select(
        "id", "x", F.transform("x", lambda v: F.floor(v / width)).alias("subcell")
    )
    subcells = _boxes(rows, dims, "subcell").withColumns({
        "cell": F.transform("subcell", lambda s: F.floor(s / span)), "crowded": F.col("n") >= min_points,
    }).checkpoint()
    cells = subcells.groupBy("cell").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks")).checkpoint()
    steps = F.array(*(F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=dims)))
    adjacent = cells.select("cell", F.explode(steps).alias("step")).select("cell", F.zip_with("cell", "step", lambda c, s: c + s).alias("other"))
    adjacent = adjacent.join(cells.withColumnRenamed("cell", "other"), "other").checkpoint()
    rows = rows.join(subcells.select("subcell", "node", "cell", "crowded"), "subcell").join(cells, "cell").select(
        "id", "x", "node", "cell", "crowded", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("part")
    ).checkpoint()

    def around(rows: DataFrame, run, schema: str) -> DataFrame:
        """``run`` on the points of thin subcells and each block of points in the cells around them."""
        thin = rows.where("not crowded").drop("part").join(adjacent, "cell").drop("cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return _renewed(thin).groupBy("other", "part").cogroup(rows.groupBy("cell", "part")).applyInPandas(run, schema)

    def count(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        counts = [pd.DataFrame({"id": part["id"], "n": near.sum(1)}) for part, near in _near(queries, block, eps)]
        return pd.concat([pd.DataFrame(columns=["id", "n"], dtype="int64"), *counts])

    def link(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """Subcells with core neighbours of each point; core points speak for their subcell, under no id."""
        block, found = block[block["core"]], [pd.DataFrame(columns=["id", "a", "b"], dtype="int64")]
        for part, near in _near(queries, block, eps):
            i, j = np.nonzero(near)
            core, ids, nodes = (part[c].to_numpy()[i] for c in ("core", "id", "node"))
            found.append(pd.DataFrame({"id": np.where(core, -1, ids), "a": nodes, "b": block["node"].to_numpy()[j]}).drop_duplicates())
        return pd.concat(found).drop_duplicates()

    counts = around(rows, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("neighbours"))
    core = F.col("crowded") | F.coalesce(F.col("neighbours") >= min_points, F.lit(False))
    rows = rows.join(counts, "id", "left").withColumn("core", core).drop("neighbours").checkpoint()
    found = around(rows, link, "id long, a long, b long").checkpoint()
    links = found.where("id = -1").select("a", "b")

    crowded = subcells.where("crowded")
    pairs = _side(crowded, "a", "cell").join(adjacent.select(F.col("cell").alias("cell_a"), F.col("other").alias("cell_b")), "cell_a")
    pairs = _compared(pairs.join(_side(crowded, "b", "cell"), "cell_b").where("node_a < node_b"), dims, eps).checkpoint()
    links = links.union(pairs.where("linked").select("node_a", "node_b"))
    nodes = rows.where("core").select("node").distinct().checkpoint()
    roots = _components(nodes, links)
    for side in "ab":
        pairs = pairs.join(roots.select(F.col("node").alias(f"node_{side}"), F.col("root").alias(f"root_{side}")), f"node_{side}")
    unsure = pairs.where("root_a <> root_b").checkpoint()
    if not unsure.isEmpty():
        ends = unsure.select(F.col("node_a").alias("node")).union(unsure.select("node_b")).distinct()
        touching = _touching(unsure, rows.select("id", "x", "node").join(ends, "node", "left_semi"), dims, eps, block)
        roots = _components(nodes, links.union(touching))

    numbers = position_within(roots.select("root", F.lit(0).alias("all")).distinct(), "all", [F.col("root")], "cluster")
    clusters = roots.join(numbers, "root").select("node", F.col("cluster").cast("int").alias("cluster"))
    border = found.where("id <> -1").groupBy("id").agg(F.min("b").alias("beside"))
    placed = rows.join(border, "id", "left").select("id", "core", F.when(F.col("core"), F.col("node")).otherwise(F.col("beside")).alias("node"))
    return everyone.join(placed.join(clusters, "node", "left"), "id", "left").select(
        key, F.coalesce("core", F.lit(False)).alias("is_core"), F.coalesce("cluster", F.lit(-1)).alias("cluster")
    )
