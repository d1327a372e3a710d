"""Segmentation of active accounts by their scaled profiles.

Points are the six account features (missing as 0), centred and divided by the
population deviation over the active accounts.  Distances are Euclidean.

* k-means keeps the best of several seeded MLlib runs by within-cluster sum of
  squares, then takes Lloyd steps until every account is nearest its own
  cluster's mean and every mean is the mean of its members.
* The exact silhouette needs every pairwise distance.  Points are cut into
  blocks; each task receives one pair of blocks, computes that block of the
  distance matrix with NumPy and emits only per-(point, cluster) sums, so no
  pair is ever stored or shuffled and no task sees more than two blocks.
* The sampled silhouette scores a uniform sample of anchors exactly against all
  points: the anchors (a bounded sample) are broadcast and every task reduces
  its points to per-(anchor, cluster) sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.rounding import round_half_even
from moodlens.operators.prepare import ACCOUNT_FEATURES, Scaler, feature_matrix
from moodlens.operators.quantiles import exact_median
from moodlens.session import checkpoint_root, ship_package

Z_COLUMNS = [f"z_{c}" for c in ACCOUNT_FEATURES]
SILHOUETTE_BLOCK = 2048
MAX_ANCHORS = 100_000
# Distances that a task holds at a time.
PAIRS_AT_ONCE = 5_000_000


def standardized_accounts(profiles: DataFrame) -> DataFrame:
    """account and the six z-scored features (population deviation; 0 -> 1)."""
    filled = feature_matrix(profiles, ACCOUNT_FEATURES, keep=("account",))
    scaler = Scaler.fit(filled, ACCOUNT_FEATURES)
    return scaler.transform(filled, prefix="z_").select("account", *Z_COLUMNS)


def _sq_distance(centre: list[float], cols: list[str]) -> Column:
    total = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) ** 2
        total = term if total is None else total + term
    return total


def _nearest(points: DataFrame, centres: list[list[float]], cols: list[str]) -> DataFrame:
    """Adds ``cluster`` (nearest centre, ties to the lower index) and ``sq_dist``."""
    dists = F.array(
        *[
            F.struct(_sq_distance(c, cols).alias("d"), F.lit(i).alias("i"))
            for i, c in enumerate(centres)
        ]
    )
    best = F.array_min(dists)
    return points.withColumn("_best", best).select(
        "*", F.col("_best.i").alias("cluster"), F.col("_best.d").alias("sq_dist")
    ).drop("_best")


def kmeans_segments(
    points: DataFrame,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    cols: list[str] = Z_COLUMNS,
    max_refine: int = 100,
) -> tuple[DataFrame, list[list[float]], float]:
    """k-means: best of ``n_init`` seeded starts, refined to a Lloyd fixed point.

    Returns the points with ``cluster`` and ``distance`` (to the cluster mean),
    the means, and the within-cluster sum of squares.
    """
    if not 2 <= k <= 8:
        raise ValueError("k must be between 2 and 8")
    checkpoint_root(points.sparkSession)
    data = VectorAssembler(inputCols=cols, outputCol="_v").transform(points).checkpoint()
    best_model, best_cost = None, None
    for s in range(seed, seed + n_init):
        model = KMeans(k=k, seed=s, maxIter=300, tol=1e-9, featuresCol="_v").fit(data)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best_model, best_cost = model, cost
    centres = [c.tolist() for c in best_model.clusterCenters()]
    base = data.drop("_v")
    for _ in range(max_refine):
        assigned = _nearest(base, centres, cols)
        means = (
            assigned.groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n"))
            .collect()
        )
        new = [list(centres[i]) for i in range(len(centres))]
        for r in means:
            new[int(r["cluster"])] = [float(r[c]) for c in cols]
        moved = max(abs(a - b) for old, cur in zip(centres, new) for a, b in zip(old, cur))
        centres = new
        if moved <= 1e-12:
            break
    assigned = _nearest(base, centres, cols)
    cost = assigned.agg(F.sum("sq_dist")).first()[0]
    out = assigned.withColumn("distance", F.sqrt("sq_dist")).drop("sq_dist")
    return out, centres, float(cost or 0.0)


def _blocked(points: DataFrame, block: int) -> tuple[DataFrame, int]:
    n = points.count()
    blocks = max(1, -(-n // block))
    keyed = points.withColumn("_b", F.pmod(F.xxhash64("account"), F.lit(blocks)).cast("int"))
    return keyed, blocks


def _pair_sums(anchors: pd.DataFrame, others: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """Per anchor and other-point cluster: summed distance and count.

    Only ``PAIRS_AT_ONCE`` distances are held at a time, however many points there are.
    """
    a = anchors[cols].to_numpy(dtype=np.float64)
    o = others[cols].to_numpy(dtype=np.float64)
    names, other_names = anchors["account"].to_numpy(), others["account"].to_numpy()
    labels = others["cluster"].to_numpy()
    clusters, sizes = np.unique(labels, return_counts=True)
    sums = np.zeros((len(clusters), len(a)))
    step = max(1, PAIRS_AT_ONCE // len(a))
    for start in range(0, len(o), step):
        part = slice(start, start + step)
        sq = (a * a).sum(1)[:, None] + (o[part] * o[part]).sum(1)[None, :] - 2.0 * a @ o[part].T
        d = np.sqrt(np.maximum(sq, 0.0))
        d[names[:, None] == other_names[None, part]] = 0.0
        for k, c in enumerate(clusters):
            sums[k] += d[:, labels[part] == c].sum(1)
    return pd.DataFrame(
        {
            "account": np.tile(names, len(clusters)),
            "other": np.repeat(clusters.astype(np.int32), len(a)),
            "dist_sum": sums.ravel(),
            "n": np.repeat(sizes.astype(np.int64), len(a)),
        }
    )


def _silhouette_from_sums(sums: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per-point silhouette from (account, other, dist_sum, n) and each point's cluster."""
    per = sums.groupBy("account", "other").agg(F.sum("dist_sum").alias("s"), F.sum("n").alias("n"))
    own = per.join(clusters.select("account", "cluster"), "account")
    own_n = F.when(F.col("other") == F.col("cluster"), F.col("n") - 1)
    a = F.when(F.col("other") == F.col("cluster"), F.try_divide(F.col("s"), own_n.cast("double")))
    b = F.when(F.col("other") != F.col("cluster"), F.col("s") / F.col("n"))
    point = own.groupBy("account").agg(
        F.max(a).alias("a"),
        F.min(b).alias("b"),
        F.max(own_n).alias("own_others"),
    )
    s = F.when(
        (F.col("own_others") > 0) & F.col("b").isNotNull(),
        F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b"))),
    ).otherwise(F.lit(0.0))
    return point.select("account", F.coalesce(s, F.lit(0.0)).alias("silhouette"))


def silhouette(points: DataFrame, cols: list[str] = Z_COLUMNS, block: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Exact mean silhouette: one row with ``accounts`` and ``silhouette``.

    ``points`` holds ``account``, ``cluster`` and the coordinates.
    """
    ship_package(points.sparkSession)
    keyed, blocks = _blocked(points.select("account", "cluster", *cols), block)
    ids = F.sequence(F.lit(0), F.lit(blocks - 1))
    anchors = keyed.select(
        "*", F.col("_b").alias("_ab"), F.explode(ids).alias("_ob"), F.lit(True).alias("_anchor")
    )
    others = keyed.select(
        "*", F.explode(ids).alias("_ab"), F.col("_b").alias("_ob"), F.lit(False).alias("_anchor")
    )
    tagged = anchors.unionByName(others).drop("_b")

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        anc = pdf[pdf["_anchor"]]
        oth = pdf[~pdf["_anchor"]]
        if len(anc) == 0 or len(oth) == 0:
            return pd.DataFrame({"account": [], "other": [], "dist_sum": [], "n": []})
        return _pair_sums(anc, oth, cols)

    schema = "account string, other int, dist_sum double, n long"
    sums = tagged.groupBy("_ab", "_ob").applyInPandas(per_block, schema)
    per_point = _silhouette_from_sums(sums, points)
    return per_point.agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("silhouette").alias("silhouette")
    )


def sampled_silhouette(
    points: DataFrame,
    anchors: int = 10_000,
    seed: int = 42,
    cols: list[str] = Z_COLUMNS,
) -> DataFrame:
    """Mean silhouette over a uniform sample of ``anchors`` points, each scored exactly.

    The sample is the ``anchors`` points with the smallest seeded hash of the
    account (all points when fewer), so every point is equally likely.
    """
    if not 1 <= anchors <= MAX_ANCHORS:
        raise ValueError(f"anchors must be between 1 and {MAX_ANCHORS}")
    ship_package(points.sparkSession)
    base = points.select("account", "cluster", *cols)
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("account")))
    chosen = base.orderBy(draw, "account").limit(anchors).toPandas()
    bc = points.sparkSession.sparkContext.broadcast(chosen)

    def partial(batches):
        anc = bc.value
        for pdf in batches:
            if len(pdf) == 0 or len(anc) == 0:
                continue
            yield _pair_sums(anc, pdf, cols)

    schema = "account string, other int, dist_sum double, n long"
    sums = base.mapInPandas(partial, schema)
    anchor_clusters = points.sparkSession.createDataFrame(
        chosen[["account", "cluster"]], "account string, cluster int"
    )
    per_point = _silhouette_from_sums(sums, anchor_clusters)
    return per_point.agg(
        F.count(F.lit(1)).alias("anchors"), F.avg("silhouette").alias("silhouette")
    )


def segment_summary(accounts: DataFrame) -> DataFrame:
    """Per cluster: account count; mean and sum of profit and activity; means of the rest."""
    agg = accounts.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("total_pnl").alias("avg_total_pnl"),
        F.sum("total_pnl").alias("sum_total_pnl"),
        F.avg("avg_pnl").alias("avg_avg_pnl"),
        F.avg("num_trades").alias("avg_num_trades"),
        F.sum("num_trades").cast("double").alias("sum_num_trades"),
        F.avg("total_volume").alias("avg_total_volume"),
        F.avg("buy_percentage").alias("avg_buy_percentage"),
    )
    doubles = [
        "avg_total_pnl",
        "sum_total_pnl",
        "avg_avg_pnl",
        "avg_num_trades",
        "sum_num_trades",
        "avg_total_volume",
        "avg_buy_percentage",
    ]
    return agg.select(
        F.col("cluster").cast("int").alias("cluster"),
        "accounts",
        *[round_half_even(c, 2).alias(c) for c in doubles],
    )


def segment_personas(accounts: DataFrame) -> DataFrame:
    """Per cluster: persona by mean volume against the median account, and performance."""
    median_volume = exact_median(accounts, "total_volume")
    agg = accounts.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("total_pnl").alias("avg_total_pnl"),
        F.avg("total_volume").alias("_vol"),
    )
    persona = F.when(
        F.col("_vol") > F.lit(float(median_volume) if median_volume is not None else None),
        F.lit("High-Volume Traders"),
    ).otherwise(F.lit("Conservative Traders"))
    perf = (
        F.when(F.col("avg_total_pnl") > 0, F.lit("Profitable"))
        .when(F.col("avg_total_pnl") < 0, F.lit("Unprofitable"))
        .otherwise(F.lit("Break-even"))
    )
    return agg.select(
        F.col("cluster").cast("int").alias("cluster"),
        "accounts",
        "avg_total_pnl",
        persona.alias("persona"),
        perf.alias("performance"),
    )

