"""Trader segmentation jobs over the active accounts.

The k-means clustering is computed once per Spark application and state of the
raw tables, and checkpointed, so the summary, persona, silhouette and box-plot jobs describe
the same clustering; new files in the folder lead to a new one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.daily import account_profiles, enrich_trades
from moodlens.operators.density import dbscan
from moodlens.operators.regimes import box_stats
from moodlens.operators.segments import (
    Z_COLUMNS,
    kmeans_segments,
    sampled_silhouette,
    segment_personas as personas_op,
    segment_summary as summary_op,
    silhouette,
    standardized_accounts,
)
from moodlens.plans import days as days_sql
from moodlens.plans import inputs
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast, fresh_folder

K = 4
DBSCAN_EPS = 0.5
DBSCAN_MIN_POINTS = 5


@dataclass
class Segmentation:
    profiles: DataFrame  # account profiles of active accounts
    points: DataFrame  # account, z-scores, cluster, distance
    centres: list[list[float]]
    cost: float
    density: DataFrame | None = None  # account, is_core, cluster


_SEGMENTED: dict[tuple, Segmentation] = {}


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich_trades(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    return account_profiles(enriched)


def segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """The k-means segmentation of this folder's active accounts, computed once per application."""
    key = (spark.sparkContext.applicationId, *inputs.state(spark, data_dir))
    seg = _SEGMENTED.get(key)
    if seg is None:
        profiles = _profiles(spark, data_dir).checkpoint()
        z = standardized_accounts(profiles)
        points, centres, cost = kmeans_segments(z, k=K)
        seg = Segmentation(profiles=profiles, points=points.checkpoint(), centres=centres, cost=cost)
        _SEGMENTED[key] = seg
    return seg


def _clustered_profiles(seg: Segmentation) -> DataFrame:
    return seg.profiles.join(seg.points.select("account", "cluster"), "account")


def standardized_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the six profile features of the active accounts."""
    return standardized_accounts(_profiles(spark, data_dir))


def kmeans_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 4, best of ten seeded starts) cluster and distance of each account."""
    seg = segmentation(spark, data_dir)
    return seg.points.select("account", F.col("cluster").cast("int").alias("cluster"), "distance")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the k-means segmentation."""
    seg = segmentation(spark, data_dir)
    sil = silhouette(seg.points.select("account", "cluster", *Z_COLUMNS))
    return sil.select(F.lit(K).alias("k"), "accounts", "silhouette")


def approx_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette over a uniform sample of up to 10,000 anchor accounts."""
    seg = segmentation(spark, data_dir)
    return sampled_silhouette(seg.points.select("account", "cluster", *Z_COLUMNS), anchors=10_000)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k-means segment: accounts, mean and total profit and activity, volume and buying."""
    return summary_op(_clustered_profiles(segmentation(spark, data_dir)))


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k-means segment: persona by volume against the median account, and performance."""
    return personas_op(_clustered_profiles(segmentation(spark, data_dir)))


def cluster_pnl_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of accounts' average PnL per fill in each k-means segment."""
    clustered = _clustered_profiles(segmentation(spark, data_dir)).withColumn(
        "cluster", F.col("cluster").cast("int")
    )
    return box_stats(clustered, "cluster", "avg_pnl")


def density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of the scaled profiles, computed once per application."""
    seg = segmentation(spark, data_dir)
    if seg.density is None:
        seg.density = dbscan(
            seg.points.select("account", *Z_COLUMNS),
            Z_COLUMNS,
            eps=DBSCAN_EPS,
            min_points=DBSCAN_MIN_POINTS,
        ).checkpoint()
    return seg.density


def dbscan_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters (radius 0.5, five neighbours) of the scaled profiles; noise is -1."""
    return density_segments(spark, data_dir).select("account", "is_core", "cluster")


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active account: k-means and density cluster, persona and performance.

    Writes the segment table and the k-means silhouette report under a fresh
    folder and returns the segment table read back.
    """
    seg = segmentation(spark, data_dir)
    personas = personas_op(_clustered_profiles(seg)).select(
        F.col("cluster").alias("cluster_kmeans"), "persona", "performance"
    )
    table = (
        seg.points.select("account", F.col("cluster").cast("int").alias("cluster_kmeans"))
        .join(density_segments(spark, data_dir).select("account", F.col("cluster").alias("cluster_dbscan")), "account")
        .join(bounded_broadcast(personas, MAX_DAY_ROWS), "cluster_kmeans")
        .select("account", "cluster_kmeans", "cluster_dbscan", "persona", "performance")
    )
    folder = fresh_folder(spark, "trader-segments")
    table.write.mode("overwrite").parquet(f"{folder}/segments")
    silhouette(seg.points.select("account", "cluster", *Z_COLUMNS)).select(
        F.lit(K).alias("k"), "accounts", "silhouette"
    ).write.mode("overwrite").parquet(f"{folder}/silhouette")
    return spark.read.parquet(f"{folder}/segments")


_Z_FEATURES = ["total_pnl", "avg_pnl", "num_trades", "total_volume", "avg_trade_size", "buy_percentage"]


def _z(col: str) -> str:
    return (
        f"(coalesce(CAST({col} AS DOUBLE), 0) - avg(coalesce(CAST({col} AS DOUBLE), 0)) OVER ()) / "
        f"CASE WHEN stddev_pop(coalesce(CAST({col} AS DOUBLE), 0)) OVER () > 0 "
        f"THEN stddev_pop(coalesce(CAST({col} AS DOUBLE), 0)) OVER () ELSE 1 END AS z_{col}"
    )


STANDARDIZED_ACCOUNT_FEATURES_SQL = (
    "WITH profiles AS (\n"
    + days_sql.ACCOUNT_PROFILES_SQL.strip()
    + "\n)\nSELECT account, "
    + ", ".join(_z(c) for c in _Z_FEATURES)
    + " FROM profiles\n"
)
