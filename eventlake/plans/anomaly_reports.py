"""Anomaly reports over the two-second trip statistics of the trip stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import anomaly as A
from eventlake.plans.trip_reports import statistics_unordered


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = statistics_unordered(spark, tables_dir)
    return A.anomaly_scores(stats, A.MEASURES, "window_start")


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statistics row with its forest score; zero during warm-up."""
    return _scored(spark, tables_dir).select(
        "window_start", "trip_count", "passenger_count", "total_amount", "anomaly_score"
    )


def anomaly_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statistics row's score split into per-column shares, also as a JSON explanation."""
    scored = _scored(spark, tables_dir)
    return scored.select(
        "window_start",
        "anomaly_score",
        *[F.col("attribution")[j].alias(f"{name}_share") for j, name in enumerate(A.MEASURES)],
        A.explanation().alias("anomaly_explanation"),
    )


def rank_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows ordered within each second by falling score, tagged '60min', with positions."""
    scored = _scored(spark, tables_dir).withColumn("anomaly_explanation", A.explanation())
    ranked = A.rank_anomalies(scored, "second")
    return ranked.select(
        "position",
        F.col("window_start").alias("rowtime_ts"),
        "trip_count",
        "passenger_count",
        "total_amount",
        "anomaly_score",
        "anomaly_explanation",
        "resolution",
    )


def trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics scored, explained, tagged '60min' and ranked within each second."""
    return rank_anomalies(spark, tables_dir)
