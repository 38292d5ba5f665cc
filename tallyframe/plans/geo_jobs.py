"""Geographic jobs over severe hail points and cleaned device locations."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo
from ..operators.relational import sample_exact
from ..session import fresh_path
from ..sources import sinks
from .etl_jobs import hail_severe_points, read_device_status, write_device_status

# Fixed reference clusters (id, lat, lon) over the central United States and
# both sides of the antimeridian near the Aleutians.
FIXED_CENTROIDS = [(0, 35.0, -97.0), (1, 40.0, -95.0), (2, 44.0, -92.0),
                   (3, 52.0, -177.0), (4, 52.0, 179.0)]
# The site distances are measured from (lat, lon).
SITE = (35.2, -97.4)
SAMPLE_SEED = 7
KMEANS_SEED = 11


def sample_exact_points(spark: SparkSession, base_dir: str, n: int = 50,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` severe hail points without replacement, reproducibly."""
    return sample_exact(hail_severe_points(spark, base_dir), n, seed)


def nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each severe hail point with its nearest fixed centroid by great-circle distance."""
    pts = hail_severe_points(spark, base_dir)
    return geo.nearest_centroid(pts, FIXED_CENTROIDS, "great_circle").select(
        "lat", "lon", "cluster_id", "distance")


def cluster_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each point's distance to its fixed centroid beside the cluster's radius."""
    return geo.cluster_radius(nearest_centroid(spark, base_dir), FIXED_CENTROIDS)


def one_round_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spherical and planar centres of the points assigned to each fixed centroid."""
    return geo.one_round_centroids(nearest_centroid(spark, base_dir))


def hail_distance_to_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of every severe hail point from the site under all three measures."""
    return geo.distances_to_site(hail_severe_points(spark, base_dir), *SITE)


def _write_status(spark: SparkSession, path: str, measure: str, fits: list[geo.KMeansFit]) -> None:
    status = [{"measure": measure, "k": f.k, "converged": f.converged, "rounds": f.rounds,
               "last_shift": f.history[-1] if f.history else None} for f in fits]
    spark.createDataFrame([(json.dumps(s),) for s in status], "value string") \
         .coalesce(1).write.mode("errorifexists").text(f"{path}/status")


def hail_kmeans_sweep_job(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (1, 2, 3, 4, 5),
                          measure: str = "great_circle", tol: float = 0.1, max_iter: int = 100) -> DataFrame:
    """k-means on the sphere for every k in ``ks``; writes one CSV folder per
    measure and k, plus a status file telling per k whether it converged and
    after how many rounds."""
    pts = hail_severe_points(spark, base_dir)
    report, fits = geo.kmeans_sweep(pts, list(ks), measure, tol, max_iter, seed=KMEANS_SEED)
    path = fresh_path(spark, "hail_kmeans")
    sinks.sink_cluster_results(report.withColumn("measure", F.lit(measure)), f"{path}/report")
    _write_status(spark, path, measure, fits)
    return report


def device_kmeans_job(spark: SparkSession, base_dir: str, k: int = 5, tol: float = 0.1,
                      max_iter: int = 100) -> DataFrame:
    """Five clusters of cleaned device locations by planar distance; the points
    are the cleaning job's written output read back. Writes centroids and point
    assignments as ``cluster,lat,lon`` text."""
    pts = read_device_status(spark, write_device_status(spark, base_dir)).select("lat", "lon") \
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    report, fits = geo.kmeans_sweep(pts, [k], "planar", tol, max_iter, seed=KMEANS_SEED)
    path = fresh_path(spark, "device_kmeans")
    rows = report.select("kind", "cluster_id", "lat", "lon", "distance")
    sinks.sink_delimited_text(rows.where(F.col("kind") == "centroid").select("cluster_id", "lat", "lon"),
                              f"{path}/centroids")
    sinks.sink_delimited_text(rows.where(F.col("kind") == "map").select("cluster_id", "lat", "lon"),
                              f"{path}/points")
    _write_status(spark, path, "planar", fits)
    return rows


def hail_cluster_count_job(spark: SparkSession, base_dir: str, k_max: int = 5) -> DataFrame:
    """How well each number of clusters, up to ``k_max``, suits the severe hail points, and which suits best."""
    pts = hail_severe_points(spark, base_dir)
    ks = list(range(1, pts.distinct().limit(k_max).count() + 1))
    fits = geo.kmeans_sweep(pts, ks, "great_circle", seed=KMEANS_SEED)[1] if ks else []
    return geo.cluster_counts(pts, fits)
