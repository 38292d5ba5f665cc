"""Geographic points: distances, nearest centroids, centroids and k-means.

Centroid sets are models of at most a few thousand rows. They are carried into
each task as a literal array column, so assigning points never shuffles them;
each k-means round is one scan of the cached points and one aggregate whose
few rows (one per cluster) come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.parse import strict_decimal
from ..session import ensure_checkpoint_dir

MAX_CENTROIDS = 10_000


def centroid_array(centroids: list[tuple[int, float, float]]) -> Column:
    """Literal ``array<struct<cluster_id, lat, lon>>`` of a small centroid list."""
    if len(centroids) > MAX_CENTROIDS:
        raise ValueError(f"at most {MAX_CENTROIDS} centroids can be carried into tasks")
    return F.array(*[F.struct(F.lit(int(i)).alias("cluster_id"), F.lit(float(la)).alias("lat"),
                              F.lit(float(lo)).alias("lon")) for i, la, lo in centroids])


def nearest_of(arr: Column, lat: Column, lon: Column, measure: str) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centroid; the lowest id wins a tie."""
    return F.array_min(F.transform(arr, lambda c: F.struct(
        geo.distance(measure, lat, lon, c["lat"], c["lon"]).alias("distance"),
        c["cluster_id"].alias("cluster_id"))))


def nearest_centroid(points: DataFrame, centroids: list[tuple[int, float, float]],
                     measure: str = "great_circle") -> DataFrame:
    """Adds ``cluster_id`` and ``distance`` of each point's nearest centroid."""
    best = nearest_of(centroid_array(centroids), F.col("lat"), F.col("lon"), measure)
    return points.withColumn("__best", best).select(
        "*", F.col("__best.cluster_id").cast("int").alias("cluster_id"),
        F.col("__best.distance").alias("distance")).drop("__best")


POINT_LAYOUTS = {"comma": (",", 6), "tab": ("\t", 3), "space": (" ", None)}


def parse_points(lines: DataFrame, layout: str = "comma", line_col: str = "line") -> DataFrame:
    """``lat, lon`` from fields 0 and 1 of point lines.

    Layouts: ``comma`` needs exactly 6 comma-separated fields, ``tab`` exactly
    3 tab-separated fields, ``space`` any number of space-separated fields.
    Lines whose coordinates do not parse are dropped."""
    if layout not in POINT_LAYOUTS:
        raise ValueError(f"unknown point layout {layout!r}; use one of {sorted(POINT_LAYOUTS)}")
    sep, n = POINT_LAYOUTS[layout]
    f = F.split(F.col(line_col), "\\Q" + sep + "\\E")
    rows = lines if n is None else lines.where(F.size(f) == n)
    pts = rows.select(strict_decimal(F.get(f, 0)).alias("lat"), strict_decimal(F.get(f, 1)).alias("lon"))
    return pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def distances_to_site(points: DataFrame, lat: float, lon: float) -> DataFrame:
    """Adds the three distances from a fixed site."""
    la, lo = F.lit(float(lat)), F.lit(float(lon))
    return points.select(
        "lat", "lon",
        geo.great_circle(F.col("lat"), F.col("lon"), la, lo).alias("great_circle_km"),
        geo.chord(F.col("lat"), F.col("lon"), la, lo).alias("chord"),
        geo.planar(F.col("lat"), F.col("lon"), la, lo).alias("planar_deg"))


def cluster_radius(assigned: DataFrame, centroids: list[tuple[int, float, float]]) -> DataFrame:
    """Each assigned point with its cluster's centroid and radius (largest distance)."""
    radius = assigned.groupBy("cluster_id").agg(F.max("distance").alias("radius"))
    cents = radius.sparkSession.createDataFrame(
        [(int(i), float(a), float(b)) for i, a, b in centroids],
        "cluster_id int, centroid_lat double, centroid_lon double")
    small = F.broadcast(radius.join(F.broadcast(cents), "cluster_id"))
    return assigned.join(small, "cluster_id").select(
        "cluster_id", "centroid_lat", "centroid_lon", "radius", "distance", "lat", "lon")


def _vector_sums(df: DataFrame) -> list[Column]:
    x, y, z = geo.unit_vector(F.col("lat"), F.col("lon"))
    return [F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(z).alias("sz")]


def spherical_centroids(assigned: DataFrame, keys: tuple[str, ...] = ("cluster_id",)) -> DataFrame:
    """``keys…, lat, lon, n``: unit-vector sums converted back to degrees."""
    agg = assigned.groupBy(*keys).agg(*_vector_sums(assigned), F.count(F.lit(1)).alias("n"))
    return agg.select(*keys, geo.lat_from_vector(F.col("sx"), F.col("sy"), F.col("sz")).alias("lat"),
                      geo.lon_from_vector(F.col("sx"), F.col("sy")).alias("lon"), "n")


def planar_centroids(assigned: DataFrame, keys: tuple[str, ...] = ("cluster_id",)) -> DataFrame:
    """``keys…, lat, lon, n``: arithmetic mean of the degrees."""
    return assigned.groupBy(*keys).agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                       F.count(F.lit(1)).alias("n"))


def one_round_centroids(assigned: DataFrame) -> DataFrame:
    """Per cluster: ``n``, the spherical mean and the planar mean, in one aggregate."""
    agg = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *_vector_sums(assigned),
        F.avg("lat").alias("planar_lat"), F.avg("lon").alias("planar_lon"))
    return agg.select("cluster_id", "n",
                      geo.lat_from_vector(F.col("sx"), F.col("sy"), F.col("sz")).alias("sph_lat"),
                      geo.lon_from_vector(F.col("sx"), F.col("sy")).alias("sph_lon"),
                      "planar_lat", "planar_lon")


@dataclass
class KMeansFit:
    """Result of one k: the centroids used by the final assignment and how it stopped."""

    k: int
    centroids: list[tuple[int, float, float]]
    converged: bool = False
    rounds: int = 0
    history: list[float] = field(default_factory=list)


def initial_centroids(points: DataFrame, k_max: int, seed: int = 0) -> list[tuple[float, float]]:
    """``k_max`` distinct points chosen by a seeded hash, the same for every run."""
    picked = (points.select("lat", "lon").distinct()
                    .orderBy(F.xxhash64(F.lit(seed), "lat", "lon"), "lat", "lon")
                    .limit(k_max).collect())
    if len(picked) < k_max:
        raise ValueError(f"need {k_max} distinct points to start k-means, found {len(picked)}")
    return [(r["lat"], r["lon"]) for r in picked]


def kmeans_sweep(points: DataFrame, ks: list[int], measure: str = "great_circle", tol: float = 0.1,
                 max_iter: int = 100, seed: int = 0,
                 init: dict[int, list[tuple[float, float]]] | None = None) -> tuple[DataFrame, list[KMeansFit]]:
    """Lloyd's algorithm for every k in ``ks`` at once, with spherical centroids.

    Every round scans the cached points once for all unfinished k: each point
    goes to its nearest centroid (lowest id on ties), and each cluster's new
    centre is the spherical mean of its points; an empty cluster keeps its
    centre. A k stops when every centre moved less than ``tol`` (in the
    measure's unit) and reports the centres its last assignment used, or after
    ``max_iter`` rounds. Returns ``k, kind, cluster_id, lat, lon, distance``
    rows (``centroid`` and ``map``) and one fit per k. The report is
    checkpointed to the shared folder, which also releases the cached points."""
    geo.distance(measure, F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0))
    ensure_checkpoint_dir(points.sparkSession)
    place = [c.alias(name) for c, name in zip(_place(measure), "uvw")]
    x, y, z = geo.unit_vector(F.col("lat"), F.col("lon"))
    pts = points.select("lat", "lon", *place, x.alias("x"), y.alias("y"), z.alias("z")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if init is None:
            starts = initial_centroids(pts, max(ks), seed)
            init = {k: starts[:k] for k in ks}
        fits = {k: KMeansFit(k, [(i, la, lo) for i, (la, lo) in enumerate(init[k])]) for k in ks}
        active = set(ks)
        for _ in range(max_iter):
            if not active:
                break
            sums = _next_centroids(pts, [fits[k] for k in sorted(active)], measure).collect()
            moved: dict[int, dict[int, tuple[float, float]]] = {}
            for r in sums:
                moved.setdefault(r["k"], {})[r["cluster_id"]] = (r["lat"], r["lon"])
            for k in sorted(active):
                fit = fits[k]
                new = [(i, *moved.get(k, {}).get(i, (la, lo))) for i, la, lo in fit.centroids]
                shift = max(geo.distance_py(measure, a[1], a[2], b[1], b[2])
                            for a, b in zip(fit.centroids, new))
                fit.rounds += 1
                fit.history.append(shift)
                if shift < tol:
                    fit.converged = True
                    active.discard(k)
                else:
                    fit.centroids = new
        report = _cluster_report(pts, list(fits.values()), measure).checkpoint(eager=True)
        return report, [fits[k] for k in ks]
    finally:
        pts.unpersist()


def geo_kmeans(points: DataFrame, k: int, measure: str = "great_circle", tol: float = 0.1,
               max_iter: int = 100, init: list[tuple[float, float]] | None = None,
               seed: int = 0) -> tuple[DataFrame, KMeansFit]:
    """Lloyd's algorithm for one ``k``; see ``kmeans_sweep``."""
    report, fits = kmeans_sweep(points, [k], measure, tol, max_iter, seed, None if init is None else {k: init})
    return report, fits[0]


def _place(measure: str) -> tuple[Column, Column, Column]:
    """Coordinates whose straight-line distance orders points as ``measure`` does."""
    if measure == "planar":
        return F.col("lat"), F.col("lon"), F.lit(0.0)
    return geo.unit_vector(F.col("lat"), F.col("lon"))


def _next_centroids(pts: DataFrame, fits: list[KMeansFit], measure: str) -> DataFrame:
    """``k, cluster_id, lat, lon`` after one round.

    A round needs only the order of distances, which the cached coordinates give by
    subtraction and multiplication; the trigonometry is done once per point and run."""
    if sum(len(f.centroids) for f in fits) > MAX_CENTROIDS:
        raise ValueError(f"at most {MAX_CENTROIDS} centroids can be carried into tasks")
    places = {f.k: [(i, *geo.place_py(measure, la, lo)) for i, la, lo in f.centroids] for f in fits}
    model = F.create_map(*[v for k, rows in places.items() for v in (F.lit(k), F.array(*[
        F.struct(F.lit(i).alias("id"), F.lit(u).alias("u"), F.lit(v).alias("v"), F.lit(w).alias("w")) for i, u, v, w in rows]))])
    per_k = pts.select("u", "v", "w", "x", "y", "z", F.explode(F.array(*[F.lit(f.k) for f in fits])).alias("k"))

    def apart(c: Column) -> Column:
        gaps = [F.col(a) - c[a] for a in "uvw"]
        return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]

    best = F.array_min(F.transform(F.element_at(model, F.col("k")), lambda c: F.struct(apart(c).alias("d"), c["id"].alias("id"))))
    sums = (per_k.select("k", best["id"].alias("cluster_id"), "x", "y", "z").groupBy("k", "cluster_id")
                 .agg(F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum("z").alias("z")))
    return sums.select("k", "cluster_id", geo.lat_from_vector(F.col("x"), F.col("y"), F.col("z")).alias("lat"),
                       geo.lon_from_vector(F.col("x"), F.col("y")).alias("lon"))


def _assign(pts: DataFrame, fits: list[KMeansFit], measure: str) -> DataFrame:
    """Points paired with every fit's centroids, with ``cluster_id`` and ``distance``.

    The models (at most a few thousand centroids) travel inside the task as a
    literal map from k to its centroid array, so no broadcast job or shuffle
    of points is needed."""
    if sum(len(f.centroids) for f in fits) > MAX_CENTROIDS:
        raise ValueError(f"at most {MAX_CENTROIDS} centroids can be carried into tasks")
    model = F.create_map(*[x for f in fits for x in (F.lit(f.k), centroid_array(f.centroids))])
    per_k = pts.select("lat", "lon", F.explode(F.array(*[F.lit(f.k) for f in fits])).alias("k"))
    best = nearest_of(F.element_at(model, F.col("k")), F.col("lat"), F.col("lon"), measure)
    return per_k.withColumn("b", best).select(
        "k", "lat", "lon", F.col("b.cluster_id").cast("int").alias("cluster_id"),
        F.col("b.distance").alias("distance"))


def _cluster_report(pts: DataFrame, fits: list[KMeansFit], measure: str) -> DataFrame:
    maps = _assign(pts, fits, measure).select(
        F.col("k").cast("int").alias("k"), F.lit("map").alias("kind"), "cluster_id", "lat", "lon", "distance")
    rows = [(f.k, "centroid", int(i), float(la), float(lo), 0.0) for f in fits for i, la, lo in f.centroids]
    cents = pts.sparkSession.createDataFrame(
        rows, "k int, kind string, cluster_id int, lat double, lon double, distance double")
    return cents.unionByName(maps)


def cluster_counts(points: DataFrame, fits: list[KMeansFit]) -> DataFrame:
    """``k, centroids, mean_distance, silhouette, chosen``: how well each clustering suits ``points``.

    The silhouette of a point compares the distance to its own centroid with that to the nearest other one,
    and the clustering with the greatest mean (the smallest k on a tie) is chosen; a single cluster has none and is
    chosen only when it is alone. All clusterings are measured in one pass over the points."""
    figures = []
    for fit in fits:
        apart = F.array_sort(F.array(*[geo.great_circle(F.col("lat"), F.col("lon"), F.lit(float(la)), F.lit(float(lo)))
                                       for _, la, lo in fit.centroids]))
        own, other = F.get(apart, 0), F.get(apart, 1)
        figures += [F.avg(own).alias(f"mean_{fit.k}"), F.avg(F.when(other == 0, 0.0).otherwise((other - own) / other)).alias(f"fit_{fit.k}")]
    found = points.agg(*figures).first() if fits else None
    rated = {f.k: found[f"fit_{f.k}"] for f in fits if f.k > 1}
    best = min(rated, key=lambda k: (-rated[k], k)) if rated else 1
    rows = [(f.k, [(float(la), float(lo)) for _, la, lo in sorted(f.centroids)], found[f"mean_{f.k}"], rated.get(f.k), f.k == best) for f in fits]
    return points.sparkSession.createDataFrame(
        rows, "k int, centroids array<struct<lat:double,lon:double>>, mean_distance double, silhouette double, chosen boolean")
