"""Storms: detections joined by nearness in space and time.

Two detections are linked when they lie close enough on the sphere and in time; a
storm is everything connected by links. Detections fall into cells so small that
all members of a cell are linked to each other, so the search works on cells, not on
detections: a place with millions of them is one row. Cells are cubes around the
earth's centre, so neither the poles nor longitude 180 need special care.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..session import ensure_checkpoint_dir
from .components import components
from .similarity import split_hot_join

AXES = ("x", "y", "z")
CELL = ("ct", "cx", "cy", "cz")


def _gap(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """How far two ranges lie apart, 0 when they meet."""
    return F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0))


def _in_cells(detections: DataFrame, side: float, seconds: int) -> DataFrame:
    """Detections with their place as a unit vector, their time in seconds and their cell."""
    x, y, z = geo.unit_vector(F.col("lat"), F.col("lon"))
    points = detections.select("lat", "lon", "size", F.unix_seconds("ts").alias("t"), x.alias("x"), y.alias("y"), z.alias("z"))
    return points.withColumn("cell", F.struct(
        F.floor(F.col("t") / seconds).alias("ct"), *[F.floor(F.col(a) / side).cast("int").alias(f"c{a}") for a in AXES]))


def _cells(points: DataFrame) -> DataFrame:
    """One row per occupied cell: its sums, the box around its members, and the outermost of them."""
    point = F.struct("lat", "lon", "t")
    ends = [end(point, a) for a in (*AXES, "t") for end in (F.min_by, F.max_by)]
    return points.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("size").alias("max_size"),
        *[F.sum(a).alias(f"s{a}") for a in AXES],
        *[end(a).alias(f"{name}_{a}") for a in (*AXES, "t") for name, end in (("low", F.min), ("high", F.max))],
        F.array_distinct(F.array(*ends)).alias("outer"))


def _neighbours(cells: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs of occupied cells whose boxes come within ``reach``, each pair once."""
    steps = math.ceil(reach / side)
    moves = [m for m in itertools.product((0, 1), *[range(-steps, steps + 1)] * 3) if m > (0, 0, 0, 0)]
    listed = ", ".join("named_struct(" + ", ".join(f"'{c}', {v}" for v, c in zip(m, CELL)) + ")" for m in moves)
    moved = cells.select("*", F.expr(f"explode(array({listed})) AS move"))
    other = F.struct(*[(F.col(f"cell.{c}") + F.col(f"move.{c}")).alias(c) for c in CELL])

    def low(axis: str) -> Column:
        return (F.col(f"cell.c{axis}") + F.col(f"move.c{axis}")) * F.lit(side)

    # A cell out of reach of this one's members is left out before the join.
    apart = sum(F.pow(_gap(F.col(f"low_{a}"), F.col(f"high_{a}"), low(a), low(a) + side), 2) for a in AXES)
    near = moved.where(apart <= reach ** 2).select(F.col("cell").alias("a"), other.alias("b"), *_renamed("a"))
    pairs = near.join(cells.select(F.col("cell").alias("b"), *_renamed("b")), "b")
    boxes = sum(F.pow(_gap(*[F.col(f"{side_}_{end}_{axis}") for side_ in "ab" for end in ("low", "high")]), 2) for axis in AXES)
    return pairs.where(boxes <= reach ** 2)


def _renamed(prefix: str) -> list[Column]:
    ends = [f"{end}_{axis}" for axis in (*AXES, "t") for end in ("low", "high")]
    return [F.col(c).alias(f"{prefix}_{c}") for c in (*ends, "outer")]


def storms(detections: DataFrame, max_km: float = 50.0, max_minutes: int = 60) -> DataFrame:
    """``started_at, ended_at, n, lat, lon, max_size`` of every storm in ``ts, lat, lon, size`` rows.

    Detections at most ``max_km`` and ``max_minutes`` apart are linked, both limits included.
    Neighbouring cells are first compared by their outermost members, which settles nearly all of
    them; only pairs of cells that are then still in different storms have all members within
    reach of each other compared. Rows without a time or place belong to no storm."""
    ensure_checkpoint_dir(detections.sparkSession)
    seconds = max_minutes * 60
    reach = 2 * math.sin(max_km / (2 * geo.EARTH_RADIUS_KM)) * (1 + 1e-9)
    side = reach / math.sqrt(3) * 0.999
    placed = detections.where("ts is not null and lat is not null and lon is not null")
    points = _in_cells(placed, side, seconds)
    cells = _cells(points).checkpoint()

    def linked(p: Column, q: Column) -> Column:
        return ((F.abs(p["t"] - q["t"]) <= seconds)
                & (geo.great_circle(p["lat"], p["lon"], q["lat"], q["lon"]) <= max_km))

    pairs = _neighbours(cells, side, reach).where(_gap(F.col("a_low_t"), F.col("a_high_t"), F.col("b_low_t"), F.col("b_high_t")) <= seconds)
    surely = F.exists("a_outer", lambda p: F.exists("b_outer", lambda q: linked(p, q)))
    pairs = pairs.select("a", "b", surely.alias("surely"), *[F.col(f"{s}_{e}_{x}") for s in "ab" for x in (*AXES, "t") for e in ("low", "high")]).checkpoint()
    links = pairs.where("surely").select("a", "b")
    storm_of = components(links)
    open_pairs = _still_apart(pairs.where("not surely"), storm_of).checkpoint()
    if not open_pairs.isEmpty():
        late = _compare_members(points, open_pairs, seconds, reach, linked)
        storm_of = components(links.unionByName(late))
    named = cells.join(storm_of.withColumnRenamed("node", "cell"), "cell", "left")
    whole = named.groupBy(F.coalesce("component", "cell").alias("storm")).agg(
        F.min("low_t").alias("t0"), F.max("high_t").alias("t1"), F.sum("n").alias("n"),
        *[F.sum(f"s{a}").alias(a) for a in AXES], F.max("max_size").alias("max_size"))
    return whole.select(F.timestamp_seconds("t0").alias("started_at"), F.timestamp_seconds("t1").alias("ended_at"), "n",
                        geo.lat_from_vector(F.col("x"), F.col("y"), F.col("z")).alias("lat"),
                        geo.lon_from_vector(F.col("x"), F.col("y")).alias("lon"), "max_size")


def _still_apart(pairs: DataFrame, storm_of: DataFrame) -> DataFrame:
    """Pairs of cells that no chain of links joins so far."""
    for side in "ab":
        pairs = pairs.join(storm_of.select(F.col("node").alias(side), F.col("component").alias(f"storm_{side}")), side, "left")
    return pairs.where(F.coalesce("storm_a", "a") != F.coalesce("storm_b", "b")).drop("storm_a", "storm_b", "surely")


def _compare_members(points: DataFrame, pairs: DataFrame, seconds: int, reach: float,
                     linked: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs of cells with two linked members, by comparing those within reach of the other cell's box."""
    points = points.drop("size").distinct()

    def members(own: str, other: str) -> DataFrame:
        apart = sum(F.pow(_gap(F.col(a), F.col(a), F.col(f"{other}_low_{a}"), F.col(f"{other}_high_{a}")), 2) for a in AXES)
        late = _gap(F.col("t"), F.col("t"), F.col(f"{other}_low_t"), F.col(f"{other}_high_t"))
        return (points.join(pairs.withColumn("cell", F.col(own)), "cell").where((apart <= reach ** 2) & (late <= seconds))
                      .select(F.struct("a", "b").alias("pair"), F.struct("lat", "lon", "t").alias(f"of_{own}")))

    met = split_hot_join(members("a", "b"), members("b", "a"), "pair", "of_a")
    return met.where(linked(F.col("of_a"), F.col("of_b"))).select("pair.a", "pair.b").distinct()
