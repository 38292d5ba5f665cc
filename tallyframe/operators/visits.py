"""Visits and journeys: what one visitor or device did, in order of time.

A busy visitor or device may own a large share of all rows, so no window runs over raw
rows of one key alone. Rows are first brought together per key and stretch of time; only
those few summaries are then followed through the key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo
from ..session import ensure_checkpoint_dir


def sessions(requests: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Visits in ``visitor, ts, path, size`` rows: a request more than ``idle_minutes`` after the last begins a new one.

    Returns ``visitor, started_at, ended_at, n_requests, n_paths, bytes, entry_path, exit_path``.
    Two requests in one slot of ``idle_minutes`` always belong to one visit, so requests are summed per
    slot and path before anything is ordered, and gaps are sought between slots only. Entry and exit are
    the paths of the first and last request that has one, the smallest on equal times. Rows without a
    visitor or time belong to no visit."""
    ensure_checkpoint_dir(requests.sparkSession)
    idle = idle_minutes * 60 * 1_000_000
    time = F.unix_micros("ts")
    by_path = (requests.where("visitor is not null and ts is not null")
               .groupBy("visitor", F.floor(time / idle).alias("slot"), "path")
               .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).checkpoint())
    paths = (by_path.join(_visit_of_slots(by_path, idle), ["visitor", "slot"]).groupBy("visitor", "begin", "path")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes")))
    named = F.col("path").isNotNull()
    return paths.groupBy("visitor", "begin").agg(
        F.max("last").alias("end"), F.sum("n").alias("n_requests"), F.count("path").alias("n_paths"), F.sum("bytes").alias("bytes"),
        F.min(F.when(named, F.struct("first", "path"))).alias("entry"),
        F.min(F.when(named, F.struct((-F.col("last")).alias("back"), "path"))).alias("exit"),
    ).select("visitor", F.timestamp_micros("begin").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
             "n_requests", "n_paths", "bytes", F.col("entry.path").alias("entry_path"), F.col("exit.path").alias("exit_path"))


def _visit_of_slots(summaries: DataFrame, idle: int) -> DataFrame:
    """``visitor, slot, begin``: the start of the visit that each slot of ``idle`` microseconds belongs to."""
    slots = summaries.groupBy("visitor", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    history = Window.partitionBy("visitor").orderBy("slot")
    rested = F.col("first") - F.lag("last").over(history) > idle
    begins = slots.withColumn("begin", F.when(F.coalesce(rested, F.lit(True)), F.col("first")))
    return begins.select("visitor", "slot", F.last("begin", ignorenulls=True).over(history).alias("begin"))


def page_flow(requests: DataFrame, needle: str = "html", idle_minutes: int = 30) -> DataFrame:
    """``page, next_page, n, share``: which page visitors open next in the same visit, null where the visit's views end.

    A page view is a request whose path contains ``needle``; views of one visitor with equal time and path
    count once, and other requests only keep a visit alive. Steps are counted within each slot of
    ``idle_minutes``, then each slot's last view is joined to the first of the next slot with one."""
    ensure_checkpoint_dir(requests.sparkSession)
    idle = idle_minutes * 60 * 1_000_000
    time = F.unix_micros("ts")
    page = F.when(F.col("path").contains(needle), F.col("path"))
    seen = (requests.where("visitor is not null and ts is not null")
            .select("visitor", F.floor(time / idle).alias("slot"), page.alias("page"), time.alias("t"))
            .groupBy("visitor", "slot", "page", F.when(F.col("page").isNotNull(), F.col("t")).alias("at"))
            .agg(F.min("t").alias("first"), F.max("t").alias("last")).checkpoint())
    views = seen.where("page is not null")
    within = Window.partitionBy("visitor", "slot").orderBy("at", "page")
    steps = views.select("page", F.lead("page").over(within).alias("next_page")).where("next_page is not null")
    view = F.struct("at", "page")
    ends = (views.groupBy("visitor", "slot").agg(F.min(view).alias("opening"), F.max(view).alias("closing"))
                 .join(_visit_of_slots(seen, idle), ["visitor", "slot"]))
    through = Window.partitionBy("visitor", "begin").orderBy("slot")
    across = ends.select(F.col("closing.page").alias("page"), F.lead("opening.page").over(through).alias("next_page"))
    counts = (steps.unionByName(across).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("page").agg(F.sum("n").alias("total"))
    return counts.join(totals, "page").select("page", "next_page", "n", (F.col("n") / F.col("total")).alias("share"))


def retention(requests: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, n_visitors, n_active, retention`` of ``visitor, ts`` rows.

    Visitors belong to the week (from Monday, UTC) they were first seen in; each week in which any of them came
    back has a row. A visitor's requests are reduced to weeks before anything else."""
    # Day 0 of the epoch was a Thursday, so weeks from Monday begin three days before it.
    week = F.floor((F.unix_seconds("ts") + 3 * 86_400) / (7 * 86_400))
    weeks = requests.where("visitor is not null and ts is not null").select("visitor", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("visitor"))
    active = weeks.select("week", first.alias("cohort")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("n_active"))
    own = F.max(F.when(F.col("week") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("n_visitors", own).select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"), "n_visitors", "n_active",
        (F.col("n_active") / F.col("n_visitors")).alias("retention"))


def bursts(requests: DataFrame, key: str = "ip", seconds: int = 60) -> DataFrame:
    """``key, n_requests, peak, peak_at``: the most requests within any ``seconds``, and the earliest start of such a span.

    Spans begin at a request and exclude their end. Requests of one moment are counted together first, then each
    stretch of an hour is searched by itself, with the first moments of the next as a look ahead."""
    span, stretch = seconds * 1_000_000, max(3600, seconds) * 1_000_000
    moments = (requests.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
                       .groupBy(key, F.unix_micros("ts").alias("t")).agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("t") / stretch)
    # A moment is also seen by the stretch before when a span from there can reach it.
    spread = moments.withColumn("part", F.explode(F.array_distinct(F.array(own, F.floor((F.col("t") - span + 1) / stretch)))))
    ahead = Window.partitionBy(key, "part").orderBy("t").rangeBetween(0, span - 1)
    counted = spread.withColumn("peak", F.sum("n").over(ahead)).where(F.col("part") == own)
    best = counted.groupBy(key).agg(F.sum("n").alias("n_requests"), F.min(F.struct((-F.col("peak")).alias("less"), "t")).alias("best"))
    return best.select(key, "n_requests", (-F.col("best.less")).alias("peak"), F.timestamp_micros("best.t").alias("peak_at"))


def tracks(reports: DataFrame) -> DataFrame:
    """``device_id, first_seen, last_seen, n_reports, distance_km`` of ``device_id, ts, lat, lon`` rows.

    Reports are taken by time, then place; the distance is the sum of the great-circle steps between
    neighbours, 0.0 for a single report. Repeats of a report count once. Steps are summed per device and
    day, then the days are joined end to start. Rows without a time are left out."""
    here = F.struct("ts", "lat", "lon")
    day = F.floor(F.unix_seconds("ts") / 86_400)
    within = Window.partitionBy("device_id", "day").orderBy("ts", "lat", "lon")
    steps = (reports.where("ts is not null").select("device_id", "ts", "lat", "lon", day.alias("day"))
                    .withColumn("before", F.lag(here).over(within)))
    days = steps.groupBy("device_id", "day").agg(
        F.min(here).alias("first"), F.max(here).alias("last"),
        F.count_if(F.col("before").isNull() | (F.col("before") != here)).alias("n"),
        F.sum(F.coalesce(_step_km("before", "lat", "lon"), F.lit(0.0))).alias("km"))
    through = Window.partitionBy("device_id").orderBy("day")
    joined = days.withColumn("before", F.lag("last").over(through))
    overnight = F.coalesce(_step_km("before", "first.lat", "first.lon"), F.lit(0.0))
    return joined.groupBy("device_id").agg(
        F.min("first.ts").alias("first_seen"), F.max("last.ts").alias("last_seen"),
        F.sum("n").alias("n_reports"), F.sum(F.col("km") + overnight).alias("distance_km"))


def _step_km(before: str, lat: str, lon: str):
    return geo.great_circle(F.col(f"{before}.lat"), F.col(f"{before}.lon"), F.col(lat), F.col(lon))
