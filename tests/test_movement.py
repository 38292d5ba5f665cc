"""Storms, visits, journeys and click depths against plain-Python versions. All rows are made up for the tests."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import etl, graph, storms, visits
from tallyframe.functions.parse import utc_timestamp

START = datetime.datetime(2024, 3, 1)


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def storms_by_comparing_all(points, max_km=50, max_seconds=3600):
    """Sizes and time spans of the groups, found by comparing every two detections."""
    group = list(range(len(points)))

    def root(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, a in enumerate(points):
        for j, b in enumerate(points[:i]):
            if abs((a[0] - b[0]).total_seconds()) <= max_seconds and km(a, b) <= max_km:
                group[root(i)] = root(j)
    found = {}
    for i, p in enumerate(points):
        found.setdefault(root(i), []).append(p)
    return sorted((min(p[0] for p in ps), max(p[0] for p in ps), len(ps), max((p[3] for p in ps if p[3]), default=None))
                  for ps in found.values())


def found_storms(spark, points, **limits):
    df = spark.createDataFrame(points, "ts timestamp, lat double, lon double, size double").repartition(3)
    return storms.storms(df, **limits).collect()


def key_of(rows):
    return sorted((r["started_at"], r["ended_at"], r["n"], r["max_size"]) for r in rows)


@pytest.mark.parametrize("middle, spread", [((40.0, -95.0), 1.6), ((51.0, 180.0), 1.6), ((89.9, 10.0), 1.0)])
def test_storms_equal_a_comparison_of_all_pairs(spark, middle, spread):
    rng = random.Random(str(middle))
    points = [(START + datetime.timedelta(seconds=rng.randrange(6 * 3600)), middle[0] + rng.uniform(-spread, spread),
               (middle[1] + rng.uniform(-spread, spread) + 180) % 360 - 180, rng.choice([None, 1.0, 2.5])) for _ in range(260)]
    points += points[:5]
    assert key_of(found_storms(spark, points)) == storms_by_comparing_all(points)


def test_dense_cells_whose_outermost_members_are_not_the_nearest(spark):
    # Two crowded places 55 km apart; one detection inside the first one's box comes within reach of the second.
    rng = random.Random(5)
    west = [(START, 40 + rng.uniform(-.09, .09), -95 + rng.uniform(-.09, .09), 1.0) for _ in range(60)]
    east = [(START, 40 + rng.uniform(-.09, .09), -94.35 + rng.uniform(-.09, .09), 1.0) for _ in range(60)]
    for points in (west + east, west[:1] + east[:1]):
        assert key_of(found_storms(spark, points)) == storms_by_comparing_all(points)
    for limit in (30.0, 42.0, 44.0, 46.0):
        assert key_of(found_storms(spark, west + east, max_km=limit)) == storms_by_comparing_all(west + east, max_km=limit)


def test_storm_limits_are_included_and_the_date_line_is_no_border(spark):
    hour = datetime.timedelta(hours=1)
    points = [(START, 10.0, 179.9, 1.0), (START + hour, 10.0, -179.9, None), (START + 2 * hour + datetime.timedelta(seconds=1), 10.0, 180.0, 3.0)]
    rows = sorted(found_storms(spark, points), key=lambda r: r["started_at"])
    assert [(r["n"], r["max_size"]) for r in rows] == [(2, 1.0), (1, 3.0)]
    assert abs(abs(rows[0]["lon"]) - 180) < 1e-6 and rows[0]["lat"] == pytest.approx(10.0, abs=1e-4)
    assert found_storms(spark, [(None, 1.0, 1.0, 1.0)]) == []


def test_detections_need_a_valid_time(spark):
    texts = ["20240301235959", "20240230000000", "20240301240000", "2024030123595", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(utc_timestamp(F.col("t"))).collect()]
    assert got == [datetime.datetime(2024, 3, 1, 23, 59, 59), None, None, None, None]


def at(minutes):
    return START + datetime.timedelta(minutes=minutes)


def test_visits_end_after_thirty_idle_minutes(spark):
    rows = [("a", at(0), "/b", 5), ("a", at(0), "/a", 5), ("a", at(30), "/z", None), ("a", at(30), "/y", 1), ("a", at(60.5), None, 7),
            ("a", at(200), None, None), ("b", at(1), "/b", 2), (None, at(1), "/b", 2), ("b", None, "/b", 2)]
    df = spark.createDataFrame(rows, "visitor string, ts timestamp, path string, size bigint")
    got = sorted(tuple(r) for r in visits.sessions(df).collect())
    assert got == [("a", at(0), at(30), 4, 4, 11, "/a", "/y"), ("a", at(60.5), at(60.5), 1, 0, 7, None, None),
                   ("a", at(200), at(200), 1, 0, 0, None, None), ("b", at(1), at(1), 1, 1, 2, "/b", "/b")]


def test_tracks_cross_midnight_and_ignore_repeats(spark):
    rows = [("d", at(1430), 10.0, 10.0), ("d", at(1450), 10.0, 11.0), ("d", at(1450), 10.0, 11.0), ("d", at(9000), 12.0, 11.0),
            ("e", at(5), 1.0, 1.0), ("e", at(5), 1.0, 1.0), ("f", None, 1.0, 1.0)]
    got = {r["device_id"]: r for r in visits.tracks(spark.createDataFrame(rows, "device_id string, ts timestamp, lat double, lon double")).collect()}
    assert set(got) == {"d", "e"} and (got["e"]["n_reports"], got["e"]["distance_km"]) == (1, 0.0)
    path = km((0, 10, 10), (0, 10, 11)) + km((0, 10, 11), (0, 12, 11))
    assert got["d"]["n_reports"] == 3 and got["d"]["distance_km"] == pytest.approx(path)
    assert (got["d"]["first_seen"], got["d"]["last_seen"]) == (at(1430), at(9000))


def test_click_depths_of_the_worked_case_and_a_long_chain(spark):
    def depths(links, start):
        rows = graph.click_depths(spark.createDataFrame(links, "src string, dst string"), start).collect()
        return {r["node"]: (r["clicks"], r["previous"]) for r in rows}
    links = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("e", "a"), ("a", "b"), ("a", "a")]
    assert depths(links, "a") == {"a": (0, None), "b": (1, "a"), "c": (1, "a"), "d": (2, "b"), "e": (None, None)}
    assert set(depths(links, "nowhere").values()) == {(None, None)}
    chain = [(f"{i:02}", f"{i + 1:02}") for i in range(20)]
    assert depths(chain, "00")["20"] == (20, "19")


def test_links_of_a_hub_in_parts_give_the_same_pages(spark):
    links = spark.createDataFrame([("hub", f"p{i}") for i in range(40)] + [("p1", "hub"), ("p2", "p3")], "src string, dst string")
    pages = spark.createDataFrame([("hub", 1.0), ("p2", 2.0), ("nowhere", 3.0)], "node string, rank double")
    whole, parts = (graph.place_links(links, n) for n in (100, 7))
    assert whole.hubs is None and parts.hubs.count() == 1
    got = [sorted(tuple(r) for r in p.from_pages(pages).select("src", "dst", "rank", "w").collect()) for p in (whole, parts)]
    assert got[0] == got[1] and len(got[0]) == 41


def test_hail_sizes_that_are_no_number(spark):
    line = "20240301000000,-95,40,R,C,1,2,100,90,{}"
    rows = etl.hail_detections(spark.createDataFrame([(line.format(v),) for v in ("1.5", "big", "-999")], "line string")).collect()
    assert [r["size"] for r in rows] == [1.5, None]


def test_page_views_lead_on_within_a_visit(spark):
    rows = [("a", at(0), "/1.html"), ("a", at(0), "/1.html"), ("a", at(1), "/x.css"), ("a", at(29), "/2.html"), ("a", at(55), "/y.css"),
            ("a", at(80), "/1.html"), ("a", at(120), "/1.html"), ("b", at(5), "/1.html"), ("b", at(5), "/0.html"), ("b", None, "/0.html")]
    got = {tuple(r)[:2]: (r["n"], r["share"]) for r in visits.page_flow(spark.createDataFrame(rows, "visitor string, ts timestamp, path string")).collect()}
    assert got == {("/1.html", "/2.html"): (1, .25), ("/1.html", None): (3, .75), ("/2.html", "/1.html"): (1, 1.0), ("/0.html", "/1.html"): (1, 1.0)}


def test_cohorts_begin_on_monday(spark):
    monday = datetime.datetime(2024, 3, 4)
    rows = [("a", monday), ("a", monday), ("a", monday + datetime.timedelta(days=20)), ("b", monday + datetime.timedelta(days=6)),
            ("c", monday - datetime.timedelta(seconds=1)), (None, monday)]
    got = sorted(tuple(r) for r in visits.retention(spark.createDataFrame(rows, "visitor string, ts timestamp")).collect())
    assert got == [(datetime.date(2024, 2, 26), 0, 1, 1, 1.0), (monday.date(), 0, 2, 2, 1.0), (monday.date(), 2, 2, 1, .5)]


def test_bursts_of_the_worked_case_and_across_hours(spark):
    rows = [("a", at(s / 60)) for s in (0, 30, 59, 60, 89)] + [("b", at(s / 60)) for s in (5, 3570, 3590, 3600, 3629, 3630)] + [("c", None)]
    got = {r["ip"]: tuple(r)[1:] for r in visits.bursts(spark.createDataFrame(rows, "ip string, ts timestamp")).collect()}
    assert got == {"a": (5, 4, at(.5)), "b": (6, 4, at(3570 / 60))}
