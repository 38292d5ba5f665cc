"""Odd but allowed inputs keep their exact values. All records are made up for the tests."""

import datetime

from tallyframe.operators import etl, graph, relational, weblogs
from tallyframe.plans import etl_jobs
from tallyframe.sources import sinks


def test_key_value_text_keeps_every_character_but_line_feeds(spark, tmp_path):
    keys = ["a\rb", "a\u0085b", "a b", "a\tb", ""]
    path = str(tmp_path / "out")
    sinks.sink_key_value_text(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int"), path, "k", "v")
    got = {r["k"]: r["v"] for r in sinks.read_key_value_text(spark, path, "k", "v", "int").collect()}
    assert got == {k: i for i, k in enumerate(keys)}


def test_device_fields_may_hold_commas(spark, tmp_path):
    line = "|".join(["2024-03-01:10:00:00", "Acme, Inc Note", "x", "dev2", *["0"] * 8, "40.5", "-7.25"])
    rows = [("d", line), ("d", line.replace("40.5", "NaN")), ("d", line.replace("40.5", "40.25f"))]
    spark.createDataFrame(rows, "file string, line string").write.parquet(str(tmp_path / "device_lines.parquet"))
    got = [tuple(r) for r in etl_jobs.device_status_etl_job(spark, str(tmp_path)).collect()]
    assert got == [(40.5, -7.25, "2024-03-01:10:00:00", "Acme,", "Inc", "x")]


def test_empty_activation_elements_swallow_no_neighbour(spark):
    full = '<activation timestamp="1" type="t"><account-number>{}</account-number><model>m</model></activation>'
    empty = '<activation timestamp="2" type="e"/>'
    content = "<activations>" + empty + full.format("01") + empty + full.format("02") + empty + "</activations>"
    rows = etl.activation_records(spark.createDataFrame([("f", content)], "file string, content string")).collect()
    assert [r["account_number"] for r in rows] == [None, "01", None, "02", None]


def test_samples_do_not_depend_on_the_split(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) line")
    for draw in (lambda d: relational.sample_exact(d, 50, 7), lambda d: relational.sample_fraction(d, 0.1, 7)):
        one, other = (sorted(r["line"] for r in draw(rows.repartition(n)).collect()) for n in (1, 7))
        assert one == other and len(one) >= 50
    assert 400 < relational.sample_fraction(rows, 0.1, 7).count() < 600


def test_a_graph_without_links_has_no_ranks(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert graph.pagerank_stochastic(none, iterations=2).count() == 0
    assert graph.transition_matrix(none).count() == 0


def test_request_of_new_year_in_the_file_of_the_day_before_is_not_late(spark):
    line = '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 1'
    logs = spark.createDataFrame([("w/access-12-31.log", line), ("w/access-01-03.log", line)], "file string, line string")
    got = [(r["file_day"], r["days_late"]) for r in weblogs.late_lines(logs).collect()]
    assert got == [(datetime.date(2024, 1, 3), 2)]
