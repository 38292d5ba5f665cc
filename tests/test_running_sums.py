"""Running sums stay right through replays and merges. All rows are made up for the tests."""

import datetime

from tallyframe.operators import weblogs
from tallyframe.streaming.sums import SumTable


def test_replayed_and_merged_batches_count_once(spark, tmp_path):
    table = SumTable(str(tmp_path / "t"), ("k",), "k string, n bigint", merge_every=3)
    assert table.current(spark).count() == 0
    want = {}
    for batch_id in range(8):
        rows = [("a", 1), (None, batch_id), (f"k{batch_id % 2}", 10)]
        for k, n in rows:
            want[k] = want.get(k, 0) + n
        for _ in range(1 + (batch_id in (2, 4, 7))):  # these batches arrive again, as after a crash before their commit
            table.add(spark.createDataFrame(rows, "k string, n bigint"), batch_id)
        assert {r["k"]: r["n"] for r in table.current(spark).collect()} == want


def test_traffic_of_lines_without_time_or_folder(spark):
    hit = '192.0.2.1 - - [01/Mar/2024:10:59:59 {}] "GET / HTTP/1.1" {} {}'
    rows = [("w/web1/a.log", hit.format("+0000", 200, 5)), ("w/web1/b.log", hit.format("+0100", 404, "-")),
            ("web1/a.log", hit.format("+0000", 500, 7)), ("a.log", "cut"), ("a.log", None)]
    got = {(r["server"], r["hour"]): tuple(r)[2:] for r in weblogs.server_traffic(spark.createDataFrame(rows, "file string, line string")).collect()}
    hour = datetime.datetime(2024, 3, 1, 9)
    assert got == {("web1", hour.replace(hour=10)): (2, 1, 12), ("web1", hour): (1, 1, 0), (None, None): (2, 0, 0)}


def test_a_count_without_keys_and_an_empty_source(spark, tmp_path):
    table = SumTable(str(tmp_path / "t"), (), "n bigint", merge_every=2)
    for batch_id, n in enumerate((3, 4, 5)):
        table.add(spark.createDataFrame([(n,)], "n bigint"), batch_id)
    assert [r["n"] for r in table.current(spark).collect()] == [12]
