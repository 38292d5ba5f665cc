"""Readers and sinks make round trips through real files in a fresh folder.

All file contents below are made up for the tests.
"""

from pyspark.sql import functions as F

from tallyframe.operators import etl, geo, ratings, text
from tallyframe.sources import files, sinks


def write(path, name, content):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(content)


def test_text_and_keyed_lines(spark, tmp_path):
    write(tmp_path / "works", "hamlet", "282\thave heaven and earth\n133\tthere are more things\nno tab\n")
    lines = files.scan_text_lines(spark, str(tmp_path / "works"))
    assert lines.count() == 3 and lines.first()["file"].endswith("/hamlet")
    keyed = files.scan_keyed_lines(spark, str(tmp_path / "works")).orderBy("line_key").collect()
    assert [(r["file"], r["line_key"], r["line"]) for r in keyed] == [
        ("hamlet", "133", "there are more things"), ("hamlet", "282", "have heaven and earth"),
        ("hamlet", "no tab", "")]
    index = {r["word"]: r["postings"] for r in text.inverted_index(
        text.keyed_lines(files.scan_text_lines(spark, str(tmp_path / "works")))).collect()}
    assert index["heaven"] == "hamlet@282"


def test_numbered_lines_feed_block_parsing(spark, tmp_path):
    write(tmp_path / "training", "item_7.txt", "7:\n10,4,2005-01-01\r\n11,9,2005-01-01\n12,5,2005-02-30\n")
    numbered = files.scan_numbered_lines(spark, str(tmp_path / "training"))
    assert [r["line_no"] for r in numbered.orderBy("line_no").collect()] == [1, 2, 3, 4]
    valid = ratings.parse_rating_blocks(numbered).valid.collect()
    assert [(r["item_id"], r["user_id"], r["rating"]) for r in valid] == [(7, 10, 4)]


def test_xml_files_find_nested_records(spark, tmp_path):
    write(tmp_path / "xml", "a.xml", '<activations><activation type="p"><account-number>01</account-number>'
          '<model>M &amp; N</model></activation><batch><activation type="q"><account-number>2'
          '</account-number><model>X</model></activation></batch></activations>')
    recs = files.scan_xml_records(spark, str(tmp_path / "xml"), "activation", etl.ACTIVATION_SCHEMA)
    got = sorted((r["account-number"], r["model"]) for r in recs.collect())
    assert got == [("01", "M & N"), ("2", "X")]
    whole = files.scan_whole_files(spark, str(tmp_path / "xml"))
    models = sorted(r["account_model"] for r in etl.account_models(etl.activation_records(whole)).collect())
    assert models == ["01:M & N", "2:X"]


def test_typed_tsv_over_glob(spark, tmp_path):
    write(tmp_path / "ads" / "ad_data1", "part-m-00000", "C1\td\tt\tKW\tsite\tTOP\t1\t5\nC2\td\tt\tKW\tsite\tTOP\tyes\t\n")
    write(tmp_path / "ads" / "other", "part-m-00000", "C3\td\tt\tKW\tsite\tTOP\t1\t7\n")
    schema = ("campaign_id string, date string, time string, keyword string, display_site string, "
              "placement string, was_clicked int, cpc int")
    ads = files.scan_typed_tsv(spark, str(tmp_path / "ads" / "ad_data[0-9]" / "part*"), schema)
    got = sorted((r["campaign_id"], r["was_clicked"], r["cpc"]) for r in ads.collect())
    assert got == [("C1", 1, 5), ("C2", None, None)]


def test_points_layouts(spark):
    lines = spark.createDataFrame([("a", "1.5,2.5,x,y,z,w"), ("a", "1,2"), ("a", "3.0\t4.0\tq"),
                                   ("a", "5 6 7 8")], "file string, line string")
    assert [tuple(r) for r in geo.parse_points(lines, "comma").collect()] == [(1.5, 2.5)]
    assert [tuple(r) for r in geo.parse_points(lines, "tab").collect()] == [(3.0, 4.0)]
    assert (5.0, 6.0) in [tuple(r) for r in geo.parse_points(lines, "space").collect()]


def test_sinks_round_trip_and_refuse_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", 3), ("c", None)], "title string, total bigint")
    out = str(tmp_path / "kv")
    sinks.sink_key_value_text(df, out, "title", "total")
    back = sorted(tuple(r) for r in sinks.read_key_value_text(spark, out, "title", "total", "bigint").collect())
    assert back == [("a\tb", 3), ("c", None)]
    try:
        sinks.sink_key_value_text(df, out, "title", "total")
        raise AssertionError("writing into an existing folder must fail")
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    delimited = str(tmp_path / "csv")
    sinks.sink_delimited_text(spark.createDataFrame([(1.5, "x", None)], "a double, b string, c string"), delimited)
    assert [r["value"] for r in spark.read.text(delimited).collect()] == ["1.5,x,"]
    by_class = str(tmp_path / "classes")
    words = spark.createDataFrame([("w", 1, 0), ("v", 2, 2)], "word string, n bigint, class_id int")
    sinks.sink_by_class(words, by_class, "class_id", F.concat_ws("\t", "word", F.col("n").cast("string")))
    assert sorted((r["class_id"], r["value"]) for r in spark.read.text(by_class).collect()) == [
        (0, "w\t1"), (2, "v\t2")]
