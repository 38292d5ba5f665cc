"""Load checks, word models and recommendations on hand-written rows. All rows are made up for the tests."""

import pytest

from tallyframe.operators import etl, geo, ratings, text


def test_unreadable_lines_end_strict_loads(spark):
    def flat(*lines):
        return spark.createDataFrame([("f", line) for line in lines], "file string, line string")

    def blocks(*lines):
        return spark.createDataFrame([("probe/f", i, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    loads = [(lambda d: ratings.parse_flat_ratings(d, on_error="fail").valid, flat("1,2,3", "1,2", ""), flat("1,2,oops")),
             (lambda d: ratings.parse_titles(d, on_error="fail"), flat("1,NULL,A", "2,1999,B, The"), flat("oops,1999,A")),
             (lambda d: ratings.parse_rating_blocks(d, on_error="fail").valid, blocks("1:", "-7,5,2004-01-01", ""), blocks("1:", "7,5,oops")),
             (lambda d: ratings.parse_probe_targets(d, on_error="fail"), blocks("1:", "-7", " "), blocks("1:", "oops"))]
    for load, good, bad in loads:
        assert load(good).count() == 1
        with pytest.raises(Exception, match="unreadable line.*oops"):
            load(bad).collect()
    with pytest.raises(ValueError):
        ratings.parse_titles(flat("1,1,A"), on_error="ignore")


def test_audit_counts_every_line_once(spark):
    rows = [("probe/f", i, line) for i, line in enumerate(["5", "1:", "5", "5", "x", "", "5,6"])]
    checked = ratings.check_probe_targets(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    audit = ratings.load_audit({"probe_lines": checked})
    assert {(r["line"], r["n"]) for r in audit.where("reason <> 'header'").collect()} == {("5", 1), ("x", 1), ("", 1), ("5,6", 1)}
    assert tuple(ratings.audit_counts(audit).first()) == ("probe_lines", "probe/f", 7, 1, 2, 2, 2)


def test_next_words_of_the_worked_case(spark):
    keyed = text.keyed_lines(spark.createDataFrame([("w", '1\t"To be or not to be'), ("w", "2\tsolo")], "file string, line string"))
    got = {(r["word1"], r["word2"]): (r["n"], r["probability"], r["lift"])
           for r in text.next_words(text.word_pair_counts(keyed, keep_leading_empty=False)).collect()}
    assert len(got) == 4 and got["to", "be"] == (2, 1.0, 2.5)


def test_keywords_rank_ties_bytewise(spark):
    lines = [("a", "1\tZeta zeta alpha common"), ("b", "1\tcommon beta"), ("c", "no tab here")]
    keyed = text.keyed_lines(spark.createDataFrame(lines, "file string, line string"))
    got = [tuple(r) for r in text.work_keywords(keyed, 3).orderBy("file", "rank").collect()]
    assert got == [("a", 1, "zeta", 2, 1.386294), ("a", 2, "alpha", 1, 0.693147), ("a", 3, "common", 1, 0.0),
                   ("b", 1, "beta", 1, 0.693147), ("b", 2, "common", 1, 0.0)]


def test_modifiers_keep_their_greatest_finite_weight(spark):
    lines = [("lexicon/modifiers.txt", line) for line in ("not\t-1", "not\t-3", "very\tNaN", "very\t2", ";x\t1", "so\t", "bare")]
    got = {r["word"]: r["weight"] for r in text.parse_modifiers(spark.createDataFrame(lines, "file string, line string")).collect()}
    assert got == {"not": -1.0, "very": 2.0}


def test_elements_in_comments_are_no_records(spark):
    record = "<activation timestamp='1'><model>{}</model></activation>"
    content = "<activations><!-- " + record.format("no") + " -->" + record.format("a<!-- x -->b") + "</activations>"
    rows = etl.activation_records(spark.createDataFrame([("f", content)], "file string, content string")).collect()
    assert [r["model"] for r in rows] == ["ab"]


def test_points_are_finite_decimals(spark):
    lines = [("1.5 2",), ("NaN 2",), ("40.25f 2",)]
    assert [tuple(r) for r in geo.parse_points(spark.createDataFrame(lines, "line string"), "space").collect()] == [(1.5, 2.0)]


def test_headers_carry_over_the_stretches_of_a_long_file(spark):
    lines = ["5", "1:", *"678", "2:", *"99999999", "3:", "4:", "1"]
    rows = [(f"probe/{f}", i, line) for f in "ab" for i, line in enumerate(lines)]
    blocks = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    whole, cut = (sorted(map(tuple, ratings._with_block_item(blocks, n).select("file", "line_no", "line", "header", "item_id").collect()),
                         key=lambda r: r[:2]) for n in (1000, 3))
    assert whole == cut and [r[4] for r in cut[:3]] == [None, 1, 1] and cut[13][4] == 2 and cut[-1][4] == 4
