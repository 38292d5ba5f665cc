"""Parsing expressions agree with plain-Python statements of the same rules on
random text (generated here; none of it is real data)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.parse import first_ipv4
from tallyframe.functions.text import line_key, line_text, tokens
from tallyframe.operators import ratings

ALPHABET = st.sampled_from(list("ab1 9._-\t,;:'\"éüXZ0") + ["\r", "İ", "K"])
TEXT = st.text(alphabet=ALPHABET, max_size=40)
IPISH = st.lists(st.sampled_from(["1", "22", "255", "999", "1234", ".", " ", "a", "_", "-"]), max_size=14).map("".join)

WORD = re.compile(r"[A-Za-z0-9_]+")
IP = re.compile(r"(?<![A-Za-z0-9_])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![A-Za-z0-9_])")

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_tokens_match_python(spark, values):
    got = [r[0] for r in frame(spark, values).select(tokens(F.col("line"))).collect()]
    assert got == [[w.lower() for w in WORD.findall(v)] for v in values]


@SETTINGS
@given(st.lists(IPISH, min_size=1, max_size=30))
def test_first_ipv4_matches_python(spark, values):
    got = [r[0] for r in frame(spark, values).select(first_ipv4(F.col("line"))).collect()]
    want = [(m.group(0) if (m := IP.search(v)) else None) for v in values]
    assert got == want


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_line_key_split_matches_python(spark, values):
    got = [tuple(r) for r in frame(spark, values).select(line_key(F.col("line")), line_text(F.col("line"))).collect()]
    want = [tuple(v.split("\t", 1)) if "\t" in v else (v, "") for v in values]
    assert got == want


RATING_PARTS = st.sampled_from(["1", "12", "-3", "4.0", "3.9", ".5", "x", "NaN", "", " ", ",", "5,", "7"])


@SETTINGS
@given(st.lists(st.lists(RATING_PARTS, min_size=1, max_size=5).map("".join), min_size=1, max_size=30))
def test_flat_rating_rule_matches_python(spark, values):
    def rule(line):
        s = line.lstrip(" \t\n\x0b\f\r").rstrip(" \t\n\x0b\f\r,")
        f = s.split(",")
        if len(f) != 3 or not all(re.fullmatch(r"[+-]?[0-9]+", x) for x in f[:2]):
            return None
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[2]):
            return None
        return (int(f[0]), int(f[1]), int(float(f[2])))
    lines = spark.createDataFrame([("r", v) for v in values], "file string, line string")
    got = sorted(tuple(r) for r in ratings.parse_flat_ratings(lines).valid.collect())
    want = sorted(x for x in map(rule, values) if x is not None)
    assert got == want


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_pair_pieces_match_python(spark, values):
    from tallyframe.functions.text import pair_pieces, shifted_pairs
    rows = frame(spark, values).select(shifted_pairs(pair_pieces(F.col("line")), 1).alias("p")).collect()
    got = [[(x["word1"], x["word2"]) for x in r["p"]] for r in rows]

    def rule(text):
        pieces = [p.lower() for p in re.split(r"[^A-Za-z0-9_]+", re.sub(r"[^A-Za-z0-9_]+\Z", "", text))]
        return list(zip(pieces, pieces[1:]))
    assert got == [rule(v) for v in values]


DEVICE_FIELD = st.sampled_from(["1.5", "0", "x", "a b", "", "-7.25", "Acme Note 3"])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([",", "|", "/"]), st.lists(DEVICE_FIELD, min_size=12, max_size=15)),
                min_size=1, max_size=20))
def test_device_split_matches_python(spark, records):
    from tallyframe.operators import etl
    lines = [("d", "2024-03-01:00:00:00" + sep + sep.join(fields)) for sep, fields in records]
    got = sorted(tuple(r) for r in etl.device_status_etl(
        spark.createDataFrame(lines, "file string, line string")).collect())

    def rule(line):
        if len(line) < 20:
            return None
        f = line.split(line[19])
        if len(f) != 14:
            return None
        try:
            lat, lon = float(f[12]), float(f[13])
        except ValueError:
            return None
        if lat == 0 or lon == 0:
            return None
        name = f[1].split(" ")
        return (lat, lon, f[0], name[0], name[1] if len(name) > 1 else "", f[2])
    assert got == sorted(x for x in (rule(v) for _, v in lines) if x is not None)
