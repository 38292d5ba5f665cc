"""Worked examples and edge cases on small inputs built here.

All lines below are made up for the tests; some are deliberately malformed.
"""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ads, etl, geo, graph, ratings, relational, text, weblogs


def lines(spark, values, file="works/hamlet"):
    return spark.createDataFrame([(file, v) for v in values], "file string, line string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_tokens_are_ascii_runs_lowercased_after_splitting(spark):
    keyed = text.keyed_lines(lines(spark, ["1\tCafé it's x_1", "no tab here"]))
    got = [r["word"] for r in text.token_table(keyed).orderBy("pos").collect()]
    assert got == ["caf", "it", "s", "x_1"]


def test_average_word_length_worked_case(spark):
    keyed = text.keyed_lines(lines(spark, ["1\tNo now is definitely not the best time"]))
    exact = as_dict(text.avg_word_length(keyed, True), "letter", "avg_length")
    assert exact == {"N": 2.0, "b": 4.0, "d": 10.0, "i": 2.0, "n": 3.0, "t": 3.5}
    folded = as_dict(text.avg_word_length(keyed, False), "letter", "avg_length")
    assert folded["n"] == pytest.approx(8 / 3) and "N" not in folded


def test_word_pairs_keep_leading_empty_piece(spark):
    keyed = text.keyed_lines(lines(spark, ['1\t"To be."', "2\t", "3\tsolo"]))
    got = {(r["word1"], r["word2"]): r["n"] for r in text.word_pair_counts(keyed).collect()}
    assert got == {("", "to"): 1, ("to", "be"): 1}


def test_word_window_counts_three_apart(spark):
    keyed = text.keyed_lines(lines(spark, ["1\ta b c d e", "2\ta a"]))
    got = {(r["word1"], r["word2"]): r["n"] for r in text.word_window_counts(keyed, 3).collect()}
    # m tokens give sum(min(3, m - i)) pairs: 3+3+2+1 for the first line, 1 for the second
    assert sum(got.values()) == 10
    assert got[("a", "d")] == 1 and ("a", "e") not in got and got[("a", "a")] == 1


def test_inverted_index_worked_case(spark):
    keyed = text.keyed_lines(lines(spark, ["282\thave heaven and earth",
                                           "133\tthere are more things in heaven and earth"]))
    index = as_dict(text.inverted_index(keyed), "word", "postings")
    assert len(index) == 9
    assert index["heaven"] == "hamlet@133,hamlet@282"
    assert sum(len(p.split(",")) for p in index.values()) == 12
    dup = as_dict(text.inverted_index(text.keyed_lines(lines(spark, ["1\tbe be"], "f"))), "word", "postings")
    assert dup == {"be": "f@1,f@1"}


def test_lexicon_classes_positive_wins_and_notes_skipped(spark):
    lex = spark.createDataFrame(
        [("lexicon/positive-words.txt", ";"), ("lexicon/positive-words.txt", "love"),
         ("lexicon/positive-words.txt", "twice"), ("lexicon/negative-words.txt", "; note"),
         ("lexicon/negative-words.txt", "deadly"), ("lexicon/negative-words.txt", "twice"),
         ("lexicon/negative-words.txt", "")], "file string, line string")
    classes = text.word_classes(text.parse_lexicon(lex, "positive-words.txt"),
                                text.parse_lexicon(lex, "negative-words.txt"))
    keyed = text.keyed_lines(lines(spark, ["1\tlove deadly zodiac twice twice"]))
    counts = {r["word"]: (r["sentiment"], r["n"]) for r in text.sentiment_word_counts(keyed, classes).collect()}
    assert counts == {"love": ("positive", 1), "deadly": ("negative", 1), "zodiac": ("neutral", 1),
                      "twice": ("positive", 2)}
    score = text.sentiment_score(text.sentiment_word_counts(keyed, classes)).first()
    assert (score["n_positive"], score["n_negative"], score["n_neutral"]) == (2, 1, 1)
    assert score["sentiment"] == pytest.approx(1 / 3)


def test_sentiment_score_formula(spark):
    counts = spark.createDataFrame([(0, f"p{i}", 1) for i in range(405)] + [(1, f"n{i}", 1) for i in range(805)],
                                   "class_id int, word string, n bigint")
    row = text.sentiment_score(counts).first()
    assert row["sentiment"] == pytest.approx(-0.3306, abs=1e-4)
    assert row["positivity"] == pytest.approx(0.3347, abs=1e-4)


def test_modifier_scales_following_sentiment_word(spark):
    classes = spark.createDataFrame([("good", 0), ("bad", 1)], "word string, class_id int")
    mods = spark.createDataFrame([("not", -1.0), ("very", 2.0)], "word string, weight double")
    keyed = text.keyed_lines(spark.createDataFrame(
        [("w1", "1\tnot good very bad good"), ("w1", "2\tbad"), ("w2", "1\tnothing here")],
        "file string, line string"))
    got = as_dict(text.sentiment_with_modifiers(keyed, classes, mods), "file", "score")
    assert got == {"w1": -1.0 - 2.0 + 1.0 - 1.0, "w2": 0.0}


FIVE_LOG_LINES = [  # made up for the test
    '192.0.2.15 - - [03/Mar/2024:21:24:17 -0700] "GET /photos/harbour.jpg HTTP/1.1" 200 48213',
    '192.0.2.15 - ana [03/Mar/2024:21:25:02 -0700] "GET /docs/tides.html HTTP/1.1" 200 733',
    '198.51.100.7 - - [04/Mar/2024:05:10:00 +0000] "GET / HTTP/1.1" 200 5120',
    '198.51.100.7 - - [04/Mar/2024:05:10:03 +0000] "POST /search HTTP/1.1" 404 -',
    '198.51.100.7 - - [04/Mar/2024:05:11:44 +0000] "GET /style/main.css HTTP/1.1" 304 0',
]


def test_hits_per_ip_and_jpg_count_on_five_lines(spark):
    log = lines(spark, FIVE_LOG_LINES, "access.log")
    hits = as_dict(weblogs.hits_per_ip(weblogs.line_ips(log)), "ip", "hits")
    assert hits == {"192.0.2.15": 2, "198.51.100.7": 3}
    assert weblogs.count_requests(weblogs.request_path(log), "jpg").first()["n"] == 1


def test_access_log_fields_and_edge_cases(spark):
    log = lines(spark, FIVE_LOG_LINES[:1] + ["x 999.1.1.1.5 y", "a1.2.3.4 only", "cut to thirty characters"])
    rows = weblogs.parse_access_log(log).collect()
    first = rows[0]
    assert first["ip"] == "192.0.2.15" and first["path"] == "/photos/harbour.jpg"
    assert first["status"] == 200 and first["size"] == 48213
    assert first["ts"].isoformat().startswith("2024-03-04T04:24:17")
    assert rows[1]["ip"] == "999.1.1.1" and rows[2]["ip"] is None and rows[3]["path"] is None


def test_jpg_match_is_case_sensitive_substring(spark):
    log = lines(spark, ['h - - [t +0000] "GET /jpg/a.css HTTP/1.1" 200 1', 'h - - [t +0000] "GET /a.JPG HTTP/1.1" 200 1',
                        "short line"])
    assert weblogs.count_requests(weblogs.request_path(log), "jpg").first()["n"] == 1


def test_flat_ratings_truncate_and_drop(spark):
    parsed = ratings.parse_flat_ratings(lines(spark, ["1,7,3.9,", "1,7,", "5,9,NaN", " 12,40,4.0 ", "2,3,x"]))
    assert sorted(tuple(r) for r in parsed.valid.collect()) == [(1, 7, 3), (12, 40, 4)]
    assert parsed.rejected.count() == 3


def test_titles_drop_commas_and_keep_greatest(spark):
    titles = ratings.parse_titles(lines(spark, ["2,1999,Me, Too", "3,NULL,Alpha", "3,2001,Beta\r",
                                                "3,1990,Beta", "4,bad,Gamma"]))
    got = sorted(tuple(r) for r in titles.collect())
    assert got == [(3, 2001, "Beta"), (4, None, "Gamma")]


def test_rating_totals_merge_shared_titles(spark):
    r = spark.createDataFrame([(1, 10, 5), (2, 10, 4), (3, 11, 1)], "item_id long, user_id long, rating int")
    t = spark.createDataFrame([(1, "Same"), (2, "Same")], "item_id long, title string")
    assert as_dict(ratings.rating_totals(r, t), "title", "total") == {"Same": 9}
    assert as_dict(ratings.unmatched_items(r, t), "item_id", "n_lines") == {3: 1}


def test_top_n_keeps_or_collapses_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4)], "key string, score int")
    kept = relational.top_n(df, [F.col("score").desc(), F.col("key")], 2).collect()
    assert [r["key"] for r in kept] == ["a", "b"]
    collapsed = relational.top_n_collapsed(df, "score", "key", 2).collect()
    assert [r["key"] for r in collapsed] == ["b", "c"]


SIMILARITY_RATINGS = [(1, 1, 1), (1, 2, 3), (1, 3, 2), (2, 2, 2), (2, 3, 3), (2, 5, 5), (3, 1, 1), (3, 2, 2)]


def test_rating_blocks_headers_apply_within_file(spark):
    rows = [("training/b0/item_1.txt", 1, "1:"), ("training/b0/item_1.txt", 3, "7,4,2005-08-13"),
            ("training/b0/item_1.txt", 2, "12x,3,2004-01-01"), ("training/b0/item_1.txt", 4, "55,4"),
            ("training/b0/item_1.txt", 5, "8,4,2004/13/45"), ("training/b0/item_1.txt", 6, " 2: "),
            ("training/b0/item_1.txt", 7, "9,5,2004-02-29"), ("training/b1/item_3.txt", 1, "5,5,2004-01-01"),
            ("training/b1/item_3.txt", 2, "")]
    parsed = ratings.parse_rating_blocks(spark.createDataFrame(rows, "file string, line_no long, line string"))
    got = sorted((r["item_id"], r["user_id"], r["rating"], str(r["rated_on"])) for r in parsed.valid.collect())
    assert got == [(1, 7, 4, "2005-08-13"), (2, 9, 5, "2004-02-29")]
    assert parsed.rejected.count() == 5


def test_probe_and_qualifying_targets(spark):
    rows = [("probe/batch-0.txt", 1, "4:"), ("probe/batch-0.txt", 2, "100"), ("probe/batch-0.txt", 3, "x"),
            ("qualifying/batch-0.txt", 1, "6:"), ("qualifying/batch-0.txt", 2, "200,2005-01-02"),
            ("qualifying/batch-0.txt", 3, "201,2005-13-02"), ("qualifying/batch-0.txt", 0, "9")]
    got = sorted(tuple(str(v) for v in r[2:]) for r in ratings.parse_probe_targets(
        spark.createDataFrame(rows, "file string, line_no long, line string")).collect())
    assert got == [("probe", "4", "100", "None"), ("qualifying", "6", "200", "2005-01-02")]


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_pagerank_drops_pages_without_in_links(spark):
    e = edges(spark, [("a", "b"), ("b", "c"), ("c", "b")])
    one = as_dict(graph.pagerank(e, 1), "node", "rank")
    assert one == pytest.approx({"b": 1.85, "c": 1.0})
    two = as_dict(graph.pagerank(e, 2), "node", "rank")
    assert two == pytest.approx({"b": 1.0, "c": 1.7225})
    every = as_dict(graph.pagerank(e, 2, keep_all_nodes=True), "node", "rank")
    assert every["a"] == pytest.approx(0.15)


def test_stochastic_pagerank_worked_case(spark):
    e = edges(spark, [("a", "a"), ("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "c")])
    ranks = graph.pagerank_stochastic(e, beta=1.0, iterations=10)
    by_round = {(r["iteration"], r["node"]): r["rank"] for r in ranks.collect()}
    assert [round(by_round[(1, n)], 3) for n in "abc"] == [0.278, 0.278, 0.444]
    assert [round(by_round[(10, n)], 3) for n in "abc"] == [0.231, 0.308, 0.462]
    damped = {(r["iteration"], r["node"]): r["rank"] for r in graph.pagerank_stochastic(e, 0.8, 10).collect()}
    assert [round(damped[(10, n)], 3) for n in "abc"] == [0.259, 0.309, 0.432]
    assert sum(v for (t, _), v in damped.items() if t == 10) == pytest.approx(1.0)


def test_adjacency_lists_and_edge_parsing(spark):
    raw = lines(spark, ["A B", "A  C", " A\tD", "B A 7", "B D", "C E", "D B", "D C", "D C", "lonely", ""], "l")
    adj = {r["src"]: (r["degree"], r["destinations"]) for r in graph.adjacency_lists(graph.parse_edges(raw)).collect()}
    assert adj == {"A": (3, ["B", "C", "D"]), "B": (2, ["A", "D"]), "C": (1, ["E"]), "D": (2, ["B", "C"])}
    matrix = graph.transition_matrix(graph.parse_edges(raw))
    for row in matrix.groupBy("col_id").agg(F.sum("value").alias("s")).collect():
        assert row["s"] == pytest.approx(1.0)


def test_matrix_vector_product_worked_case(spark):
    rows = [(1, 16), (1, 2), (1, 3), (1, 13), (2, 5), (2, 11), (2, 10), (2, 8),
            (3, 9), (3, 7), (3, 6), (3, 12), (4, 4), (4, 14), (4, 15), (4, 1)]
    matrix = spark.createDataFrame([(r, (i % 4) + 1, float(v)) for i, (r, v) in enumerate(rows)],
                                   "row_id long, col_id long, value double")
    vector = spark.createDataFrame([(i, float(i)) for i in range(1, 5)], "id long, value double")
    got = as_dict(graph.matrix_vector_product(matrix, vector), "row_id", "value")
    assert got == {1: 81.0, 2: 89.0, 3: 89.0, 4: 81.0}


def test_distance_measures(spark):
    pts = spark.createDataFrame([(0.0, 90.0)], "lat double, lon double")
    row = geo.distances_to_site(pts, 0.0, 0.0).first()
    assert row["great_circle_km"] == pytest.approx(10007.543, abs=1e-3)
    assert row["chord"] == pytest.approx(math.sqrt(2)) and row["planar_deg"] == pytest.approx(90.0)


def test_spherical_and_planar_centroids_across_antimeridian(spark):
    pts = spark.createDataFrame([(0.0, 179.0, 0), (0.0, -179.0, 0)], "lat double, lon double, cluster_id int")
    row = geo.one_round_centroids(pts).first()
    assert abs(row["sph_lon"]) == pytest.approx(180.0) and row["planar_lon"] == pytest.approx(0.0)


def test_nearest_centroid_lowest_id_wins_tie(spark):
    pts = spark.createDataFrame([(0.0, 1.0)], "lat double, lon double")
    row = geo.nearest_centroid(pts, [(0, 0.0, 0.0), (1, 0.0, 2.0)], "planar").first()
    assert row["cluster_id"] == 0 and row["distance"] == pytest.approx(1.0)


def test_kmeans_reports_centroids_of_last_assignment(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0)], "lat double, lon double")
    report, fits = geo.kmeans_sweep(pts, [1], "chord", tol=0.1, init={1: [(0.0, 0.0)]})
    cents = report.where("kind = 'centroid'").collect()
    assert fits[0].converged and fits[0].rounds == 1
    assert (cents[0]["lat"], cents[0]["lon"]) == (0.0, 0.0)


def test_kmeans_empty_cluster_keeps_its_centroid(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 0.0)], "lat double, lon double")
    report, fits = geo.kmeans_sweep(pts, [2], "planar", tol=0.1, max_iter=1,
                                    init={2: [(5.0, 5.0), (5.0, 5.0)]})
    cents = {r["cluster_id"]: (r["lat"], r["lon"]) for r in report.where("kind = 'centroid'").collect()}
    assert cents[1] == (5.0, 5.0)
    assert {r["cluster_id"] for r in report.where("kind = 'map'").collect()} == {0}


def test_kmeans_unknown_measure_raises(spark):
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    with pytest.raises(ValueError):
        geo.kmeans_sweep(pts, [1], "manhattan")


def test_device_etl_drops_zero_coordinates_and_splits_model(spark):
    raw = lines(spark, [
        "2024-03-01:00:00:01,Acme Note 3,dev1,x,4,5,6,7,8,9,10,11,0.0,5.0",
        "2024-03-01:00:00:02|Acme Note 3|dev2|x|4|5|6|7|8|9|10|11|12.5|-5.25",
        "2024-03-01:00:00:03/Solo/dev3/x/4/5/6/7/8/9/10/11/1.5/2.5",
        "2024-03-01:00:00:04,A B,dev4,x,4,5,6,7,8,9,10,11,1.5,2.5,extra",
        "short line"], "devices.txt")
    got = sorted(tuple(r) for r in etl.device_status_etl(raw).collect())
    assert got == [(1.5, 2.5, "2024-03-01:00:00:03", "Solo", "", "dev3"),
                   (12.5, -5.25, "2024-03-01:00:00:02", "Acme", "Note", "dev2")]


def test_hail_points_need_exact_100(spark):
    raw = lines(spark, ["#ZTIME,LON,LAT,A,B,C,D,SEVPROB,PROB,SIZE", "1,-95.5,40.25,a,b,c,d,100,100,1.5",
                        "2,-95.5,40.25,a,b,c,d,100.0,100,1.5", "3,-95.5,40.25,a,b,c,d,100,-999,1.5",
                        "4,-95.5,40.2"], "hail.csv")
    assert [tuple(r) for r in etl.hail_severe_points(raw).collect()] == [(40.25, -95.5)]


def test_activation_records_at_any_depth(spark):
    # An invented activation file: entity, blanks kept, one record nested in a batch, one missing its model.
    content = ('<?xml version="1.0"?>\n<activations>'
               '<activation timestamp="1710000000" type="phone"><account-number>0123</account-number>'
               '<device-id>d1</device-id><model>Varro &amp; 2</model><phone-number>555</phone-number></activation>'
               '<batch><activation timestamp="x" type="tablet"><account-number>77</account-number>'
               '<model> Wrapped\n</model></activation></batch>'
               '<activation timestamp="1" type="phone"><account-number>9</account-number></activation>'
               '</activations>')
    files = spark.createDataFrame([("store/2024-01.xml", content)], "file string, content string")
    recs = etl.activation_records(files).collect()
    assert len(recs) == 3
    assert recs[0]["activated_at"] is not None and recs[1]["activated_at"] is None
    models = sorted(r["account_model"] for r in etl.account_models(etl.activation_records(files)).collect())
    assert models == ["0123:Varro & 2", "77: Wrapped\n"]


def test_ads_typed_load_and_click_filter(spark):
    raw = spark.createDataFrame([
        ("ads/ad_data1/part-m-00000", "C1\t2024-03-01\t01:00:00\tTABLET\ts1.example.com\tTOP\t1\t5"),
        ("ads/ad_data1/part-m-00000", "C1\t2024-03-01\t01:00:00\tTABLET\ts2.example.com\tTOP\t0\t50"),
        ("ads/ad_data1/part-m-00000", "C1\t2024-03-01\t01:00:00\ttablet\ts2.example.com \tTOP\t 1\t3.5"),
        ("ads/ad_data2/part-m-00001", "C2\t2024-03-01\t01:00:00\tPHONE\ts3.example.com\tSIDE\t1\t-4"),
        ("ads/other/part-m-00000", "C3\t2024-03-01\t01:00:00\tPHONE\ts4.example.com\tSIDE\t1\t9"),
        ("ads/ad_data3/part-m-00002", "C4\t2024-03-01\t01:00:00\tLAPTOP")], "file string, line string")
    typed = ads.parse_ad_lines(ads.select_files(raw, ads.AD_GLOB_PATTERN))
    assert typed.count() == 5
    assert [tuple(r) for r in ads.low_cost_sites(typed, 4).collect()] == [("s3.example.com", -4),
                                                                           ("s1.example.com", 5)]
    assert [tuple(r) for r in ads.high_cost_keywords(typed, 3).collect()] == [
        ("TABLET", 55), ("PHONE", -4), ("LAPTOP", None)]


def test_sample_exact_is_exact_and_reproducible(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    first = sorted(r["id"] for r in relational.sample_exact(df, 50, 3).collect())
    assert len(first) == 50 and len(set(first)) == 50
    assert first == sorted(r["id"] for r in relational.sample_exact(df, 50, 3).collect())
    assert relational.sample_exact(df.limit(10), 50, 3).count() == 10


def test_titles_with_commas_can_be_kept(spark):
    titles = ratings.parse_titles(lines(spark, ["2,1999,Me, Too", "3,NULL,Alpha"]), allow_commas=True)
    assert sorted(tuple(r) for r in titles.collect()) == [(2, 1999, "Me, Too"), (3, None, "Alpha")]


def test_lookup_and_contributions(spark):
    r = spark.createDataFrame([(1, 10, 5), (3, 11, 1)], "item_id long, user_id long, rating int")
    t = spark.createDataFrame([(1, "One")], "item_id long, title string")
    assert [tuple(x) for x in ratings.lookup_titles(r, t).select("title", "rating").collect()] == [("One", 5)]
    links = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.5)], "src string, dst string, w double")
    ranks = spark.createDataFrame([("a", 2.0)], "node string, rank double")
    got = sorted(tuple(x) for x in graph.rank_contributions(links, ranks).collect())
    assert got == [("a", "b", 1.0), ("a", "c", 1.0)]


def test_single_k_kmeans(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (10.0, 10.0), (10.0, 11.0)], "lat double, lon double")
    report, fit = geo.geo_kmeans(pts, 2, "planar", tol=1e-9, init=[(0.0, 0.0), (10.0, 10.0)])
    cents = sorted((r["lat"], r["lon"]) for r in report.where("kind = 'centroid'").collect())
    assert fit.converged and cents[0][0] == pytest.approx(0.0, abs=0.01) and cents[1][0] == pytest.approx(10.0, abs=0.01)


def test_late_lines_use_written_day_and_file_day(spark):
    # Made-up log lines: on time, two days late, across a year end, and unreadable.
    rows = [("weblogs/web0/access-03-02.log", 'h - u [02/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 1'),
            ("weblogs/web0/access-03-04.log", 'h - u [02/Mar/2024:23:59:59 -0700] "GET /b HTTP/1.1" 200 1'),
            ("weblogs/web0/access-01-01.log", 'h - u [31/Dec/2023:23:30:00 +0100] "GET /c HTTP/1.1" 200 1'),
            ("weblogs/web0/access-03-05.log", "cut to thirty characters....")]
    late = weblogs.late_lines(spark.createDataFrame(rows, "file string, line string"))
    got = sorted((r["file"], str(r["request_day"]), str(r["file_day"]), r["days_late"]) for r in late.collect())
    assert got == [("weblogs/web0/access-01-01.log", "2023-12-31", "2024-01-01", 1),
                   ("weblogs/web0/access-03-04.log", "2024-03-02", "2024-03-04", 2)]


def test_top_n_by_tie_rules(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4)], "key string, score int")
    assert [r["key"] for r in relational.top_n_by(df, "score", "key", 2).collect()] == ["a", "b"]
    assert [r["key"] for r in relational.top_n_by(df, "score", "key", 2, "collapse").collect()] == ["b", "c"]


def test_cluster_results_written_apart(spark, tmp_path):
    from tallyframe.sources import sinks
    report = spark.createDataFrame([(1, "centroid", 0, 1.0, 2.0, 0.0), (1, "map", 0, 1.5, 2.5, 3.0)],
                                   "k int, kind string, cluster_id int, lat double, lon double, distance double")
    sinks.sink_cluster_results(report.withColumn("measure", F.lit("planar")), str(tmp_path / "r"), combined=False)
    cents = spark.read.option("header", "true").csv(str(tmp_path / "r" / "centroids")).collect()
    points = spark.read.option("header", "true").csv(str(tmp_path / "r" / "points")).collect()
    assert len(cents) == 1 and len(points) == 1 and cents[0]["measure"] == "planar"
