"""Whole jobs over small hand-written tables, with the rows they must return. All records are made up for the tests."""

import datetime
import math

import pytest

from tallyframe.operators import geo
from tallyframe.plans import ad_jobs, geo_jobs, rating_jobs, text_jobs, weblog_jobs


@pytest.fixture
def tables(spark, tmp_path):
    """Writes line tables and returns the folder that holds them."""
    def write(**named):
        for name, rows in named.items():
            schema = "file string, line string" if len(rows[0]) == 2 else "file string, line_no bigint, line string"
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def flat(*lines, file="f"):
    return [(file, line) for line in lines]


def test_users_are_alike_by_what_they_both_rated(spark, tables):
    base = tables(rating_lines=flat("1,10,3", "2,10,4", "1,11,5", "1,11,2", "3,12,5"))
    assert rows_of(rating_jobs.user_cosine_similarity(spark, base)) == [(10, 11, 1, pytest.approx(15 / (5 * 5)))]


def test_similar_items_rank_both_ways_with_ties_by_id(spark, tables):
    base = tables(rating_lines=flat("1,10,3", "2,10,3", "3,10,3"))
    got = rows_of(rating_jobs.top_similar_items(spark, base, 1))
    assert got == [(1, 2, 1, pytest.approx(1.0), 1), (2, 1, 1, pytest.approx(1.0), 1), (3, 1, 1, pytest.approx(1.0), 1)]


def numbered(file, *lines):
    return [(file, i, line) for i, line in enumerate(lines, 1)]


def test_probe_pairs_without_training(spark, tables):
    base = tables(probe_lines=numbered("probe/b.txt", "1:", "7", "8", "8", "2:", "7") + numbered("qualifying/b.txt", "1:", "9,2005-01-01"),
                  rating_blocks=numbered("training/a/item_1.txt", "1:", "7,4,2004-01-01", "8,9,2004-01-01"))
    assert rows_of(rating_jobs.probe_pairs_missing_from_training(spark, base)) == [(1, 8, 2), (2, 7, 1)]


def test_qualifying_lines_keep_their_order_and_all_get_a_prediction(spark, tables):
    training = [(f"training/a/item_{i}.txt", n, line) for i in (1, 2)
                for n, line in enumerate([f"{i}:"] + [f"{u},{2 * i},2004-01-01" for u in range(20, 40)], 1)]
    base = tables(rating_blocks=training, probe_lines=numbered("qualifying/b.txt", "2:", "90,2005-01-02", "20,2005-01-01", "bad", "9:", "20,2005-01-03"))
    got = [tuple(r) for r in rating_jobs.qualifying_predictions(spark, base).collect()]
    day = datetime.date
    assert [r[:5] for r in got] == [("qualifying/b.txt", 2, 2, 90, day(2005, 1, 2)), ("qualifying/b.txt", 3, 2, 20, day(2005, 1, 1)),
                                    ("qualifying/b.txt", 6, 9, 20, day(2005, 1, 3))]
    assert [r[5] for r in got] == pytest.approx([4.0, 4.0, 3.0])


def test_training_is_kept_once_as_a_narrow_table(spark, tables, monkeypatch):
    kept = []
    monkeypatch.setattr(rating_jobs, "written_rows", lambda spark, df, job: kept.append(df.columns) or df)
    base = tables(rating_blocks=numbered("training/a/item_1.txt", "1:", "7,4,2004-01-01", "8,2,2004-01-01"),
                  probe_lines=numbered("qualifying/b.txt", "1:", "9,2005-01-01"))
    assert rating_jobs.qualifying_predictions(spark, base).first()["prediction"] == 3.0
    assert kept == [["item_id", "user_id", "rating"]]


def test_totals_by_release_year(spark, tables):
    base = tables(rating_lines=flat("1,10,3", "2,10,4", "3,10,5", "4,10,1", "9,10,1"),
                  title_lines=flat("1,1999,A", "2,1999,A", "3,NULL,B", "4,2001,C, The"))
    assert rows_of(rating_jobs.title_totals_by_year(spark, base)) == [(1999, 1, 7), (None, 1, 5)]


def test_monthly_chart_places(spark, tables):
    blocks = [(f"t/{item}.txt", n, line) for item, days in {1: ["01-31", "02-01"], 2: ["01-01", "01-02", "02-29"], 3: ["04-01"], 4: ["02-01"]}.items()
              for n, line in enumerate([f"{item}:"] + [f"7,{item},2004-{d}" for d in days])]
    base = tables(rating_blocks=blocks, title_lines=flat("1,1999,B", "2,1999,A", "3,1999,A"))
    day = datetime.date
    assert rows_of(rating_jobs.monthly_title_chart_job(spark, base)) == [
        (day(2004, 1, 1), 1, "A", 2, 2.0, None), (day(2004, 1, 1), 2, "B", 1, 1.0, None),
        (day(2004, 2, 1), 1, "A", 1, 2.0, 1), (day(2004, 2, 1), 2, "B", 1, 1.0, 2), (day(2004, 4, 1), 1, "A", 1, 3.0, None)]


LEXICON = [("lexicon/positive-words.txt", ";note"), ("lexicon/positive-words.txt", "good"), ("lexicon/positive-words.txt", "both"),
           ("lexicon/negative-words.txt", "bad"), ("lexicon/negative-words.txt", "both"), ("lexicon/stop-words.txt", "the"), ("lexicon/stop-words.txt", "The")]


def test_sentiment_and_stop_words(spark, tables):
    base = tables(lexicon_lines=LEXICON, corpus_lines=[("w/a", "1\tThe good, good fox"), ("w/a", "2\tboth bad"), ("w/b", "empty"), ("w/c", "1\tbad")])
    assert rows_of(text_jobs.sentiment_by_work(spark, base)) == [
        ("w/a", 2, 1, 2, pytest.approx(1 / 3), pytest.approx(2 / 3)), ("w/b", 0, 0, 0, None, None), ("w/c", 0, 1, 0, -1.0, 0.0)]
    assert rows_of(text_jobs.sentiment_score_weighted(spark, base)) == [(3, 2, 2, pytest.approx(1 / 5), pytest.approx(3 / 5))]
    assert rows_of(text_jobs.word_count_without_stop_words(spark, base)) == [("bad", 2), ("both", 1), ("fox", 1), ("good", 2)]


def test_log_days_and_repeats(spark, tables):
    hit = '192.0.2.1 - - [{}] "GET / HTTP/1.1" 200 1'
    late, early = hit.format("01/Mar/2024:23:30:00 -0100"), hit.format("01/Mar/2024:23:30:00 +0000")
    base = tables(weblog_lines=[("w/a.log", late), ("w/a.log", early), ("w/a.log", early), ("w/b.log", early), ("w/b.log", "192.0.2.1 cut"), ("w/b.log", "none")])
    day = datetime.date
    assert rows_of(weblog_jobs.hits_per_ip_by_day(spark, base)) == [
        ("192.0.2.1", day(2024, 3, 1), 3), ("192.0.2.1", day(2024, 3, 2), 1), ("192.0.2.1", None, 1)]
    assert rows_of(weblog_jobs.duplicate_log_lines(spark, base)) == [("w/a.log", early, 2)]


def test_click_through_of_unreadable_flags(spark, tables):
    ad = "c\t03/01/24\t10:00\t{}\tsite.example.com\tTOP\t{}\t10"
    base = tables(ad_lines=[("ads/ad_data1/part-m-1", ad.format(*v)) for v in (("A", 1), ("A", 0), ("A", "yes"), ("a", 2), ("B", ""))])
    assert rows_of(ad_jobs.ad_click_through_rate(spark, base)) == [("A", 2, 1, .5, 1), ("B", 0, 0, None, 1), ("a", 0, 0, None, 1)]


def test_cluster_counts_follow_from_centroids_and_points(spark, tables):
    hail = "20240301000000,{},{},R,C,1,2,100,90,1"
    places = [(40.0, -95.0), (40.1, -95.1), (40.1, -95.1), (50.0, -120.0), (50.1, -120.0)]
    base = tables(hail_lines=flat(*[hail.format(lon, lat) for lat, lon in places]))
    got = geo_jobs.hail_cluster_count_job(spark, base).orderBy("k").collect()
    assert [r["k"] for r in got] == [1, 2, 3, 4] and [r["chosen"] for r in got].count(True) == 1
    for r in got:
        apart = [sorted(geo.geo.distance_py("great_circle", *p, c["lat"], c["lon"]) for c in r["centroids"]) for p in places]
        assert r["mean_distance"] == pytest.approx(sum(a[0] for a in apart) / 5)
        fits = [0.0 if a[1] == 0 else (a[1] - a[0]) / a[1] for a in apart] if r["k"] > 1 else []
        assert r["silhouette"] == (pytest.approx(sum(fits) / 5) if fits else None)
    best = max((r for r in got if r["silhouette"] is not None), key=lambda r: (r["silhouette"], -r["k"]))
    assert best["chosen"] and not math.isnan(best["silhouette"])
    none = tables(device_lines=flat("x")).rstrip("/")
    spark.createDataFrame([], "file string, line string").write.parquet(f"{none}/empty/hail_lines.parquet")
    assert geo_jobs.hail_cluster_count_job(spark, f"{none}/empty").count() == 0
