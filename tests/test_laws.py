"""Laws the jobs must satisfy on real tables, where no single exact answer exists
or where two jobs must agree."""

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import geo as geo_fn
from tallyframe.plans import etl_jobs, geo_jobs, rating_jobs, text_jobs, weblog_jobs
from tallyframe.session import fresh_path
from tallyframe.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_hits_add_up_and_distinct_count(spark, base):
    hits = weblog_jobs.hits_per_ip_job(spark, base)
    summary = weblog_jobs.log_summary(spark, base).first()
    assert hits.agg(F.sum("hits")).first()[0] == summary["n_hits"]
    assert hits.count() == summary["n_ips"]
    approx = weblog_jobs.approx_distinct_ips(spark, base).first()["n_ips_approx"]
    assert abs(approx - summary["n_ips"]) <= 0.03 * summary["n_ips"]


def test_visitor_keys_match_html_count(spark, base):
    counts = weblog_jobs.html_request_counts(spark, base).first()
    assert weblog_jobs.html_visitor_keys_job(spark, base).count() == counts["n_html"] <= counts["n_lines"]


def test_sample_fraction_within_bounds_and_reproducible(spark, base):
    n = weblog_jobs.logs(spark, base).count()
    first = weblog_jobs.sample_log_fraction(spark, base)
    k = first.count()
    assert abs(k - 0.01 * n) <= max(5, 5 * math.sqrt(0.01 * 0.99 * n))
    assert sorted(first.collect()) == sorted(weblog_jobs.sample_log_fraction(spark, base).collect())


def test_sample_exact_points_is_sub_multiset(spark, base):
    sample = geo_jobs.sample_exact_points(spark, base).collect()
    points = etl_jobs.hail_severe_points(spark, base).collect()
    assert len(sample) == min(50, len(points))
    pool = {}
    for p in points:
        pool[tuple(p)] = pool.get(tuple(p), 0) + 1
    for p in sample:
        pool[tuple(p)] -= 1
        assert pool[tuple(p)] >= 0


def test_approx_item_rater_counts_within_tolerance(spark, base):
    exact = (rating_jobs.parse_flat_ratings(spark, base).groupBy("item_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = exact.join(rating_jobs.approx_item_rater_counts(spark, base), "item_id").collect()
    assert len(joined) == exact.count()
    for row in joined:
        err = abs(row["n_raters"] - row["exact"]) / row["exact"]
        assert err <= (0.02 if row["exact"] <= 100 else 0.15)


def test_sentiment_classes_partition_the_vocabulary(spark, base):
    counts = text_jobs.sentiment_word_count_job(spark, base)
    words = text_jobs.word_count(spark, base)
    assert sorted(counts.select("word", "n").collect()) == sorted(words.collect())


def test_inverted_index_long_expands_to_postings(spark, base):
    long = text_jobs.inverted_index_long(spark, base)
    total = long.agg(F.sum("n")).first()[0]
    postings = text_jobs.inverted_index_job(spark, base)
    assert postings.agg(F.sum(F.size(F.split("postings", ",")))).first()[0] == total


def test_hail_kmeans_sweep_laws(spark, base):
    report = geo_jobs.hail_kmeans_sweep_job(spark, base)
    cents = {}
    for r in report.where("kind = 'centroid'").collect():
        cents.setdefault(r["k"], {})[r["cluster_id"]] = (r["lat"], r["lon"])
    assert sorted(cents) == [1, 2, 3, 4, 5] and all(len(v) == k for k, v in cents.items())
    for r in report.where("kind = 'map'").limit(400).collect():
        best = min(geo_fn.distance_py("great_circle", r["lat"], r["lon"], la, lo)
                   for la, lo in cents[r["k"]].values())
        assert r["distance"] == pytest.approx(best, abs=1e-6)


def test_device_kmeans_points_go_to_nearest(spark, base):
    rows = geo_jobs.device_kmeans_job(spark, base)
    cents = {r["cluster_id"]: (r["lat"], r["lon"]) for r in rows.where("kind = 'centroid'").collect()}
    assert len(cents) == 5
    for r in rows.where("kind = 'map'").limit(300).collect():
        best = min(math.hypot(r["lat"] - la, r["lon"] - lo) for la, lo in cents.values())
        assert r["distance"] == pytest.approx(best, abs=1e-9)


def test_knn_predictions_not_worse_than_item_mean(spark, base):
    knn = rating_jobs.probe_rmse_knn(spark, base).first()
    baseline = rating_jobs.probe_rmse_item_mean(spark, base).first()
    assert knn["n"] == baseline["n"]
    assert knn["rmse"] <= baseline["rmse"] + 1e-12
    preds = rating_jobs.predict_ratings_knn(spark, base)
    assert preds.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0


def test_cluster_radius_bounds_distances(spark, base):
    rows = geo_jobs.cluster_radius(spark, base).collect()
    radius = {}
    for r in rows:
        assert r["distance"] <= r["radius"]
        radius.setdefault(r["cluster_id"], []).append(r["distance"] == r["radius"])
    assert all(any(v) for v in radius.values())


def _stage(spark, base, table, source, wave):
    rows = spark.read.parquet(f"{base}/{table}.parquet").select("file", "line")
    part = rows.where(F.pmod(F.xxhash64("file"), F.lit(2)) == wave)
    part.repartition(3, "file").write.parquet(f"{source}/wave={wave}")


def test_streaming_totals_survive_restarts(spark, base):
    root = fresh_path(spark, "stream-test")
    paths = stream_jobs.StreamPaths(f"{root}/in/wave=*", f"{root}/table", f"{root}/checkpoint")
    for wave in range(2):
        _stage(spark, base, "weblog_lines", f"{root}/in", wave)
        stream_jobs.hits_per_ip_stream(spark, paths)
    again = stream_jobs.hits_per_ip_stream(spark, paths)
    assert sorted(again.collect()) == sorted(weblog_jobs.hits_per_ip(spark, base).collect())


def test_rating_totals_plus_unmatched_cover_all_ratings(spark, base):
    valid = rating_jobs.parse_flat_ratings(spark, base)
    totals = rating_jobs.rating_totals_job(spark, base).agg(F.sum("total")).first()[0]
    unmatched_items = rating_jobs.unmatched_rating_items(spark, base)
    missed = valid.join(unmatched_items, "item_id", "left_semi").agg(F.sum("rating")).first()[0] or 0
    assert totals + missed == valid.agg(F.sum("rating")).first()[0]


def test_similarity_agrees_with_co_rated_pairs(spark, base):
    pairs = rating_jobs.co_rated_pairs(spark, base)
    sims = rating_jobs.item_cosine_similarity(spark, base)
    per_pair = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(per_pair.collect()) == sorted(sims.select("item_a", "item_b", "n_common").collect())
