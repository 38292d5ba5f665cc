"""Physical-plan shape: partial aggregation before shuffles, broadcast lookups,
distributed top-k, pruned scans, and no Python evaluation in any job."""

import pytest

from tallyframe.operators import graph
from tallyframe.plans import ad_jobs, geo_jobs, rating_jobs, text_jobs, weblog_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [
    weblog_jobs.hits_per_ip, text_jobs.word_count, text_jobs.word_window_counts,
    rating_jobs.item_cosine_similarity, ad_jobs.high_cost_keywords])
def test_keyed_counts_aggregate_partially_before_the_shuffle(spark, base, job):
    assert "partial_" in plan_of(job(spark, base))


def test_top_n_is_distributed_top_k(spark, base):
    for df in (weblog_jobs.top_talker_ips(spark, base), ad_jobs.low_cost_sites(spark, base),
               text_jobs.top_words(spark, base)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_title_lookup_is_broadcast(spark, base):
    valid = rating_jobs.parse_flat_ratings(spark, base)
    from tallyframe.operators import ratings
    plan = plan_of(ratings.rating_totals(valid, rating_jobs.titles(spark, base)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_nearest_centroid_does_not_shuffle_points(spark, base):
    plan = plan_of(geo_jobs.nearest_centroid(spark, base))
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, base):
    df = rating_jobs.parse_flat_ratings(spark, base)
    assert "ReadSchema: struct<line:string>" in plan_of(df)


@pytest.mark.parametrize("job", [
    weblog_jobs.parse_access_log, text_jobs.sentiment_with_modifiers, rating_jobs.item_pearson_similarity,
    geo_jobs.one_round_centroids, ad_jobs.parse_ad_lines])
def test_no_python_evaluation(spark, base, job):
    plan = plan_of(job(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_links_stay_in_place_when_pages_follow_them(spark, base):
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in off.items():
        spark.conf.set(name, value)
    try:
        links = spark.createDataFrame([(f"p{i}", f"p{i * 7 % 50}") for i in range(200)], "src string, dst string")
        placed = graph.place_links(links)
        joined = placed.from_pages(graph.all_nodes(links))
        joined.collect()
        above_links = plan_of(joined).split("InMemoryTableScan")[0]
        assert "SortMergeJoin" in above_links and "Exchange" not in above_links
    finally:
        for name in off:
            spark.conf.unset(name)
