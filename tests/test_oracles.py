"""Every job with a defined answer equals its DuckDB reference SQL on real tables."""

import pytest

from tallyframe.plans import (ad_jobs, ad_sql, etl_jobs, etl_sql, geo_jobs, graph_jobs, graph_sql, rating_jobs,
                              rating_sql, text_jobs, text_sql, weblog_jobs, weblog_sql)

from .helpers import duck_rows, rows_of

CASES = {
    "parse_ad_lines": (ad_jobs.parse_ad_lines, ad_sql.PARSE_AD_LINES, False),
    "low_cost_sites": (ad_jobs.low_cost_sites, ad_sql.LOW_COST_SITES, True),
    "high_cost_keywords": (ad_jobs.high_cost_keywords, ad_sql.HIGH_COST_KEYWORDS, True),
    "device_status_etl_job": (etl_jobs.device_status_etl_job, etl_sql.DEVICE_STATUS, False),
    "hail_severe_points": (etl_jobs.hail_severe_points, etl_sql.HAIL_SEVERE_POINTS, False),
    "account_models_job": (etl_jobs.account_models_job, etl_sql.ACCOUNT_MODELS, False),
    "parse_activations": (etl_jobs.parse_activations, etl_sql.PARSE_ACTIVATIONS, False),
    "nearest_centroid": (geo_jobs.nearest_centroid, etl_sql.NEAREST_CENTROID, False),
    "cluster_radius": (geo_jobs.cluster_radius, etl_sql.CLUSTER_RADIUS, False),
    "one_round_centroids": (geo_jobs.one_round_centroids, etl_sql.ONE_ROUND_CENTROIDS, False),
    "hail_distance_to_site": (geo_jobs.hail_distance_to_site, etl_sql.HAIL_DISTANCE_TO_SITE, False),
    "pagerank_job": (graph_jobs.pagerank_job, graph_sql.PAGERANK, False),
    "pagerank_all_nodes": (graph_jobs.pagerank_all_nodes, graph_sql.PAGERANK_ALL_NODES, False),
    "pagerank_top_pages": (graph_jobs.pagerank_top_pages, graph_sql.PAGERANK_TOP_PAGES, True),
    "adjacency_lists": (graph_jobs.adjacency_lists, graph_sql.ADJACENCY_LISTS, False),
    "transition_matrix": (graph_jobs.transition_matrix, graph_sql.TRANSITION_MATRIX, False),
    "stochastic_pagerank": (graph_jobs.stochastic_pagerank, graph_sql.STOCHASTIC_PAGERANK, False),
    "link_matrix_vector_product": (graph_jobs.link_matrix_vector_product, graph_sql.LINK_MATRIX_VECTOR_PRODUCT,
                                   False),
    "rating_totals_job": (rating_jobs.rating_totals_job, rating_sql.RATING_TOTALS, False),
    "top_rated_titles": (rating_jobs.top_rated_titles, rating_sql.TOP_RATED_TITLES, True),
    "parse_flat_ratings": (rating_jobs.parse_flat_ratings, rating_sql.PARSE_FLAT_RATINGS, False),
    "parse_titles": (rating_jobs.parse_titles, rating_sql.PARSE_TITLES, False),
    "unmatched_rating_items": (rating_jobs.unmatched_rating_items, rating_sql.UNMATCHED_RATING_ITEMS, False),
    "rating_blocks_to_ratings": (rating_jobs.rating_blocks_to_ratings, rating_sql.RATING_BLOCKS_TO_RATINGS, False),
    "probe_targets": (rating_jobs.probe_targets, rating_sql.PROBE_TARGETS, False),
    "probe_pairs_missing_from_training": (rating_jobs.probe_pairs_missing_from_training,
                                          rating_sql.PROBE_PAIRS_MISSING_FROM_TRAINING, False),
    "co_rated_pairs": (rating_jobs.co_rated_pairs, rating_sql.CO_RATED_PAIRS, False),
    "center_ratings": (rating_jobs.center_ratings, rating_sql.CENTER_RATINGS, False),
    "item_cosine_similarity": (rating_jobs.item_cosine_similarity, rating_sql.ITEM_COSINE_SIMILARITY, False),
    "item_pearson_similarity": (rating_jobs.item_pearson_similarity, rating_sql.ITEM_PEARSON_SIMILARITY, False),
    "item_jaccard_similarity": (rating_jobs.item_jaccard_similarity, rating_sql.ITEM_JACCARD_SIMILARITY, False),
    "user_cosine_similarity": (rating_jobs.user_cosine_similarity, rating_sql.USER_COSINE_SIMILARITY, False),
    "probe_rmse_item_mean": (rating_jobs.probe_rmse_item_mean, rating_sql.PROBE_RMSE_ITEM_MEAN, False),
    "top_similar_items": (rating_jobs.top_similar_items, rating_sql.TOP_SIMILAR_ITEMS, False),
    "word_count": (text_jobs.word_count, text_sql.WORD_COUNT, False),
    "top_words": (text_jobs.top_words, text_sql.TOP_WORDS, True),
    "avg_word_length_job": (text_jobs.avg_word_length_job, text_sql.AVG_WORD_LENGTH, False),
    "avg_word_length_folded": (text_jobs.avg_word_length_folded, text_sql.AVG_WORD_LENGTH_FOLDED, False),
    "sentiment_word_count_job": (text_jobs.sentiment_word_count_job, text_sql.SENTIMENT_WORD_COUNT, False),
    "sentiment_score": (text_jobs.sentiment_score, text_sql.SENTIMENT_SCORE, False),
    "sentiment_score_weighted": (text_jobs.sentiment_score_weighted, text_sql.SENTIMENT_SCORE_WEIGHTED, False),
    "sentiment_by_work": (text_jobs.sentiment_by_work, text_sql.SENTIMENT_BY_WORK, False),
    "sentiment_with_modifiers": (text_jobs.sentiment_with_modifiers, text_sql.SENTIMENT_WITH_MODIFIERS, False),
    "word_pair_count_job": (text_jobs.word_pair_count_job, text_sql.WORD_PAIR_COUNT, False),
    "token_table": (text_jobs.token_table, text_sql.TOKEN_TABLE, False),
    "word_window_counts": (text_jobs.word_window_counts, text_sql.WORD_WINDOW_COUNTS, False),
    "inverted_index_job": (text_jobs.inverted_index_job, text_sql.INVERTED_INDEX, False),
    "inverted_index_long": (text_jobs.inverted_index_long, text_sql.INVERTED_INDEX_LONG, False),
    "word_count_without_stop_words": (text_jobs.word_count_without_stop_words,
                                      text_sql.WORD_COUNT_WITHOUT_STOP_WORDS, False),
    "parse_access_log": (weblog_jobs.parse_access_log, weblog_sql.PARSE_ACCESS_LOG, False),
    "hits_per_ip_job": (weblog_jobs.hits_per_ip_job, weblog_sql.HITS_PER_IP, False),
    "top_talker_ips": (weblog_jobs.top_talker_ips, weblog_sql.TOP_TALKER_IPS, True),
    "count_jpg_requests": (weblog_jobs.count_jpg_requests, weblog_sql.COUNT_JPG_REQUESTS, False),
    "html_request_counts": (weblog_jobs.html_request_counts, weblog_sql.HTML_REQUEST_COUNTS, False),
    "html_visitor_keys_job": (weblog_jobs.html_visitor_keys_job, weblog_sql.HTML_VISITOR_KEYS, False),
    "log_summary": (weblog_jobs.log_summary, weblog_sql.LOG_SUMMARY, False),
    "hits_per_ip_by_day": (weblog_jobs.hits_per_ip_by_day, weblog_sql.HITS_PER_IP_BY_DAY, False),
    "ad_click_through_rate": (ad_jobs.ad_click_through_rate, ad_sql.AD_CLICK_THROUGH_RATE, False),
    "duplicate_log_lines": (weblog_jobs.duplicate_log_lines, weblog_sql.DUPLICATE_LOG_LINES, False),
    "late_log_lines": (weblog_jobs.late_log_lines, weblog_sql.LATE_LOG_LINES, False),
    "page_flow_job": (weblog_jobs.page_flow_job, weblog_sql.PAGE_FLOW, False),
    "visitor_retention_job": (weblog_jobs.visitor_retention_job, weblog_sql.VISITOR_RETENTION, False),
    "request_bursts_job": (weblog_jobs.request_bursts_job, weblog_sql.REQUEST_BURSTS, False),
    "monthly_title_chart_job": (rating_jobs.monthly_title_chart_job, rating_sql.MONTHLY_TITLE_CHART, False),
    "weblog_sessions_job": (weblog_jobs.weblog_sessions_job, weblog_sql.WEBLOG_SESSIONS, False),
    "device_tracks_job": (etl_jobs.device_tracks_job, etl_sql.DEVICE_TRACKS, False),
    "next_word_model_job": (text_jobs.next_word_model_job, text_sql.NEXT_WORD_MODEL, False),
    "work_keywords_job": (text_jobs.work_keywords_job, text_sql.WORK_KEYWORDS, False),
    "recommend_titles_job": (rating_jobs.recommend_titles_job, rating_sql.RECOMMEND_TITLES, False),
    "rating_load_audit_job": (rating_jobs.rating_load_audit_job, rating_sql.RATING_LOAD_AUDIT, False),
    "title_totals_by_year": (rating_jobs.title_totals_by_year, rating_sql.TITLE_TOTALS_BY_YEAR, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql, ordered = CASES[name]
    base = f"{data_root}/{folder}"
    assert rows_of(job(spark, base), ordered) == duck_rows(base, sql, ordered)
