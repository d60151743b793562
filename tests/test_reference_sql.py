"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from quarry.plans import catalog_jobs, graph_jobs, network_jobs, player_models, sort_jobs, spam_models, store_models, text_jobs
from quarry.streaming import jobs as streaming_jobs
from tests.helpers import assert_same_rows

CASES = [
    (text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    (text_jobs.word_count_ranked, text_jobs.WORD_COUNT_RANKED_SQL),
    (text_jobs.bigram_count, text_jobs.BIGRAM_COUNT_SQL),
    (text_jobs.inverted_index, text_jobs.INVERTED_INDEX_SQL),
    (text_jobs.top_words_batch, streaming_jobs.STREAM_TOP_WORDS_SQL),
    (text_jobs.top_bigrams_batch, streaming_jobs.STREAM_TOP_BIGRAMS_SQL),
    (network_jobs.load_ip_trace, network_jobs.LOAD_IP_TRACE_SQL),
    (network_jobs.address_forms, network_jobs.ADDRESS_FORMS_SQL),
    (network_jobs.tcp_fanout, network_jobs.TCP_FANOUT_SQL),
    (network_jobs.firewall_log, network_jobs.FIREWALL_LOG_SQL),
    (network_jobs.blocked_connections_by_source, network_jobs.BLOCKED_CONNECTIONS_BY_SOURCE_SQL),
    (network_jobs.firewall_log_hosts, network_jobs.FIREWALL_LOG_HOSTS_SQL),
    (network_jobs.blocked_rows_by_host, network_jobs.BLOCKED_ROWS_BY_HOST_SQL),
    (network_jobs.packets_with_verdict, network_jobs.PACKETS_WITH_VERDICT_SQL),
    (network_jobs.packets_without_verdict, network_jobs.PACKETS_WITHOUT_VERDICT_SQL),
    (network_jobs.packets_after_block, network_jobs.PACKETS_AFTER_BLOCK_SQL),
    (network_jobs.host_traffic, network_jobs.HOST_TRAFFIC_SQL),
    (catalog_jobs.top_land_area, catalog_jobs.TOP_LAND_AREA_SQL),
    (catalog_jobs.population_grid, catalog_jobs.POPULATION_GRID_SQL),
    (text_jobs.file_keywords, text_jobs.FILE_KEYWORDS_SQL),
    (catalog_jobs.language_leaders, catalog_jobs.LANGUAGE_LEADERS_SQL),
    (graph_jobs.clean_edges, graph_jobs.CLEAN_EDGES_SQL),
    (graph_jobs.vertex_neighbors, graph_jobs.VERTEX_NEIGHBORS_SQL),
    (graph_jobs.triangles, graph_jobs.TRIANGLES_SQL),
    (graph_jobs.triangle_count, graph_jobs.TRIANGLE_COUNT_SQL),
    (sort_jobs.parse_sort_records, sort_jobs.PARSE_SORT_RECORDS_SQL),
    (sort_jobs.sort_range_boundaries, sort_jobs.SORT_RANGE_BOUNDARIES_SQL),
    (sort_jobs.range_partitioned_sort, sort_jobs.RANGE_PARTITIONED_SORT_SQL),
    (sort_jobs.sequence_file_roundtrip, sort_jobs.SEQUENCE_FILE_ROUNDTRIP_SQL),
    (store_models.summarize_columns, store_models.SUMMARIZE_COLUMNS_SQL),
    (store_models.histogram_bins, store_models.HISTOGRAM_BINS_SQL),
    (store_models.mean_by_level, store_models.MEAN_BY_LEVEL_SQL),
    (store_models.first_rows, store_models.FIRST_ROWS_SQL),
    (store_models.correlate_with_target, store_models.CORRELATE_WITH_TARGET_SQL),
    (store_models.interaction_terms, store_models.INTERACTION_TERMS_SQL),
    (store_models.split_by_flag, store_models.SPLIT_BY_FLAG_SQL),
    (store_models.design_matrix, store_models.DESIGN_MATRIX_SQL),
    (store_models.load_store_table, store_models.LOAD_STORE_TABLE_SQL),
    (player_models.correlation_matrix, player_models.CORRELATION_MATRIX_SQL),
    (player_models.complete_players, player_models.COMPLETE_PLAYERS_SQL),
    (player_models.column_quantiles, player_models.COLUMN_QUANTILES_SQL),
    (player_models.iqr_outliers, player_models.IQR_OUTLIERS_SQL),
    (player_models.mean_standard_error, player_models.MEAN_STANDARD_ERROR_SQL),
    (spam_models.roc_curve, spam_models.ROC_CURVE_SQL),
    (spam_models.roc_auc, spam_models.ROC_AUC_SQL),
    (spam_models.spam_feature_profile, spam_models.SPAM_FEATURE_PROFILE_SQL),
    (streaming_jobs.stream_word_count, streaming_jobs.STREAM_WORD_COUNT_SQL),
    (streaming_jobs.stream_top_words, streaming_jobs.STREAM_TOP_WORDS_SQL),
    (streaming_jobs.stream_bigram_count, streaming_jobs.STREAM_BIGRAM_COUNT_SQL),
    (streaming_jobs.stream_top_bigrams, streaming_jobs.STREAM_TOP_BIGRAMS_SQL),
    (streaming_jobs.stream_word_count_snapshots, streaming_jobs.STREAM_WORD_COUNT_SNAPSHOTS_SQL),
    (streaming_jobs.stream_file_counts, streaming_jobs.STREAM_FILE_COUNTS_SQL),
    (streaming_jobs.current_verdicts, streaming_jobs.CURRENT_VERDICTS_SQL),
    (streaming_jobs.stream_hourly_traffic, streaming_jobs.STREAM_HOURLY_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck_sf, job, sql):
    assert_same_rows(job(spark, sf), duck_sf.execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).df())
