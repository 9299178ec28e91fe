"""Every query that SQL can state exactly equals its DuckDB reference
statement, on the regular sample and on the sample of odd rows."""

from __future__ import annotations

import os

import pytest

from skein.plans import accounts, job_queries, listening, messages, text
from tests.oracle import compare, duck

CASES = {
    "top_artists_by_listens": (listening.top_artists_by_listens, listening.TOP_ARTISTS_BY_LISTENS_SQL),
    "top_artists_per_country": (listening.top_artists_per_country, listening.TOP_ARTISTS_PER_COUNTRY_SQL),
    "listening_sessions": (listening.listening_sessions, listening.LISTENING_SESSIONS_SQL),
    "daily_active_listeners": (listening.daily_active_listeners, listening.DAILY_ACTIVE_LISTENERS_SQL),
    "listener_retention": (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    "listening_sessions_per_country": (job_queries.listening_sessions_per_country, listening.SESSIONS_PER_COUNTRY_SQL),
    "weekly_artist_chart_job": (job_queries.weekly_artist_chart_job, listening.WEEKLY_ARTIST_CHART_SQL),
    "late_listen_report": (listening.late_listen_report, listening.LATE_LISTEN_REPORT_SQL),
    "user_listen_summary": (listening.user_listen_summary, listening.USER_LISTEN_SUMMARY_SQL),
    "plays_by_country_artist": (listening.plays_by_country_artist, listening.PLAYS_BY_COUNTRY_ARTIST_SQL),
    "distinct_listens": (listening.distinct_listens, listening.DISTINCT_LISTENS_SQL),
    "file_quality_report": (listening.file_quality_report, listening.FILE_QUALITY_REPORT_SQL),
    "user_play_totals": (listening.user_play_totals, listening.USER_PLAY_TOTALS_SQL),
    "artist_transitions": (listening.artist_transitions, listening.ARTIST_TRANSITIONS_SQL),
    "artist_similarity": (listening.artist_similarity, listening.ARTIST_SIMILARITY_SQL),
    "artist_similarity_by_plays": (listening.artist_similarity_by_plays, listening.ARTIST_SIMILARITY_BY_PLAYS_SQL),
    "recommend_artists_job": (job_queries.recommend_artists_job, listening.RECOMMEND_ARTISTS_SQL),
    "artist_catalogue_job": (job_queries.artist_catalogue_job, listening.ARTIST_CATALOGUE_SQL),
    "artist_mentions_in_tweets": (messages.artist_mentions_in_tweets, messages.ARTIST_MENTIONS_IN_TWEETS_SQL),
    "enriched_plays": (listening.enriched_plays, listening.ENRICHED_PLAYS_SQL),
    "enrich_plays_job": (job_queries.enrich_plays_job, listening.ENRICHED_PLAYS_SQL),
    "enrich_listens_job": (job_queries.enrich_listens_job, listening.ENRICH_LISTENS_JOB_SQL),
    "listen_report_job": (job_queries.listen_report_job, listening.LISTEN_REPORT_JOB_SQL),
    "raw_load_listens_job": (job_queries.raw_load_listens_job, listening.RAW_LOAD_LISTENS_JOB_SQL),
    "raw_load_plays_job": (job_queries.raw_load_plays_job, listening.RAW_LOAD_PLAYS_JOB_SQL),
    "raw_load_play_exports_job": (job_queries.raw_load_play_exports_job, listening.RAW_LOAD_PLAY_EXPORTS_JOB_SQL),
    "raw_load_users_job": (job_queries.raw_load_users_job, listening.RAW_LOAD_USERS_JOB_SQL),
    "projected_tweets": (messages.projected_tweets, messages.EXPORT_TWEETS_JSON_JOB_SQL),
    "upserted_cells": (accounts.upserted_cells, accounts.ACCOUNT_UPSERT_JOB_SQL),
    "listens_per_window": (listening.listens_per_window, listening.LISTENS_PER_WINDOW_SQL),
    "listens_per_window_with_country": (
        listening.listens_per_window_with_country,
        listening.LISTENS_PER_WINDOW_WITH_COUNTRY_SQL,
    ),
    "join_profiles": (listening.join_profiles, listening.JOIN_PROFILES_SQL),
    "parse_listens_lenient": (listening.parse_listens_lenient, listening.LENIENT_LISTENS_SQL),
    "parse_profiles_lenient": (listening.parse_profiles_lenient, listening.LENIENT_PROFILES_SQL),
    "user_dictionary": (listening.user_dictionary, listening.USER_DICTIONARY_SQL),
    "ingest_users_job": (job_queries.ingest_users_job, listening.INGEST_USERS_JOB_SQL),
    "ingest_listens_job": (job_queries.ingest_listens_job, listening.INGEST_LISTENS_JOB_SQL),
    "ingest_plays_job": (job_queries.ingest_plays_job, listening.INGEST_PLAYS_JOB_SQL),
    "user_rejects": (listening.user_rejects, listening.USER_REJECTS_SQL),
    "listen_rejects": (listening.listen_rejects, listening.LISTEN_REJECTS_SQL),
    "play_rejects": (listening.play_rejects, listening.PLAY_REJECTS_SQL),
    "user_profile_conflicts": (listening.user_profile_conflicts, listening.USER_PROFILE_CONFLICTS_SQL),
    "listen_bulk_records": (listening.listen_bulk_records, listening.LISTEN_BULK_RECORDS_SQL),
    "play_bulk_records": (listening.play_bulk_records, listening.PLAY_BULK_RECORDS_SQL),
    "listen_report_join_lines": (listening.listen_report_join_lines, listening.LISTEN_REPORT_JOIN_LINES_SQL),
    "profile_messages_job": (job_queries.profile_messages_job, messages.PROFILE_MESSAGES_JOB_SQL),
    "classify_messages": (messages.classify_messages, messages.CLASSIFY_MESSAGES_SQL),
    "select_tweets": (messages.select_tweets, messages.SELECT_TWEETS_SQL),
    "export_tweets_json_job": (job_queries.export_tweets_json_job, messages.EXPORT_TWEETS_JSON_JOB_SQL),
    "export_tweets_table_job": (job_queries.export_tweets_table_job, messages.EXPORT_TWEETS_TABLE_JOB_SQL),
    "tweet_rejects": (messages.tweet_rejects, messages.TWEET_REJECTS_SQL),
    "keyword_capture": (messages.keyword_capture, messages.KEYWORD_CAPTURE_SQL),
    "hashtag_counts_per_hour": (messages.hashtag_counts_per_hour, messages.HASHTAG_COUNTS_PER_HOUR_SQL),
    "hashtag_cooccurrence": (messages.hashtag_cooccurrence, messages.HASHTAG_COOCCURRENCE_SQL),
    "message_duplicates": (messages.message_duplicates, messages.MESSAGE_DUPLICATES_SQL),
    "word_count_lines": (text.word_count_lines, text.WORD_COUNT_LINES_SQL),
    "word_count_job": (job_queries.word_count_job, text.WORD_COUNT_JOB_SQL),
    "debugging_word_count_job": (job_queries.debugging_word_count_job, text.DEBUGGING_WORD_COUNT_JOB_SQL),
    "count_filter_matches": (text.count_filter_matches, text.COUNT_FILTER_MATCHES_SQL),
    "extract_words": (text.extract_words, text.EXTRACT_WORDS_SQL),
    "count_empty_lines": (text.count_empty_lines, text.COUNT_EMPTY_LINES_SQL),
    "top_words_per_file": (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    "assemble_transcripts": (text.assemble_transcripts, text.ASSEMBLE_TRANSCRIPTS_SQL),
    "transcript_word_count": (text.transcript_word_count, text.TRANSCRIPT_WORD_COUNT_SQL),
    "account_upsert_job": (job_queries.account_upsert_job, accounts.ACCOUNT_UPSERT_JOB_SQL),
    "account_history_job": (job_queries.account_history_job, accounts.ACCOUNT_HISTORY_JOB_SQL),
    "account_rows": (accounts.account_rows, accounts.ACCOUNT_ROWS_SQL),
    "account_lookup_job": (job_queries.account_lookup_job, accounts.ACCOUNT_LOOKUP_JOB_SQL),
    "decode_budget_alerts": (accounts.decode_budget_alerts, accounts.DECODE_BUDGET_ALERTS_SQL),
    "over_budget_instances": (accounts.over_budget_instances, accounts.OVER_BUDGET_INSTANCES_SQL),
    "latest_project_cost": (accounts.latest_project_cost, accounts.LATEST_PROJECT_COST_SQL),
}

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, sample):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} sample")
    query, sql = CASES[name]
    problems = compare(query(spark, folder), duck(folder), sql)
    assert not problems, "\n".join(problems)
