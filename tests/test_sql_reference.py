"""Queries compared with their reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from eddy.plans import messages, offsets, streams, tables, words

TABLES = ["order_msgs", "line_msgs", "socket_lines", "prior_counts", "offset_commits"]

CASES = [
    ("parquet_external_table", tables.parquet_external_table, tables.STORED_ROWS_SQL),
    ("sink_parquet_ignore", tables.sink_parquet_ignore, tables.STORED_ROWS_SQL),
    ("compact_word_table", tables.compact_word_table, tables.STORED_ROWS_SQL),
    ("sql_over_live_table", tables.sql_over_live_table, tables.WORD_TOTAL_SQL),
    ("retain_24h", tables.retain_24h, tables.RETAINED_ROWS_SQL),
    ("dedupe_replayed_batches", tables.dedupe_replayed_batches, tables.REPLAY_FREE_ROWS_SQL),
    ("hourly_word_rollup", tables.hourly_word_rollup, tables.HOURLY_TOTALS_SQL),
    ("run_history", tables.run_history, tables.RUN_SUMMARY_SQL),
    ("top_words_last_24h", tables.top_words_last_24h, tables.TOP_WORDS_SQL),
    ("split_words", words.split_words, words.SOCKET_TOKENS_SQL),
    ("socket_word_counts", words.socket_word_counts, words.SOCKET_WORD_COUNTS_SQL),
    ("batch_word_summary", words.batch_word_summary, words.BATCH_SUMMARY_SQL),
    ("running_word_totals", words.running_word_totals, words.RUNNING_TOTALS_SQL),
    ("offset_gaps", offsets.offset_gaps, offsets.OFFSET_GAPS_SQL),
    ("late_arrivals_by_partition", offsets.late_arrivals_by_partition, offsets.LATE_RECORDS_SQL),
    ("resume_offsets", offsets.resume_offsets, offsets.RESUME_POINTS_SQL),
    ("consumer_backlog", offsets.consumer_backlog, offsets.BACKLOG_SQL),
    ("commit_log_check", offsets.commit_log_check, offsets.COMMIT_CHAIN_SQL),
    ("hot_keys_by_topic", offsets.hot_keys_by_topic, offsets.HOT_KEYS_SQL),
    ("dedupe_kafka_records", messages.dedupe_kafka_records, messages.DISTINCT_RECORDS_SQL),
    ("source_kafka_topics", streams.source_kafka_topics, messages.DISTINCT_RECORDS_SQL),
    ("micro_batch_assign", messages.micro_batch_assign, messages.MICRO_BATCHES_SQL),
    ("publish_live_view", tables.publish_live_view, tables.STORED_ROWS_SQL),
    ("union_all_batches", words.union_all_batches, words.ACCUMULATED_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, duck, name, query, sql):
    root, con = duck
    df = query(spark, root)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert got == want
