"""Streaming jobs: stream equals batch, replays and restarts change nothing, late data."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddy.operators import offsets as O
from eddy.operators import tables as Tb
from eddy.operators import windows as W
from eddy.plans import messages as M
from eddy.plans import streams as S
from eddy.plans import words as Wp
from eddy.sources.kafka import KAFKA_SCHEMA, stream_landed_records
from eddy.sources.socket import stream_landed_lines
from eddy.streaming import jobs as J
from eddy.streaming.sinks import EpochTable


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_stream_equals_batch(spark, root):
    assert _rows(S.socket_word_count_job(spark, root)) == _rows(Wp.socket_word_counts(spark, root))
    assert _rows(S.kafka_word_count_job(spark, root)) == _rows(Wp.kafka_word_counts(spark, root))
    assert _rows(S.stream_topic_a_last_minute(spark, root)) == _rows(M.window_sliding_60s_10s(spark, root))
    assert _rows(S.stream_window_totals_zero_fill(spark, root)) == _rows(M.window_total_count(spark, root))
    assert _rows(S.windows_from_archive(spark, root)) == _rows(M.multi_window_fanout(spark, root))
    assert _rows(S.word_count_restart_job(spark, root)) == _rows(Wp.restart_word_counts(spark, root))
    assert _rows(S.stream_word_totals(spark, root)) == _rows(Wp.kafka_word_totals(spark, root))


def test_topic_a_job_totals_and_types(spark, root):
    got = S.topic_a_window_job(spark, root)
    totals = got.where("kind = 'total'").select("spec", "window_end_s", "n")
    assert _rows(totals) == _rows(M.window_total_count(spark, root))
    types = got.where("kind = 'type'").select("spec", "window_end_s", "messageType", "n")
    assert _rows(types) == _rows(M.multi_window_fanout(spark, root))


def test_sources_keep_every_row(spark, root):
    lines = S.source_socket_lines(spark, root)
    assert _rows(lines) == _rows(spark.read.parquet(f"{root}/socket_lines.parquet"))
    recs = S.source_kafka_topics(spark, root)
    assert _rows(recs) == _rows(M.dedupe_kafka_records(spark, root))
    orders = S.source_kafka_topics(spark, root, "orders").count()
    test = S.source_kafka_topics(spark, root, " test ").count()
    assert orders + test == recs.count()


def test_archive_and_sql_group_count(spark, root):
    archived = S.message_archive_job(spark, root)
    parsed = M.json_parse(spark, root)
    assert archived.count() == parsed.count()
    counts = S.window_sql_group_count_job(spark, root)
    assert counts.agg(F.sum("n")).first()[0] == parsed.count()


def _split_table(src: str, folder: str, name: str, parts: int, order_by: str | None = None) -> None:
    t = pq.read_table(src)
    if order_by:
        t = t.sort_by(order_by)
    step = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/{name}-{i:02d}.parquet")


def test_restart_and_replay_leave_word_counts_unchanged(spark, root, scratch_dir):
    """Three input files, one per trigger; stop after the first, restart, then rerun."""
    inbox = f"{scratch_dir}/inbox"
    _split_table(f"{root}/socket_lines.parquet", inbox, "socket_lines", 3)
    table, ckpt, view = f"{scratch_dir}/table", f"{scratch_dir}/ckpt", "restart_counts"
    first = stream_landed_lines(spark, inbox, "socket_lines-00.parquet")
    J.word_count_job(first, table, ckpt, view).run_to_end()
    rest = stream_landed_lines(spark, inbox, "socket_lines-*.parquet", max_files_per_trigger=1)
    J.word_count_job(rest, table, ckpt, view).run_to_end()
    J.word_count_job(rest, table, ckpt, view).run_to_end()
    got = spark.table(f"global_temp.{view}").select("batch_id", "batch_time", "name", "count")
    assert _rows(got) == _rows(Wp.socket_word_counts(spark, root))


def test_replayed_micro_batch_overwrites_only_itself(spark, scratch_dir):
    sink = J.word_count_table(f"{scratch_dir}/t", None)
    # Lines made up for the test.
    at = datetime(2026, 11, 2, tzinfo=timezone.utc)
    batch0 = spark.createDataFrame([("red blue red", at), ("blue", at)], "value string, ts timestamp")
    batch1 = spark.createDataFrame([("red green", at.replace(second=5))], "value string, ts timestamp")
    empty = spark.createDataFrame([], "value string, ts timestamp")
    for epoch, df in [(0, batch0), (1, batch1), (2, empty), (0, batch0), (1, batch1)]:
        sink.write(J._count_lines(df), epoch)
    got = Counter((r.name, r["count"]) for r in sink.result(spark).collect())
    assert got == Counter({("red", 2): 1, ("blue", 2): 1, ("red", 1): 1, ("green", 1): 1})


def test_appends_to_existing_table_once(spark, root, scratch_dir):
    table_dir = f"{scratch_dir}/word_counts"
    spark.read.parquet(f"{root}/prior_counts.parquet").write.parquet(table_dir)
    Tb.register_table(spark, "appended_counts", table_dir, Tb.WORD_TABLE_SCHEMA)
    before = spark.table("appended_counts").count()
    lines = stream_landed_records(spark, root, "line_msgs.parquet")
    ckpt = f"{scratch_dir}/ckpt"
    J.append_word_counts_job(spark, lines, "appended_counts", 7, ckpt, repeats_within=J.EVER).run_to_end()
    after = Tb.refresh(spark, "appended_counts")
    new = after.where("run_id = 7")
    assert after.count() == before + new.count()
    expected = Wp.kafka_word_counts(spark, root, topics=None)
    assert _rows(new, ["batch_id", "name", "count"]) == _rows(expected, ["batch_id", "name", "count"])
    assert after.schema == Tb.WORD_TABLE_SCHEMA or [f.name for f in after.schema] == Tb.WORD_TABLE_SCHEMA.fieldNames()
    # A second run on the same checkpoint finds nothing new to append.
    J.append_word_counts_job(spark, lines, "appended_counts", 7, ckpt, repeats_within=J.EVER).run_to_end()
    assert Tb.refresh(spark, "appended_counts").count() == after.count()


def _kafka_rows(secs, mtype="add"):
    # Order messages made up for the test.
    rows = []
    for i, s in enumerate(secs):
        rows.append({
            "key": None, "value": ('{"topic":"A","messageType":"%s"}' % mtype).encode(),
            "topic": "orders", "partition": 0, "offset": i,
            "timestamp": datetime.fromtimestamp(s, tz=timezone.utc), "timestampType": 0,
        })
    return rows


def test_watermark_drops_late_records(spark, scratch_dir):
    """Batches at [1], [30], [31], [2, 60] with 10 s windows and no delay: (10,1), (40,2)."""
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    offset = 0
    for i, secs in enumerate([[1], [30], [31], [2, 60]]):
        rows = _kafka_rows(secs)
        for r in rows:
            r["offset"] = offset
            offset += 1
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{inbox}/part-{i}.parquet")
    stream = stream_landed_records(spark, inbox, "part-*.parquet", max_files_per_trigger=1)
    out = f"{scratch_dir}/out"
    J.watermarked_window_job(stream, out, f"{scratch_dir}/ckpt", W.WindowSpec("10s", 10, 10), delay="0 seconds").run_to_end()
    got = sorted((r.window_end_s, r.n) for r in spark.read.parquet(out).collect())
    assert got == [(10, 1), (40, 2)]


def test_late_records_still_count_in_live_windows(spark, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    schema = spark.createDataFrame([], KAFKA_SCHEMA)
    offset = 0
    for i, secs in enumerate([[100], [300], [105]]):
        rows = _kafka_rows(secs)
        for r in rows:
            r["offset"] = offset
            offset += 1
        spark.createDataFrame(rows, schema.schema).coalesce(1).write.parquet(f"{inbox}/batch-{i}")
    stream = spark.readStream.schema(KAFKA_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(inbox)
    job = J.topic_a_window_job(stream, f"{scratch_dir}/w", None, f"{scratch_dir}/c", specs=[W.ONE_SECOND]).run_to_end()
    got = {r.window_end_s: r.n for r in job.sink.result(spark).where("kind = 'total'").collect()}
    assert got == {101: 1, 301: 1, 106: 1}


def test_idle_input_still_reports_zero_windows(spark, scratch_dir):
    """No records at all: heartbeats alone give 0 totals for the current windows."""
    import time

    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    stream = stream_landed_records(spark, inbox, "*.parquet")
    job = J.topic_a_window_job(
        stream, f"{scratch_dir}/w", None, f"{scratch_dir}/c", specs=[W.ONE_SECOND],
        trigger={"processingTime": "1 second"}, heartbeat_rows_per_second=2,
    )
    deadline = time.time() + 60
    while time.time() < deadline and not os.path.exists(f"{scratch_dir}/w"):
        time.sleep(1)
    time.sleep(3)
    job.query.stop()
    totals = job.sink.result(spark).where("kind = 'total'").collect()
    assert totals and all(r.n == 0 for r in totals)


def test_report_lines_stored_as_windows_close(spark, root, scratch_dir):
    """Three slices in time order, one per trigger: stored lines equal the batch report of closed windows."""
    inbox = f"{scratch_dir}/inbox"
    _split_table(f"{root}/order_msgs.parquet", inbox, "order_msgs", 3, order_by="timestamp")
    stream = stream_landed_records(spark, inbox, "order_msgs-*.parquet", max_files_per_trigger=1)
    job = J.topic_a_window_job(
        stream, f"{scratch_dir}/w", checkpoint=f"{scratch_dir}/c", report_dir=f"{scratch_dir}/lines",
        quarantine_dir=f"{scratch_dir}/q", repeats_within=J.EVER,
    ).run_to_end()
    stored = spark.read.parquet(f"{scratch_dir}/lines")
    assert stored.count() > 0
    expected = M.window_report_lines(spark, root)
    closed = stored.groupBy("spec").agg(F.max("window_end_s").alias("hi"))
    want = expected.join(closed, "spec").where(F.col("window_end_s") <= F.col("hi")).drop("hi")
    got = stored.select("spec", "window_end_s", "line")
    assert _rows(got) == _rows(want)
    rejected = spark.read.parquet(f"{scratch_dir}/q").drop("epoch")
    assert _rows(rejected) == _rows(M.json_reject_quarantine(spark, root).select(rejected.columns))


@pytest.mark.parametrize("within", ["10 minutes", J.EVER])
def test_record_repeated_in_a_later_micro_batch_counts_once(spark, root, scratch_dir, within):
    """The second file repeats a third of the first; each Kafka record still counts once."""
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    t = pq.read_table(f"{root}/line_msgs.parquet")
    pq.write_table(t, f"{inbox}/lines-0.parquet")
    pq.write_table(t.slice(0, t.num_rows // 3), f"{inbox}/lines-1.parquet")
    stream = stream_landed_records(spark, inbox, "lines-*.parquet", max_files_per_trigger=1)
    job = J.kafka_word_count_job(
        stream, f"{scratch_dir}/t", f"{scratch_dir}/c", "repeat_counts", repeats_within=within
    ).run_to_end()
    got = spark.table("global_temp.repeat_counts").select("batch_id", "batch_time", "name", "count")
    assert _rows(got) == _rows(Wp.kafka_word_counts(spark, root, topics=None))
    assert job.sink.rows(spark).select("epoch").distinct().count() >= 1


def test_late_records_correct_appended_batches(spark, root, scratch_dir):
    """Ten slices in file order, one per trigger, with a stop: one exact row per batch and name throughout."""
    inbox = f"{scratch_dir}/inbox"
    _split_table(f"{root}/line_msgs.parquet", inbox, "lines", 10)
    table_dir = f"{scratch_dir}/word_counts"
    spark.read.parquet(f"{root}/prior_counts.parquet").limit(5).write.parquet(table_dir)
    Tb.register_table(spark, "late_batches", table_dir, Tb.WORD_TABLE_SCHEMA)
    for files in ("lines-0[0-4].parquet", "lines-*.parquet", "lines-*.parquet"):
        stream = stream_landed_records(spark, inbox, files, max_files_per_trigger=1)
        J.append_word_counts_job(spark, stream, "late_batches", 9, f"{scratch_dir}/c", repeats_within=J.EVER).run_to_end()
    assert len([f for f in os.listdir(table_dir) if f.startswith("part-9-")]) > 10
    table = Tb.refresh(spark, "late_batches")
    assert table.where("run_id is null or run_id <> 9").count() == 5
    expected = Wp.kafka_word_counts(spark, root, topics=None)
    assert _rows(table.where("run_id = 9"), ["batch_id", "name", "count"]) == _rows(expected, ["batch_id", "name", "count"])


def test_tables_stored_as_folders_stream_like_single_files(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("order_msgs", "line_msgs", "socket_lines", "offset_commits"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (S.source_socket_lines, S.source_kafka_topics, S.socket_word_count_job, S.kafka_word_count_job,
                  S.topic_a_window_job, S.message_archive_job, S.windows_from_archive, S.window_sql_group_count_job,
                  S.word_count_restart_job, S.stream_word_totals):
        assert _rows(query(spark, scratch_dir)) == _rows(query(spark, small)), query.__name__


def test_runs_share_a_contiguous_commit_log_without_broadcast_estimates(spark, data_dir, scratch_dir):
    """Two runs, the second resuming after the first from the log both write; automatic broadcasting is off."""
    root, inbox, log = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/inbox", f"{scratch_dir}/log"
    _split_table(f"{root}/line_msgs.parquet", inbox, "lines", 4, order_by="offset")
    first = O.partition_first_offsets(spark.read.parquet(f"{root}/line_msgs.parquet"))
    none = spark.createDataFrame([], J.COMMIT_SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for run, files in ((3, "lines-0[01].parquet"), (4, "lines-*.parquet")):
            done = spark.read.schema(J.COMMIT_SCHEMA).parquet(log) if run == 4 else none
            resume = spark.createDataFrame(O.resume_points(done, first).collect(), O.resume_points(done, first).schema)
            stream = stream_landed_records(spark, inbox, files, max_files_per_trigger=1)
            J.restart_word_count_job(stream, resume, f"{scratch_dir}/t{run}", log, f"{scratch_dir}/c{run}", run, None,
                                     repeats_within=J.EVER).run_to_end()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    commits = spark.read.schema(J.COMMIT_SCHEMA).parquet(log)
    assert {r.run_id for r in commits.select("run_id").distinct().collect()} == {3, 4}
    assert O.commit_log_check(commits, first).where("not contiguous").count() == 0
    ends = {(r.topic, r.partition): r.e for r in commits.groupBy("topic", "partition").agg(F.max("end_offset").alias("e")).collect()}
    lines = spark.read.parquet(f"{root}/line_msgs.parquet").groupBy("topic", "partition").agg(F.max("offset").alias("o")).collect()
    assert ends == {(r.topic, r.partition): r.o + 1 for r in lines}


def test_replayed_archive_micro_batch_counts_once(spark, scratch_dir):
    archive = EpochTable(f"{scratch_dir}/archive")
    # An archived message made up for the test.
    row = (1005, "orders", 0, 7, datetime.fromtimestamp(1001, tz=timezone.utc), "1", "A", None, "o1", "add")
    rows = spark.createDataFrame([row], J.ARCHIVE_SCHEMA[:-1])
    for _ in range(2):
        archive.write(rows, 0)
        stream = spark.readStream.schema(J.ARCHIVE_SCHEMA).parquet(archive.path)
        job = J.archive_window_job(stream, archive.path, f"{scratch_dir}/w", f"{scratch_dir}/c", W.ONE_SECOND).run_to_end()
        assert [(r.window_end_s, r.messageType, r.n) for r in job.sink.result(spark).collect()] == [(1002, "add", 1)]


def test_epoch_table_merges_completed_ranges_only(spark, scratch_dir):
    """Sums stay right through merges, replays and removals; a merge reads no micro-batch outside its range."""
    table = EpochTable(f"{scratch_dir}/t", keys=["k"], values=["n"], merge=2, levels=2, grace=3)
    read, plain_read = [], table._read
    table._read = lambda spark, parts: read.append(parts) or plain_read(spark, parts)
    for e in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]:
        table.write(spark.createDataFrame([("a", 1), (f"b{e % 2}", e)], "k string, n long"), e)
    assert read == [[(0, 0), (0, 1)], [(1, 1), (0, 2), (0, 3)], [(1, 1), (0, 2), (0, 3)], [(0, 4), (0, 5)], [(1, 5), (0, 6), (0, 7)]]
    assert table.parts(spark) == [(2, 3), (2, 7), (0, 8)]
    for reader in (table, EpochTable(table.path, keys=["k"], values=["n"], merge=2, levels=2)):
        assert {r.k: r.n for r in reader.result(spark).collect()} == {"a": 9, "b0": 0 + 2 + 4 + 6 + 8, "b1": 1 + 3 + 5 + 7}
    assert sorted(os.listdir(f"{table.path}/level=0")) == ["epoch=6", "epoch=7", "epoch=8"]


def test_epoch_table_removes_expired_folders(spark, scratch_dir):
    table = EpochTable(f"{scratch_dir}/t", keys=["k"], values=["n"], merge=2, levels=1, grace=1)
    for e in range(8):
        table.keep = f"k > {e - 3}"
        table.write(spark.createDataFrame([(e, 1)], "k long, n long"), e)
        table.expire(spark, e)
    assert sorted(r.k for r in table.result(spark).collect()) == [5, 6, 7]
    assert sorted(os.listdir(f"{table.path}/level=1")) == ["epoch=5", "epoch=7"]


def test_live_word_counts_keep_the_last_day(spark, root, scratch_dir):
    """Ten slices in file order, one per trigger, with a stop: as if everything had come at once."""
    inbox = f"{scratch_dir}/inbox"
    _split_table(f"{root}/line_msgs.parquet", inbox, "lines", 10)
    for files in ("lines-0[0-4].parquet", "lines-*.parquet"):
        stream = stream_landed_records(spark, inbox, files, max_files_per_trigger=1)
        job = J.kafka_word_count_job(stream, f"{scratch_dir}/t", f"{scratch_dir}/c", "kept", repeats_within=J.EVER,
                                     keep_hours=24).run_to_end()
    counts = Wp.kafka_word_counts(spark, root, topics=None)
    newest = counts.agg(F.max("batch_id")).first()[0]
    kept = counts.where(F.col("batch_id") > newest - 24 * 720)
    assert 0 < kept.count() < counts.count()
    columns = ["batch_id", "batch_time", "name", "count"]
    assert _rows(spark.table("global_temp.kept"), columns) == _rows(kept, columns)
    assert _rows(S.live_word_retention_job(spark, root), columns) == _rows(kept, columns)


def test_sql_group_count_matches_batch_grouping(spark, root):
    got = S.window_sql_group_count_job(spark, root, field="messageType")
    parsed = M.parsed_messages(spark, root)
    from eddy.functions.text import epoch_seconds

    want = parsed.groupBy((epoch_seconds("timestamp") + 1).alias("window_end_s"), "messageType").count()
    assert _rows(got, ["window_end_s", "n"]) == _rows(want.withColumnRenamed("count", "n"), ["window_end_s", "n"])


def test_stream_equals_batch_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert _rows(S.socket_word_count_job(spark, odd)) == _rows(Wp.socket_word_counts(spark, odd))
    assert _rows(S.stream_topic_a_last_minute(spark, odd)) == _rows(M.window_sliding_60s_10s(spark, odd))
    assert _rows(S.source_socket_lines(spark, odd)) == _rows(spark.read.parquet(f"{odd}/socket_lines.parquet"))


def test_streaming_state_is_split_by_the_size_of_the_table(spark, scratch_dir, monkeypatch):
    spark.range(20_000).write.parquet(f"{scratch_dir}/order_msgs.parquet")
    partitions = S._stream_sized(S.ORDER_MSGS)(lambda spark, root: int(spark.conf.get("spark.sql.shuffle.partitions")))
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    assert partitions(spark, scratch_dir) == cores
    monkeypatch.setattr(S, "STATE_BYTES", 500)
    assert partitions(spark, scratch_dir) > 80_000 // 500 > cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
