"""Order state, order joins and trending words against plain Python over whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from eddy.plans import messages as M
from eddy.plans import streams as S
from eddy.plans import words as Wp
from eddy.sources.kafka import KAFKA_SCHEMA
from eddy.streaming import orders as O
from eddy.streaming.timelines import TimelineTable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def parsed(spark, root):
    rows = M.parsed_messages(spark, root).where("lower(topic) in ('a', 'b')").collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.src_topic, r.src_partition, r.src_offset))


def test_order_state(spark, root, parsed):
    want = {}
    for r in parsed:
        if r.topic.lower() == "a" and r.orderId is not None:
            n, first = want.get(r.orderId, (0, r.timestamp))[:2]
            want[r.orderId] = (n + 1, first, r.timestamp, r.messageType, r.brokerId)
    assert {r[0]: tuple(r[1:]) for r in S.order_state_job(spark, root).collect()} == want


def test_topic_b_messages_find_their_order(spark, root, parsed):
    latest, want = {}, set()
    for r in sorted(parsed, key=lambda r: (r.timestamp, r.topic.lower(), r.src_topic, r.src_partition, r.src_offset)):
        if r.topic.lower() == "a":
            latest[r.orderId] = (r.src_topic, r.src_partition, r.src_offset, r.timestamp, r.messageType)
        else:
            found = latest.get(r.orderId, (None,) * 5) if r.orderId is not None else (None,) * 5
            want.add((r.src_topic, r.src_partition, r.src_offset, r.timestamp, r.orderId, *found))
    got = S.order_topics_join_job(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def by_order(parsed):
    orders = defaultdict(list)
    for r in parsed:
        if r.topic.lower() == "a" and r.orderId is not None:
            orders[r.orderId].append(r)
    return orders


def stalled(orders, newest, pause):
    want = set()
    for order, msgs in orders.items():
        for r, after in zip(msgs, [*msgs[1:], None]):
            if r.messageType != "delete" and (after.timestamp if after else newest) - r.timestamp > pause:
                want.add((order, r.timestamp, r.messageType, r.timestamp + pause, after and after.timestamp))
    return want


def active(orders):
    hours = defaultdict(set)
    for order, msgs in orders.items():
        for r in msgs:
            hours[int(r.timestamp.replace(tzinfo=timezone.utc).timestamp()) // 3600].add(order)
    return {((h + 1) * 3600, len(hours.get(h, ())), len(set().union(*(hours.get(x, ()) for x in range(h - 23, h + 1)))))
            for h in range(min(hours), max(hours) + 1)}


def impossible(orders):
    want = set()
    for order, msgs in orders.items():
        last = None
        for r in msgs:
            if r.messageType in ("add", "update", "delete"):
                if (r.messageType == "add") == (last == "add"):
                    want.add((r.src_topic, r.src_partition, r.src_offset, r.timestamp, order, r.messageType, last))
                last = last if r.messageType == "update" else r.messageType
    return want


def history(orders):
    want = set()
    for order, msgs in orders.items():
        states = []
        for r in {r.timestamp: r for r in msgs}.values():
            if not states or states[-1][1:] != (r.messageType, r.brokerId):
                states.append((r.timestamp, r.messageType, r.brokerId))
        want |= {(order, a[0], b and b[0], *a[1:]) for a, b in zip(states, [*states[1:], None])}
    return want


def same(table, want):
    got = table.collect()
    return len(got) == len(want) and set(map(tuple, got)) == want


def test_order_reports(spark, root, parsed):
    orders, newest = by_order(parsed), max(r.timestamp for r in parsed if r.topic.lower() == "a")
    assert same(S.stalled_orders_job(spark, root), stalled(orders, newest, timedelta(minutes=30)))
    assert same(S.stalled_orders_job(spark, root, 45), stalled(orders, newest, timedelta(seconds=45)))
    assert same(S.active_orders_job(spark, root), active(orders))
    assert same(S.order_lifecycle_job(spark, root), impossible(orders))
    assert same(S.order_history_job(spark, root), history(orders))


def test_order_reports_are_corrected_by_late_messages_and_survive_restarts(spark, data_dir, scratch_dir):
    """Records come in no order of time, three files at first and more after a restart on the same checkpoint."""
    root, landed = os.path.join(data_dir, "odd"), f"{scratch_dir}/landed"
    records = spark.read.parquet(f"{root}/order_msgs.parquet").distinct()
    parts = records.repartition(6, "offset").withColumn("part", F.spark_partition_id()).persist()
    parsed = M.parsed_messages(spark, root).where("lower(topic) = 'a'").orderBy("timestamp", "src_topic", "src_partition", "src_offset").collect()
    orders = by_order(parsed)
    jobs = [(O.stalled_orders_job, stalled(orders, parsed[-1].timestamp, timedelta(minutes=30))), (O.active_orders_job, active(orders)),
            (O.order_lifecycle_job, impossible(orders)), (O.order_history_job, history(orders))]
    for half in (0, 1):
        for part in range(3 * half, 3 * half + 3):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landed)
        for i, (job, want) in enumerate(jobs):
            stream = spark.readStream.schema(KAFKA_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
            table = job(stream, f"{scratch_dir}/table{i}", f"{scratch_dir}/checkpoint{i}", f"order_report_{i}").run_to_end().sink
            if half:
                assert same(table.result(spark), want)
                assert same(spark.table(f"global_temp.order_report_{i}"), want)
    parts.unpersist()


def test_timeline_removes_what_was_replaced(spark, scratch_dir):
    def derive(rows):
        return rows.groupBy("hour").agg(F.count("*").alias("n"))

    table = TimelineTable(f"{scratch_dir}/timeline", derive, lambda rows: rows, grace=2)
    for epoch in range(5):
        for _ in range(1 + epoch % 2):  # some micro-batches are written twice
            rows = spark.range(3).selectExpr(f"timestamp_seconds(3600 * (id + {epoch // 3})) as timestamp", "id")
            table.write(rows, epoch)
    assert {r.hour: r.n for r in table.result(spark).collect()} == {0: 3, 1: 5, 2: 5, 3: 2}
    left = {(e, h) for e in range(5) for h in range(4) if os.path.exists(f"{scratch_dir}/timeline/derived/epoch={e}/hour={h}")}
    assert left == {(2, 0), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (4, 3)}


def test_trending_words(spark, root):
    counts = defaultdict(Counter)
    for r in Wp.kafka_word_counts(spark, root, topics=None).select((F.unix_seconds("batch_time") / 3600).cast("long").alias("h"), "name", "count").collect():
        counts[r.h][r.name] += r["count"]
    want = set()
    for h, words in counts.items():
        now, then = sum(words.values()), sum(counts[h - 1].values()) if h - 1 in counts else 0
        before = counts[h - 1] if then else {}
        rises = [(Fraction(n, now) - (Fraction(before.get(w, 0), then) if then else 0), w, n) for w, n in words.items()]
        rises = sorted((r for r in rises if r[0] > 0), key=lambda r: (-r[0], r[1].encode()))[:10]
        want |= {(h, i + 1, w, n, round(float(x), 12)) for i, (x, w, n) in enumerate(rises)}
    got = Wp.trending_words(spark, root).withColumn("hour", (F.unix_seconds("hour") / 3600).cast("long")).collect()
    assert {(*r[:4], round(r[4], 12)) for r in got} == want
