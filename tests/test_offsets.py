"""Offset bookkeeping: results do not depend on how offsets are cut into blocks."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from eddy.operators import offsets as O
from eddy.sources.kafka import RECORD_ID, distinct_records, landed_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [7, 64])
def test_gaps_same_for_any_block_size(spark, root, block):
    ids = distinct_records(landed_records(spark, root, "line_msgs").select(*RECORD_ID))
    assert _rows(O.offset_gaps(ids, block=block)) == _rows(O.offset_gaps(ids))


@pytest.mark.parametrize("block", [7, 64])
def test_lateness_same_for_any_block_size(spark, root, block):
    recs = distinct_records(landed_records(spark, root, "order_msgs").select(*RECORD_ID, "timestamp"))
    assert _rows(O.late_arrivals(recs, block=block)) == _rows(O.late_arrivals(recs))


def test_gaps_on_hand_made_offsets(spark):
    # Offsets made up for the test.
    ids = spark.createDataFrame(
        [("t", 0, o) for o in [5, 6, 9, 10, 11, 20, 21, 40]] + [("t", 1, 3), ("u", 0, 1), ("u", 0, 3)],
        "topic string, partition int, offset bigint",
    )
    got = sorted(tuple(r) for r in O.offset_gaps(ids, block=4).collect())
    assert got == [("t", 0, 7, 8, 2), ("t", 0, 12, 19, 8), ("t", 0, 22, 39, 18), ("u", 0, 2, 2, 1)]


def test_watermark_delays_against_exact_quantiles(spark, root):
    import math

    from tests import model

    recs = model.distinct_records(os.path.join(root, "order_msgs.parquet"))
    by_topic = {}
    for (topic, part), rows in _group(recs).items():
        best = None
        for r in sorted(rows, key=lambda r: r["offset"]):
            ts = r["timestamp"]
            if best is not None and ts < best:
                us = round((best - ts).total_seconds() * 1_000_000)
                by_topic.setdefault(topic, []).append(us // 1000)
            best = ts if best is None or ts > best else best
    got = {r.topic: r for r in O.watermark_delays(distinct_records(
        landed_records(spark, root, "order_msgs").select(*RECORD_ID, "timestamp"))).collect()}
    for topic, lates in by_topic.items():
        lates.sort()
        g = got[topic]
        assert g.late == len(lates) and g.max_late_ms == lates[-1]
        for q, v in ((0.5, g.p50_late_ms), (0.99, g.p99_late_ms)):
            pos = [i + 1 for i, x in enumerate(lates) if x == v]
            assert pos and min(abs(p - q * len(lates)) for p in pos) <= max(1, 0.0001 * len(lates)) + 1
        assert g.suggested_delay_s == math.ceil(g.p99_late_ms / 1000)


def _group(recs):
    out = {}
    for r in recs:
        out.setdefault((r["topic"], r["partition"]), []).append(r)
    return out
