"""Message queries against the plain-Python model, over whole stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.plans import messages as M
from eddy.plans import offsets as O
from eddy.plans import trends as Tr
from tests import model

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    records = model.distinct_records(os.path.join(root, "order_msgs.parquet"))
    return root, records


def _key(r):
    return (r["topic"], r["partition"], r["offset"])


def test_json_parse_and_quarantine_partition_the_records(spark, case):
    root, records = case
    expected_ok, expected_bad = {}, {}
    for r in records:
        why, obj = model.reason(r["value"])
        if why is None:
            expected_ok[_key(r)] = (
                model.message_id(obj), model.text(obj, "topic"), model.text(obj, "brokerId"),
                model.text(obj, "orderId"), model.text(obj, "messageType"),
            )
        else:
            expected_bad[_key(r)] = why
    got_ok = {
        (x.src_topic, x.src_partition, x.src_offset): (x.messageId, x.topic, x.brokerId, x.orderId, x.messageType)
        for x in M.json_parse(spark, root).collect()
    }
    got_bad = {
        (x.src_topic, x.src_partition, x.src_offset): x.reason
        for x in M.json_reject_quarantine(spark, root).collect()
    }
    assert got_ok == expected_ok
    assert got_bad == expected_bad


def test_extract_string_and_topic_filter(spark, case):
    root, records = case
    accepted = {}
    for r in records:
        why, obj = model.reason(r["value"])
        if why is None:
            accepted[_key(r)] = obj
    got = {(x.src_topic, x.src_partition, x.src_offset): x.value for x in M.json_extract_string(spark, root).collect()}
    assert got == {k: model.text(o, "messageType") for k, o in accepted.items()}
    got_a = {(x.src_topic, x.src_partition, x.src_offset): x.topic for x in M.filter_topic_ignore_case(spark, root).collect()}
    want_a = {k: model.text(o, "topic") for k, o in accepted.items()
              if model.text(o, "topic") is not None and model.text(o, "topic").lower() == "a"}
    assert got_a == want_a
    got_upper = M.filter_topic_ignore_case(spark, root, "A").count()
    assert got_upper == len(want_a)


@pytest.mark.parametrize("query, length, slide", [
    ("window_tumbling_1s", 1, 1), ("window_sliding_10s_5s", 10, 5), ("window_sliding_60s_10s", 60, 10),
])
def test_single_window_counts(spark, case, query, length, slide):
    root, records = case
    want = model.windows_by_type(model.topic_a_seconds(records), length, slide)
    got = Counter({(r.window_end_s, r.messageType): r.n for r in getattr(M, query)(spark, root).collect()})
    assert got == want


def test_fanout_and_zero_filled_totals(spark, case):
    root, records = case
    secs = model.topic_a_seconds(records)
    specs = {"1s": (1, 1), "10s_5s": (10, 5), "60s_10s": (60, 10)}
    fan = M.multi_window_fanout(spark, root).collect()
    for spec, (length, slide) in specs.items():
        got = Counter({(r.window_end_s, r.messageType): r.n for r in fan if r.spec == spec})
        assert got == model.windows_by_type(secs, length, slide)
    totals = M.window_total_count(spark, root).collect()
    for spec, (length, slide) in specs.items():
        got = {r.window_end_s: r.n for r in totals if r.spec == spec}
        assert got == model.window_totals(secs, length, slide)


def test_report_lines_per_window(spark, case):
    root, records = case
    secs = model.topic_a_seconds(records)
    lines = M.window_report_lines(spark, root)
    got = Counter((r.spec, r.line) for r in lines.collect())
    totals = model.window_totals(secs, 60, 10)
    by_type = model.windows_by_type(secs, 60, 10)
    want = Counter()
    for end, n in totals.items():
        want[("60s_10s", f"Message count in Topic A in last Minute: {n}")] += 1
        want[("60s_10s", "Message count in Topic A Broken by Message Type Last Minute: ")] += 1
    for (end, mt), n in by_type.items():
        want[("60s_10s", f"({'null' if mt is None else mt},{n})")] += 1
    assert Counter({k: v for k, v in got.items() if k[0] == "60s_10s"}) == want


def test_first_row_per_second(spark, case):
    root, records = case
    firsts = {}
    for r in records:
        why, obj = model.reason(r["value"])
        if why is None:
            w = model.epoch_floor(r["timestamp"]) + 1
            cand = (r["timestamp"], r["topic"], r["partition"], r["offset"], model.message_id(obj))
            if w not in firsts or cand[:4] < firsts[w][:4]:
                firsts[w] = cand
    got = {r.window_end_s: (r.src_topic, r.src_partition, r.src_offset, r.messageId)
           for r in M.window_first_row(spark, root).collect()}
    assert got == {w: c[1:] for w, c in firsts.items()}


def test_partition_summary(spark, case, data_dir):
    root, records = case
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(root, "order_msgs.parquet")).to_pylist()
    got = {(r.topic, r.partition): r for r in O.partition_ingest_summary(spark, root).collect()}
    per = Counter((r["topic"], r["partition"]) for r in rows)
    for key, n in per.items():
        recs = [r for r in records if (r["topic"], r["partition"]) == key]
        g = got[key]
        assert g.rows == n
        assert g.records == len(recs)
        assert g.null_values == sum(r["value"] is None for r in recs)
        assert g.rejected == sum(model.reason(r["value"])[0] is not None for r in recs)
        assert g.min_offset == min(r["offset"] for r in recs)


def test_approximate_answers_within_bounds(spark, case):
    root, records = case
    secs = model.topic_a_seconds(records)
    values = sorted(model.window_totals(secs, 1, 1).values())
    m = len(values)
    for r in M.approx_window_count_quantiles(spark, root).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions and min(abs(p - r.q * m) for p in positions) <= 0.01 * m
    orders = {}
    for r in records:
        why, obj = model.reason(r["value"])
        if why is None and (model.text(obj, "topic") or "").lower() == "a":
            w = (model.epoch_floor(r["timestamp"]) // 60 + 1) * 60
            orders.setdefault(w, set())
            if model.text(obj, "orderId") is not None:
                orders[w].add(model.text(obj, "orderId"))
    got = {r.window_end_s: r.approx_orders for r in M.approx_distinct_orders_per_minute(spark, root).collect()}
    assert set(got) == set(orders)
    for w, ids in orders.items():
        assert abs(got[w] - len(ids)) <= 0.05 * len(ids)


def test_anomaly_and_forecast_shapes(spark, case):
    root, _ = case
    flagged = Tr.window_count_anomaly(spark, root)
    assert flagged.columns == ["window_end_s", "messageType", "n", "baseline", "mad", "score", "is_anomaly"]
    assert flagged.count() > 0
    fc = Tr.message_rate_forecast(spark, root).collect()
    assert fc and all(r.forecast >= 0 for r in fc)


def _minute_counts(records):
    c = Counter()
    for sec, mt in model.topic_a_seconds(records):
        c[(sec // 60, mt)] += 1
    return c


def test_anomaly_flags_match_brute_force(spark, case):
    root, records = case
    counts = _minute_counts(records)
    lo = min(m for m, _ in counts)
    hi = max(m for m, _ in counts)
    types = {t for _, t in counts}
    stats = {}
    for t in types:
        series = sorted(counts.get((m, t), 0) for m in range(lo, hi + 1))
        med = series[(len(series) - 1) // 2]
        dev = sorted(abs(v - med) for v in series)
        stats[t] = (med, dev[(len(dev) - 1) // 2])
    got = Tr.window_count_anomaly(spark, root).collect()
    assert len(got) == len(types) * (hi - lo + 1)
    assert {(r.window_end_s // 60 - 1, r.messageType): r.n for r in got if r.n} == dict(counts)
    for r in got:
        med, mad = stats[r.messageType]
        assert (r.baseline, r.mad) == (med, mad)
        if mad > 0:
            assert r.is_anomaly == (abs(r.n - med) / (1.4826 * mad) > 4.0)
        else:
            assert r.is_anomaly == (max(r.n, med) > 4 * max(min(r.n, med), 1))


def test_forecast_beats_the_last_minute_on_held_out_minutes(spark, data_dir):
    """Squared error over the 5 minutes after each of ten cut-offs, against repeating the last minute."""
    root = os.path.join(data_dir, "sf0.01")
    records = model.distinct_records(os.path.join(root, "order_msgs.parquet"))
    counts = _minute_counts(records)
    last = max(m for m, _ in counts)
    err_model = err_last = 0.0
    for cut in range(last - 600, last - 5, 60):
        for r in Tr.message_rate_forecast(spark, root, until_minute=cut).collect():
            actual = counts.get((r.window_end_s // 60 - 1, r.messageType), 0)
            err_model += (r.forecast - actual) ** 2
            err_last += (counts.get((cut, r.messageType), 0) - actual) ** 2
    assert err_model < err_last


def test_inferred_schema_round_trips_text_fields(spark, case):
    root, _ = case
    inferred = M.json_infer_schema(spark, root)
    parsed = M.json_parse(spark, root)
    assert inferred.count() == parsed.count()
    assert {"src_topic", "src_partition", "src_offset", "orderId", "topic"} <= set(inferred.columns)
    joined = inferred.select("src_topic", "src_partition", "src_offset", "orderId").join(
        parsed.select("src_topic", "src_partition", "src_offset", F.col("orderId").alias("o")),
        ["src_topic", "src_partition", "src_offset"],
    )
    assert joined.where(~F.col("orderId").eqNullSafe(F.col("o"))).count() == 0
