"""Golden cases for the tokenizer, UTF-8 decoding and the lenient JSON rule."""

from __future__ import annotations

import pytest

from eddy.functions.json import parse_messages, reject_reason
from eddy.functions.text import decode_utf8, tokens


@pytest.mark.parametrize(
    "line, expected",
    [
        ("red Red red,", ["red", "Red", "red,"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb", ["a\tb"]),
        ("a b c\r", ["a b", "c\r"]),
        ("x \n", ["x", "\n"]),
    ],
)
def test_tokens(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(tokens("v")).first()[0]
    assert got == expected


def test_tokens_match_java_split_on_all_short_strings(spark):
    from itertools import product

    from tests.model import java_split

    alphabet = ["a", " ", "\t", "\n"]
    lines = [""] + ["".join(p) for n in range(1, 5) for p in product(alphabet, repeat=n)]
    rows = spark.createDataFrame([(s,) for s in lines], "v string").select("v", tokens("v").alias("t")).collect()
    assert len(rows) == 341
    for r in rows:
        assert r.t == java_split(r.v), repr(r.v)


def test_decode_replaces_invalid_bytes(spark):
    # Deliberately broken UTF-8, made up for the test.
    samples = [b"ab\xffcd", b"\xff\xfe", b"\xe2\x82", b"\xe2\x82x", b"\xed\xa0\x80", b"ok \r\n"]
    rows = spark.createDataFrame([(b,) for b in samples], "v binary").select("v", decode_utf8("v").alias("s")).collect()
    for r in rows:
        assert r.s == bytes(r.v).decode("utf-8", errors="replace")


# Payloads of the kind producers send, including deliberately broken ones, made up for the test.
MESSAGES = [
    ('{"topic":"A",brokerId:"X","messageType":"add"}', None, "A", "add"),
    ('{"topic":"a","messageType":"Add"}', None, "a", "Add"),
    ("{'topic':'A','messageType':'add'}", None, "A", "add"),
    ('{"topic":"A","messageType":7}', None, "A", "7"),
    ('{"topic":"A"}', None, "A", None),
    ('{"messageId":"x","topic":"A","messageType":"add"}', None, "A", "add"),
    ('{"topic":"B",orderId:"9"}', None, "B", None),
    ('{"topic":" A","messageType":"add"}', None, " A", "add"),
    ('{"Topic":"A","messageType":"add"}', None, None, "add"),
    ('  {"topic":"A"}\n', None, "A", None),
    ('{"topic":"A","tags":["x","y"],"meta":{"a":[1]}}', None, "A", None),
    ("not json", "malformed", None, None),
    ("", "empty", None, None),
    (" \t", "empty", None, None),
    ('{"topic":"A"} xyz', "malformed", None, None),
    ('{"topic":"A"}}', "malformed", None, None),
    ('{"topic":"A"}]', "malformed", None, None),
    ('{"topic":"A"}, "v":{"a":1}', "malformed", None, None),
    ('{"topic":"A",', "malformed", None, None),
    ('﻿{"topic":"A"}', "malformed", None, None),
    ("[1, 2]", "not_object", None, None),
    ("42", "not_object", None, None),
    ('"text"', "not_object", None, None),
]


def test_lenient_json_rule(spark):
    rows = [(p.encode("utf-8"),) for p, *_ in MESSAGES] + [(b"\xff{}",), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    got = parse_messages(df, keep_rejected=True).withColumn("reason", reject_reason("value")).collect()
    expected = MESSAGES + [(None, "not_utf8", None, None), (None, "null", None, None)]
    for r, (payload, why, topic, mtype) in zip(got, expected):
        assert r.reason == why, payload
        assert r.accepted == (why is None), payload
        assert r.topic == topic, payload
        assert r.messageType == mtype, payload


def test_message_id_only_from_integers(spark):
    # Payloads made up for the test.
    payloads = ['{"messageId":12}', '{"messageId":"12"}', '{"messageId":1.5}',
                '{"messageId":99999999999999999999}', '{"messageId":-3}', '{"messageId":true}']
    df = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    got = [r.messageId for r in parse_messages(df).collect()]
    assert got == [12, None, None, None, -3, None]


def test_batches_before_the_epoch_round_down(spark):
    from datetime import datetime, timezone

    from eddy.functions.text import bucket, epoch_seconds

    times = [datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc),
             datetime(1970, 1, 1, 0, 0, 4, 999999, tzinfo=timezone.utc),
             datetime(1970, 1, 1, 0, 0, 5, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [(r.s, r.b) for r in df.select(epoch_seconds("ts").alias("s"), bucket("ts", 5).alias("b")).collect()]
    assert got == [(-1, -1), (4, 0), (5, 1)]


def test_socket_source_shape_without_connecting(spark):
    from eddy.sources import socket_lines

    lines = socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema] == [("value", "string"), ("ts", "timestamp")]


def test_resume_offsets_as_kafka_starting_offsets(spark):
    import json

    from eddy.sources.kafka import resume_offsets_json

    # Resume points made up for the test.
    resume = spark.createDataFrame(
        [("test", 0, 38125), ("test", 1, 116000), ("lines", 0, 776318)],
        "topic string, partition int, resume_offset bigint",
    )
    assert json.loads(resume_offsets_json(resume)) == {
        "lines": {"0": 776318}, "test": {"0": 38125, "1": 116000}
    }


def test_cluster_settings_scale_with_input():
    from eddy.session import cluster_conf

    small = cluster_conf(10 * 2**20, total_cores=8)
    big = cluster_conf(100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_command_line_runs_a_query(spark, data_dir, scratch_dir):
    from eddy.__main__ import main

    out = f"{scratch_dir}/out"
    main(["query", "messages.window_sliding_60s_10s", "--tables", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
