"""Table operations: registration, refresh, ignore-writes, replay clean-up, expiry, compaction."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.operators import tables as Tb
from eddy.plans import tables as Tp


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_register_empty_folder_and_refresh(spark, root, scratch_dir):
    folder = f"{scratch_dir}/counts"
    os.makedirs(folder)
    t = Tb.register_table(spark, "empty_counts", folder, Tb.WORD_TABLE_SCHEMA)
    assert t.count() == 0 and t.schema.fieldNames() == Tb.WORD_TABLE_SCHEMA.fieldNames()
    Tb.register_table(spark, "empty_counts", f"{scratch_dir}/elsewhere", Tb.WORD_TABLE_SCHEMA)
    assert Tb.table_location(spark, "empty_counts").rstrip("/").endswith("counts")
    spark.read.parquet(f"{root}/prior_counts.parquet").write.mode("append").parquet(folder)
    assert _rows(Tb.refresh(spark, "empty_counts")) == _rows(spark.read.parquet(f"{root}/prior_counts.parquet"))


def test_write_if_absent_never_touches_existing_target(spark, root, scratch_dir):
    rows = spark.read.parquet(f"{root}/prior_counts.parquet")
    empty = f"{scratch_dir}/empty"
    os.makedirs(empty)
    Tb.write_if_absent(rows, empty)
    assert os.listdir(empty) == []
    target = f"{scratch_dir}/target"
    Tb.write_if_absent(rows, target)
    Tb.write_if_absent(rows.limit(1), target)
    assert _rows(spark.read.parquet(target)) == _rows(rows)


def test_replay_clean_up_is_idempotent_and_never_grows_totals(spark, root, scratch_dir):
    rows = spark.read.parquet(f"{root}/prior_counts.parquet")
    once = Tb.replay_copies_removed(rows)
    twice = Tb.replay_copies_removed(once)
    assert _rows(once) == _rows(twice)
    before = {r.name: r.t for r in rows.groupBy("name").agg(F.sum("count").alias("t")).collect()}
    after = {r.name: r.t for r in once.groupBy("name").agg(F.sum("count").alias("t")).collect()}
    assert all(after[n] <= before[n] for n in after)
    assert rows.where("run_id IS NULL").count() == once.where("run_id IS NULL").count()


def test_expiry_is_opt_in_and_switches_versions(spark, root, scratch_dir):
    folder = f"{scratch_dir}/counts"
    spark.read.parquet(f"{root}/prior_counts.parquet").write.parquet(folder)
    Tb.register_table(spark, "expiring_counts", folder, Tb.WORD_TABLE_SCHEMA)
    visible = Tp.retain_24h(spark, root)
    assert spark.table("expiring_counts").count() > visible.count()
    Tp.expire_older_than_24h(spark, "expiring_counts", f"{scratch_dir}/versions")
    assert _rows(spark.table("expiring_counts")) == _rows(visible)
    assert len(glob.glob(f"{folder}/*.parquet")) > 0


def test_compaction_makes_fewer_files_with_same_rows(spark, root, scratch_dir):
    folder = f"{scratch_dir}/many"
    rows = spark.read.parquet(f"{root}/prior_counts.parquet")
    rows.repartition(40).write.parquet(folder)
    Tb.register_table(spark, "small_files", folder, Tb.WORD_TABLE_SCHEMA)
    new = Tb.compact(spark, "small_files", f"{scratch_dir}/versions", target_file_bytes=64 * 1024)
    assert len(glob.glob(f"{new}/*.parquet")) < len(glob.glob(f"{folder}/*.parquet"))
    assert _rows(spark.table("small_files")) == _rows(rows)


def test_live_view_sees_each_write(spark, root, scratch_dir):
    folder = f"{scratch_dir}/live"
    rows = spark.read.parquet(f"{root}/prior_counts.parquet")
    rows.limit(10).write.parquet(folder)
    Tb.register_table(spark, "live_counts", folder, Tb.WORD_TABLE_SCHEMA)
    Tb.publish_view(spark, "live_counts", "live_counts_view")
    assert spark.table("global_temp.live_counts_view").count() == 10
    rows.limit(5).write.mode("append").parquet(folder)
    Tb.publish_view(spark, "live_counts", "live_counts_view")
    assert spark.table("global_temp.live_counts_view").count() == 15


def test_hourly_rollup_ignores_session_time_zone(spark, root):
    utc = _rows(Tp.hourly_word_rollup(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = _rows(Tp.hourly_word_rollup(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
