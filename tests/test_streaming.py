"""Incremental order-log ingest collapses repeated lines across files."""

import datetime as dt
import os

from tidemark.streaming.ingest import start_ingest


def test_ingest_dedups_across_files(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2021, 1, 1, 10)
    rows = [(1, t, 5), (1, t, 5), (2, t, 6)]
    schema = "user_id long, order_completed_at timestamp_ntz, cart long"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame([(1, t, 5), (3, t, 7)], schema).coalesce(1).write.mode("append").parquet(os.path.join(src, "a"))
    q = start_ingest(spark, os.path.join(src, "a"), out, ckpt, once=True)
    q.awaitTermination(120)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, t, 5), (2, t, 6), (3, t, 7)]
    # A line years older than the newest one arrives later and is kept; a repeated one is not.
    old = dt.datetime(2015, 3, 1, 9)
    spark.createDataFrame([(9, old, 1), (2, t, 6)], schema).write.mode("append").parquet(os.path.join(src, "a"))
    start_ingest(spark, os.path.join(src, "a"), out, ckpt, once=True).awaitTermination(120)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [*got, (9, old, 1)]
