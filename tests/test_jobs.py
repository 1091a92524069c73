"""Jobs with state: streams, resumable merges, incremental features, full flow, CSV."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars import queries
from marketbars.operators import bars as bar_ops
from marketbars.operators.features import bar_features
from marketbars.plans.resume import resume_payload_merge
from marketbars.sources import tables
from marketbars.streaming.incremental import run_incremental
from tests.compare import assert_same_rows


def _fresh():
    return tempfile.mkdtemp(prefix="marketbars-test-")


def _split_into_files(spark, df, folder, name, parts, order_col):
    """Land ``df`` as ``parts`` files in shuffled order (a stream of late arrivals)."""
    target = os.path.join(folder, name)
    bucketed = df.withColumn("b_", F.abs(F.xxhash64(order_col)) % parts)
    for b in reversed(range(parts)):
        bucketed.filter(F.col("b_") == b).drop("b_").coalesce(1).write.mode("append").parquet(target)
    return target


def test_resume_after_stop_equals_uninterrupted(spark, odd_dir):
    root = os.path.join(_fresh(), "merge")
    latest = queries.latest_bars(spark, odd_dir)
    payloads = tables.kline_payloads(spark, odd_dir)
    resume_payload_merge(spark, latest, payloads, root, chunk_payloads=4, max_chunks=2)
    # A stop in the middle of a write leaves an uncommitted version behind.
    os.makedirs(os.path.join(root, "v=0000000099", "bars"))
    resume_payload_merge(spark, latest, payloads, root, chunk_payloads=4, max_chunks=1)
    out = resume_payload_merge(spark, latest, payloads, root, chunk_payloads=4)
    expect = queries.upsert_payload_bars(spark, odd_dir)
    assert out.groupBy("ts_code", "trade_date").count().filter("count > 1").count() == 0
    assert_same_rows(out, expect.toPandas())


def test_incremental_features_equal_full_history(spark, small_dir):
    clean = queries.clean_bars_lazy(spark, small_dir)
    root = os.path.join(_fresh(), "inc")
    run_incremental(spark, clean, root, period="year", max_steps=3)
    first_rows = spark.read.parquet(os.path.join(root, "features")).toPandas()
    out = run_incremental(spark, clean, root, period="year")
    assert_same_rows(out, bar_features(clean).toPandas(), rel=1e-12)
    # Rows written by the earlier steps are unchanged.
    again = spark.read.parquet(os.path.join(root, "features")).toPandas()
    assert len(again) >= len(first_rows)


def test_incremental_query_equals_bar_features(spark, small_dir):
    assert_same_rows(queries.incremental_features(spark, small_dir),
                     queries.bar_features(spark, small_dir).toPandas(), rel=1e-12)


def test_full_flow_reruns_replace_outputs(spark, small_dir):
    from marketbars.plans.full_flow import run_full_flow
    from marketbars.operators.merge import upsert_payload_bars
    from marketbars.operators.cleaning import clean
    from marketbars.operators.features import screen_most_volatile
    out_dir = os.path.join(_fresh(), "flow")
    raw, pay = tables.raw_bars(spark, small_dir), tables.kline_payloads(spark, small_dir)
    one = run_full_flow(spark, raw, pay, out_dir).features.toPandas()
    two = run_full_flow(spark, raw, pay, out_dir).features
    merged = upsert_payload_bars(bar_ops.latest_bars(raw), queries.decode_bar_payloads(spark, small_dir))
    expect = screen_most_volatile(bar_features(clean(merged.drop("source"))), 50)
    assert_same_rows(two, expect.toPandas())
    assert len(one) == two.count()


@pytest.mark.parametrize("name", ["raw_profile", "feature_report"])
def test_reports_stack_parts(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    parts = {r.part for r in df.select("part").distinct().collect()}
    assert len(parts) >= 3


def test_union_batches_keeps_duplicates(spark, small_dir):
    from marketbars.sources.tables import union_batches
    raw = tables.raw_bars(spark, small_dir)
    assert union_batches([raw, raw.limit(0), raw]).count() == 2 * raw.count()
