"""Stateful jobs pick up what lands between runs, and malformed responses stay out. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.operators import cleaning, features, merge, payloads
from marketbars.plans.crawler_file import features_from_crawler_file
from marketbars.plans.resume import resume_payload_merge
from marketbars.schema import CLEAN_BAR_COLUMNS, TYPED_BARS_SCHEMA
from marketbars.streaming.incremental import run_incremental
from tests.compare import assert_same_rows

NOON = dt.datetime(2024, 1, 31, 12)


def _bars(spark, days, code="000001", fetched=NOON):
    rows = [(code, dt.date(2024, 1, 1) + dt.timedelta(days=d), *[10.0 + d] * 4, 100.0 + d, 1e3, 1.0, 1.0, 1.0, 1.0, fetched)
            for d in days]
    return spark.createDataFrame(rows, TYPED_BARS_SCHEMA)


def _response(spark, *bodies):
    rows = [(i, "000001", "0", NOON, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, request_code string, market string, fetched_at timestamp,"
                                       " http_status int, body string")


GOOD = '{"data":{"code":"000001","klines":["2024-01-03,1,2,3,4,5,6,7,8,9,10"]}}'


@pytest.mark.parametrize("period", ["day", "year"])
def test_incremental_features_follow_new_late_and_revised_days(spark, tmp_path, period):
    batches = [_bars(spark, range(0, 6)), _bars(spark, range(8, 11)), _bars(spark, [6]), _bars(spark, [7], "000002")]
    landed = None
    for batch in batches:
        landed = batch if landed is None else landed.unionByName(batch)
        clean = landed.select(*CLEAN_BAR_COLUMNS)
        got = run_incremental(spark, clean, str(tmp_path), period=period)
        assert_same_rows(got, features.bar_features(clean).toPandas())
    revised = clean.withColumn("close", F.col("close") + 1)
    assert_same_rows(run_incremental(spark, revised, str(tmp_path), period=period), features.bar_features(revised).toPandas())


def test_resumed_merge_takes_bars_landed_between_runs(spark, tmp_path):
    responses = _response(spark, GOOD)
    resume_payload_merge(spark, _bars(spark, range(3)), responses, str(tmp_path))
    bars = _bars(spark, range(7))
    got = resume_payload_merge(spark, bars, responses, str(tmp_path))
    assert_same_rows(got, merge.upsert_payload_bars(bars, payloads.decode_bar_payloads(responses)).toPandas())


def test_text_after_the_first_json_value_is_malformed(spark):
    bad = [GOOD + " junk }", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "] }", GOOD + "} }", GOOD[:-1]]
    responses = _response(spark, GOOD, f"cb({GOOD});", *bad)
    reasons = {r.payload_id: r.reason for r in payloads.parse_payloads(responses).collect()}
    assert reasons == {0: "ok", 1: "ok"} | {i + 2: "bad_json" for i in range(len(bad))}
    assert {r.payload_id for r in payloads.decode_bar_payloads(responses).collect()} == {0, 1}
    assert {r.payload_id for r in payloads.ingest_status(responses).filter("status = 'done'").collect()} == {0, 1}


def test_fill_audit_has_a_row_per_column_without_valid_bars(spark):
    invalid = _bars(spark, range(3)).withColumn("close", F.lit(0.0))
    for bars in (invalid, invalid.limit(0)):
        rows = cleaning.fill_audit(bars).collect()
        assert len(rows) == 6 and all(r.n_filled == r.n_still_null == 0 for r in rows)


def test_crawler_file_needs_no_fetch_times(spark, tmp_path):
    header = "Code,Date,Open,Close,High,Low,Volume,Turnover,Amplitude,Change_Pct,Change_Amt,Turnover_Rate"
    lines = ["1,2024-01-02,10,10,11,9,100,1000,1,1,1,1", "000001,2024-01-03,10,11,11,9,100,1000,1,1,1,1",
             "000001,2024-01-04,10,0,11,9,100,1000,1,1,1,1"]
    results = []
    for mark in ("", "\ufeff"):
        path = tmp_path / f"bars{len(mark)}.csv"
        path.write_text("\n".join([mark + header, *lines]), encoding="utf-8")
        out = features_from_crawler_file(spark, str(path), str(tmp_path / f"out{len(mark)}"))
        results.append([(r.ts_code, r.close, r.daily_return) for r in out.orderBy("trade_date").collect()])
    assert results[0] == results[1] == [("000001", 10.0, None), ("000001", 11.0, pytest.approx(0.1))]
