"""Named queries over one data folder: each takes ``(spark, folder)``.

These are the entry points a scheduler or notebook calls. Each reads the
landed tables of ``folder`` and returns the result DataFrame; queries whose
job persists stages write them under the session's shared checkpoint folder
(see :mod:`marketbars.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import (
    arrivals, asof, backtests, bars, cleaning, comovement, crawl_plan, distributions, features, forecast,
    merge, payloads, profile, quality, repair, resample, trading_calendar,
)
from marketbars.plans import full_flow, refresh, reports, resume
from marketbars.plans.clean_job import run_clean
from marketbars.plans.feature_job import run_features
from marketbars.plans.stages import stage
from marketbars.session import work_dir
from marketbars.sources import tables
from marketbars.sources.versioned import VersionedTable
from marketbars.streaming import incremental, live

SCREEN_SIZE = 50
TOP_SIZE = 10
DISPERSED_SIZE = 5
UNIVERSE_SIZE = 200
# Replaying a whole history steps a year at a time; daily runs step one day.
REPLAY_PERIOD = "year"


# --- typed bars ---------------------------------------------------------------

def normalize_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.normalize_bars(tables.raw_bars(spark, folder))


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.latest_bars(tables.raw_bars(spark, folder))


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return bars.dedupe_exact_rows(tables.raw_bars(spark, folder))


def clean_bars_lazy(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars as one lazy plan (no writes): latest bars, report gates, fills."""
    return cleaning.clean(latest_bars(spark, folder))


def bar_features_lazy(spark: SparkSession, folder: str) -> DataFrame:
    """Feature bars of all clean bars, as one lazy plan."""
    return features.bar_features(clean_bars_lazy(spark, folder))


# --- quality -----------------------------------------------------------------

def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    report = quality.missing_report(latest_bars(spark, folder)).coalesce(1)
    return stage(spark, report, f"{work_dir(spark, 'missing_report', folder)}/missing_report")


def missing_report_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_report_by_symbol(latest_bars(spark, folder))


def row_loss_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_loss_by_symbol(latest_bars(spark, folder))


def quarantine_bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    rejected = quality.quarantine_bad_bars(tables.raw_bars(spark, folder))
    return stage(spark, rejected, f"{work_dir(spark, 'quarantine', folder)}/quarantine_bars")


# --- cleaning ----------------------------------------------------------------

def filter_valid_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_valid_bars(latest_bars(spark, folder))


def gated_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.gated_zero_fill(latest_bars(spark, folder))


def gated_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_bars(spark, folder)
    report = quality.missing_report(latest)
    return cleaning.gated_forward_fill(cleaning.filter_valid_bars(latest), report)


def fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_audit(latest_bars(spark, folder))


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "clean", folder)
    staged = stage(spark, latest_bars(spark, folder), f"{out}/latest_bars")
    return run_clean(spark, staged, out).clean


# --- features and screening ----------------------------------------------------

def bar_features(spark: SparkSession, folder: str) -> DataFrame:
    return bar_features_lazy(spark, folder)


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_return(clean_bars_lazy(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    returns = features.with_daily_return(clean_bars_lazy(spark, folder))
    return features.rolling_volatility_table(returns)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return features.moving_averages(clean_bars_lazy(spark, folder))


def volume_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return features.volume_moving_average(clean_bars_lazy(spark, folder))


def drop_warmup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.drop_warmup_rows(bar_features_lazy(spark, folder))


def avg_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return features.avg_volatility(bar_features_lazy(spark, folder))


def top_volatile_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_volatile_symbols(features.avg_volatility(bar_features_lazy(spark, folder)), TOP_SIZE)


def keep_selected_symbols(spark: SparkSession, folder: str) -> DataFrame:
    feats = feature_bars_once(spark, folder, "keep_selected_symbols")
    top = features.top_volatile_symbols(features.avg_volatility(feats), TOP_SIZE)
    return features.keep_symbols(feats, top, bound=TOP_SIZE)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "features", folder)
    cleaned = clean_bars_staged(spark, folder, out)
    return run_features(spark, cleaned, f"{out}/feature_bars", SCREEN_SIZE)


def clean_bars_staged(spark: SparkSession, folder: str, out: str) -> DataFrame:
    staged = stage(spark, latest_bars(spark, folder), f"{out}/latest_bars")
    return run_clean(spark, staged, out).clean


def feature_bars_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Feature bars written once under the job ``name``, for queries that read them several times."""
    out = work_dir(spark, name, folder)
    latest = stage(spark, latest_bars(spark, folder), f"{out}/latest_bars")
    return stage(spark, features.bar_features(cleaning.clean(latest)), f"{out}/all_feature_bars")


def screened_bars_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Warm feature rows of the most volatile symbols; the landed bars are read once."""
    return features.screen_most_volatile(feature_bars_once(spark, folder, name), SCREEN_SIZE)


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return features.volatility_ranking(screened_bars_once(spark, folder, "volatility_ranking"))


def symbol_trend(spark: SparkSession, folder: str) -> DataFrame:
    return features.symbol_trend(screened_bars_once(spark, folder, "symbol_trend"))


def feature_snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_snapshot_latest(bar_features_lazy(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    feats = feature_bars_once(spark, folder, "stage_row_counts")  # one row per clean bar
    stages = {"raw": tables.raw_bars(spark, folder), "clean": feats,
              "features": features.screen_most_volatile(feats, SCREEN_SIZE)}
    return tables.union_batches([rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
                                 for name, rows in stages.items()])


# --- profiles and distributions -------------------------------------------------

def first_valid_date(spark: SparkSession, folder: str) -> DataFrame:
    return profile.first_valid_date(latest_bars(spark, folder))


def missing_mask(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_mask(latest_bars(spark, folder))


def close_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.close_matrix(latest_bars(spark, folder))


def completeness_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return profile.completeness_by_date(latest_bars(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.symbol_coverage(latest_bars(spark, folder))


def close_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return profile.close_dispersion(latest_bars(spark, folder))


def top_dispersed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_dispersed_symbols(profile.close_dispersion(latest_bars(spark, folder)), DISPERSED_SIZE)


def rebase_close(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_bars(spark, folder)
    top = profile.top_dispersed_symbols(profile.close_dispersion(latest), DISPERSED_SIZE)
    return profile.rebase_close(latest, top, bound=DISPERSED_SIZE)


def volume_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.volume_log_histogram(latest_bars(spark, folder))


def volume_kde(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.volume_kde(latest_bars(spark, folder))


def volume_median(spark: SparkSession, folder: str) -> DataFrame:
    volumes = distributions.finite_values(latest_bars(spark, folder), "volume")
    return distributions.exact_median(volumes, "median_volume")


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.return_histogram(screened_bars_once(spark, folder, "return_histogram"))


def approx_volume_median(spark: SparkSession, folder: str) -> DataFrame:
    volumes = distributions.finite_values(latest_bars(spark, folder), "volume")
    return distributions.approx_median(volumes, "median_volume")


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.approx_quantiles(distributions.finite_values(bar_features_lazy(spark, folder), "daily_return"))


def approx_symbols_per_month(spark: SparkSession, folder: str) -> DataFrame:
    # The (symbol, day) keys of latest_bars are those of the typed rows with a
    # valid day, so distinct symbols per month need no de-duplication shuffle.
    keys = normalize_bars(spark, folder).filter(F.col("trade_date").isNotNull())
    return distributions.approx_symbols_per_month(keys)


# --- saved responses and listings -----------------------------------------------

def decode_bar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.decode_bar_payloads(tables.kline_payloads(spark, folder))


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.ingest_status(tables.kline_payloads(spark, folder))


def payload_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_failure_summary(tables.kline_payloads(spark, folder))


def upsert_payload_bars(spark: SparkSession, folder: str) -> DataFrame:
    return merge.upsert_payload_bars(latest_bars(spark, folder), decode_bar_payloads(spark, folder))


def upsert_report(spark: SparkSession, folder: str) -> DataFrame:
    return merge.upsert_report(latest_bars(spark, folder), decode_bar_payloads(spark, folder))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    return merge.reconcile_sources(latest_bars(spark, folder), decode_bar_payloads(spark, folder))


def bar_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.bar_key_conflicts(normalize_bars(spark, folder))


def late_bar_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_bar_arrivals(normalize_bars(spark, folder))


# --- whole-flow jobs, reports, merges that resume -------------------------------

def run_full_flow(spark: SparkSession, folder: str) -> DataFrame:
    out = full_flow.run_full_flow(spark, tables.raw_bars(spark, folder), tables.kline_payloads(spark, folder),
                                  work_dir(spark, "full_flow", folder), SCREEN_SIZE)
    return out.features


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    # Six chart tables read the same bars: stage them once.
    staged = stage(spark, latest_bars(spark, folder), f"{work_dir(spark, 'raw_profile', folder)}/latest_bars")
    return reports.stack(reports.raw_profile(staged), reports.RAW_PROFILE_KEYS)


def feature_report(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage(spark, screened_bars_once(spark, folder, "feature_report"),
                   f"{work_dir(spark, 'feature_report', folder)}/feature_bars")
    return reports.stack(reports.feature_report(staged), reports.FEATURE_REPORT_KEYS)


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    return resume.resume_payload_merge(spark, latest_bars(spark, folder), tables.kline_payloads(spark, folder),
                                       work_dir(spark, "resume_merge", folder))


def incremental_features(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "incremental", folder)
    cleaned = stage(spark, clean_bars_lazy(spark, folder), f"{out}/clean_bars")
    return incremental.run_incremental(spark, cleaned, out, period=REPLAY_PERIOD)


# --- streams ---------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = work_dir(spark, name, folder)
    return f"{base}/table", f"{base}/checkpoint"


# --- sources, sinks and projections ----------------------------------------------


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, latest_bars(spark, folder), f"{work_dir(spark, 'sink_parquet', folder)}/latest_bars")


def prev_close(spark: SparkSession, folder: str) -> DataFrame:
    return features.with_daily_return(clean_bars_lazy(spark, folder)).select(
        "ts_code", "trade_date", "close", "prev_close")


def project_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.project_clean_layout(latest_bars(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    landed = normalize_bars(spark, folder).withColumn("payload_id", F.lit(None).cast("bigint"))
    decoded = decode_bar_payloads(spark, folder).select(*landed.columns)
    return tables.union_batches([landed, decoded])


def run_ingest_flow(spark: SparkSession, folder: str) -> DataFrame:
    out = full_flow.run_ingest_flow(spark, tables.kline_payloads(spark, folder), tables.listing_pages(spark, folder),
                                    work_dir(spark, "ingest_flow", folder), SCREEN_SIZE, UNIVERSE_SIZE)
    return out.features


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_bars(spark, folder)


# --- the trading calendar, listings beside bars, backtests -----------------------

def _merged_bars_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bars merged with all responses, written once under the job ``name``."""
    return stage(spark, upsert_payload_bars(spark, folder), f"{work_dir(spark, name, folder)}/merged_bars")


def suspension_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of halted days, to tell suspensions from missing data."""
    return trading_calendar.suspension_runs(tables.eod_bars(spark, folder), latest_bars(spark, folder))


def price_basis_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the merged price history doesn't join up."""
    return trading_calendar.price_basis_breaks(_merged_bars_once(spark, folder, "price_basis_breaks"))


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily bars as weekly bars."""
    return resample.weekly_bars(clean_bars_lazy(spark, folder))


def backtest_volatility_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The following month's return of the symbols most volatile so far, month by month."""
    return backtests.backtest_volatility_screen(bar_features_lazy(spark, folder), SCREEN_SIZE)


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily returns between every two screened symbols."""
    return comovement.return_correlation(screened_bars_once(spark, folder, "return_correlation"), SCREEN_SIZE)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose volume exceeds three times their trailing average."""
    return features.volume_spikes(volume_moving_average(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's volatility, split into the market's part and its own."""
    return comovement.market_beta(feature_bars_once(spark, folder, "market_beta"))


def backtest_ma_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade that the crossing of the 5-bar and 20-bar averages would have made."""
    return backtests.backtest_ma_cross(bar_features_lazy(spark, folder))


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every bar with the time during which it was current."""
    return repair.bar_version_history(union_batches(spark, folder))


def complete_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars repaired from the end-of-day source, written as a table."""
    done = repair.complete_bars(upsert_payload_bars(spark, folder), tables.eod_bars(spark, folder))
    return stage(spark, done, f"{work_dir(spark, 'complete_bars', folder)}/completed_bars")


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    """The changes that new responses make to the stored feature table, which they are applied to."""
    out = work_dir(spark, "refresh_features", folder)
    latest = stage(spark, latest_bars(spark, folder), f"{out}/latest_bars")
    merged = merge.upsert_payload_bars(latest, decode_bar_payloads(spark, folder))
    merged = stage(spark, merged, f"{out}/merged_bars")
    table = VersionedTable(spark, f"{out}/table")
    stored = features.bar_features(cleaning.clean(latest)).select("ts_code", "trade_date", *refresh.STORED_COLUMNS)
    table.commit({refresh.FEATURES: stored})
    changes = stage(spark, refresh.feature_changes(table.read(refresh.FEATURES), merged), f"{out}/changes")
    refresh.refresh_features(table, changes)
    return changes


def forecast_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's volatility over its next 20 bars, forecast from earlier ones."""
    history = forecast.volatility_history(bar_features_lazy(spark, folder))
    return forecast.forecast_volatility(stage(spark, history, f"{work_dir(spark, 'forecast_volatility', folder)}/history"))
