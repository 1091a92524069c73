"""How symbols move together: with each other in pairs, and with the market as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.sqlref import statement


SAME_RETURN = 1e-14


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation within a group, between -1 and 1; null when either side never changes.

    ``corr`` itself divides by zero there.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    ratio = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def _pairs(items: Column, size: int) -> Column:
    """Every two elements of a sorted array of at most ``size`` elements, as structs ``a`` and ``b``."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, size), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def return_correlation(screened: DataFrame, n: int) -> DataFrame:
    """Pearson correlation of daily returns for every two of at most ``n`` symbols.

    Pairs are formed from one day's returns, at most ``n`` of them, and summed up
    map-side, so a task moves one row per pair. Pairs without a common day appear
    with ``n_days`` 0; the correlation is null below two days or when either
    symbol's returns never change.
    """
    returns = screened.filter(F.col("daily_return").isNotNull())
    by_day = returns.groupBy("trade_date").agg(
        F.sort_array(F.collect_list(F.struct("ts_code", "daily_return"))).alias("day_"))
    x, y = F.col("pair_.a.daily_return"), F.col("pair_.b.daily_return")
    measured = by_day.select(F.explode(_pairs(F.col("day_"), n)).alias("pair_")).groupBy(
        F.col("pair_.a.ts_code").alias("ts_code_a"), F.col("pair_.b.ts_code").alias("ts_code_b")).agg(
        F.count(F.lit(1)).alias("n_days"),
        _correlation(x, y).alias("correlation"))
    symbols = screened.agg(F.sort_array(F.collect_set("ts_code")).alias("all_"))
    pairs = symbols.select(F.explode(_pairs(F.col("all_"), n)).alias("pair_")).select(
        F.col("pair_.a").alias("ts_code_a"), F.col("pair_.b").alias("ts_code_b"))
    return pairs.join(measured, ["ts_code_a", "ts_code_b"], "left").select(
        "ts_code_a", "ts_code_b", F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"), "correlation")


def market_beta(features: DataFrame) -> DataFrame:
    """Each symbol's volatility split into the part it shares with the market and its own.

    The market return of a bar is the mean return of all other symbols that day,
    taken from the day's sum, so symbols are never paired. ``beta``, ``r_squared``
    and ``own_volatility`` are null below three days or when either return never
    changes.
    """
    returns = features.filter(F.col("daily_return").isNotNull()).select("ts_code", "trade_date", F.col("daily_return").alias("own_"))
    days = returns.groupBy("trade_date").agg(F.sum("own_").alias("sum_"), F.count(F.lit(1)).alias("n_")).filter(F.col("n_") > 1)
    own, market = F.col("own_"), F.col("market_")
    rows = returns.join(F.broadcast(days), "trade_date").select(  # one row per trading day
        "ts_code", own, ((F.col("sum_") - own) / (F.col("n_") - 1)).alias("market_"))
    # Sums of the same returns can differ in their last digits.
    known = (F.count(F.lit(1)) > 2) & (F.max(own) > F.min(own)) & (F.max(market) - F.min(market) > SAME_RETURN)
    out = rows.groupBy("ts_code").agg(
        F.count(F.lit(1)).alias("n_days"), F.stddev_samp(own).alias("volatility"),
        F.when(known, F.try_divide(F.covar_samp(own, market), F.var_samp(market))).alias("beta"),
        F.when(known, F.pow(_correlation(own, market), 2)).alias("r_squared"))
    return out.withColumn("own_volatility", F.col("volatility") * F.sqrt(1 - F.col("r_squared")))


RETURN_CORRELATION_SQL = statement(
    "SELECT a.ts_code AS ts_code_a, b.ts_code AS ts_code_b, count(*) FILTER (WHERE both_known) AS n_days, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM "
    "(SELECT DISTINCT ts_code FROM screened) a JOIN (SELECT DISTINCT ts_code FROM screened) b ON a.ts_code < b.ts_code "
    "LEFT JOIN (SELECT p.ts_code AS pa, q.ts_code AS pb, p.daily_return AS x, q.daily_return AS y, true AS both_known "
    "FROM screened p JOIN screened q ON p.trade_date = q.trade_date AND p.ts_code < q.ts_code "
    "WHERE p.daily_return IS NOT NULL AND q.daily_return IS NOT NULL) r ON r.pa = a.ts_code AND r.pb = b.ts_code "
    "GROUP BY 1, 2", "screened")
MARKET_BETA_SQL = statement(
    "SELECT *, volatility * sqrt(1 - r_squared) AS own_volatility FROM (SELECT ts_code, count(*) AS n_days, "
    "stddev_samp(r) AS volatility, CASE WHEN count(*) > 2 AND min(r) < max(r) AND max(m) - min(m) > 1e-14 "
    "THEN covar_samp(r, m) / var_samp(m) END AS beta, CASE WHEN count(*) > 2 AND min(r) < max(r) AND max(m) - min(m) > 1e-14 "
    "THEN least(corr(r, m) ^ 2, 1) END AS r_squared FROM (SELECT ts_code, daily_return AS r, "
    "(sum(daily_return) OVER d - daily_return) / nullif(count(*) OVER d - 1, 0) AS m FROM feat WHERE daily_return IS NOT NULL "
    "WINDOW d AS (PARTITION BY trade_date)) WHERE m IS NOT NULL GROUP BY ts_code)", "feat")
