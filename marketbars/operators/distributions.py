"""Distributions: equal-width histograms, a Gaussian KDE, medians and quantiles.

Statistics that every row needs (min, max, count, bandwidth) are one-row
aggregates read as scalar subqueries, so each operator is a single plan whose
heavy part is a map-side-combined aggregate on a small key (the bin or grid
index). Nothing collects the values themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import finite
from marketbars.operators.sqlref import statement
from marketbars.session import reliable_checkpoint

VOLUME_BINS = 60
RETURN_BINS = 100
KDE_POINTS = 200
KDE_SUMS = 20
APPROX_ACCURACY = 10_000
RETURN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Buckets per narrowing round of the exact order statistic.
SELECT_BUCKETS = 4096


def log_volume(bars: DataFrame) -> DataFrame:
    """Column ``x`` = log10(volume) of bars with volume above 0."""
    return bars.filter(F.col("volume") > 0).select(F.log10("volume").alias("x"))


def finite_values(df: DataFrame, c: str) -> DataFrame:
    """Column ``x`` = the values of ``c`` that are neither null nor NaN nor infinite."""
    return df.select(finite(F.col(c)).alias("x")).filter(F.col("x").isNotNull())


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    scaled = F.floor((x - lo) / (hi - lo) * F.lit(bins)).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(scaled, F.lit(bins - 1)))


def equal_width_histogram(values: DataFrame, bins: int) -> DataFrame:
    """Counts of ``x`` in ``bins`` equal bins from min to max, empty bins included.

    ``bin = least(floor((x - lo) / (hi - lo) * bins), bins - 1)``; everything is
    in bin 0 when ``hi = lo``. No values give no rows.
    """
    stats_df = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"))
    # One scalar subquery, bound to a column once and read by field.
    with_stats = values.select("x", stats_df.select(F.struct("lo", "hi")).scalar().alias("st_"))
    lo, hi = F.col("st_.lo"), F.col("st_.hi")
    counts = with_stats.groupBy(_bin_of(F.col("x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_"))
    width = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((F.col("hi") - F.col("lo")) / F.lit(bins))
    all_bins = stats_df.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", width.alias("w_"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w_")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w_")).alias("bin_hi"),
        F.coalesce("n_", F.lit(0)).cast("bigint").alias("n"),
    )


def volume_log_histogram(bars: DataFrame, bins: int = VOLUME_BINS) -> DataFrame:
    """Histogram of log10 volume (volume > 0), edges on the log10 axis."""
    return equal_width_histogram(log_volume(bars), bins)


def return_histogram(features: DataFrame, bins: int = RETURN_BINS) -> DataFrame:
    """Histogram of the non-null daily returns, as fractions."""
    return equal_width_histogram(finite_values(features, "daily_return"), bins)


def volume_kde(bars: DataFrame, points: int = KDE_POINTS, bins: int = VOLUME_BINS) -> DataFrame:
    """Gaussian KDE of log10 volume on ``points`` grid points from min to max.

    Scott's bandwidth ``h = stddev_samp(x) * n^(-1/5)``. Values are first counted
    per distinct value, and each is then weighted by its count.
    ``scaled_count`` rescales the density to counts of a ``bins``-bin histogram.
    No rows when fewer than two values or ``h = 0``.
    """
    x = log_volume(bars)
    stats_df = x.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.stddev_samp("x").alias("sd"))
    stats_df = stats_df.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats_df.select(F.struct("n", "lo", "hi", "h")).scalar()
    weights = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Each task adds its values up at all grid points. A value is repeated for every
    # ``KDE_SUMS`` of them, as many sums as Spark still compiles into fast code.
    n, lo, hi, h = (F.col(f"st_.{f}") for f in ("n", "lo", "hi", "h"))
    step = (hi - lo) / F.lit(points - 1)
    spread = weights.select("x", "c", stats.alias("st_"), F.explode(F.sequence(
        F.lit(0), F.lit(points - 1), F.lit(KDE_SUMS))).alias("first_"))
    from_x = (lo + F.col("first_") * step - F.col("x")) / h
    kernels = spread.filter((n >= 2) & (h > 0)).select("st_", "first_", "c", from_x.alias("z_"), (step / h).alias("dz_"))
    z = [F.col("z_") + F.lit(i) * F.col("dz_") for i in range(KDE_SUMS)]
    summed = kernels.groupBy("first_", "st_").agg(*[F.sum(F.col("c") * F.exp(F.lit(-0.5) * d * d)).alias(f"s{i}") for i, d in enumerate(z)])
    sums = (summed.select("st_", "first_", F.posexplode(F.array(*[f"s{i}" for i in range(KDE_SUMS)])).alias("i", "k_"))
            .withColumn("i", F.col("first_") + F.col("i")).filter(F.col("i") < points))
    g = lo + F.col("i") * step
    density = F.col("k_") / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        F.col("i").cast("int").alias("i"),
        g.alias("x_log10"),
        F.pow(F.lit(10.0), g).alias("volume"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(bins)).alias("scaled_count"),
    )


def _value_at_rank(values: DataFrame, k: int, lo: float, hi: float) -> tuple[float, int]:
    """The ``k``-th smallest ``x`` and the number of rows up to and including its repeats.

    Each round counts the rows of the current range in :data:`SELECT_BUCKETS`
    equal buckets (a map-side-combined aggregate; only the bucket counts, minima
    and maxima reach the driver) and goes on with the bucket holding rank ``k``,
    until that range is a single value. The smallest and largest value never
    share a bucket, so every round narrows the range.
    """
    below, count = 0, None
    while lo != hi or count is None:
        inside = values.filter(F.col("x").between(lo, hi))
        hist = (inside.groupBy(_bin_of(F.col("x"), F.lit(lo), F.lit(hi), SELECT_BUCKETS).alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
                .orderBy("b").collect())
        for r in hist:
            if below + r["c"] >= k:
                lo, hi, count = r["lo"], r["hi"], r["c"]
                break
            below += r["c"]
    return lo, below + count


def exact_median(values: DataFrame, name: str = "median") -> DataFrame:
    """Exact median of ``x``: the middle value, or the mean of the two middle values.

    The lower middle value is found by narrowing (:func:`_value_at_rank`); the
    upper one is the same value or the next larger one. No task or driver ever
    holds all values. One row; null when there are no values.
    """
    # The values are read once per round: checkpoint them (one column) first.
    values = reliable_checkpoint(values.select("x"))
    stats = values.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return values.agg(F.avg(F.lit(None).cast("double")).alias(name))
    low, upto = _value_at_rank(values, (n + 1) // 2, stats["lo"], stats["hi"])
    high = F.lit(low) if upto >= n // 2 + 1 else F.min(F.when(F.col("x") > low, F.col("x")))
    return values.agg(((F.lit(low) + high) / 2).alias(name))


def approx_median(values: DataFrame, name: str = "median", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """An input value whose rank is within ``n / accuracy`` of ``n / 2`` (mergeable sketch)."""
    return values.agg(F.percentile_approx("x", 0.5, accuracy).alias(name))


def approx_quantiles(values: DataFrame, qs=RETURN_QUANTILES, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per ``q``: an input value with rank within ``n / accuracy`` of ``q * n``."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    sketch = values.agg(F.count("x").alias("n"),
                        F.percentile_approx("x", probs, accuracy).alias("v"))
    zipped = sketch.filter(F.col("n") > 0).select(F.explode(F.arrays_zip(probs.alias("q"), F.col("v"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.v").alias("value"))


def approx_symbols_per_month(keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: approximate distinct ts_code (HyperLogLog++, ``rsd`` error)."""
    month = F.trunc("trade_date", "month").alias("month")
    return keys.groupBy(month).agg(F.approx_count_distinct("ts_code", rsd).alias("n_symbols"))


VOLUME_LOG_HISTOGRAM_SQL = statement(
    "SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * s.w AS bin_lo, s.lo + (b.bin + 1) * s.w AS bin_hi, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM st s, range(60) b(bin) LEFT JOIN "
    "(SELECT CASE WHEN (SELECT hi FROM st) = (SELECT lo FROM st) THEN 0 ELSE "
    "least(CAST(floor((x - (SELECT lo FROM st)) / ((SELECT hi FROM st) - (SELECT lo FROM st)) * 60) AS BIGINT), 59) END AS bin, "
    "count(*) AS n FROM xs GROUP BY 1) c ON c.bin = b.bin WHERE s.cnt > 0",
    "xs", "st",
    extra={"xs": "SELECT log10(volume) AS x FROM latest WHERE volume > 0",
           "st": "SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt, "
                 "CASE WHEN max(x) = min(x) THEN 0.0 ELSE (max(x) - min(x)) / 60 END AS w FROM xs"},
    extra_depends={"xs": ["latest"], "st": ["xs"]},
)

RETURN_HISTOGRAM_SQL = statement(
    "SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * s.w AS bin_lo, s.lo + (b.bin + 1) * s.w AS bin_hi, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM st s, range(100) b(bin) LEFT JOIN "
    "(SELECT CASE WHEN (SELECT hi FROM st) = (SELECT lo FROM st) THEN 0 ELSE "
    "least(CAST(floor((x - (SELECT lo FROM st)) / ((SELECT hi FROM st) - (SELECT lo FROM st)) * 100) AS BIGINT), 99) END AS bin, "
    "count(*) AS n FROM xs GROUP BY 1) c ON c.bin = b.bin WHERE s.cnt > 0",
    "xs", "st",
    extra={"xs": "SELECT daily_return AS x FROM screened WHERE daily_return IS NOT NULL AND NOT isnan(daily_return)",
           "st": "SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt, "
                 "CASE WHEN max(x) = min(x) THEN 0.0 ELSE (max(x) - min(x)) / 100 END AS w FROM xs"},
    extra_depends={"xs": ["screened"], "st": ["xs"]},
)

VOLUME_KDE_SQL = statement(
    "SELECT CAST(g.i AS INTEGER) AS i, g.g AS x_log10, pow(10, g.g) AS volume, "
    "sum(exp(-0.5 * pow((g.g - xs.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * pow((g.g - xs.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 60 "
    "AS scaled_count FROM st s, (SELECT i, (SELECT lo FROM st) + i * ((SELECT hi FROM st) - (SELECT lo FROM st)) / 199 "
    "AS g FROM range(200) r(i)) g, xs WHERE s.n >= 2 AND s.h > 0 GROUP BY g.i, g.g, s.n, s.h, s.hi, s.lo",
    "xs", "st",
    extra={"xs": "SELECT log10(volume) AS x FROM latest WHERE volume > 0",
           "st": "SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, "
                 "stddev_samp(x) * pow(count(*), -0.2) AS h FROM xs"},
    extra_depends={"xs": ["latest"], "st": ["xs"]},
)

VOLUME_MEDIAN_SQL = statement("SELECT median(volume) AS median_volume FROM latest", "latest")
