"""Distributed analytics for daily market bars (k-lines) on Spark.

The library turns landed bar rows and saved quote responses into typed,
de-duplicated bar tables, reports and repairs missing values under quality
thresholds, computes returns, rolling volatility and moving averages, screens
the most volatile symbols, and produces the tables behind profiling charts.
Every operator is a ``DataFrame -> DataFrame`` function planned by Catalyst;
jobs in :mod:`marketbars.plans` and :mod:`marketbars.streaming` add the writes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Part of every stable output folder: bump it when a job's logic or state
# layout changes, so streams never resume from checkpoints of older logic.
__version__ = "0.2.0"
