"""Tables kept as numbered immutable versions on shared storage.

A version is a folder ``<root>/v=<n>/`` holding one Parquet folder per part
(for example the bar table and the list of applied responses) and a
``_COMMITTED`` marker written after every part. Readers take the highest
committed version, so a job stopped mid-write leaves the previous version in
force and is never seen half written. Writers never modify a version; they add
the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketbars.sources import fs

MARKER = "_COMMITTED"
PREFIX = "v="


class VersionedTable:
    """A set of named parts replaced together, one committed version at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_dir(self, n: int) -> str:
        return f"{self.root}/{PREFIX}{n:010d}"

    def _all_version_numbers(self) -> list[int]:
        return sorted(int(name[len(PREFIX):]) for name in fs.sub_dirs(self.spark, self.root)
                      if name.startswith(PREFIX))

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [n for n in self._all_version_numbers()
                if fs.exists(self.spark, f"{self.version_dir(n)}/{MARKER}")]

    def current(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """The part of the given (default: latest committed) version, or None."""
        version = self.current() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.version_dir(version)}/{part}")

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Write every part as the next version, then mark it committed."""
        def write(base: str) -> None:
            for name, df in parts.items():
                df.write.mode("overwrite").parquet(f"{base}/{name}")

        return self.write_next(write)

    def write_next(self, write: Callable[[str], None]) -> int:
        """Let ``write`` fill the next version's folder, then mark it committed."""
        numbers = self._all_version_numbers()
        n = (numbers[-1] + 1) if numbers else 1
        base = self.version_dir(n)
        write(base)
        fs.touch(self.spark, f"{base}/{MARKER}")
        return n
