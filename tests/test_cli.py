"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from marketbars.__main__ import main


def test_runs_a_query_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="marketbars-cli-"), "top")
    assert main(["top_volatile_symbols", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
