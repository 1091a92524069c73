"""Payload merge that can be stopped and restarted at any point.

Responses are applied in chunks in payload_id order. Each chunk produces one
committed version holding both the merged bar table and the ids applied so
far, written together (see :class:`~marketbars.sources.versioned.VersionedTable`).
A restart reads the last committed version, skips the applied ids and carries
on; a chunk cut short by a stop left no committed version, so it is simply
applied again. The end state equals one uninterrupted merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.merge import bar_candidates, merge_candidates, payload_candidates
from marketbars.operators.payloads import decode_bar_payloads
from marketbars.schema import TYPED_BAR_COLUMNS
from marketbars.session import reliable_checkpoint
from marketbars.sources.versioned import VersionedTable

BARS, APPLIED = "bars", "applied"
# Each chunk rewrites the bar table once, so chunks are large: a stop costs at
# most one chunk of work, and the table is rewritten only a few times per run.
CHUNK_PAYLOADS = 500_000


def resume_payload_merge(spark: SparkSession, bars: DataFrame, payloads: DataFrame, table_root: str,
                         chunk_payloads: int = CHUNK_PAYLOADS, max_chunks: int | None = None) -> DataFrame:
    """Apply every response not yet applied to the bar table at ``table_root``.

    ``bars`` is merged on every run, so bars that landed since the last one
    enter the table; merging the same bars again changes nothing. ``max_chunks`` stops after
    that many chunks (as a stop would); calling again resumes. Returns the
    merged table with its ``source`` column.
    """
    table = VersionedTable(spark, table_root)
    landed = bar_candidates(bars)
    if table.current() is None:
        table.commit({BARS: merge_candidates(landed).drop("had_bar_"), APPLIED: payloads.select("payload_id").limit(0)})
    else:
        merged = merge_candidates(table.read(BARS).unionByName(landed)).drop("had_bar_")
        table.commit({BARS: merged, APPLIED: table.read(APPLIED)})
    done = 0
    while max_chunks is None or done < max_chunks:
        applied = table.read(APPLIED)
        pending = payloads.join(applied, "payload_id", "left_anti")
        chunk_ids = pending.select("payload_id").orderBy("payload_id").limit(chunk_payloads)
        if chunk_ids.isEmpty():
            break
        chunk_ids = reliable_checkpoint(chunk_ids)
        chunk = payloads.join(chunk_ids, "payload_id", "left_semi")
        merged = merge_candidates(
            table.read(BARS).unionByName(payload_candidates(decode_bar_payloads(chunk)))).drop("had_bar_")
        table.commit({BARS: merged, APPLIED: applied.unionByName(chunk_ids)})
        done += 1
    final = table.read(BARS)
    source = F.when(F.col("src_") == 1, F.lit("payload")).otherwise(F.lit("raw"))
    return final.select(*TYPED_BAR_COLUMNS, source.alias("source"))
