"""Token files: whole texts as ids in byte-aligned variable-length coding.

Ids are replaced by their rank in the corpus, most frequent first, so that the
common ones are small numbers. A rank takes one to four bytes. The lengths of
four ranks share one control byte, and the control bytes of a document lie apart
from its data bytes, so a reader finds every rank by table lookup and running
sums instead of testing byte after byte.

A token file set is a folder with two Parquet tables: ``ranks`` (``rank``,
``id``) and ``documents``, whose files hold the documents in ascending
``doc_id`` order with ``doc_id``, ``place`` (ascending over the whole set),
``n_tokens``, ``control`` and ``data``. Spark commits the files, so a lost
executor leaves no half-written ones.

Null texts count as empty and hold the end id alone. Null ids come first, and
rows that repeat an id follow each other in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import staged
from marketbars.llm.tokens import SharedEncoder, text_parts

# For each control byte, the lengths of its four ranks in bytes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
# For each length, which of a rank's four bytes are kept, as one number.
_KEPT = (np.arange(4) < np.arange(5)[:, None]).view("<u4").reshape(-1)
_ROWS = 512
_TEXT_BYTES = 2**24


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 2**32."""
    control, data = _encoded_ranks([ranks])
    return control[0], data[0]


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`encode_ranks` coded."""
    return _decoded_ranks([control], [data], [n])


def _encoded(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``: the text's ids and the end id, two bytes each where they fit.

    The ids are counted on the way. Each task adds a row with null ``n_tokens``
    whose ``ids`` hold how often it met each id, in eight bytes each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(definition))  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype="<i8")
        for batch in batches:
            for part in _text_parts(batch):
                ids, bounds = shared.value.encode_all(part.column(1))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                count = np.bincount(ids, minlength=len(total))
                count[: len(total)] += total
                total = count
                if ids.max() < 2**16:
                    ids = ids.astype("<u2")
                yield _row(part.column(0), pa.array(np.diff(bounds)), _binary(ids, bounds))
        yield _row(pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([total.tobytes()], pa.binary()))

    def _row(doc_id: pa.Array, n_tokens: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc_id, n_tokens, ids], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def _text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return text_parts(batch, _TEXT_BYTES)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _plain_ids(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * n else "<u4")


def _count_ids(encoded: DataFrame) -> DataFrame:
    """``id`` and ``count`` over the whole corpus, from the counts that each task left."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total = np.frombuffer(counts, dtype="<i8")
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])

    return (encoded.filter("n_tokens IS NULL").select("ids").mapInArrow(spread, "id long, count long")
            .groupBy("id").agg(F.sum("count").alias("count")))


def _encoded_ranks(ranks: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of several documents, coded together but each by itself."""
    sizes = np.array([len(r) for r in ranks])
    groups = -(-sizes // 4)
    padded = np.zeros(int(groups.sum()) * 4, dtype="<u4")
    inside = _inside(sizes, groups)
    padded[inside] = np.concatenate(ranks)
    length = np.ones(len(padded), dtype=np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        length += padded > most
    first, second, third, fourth = (length - 1).reshape(-1, 4).T
    control = first | second << 2 | third << 4 | fourth << 6
    length *= inside
    data = padded.view(np.uint8)[_KEPT[length].view(bool)]
    stops = np.cumsum(groups)
    return _parts(control, stops), _parts(data, np.concatenate([[0], np.cumsum(length, dtype=np.int64)])[4 * stops])


def _decoded_ranks(control: list[bytes], data: list[bytes], sizes: list[int]) -> np.ndarray:
    """The ranks of several documents in a row."""
    inside = _inside(np.array(sizes), np.array([len(c) for c in control]))
    length = LENGTHS[np.frombuffer(b"".join(control), dtype=np.uint8)].reshape(-1)[inside]
    out = np.zeros(len(length), dtype="<u4")
    out.view(np.uint8)[_KEPT[length].view(bool)] = np.frombuffer(b"".join(data), dtype=np.uint8)
    return out


def _inside(sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which places hold a rank when every document fills its last group of four."""
    out = np.ones(int(groups.sum()) * 4, dtype=bool)
    ends = np.cumsum(groups) * 4
    for missing in (1, 2, 3):
        out[ends[4 * groups - sizes >= missing] - missing] = False
    return out


def _parts(data: np.ndarray, stops: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write the token file set of ``docs`` to the new folder ``path``.

    ``definition`` is the content of a tokenizer file; every document ends with
    ``end_id``.
    """
    spark = docs.sparkSession
    encoded = staged(_encoded(docs, definition, end_id), "encoded-texts")
    counts = _count_ids(encoded).toPandas().sort_values(["count", "id"], ascending=[False, True])  # the vocabulary at most
    ids = counts["id"].to_numpy(dtype=np.int64)
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(ids)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, dtype="<u4")
    rank_of[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(rank_of)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                control, data = _encoded_ranks([shared.value[_plain_ids(i, n)] for n, i in
                                                zip(part.column("n_tokens").to_pylist(), part.column("ids").to_pylist())])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "place", "n_tokens")),
                                                  pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                                                 ["doc_id", "place", "n_tokens", "control", "data"])

    # Sorting by range reads its input twice, so the coding comes after it.
    (encoded.filter("n_tokens IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("place", F.monotonically_increasing_id())
     .mapInArrow(code, "doc_id long, place long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``place``, ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")  # the vocabulary at most
    shared = spark.sparkContext.broadcast(ranks["id"].to_numpy(dtype="<u4"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                control, data, n = (part.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
                ids = _parts(shared.value[_decoded_ranks(control, data, n)].view(np.uint8), 4 * np.cumsum(n))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "place", "n_tokens")), pa.array(ids, pa.binary())],
                                                 ["doc_id", "place", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents")
    return files.mapInArrow(decode, "doc_id long, place long, n_tokens long, ids binary")


def token_starts(files: DataFrame) -> DataFrame:
    """``place`` and ``start``: how many tokens lie before each document of the set.

    Running sums are kept inside each file, whose totals (one row for each file)
    are summed on their own.
    """
    number = F.shiftright("place", 33).alias("file")
    sizes = files.select("place", "n_tokens", number)
    before = (sizes.groupBy("file").agg(F.sum("n_tokens").alias("n"))
              .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before")))
    running = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return sizes.withColumn("within", running).join(before, "file").select("place", (F.col("within") + F.col("before")).alias("start"))


def checked_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "place", "n_tokens")), pa.array(sums, pa.int64())],
                                             ["doc_id", "place", "n_tokens", "ids_crc32"])

    sums = read_token_files(spark, path).mapInArrow(check, "doc_id long, place long, n_tokens long, ids_crc32 long")
    starts = token_starts(spark.read.parquet(f"{path}/documents"))
    return sums.join(starts, "place").select("doc_id", "start", "n_tokens", "ids_crc32")
