"""Token ids of a corpus in bit-packed blocks, written and read by Spark.

A store is a folder of Parquet files. One row is one block: the ids of whole
documents in ascending doc_id order, each id in the fewest bits that hold the
vocabulary, least significant bit first. `offsets` tells where each document
begins among the block's ids, so any range of ids is read by slicing bytes and
unpacking them with numpy. Shards follow each other in doc_id order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoints.llm.encoding import encoder

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 18

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("ids", pa.binary()),
])
_BLOCKS_DDL = "shard int, block int, first_id long, n_ids long, width int, doc_ids array<long>, offsets array<long>, ids binary"


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids in `width` bits each."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, first: int, count: int) -> np.ndarray:
    """`count` ids from the one at `first`, as unsigned 32-bit integers; only their bytes are touched."""
    begin, skip = divmod(first * width, 8)
    octets = np.frombuffer(data, np.uint8)[begin : begin + (skip + count * width + 7) // 8]
    if width % 8 == 0:
        rows = octets.reshape(count, width // 8)
    else:
        rows = np.packbits(np.unpackbits(octets, bitorder="little")[skip : skip + count * width].reshape(count, width), axis=1, bitorder="little")
    out = np.zeros((count, 4), np.uint8)
    out[:, : rows.shape[1]] = rows
    return out.view("<u4").ravel()


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null: empty), append `end_id`, and write the store to `path`.

    Ids of equal doc_id keep their rows apart; a null doc_id comes first.
    """

    def blocks(batches):
        encode = encoder(tokenizer)
        width = bits_for(max(encode.vocabulary_size, end_id + 1))
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, lists, size = [], [], 0

        def block():
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])[:-1]]).tolist()
            row = [shard, number, before, size, width, doc_ids, offsets, pack_bits(np.concatenate(lists), width)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS, strict=True)], schema=BLOCKS)

        for batch in batches:
            texts = (x.as_py() for x in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.encode(texts), strict=True):
                doc_ids.append(doc_id)
                lists.append(np.append(ids, np.uint32(end_id)))
                size += len(lists[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, before = number + 1, before + size
                    doc_ids, lists, size = [], [], 0
        if lists:
            yield block()

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(blocks, _BLOCKS_DDL)
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it) and ids.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    sizes = store.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = [*row["offsets"], row["n_ids"]]
                ids = unpack_bits(row["ids"], row["width"], 0, row["n_ids"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["start"] + x for x in bounds[:-1]], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    blocks = store.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("first_id"))
    return blocks.select("start", "n_ids", "width", "doc_ids", "offsets", "ids").mapInArrow(documents, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each row that has this doc_id), unpacking nothing else."""
    rows = spark.read.parquet(path).filter(F.array_contains("doc_ids", doc_id)).collect()
    found = []
    for row in rows:
        bounds = [*row.offsets, row.n_ids]
        found += [unpack_bits(row.ids, row.width, bounds[i], bounds[i + 1] - bounds[i]) for i, d in enumerate(row.doc_ids) if d == doc_id]
    return found
