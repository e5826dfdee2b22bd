"""A corpus as token ids on disk, in byte planes.

The ids of all documents form one stream in ascending ``doc_id`` order. A range
of documents is a shard; a shard holds chunks of whole documents. Within a chunk,
blocks of ``BLOCK_IDS`` ids are transposed into four planes, the lowest bytes of
all ids first, and each plane is compressed with zstandard: the high bytes
of neighbouring ids resemble each other far more than the ids do. The chunk's
``index`` says where each plane ends, so one block can be read by itself. Chunks
are rows of a Parquet table, whose commit survives lost tasks on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigscope.llm.tables import batch
from rigscope.llm.tokens import text_encoder

BLOCK_IDS = 1 << 16
#: A chunk is closed once it holds so many ids.
CHUNK_IDS = 1 << 19
_CHUNK = ("shard int, chunk int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "index array<long>, planes binary")
_DOCUMENT = "shard int, doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: bytes) -> tuple[bytes, list[int]]:
    """32-bit little-endian ids as compressed byte planes, and where each plane ends."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = [compressor.compress(plane.tobytes())
              for at in range(0, len(ids), 4 * BLOCK_IDS)
              for plane in np.frombuffer(ids, np.uint8, min(4 * BLOCK_IDS, len(ids) - at), at).reshape(-1, 4).T]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=int).tolist()


def from_planes(planes: bytes, index: list[int], blocks: range | None = None) -> bytes:
    """The ids of the given blocks of a chunk, by default of all."""
    decompressor = zstandard.ZstdDecompressor()
    ends = [0, *index]
    out = []
    for block in blocks or range(len(index) // 4):
        rows = [np.frombuffer(decompressor.decompress(planes[ends[i]:ends[i + 1]]), np.uint8)
                for i in range(4 * block, 4 * block + 4)]
        out.append(np.stack(rows, axis=1).tobytes())
    return b"".join(out)


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into a new store at ``path``.

    A null or empty text is the end id alone. Rows without ``doc_id`` come first;
    rows that repeat a ``doc_id`` are stored each, in no fixed order.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        chunk, before, docs, texts, held = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            planes, index = to_planes(b"".join(texts))
            return batch(_CHUNK, [(shard, chunk, before, held, docs, [len(t) // 4 for t in texts], index, planes)])

        for part in batches:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                docs.append(doc_id)
                texts.append(encoder.encode(text.as_py()))
                held += len(texts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield close()
                    chunk, before, docs, texts, held = chunk + 1, before + held, [], [], 0
        if docs:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _CHUNK).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row in range(part.num_rows):
                c = {name: part[name][row].as_py() for name in part.schema.names}
                ids, ends = from_planes(c["planes"], c["index"]), np.cumsum(c["lengths"], dtype=int).tolist()
                yield batch(_DOCUMENT, [(c["shard"], doc, c["ids_before"] + end - n, n, ids[4 * (end - n):4 * end])
                                        for doc, n, end in zip(c["doc_ids"], c["lengths"], ends)])

    chunks = spark.read.parquet(path)
    # One row a shard, as many as the writing job had tasks: small enough to broadcast and to sum in one task.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    first = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    return (chunks.drop("chunk", "n_ids").mapInArrow(decode, _DOCUMENT).join(F.broadcast(first), "shard")
            .select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids"))
