"""Pack documents into training sequences of power-of-two lengths.

Every document's ids are cut by the binary form of their count: as many pieces
of ``max_length`` as fit, then one for each set bit, longest first. A piece is a
sequence by itself, so no sequence crosses documents and nothing is padded;
training draws its batches from the sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import batch
from rigscope.llm.tokens import text_encoder

_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: Ids that an Arrow batch of pieces holds before it is sent on, in bytes.
_BATCH_BYTES = 8 << 20


def binary_lengths(count: int, max_length: int) -> list[int]:
    """``count`` as powers of two up to ``max_length``, largest first."""
    whole, rest = divmod(count, max_length)
    return [max_length] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, max_length: int = 2048) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``length``, and the piece that fills it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end id alone. Repeated rows are packed each. ``start``
    counts the document's ids before the piece, ``doc_tokens`` all its ids, and
    ``ids`` holds the piece as little-endian 32-bit integers. ``max_length`` is a
    power of two; ``tokenizer`` is a file that every executor can open.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for part in batches:
            rows, held = [], 0
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = encoder.encode(text.as_py())
                start, held = 0, held + len(ids)
                for length in binary_lengths(len(ids) // 4, max_length):
                    rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]))
                    start += length
                if held > _BATCH_BYTES:
                    yield batch(_PIECE, rows)
                    rows, held = [], 0
            yield batch(_PIECE, rows)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write the sequences in one folder for each length, as a trainer reads them."""
    sequences.write.partitionBy("length").parquet(path)
