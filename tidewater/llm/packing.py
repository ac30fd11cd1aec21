"""Pack tokenized documents into training sequences by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces, the first of which
may be shorter.  A piece goes where the sum, over all gap sizes, of the squared
number of open sequences with that gap becomes smallest: that keeps many
different gaps on offer, so that later pieces close sequences exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.durable import durable
from tidewater.llm.tokens import byte_level_encoder

#: Pieces packed together; sequences are closed at the end of a group.
GROUP_PIECES = 50_000


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids with the end id, cut to ``capacity``.

    A NULL or empty text is its end id alone.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts)):
                ids = np.append(ids, np.uint32(end_id))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows.extend((doc_id, i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), row)) for row in rows],
                schema=pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                  ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece, taken in the order given."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # of open sequences; gaps 0 and capacity never count
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        # Half the change of the sum of squares when a gap shrinks by length.
        change = count[:capacity + 1 - length] - count[length:]
        change[1:] += 1
        change[count[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = count[capacity - length]  # a new sequence
        left = int(change.argmin())  # the smallest gap among equals
        gap = left + length
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if left:
            open_by_gap[left].append(number)
            count[left] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    Pieces are dealt into groups of about ``group_pieces`` and each group is
    packed by one task, longest pieces first, so the work spreads at any size and
    wastes at most a few sequences per group.
    """
    stored = durable(pieces)
    groups = max(1, round(stored.count() / group_pieces))
    order = ["length", *(c for c in stored.columns if c != "length")]

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ascending=[False] + [True] * (len(order) - 1), ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["slot"].to_numpy() << 32) + sequence, offset=offset).drop(columns="slot")

    slot = F.pmod(F.xxhash64(*stored.columns), F.lit(groups)).alias("slot")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return stored.select("*", slot).groupBy("slot").applyInPandas(one, f"{fields}, sequence_id long, offset long")
