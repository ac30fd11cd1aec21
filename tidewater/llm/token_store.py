"""Token ids in compressed blocks: a static range asymmetric numeral system.

One frequency table, counted over all documents, serves every block.  A block
holds whole documents in id order.  Its tokens are dealt to interleaved lanes
that are encoded side by side; every so many steps the lanes' states are kept
as a checkpoint from which decoding can start, and a checksum covers the ids.
Blocks need nothing from each other, so any number of tasks can decode them.

A store is a folder with two Parquet tables: ``frequencies`` (one row per
store) and ``blocks`` (one row per block).  Writing leaves the ids before
compression in ``staged``, which reading does not need.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import word_encoder

#: Frequencies sum to 2^SCALE; lane states stay in [2^31, 2^63) and give off 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 1024
#: Steps between checkpoints, and tokens after which a block ends.
CHECKPOINT_STEPS = 128
BLOCK_TOKENS = 1 << 18

STAGED = "part int, before long, doc_ids array<long>, lengths array<int>, ids binary"
BLOCK = ("first_token long, doc_ids array<long>, lengths array<int>, n_tokens long, words binary, "
         "states binary, word_offsets array<int>, ids_crc32 long")


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least one per id that sum to 2^SCALE, close to ``counts`` in proportion."""
    room = (1 << SCALE) - len(counts)
    if room < 0:
        raise ValueError(f"a vocabulary of {len(counts)} ids does not fit a table of 2^{SCALE}")
    share = counts / max(counts.sum(), 1) * room
    table = 1 + share.astype(np.int64)
    table[np.argmax(counts)] += (1 << SCALE) - table.sum()
    return table


def encode(ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 32-bit words of a block, its checkpoint states and the word at which each checkpoint starts."""
    steps = -(-len(ids) // LANES)
    grid = np.full(steps * LANES, int(np.argmax(table)), np.int64)
    grid[:len(ids)] = ids
    frequency = table.astype(np.uint64)[grid].reshape(steps, LANES)
    below = (np.cumsum(table) - table).astype(np.uint64)[grid].reshape(steps, LANES)
    limit, others = frequency << np.uint64(63 - SCALE), np.uint64(1 << SCALE) - frequency
    state, words, states = np.full(LANES, LOW), [], []
    for step in range(steps - 1, -1, -1):
        full = np.flatnonzero(state >= limit[step])
        given = state[full]
        words.append(given.astype("<u4"))
        state[full] = given >> np.uint64(32)
        # The same as (state // f << SCALE) + state % f + below, with one division.
        state += state // frequency[step] * others[step]
        state += below[step]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    words.reverse()
    ends = np.cumsum([0, *map(len, words)])
    return (np.concatenate(words or [np.zeros(0, "<u4")]), np.array(states[::-1], "<u8"),
            ends[:steps:CHECKPOINT_STEPS].astype(np.int32))


class Decoder:
    """Decodes blocks written with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.uint64)
        self.below = np.cumsum(self.table) - self.table
        self.id_at = np.repeat(np.arange(len(table), dtype=np.int32), table)

    def decode(self, words: np.ndarray, states: np.ndarray, word_offsets: np.ndarray, n_tokens: int,
               checkpoint: int = 0) -> np.ndarray:
        """The ids from a checkpoint on (0: the whole block)."""
        first = checkpoint * CHECKPOINT_STEPS
        steps = -(-n_tokens // LANES)
        out = np.zeros((max(steps - first, 0), LANES), "<u4")
        if not len(out):
            return out.ravel()
        state, at = states[checkpoint].copy(), int(word_offsets[checkpoint])
        for row in out:
            slot = state & np.uint64((1 << SCALE) - 1)
            ids = self.id_at.take(slot.view(np.int64), mode="wrap").astype(np.int64)
            row[:] = ids
            state >>= np.uint64(SCALE)
            state *= self.table.take(ids, mode="wrap")
            state += slot
            state -= self.below.take(ids, mode="wrap")
            short = np.flatnonzero(state < LOW)
            state[short] = state[short] << np.uint64(32) | words[at:at + len(short)]
            at += len(short)
        return out.ravel()[:n_tokens - first * LANES]


def _stage(tokenizer_path: str, end_id: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        part, before, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in held]], pa.list_(pa.int32())),
                 pa.array([np.concatenate(held).tobytes()], pa.binary())],
                ["part", "before", "doc_ids", "lengths", "ids"])

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts)):
                docs.append(doc_id)
                held.append(np.append(ids, ids.dtype.type(end_id)))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, docs, held, size = before + size, [], [], 0
        if held:
            yield block()

    return scan


def _histogram(kind: np.dtype):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    return count


def write_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and write a store of all ids in ascending ``doc_id`` order.

    A NULL or blank text is its end id alone; repeated rows are kept.
    """
    spark, encoder = documents.sparkSession, word_encoder(tokenizer_path)
    kind, vocabulary_size = encoder.kind, encoder.tokenizer.get_vocab_size()
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_stage(tokenizer_path, end_id), STAGED)
     .write.option("compression", "zstd").parquet(f"{path}/staged"))
    staged = spark.read.schema(STAGED).parquet(f"{path}/staged")
    counted = (staged.select("ids").mapInArrow(_histogram(kind), "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")))
    counts = np.zeros(max(vocabulary_size, end_id + 1), np.int64)
    for row in counted.collect():  # at most one row per vocabulary entry
        counts[row["id"]] = row["n"]
    table = frequency_table(counts)
    spark.createDataFrame([(table.tolist(),)], "frequency array<long>").write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), kind).astype("<u4")
                words, states, offsets = encode(ids, shared.value)
                own = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("first_token"), own.column("doc_ids"), own.column("lengths"), pa.array([len(ids)]),
                     pa.array([words.tobytes()]), pa.array([states.tobytes()]),
                     pa.array([offsets.tolist()], pa.list_(pa.int32())), pa.array([crc32(ids)], pa.int64())],
                    ["first_token", "doc_ids", "lengths", "n_tokens", "words", "states", "word_offsets", "ids_crc32"])

    # How many tokens all tasks before each one wrote.  With one small row per task it
    # goes to the blocks, which then need no shuffle.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (staged.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    (staged.join(F.broadcast(parts), "part").select((F.col("part_start") + F.col("before")).alias("first_token"),
                                       "doc_ids", "lengths", "ids")
     .mapInArrow(compress, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.  A block whose ids do
    not match its checksum fails the read.
    """
    table = np.array(spark.read.parquet(f"{path}/frequencies").first()["frequency"])
    shared = spark.sparkContext.broadcast(table)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.decode(np.frombuffer(row["words"], "<u4"),
                                     np.frombuffer(row["states"], "<u8").reshape(-1, LANES),
                                     row["word_offsets"], row["n_tokens"])
                if crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"the block at token {row['first_token']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_token"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return spark.read.schema(BLOCK).parquet(f"{path}/blocks").mapInArrow(
        expand, "doc_id long, start long, ids binary")
