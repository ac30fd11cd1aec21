"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's fingerprint has bit i set when more than half of its word
shingles have bit i set in their hash.  Two fingerprints are linked when at
most ``max_distance`` (up to 3) of the 64 bits differ.

Finding the links: cut the fingerprint into four segments of 16 bits.  With
three differing bits or fewer there is always a segment i without any and a
following segment i+1 with at most one.  A segment, read as a 23-bit word, is
decoded to the codewords of the (23,12) Golay code at distance four or less
(one or six of them); two segments that differ in one bit always share such a
codeword.  So each fingerprint gets at most 24 keys of (i, segment i, codeword
of segment i+1), about 27 random bits each, linked fingerprints share at least
one key, and every pair that shares a key is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.durable import durable
from tidewater.llm.words import blocks

SEED = 42
#: Generator polynomial of the (23,12) Golay code.
GENERATOR = 0b101011100011
#: Bits set in each byte value, lowest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Buckets up to this size compare all members at once, larger ones cluster step by step.
SMALL_BUCKET = 6


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number; zero for a text without words."""
    ones, total, tail = np.zeros((8, 8), np.int64), 0, []
    for part in blocks((text or b"").lower()):
        words = tail + part.split()
        n = len(words) - shingle_words + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
            octets = hashes.view(np.uint8).reshape(-1, 8)
            for i in range(8):
                ones[i] += np.bincount(octets[:, i], minlength=256) @ BITS
            total += n
        tail = words[max(0, len(words) - shingle_words + 1):]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * ones.ravel() > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` with the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fp"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, fp long")


@cache
def codeword_table() -> np.ndarray:
    """For every 16-bit segment the numbers of the codewords within distance four, padded with -1."""
    code = np.zeros(4096, np.uint32)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        code[message] = message << 11 | rest
    table = np.full((65536, 6), -1, np.int64)
    for start in range(0, 65536, 4096):
        segments = np.arange(start, start + 4096, dtype=np.uint32)
        row, word = np.nonzero(np.bitwise_count(segments[:, None] ^ code) <= 4)
        table[start + row, np.arange(len(row)) - np.searchsorted(row, row)] = word
    return table


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fp = batch["fp"].to_numpy(np.int64)
        segments = [(fp.view(np.uint64) >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
        for i in range(4):
            near = codeword_table()[segments[(i + 1) % 4]]
            row, column = np.nonzero(near >= 0)
            yield pd.DataFrame({"key": i << 28 | segments[i][row] << 12 | near[row, column], "fp": fp[row]})


def _chains(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one bucket exactly as all close pairs would.

    Grows one cluster at a time: a member that has joined a cluster is never
    compared with the rest of it again, so a dense group of near copies costs
    little more than one pass and gives one link per member.
    """
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            centre = queue.pop()
            near = np.bitwise_count(rest ^ centre) <= max_distance
            if near.any():
                yield np.full(near.sum(), centre), rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def _links(max_distance: int):
    def within(keys: np.ndarray, fp: np.ndarray) -> Iterator[pd.DataFrame]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        found = []
        for step in range(1, SMALL_BUCKET):
            a, b = fp[:-step], fp[step:]
            hit = (keys[:-step] == keys[step:]) & small[step:] & (np.bitwise_count(a ^ b) <= max_distance)
            found.append((a[hit], b[hit]))
        for i in np.flatnonzero(sizes > SMALL_BUCKET):
            found.extend(_chains(fp[starts[i]:starts[i] + sizes[i]], max_distance))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; the last bucket of a batch waits for the next batch."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, fp = batch["key"].to_numpy(), batch["fp"].to_numpy(np.int64).view(np.uint64)
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if held and cut:
                held.append((keys[:cut], fp[:cut]))
                yield from within(*(np.concatenate(x) for x in zip(*held)))
                held = []
            elif held and len(keys) and held[0][0][-1] != keys[0]:
                yield from within(*(np.concatenate(x) for x in zip(*held)))
                held = []
            elif cut:
                yield from within(keys[:cut], fp[:cut])
            if len(keys):
                held.append((keys[cut:], fp[cut:]))
        if held:
            yield from within(*(np.concatenate(x) for x in zip(*held)))

    return scan


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` at ``max_distance`` bits or fewer."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")
    keys = prints.select("fp").distinct().mapInPandas(_keys, "key long, fp long")
    return keys.repartition("key").sortWithinPartitions("key").mapInPandas(
        _links(max_distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Documents with the same fingerprint meet in one
    aggregate, so copies cost no pairs.  A NULL, empty or blank text has
    fingerprint zero and is linked like any other; repeated rows repeat.
    """
    prints = durable(fingerprints(documents, shingle_words))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(prints, max_distance))
    rooted = groups.join(parts, groups["fp"] == parts["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
