"""Near-duplicate documents by SuperMinHash, banding and verification on whole shingle sets.

A document's set holds its distinct runs of ``shingle_words`` lower-case words.
Two sets are linked when their common part is at least ``percent`` per cent of
their union.

A SuperMinHash signature gives every shingle a random permutation of the
signature's places and a rank that grows along it; a place keeps its smallest
rank.  The ranks of one shingle differ from place to place, so shared places
estimate the similarity with less variance than independent hashes, and once
every place is taken, later steps cannot change anything and are left out.

Bands of equal places bring candidates together.  With the default size two
sets of similarity 0.85 miss one another in all 42 bands about twice in a
billion cases.  Within a bucket

* clusters grow from centres by their signatures, so copies cost one comparison
  each however many there are, and the links are confirmed;
* then the members of components that are still apart are compared with one
  another, so no link is lost where a centre was not close enough.

Every link is confirmed on the shingles themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.durable import durable
from tidewater.llm.words import mix

#: Places of a signature and how many of them make a band.
PLACES = 252
BAND_PLACES = 6
#: Signatures that agree in a smaller share of places belong to texts below the wanted similarity
#: by more than five standard deviations, and are not compared.
SLACK = 0.13
#: Documents and shingles worked on at once.
ROWS_AT_ONCE, ELEMENTS_AT_ONCE = 1024, 1 << 14
#: Larger buckets are split into blocks of about this many members, and every two blocks meet in a cell of their own.
BLOCK_ROWS = 4096
STEP = 0x9E3779B97F4A7C15
RANK_BITS = np.uint64(48)


def shingles(text: bytes | str | None, shingle_words: int) -> set[bytes]:
    """Distinct word runs of a text; of a shorter text its whole word sequence, of one without words none."""
    words = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    if len(words) < shingle_words:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))


def signatures(owner: np.ndarray, elements: np.ndarray, n_sets: int, places: int = PLACES) -> np.ndarray:
    """One row of ``places`` ranks for each of ``n_sets`` sets; ``owner`` names the set of each element's hash."""
    found = np.full((n_sets, places), np.iinfo(np.uint64).max, np.uint64)
    order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.int32), (len(elements), 1))
    for step in range(places):
        draw = mix(elements + np.uint64(STEP * (step + 1) % 2 ** 64))
        rows, other = np.arange(len(elements)), step + (draw % np.uint64(places - step)).astype(np.int64)
        place = order[rows, other]
        order[rows, other] = order[:, step]
        np.minimum.at(found, (owner, place), np.uint64(step) << RANK_BITS | mix(draw) >> np.uint64(16))
        going = (found.max(axis=1) >= np.uint64(step + 1) << RANK_BITS)[owner]
        if not going.any():
            break
        if not going.all():
            owner, elements, order = owner[going], elements[going], order[going]
    return found


def _signature(hashes: list[np.ndarray]) -> np.ndarray:
    """Signatures of several sets, their elements taken in portions that bound memory.

    Sets of like size need about as many steps, so they go together.
    """
    sizes = np.array([len(h) for h in hashes])
    by_size = np.argsort(sizes, kind="stable")
    owner, elements = np.repeat(np.arange(len(hashes)), sizes[by_size]), np.concatenate([hashes[i] for i in by_size])
    found = np.full((len(hashes), PLACES), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        part = slice(start, start + ELEMENTS_AT_ONCE)
        first, last = owner[part][0], owner[part][-1] + 1
        found[first:last] = np.minimum(found[first:last], signatures(owner[part] - first, elements[part], last - first))
    return found[np.argsort(by_size)]


def _prints(shingle_words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                hashes, digests = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    found = shingles(text, shingle_words)
                    hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, found, repeat(1)), np.uint64, len(found)))
                    words = b" ".join((text or b"").lower().split())
                    digests.append(hashlib.blake2b(words, digest_size=16).digest() if found else None)
                full = _signature(hashes)
                bands = np.zeros((len(hashes), PLACES // BAND_PLACES), np.uint64) + np.arange(
                    PLACES // BAND_PLACES, dtype=np.uint64)
                for i in range(BAND_PLACES):
                    bands = mix(bands * np.uint64(31) + full[:, i::BAND_PLACES])
                marks = full.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(digests, pa.binary()),
                     pa.array([len(h) for h in hashes], pa.int64()), pa.array([m.tobytes() for m in marks], pa.binary()),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "digest", "n_shingles", "marks", "bands"])

    return compute


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows come sorted by ``cell``; gives whole cells, many at a time, with their signatures and where each starts."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        cells = held["cell"].to_numpy()
        cut = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        if cut:
            yield _with_marks(held.iloc[:cut])
            held = held.iloc[cut:]
    if held is not None and len(held):
        yield _with_marks(held)


def _with_marks(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    cells = rows["cell"].to_numpy()
    return (rows, np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1),
            np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True]))


def _clusters(least: float, likely: float):
    """Pairs that connect what probably belongs together in a cell, by its signatures.

    A cluster grows from a centre: members that agree with it in a share of
    ``likely`` places join it and are not compared within it again.  Two
    members alone are a pair from ``least`` on.
    """

    def grow(nodes: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rest = np.arange(len(nodes))
        while len(rest) > 1:
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                centre = queue.pop()
                near = (marks[rest] == marks[centre]).mean(axis=1) >= likely
                if near.any():
                    yield np.full(near.sum(), nodes[centre]), nodes[rest[near]]
                    queue.extend(rest[near])
                    rest = rest[~near]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, marks, starts in _buckets(batches):
            nodes, sizes = rows["node"].to_numpy(), np.diff(starts)
            first = starts[:-1][sizes == 2]
            first = first[(marks[first] == marks[first + 1]).mean(axis=1) >= least]
            found = [(nodes[first], nodes[first + 1])]
            for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                found.extend(grow(nodes[start:start + size], marks[start:start + size]))
            a, b = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return search


def _linked(first: set[bytes], second: set[bytes], percent: int) -> bool:
    common = len(first & second)
    return 100 * common >= percent * (len(first) + len(second) - common)


def _confirm(shingle_words: int, percent: int):
    """The pairs whose texts are linked."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = None, set()
        for batch in batches:
            keep = []
            for a, text, other in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, held = a, shingles(text, shingle_words)
                keep.append(_linked(held, shingles(other, shingle_words), percent))
            yield batch.loc[keep, ["a", "b"]]

    return check


def _missing(least: float, shingle_words: int, percent: int):
    """Links between the components that a cell still holds; one for two components is enough.

    Every two members of different components are compared, by their signatures
    and, where ``least`` of the places agree, by their texts.  Two members that
    share several bands meet in the first of them only.
    """

    def links(rows: pd.DataFrame, marks: np.ndarray) -> Iterator[tuple[int, int]]:
        nodes, parts, blocks, texts = (rows[c].to_numpy() for c in ("node", "component", "block", "text"))
        parts, band, sets = parts.copy(), rows["place"].iat[0], {}
        names, sizes = np.unique(parts, return_counts=True)
        alone, done = rows["alone"].iat[0], np.zeros(len(parts), bool)

        def members_set(at: int) -> set[bytes]:
            if at not in sets:
                sets[at] = shingles(texts[at], shingle_words)
            return sets[at]

        # Of two components at least one is not the largest, so its members find all pairs.
        for row in np.flatnonzero(parts != names[sizes.argmax()]):
            done[row] = True
            same = marks == marks[row]
            near = np.flatnonzero((same.mean(axis=1) >= least) & (parts != parts[row]) & ~done
                                  & (alone | (blocks != blocks[row])))
            met = same[near, :band * BAND_PLACES].reshape(len(near), band, BAND_PLACES).all(axis=2).any(axis=1)
            for other in near[~met]:
                if parts[other] != parts[row] and _linked(members_set(row), members_set(other), percent):
                    yield nodes[row], nodes[other]
                    parts[parts == parts[other]] = parts[row]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, marks, starts in _buckets(batches):
            found = [pair for i, j in zip(starts, starts[1:]) for pair in links(rows.iloc[i:j], marks[i:j])]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return search


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included, and ``kept`` marks the one document of each group
    that bears it.  Texts of the same words are one node, so exact copies cost
    no pairs.  A NULL, empty or blank text has no shingles and is linked with
    nothing; rows that repeat a ``doc_id`` are one document and repeat in the
    result.
    """
    least = percent / 100 - SLACK
    prints = durable(documents.select("doc_id", "text").mapInArrow(
        _prints(shingle_words), "doc_id long, digest binary, n_shingles long, marks binary, bands array<long>"))
    nodes = prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    firsts = prints.join(nodes, (prints["doc_id"] == nodes["node"]) & (prints["digest"] == nodes["digest"]), "left_semi")
    in_band = Window.partitionBy("band")
    members = durable(firsts.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("place", "band")).distinct()
                      .withColumn("size", F.count("*").over(in_band)).where("size > 1")
                      .join(firsts.select(F.col("doc_id").alias("node"), "marks"), "node")
                      .withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
                      .withColumn("block", F.pmod(F.xxhash64("node", "band"), "blocks")))
    texts = durable(documents.select(F.col("doc_id").alias("node"), "text").join(
        members.select("node").distinct(), "node", "left_semi"))

    def by_cell(rows: DataFrame, *cell: str) -> DataFrame:
        return rows.withColumn("cell", F.xxhash64(*cell)).repartition("cell").sortWithinPartitions("cell", "node")

    pairs = by_cell(members, "band", "block").mapInPandas(_clusters(least, percent / 100), "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = durable(
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInPandas(_confirm(shingle_words, percent), "a long, b long"))

    apart = (members.where("size > 2").join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .withColumn("apart", F.min("component").over(in_band) != F.max("component").over(in_band)).where("apart")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .withColumn("alone", F.col("low") == F.col("high")).join(texts, "node"))
    links = durable(links.union(by_cell(apart, "band", "low", "high").mapInPandas(
        _missing(least, shingle_words, percent), "a long, b long")))
    parts = connected_components(links)
    named = nodes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = prints.select("doc_id", "digest", "n_shingles").join(named, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
