"""Remove long word sequences that an earlier document already holds.

Windows of ``window_words`` consecutive words are the edges of a De Bruijn
graph over the corpus; an edge that starts in several documents is a repeat.
Hashing and shuffling every window of every document would move several times
the corpus, so the work is done in steps that shrink it first:

1. a document whose whole text an earlier one has is a copy: it is known by the
   digest of its text and takes no part in the search;
2. every window names one anchor, the half-length word sequence in it with the
   smallest hash.  Equal windows have equal anchors, so only windows whose
   anchor occurs in two documents can repeat (about a fifth of the windows
   would be shuffled as anchors, once per document);
3. the windows left are known by a cryptographic digest of their words and meet
   their first occurrence, which is their source coordinate;
4. consecutive windows whose source coordinates are consecutive as well form
   one nonbranching path and are compacted into one span;
5. every document drops the words its spans cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import blocks, window_hashes, word_hashes

#: Odd multiplier of the hash that finds anchors.
GROUP_BASE = 0x9E3779B97F4A7C15


def _anchors(words: np.ndarray, window_words: int) -> np.ndarray:
    """The anchor of every window, in order."""
    length = (window_words + 1) // 2
    parts = window_hashes(words, length, GROUP_BASE)
    n = max(0, len(words) - window_words + 1)
    least = parts[:n].copy()
    for i in range(1, window_words - length + 1):
        np.minimum(least, parts[i:i + n], out=least)
    return least


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _document_anchors(documents: DataFrame, window_words: int) -> DataFrame:
    """``anchor, doc_id``: each document's distinct anchors."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors(word_hashes(t or b"", GROUP_BASE), window_words)) for t in _texts(batch)]
            ids = np.repeat(np.arange(len(found)), [len(x) for x in found])
            anchors = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([_signed(anchors), batch.column("doc_id").take(pa.array(ids))],
                                             ["anchor", "doc_id"])

    return documents.mapInArrow(scan, "anchor long, doc_id long")


def _candidate_windows(with_anchors: DataFrame, window_words: int) -> DataFrame:
    """``words, doc_id, start`` of the windows whose anchor several documents share.

    Different words may share an anchor's hash, so a window is told by the digest of its words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, text in enumerate(_texts(batch)):
                shared = batch.column("anchors")[row].values
                if shared is None:
                    continue
                anchors = _anchors(word_hashes(text, GROUP_BASE), window_words)
                start = np.flatnonzero(np.isin(anchors, shared.to_numpy().view(np.uint64)))
                words = text.split()
                digests = [blake2b(b" ".join(words[at:at + window_words]), digest_size=16).digest() for at in start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(np.full(len(start), ids[row].as_py())),
                     pa.array(start.astype(np.int32))], ["words", "doc_id", "start"])

    return with_anchors.mapInArrow(scan, "words binary, doc_id long, start int")


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, copy_of`` of every document whose text a document with a smaller id has as well."""
    digests = documents.where("text is not null").select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last"))
    return digests.join(first.where("copy_of < last"), "digest").where("copy_of < doc_id").select(
        "doc_id", "copy_of").distinct()


def repeated_spans(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """``doc_id, start, n_words, source_id, source_start``: word spans an earlier document holds.

    ``start`` and ``source_start`` are word positions from 0.  The source is
    the document with the smallest id that has the words, at their first place.
    Exact copies of an earlier document have no rows.
    """
    texts = _by_id(documents).join(exact_copies(documents).hint("shuffle_hash"), "doc_id", "left").where(
        "copy_of is null").select("doc_id", "text")
    per_anchor = Window.partitionBy("anchor")
    shared = (_document_anchors(texts, window_words)
              .withColumns({"first": F.min("doc_id").over(per_anchor), "last": F.max("doc_id").over(per_anchor)})
              .where("first < last").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    windows = _candidate_windows(texts.join(shared.hint("shuffle_hash"), "doc_id", "left"), window_words)
    source = F.min("at").over(Window.partitionBy("words"))
    repeats = windows.select("words", F.struct("doc_id", "start").alias("at")).withColumn("source", source).where(
        "source.doc_id < at.doc_id").select("at.doc_id", "at.start", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))
    shift = F.col("source_start") - F.col("start")
    path = Window.partitionBy("doc_id", "source_id", "shift").orderBy("start")
    return (repeats.withColumn("shift", shift).repartition("doc_id")
            .withColumn("path", F.col("start") - F.row_number().over(path))
            .groupBy("doc_id", "source_id", "shift", "path")
            .agg(F.min("start").alias("start"), F.count("*").alias("windows"))
            .select("doc_id", "start", (F.col("windows") + (window_words - 1)).cast("int").alias("n_words"),
                    "source_id", (F.col("start") + F.col("shift")).alias("source_start")))


def _by_id(documents: DataFrame) -> DataFrame:
    """The texts dealt out by id.

    Steps that start from here share one shuffle of the texts as long as they
    only add to it by left joins, which put no filter of their own below it.
    """
    return documents.select("doc_id", "text").repartition("doc_id")


def _without(text: bytes, edges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The words outside all word ranges, how many words there were and how many went."""
    kept, position, gone = [], 0, 0
    for part in blocks(text):
        words = part.split()
        drop = np.zeros(len(words), bool)
        for start, end in edges:
            drop[max(0, start - position):max(0, end - position)] = True
        gone += int(drop.sum())
        stay = [w for w, d in zip(words, drop) if not d] if drop.any() else words
        if stay:
            kept.append(b" ".join(stay))
        position += len(words)
    return b" ".join(kept), position, gone


def _drop(window_words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, copied, spans in zip(_texts(batch), batch.column("copy_of"), batch.column("spans").to_pylist()):
                left = _without(text or b"", [(x["start"], x["start"] + x["n_words"]) for x in spans or ()])
                if copied.is_valid and left[1] >= window_words:
                    left = b"", left[1], left[1]
                found.append(left)
            texts, totals, removed = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return scan


def remove_repeats(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every document without the words earlier ones hold.

    A word goes if a window that covers it also starts in a document with a
    smaller id; windows are judged on the texts as given.  What is left is
    joined by single spaces.  A NULL or blank text gives an empty one with zero
    words; repeated rows of one document repeat.
    """
    spans = repeated_spans(documents, window_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n_words")).alias("spans"))
    return (_by_id(documents).join(exact_copies(documents).hint("shuffle_hash"), "doc_id", "left")
            .join(spans.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(_drop(window_words), "doc_id long, text string, n_words long, n_removed long"))
