"""Language identification by prediction by partial matching (PPM).

Every language has a context tree of orders 0 to 2 over a folded byte
alphabet.  A symbol's probability in a context mixes the context's own counts
with the next shorter context, weighted by the escape probability (distinct
successors over count plus distinct successors); below order 0 all symbols are
equally likely.  The statistics are frozen after learning, so the code length
of every (two symbols of context, symbol) is worked out once, and a text's
exact code length in a language is a sum of table entries.  The language with
the shortest code wins.

Counts are kept sparse, and full tables are written out for a block of
languages at a time, so memory does not grow with the number of languages by
more than what each has been seen to use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewater.llm.durable import durable
from tidewater.llm.words import blocks

UNKNOWN = "und"
SIZE = 64
#: Languages whose full tables, a megabyte each, are in memory at once.
BLOCK_LANGUAGES = 64
LATIN = re.compile("[A-Za-z]")


def _alphabet() -> np.ndarray:
    """Symbol of every byte: 0 for separators, ASCII letters without case, then the bytes of other letters."""
    symbol = np.zeros(256, np.int32)
    for i in range(26):
        symbol[[65 + i, 97 + i]] = 1 + i
    symbol[0x80:0xC0] = 27 + np.arange(64) % 32
    symbol[0xC0:] = 59 + np.arange(64) % 5
    return symbol


SYMBOL = _alphabet()


def _contexts(data: bytes) -> np.ndarray:
    """The (context, symbol) number at each place; runs of separators count as one."""
    symbols = SYMBOL[np.frombuffer(b"  " + data + b" ", np.uint8)]
    keep = np.ones(len(symbols), bool)
    keep[2:] = (symbols[2:] != 0) | (symbols[1:-1] != 0)
    symbols = symbols[keep]
    return (symbols[:-2] * SIZE + symbols[1:-1]) * SIZE + symbols[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pd.Series(batch.column("text").cast(pa.binary()).to_pylist(), dtype=object)
        for lang, own in texts.groupby(np.array(batch.column("lang").to_pylist(), object)):
            seen = np.zeros(SIZE ** 3, np.int64)
            for part in blocks(b" ".join(own)):
                seen += np.bincount(_contexts(part), minlength=SIZE ** 3)
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(seen[at])], ["lang", "context", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Languages and for each the (context, symbol) numbers seen and how often."""

    languages: list[str]
    counts: list[tuple[np.ndarray, np.ndarray]]

    def blocks(self) -> Iterator[np.ndarray]:
        """Code lengths in bits per (context, symbol) row and language, for ``BLOCK_LANGUAGES`` at a time."""
        for start in range(0, len(self.languages), BLOCK_LANGUAGES):
            yield np.stack([_code_lengths(*own) for own in self.counts[start:start + BLOCK_LANGUAGES]], axis=1)


def _mixed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis given its context's counts and the shorter context's probabilities."""
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True)
    return np.where(total > 0, (counts + kinds * shorter) / np.maximum(total + kinds, 1), shorter)


def _code_lengths(contexts: np.ndarray, n: np.ndarray) -> np.ndarray:
    third = np.zeros(SIZE ** 3)
    third[contexts] = n
    third = third.reshape(SIZE, SIZE, SIZE)
    order_0 = _mixed(third.sum((0, 1)), np.full(SIZE, 1 / SIZE))
    order_1 = _mixed(third.sum(0), order_0)
    return -np.log2(_mixed(third, order_1)).ravel().astype(np.float32)


def learn(labelled: DataFrame) -> LanguageModel:
    """Learn every language in the columns ``text`` and ``lang``; rows with a NULL in either are left out.

    Spark sums the counts.  The driver takes them ``BLOCK_LANGUAGES`` languages
    at a time, at most 64^3 numbers each.
    """
    rows = labelled.select("text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN))
    summed = durable(rows.mapInArrow(_count, "lang string, context int, n long").groupBy("lang", "context").agg(
        F.sum("n").alias("n")))
    languages = [row.lang for row in summed.select("lang").distinct().sort("lang").collect()]
    counts = []
    for start in range(0, len(languages), BLOCK_LANGUAGES):
        block = languages[start:start + BLOCK_LANGUAGES]
        found = dict(list(summed.where(F.col("lang").isin(block)).toPandas().groupby("lang")))
        counts += [(found[lang]["context"].to_numpy(np.int32), found[lang]["n"].to_numpy()) for lang in block]
    return LanguageModel(languages, counts)


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang, score, bits_per_symbol`` for each whole text, from the text alone.

    ``score`` is the language's posterior probability when all are equally
    likely beforehand.  A NULL text, a text without letters, and every text
    where nothing was learned get ``und`` with score 0 and NULL bits.  A text
    in no known language needs about ``log2(64) = 6`` bits per symbol or more.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    kept: list[np.ndarray] = []  # the only block of most models

    def lengths(texts: list[str]) -> np.ndarray:
        """Code length of every text in every language, and in the last column its number of symbols."""
        model = shared.value
        if len(model.languages) <= BLOCK_LANGUAGES and not kept:
            kept.extend(model.blocks())
        found = np.zeros((len(texts), len(model.languages) + 1))
        start = 0
        for bits in kept or model.blocks():
            end = start + bits.shape[1]
            for row, text in enumerate(texts):
                for part in blocks(text.encode()):
                    at = _contexts(part)
                    found[row, start:end] += bits[at].sum(0, dtype=np.float64)
                    found[row, -1] += 0 if start else len(at)
            start = end
        return found

    @pandas_udf("lang string, score double, bits_per_symbol double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        languages, result = shared.value.languages, [(UNKNOWN, 0.0, None)] * len(texts)
        told = [i for i, text in enumerate(texts) if text and languages
                and (LATIN.search(text) or any(map(str.isalpha, text)))]
        for i, (*length, places) in zip(told, lengths([texts.iloc[i] for i in told])):
            best = int(np.argmin(length))
            result[i] = (languages[best], float(1 / np.exp2(length[best] - np.array(length)).sum()), length[best] / places)
        return pd.DataFrame(result, columns=["lang", "score", "bits_per_symbol"])

    return scan(text)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_symbol`` for every document; see ``predict``."""
    return documents.select("doc_id", predict(model, F.col("text")).alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_symbol")
