"""Find benchmark passages in documents with spaced seeds.

A seed is a fixed mask over consecutive words: the words under it are hashed,
the others ignored, so a replaced word spoils only the seeds that look at it.
The two masks together hit every window of 13 words in which at most two words
were replaced.  Shorter items have masks of their own, by their length, which are
looked for only if the benchmark has such items.  Seeds of all documents meet the benchmark's in a join, and the
words around each hit are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.durable import durable

WINDOW_WORDS = 13
SIMILARITY = 0.8
#: Word positions each mask looks at.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 4, 6, 9, 10))
#: Rows, of some 30 bytes each, that may be sent to every executor; more are joined by shuffling.
MOST_BROADCAST = 2_000_000


def words(text: Column) -> Column:
    """A text's words in lower case: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of under 13 words; one of them misses all words that may be replaced, wherever they are.

    The item is cut into two blocks more than words may be replaced, and each
    mask leaves out as many blocks as words.
    """
    replaced = length - ceil(length * SIMILARITY)
    blocks = replaced + 2
    return [tuple(at for at in range(length) if at * blocks // length not in gone)
            for gone in combinations(range(blocks), replaced)]


def _from_0(mask: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(at - mask[0] for at in mask)


def _item_seeds(items: DataFrame, lengths: list[int], masks: list[tuple[int, ...]]) -> DataFrame:
    """``seed, item_id, item_at`` of all items; ``lengths`` are those under 13 words that occur."""
    seeds = _seed_rows(items.where(F.size("words") >= WINDOW_WORDS), "item_id", MASKS).select(
        "seed", "item_id", F.col("at").alias("item_at"))
    for length in lengths:
        own = F.array(*(F.struct(F.xxhash64(F.lit(masks.index(_from_0(mask))), *(F.col("words")[at] for at in mask)).alias("seed"),
                                 F.lit(mask[0]).alias("item_at")) for mask in short_masks(length)))
        seeds = seeds.union(items.where(F.size("words") == length).select("item_id", F.explode(own).alias("own")).select(
            "own.seed", "item_id", "own.item_at"))
    return seeds.distinct()


def _seed_rows(texts: DataFrame, key: str, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """``key, at, seed`` for every position and mask of texts with the column ``words``.

    The words are laid beside copies of themselves shifted by the masks'
    positions, so that each row sees its neighbours in compiled code.  The
    outer forms of explode keep Spark from doing all that twice, once to see
    whether there are any rows.
    """
    places = sorted({place for mask in masks for place in mask})
    beside = F.arrays_zip(*(F.slice("words", place + 1, F.size("words")) for place in places))
    word = {place: F.col("near")[str(i)] for i, place in enumerate(places)}
    seeds = F.array(*(F.when(word[mask[-1]].isNotNull(), F.xxhash64(F.lit(n), *(word[place] for place in mask)))
                      for n, mask in enumerate(masks)))
    return (texts.select(key, F.posexplode_outer(beside).alias("at", "near"))
            .select(key, "at", F.explode_outer(seeds).alias("seed")).where("seed is not null"))


def _sent_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else rows


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, doc_start, item_start, n_words, n_equal``: benchmark passages in documents.

    One row per document and item that share a window of 13 words (or the
    whole item, if shorter) of which at least 80 % are equal in place.
    Positions count words from 0; ``n_words`` spans all such windows and
    ``n_equal`` is the best window's count.  NULL and blank texts match
    nothing.  Items of up to four words are found wherever a document says them.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    lengths = sorted(row[0] for row in items.select(F.size("words")).where(F.size("words") < WINDOW_WORDS).distinct().collect())
    masks = list(dict.fromkeys([*MASKS, *(_from_0(mask) for length in lengths for mask in short_masks(length))]))
    known = _item_seeds(items, lengths, masks)
    hits = _seed_rows(texts, "doc_id", masks).join(_sent_if_small(known), "seed")
    aligned = durable(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    item_words = items.select("item_id", F.size("words").alias("size"), F.posexplode("words").alias("item_at", "word"))
    asked = aligned.join(item_words, "item_id").withColumn("at", F.col("shift") + F.col("item_at"))
    there = texts.join(_sent_if_small(aligned.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", F.posexplode("words").alias("at", "doc_word")).distinct()
    window = Window.partitionBy("doc_id", "item_id", "shift").orderBy("item_at").rangeBetween(1 - WINDOW_WORDS, 0)
    length = F.least(F.lit(WINDOW_WORDS), "size")
    judged = (asked.join(there, ["doc_id", "at"])
              .withColumn("equal", F.count_if(F.col("word") == F.col("doc_word")).over(window))
              .where(F.col("equal") >= F.ceil(length * SIMILARITY)))
    first = F.greatest(F.col("item_at") - length + 1, F.lit(0))
    return judged.groupBy("doc_id", "item_id").agg(
        F.min(F.greatest(F.col("shift") + first, F.lit(0))).alias("doc_start"), F.min(first).alias("item_start"),
        (F.max("at") + 1).alias("end"), F.max("equal").alias("n_equal")).select(
        "doc_id", "item_id", "doc_start", "item_start", (F.col("end") - F.col("doc_start")).alias("n_words"), "n_equal")
