"""Rebuild conversations from messages that quote one another.

Lines that start with ``>`` marks are quoted, one level per mark.  Every line,
paragraph and passage (consecutive lines of one level) is compared by the hash
of its letters and digits, so a reply may quote any part of a message.  Each is
also hashed together with the deeper quotes beside it, which tells apart
messages that say the same in different conversations.  Quoted text leads to
the latest earlier message that says it in its own words; the message that most
of the text leads to becomes the parent of the one that quotes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.durable import durable

QUOTE = r"^\s*(?:>\s?)+"
#: The line mail programs put above a quotation.
ATTRIBUTION = r"(?i)^\s*(?:on|am|le|el)\b.{0,200}\b(?:wrote|schrieb|a écrit|escribió)\b.{0,100}:\s*$"
#: Time slots in which a passage's originals are searched; a passage that everybody quotes spreads over them.
SLOTS = 1024
#: So much of a quoted passage must be found in the original.
LEAST_SHARE = 0.5


def _lines(text: Column) -> Column:
    """Each line's quote level and its text without the marks."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE, "").alias("line")))


def own_text(text: Column) -> Column:
    """The message without quoted lines and the lines that announce them."""
    own = F.filter(_lines(text), lambda x: (x["level"] == 0) & ~x["line"].rlike(ATTRIBUTION))
    return F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", "")


def _said(text: str) -> list[tuple[int, str, bool]]:
    """Level and letters of each line that has any, and whether a paragraph starts there."""
    lines, starts = [], True
    for line in re.split(r"\r?\n", text):
        marks = re.match(QUOTE, line, re.A)
        line = line[marks.end():] if marks else line
        letters = re.sub(r"[\W_]+", "", line).lower()
        if not letters or re.match(ATTRIBUTION, line):
            starts = True
            continue
        lines.append((marks[0].count(">") if marks else 0, letters, starts))
        starts = False
    return lines


def _deeper(levels: list[int], order: range) -> list[int | None]:
    """For each line the last one before it, in the given order, that is quoted one level deeper."""
    last, found = {}, [None] * len(levels)
    for at in order:
        found[at] = last.get(levels[at] + 1)
        last[levels[at]] = at
    return found


def parts(text: str) -> dict[tuple[int, int], tuple[int, float]]:
    """Letters and share of its passage by the level and hash of every line, paragraph and passage.

    Further hashes take in the nearest line of one, two, four, ... deeper levels.
    """
    lines = _said(text)
    levels = [level for level, _, _ in lines]
    beside = _deeper(levels, range(len(lines))), _deeper(levels, range(len(lines) - 1, -1, -1))
    found: dict[tuple[int, int], tuple[int, float]] = {}
    start = 0
    while start < len(lines):
        end = start + 1
        while end < len(lines) and levels[end] == levels[start]:
            end += 1
        cuts = [start, *(at for at in range(start + 1, end) if lines[at][2]), end]
        spans = {(start, end), *zip(cuts, cuts[1:]), *((at, at + 1) for at in range(start, end))}
        whole = sum(len(lines[at][1]) for at in range(start, end))
        for first, stop in spans:
            own = "".join(lines[at][1] for at in range(first, stop))
            keys = {xxhash.xxh64_intdigest(own) - 2 ** 63: len(own)}
            for way, at in zip(beside, (first, stop - 1)):
                seen, depth = xxhash.xxh64(own), 0
                letters, at = len(own), way[at]
                while at is not None:
                    seen.update("\n" + lines[at][1])
                    letters, depth, at = letters + len(lines[at][1]), depth + 1, way[at]
                    if depth & (depth - 1) == 0:
                        keys[seen.intdigest() - 2 ** 63] = letters
            for key, letters in keys.items():
                share = found.get((levels[start], key), (0, 0.0))[1]
                found[levels[start], key] = letters, share + len(own) / whole
        start = end
    return found


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            some = batch.slice(start, 500)
            rows = [(i, *key, *value) for i, text in enumerate(some.column("text").to_pylist()) if text
                    for key, value in parts(text).items()]
            at, level, key, letters, share = zip(*rows) if rows else [()] * 5
            ids = some.select(["message_id", "sent"]).take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(level, pa.int32()), pa.array(key, pa.int64()), pa.array(letters, pa.int32()),
                 pa.array(share, pa.float32())], ["message_id", "sent", "level", "hash", "letters", "share"])


def quotable_parts(messages: DataFrame) -> DataFrame:
    """``message_id, sent, level, hash, letters, share`` of every part of a message; see ``parts``."""
    kind = {f.name: f.dataType.simpleString() for f in messages.schema}
    return messages.select("message_id", "sent", "text").mapInArrow(
        _part_rows, f"message_id {kind['message_id']}, sent {kind['sent']}, level int, hash long, letters int, share float")


def _latest_before(quoted: DataFrame, originals: DataFrame) -> DataFrame:
    """Add to each quoted part the latest earlier original as ``source`` (sent, message_id)."""
    span = originals.agg(F.min("sent").alias("low"), F.max("sent").alias("high")).first()
    width = max(1, ((span["high"] or 0) - (span["low"] or 0)) // SLOTS)
    rows = quoted.select("hash", "sent", "message_id", "level", "letters", "share", F.lit(None).alias("own")).union(
        originals.select("hash", "sent", "message_id", F.lit(0), F.lit(None), F.lit(None), F.struct("sent", "message_id")))
    rows = rows.withColumn("slot", F.floor(F.col("sent") / width))
    near = Window.partitionBy("hash", "slot").orderBy("sent", F.desc("level")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    slots = Window.partitionBy("hash").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("hash", "slot").agg(F.max("own").alias("own")).select(
        "hash", "slot", F.max("own").over(slots).alias("earlier"))
    return (rows.withColumn("source", F.max("own").over(near)).where("level > 0").join(before, ["hash", "slot"])
            .withColumn("source", F.coalesce("source", "earlier")).where("source is not null"))


def parents(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of every message that quotes an earlier one.

    The shallowest quotes that lead anywhere decide; among their originals the
    one that shares most text, deeper quotes included, then the latest.  A
    greeting or another small part of a passage is not enough for a link.
    """
    found = durable(quotable_parts(messages))
    links = _latest_before(found.where("level > 0"), found.where("level = 0")).groupBy(
        "message_id", "level", "source").agg(F.sum("letters").alias("letters"), F.sum("share").alias("share"))
    best = F.max_by("source.message_id", F.struct(-F.col("level"), "letters", "source"))
    return links.where(F.col("share") >= LEAST_SHARE).groupBy("message_id").agg(best.alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, sent, message_id, parent_id, text``: messages as threads of replies.

    ``messages`` has ``message_id`` (unique), ``sent`` (a whole number that
    orders them) and ``text``.  A conversation is named after its first
    message, replies follow by ``depth`` and ``sent``, and texts hold no
    quotes.  A message that quotes nothing known, or has a NULL text, starts a
    conversation; rows with a NULL id or time are left out.
    """
    messages = messages.select("message_id", "sent", "text").where("message_id is not null and sent is not null")
    replies = durable(parents(messages))
    way = replies.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("moves"))
    while not way.where("moves").isEmpty():
        # Every turn doubles the steps taken towards the first message; who has arrived takes no further part.
        further = way.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                             F.col("moves").alias("goes_on"))
        moved = way.where("moves").join(further, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("goes_on", F.lit(False)).alias("moves"))
        way = durable(way.where("not moves").union(moved))
    return messages.join(replies, "message_id", "left").join(way, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", "parent_id", own_text(F.coalesce("text", F.lit(""))).alias("text"))
