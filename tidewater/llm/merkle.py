"""A manifest of hash trees over the records of a dataset, with a proof for every record.

Every group of records has a tree of its own, and the trees' roots are the
leaves of one more tree.  A node is the SHA-256 of its children's hexadecimal
digests joined left to right; two neighbours have one parent, and a last node
without a neighbour has a parent of its own, until one node is left.

Records are ranked within their group, and the binary digits of the rank say
where a leaf stands.  Blocks of ``2 ** DIGITS`` neighbouring leaves are rolled up
by grouping one digit away after the other; each parent keeps its children as
nested structs, so a finished block still holds all its leaves and
:func:`_leaves` walks down the structs and writes each leaf's proof from what it
passes.  The roots of the blocks are ranked nodes themselves and are rolled up in
the same way, a thousandth in number each time; what stands above a block is
joined to the block, never to its leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.durable import durable

#: Binary digits of a rank that are rolled up within one block.
DIGITS = 10


def hashed_fields(*columns: Column | str) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and itself, a NULL as a dash."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _no_steps() -> Column:
    return F.expr("CAST(array() AS array<struct<left: string, right: string>>)")


def _ranked(records: DataFrame) -> DataFrame:
    """``records`` (``grp, key, hash, ...``) with ``rank`` within their group from 0 and the group's ``size``.

    Records are sorted over all tasks by group and key, so one large group
    fills many tasks; only their counts per task and group are put in order.
    """
    placed = durable(records.repartitionByRange("grp", "key", "hash").sortWithinPartitions("grp", "key", "hash")
                     .withColumn("_id", F.monotonically_increasing_id())
                     .select("*", F.shiftright("_id", 33).alias("_task")))
    counts = placed.groupBy("grp", "_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy("grp")
    before = F.sum("_n").over(group.orderBy("_task")) - F.col("_n")
    starts = counts.select(F.col("grp").alias("_grp"), F.col("_task").alias("_at"), (before - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(group).alias("size"))
    return placed.join(starts, placed["grp"].eqNullSafe(starts["_grp"]) & (placed["_task"] == starts["_at"])).select(
        *records.columns, (F.col("_id") + F.col("_shift")).alias("rank"), "size")


def _roll_up(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Blocks of ranked nodes as one nested ``node`` each: ``grp, rank`` (of the block), ``size`` (in blocks), ``node``."""
    leaf = F.struct("hash", *payload).alias("node")
    digits = [F.shiftright("rank", i).bitwiseAND(F.lit(1)).alias(f"d{i}") for i in range(DIGITS)]
    level = nodes.select("grp", F.shiftright("rank", DIGITS).alias("block"), *digits, "size", leaf).repartition("grp", "block")
    for i in range(DIGITS):
        above = [f"d{j}" for j in range(i + 1, DIGITS)]
        children = F.sort_array(F.collect_list(F.struct(f"d{i}", "node")))
        digests = F.array_join(F.transform(F.col("children"), lambda c: c["node"]["hash"]), "")
        # A group that has come down to one node keeps it.
        digest = F.when(F.col("size") > 1, F.sha2(digests, 256)).otherwise(digests)
        level = (level.groupBy("grp", "block", *above, "size").agg(children.alias("children"))
                 .select("grp", "block", *above, F.expr("(size + 1) div 2").alias("size"),
                         F.struct(digest.alias("hash"), (F.col("size") > 1).alias("joined"), "children").alias("node")))
    return level.select("grp", F.col("block").alias("rank"), "size", "node")


def _leaves(node: Column, above: Column, depth: int) -> Column:
    """All leaves below ``node`` as an array of ``(leaf, proof)``; ``above`` is the proof of ``node``."""
    if not depth:
        return F.array(F.struct(node.alias("leaf"), above.alias("proof")))
    children = node["children"]

    def below(child: Column, place: Column) -> Column:
        nothing = F.lit("")
        step = F.struct(F.when(place > 0, children[0]["node"]["hash"]).otherwise(nothing).alias("left"),
                        F.when((place == 0) & (F.size(children) > 1), F.get(children, F.lit(1))["node"]["hash"])
                        .otherwise(nothing).alias("right"))
        steps = F.when(node["joined"], F.array(step)).otherwise(_no_steps())
        return _leaves(child["node"], F.concat(steps, above), depth - 1)

    return F.flatten(F.transform(children, below))


def _proofs(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """``grp, subroot, hash, rank, *payload, proof`` for ranked nodes, each proof leading to its group's root."""
    blocks = durable(_roll_up(nodes, payload))
    single = blocks.select("grp", F.col("node")["hash"].alias("hash"), "rank", "size")
    if single.where("size > 1").isEmpty():
        blocks = blocks.select("*", F.col("node")["hash"].alias("subroot"), _no_steps().alias("above"))
    else:
        upper = _proofs(single, ["rank"]).select(F.col("grp").alias("_grp"), F.col("rank").alias("_rank"), "subroot",
                                                 F.col("proof").alias("above"))
        blocks = blocks.join(upper, blocks["grp"].eqNullSafe(upper["_grp"]) & (blocks["rank"] == upper["_rank"]))
    found = blocks.select("grp", "subroot", F.explode(_leaves(F.col("node"), F.col("above"), DIGITS)).alias("found"))
    return found.select("grp", "subroot", "found.leaf.*", "found.proof")


def manifest(records: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """``grp, key, leaf, subroot, root, proof`` and the ``payload`` columns for every record.

    ``records`` has the group ``grp``, the sort key ``key`` and the digest
    ``hash``.  Leaves stand in order of their key, equal keys in order of their
    digests; groups in order of their name, NULL first.  ``proof`` lists for
    each level from the leaf to the root what stands ``left`` and ``right`` of
    the path.  Repeated records are leaves of their own; without records there
    are no rows.
    """
    payload = ["key", *(payload or [])]
    lower = durable(_proofs(_ranked(records.select("grp", "hash", *payload)), payload))
    roots = lower.groupBy("grp").agg(F.first("subroot").alias("hash")).select(
        F.lit(0).alias("grp"), F.struct(F.col("grp").alias("name")).alias("key"), "hash")
    top = _proofs(_ranked(roots), ["key"]).select(
        F.col("key")["name"].alias("_grp"), F.col("subroot").alias("root"), F.col("proof").alias("_top"))
    return lower.join(top, lower["grp"].eqNullSafe(top["_grp"])).select(
        "grp", F.col("hash").alias("leaf"), *payload, "subroot", "root", F.concat("proof", "_top").alias("proof"))
