"""Hash trees and their proofs against a tree built node by node, on made-up records."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tidewater.llm import merkle


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def _siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += [level[at ^ 1]] if at ^ 1 < len(level) else []
        at //= 2
    return found


def _expected(records):
    groups = {}
    for group, key, digest in records:
        groups.setdefault(group, []).append((key, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([digest for _, digest in sorted(groups[g])]) for g in names}
    top = _levels([trees[g][-1][0] for g in names])
    return sorted((key, digest, trees[g][-1][0], top[-1][0], _sha("".join(_siblings(trees[g], i) + _siblings(top, n))))
                  for n, g in enumerate(names) for i, (key, digest) in enumerate(sorted(groups[g])))


def _found(spark, records):
    rows = spark.createDataFrame([(*r, "x") for r in records], "grp string, key long, hash string, rank string").repartition(5)
    proofs = merkle.manifest(rows)
    whole = proofs.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", merkle.siblings_digest(F.col("proof"))).collect()
    assert all(r.again == r.root for r in whole)
    return sorted((r.key, r.leaf, r.subroot, r.root, r.siblings) for r in whole)


def test_proofs_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "DIGITS", 2)  # blocks of four, so large groups need several rounds of blocks
    sizes = {None: 3, "": 1, "a": 70, "é": 17, "z": 16, "b": 5}
    records = [(g, i * 7 % 101, _sha(f"{g}-{i}")) for g, n in sizes.items() for i in range(n)]
    records += [("a", 7, _sha("again")), ("a", 7, _sha("again"))]
    assert _found(spark, records) == _expected(records)


def test_small_manifests(spark):
    for records in ([("a", 1, _sha("one"))], [("a", 1, _sha("one")), (None, 1, _sha("two"))], []):
        assert _found(spark, records) == (_expected(records) if records else [])


def test_record_digest_tells_values_and_nulls_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (None, "-", ""), (11, "", "1:x")]
    found = spark.createDataFrame(rows, "a long, b string, c string").select(merkle.hashed_fields("a", "b", "c").alias("h"))
    assert [r.h for r in found.collect()] == [_sha("1:12:é-"), _sha("1:1-2:é"), _sha("-1:-0:"), _sha("2:110:3:1:x")]


def test_changed_leaf_does_not_lead_to_the_root(spark):
    records = spark.createDataFrame([("a", i, _sha(str(i)), _sha("other")) for i in range(9)],
                                    "grp string, key long, hash string, other string")
    proofs = merkle.manifest(records, ["other"])
    assert proofs.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
