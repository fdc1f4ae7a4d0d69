"""Merkle manifests against a plain recursive tree, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlane.llm.manifest import folded, merkle_manifest, proof_text, record_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and the sibling digests of each, level by level."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = _tree([_hash(*r) for r in runs])
    return root, ["".join(n for k, n in enumerate(runs[i // 16]) if k != i % 16) + above[i // 16]
                  for i in range(len(nodes))]


def _expected(rows):
    """doc_id to (leaf, subroot, root, siblings) of rows (doc_id, source, text)."""
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _hash(*map(part, row))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        leaves = sorted(groups[name])
        trees.append((leaves, *_tree([leaf for _, leaf in leaves])))
    root, above = _tree([subroot for _, subroot, _ in trees]) if trees else ("", [])
    return {i: (leaf, subroot, root, own + high)
            for (leaves, subroot, paths), high in zip(trees, above)
            for (i, leaf), own in zip(leaves, paths)}


def _leaves(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return df.repartition(5).withColumn("leaf", record_digest([F.col(c) for c in df.columns]))


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 17}, {"a": 1, "": 2, None: 1, "é": 256, "z": 257, "=": 15},
    {f"s{i}": 1 + i % 3 for i in range(40)} | {"big": 4500}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 100_003, source, None if i % 11 == 0 else "é" * (i % 5)))
    found = merkle_manifest(_leaves(spark, rows)).select(
        "doc_id", "leaf", "subroot", "root", proof_text(F.col("path")).alias("siblings"),
        folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.again == r.root for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, "a", f"text {i}") for i in range(40)]
    proofs = merkle_manifest(_leaves(spark, rows)).withColumn(
        "other", record_digest([F.col("doc_id"), F.col("source"), F.lit("text 7")]))
    fits = proofs.where(folded(F.col("other"), F.col("path")) == F.col("root"))
    assert [r.doc_id for r in fits.collect()] == [7]


def test_odd_rows(spark):
    """Repeated rows and ids, missing ids, a very long text, clashing names, an empty table."""
    rows = [(1, "a", "x")] * 3 + [(1, "a", "y"), (None, "a", "x"), (None, None, None), (2, "a", "z" * 10**6)]
    leaves = _leaves(spark, rows).withColumns(
        {c: F.lit("clash") for c in ("path", "rank", "tree", "row", "block")})
    one = merkle_manifest(leaves)
    assert one.columns == [*[c for c in leaves.columns if c != "path"], "subroot", "root", "path"]
    assert one.count() == len(rows)
    roots = {r.root for r in one.collect()} | {
        r.root for r in merkle_manifest(leaves.repartition(2, "text")).collect()}
    assert len(roots) == 1
    assert merkle_manifest(leaves.limit(0)).collect() == []
