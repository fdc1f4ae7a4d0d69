"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Within a group (a source, say) they stand in order of their id, and
every 16 neighbours are hashed into one parent until one digest is left, the group's
subroot.  The subroots, in order of their groups, are hashed into the root in the same way.

A tree is built in rounds over aligned blocks of 256 nodes.  A block keeps each of its
levels as one string of 64-character hex digests, so fixed-width substrings give the
parents, and what stands beside a digest in its run gives the siblings for its proof.  The
digests of the blocks are the nodes of the next round.  No task holds more than one block
of a tree at a time, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.operators.sequences import rank_within
from ledgerlane.session import store

WIDTH = 64
FANOUT = 16
RUN = WIDTH * FANOUT
BLOCK = FANOUT ** 2
ADDED = ("subroot", "root", "path")
PATH = "array<struct<left:string,right:string>>"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its text; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    counted = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in counted]), 256)


def proof_text(path: Column) -> Column:
    """All sibling digests of a proof in one string, from the leaf's level to the root's."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(
        F.concat(s["left"], node, s["right"]), 256))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda r: F.sha2(
        F.substr(level, r * RUN + 1, F.lit(RUN)), 256)), "")


def _beside(level: Column, at: Column) -> Column:
    """The digests left and right of number ``at`` in its run of 16."""
    run = F.substr(level, F.floor(at / FANOUT).cast("int") * RUN + 1, F.lit(RUN))
    before = F.pmod(at, F.lit(FANOUT)) * WIDTH
    return F.struct(F.substr(run, F.lit(1), before).alias("left"),
                    F.substr(run, before + WIDTH + 1, F.lit(RUN)).alias("right"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Hash the ``nodes`` (tree, pos from 0, digest, row) of every tree up to one digest.

    Returns the blocks of each round.  A round hashes two levels.  Only a tree's sole
    block can be short of that: one node is a root already, and up to 16 need one level.
    """
    rounds = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("pos", "digest", "row")))
        blocks = (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"))
                  .agg(members.alias("members"))
                  .select("tree", "block", F.col("members.row").alias("rows"),
                          F.array_join("members.digest", "").alias("level0")))
        first, n = F.col("block") == 0, F.size("rows")
        blocks = (blocks
                  .withColumn("level1", F.when(~first | (n > 1), _parents(F.col("level0"))))
                  .withColumn("level2", F.when(~first | (n > FANOUT), _parents(F.col("level1")))))
        rounds.append(store(blocks, "merkle-blocks"))
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("pos"),
            F.coalesce("level2", "level1", "level0").alias("digest"),
            F.lit(None).cast("int").alias("row"))
        if not nodes.agg(F.max("pos")).first()[0]:
            return rounds


def _proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Follow the blocks down from ``tops`` (tree, path, top) to (row, leaf, path, top)."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        each = (blocks.join(above, ["tree", "block"])
                .select("*", F.posexplode("rows").alias("at", "row")))
        lower, upper = _beside(F.col("level0"), F.col("at")), _beside(
            F.col("level1"), F.floor(F.col("at") / FANOUT).cast("int"))
        own = (F.when(F.col("level1").isNull(), F.array().cast(PATH))
               .when(F.col("level2").isNull(), F.array(lower)).otherwise(F.array(lower, upper)))
        found = each.select(
            "tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), "row",
            F.substr("level0", F.col("at") * WIDTH + 1, F.lit(WIDTH)).alias("leaf"),
            F.concat(own, F.col("path")).alias("path"), "top")
        above = found.drop("row", "leaf")
    return found


def merkle_manifest(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source",
                    id_col: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (the proof) to every row of ``leaves``.

    ``leaf_col`` holds the row's digest (see :func:`record_digest`).  Groups stand in order
    of their UTF-8 bytes, null first.  Rows with a null id come first in their group, and
    rows that share an id follow each other by digest, so the root does not depend on how
    the table is stored.  An empty table gives no rows.  The columns must have an order
    (no maps); those named like an added one are replaced.  Each step of ``path`` holds the
    digests ``left`` and ``right`` of the node.
    """
    # Null gets a text of its own, since group keys must be equal to join.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = store(leaves.select(
        tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ADDED]).alias("row")),
        "merkle-leaves")
    ranked = rank_within(rows, ["tree"], ["id", "digest"], "rank")
    rounds = _grow(ranked.select("tree", (F.col("rank") - 1).alias("pos"), "digest", "row"))
    subroots = rounds[-1].select("tree", F.coalesce("level2", "level1", "level0").alias("digest"))
    groups = _grow(rank_within(subroots, [], ["tree"], "rank").select(
        F.lit("").alias("tree"), (F.col("rank") - 1).alias("pos"), "digest",
        F.col("tree").alias("row")))
    root = groups[-1].select(
        "tree", F.array().cast(PATH).alias("path"),
        F.coalesce("level2", "level1", "level0").alias("top"))
    tops = store(_proofs(groups, root).select(
        F.col("row").alias("tree"), "path",
        F.struct(F.col("leaf").alias("subroot"), F.col("top").alias("root")).alias("top")),
        "merkle-subroots")
    return _proofs(rounds, tops).select("row.*", "top.subroot", "top.root", "path")
