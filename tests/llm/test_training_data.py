"""Mixing, packing and preference pairs on rows made up for the test."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlane.llm.mixing import mix_sources, plan_copies, target_sizes, word_count
from ledgerlane.llm.packing import pack_documents, pack_histogram
from ledgerlane.llm.preferences import format_preferences
from ledgerlane.llm.tokens import ranks_path

DOCS = "doc_id long, text string, source string, size string"


def test_targets_share_what_full_sources_leave():
    got = target_sizes([10, 1000, 1000, 0], [5, 2, 1, 5], 3)
    assert got[0] == 30 and got[3] == 0
    assert math.isclose(sum(got), 2010) and math.isclose(got[1], 2 * got[2])
    assert target_sizes([], [], 3) == []


def test_each_source_comes_near_its_target(spark):
    rows = [(i, "w " * (i % 90), ["b", "a", None][i % 7 % 3], "clash") for i in range(3000)]
    df = spark.createDataFrame(rows, DOCS)
    plan = plan_copies(df.withColumn("words", word_count("text")).drop("size"), F.col("words"))
    again = plan.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("most")).collect()
    assert len(again) == 3
    for r in again:
        assert abs(r.taken - r.target) < 90 and r.most <= 3
    mixed = mix_sources(df)
    assert mixed.columns == df.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r["count"] for r in mix_sources(df).groupBy("doc_id").count().collect()}
    assert mix_sources(df.limit(0)).collect() == []


def test_patterns_hold_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 9, 65)
    counts[0] = 0
    used = np.zeros(65, int)
    for pattern, n in pack_histogram(counts, 64):
        assert sum(pattern) <= 64 and n > 0
        for length in pattern:
            used[length] += n
    assert (used == counts).all()


@pytest.mark.parametrize("room", [16, 1024])
def test_packed_pieces_give_back_the_tokenizers_ids(spark, room):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b\n\n c ", "it's  they'll\t'quoted'", "naïve été 12.5% ¿ñ?", "x  y",
             "日本語 text 🙂 end", "<|endoftext|>", "one <|endoftext|> two<|endoftext|>", "\r\n\r\n", "word " * 5000, "tab\t\tend  "]
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)] * 2
    got = pack_documents(spark.createDataFrame(rows, DOCS), ranks_path(), room=room).collect()
    places, ids = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for spots in places.values():
        at = 0
        for offset, length in sorted(spots):
            assert offset == at
            at += length
        assert at <= room
    for i, text in enumerate(texts):
        want = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, part in sorted(ids[i]) for x in part] == sorted_twice(want, room)


def sorted_twice(want, room):
    """The pieces of a document that occurs twice, ordered by start."""
    return [x for a in range(0, len(want), room) for x in want[a:a + room] * 2]


def test_preferences_share_the_longest_common_start(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "Go away")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, [ask], [ask, bad]),
            (4, None, [ask]), (5, [("user", None), good], [("user", None), bad]), (6, [good], [bad])]
    df = spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")
    got = {r.pair_id: r for r in format_preferences(df).collect()}
    assert [got[i].shared_turns for i in range(1, 7)] == [1, 2, 1, 0, 1, 0]
    one = got[1]
    assert one.prompt == "<|user|>\nHi\n<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_loss] == ["Hello\n<|end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_loss] == ["Go away\n<|end|>\n"]
    assert got[2].chosen == got[2].rejected == "" and got[2].chosen_loss == []
