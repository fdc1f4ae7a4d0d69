"""Exact and near copies against brute force, on texts made up for the test."""

import random

import pytest

from ledgerlane.llm import exact_copies
from ledgerlane.llm.exact_copies import drop_copies, mark_copies
from ledgerlane.llm.near_copies import drop_near_copies, link_near_copies

SCHEMA = "doc_id long, text string, size string"


def _squeeze(text):
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


def _texts():
    """Edited copies, white-space copies, short, empty, null and very long texts."""
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "One", "a b c d", "a b  c d", "é x", "éx"]
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(20, 90))]
        texts += [" ".join(words), "\t".join(words)]
        for edits in (1, 1, 2, 4):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return [*texts, "long " * 60_000, "long " * 60_001]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1000, t, None if i % 3 else "x") for i, t in enumerate(_texts(), 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies_match_brute_force(docs):
    rows, df = docs
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(_squeeze(text), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(df).collect()}
    assert got == want
    kept = drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_more_rows_than_one_filter_holds_are_split(docs, monkeypatch):
    _, df = docs
    whole = [sorted(map(str, run(df).collect())) for run in (mark_copies, drop_copies)]
    monkeypatch.setattr(exact_copies, "PART_BITS", 1 << 8)
    monkeypatch.setattr(exact_copies, "LARGE_GROUP", 2)
    assert [sorted(map(str, run(df).collect())) for run in (mark_copies, drop_copies)] == whole


def test_filters_stay_sparse_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "PART_BITS", 1 << 16)
    for rows in (4_000, 40_000):
        keys = spark.range(rows).selectExpr("sha2(string(id), 256) AS sha")
        assert exact_copies.find_suspects(keys, "sha", rows).where("_suspect").count() < 0.03 * rows


def test_repeated_rows_and_missing_ids_keep_one_copy(spark):
    df = spark.createDataFrame([(1, "a b", "x")] * 3 + [(None, "ab", "y"), (None, None, "z")], SCHEMA)
    assert sorted(r.text or "" for r in drop_copies(df).collect()) == ["", "a b"]
    assert {r.group_size for r in mark_copies(df).collect()} == {4, 1}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(docs):
    rows, df = docs
    sets = {i: _shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(df).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_id_with_two_texts_ties_both_groups(spark):
    rows = [(1, "a b c d e f", ""), (2, "a b c d e f", ""), (2, "u v w x y z", ""),
            (3, "u v w x y z", ""), (None, "a b c d e f", ""), (4, None, "")]
    got = link_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [
        (1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (mark_copies, drop_copies, link_near_copies, drop_near_copies):
        assert run(none).collect() == []
