"""Every corpus operator on odd rows: nulls, repeated rows, long texts and clashing columns."""

import pytest
from pyspark.sql import functions as F

from ledgerlane.llm import language_model, personal_data, quality, toxicity
from ledgerlane.llm.exact_copies import drop_copies, mark_copies
from ledgerlane.llm.mixing import mix_sources, plan_copies, word_count
from ledgerlane.llm.near_copies import drop_near_copies, link_near_copies
from ledgerlane.llm.packing import pack_documents
from ledgerlane.llm.tokens import ranks_path

# Names that the operators use for columns of their own.
CLASHING = ["id", "row", "key", "label", "size", "task", "n", "word", "terms", "component", "vertex",
            "_row", "_id", "_key", "_sha", "_source", "_size", "copies", "target", "spans", "score"]
# Texts made up for the test.
ROWS = [(1, "you are an idiot", "a"), (1, "you are an idiot", "a"), (2, None, None), (None, "x", "b"),
        (None, None, None), (3, "", ""), (4, "word " * 70_000, "a"), (5, "mail a@b.example now", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return df.select("*", *[F.lit("clash").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, None, None), (4, 0, 1), (None, 1, 1), (9, 1, 1)],
                                 "doc_id long, toxic int, quality int")


def _toxicity(docs, labels):
    return toxicity.score_toxicity(docs, *toxicity.learn_grammar(docs, labels, F.lit(True)))


def _quality(docs, labels):
    return quality.score_quality(docs, quality.learn_quality(docs, labels, F.lit(True)))


def _likelihoods(docs, labels):
    return language_model.score_texts(docs, *language_model.learn_model(docs.select("text")))


def _first_pieces(docs, labels):
    return pack_documents(docs, ranks_path()).where("start = 0")


def _planned(docs, labels):
    rows = docs.select("doc_id", "source", word_count("text").alias("words"))
    return plan_copies(rows, F.col("words"))


@pytest.mark.parametrize("run", [
    _toxicity, _quality, _likelihoods, _first_pieces, _planned,
    lambda docs, labels: personal_data.sanitise(docs), lambda docs, labels: mark_copies(docs),
    lambda docs, labels: link_near_copies(docs)],
    ids=["toxicity", "quality", "likelihoods", "packing", "mix plan", "personal data", "exact", "near"])
def test_each_row_gets_one_result(docs, labels, run):
    got = sorted(str(r.doc_id) for r in run(docs, labels).select("doc_id").collect())
    assert got == sorted(str(r[0]) for r in ROWS)
    assert run(docs.limit(0), labels.limit(0)).collect() == []


def test_filters_keep_whole_rows(docs, labels):
    clean = toxicity.drop_toxic(docs, labels)
    assert clean.columns == docs.columns and clean.count() == len(ROWS) - 2
    for run, kept in ((drop_copies, 5), (drop_near_copies, len(ROWS))):
        out = run(docs)
        assert out.columns == docs.columns and out.count() == kept
    assert mix_sources(docs).columns == docs.columns
