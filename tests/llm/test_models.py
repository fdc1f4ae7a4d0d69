"""Classifiers, language model, personal data and vector search.

Insults and personal data in these rows are made up for the test.
"""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlane.llm import language_model, personal_data, quality, toxicity, vector_search

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _accuracy(scores, labels, column):
    rows = scores.join(labels.groupBy("doc_id").agg(F.max(column).alias("want")), "doc_id")
    return rows.where("held_out").agg(F.avg((F.col("want") == F.col("predicted")).cast("int"))).first()[0]


def test_held_out_labels_are_predicted(spark):
    labels = spark.read.parquet(f"{ROOT}/labels.parquet")
    assert _accuracy(toxicity.toxicity_scores(spark, ROOT), labels, "toxic") > 0.96
    assert _accuracy(quality.quality_scores(spark, ROOT), labels, "quality") > 0.98


def test_clauses_not_words_decide(spark):
    texts = ["You are an idiot.", "He said you are an idiot.", "You are not an idiot.", "I will kill you!",
             "Kill the process.", "A fine day.", "", None, "you. kill"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(rows, none, F.lit(True))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(rows, *grammar).collect()}
    assert [i for i, toxic in got.items() if toxic] == [0, 3]
    assert toxicity.drop_toxic(rows, none).count() == 7


def test_insults_need_someone_they_are_aimed_at(spark):
    clean = ["Take out the trash.", "The circus has a clown.", "Kill your darlings is advice for writers.",
             "You take out the trash.", "The clown wore a stupid hat.", "He is no idiot.",
             '"You are an idiot," he said.']
    toxic = ["No, you are an idiot.", "You pathetic loser", "Ich werde dich töten.", "Stupid worthless scum!",
             "IDIOT! MORON!"]
    labels = spark.read.parquet(f"{ROOT}/labels.parquet")
    learned = toxicity.learn_grammar(spark.read.parquet(f"{ROOT}/documents.parquet"), labels, F.lit(True))
    seeds = toxicity.learn_grammar(labels.selectExpr("doc_id", "'' AS text"), labels.limit(0), F.lit(True))
    rows = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    for grammar in (learned, seeds):
        got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(rows, *grammar).collect()}
        assert [i for i in sorted(got) if got[i]] == list(range(len(clean), len(clean + toxic)))


def test_reported_insults_do_not_add_up_in_a_long_text(spark):
    report = "The day was fine. He said you are an idiot. She is not a loser. " * 500
    rows = spark.createDataFrame([(0, report), (1, report + "You are an idiot.")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(rows, *toxicity.learn_grammar(rows, none, F.lit(True)))
    assert {r.doc_id: r.score >= 0.5 for r in scores.collect()} == {0: False, 1: True}
    assert [r.doc_id for r in toxicity.drop_toxic(rows, none).collect()] == [0]


def test_quality_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "text string, label int")
    weights = quality.train(none)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 90_000)], "doc_id long, text string")
    assert {r.score for r in quality.score_quality(rows, weights).collect()} == {0.5}


def test_word_counts_and_probabilities(spark):
    texts = ["the cat sat", "The dog sat", "", None, "the the\nthe"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, others = language_model.learn_model(rows.select("text"))
    assert (model.total, model.distinct) == (14, 5)
    got = {r.doc_id: r for r in language_model.score_texts(rows, model, others).collect()}
    assert math.isclose(got[0].base_score, sum(math.log10((c + 1) / 20) for c in (5, 1, 2, 5)))
    assert got[2].n_tokens == got[3].n_tokens == 1 and got[2].score == got[3].score <= 0
    unseen = spark.createDataFrame([(9, "zebra")], "doc_id long, text string")
    assert language_model.score_texts(unseen, model, others).first().n_known == 1


def test_counts_beyond_the_carried_words_are_joined(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"a a b{i % 3} c{i}") for i in range(9)], "doc_id long, text string")
    whole = language_model.score_texts(rows, *language_model.learn_model(rows.select("text")))
    want = {r.doc_id: r.base_score for r in whole.collect()}
    monkeypatch.setattr(language_model, "CARRIED_WORDS", 2)
    model, others = language_model.learn_model(rows.select("text"))
    assert len(model.carried) == 2 and others.count() == 12
    for r in language_model.score_texts(rows, model, others).collect():
        assert math.isclose(r.base_score, want[r.doc_id]) and r.n_known == r.n_tokens


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def test_entities_match_plain_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choice("ab@@..+-112 5()é") for _ in range(30))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text)
                if (k != "ip" or all(int(x) < 256 for x in m[0].split(".")))
                and (k != "phone" or 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15)]
        assert [e for e in personal_data.entities(text) if e[0] != "card"] == want
    assert personal_data.entities("card 4111 1111 1111 1111, not 4111111111111112") == [("card", 5, 24)]


def test_words_that_disclose_an_entity_are_taken_out(spark):
    texts = [f"{a * 4} from skipper about {a * 5} at sam@mail.example.com today" for a in "bcdfgh"]
    texts += [f"from about today at number {i}" for i in range(60)] + ["", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.clean_text for r in personal_data.sanitise(rows).collect()}
    assert "skipper" not in got[0] and "sam@" not in got[0]
    assert "today" in got[0] and got[10] == texts[10] and got[66] == got[67] == ""
    assert personal_data.sanitise(rows.limit(0)).collect() == []


def test_words_beside_entities_seen_once_or_twice_are_taken_out(spark):
    texts = ["write to Quillon at quill@mail.example.com today", "call Ostrava at +44 20 7946 0000 today",
             "again Ostrava has +44 20 7946 0000 as number"]
    texts += [f"write to or call again today at number {i} as he has" for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.clean_text for r in personal_data.sanitise(rows).collect()}
    assert got[0] == "write to [term] at [email] today" and got[1] == "call [term] at [phone] today"
    assert "Ostrava" not in got[2] and "number" in got[2] and got[9] == texts[9]


def test_unrelated_texts_change_no_decision(spark):
    # Made-up people: Quillon is always beside the address, "rarely" once in four texts.
    texts = [f"Quillon rarely has quill@mail.example.com in {w}" for w in ("May", "June", "July", "March")]
    texts += [f"it rarely has rain in {w}" for w in "May June July March April August fall spring".split()]
    texts += ["Ostrava has ost@mail.example.com in May", "it has more in June"]
    want = None
    for others in (0, 20_000):
        rows = spark.createDataFrame(list(enumerate(texts + [f"x{i} y" for i in range(others)])),
                                     "doc_id long, text string")
        got = {r.doc_id: r.clean_text for r in personal_data.sanitise(rows).where("doc_id < 14").collect()}
        assert want in (None, got)
        want = got
    assert want[0] == " rarely has [email] in May" and want[12] == "[term] has [email] in May"


def test_disclosing_words_are_taken_out_of_the_whole_text(spark):
    far = "plain words that say nothing " * 40
    texts = [f"Quillon has quill@mail.example.com now. {far}So Quillon left; QUILLON!"]
    texts += [f"{far}so now he left and has number {i}" for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.sanitise(rows).collect()}
    assert got[0].clean_text == f"[term] has [email] now. {far}So [term] left; [term]!"
    assert [texts[0][s.start:s.end].lower() for s in got[0].spans[1:]] == ["quillon"] * 3


def test_copies_of_a_text_do_not_hide_a_disclosing_word(spark):
    texts = [f"{a * 4} Quillon has quill@mail.example.com now" for a in "bcd"]
    texts += ["Quillon went home now"] * 300 + [f"he has number {i} now" for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.clean_text for r in personal_data.sanitise(rows).collect()}
    assert not any("Quillon" in got[i] for i in range(3)) and len(got) == 703


@pytest.mark.parametrize("reach, least", [(1.0, 1.0), (vector_search.REACH, 0.9)])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, reach, least):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 400)
    points = np.random.default_rng(3).normal(size=(1500, 12)).round(1)
    points[500:700] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [None] + [1.0] * 11), (2003, [math.nan] * 12),
           (None, [1.0] * 12), (2100, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(df, df.where("vec_id % 100 = 0"), reach=reach).collect()
    got, hits = {}, 0
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 1500, 100))
    for q, near in got.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want = np.lexsort((np.arange(1500), far))[:10].tolist()
        hits += len(set(near) & set(want))
        assert reach < 1 or near == want
    assert hits >= least * 150
    assert vector_search.nearest_neighbours(df.limit(0), df).collect() == []


def test_rows_that_share_an_id_are_searched_apart(spark):
    rows = [(0, [1.0, 0.0]), (0, [5.0, 0.0]), (0, [5.0, 0.0]), (1, [2.0, 0.0]), (2, [6.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(df, df.where("vec_id = 0"), k=2, reach=1.0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [
        (1, 0, 0.0), (1, 0, 0.0), (1, 1, 1.0), (2, 0, 4.0), (2, 2, 1.0), (2, 2, 1.0)]
