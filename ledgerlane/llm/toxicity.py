"""Toxicity by a weighted finite-state grammar over clauses.

Four small automata read the same clause: one finds insults and whom they are aimed at,
one threats and their victims, one negation and one reported speech.  Composed, they
form one automaton whose final state says what the clause does, for example "insults
someone" or "reports a threat".

No word is toxic alone.  An insult counts when it is said of somebody ("you are a
clown", not "the circus has a clown") or when several are hurled together, a threat
when a victim follows it.  A negation or a reporting verb changes only what stands near
it, and a comma ends a negation.

Labelled texts supply two things: the insults that the starting lexicon lacks, and the
weight of everything a clause can do, which is how often texts with only such clauses
are toxic.  A text's score is that of its strongest clause, so a long text that often
reports insults scores no higher than a short one that does it once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.labelled import fold, labelled_texts
from ledgerlane.llm.words import U64, WordHasher, chunks, mix, text_bytes
from ledgerlane.sources.tables import read_table

# Labelled texts that training reads at most.
TRAINING_ROWS = 30_000
# Words between two words of the grammar that still belong together.
REACH = 4
# Words within which insults that are aimed at nobody add up to abuse.
HURLED_WORDS = 200
BREAK, PAUSE, FAR, INSULT, THREAT, TARGET, VICTIM, NEGATION, REPORT = SYMBOLS = range(9)

# Starting lexicon in English, French, German and Spanish.
LEXICON = {
    INSULT: "idiot idiots moron stupid loser scum trash clown pathetic worthless disgusting imbecile "
            "crétin imbécile abruti connard dummkopf trottel vollidiot abschaum "
            "idiota imbécil estúpido estúpida escoria",
    THREAT: "kill hurt destroy stab shoot tuer frapper töten schlagen matar golpear",
    TARGET: "you he she they him her them tu toi vous ils elles du ihr "
            "tú usted ustedes ellos ellas",
    # Forms that stand before the verb as well.
    VICTIM: "te dich dir euch",
    NEGATION: "not never no isn aren don doesn won without jamais aucun pas nicht kein keine nie nunca jamás",
    REPORT: "said says called wrote quoted claimed reported dit écrit appelé sagte schrieb nannte "
            "dijo escribió llamó",
}
# After these words an insult only names a thing: "the trash".
DEFINITE = "the this that these those le la les der die das den el los las"

# Each automaton: {(state, symbol): next state}; other symbols keep the state.
AIMED, HURLED, THREATENED, DENIED, REPORTED = 4, 5, 2, 2, 2
AUTOMATA = {
    # 1: someone was just named, 2: one insult aimed at nobody, 3: both.
    "insult": {(0, TARGET): 1, (0, VICTIM): 1, (1, PAUSE): 0, (1, FAR): 0, (1, INSULT): AIMED,
               (0, INSULT): 2, (2, TARGET): 3, (2, VICTIM): 3, (3, PAUSE): 2, (3, FAR): 2,
               (2, INSULT): HURLED, (3, INSULT): AIMED},
    # 1: a threat without a victim yet, 3: a victim before the verb.
    "threat": {(0, THREAT): 1, (1, TARGET): THREATENED, (1, VICTIM): THREATENED, (0, VICTIM): 3,
               (3, THREAT): THREATENED, (1, PAUSE): 0, (1, FAR): 0, (3, PAUSE): 0, (3, FAR): 0},
    # 3: an insult or a threat that nothing before it denies.
    "negation": {(0, NEGATION): 1, (1, PAUSE): 0, (1, FAR): 0, (1, INSULT): DENIED,
                 (1, THREAT): DENIED, (0, INSULT): 3, (0, THREAT): 3},
    # 3: as above; after a comma, 4, the reporting verb may follow.
    "report": {(0, REPORT): 1, (1, FAR): 0, (1, INSULT): REPORTED, (1, THREAT): REPORTED,
               (0, INSULT): 3, (0, THREAT): 3, (3, PAUSE): 4, (4, REPORT): REPORTED, (4, FAR): 3},
}


def compose(automata: Iterable[dict]) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Compose automata that read the same symbols into one transition table.

    Returns the composed states and ``table[state, symbol]``.  BREAK ends a
    clause and leads back to the start, state 0.
    """
    automata = list(automata)
    states = list(product(*[range(1 + max(a.values())) for a in automata]))
    at = {s: i for i, s in enumerate(states)}
    table = np.zeros((len(states), len(SYMBOLS)), np.int64)
    for state in states:
        for symbol in SYMBOLS[1:]:
            table[at[state], symbol] = at[tuple(
                a.get((s, symbol), s) for a, s in zip(automata, state))]
    return states, table


STATES, TABLE = compose(AUTOMATA.values())


def meaning(state: tuple[int, ...]) -> int:
    """What a clause that ends in ``state`` does: 0 nothing, else one of MEANINGS.

    1 insults someone, 2 hurls several insults, 3 threatens someone; 4 to 6 deny
    and 7 to 9 report the same.
    """
    insult, threat, negation, report = state
    act = (3 if threat == THREATENED else 1 if insult == AIMED else 2 if insult == HURLED else 0)
    return act and act + (6 if report == REPORTED else 3 if negation == DENIED else 0)


MEANINGS = range(1, 10)
# What each composed state means, and whether it holds one insult aimed at nobody.
MEANING = [meaning(s) for s in STATES]
LONE = [s[0] in (2, 3) and s[2] != DENIED and s[3] != REPORTED for s in STATES]


class ClauseReader:
    """Turns a text column into the final states of its clauses."""

    def __init__(self, lexicon: dict[int, Sequence[int]]) -> None:
        self.hasher = WordHasher(fold_case=False)
        letters = np.zeros(256, bool)
        letters[97:123] = letters[65:91] = letters[128:] = True
        self.hasher.space = ~letters
        self.stops = np.isin(np.arange(256), list(b".!?;:\n"))
        pairs = sorted({int(h): kind for kind, hashes in lexicon.items() for h in hashes}.items())
        self.known = np.array([h for h, _ in pairs], U64)
        self.kinds = np.array([k for _, k in pairs], np.int64)
        self.definite = self.words(pa.array(DEFINITE.split()))[0]

    def words(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Hashes of all runs of letters in lower case, their rows, bounds and bytes."""
        column = pc.utf8_lower(pc.fill_null(column, ""))
        column = pc.replace_substring_regex(column, r"[\x{2010}-\x{203A}«»¿¡]", " ")
        data, bounds = text_bytes(column)
        starts, ends = self.hasher.spans(data, bounds)
        rows = np.searchsorted(bounds, starts, "right") - 1
        return self.hasher.hash_spans(data, starts, ends), rows, starts, data, bounds

    def __call__(self, column: pa.Array) -> Iterator[list[int]]:
        """For each text, what its clauses do, as numbers of MEANINGS."""
        hashes, rows, starts, data, bounds = self.words(column)
        found: dict[int, list[int]] = defaultdict(list)
        if len(self.known) and len(hashes):
            place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            hit = np.flatnonzero(self.known[place] == hashes)
            kinds = self.kinds[place[hit]]
            thing = np.isin(hashes[np.maximum(hit - 1, 0)], self.definite) & (kinds == INSULT)
            hit, kinds = hit[~thing], kinds[~thing]
            # A clause number per word: full stops before it; texts never share a clause.
            clause = np.cumsum(self.stops[data])[starts[hit]]
            commas = np.cumsum(data == ord(","))[starts[hit]]
            key = rows[hit] * (len(data) + 1) + clause
            # Only clauses with an insult or a threat can match.
            live = np.isin(key, key[(kinds == INSULT) | (kinds == THREAT)])
            self._read(found, *(x[live].tolist() for x in (key, rows[hit], hit, commas, kinds)))
        return (found.get(i, []) for i in range(len(bounds) - 1))

    @staticmethod
    def _read(found: dict[int, list[int]], keys: list[int], rows: list[int], words: list[int],
              commas: list[int], kinds: list[int]) -> None:
        """Run the automaton over all words of the grammar and note what each clause does."""
        lone = (-1, 0)          # the last insult aimed at nobody: its text and word
        last = len(keys) - 1
        state = TABLE[0, BREAK]
        for i, (key, row, word, kind) in enumerate(zip(keys, rows, words, kinds)):
            if i and key == keys[i - 1]:
                if commas[i] != commas[i - 1]:
                    state = TABLE[state, PAUSE]
                if word - words[i - 1] > REACH:
                    state = TABLE[state, FAR]
            state = TABLE[state, kind]
            if i == last or keys[i + 1] != key:
                if MEANING[state]:
                    found[row].append(MEANING[state])
                elif LONE[state]:
                    if lone[0] == row and word - lone[1] <= HURLED_WORDS:
                        found[row].append(2)
                    lone = row, word
                state = TABLE[state, BREAK]


def _seeds() -> dict[int, list[int]]:
    reader = ClauseReader({})
    return {kind: reader.words(pa.array(words.split()))[0].tolist()
            for kind, words in LEXICON.items()}


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, neighbours, text) of every distinct word of each text."""
    reader = ClauseReader({})
    for part in chunks(batches, "text"):
        hashes, rows, *_ = reader.words(part.column("text"))
        if len(hashes):
            around = mix(np.roll(hashes, 1) + mix(np.roll(hashes, -1)))
            _, first = np.unique(hashes + mix(rows.astype(U64)), return_index=True)
            label = part.column("label").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[first].view(np.int64)), pa.array(around[first].view(np.int64)),
                 pa.array(label[rows[first]])], names=["word", "around", "label"])


def learn_insults(texts: DataFrame) -> list[int]:
    """Find words that mark toxic texts, from (``text``, ``label``) rows.

    Copies of a text must not count as new evidence, so a word counts once for
    each pair of neighbours.  It is taken when toxic texts explain it better than
    chance by more than the number of words that were tried.
    """
    words = texts.mapInArrow(_evidence, "word long, around long, label int")
    toxic = texts.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < toxic < 1:
        return []
    counts = (words.groupBy("word", "around").agg(F.max("label").alias("label"))
              .groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    tried = counts.where("n > 1").agg(F.count("*")).first()[0]
    gain = (F.col("bad") * log(0.995 / toxic)
            + (F.col("n") - F.col("bad")) * log(0.005 / (1 - toxic)))
    # The training rows bound the number of words that can pass.
    return [r["word"] for r in counts.where((F.col("bad") > 3) & (gain > log(tried + 1.0) + 1))
            .select("word").collect()]


def weigh_acts(texts: DataFrame, lexicon: dict[int, list[int]]) -> tuple[np.ndarray, float]:
    """Chance that a text is toxic for each of MEANINGS, and without any match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(lexicon)
        for part in chunks(batches, "text"):
            kinds = [s[0] if len(s := list(set(f))) == 1 else -2 if s else -1
                     for f in reader(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.int32()), part.column("label")], names=["act", "label"])

    rows = (texts.mapInArrow(run, "act int, label int").groupBy("act")
            .agg(F.sum("label").alias("bad"), F.count("*").alias("n")).collect())
    seen = {r["act"]: (r["bad"], r["n"]) for r in rows}
    # Before any label is seen: direct clauses are mostly toxic, negated or reported ones not.
    prior = [0.0] + [0.9 if m < 4 else 0.3 for m in MEANINGS]
    weights = np.array([(seen.get(i, (0, 0))[0] + 4 * p) / (seen.get(i, (0, 0))[1] + 4)
                        for i, p in enumerate(prior)])
    bad, n = seen.get(-1, (0, 0))
    return weights, (bad + 0.1) / (n + 10)


def text_score(acts: list[int], weights: np.ndarray, base: float) -> float:
    """Chance that a text is toxic, from its strongest clause."""
    return 1 - (1 - base) * (1 - float(weights[acts].max(initial=0.0)))


def score_toxicity(docs: DataFrame, lexicon: dict[int, list[int]], weights: np.ndarray,
                   base: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id_col``, ``score``, ``clauses``) for every text; null reads as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(lexicon)
        for part in chunks(batches, "text"):
            found = list(reader(part.column("text")))
            scores = [text_score(f, weights, base) for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(scores, pa.float64()),
                 pa.array(list(map(len, found)), pa.int64())], names=["id", "score", "clauses"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, score double, clauses long")
            .withColumnRenamed("id", id_col))


def learn_grammar(docs: DataFrame, labels: DataFrame, allowed: Column,
                  max_rows: int = TRAINING_ROWS) -> tuple[dict[int, list[int]], np.ndarray, float]:
    """Learn the lexicon and the weights from allowed labelled documents."""
    texts = labelled_texts(docs, labels, "toxic", allowed, max_rows)
    lexicon = _seeds()
    signed = [int(np.int64(h).astype(U64)) for h in learn_insults(texts)]
    taken = {h for hashes in lexicon.values() for h in hashes}
    lexicon[INSULT] = lexicon[INSULT] + [h for h in signed if h not in taken]
    return lexicon, *weigh_acts(texts, lexicon)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; the labels of one fold in five are never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 5) == 0
    scores = score_toxicity(docs, *learn_grammar(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores below ``limit``, with all their columns."""
    lexicon, weights, base = learn_grammar(docs, labels, F.lit(True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(lexicon)
        for part in chunks(batches, "text"):
            keep = [text_score(f, weights, base) < limit for f in reader(part.column("text"))]
            yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
