"""Find personal data, and the words near it that would give it away.

Addresses, IP numbers, card and phone numbers are found by their form.  Removing them
is not enough when a word only ever appears beside one of them: it still names the
protected entity.  What counts is how many bits of information someone who knows the
word still lacks to know the entity:

    -log2 P(entity near | word)

At ``GENERALISE`` bits or fewer the word is replaced by its kind, at ``REMOVE`` bits or
fewer it is deleted, wherever it stands in a text that holds the entity.  Counts are of
different texts, since copies are no new evidence.  The probability is a cautious one, as
if the word had been seen ``PRIOR`` times more without the entity: a word seen once, beside
an entity, is generalised, and only more evidence removes it.  Texts that hold neither the
word nor the entity don't matter, so a larger corpus judges the same evidence alike.  An
entity that stands in a large part of all texts is no secret: a word must also tell at least
``GAIN`` bits more than the entity's own frequency does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.words import chunks
from ledgerlane.session import bounded_broadcast, store
from ledgerlane.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
# Missing bits of information: 1 is an even chance, a third is four in five.
GENERALISE, REMOVE = 1.0, 1 / 3
GAIN = 1.0
PRIOR = 1.0
# Words and characters on each side of an entity that count as near.
REACH_WORDS = 8
REACH_CHARS = 400
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number can only match from its first digit on, so later digits are not tried.
FIRST = r"[0-9](?<![0-9][0-9])"
IP = re.compile(FIRST + r"[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(FIRST + r"(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = r"[^\W\d_]{3,}"
SPANS = "array<struct<kind:string,start:long,end:long>>"


def luhn(digits: str) -> bool:
    """Check the last digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: the longest name before an @ and the whole domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def entities(text: str) -> list[tuple[str, int, int]]:
    """All personal data of a text as (kind, start, end), by kind and then start."""
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _words_of_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the texts with entities hold, in rows of (``key``, ``entity``, ``term``).

    A row without a term says that the text holds the entity, one with both that the
    word stands near it, and one without an entity that the text uses the word.
    """
    term = re.compile(TERM)
    for part in chunks(batches, "text"):
        rows = []
        for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
            found = entities(text) if text else []
            if not found:
                continue
            words = {w.lower() for w in set(term.findall(text))}
            held = {(key, None, w) for w in words}
            for kind, start, end in found:
                entity = f"{kind}:{text[start:end]}"
                near = term.findall(text[max(0, start - REACH_CHARS):start])[-REACH_WORDS:]
                near += term.findall(text[end:end + REACH_CHARS])[:REACH_WORDS]
                held.add((key, entity, None))
                # A word cut off at the end of the reach is none of the text's words.
                held.update((key, entity, w) for w in map(str.lower, near) if w in words)
            rows += held
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))],
            names=["key", "entity", "term"])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, as partial counts (``term``, ``uses``).

    Each of a text's ``copies`` adds its share, so together they count once.
    """
    term, uses = re.compile(TERM), Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()),
                                           pa.array(map(float, uses.values()), pa.float64())],
                                          names=["term", "uses"])

    for part in chunks(batches, "text"):
        for text, copies in zip(part.column("text").to_pylist(), part.column("copies").to_pylist()):
            words = {w.lower() for w in set(term.findall(text or ""))}
            if copies is None:
                uses.update(words)
            else:
                uses.update(dict.fromkeys(words, 1 / copies))
        if len(uses) > COUNTED_WORDS:
            yield counted()
            uses.clear()
    yield counted()


def disclosing_words(texts: DataFrame, generalise: float = GENERALISE,
                     remove: float = REMOVE) -> DataFrame:
    """Find the words that disclose an entity of their text, in rows of (``key``, ``text``).

    Returns one row per key that has any, with ``terms``: the words in lower case, of
    kind ``term`` (to be generalised) or ``removed``.
    """
    held = store(texts.mapInArrow(_words_of_holders, "key long, entity string, term string")
                 .distinct(), "entity-words")
    near = held.where("entity is not null and term is not null")
    holders = held.where("term is null").select("key", "entity")
    beside = near.groupBy("entity", "term").agg(F.count("*").alias("beside"))
    copies = store(texts.groupBy("key").agg(F.count("*").alias("copies")), "text-copies")
    uses = (texts.join(bounded_broadcast(copies.where("copies > 1")), "key", "left")
            .mapInArrow(_count_texts, "term string, uses double")
            .groupBy("term").agg(F.round(F.sum("uses")).alias("uses"))
            .join(near.select("term").distinct(), "term"))
    chance = F.col("texts") / F.lit(float(max(copies.count(), 1)))
    missing = -F.log2(F.col("beside") / (F.col("uses") + PRIOR))
    told = (beside.join(bounded_broadcast(uses), "term")
            .join(bounded_broadcast(holders.groupBy("entity").agg(F.count("*").alias("texts"))),
                  "entity")
            .where((missing <= generalise) & (missing + GAIN <= -F.log2(chance)))
            .select("entity", "term", missing.alias("missing")))
    kind = F.when(F.col("missing") <= remove, "removed").otherwise("term")
    # Few entities share a disclosing word, while one entity may have very many words.
    return (held.where("entity is null").select("key", "term")
            .join(bounded_broadcast(told), "term").join(holders, ["key", "entity"])
            .groupBy("key", "term").agg(F.min("missing").alias("missing"))
            .groupBy("key").agg(F.collect_list(F.struct(kind.alias("kind"), "term")).alias("terms")))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace spans by their kind in brackets; ``removed`` ones leave nothing."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], "" if kind == "removed" else f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``spans`` and the ``clean_text`` of every row.

    ``spans`` holds (``kind``, ``start``, ``end``) in characters, by kind (email, ip,
    card, phone, term, removed) and then start.  A word inside an entity is no span
    of its own.  A null text reads as empty.  Repeated rows each get their spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    told = bounded_broadcast(disclosing_words(rows.select("key", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(TERM)
        for part in chunks(batches, "text"):
            spans, cleaned = [], []
            for text, terms in zip(part.column("text").to_pylist(), part.column("terms").to_pylist()):
                found = entities(text)
                if terms:
                    kinds = {t["term"]: t["kind"] for t in terms}
                    inside = bytearray(len(text))
                    for _, a, b in found:
                        inside[a:b] = b"\1" * (b - a)
                    told = [(kinds[m[0].lower()], *m.span()) for m in word.finditer(text)
                            if m[0].lower() in kinds and not any(inside[m.start():m.end()])]
                    found += sorted(told, key=lambda t: t[0] != "term")
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                cleaned.append(redact(text, found) if found else text)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                       ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(spans, kind), pa.array(cleaned, pa.string())],
                names=["id", "spans", "clean_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.join(told, "key", "left").select("id", "text", "terms")
            .mapInArrow(run, f"id {kind}, spans {SPANS}, clean_text string")
            .withColumnRenamed("id", id_col))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the personal data of all documents."""
    found = sanitise(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
