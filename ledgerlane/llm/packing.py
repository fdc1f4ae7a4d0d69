"""Pack documents into training sequences of a fixed length with little padding.

Documents are tokenised, ended with a separator and cut into pieces of at most one
sequence.  Shortest-pack-first packing then works on the histogram of piece lengths:
lengths are placed longest first, always into the packs with the most room, and what
it updates are counts of packing patterns, not single packs.  Last, the pieces of each
length take the places of that length in the patterns by their rank.

A task packs its own documents in blocks of a few million tokens as they pass, so
nothing is shuffled, stored or held whole, and a lost task is simply run again.  Each
block leaves at most a few partly filled sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.tokens import TokenEncoder, ranks_path
from ledgerlane.llm.words import chunks
from ledgerlane.sources.tables import read_table

SEQUENCE_TOKENS = 1024
BLOCK_TOKENS = 4 << 20


def pack_histogram(counts: np.ndarray, room: int) -> list[tuple[list[int], int]]:
    """Return packing patterns: the piece lengths of a pack and how many packs have them.

    ``counts[n]`` is the number of pieces of length n, up to ``room``.
    """
    open_: dict[int, list[tuple[list[int], int]]] = {}
    for length in range(room, 0, -1):
        left = int(counts[length])
        placed: list[tuple[int, list[int], int]] = []
        for free in sorted(open_, reverse=True):
            if free < length or not left:
                break
            packs = open_.pop(free)
            while packs and left:
                pattern, n = packs.pop()
                used = min(n, left)
                left -= used
                placed.append((free - length, pattern + [length], used))
                if n > used:
                    packs.append((pattern, n - used))
            if packs:
                open_[free] = packs
        if left:
            each = room // length
            if left >= each:
                placed.append((room - each * length, [length] * each, left // each))
            if left % each:
                rest = left % each
                placed.append((room - rest * length, [length] * rest, 1))
        for free, pattern, n in placed:
            open_.setdefault(free, []).append((pattern, n))
    return [pack for packs in open_.values() for pack in packs]


def place_pieces(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Give every piece a sequence number and its offset there; also the number of sequences."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=room + 1)
    next_ = np.cumsum(counts) - counts
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for pattern, n in pack_histogram(counts, room):
        at = 0
        for length in pattern:
            rows = order[next_[length]:next_[length] + n]
            next_[length] += n
            sequence[rows], offset[rows] = used + np.arange(n), at
            at += length
        used += n
    return sequence, offset, used


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                   text_col: str = "text", room: int = SEQUENCE_TOKENS,
                   separator: int = 0) -> DataFrame:
    """Return one row per piece, with its token ids and its place.

    Columns: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Every token lies in exactly one piece.  A null or empty text is
    one separator.  Repeated rows are packed as separate documents.
    ``vocabulary`` is a rank file; its content travels with the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(open(vocabulary, "rb").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(ranks.value)
        base = TaskContext.get().partitionId() << 33

        def pack(ids: list[pa.Array], tokens: list[np.ndarray], sizes: list[np.ndarray]):
            nonlocal base
            doc_tokens, all_tokens = np.concatenate(sizes), np.concatenate(tokens)
            pieces = -(-doc_tokens // room)
            doc = np.repeat(np.arange(len(doc_tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
            length = np.minimum(doc_tokens[doc] - start, room)
            sequence, offset, used = place_pieces(length, room)
            cuts = np.concatenate([[0], np.cumsum(length)])
            sequence += base
            base += used
            names = pa.concat_arrays(ids)
            step = 4096
            for a in range(0, len(doc), step):
                b = min(a + step, len(doc))
                raw = all_tokens[cuts[a]:cuts[b]].astype("<u4").tobytes()
                held = pa.Array.from_buffers(pa.binary(), b - a, [
                    None, pa.py_buffer(((cuts[a:b + 1] - cuts[a]) * 4).astype(np.int32)),
                    pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(doc[a:b])), pa.array(start[a:b]), pa.array(length[a:b]),
                     held, pa.array(doc_tokens[doc[a:b]]), pa.array(sequence[a:b]),
                     pa.array(offset[a:b])],
                    names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        ids, tokens, sizes, held = [], [], [], 0
        for part in chunks(batches, "text"):
            found, bounds = encoder(part.column("text"))
            tokens.append(np.insert(found, bounds[1:], separator))
            sizes.append(np.diff(bounds) + 1)
            ids.append(part.column("id"))
            held += len(tokens[-1])
            if held >= BLOCK_TOKENS:
                yield from pack(ids, tokens, sizes)
                ids, tokens, sizes, held = [], [], [], 0
        if ids:
            yield from pack(ids, tokens, sizes)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and sum up each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
