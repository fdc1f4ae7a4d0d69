"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id: CRC-32 of its text modulo ``folds``; null gives 0."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text), F.lit(folds)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, allowed: Column,
                   max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join (``text``, ``label``) of about ``max_rows`` allowed labelled documents at most.

    Beyond that number an even share is taken by the hash of the id, so the same
    rows come back every time.  Rows without an id or label are left out; an id
    with several labels takes the greater one.
    """
    rows = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & allowed)
            .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most max_rows pairs of two numbers, so every task can hold them.
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(
        F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(rows), "_id").select("text", "label")
