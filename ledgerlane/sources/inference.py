"""Column names and types of many extract folders, from the same few jobs for all of them.

Spark infers the columns of one table at a time, with jobs of its own.  Here all values are
read side by side, and each says which types can hold it; a column gets the narrowest type
that holds all of its values, as Spark's reader would choose.
"""

from __future__ import annotations

import csv
from collections import Counter
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlane.sources.csv_dialect import BOM, DIALECT
from ledgerlane.sources.records import read_records

# What a value can be, as bits; only numbers of different kinds have a type in common.
INT, LONG, BIG, DOUBLE, DATE, TIME, BOOLEAN, TEXT = (1 << i for i in range(8))
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*\z|^([+-]?(NaN|Infinity)|-?Inf)\z"
# Scheme and host of a path; Spark reports them in other forms than they were given.
PLACE = r"^\w+:(//[^/]*)?"


def file_folder(file: Column) -> Column:
    """Folder of a file that Spark reports, decoded and without scheme and host."""
    path = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.regexp_replace(path, PLACE, ""), "/[^/]*$", "")


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "^[+-]?0*", ""))


def _kind(value: Column) -> Column:
    whole = (F.when(value.try_cast("int").isNotNull(), INT)
             .when(value.try_cast("bigint").isNotNull(), LONG)
             .when(_digits(value) <= 38, BIG).otherwise(DOUBLE))
    # Most values are plain text, which the first character tells.
    return (F.when(~value.rlike(r"^[\s+.0-9NItTfF-]"), TEXT)
            .when(value.rlike(r"^[+-]?[0-9]+\z"), whole)
            .when(value.rlike(NUMBER), DOUBLE)
            .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull(), DATE)
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T")
                  & F.try_to_timestamp(value, F.lit(DIALECT["timestampFormat"])).isNotNull(), TIME)
            .when(F.lower(value).isin("true", "false"), BOOLEAN).otherwise(TEXT))


def _type(kinds: int, digits: int | None) -> str:
    if kinds < BIG:
        return "int" if kinds == INT else "bigint"
    if kinds < DOUBLE:
        return f"decimal({max(digits, 20 if kinds > BIG else 0)},0)"
    if kinds < DATE:
        return "double"
    return {DATE: "date", TIME: "timestamp", BOOLEAN: "boolean"}.get(kinds, "string")


def _names(header: str) -> list[str]:
    """Column names of a header line; empty and repeated ones are told apart by position."""
    fields = next(csv.reader([header.removeprefix(BOM)], delimiter=DIALECT["sep"]))
    seen = Counter(f.lower() for f in fields)
    return [f"_c{i}" if not f else f"{f}{i}" if seen[f.lower()] > 1 else f
            for i, f in enumerate(fields)]


def infer_columns(spark: SparkSession, tables: Mapping[str, int],
                  spanning: Mapping[str, int]) -> dict[int, dict[str, str]]:
    """Names and types of the columns of every table, by its number.

    ``tables`` gives the table number of each folder, and ``spanning`` is above 0 for folders
    in which a value holds a line break.  The header is that of a table's largest file.
    Tables without a readable header line are left out.
    """
    if not tables:
        return {}
    broken = {t for f, t in tables.items() if spanning[f]}
    place = F.regexp_replace(F.rtrim("folder", F.lit("/")), PLACE, "")
    owners = F.broadcast(spark.createDataFrame(
        [(f, t, t in broken) for f, t in tables.items()], "folder string, table int, broken boolean")
        .withColumn("folder", place))
    lines = (spark.read.option("lineSep", DIALECT["lineSep"]).text(list(tables))
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("pos"))
             .where(F.trim("value") != ""))
    starts = lines.where("block = 0").groupBy("file", "size").agg(F.min("pos").alias("pos"))
    largest = (starts.withColumn("folder", file_folder(F.col("file"))).join(owners, "folder")
               .groupBy("table").agg(F.min(F.struct(-F.col("size"), "file", "pos")).alias("first"))
               .select("table", "first.file", "first.pos"))
    headers = {r.table: r.value for r in lines.join(F.broadcast(largest), ["file", "pos"])
               .select("table", "value").collect() if r.value.count(DIALECT["quote"]) % 2 == 0}
    names = {t: _names(h) for t, h in headers.items()}
    if not names:
        return {}
    text = StructType([StructField(f"c{i}", StringType()) for i in range(max(map(len, names.values())))])
    known = F.broadcast(spark.createDataFrame(list(headers.items()), "table int, header string"))
    options = {k: v for k, v in DIALECT.items() if k != "lineSep"}
    rows = (lines.withColumn("folder", file_folder(F.col("file"))).join(owners, "folder")
            .where("NOT broken").join(known, "table").where("value <> header")
            .select("table", F.from_csv("value", text.toDDL(), options).alias("row")))
    found = _kinds(rows, text)
    if broken:
        records = read_records(spark, [f for f, t in tables.items() if t in broken], text)
        found |= _kinds(records.withColumn("folder", file_folder(F.col("row_file")))
                        .join(owners, "folder").select("table", F.struct(*text.names).alias("row")), text)
    return {t: {n: _type(*found.get((t, i), (TEXT, None))) for i, n in enumerate(columns)}
            for t, columns in names.items()}


def _kinds(rows: DataFrame, text: StructType) -> dict[tuple[int, int], tuple[int, int | None]]:
    """What the values of each column of each table are, and the digits of the longest big number."""
    cells = rows.select("table", F.posexplode(F.array(*[F.col("row")[n] for n in text.names]))
                        .alias("at", "value")).where("value IS NOT NULL")
    kinds = cells.select("table", "at", "value", _kind(F.col("value")).alias("kind"))
    return {(r[0], r[1]): (r[2], r[3]) for r in kinds.groupBy("table", "at").agg(
        F.bit_or("kind"), F.max(F.when(F.col("kind") == BIG, _digits(F.col("value"))))).collect()}
