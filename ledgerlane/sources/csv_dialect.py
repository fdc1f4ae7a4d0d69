"""The extract CSV dialect.

Extracts are ``;``-separated UTF-8 text with a byte-order mark and a header
line; fields are quoted with ``"`` and embedded quotes doubled; values keep
their surrounding spaces; NULL and empty text are both written as an empty
field.  Spark's defaults differ (backslash escapes, trimmed values on write,
no BOM), so every option is stated here, and the same options read the files
back.  Timestamps keep their microseconds.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options shared by the writer and the reader of the dialect.
DIALECT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
}


# Names the sub-folders of an extract that is written apart by owner.
OWNER = "extract_owner"


def write_extract(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
                  owner_col: str | None = None) -> None:
    """Write ``df`` as one extract folder in the dialect, replacing what was there.

    With ``owner_col`` the rows of each of its values go to files of their own, in the
    sub-folder ``extract_owner=<value>``; the files keep the column.

    The byte-order mark is written as the first character of the header
    line; readers of the dialect strip it again.
    """
    out = df
    if owner_col:
        # Small owners share a task and a large one is split over several.
        out = out.withColumn(OWNER, F.col(owner_col)).hint("rebalance", OWNER)
    if header and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    writer = out.write.mode(mode).options(**DIALECT).option("header", str(header).lower())
    if owner_col:
        writer = writer.partitionBy(OWNER)
    writer.csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 header: bool = True, multiline: bool = True,
                 infer: bool = False, recursive: bool = False,
                 corrupt_column: str | None = None) -> DataFrame:
    """Read extract files back.

    ``multiline`` is needed when a value holds a line break; it makes each
    file one task, so extracts are written as several part files.  With a
    declared schema, columns are matched by position; a leftover BOM on the
    first column name of an inferred header is removed.
    """
    reader = (spark.read.options(**DIALECT).option("header", str(header).lower())
              .option("multiLine", str(multiline).lower()))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if corrupt_column is not None:
        # Keep malformed lines: their text lands in ``corrupt_column`` and the
        # typed columns are NULL; declare the column (text) in ``schema``.
        reader = reader.option("mode", "PERMISSIVE") \
            .option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if df.columns and df.columns[0].startswith(BOM):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BOM):])
    return df


def read_headerless(spark: SparkSession, path: str, names: Sequence[str],
                    multiline: bool = True, with_source: bool = True,
                    recursive: bool = False) -> DataFrame:
    """Read headerless files and name their columns by position, all as text.

    With ``with_source`` the file each row came from is kept as
    ``source_path``; ``recursive`` reads every file of a folder tree.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    df = read_extract(spark, path, schema=schema, header=False, multiline=multiline,
                      recursive=recursive)
    if with_source:
        df = df.withColumn("source_path", F.col("_metadata.file_path"))
    return df
