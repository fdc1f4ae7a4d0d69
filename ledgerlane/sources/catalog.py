"""Catalog tables over staged extract folders.

Each tenant's staged folder ``{tenant}/data_catalog/{table}/`` becomes the
external table ``{catalog_db}.{table}``; files in one folder are one table
(their union).  The cleaning job reads a table by database and name.  Where
values hold line breaks, Spark's own reader gives each file to one task;
:func:`read_table` splits large ones all the same.
"""

from __future__ import annotations

import re
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.sources.csv_dialect import DIALECT
from ledgerlane.sources.inference import PLACE, file_folder
from ledgerlane.sources.records import read_records

# Files of tables whose values span lines are split when one is larger than this.
WHOLE_FILE_BYTES = 256 << 20
LOCATION = "ledgerlane.spans_lines_at"
FOLDER, SPANS = "ledgerlane.location", "ledgerlane.spans_lines"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _spanning_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``file`` and its ``size``, once per line on which a value with a line break starts or ends.

    Quotes come in pairs, so such a line has an odd number.
    """
    lines = spark.read.option("lineSep", DIALECT["lineSep"]).text(list(paths))
    quotes = F.length("value") - F.length(F.replace("value", F.lit(DIALECT["quote"]), F.lit("")))
    return lines.where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("file"),
                                               F.col("_metadata.file_size").alias("size"))


def spans_lines(spark: SparkSession, location: str) -> int:
    """Size of the largest file in which a value holds a line break, 0 if none does."""
    return _spanning_files(spark, location).agg(F.max("size")).first()[0] or 0


def folders_spanning_lines(spark: SparkSession, folders: Sequence[str]) -> dict[str, int]:
    """What :func:`spans_lines` says of each folder, from one pass over the files of all.

    Folders are taken as written, without patterns, and only the files right in them count.
    """
    if not folders:
        return {}
    found = dict(_spanning_files(spark, *dict.fromkeys(folders)).groupBy(file_folder(F.col("file")))
                 .agg(F.max("size")).collect())
    return {f: found.get(re.sub(PLACE, "", f).rstrip("/"), 0) for f in folders}


def register_table(spark: SparkSession, database: str, table: str, location: str,
                   columns: Sequence[str] | Mapping[str, str] | None = None, infer: bool = True,
                   multiline: bool | None = None,
                   whole_file_bytes: int = WHOLE_FILE_BYTES,
                   largest: int | None = None) -> str:
    """Create or replace the CSV table ``database.table`` over ``location``.

    With ``columns`` every column is declared as text (ids keep their
    leading zeros), or as the type that a mapping names; otherwise the
    schema is inferred from the files.

    With ``multiline`` values may hold line breaks, and SQL on the table reads every file
    in one task; without, large files are split.  By default the files decide, so register
    the table again when new ones were staged.  ``largest`` is what :func:`spans_lines` says
    of the location, if that is known already.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if multiline is False:
        largest = 0
    elif largest is None:
        largest = spans_lines(spark, location)
    multiline = largest > 0 if multiline is None else multiline
    opts = dict(DIALECT)
    opts.update({"header": "true", "multiLine": str(multiline).lower(), "path": location})
    if columns is None:
        opts["inferSchema"] = str(infer).lower()
        cols = ""
    else:
        types = columns if isinstance(columns, Mapping) else dict.fromkeys(columns, "STRING")
        cols = "(" + ", ".join(f"{quote_ident(c)} {t}" for c, t in types.items()) + ")"
    options = ", ".join(f"{quote_ident(k)} '{str(v).replace(chr(39), chr(92) + chr(39))}'"
                        for k, v in opts.items())
    place = location.replace("\\", "\\\\").replace("'", "\\'")
    split = place if largest > whole_file_bytes else ""
    spark.sql(f"CREATE TABLE {name} {cols} USING csv OPTIONS ({options}) "
              f"TBLPROPERTIES ('{LOCATION}' = '{split}', '{FOLDER}' = '{place}', "
              f"'{SPANS}' = '{opts['multiLine']}')")
    return f"{database}.{table}"


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole catalog table by database and name."""
    return read_placed(spark, database, table).drop("row_file", "row_pos")


def read_placed(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table with the place of each row.

    ``row_file`` is the path as Spark reports it, and ``row_pos`` orders the rows of a file.
    """
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    rows = spark.table(name)
    properties = _properties(spark, name)
    if properties.get(LOCATION):
        return read_records(spark, properties[LOCATION], rows.schema)
    return _with_place(rows)


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _with_place(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias("row_file"), F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos")).alias("row_pos"))


def layout(spark: SparkSession, database: str, table: str) -> tuple[str, tuple[str, str]] | None:
    """Location of a registered table, and its columns and line mode.

    Folders of equal columns and mode can be read together by :func:`read_folders`.  Gives
    None for tables that can't: partitioned ones, those of other origin, and those whose
    files are split in spite of line breaks.
    """
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    properties = _properties(spark, name)
    columns = spark.sql(f"DESCRIBE TABLE {name}").collect()
    if properties.get(LOCATION) or FOLDER not in properties or not all(c["data_type"] for c in columns):
        return None
    ddl = ", ".join(f"{quote_ident(c['col_name'])} {c['data_type']}" for c in columns)
    return properties[FOLDER], (ddl, properties[SPANS])


def read_folders(spark: SparkSession, owners: Mapping[str, str], columns: str,
                 multiline: str) -> DataFrame:
    """Rows of the files right in many folders, with their place and the folder's ``owner``."""
    rows = (spark.read.schema(columns).options(**DIALECT).option("header", "true")
            .option("multiLine", multiline).option("recursiveFileLookup", "true").csv(list(owners)))
    names = spark.createDataFrame([(re.sub(PLACE, "", f).rstrip("/"), o) for f, o in owners.items()],
                                  "row_folder string, owner string")
    return (_with_place(rows).withColumn("row_folder", file_folder(F.col("row_file")))
            .join(F.broadcast(names), "row_folder").drop("row_folder"))
