"""CSV files whose values hold line breaks, read by many tasks.

Spark's own reader gives each such file to one task, because a line does not tell whether
it starts a record.  Quotes do: a line is inside a value when an odd number of quotes comes
before it in its file.  So the lines are read in splits and written once, each with the
number of lines of odd quote count before it in its task.  The totals per split, a small
table, turn that into a count per file.  Lines that hold a whole record stay where they
are, and only the others are shuffled to be joined.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlane.session import bounded_broadcast, store
from ledgerlane.sources.csv_dialect import BOM, DIALECT

LINE_SCHEMA = ("file string, block long, pos long, value string, odd long, before long")


def _count_odd(batches: Iterator) -> Iterator:
    """Number the lines of odd quote count along a task."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    total = 0
    for batch in batches:
        odd = np.asarray(pc.count_substring(batch["value"], DIALECT["quote"])).astype("int64") % 2
        upto = total + np.cumsum(odd)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(odd), pa.array(upto - odd)],
            names=[*batch.schema.names, "odd", "before"])
        total = int(upto[-1]) if len(upto) else total


def read_records(spark: SparkSession, path: str | list[str], schema: StructType, header: bool = True,
                 recursive: bool = False) -> DataFrame:
    """Read extract files as ``schema`` (by position), with each row's place.

    Adds ``row_file`` (the path as Spark reports it) and ``row_pos``, which orders the rows
    of a file.  The rows are those of Spark's multi-line reader: empty lines are skipped, and
    with ``header`` the first record of every file is left out.  Values must be quoted as the
    dialect says; a quote that is never closed takes in the rest of its file.
    """
    reader = spark.read.option("lineSep", DIALECT["lineSep"])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = store(
        reader.text(path).select(F.col("_metadata.file_path").alias("file"),
                                 F.col("_metadata.file_block_start").alias("block"),
                                 F.monotonically_increasing_id().alias("pos"), "value")
        .mapInArrow(_count_odd, LINE_SCHEMA), "csv-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "block")
              .agg(F.min("pos").alias("first"), F.min("before").alias("start"),
                   F.sum("odd").alias("n"))
              .select("file", "block", "first", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                                 - F.col("start")).alias("shift")))
    placed = (lines.join(bounded_broadcast(splits), ["file", "block"])
              .withColumn("count", F.col("before") + F.col("shift"))
              .withColumn("header", (F.col("block") == 0) & (F.col("pos") == F.col("first"))))
    alone = (F.col("count") % 2 == 0) & (F.col("odd") == 0)
    line = F.struct("block", "pos", "value", "header")
    joined = (placed.where(~alone).groupBy("file", F.floor(F.col("count") / 2).alias("record"))
              .agg(F.array_sort(F.collect_list(line)).alias("lines"))
              .select("file", F.col("lines")[0]["block"].alias("block"),
                      F.col("lines")[0]["pos"].alias("pos"),
                      F.array_join("lines.value", DIALECT["lineSep"]).alias("value"),
                      F.col("lines")[0]["header"].alias("header")))
    records = placed.where(alone).select("file", "block", "pos", "value", "header").union(joined)
    if header:
        records = records.where("NOT header")
    text = F.when(F.col("header"), F.ltrim("value", F.lit(BOM))).otherwise(F.col("value"))
    options = {k: v for k, v in DIALECT.items() if k != "lineSep"}
    ddl = ", ".join("`{}` {}".format(f.name.replace("`", "``"), f.dataType.simpleString())
                    for f in schema.fields)
    return (records.where(F.trim("value") != "")
            .select(F.col("file").alias("row_file"), F.struct("block", "pos").alias("row_pos"),
                    F.from_csv(text, ddl, options).alias("row"))
            .select("row_file", "row_pos", "row.*"))
