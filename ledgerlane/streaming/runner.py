"""Stream sources, exactly-once file sinks and run-to-completion helpers."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlane.session import scratch_path
from ledgerlane.sources.objects import filesystem
from ledgerlane.sources.tables import table_path

BatchFn = Callable[[DataFrame, int], DataFrame | None]


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` as they appear.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is picked from its parent folder by name.
    """
    path = table_path(root, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    from pyarrow import fs as pafs
    f, local = filesystem(path)
    if f.get_file_info(local).type == pafs.FileType.Directory:
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


def sink_batches(stream: DataFrame, sink: str, checkpoint: str, process: BatchFn | None = None,
                 name: str | None = None, available_now: bool = True):
    """Run ``stream`` into ``sink``, one folder per micro-batch id.

    ``process(batch_df, batch_id)`` may transform the batch or perform side
    effects; when it returns a DataFrame that is written.  With
    ``available_now`` the call returns once everything available is done.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        out = process(batch, batch_id) if process else batch
        if out is not None:
            out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_sink(spark: SparkSession, sink: str, schema: str | StructType) -> DataFrame:
    """Everything a sink holds; empty when no batch has been written yet."""
    from pyarrow import fs as pafs
    f, local = filesystem(sink)
    if f.get_file_info(local).type != pafs.FileType.Directory:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(sink))


def new_run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (sink, checkpoint) pair under the cluster's checkpoint folder."""
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"
