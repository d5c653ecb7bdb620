"""Start streaming jobs on a fixed trigger or once over all available input.

Every job writes with a checkpoint location, so a restart resumes at the
first unfinished micro-batch.  ``trigger=None`` processes everything
available and stops (backfills and tests); a duration such as
``"5 seconds"`` runs continuously on that interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.schemas import CHANGE_ENTRIES, LOG_PAYLOADS


def file_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None, spread: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest file first.

    ``pattern`` fits the names of the files; without a ``*`` it names a table in
    ``folder``, which is one file or a folder of files.
    ``spread`` repartitions each micro-batch over that many tasks before any
    parsing; use it when a trigger picks up a few large, unsplittable files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "*" in pattern:
        stream = reader.option("pathGlobFilter", pattern).parquet(folder)
    else:
        # A file stream can't start from a single file, but braces make its name a pattern.
        stream = reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")
    return stream.repartition(spread) if spread else stream


def landed_logs(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None, spread: int | None = None) -> DataFrame:
    return file_stream(spark, folder, LOG_PAYLOADS, pattern, max_files_per_trigger, spread)


def change_log(spark: SparkSession, folder: str, pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None, spread: int | None = None) -> DataFrame:
    return file_stream(spark, folder, CHANGE_ENTRIES, pattern, max_files_per_trigger, spread)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``trigger=None`` means once over available input."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_on_interval(writer: DataStreamWriter, checkpoint: str, trigger: str, name: str | None = None) -> None:
    """Run ``writer`` every ``trigger`` until all input of this moment is processed, then stop it.

    Raises if the query failed; the next run goes on from the checkpoint.
    """
    query = start(writer, checkpoint, trigger, name)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_until_done(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process all available input, then stop; raises if the query failed."""
    query = start(writer, checkpoint, None, name)
    query.awaitTermination()
    return query
