"""Validate or ingest files as they arrive, surviving restarts.

Both jobs read a watched folder with a Structured Streaming file source and
keep their progress in a checkpoint folder (which files were taken in
which batch). Each micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a crash
rewrites the same rows instead of adding them again: every file is
processed once, none lost or repeated. Valid rows and rejects go to
separate sinks.

Run them with ``available_now=True`` to process what is there and stop (a
scheduled job), or without it for a continuously running query.
``max_files_per_trigger`` bounds the files per micro-batch (default: all
files available).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions import json_fields as J
from conflux.functions import validation as V
from conflux.functions.once import with_column_once

VALIDATION_COLUMNS = ["record_id", "valid", "errors", *V.EMPLOYEE.field_names]


def _batch_writer(check, split, valid_path: str, rejects_path: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark import StorageLevel

        # The checked rows feed two sinks; keep them (memory, then disk) instead of checking them twice.
        checked = check(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split(checked)
            good.write.format(fmt).mode("overwrite").save(f"{valid_path}/batch_id={batch_id}")
            bad.write.format(fmt).mode("overwrite").save(f"{rejects_path}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return write


def _run(query_builder, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def validate_employee_feed(spark: SparkSession, watch_dir: str, schema, valid_path: str, rejects_path: str,
                           checkpoint: str, *, available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None):
    """Validate HR export files (Parquet) as they arrive; valid rows and rejects to separate folders.

    Rejects keep their raw values (``raw_<field>``) next to the errors.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(watch_dir)

    from conflux.workloads.hr import split_validated

    def check(batch: DataFrame) -> DataFrame:
        return V.check(batch, V.EMPLOYEE, keep=["record_id", "file_id", "line_no"], raw_prefix="raw_")

    return _run(stream.writeStream.foreachBatch(_batch_writer(check, split_validated, valid_path, rejects_path)),
                checkpoint, available_now, processing_time)


def read_validated(spark: SparkSession, valid_path: str, rejects_path: str) -> DataFrame:
    """Every row the feed validated, from both sinks, with the validation columns."""
    good = spark.read.parquet(valid_path).select(*VALIDATION_COLUMNS)
    bad = spark.read.parquet(rejects_path).select(*VALIDATION_COLUMNS)
    return good.unionByName(bad)


# File id of a change file named <file_id>.<extension>.
FILE_ID_PATTERN = r"/([0-9]+)[.][^/]*$"

INGEST_COLUMNS = ["file_id", "line_no", "customer_id", "updated_at", "balance", "raw"]


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each whole-file row: file_id from the name, line_no from 1, raw text."""
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), FILE_ID_PATTERN, 1).cast("bigint").alias("file_id"),
        F.posexplode(F.split(text, "\n")).alias("pos", "raw"),
    ).select("file_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "raw")


def ingest_customer_changes(spark: SparkSession, watch_dir: str, loaded_path: str, rejects_path: str,
                            checkpoint: str, *, available_now: bool = True, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None):
    """Ingest API change files (JSON Lines) as they arrive; unparseable lines to the reject sink.

    Each file is read whole (one row per file, change files are small) so
    that its lines keep their numbers.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(watch_dir).select("value", "_metadata")

    def check(batch: DataFrame) -> DataFrame:
        return with_column_once(file_lines(batch), "__v", J.parse_line(F.col("raw")))

    def split(lines: DataFrame):
        from conflux.workloads.crm import api_customer_id

        ok = J.is_object(F.col("__v"))
        v = F.col("__v")
        good = lines.filter(ok).select(
            "file_id", "line_no",
            api_customer_id(v).alias("customer_id"),
            J.iso_to_utc(J.get(v, "$.updated_at", "string")).alias("updated_at"),
            J.get(v, "$.balance", "decimal(18,2)").alias("balance"),
            "raw",
        )
        bad = lines.filter(~ok).select("file_id", "line_no", "raw")
        return good, bad

    return _run(stream.writeStream.foreachBatch(_batch_writer(check, split, loaded_path, rejects_path)),
                checkpoint, available_now, processing_time)


def read_ingested(spark: SparkSession, loaded_path: str) -> DataFrame:
    """Every line the ingest stream loaded, with its columns."""
    return spark.read.parquet(loaded_path).select(*INGEST_COLUMNS)
