"""Raw log files as streams: JSON records, flow-log text lines, evolving appends.

Each reader takes a declared schema (variable subtrees declared as strings
arrive as JSON text), reads only files not yet recorded in its checkpoint,
and adds the source file and ingest time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ingest_json(
    spark: SparkSession,
    path: str,
    schema,
    *,
    glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Stream JSON (optionally gzipped) log files under ``path``.

    ``recursive`` reads nested folders without partition discovery, which
    keeps repeated folder names such as ``m=`` from becoming columns.
    Adds ``_source_file`` and ``_ingested_at``.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return with_provenance(reader.json(path))


def ingest_flow_text(spark: SparkSession, path: str, *, glob: str | None = None) -> DataFrame:
    """Stream flow-log text files as ``line`` rows with provenance (split them with
    :func:`tidewatch.operators.cloud.split_flow_lines`)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = with_provenance(reader.text(path).withColumnRenamed("value", "line"))
    return lines.select(
        F.xxhash64("_source_file", "line").alias("line_id"),
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("landed_at"),
        "line",
    )


def with_provenance(df: DataFrame) -> DataFrame:
    return df.withColumn("_source_file", F.col("_metadata.file_path")).withColumn(
        "_ingested_at", F.current_timestamp()
    )


def unwrap_records(files: DataFrame, field: str = "Records") -> DataFrame:
    """One row per element of a file's ``Records`` (or ``records``) array.

    Provenance columns are kept beside the record's fields.
    """
    keep = [c for c in ("_source_file", "_ingested_at") if c in files.columns]
    return files.select(*keep, F.explode(field).alias("_r")).select(*keep, "_r.*")


def ingest_audit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream exported audit records of any shape as ``record`` (variant) with provenance.

    A line holds one record, or an object whose ``Records`` or ``records``
    array has them; both give one row per record with all of its fields, new
    ones included.  Blank lines give no rows, and a line that is no JSON gives
    one row with a null record.
    """
    lines = with_provenance(spark.readStream.option("recursiveFileLookup", "true").text(path))
    whole = lines.filter(F.trim("value") != "").withColumn("_whole", F.try_parse_json("value"))
    wrapped = [F.try_variant_get("_whole", f"$.{field}", "array<variant>") for field in ("Records", "records")]
    records = F.coalesce(*wrapped, F.array("_whole"))
    return whole.select("_source_file", "_ingested_at", F.explode(records).alias("record"))


def append_evolving(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler appending micro-batches whose columns may grow.

    Each batch lands once under its own ``batch=<id>`` folder (a replay of a
    committed batch writes nothing); readers merge the schemas
    (:func:`read_evolving`).
    """
    from ..streaming.versions import write_batch_once

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, target, batch_id)

    return write


def read_evolving(spark: SparkSession, target: str) -> DataFrame:
    """Read a table written by :func:`append_evolving`, later columns null in older batches."""
    from ..streaming.versions import batch_paths

    return spark.read.option("mergeSchema", "true").parquet(*batch_paths(spark, target))


def append_new_json(target: str, columns: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler landing the JSON files that a batch of :func:`new_files` names, with all their fields.

    ``columns`` are typed as declared and always there; other fields are taken as found, plain values as text, and
    become columns of the table when they first appear.  Adds ``source_file`` and ``ingested_at``.
    """
    append = append_evolving(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = [row.path for row in batch.select("path").collect()]
        reader = spark.read.option("primitivesAsString", "true")
        declared = spark.createDataFrame([], columns).schema
        found = [f for f in reader.json(files).schema if f.name not in declared.names] if files else []
        if files:
            records = reader.schema(StructType([*declared, *found])).json(files)
            append(records.withColumns({"source_file": F.col("_metadata.file_path"), "ingested_at": F.current_timestamp()}), batch_id)

    return write


def new_files(spark: SparkSession, path: str, files_a_batch: int = 1000) -> DataFrame:
    """Stream the names of files under ``path``, a bounded number in each batch, without their content."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_a_batch)
    return reader.load(path).select("path")
