"""Batch and streaming file readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.spec import TableSpec


def table_path(base_dir: str, spec: TableSpec) -> str:
    """Return the path of a plain Parquet table under `base_dir`."""
    return f"{base_dir}/{spec.name}.parquet"


def read_table(
    spark: SparkSession, spec: TableSpec, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file, directory or glob using the table's schema."""
    return spark.read.schema(spec.ddl).format(file_format).load(path)


def stream_table(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new files from a file path, directory or glob, oldest first."""
    reader = spark.readStream.schema(spec.ddl).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob matching only that file.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")
