"""Reading tables, seeds and lake folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """A path pattern for streams of the Parquet table ``name``, be it one file or a folder of files.

    The braces make it a pattern; a stream refuses the plain path of one file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_seed(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "csv"
) -> DataFrame:
    """A seed file with a header (CSV, a leading BOM skipped) or a Parquet seed."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=schema, encoding="UTF-8")
    return spark.read.format(fmt).schema(schema).load(path)


def read_lake(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A lake folder partitioned by month, day and hour, with a fixed schema.

    A folder written by a streaming file sink is read through its commit
    log, so files of unfinished micro-batches are never seen.
    """
    return spark.read.schema(schema).parquet(path)


def file_inventory(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """The data files under a folder: path, size in bytes, modification time,
    and any partition columns found in the folder names.  Contents are not
    read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(path)
    )
    return files.drop("content")
