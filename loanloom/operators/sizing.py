"""Helpers for estimating input sizes and choosing partitioning."""

from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame

from loanloom.sources.files import resolve_hadoop_path

_MAX_FOOTERS = 8
_TARGET_FILE_BYTES = 2**27


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of ``df`` without running a job. Unknown sizes count as huge."""
    # PySpark has no API for the file size statistics that Spark has already collected.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def count_rows_from_footers(df: DataFrame) -> int | None:
    """Sum the footer row counts of the input files of ``df``. Return None unless they are a few Parquet files."""
    paths = (
        df.inputFiles()
        if get_largest_input_bytes(df) <= _MAX_FOOTERS * _TARGET_FILE_BYTES
        else []
    )
    spark = df.sparkSession
    if not 0 < len(paths) <= _MAX_FOOTERS or not all(
        path.endswith(".parquet") for path in paths
    ):
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    row_count = 0
    for path in paths:
        file = parquet.util.HadoopInputFile.fromPath(
            resolve_hadoop_path(spark, unquote(path))[1],
            spark._jsc.hadoopConfiguration(),
        )
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            row_count += reader.getRecordCount()
    return row_count


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_write(
    df: DataFrame, order_by: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Range-partition by ``order_by``, so that output files are evenly sized and their key ranges don't overlap."""
    return df.repartitionByRange(
        max(get_shuffle_partitions(df), min_partitions), *order_by
    )
