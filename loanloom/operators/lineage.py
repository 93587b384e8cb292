"""Lineage truncation that survives executor loss."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import new_scratch_path
from loanloom.sources import files

# A Spark local property, so that concurrent jobs inherit it.
_SCOPE_PROPERTY = "loanloom.scratchScope"


def materialize(
    rows: DataFrame, label: str = "step", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss, supports column pruning, and gives the optimizer its actual
    size. Each call uses a new directory, deleted when the application or the enclosing ``scratch_scope`` ends.
    """
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = (
        f"{scope_dir}/{label}-{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, f"scratch-{label}")
    )
    rows.write.options(**files.PARQUET_OPTIONS).partitionBy(list(partition_by)).parquet(
        path
    )
    if not scope_dir:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_copy(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize a large intermediate result for the ``with`` block only, and delete it on exit.

    Other DataFrames materialized inside the block outlive it.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, f"scratch-{label}")
    try:
        rows.write.options(**files.PARQUET_OPTIONS, **(options or {})).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit, as a streaming job must after every micro-batch."""
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scratch")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)
