"""Shared helpers for keying documents, materializing intermediate results and joining annotations to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from loanloom.operators.joins import maybe_among, surely_not_among
from loanloom.operators.lineage import materialize
from loanloom.session import unless_set

# Non-null composite key that identifies and orders documents: the document id and a hash of the text.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"

_NULL_ID_SENTINEL = 2**63 - 1

_STEP_SETTINGS = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage with skew join optimization and shuffle file cleanup enabled by default."""
    with unless_set(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, label)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the document key, ``text`` and any ``extra_cols``."""
    key_cols = (column.alias(name) for name, column in zip(KEY, _key_columns()))
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def annotate(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must be unique per key, onto ``docs``. Unmatched rows get nulls."""
    keyed_docs, key_cols = _with_temp_key(docs)
    added_cols = [name for name in annotations.columns if name not in KEY]
    return (
        keyed_docs.drop(*added_cols)
        .join(
            annotations.withColumnsRenamed(dict(zip(KEY, key_cols))), key_cols, "left"
        )
        .drop(*key_cols)
    )


def annotate_sparse(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Like ``annotate``, for materialized ``annotations`` on a minority of documents. Avoids shuffling the rest."""

    def join_annotations(candidates: DataFrame, key_cols: list[str]) -> DataFrame:
        # Use a shuffle hash join, since a sort-merge join would sort the texts.
        return candidates.join(
            annotations.withColumnsRenamed(dict(zip(KEY, key_cols))).hint(
                "shuffle_hash"
            ),
            key_cols,
            "left",
        )

    return _apply_to_bloom_matches(
        docs.drop(*(name for name in annotations.columns if name not in KEY)),
        annotations,
        join_annotations,
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``keys``."""
    return _apply_to_bloom_matches(
        docs,
        keys,
        lambda candidates, key_cols: candidates.join(
            keys.select(*KEY).toDF(*key_cols), key_cols, "left_anti"
        ),
    )


def exclude_and_deduplicate(
    docs: DataFrame, excluded_keys: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Like ``exclude_keys``, but also keep only one row per key in ``duplicate_keys``, chosen by row hash."""

    def filter_candidates(candidates: DataFrame, key_cols: list[str]) -> DataFrame:
        rank_col = temp_column_name(docs, "place")
        ranked = candidates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(_row_hash(docs))),
        )
        return (
            ranked.filter(col(rank_col) == 1)
            .drop(rank_col)
            .join(excluded_keys.select(*KEY).toDF(*key_cols), key_cols, "left_anti")
        )

    return _apply_to_bloom_matches(
        docs,
        excluded_keys.select(*KEY).union(duplicate_keys.select(*KEY)),
        filter_candidates,
    )


def temp_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def _apply_to_bloom_matches(
    docs: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows that match a bounded-size Bloom filter built from ``keys``.

    All other rows pass through without a shuffle, with nulls in any columns that ``transform`` adds.
    """
    keyed_docs, key_cols = _with_temp_key(docs)
    candidates, unmatched = (
        filter_fn(keyed_docs, key_cols[1], keys.select(KEY[1]))
        for filter_fn in (maybe_among, surely_not_among)
    )
    transformed = transform(candidates, key_cols).drop(*key_cols)
    null_cols = (
        lit(None).alias(name) for name in transformed.columns[len(docs.columns) :]
    )
    return unmatched.drop(*key_cols).select("*", *null_cols).union(transformed)


def _key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
        xxhash64(text_or_empty()),
    ]


def _with_temp_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_cols = [temp_column_name(docs, name) for name in KEY]
    return docs.withColumns(dict(zip(key_cols, _key_columns()))), key_cols


def _row_hash(docs: DataFrame) -> Column:
    non_text_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns
    )
    return xxhash64(struct(*non_text_cols).cast("string"))
