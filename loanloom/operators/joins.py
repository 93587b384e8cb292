"""Skew-aware joins that only broadcast data of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from loanloom.functions import exprs
from loanloom.operators.sizing import get_largest_input_bytes, get_shuffle_partitions
from loanloom.operators.skew import HotKeys

_BROADCAST_THRESHOLD_BYTES = 2**20

# Table sizes at which prefiltering before a shuffle pays off. The threshold is much lower for a selective filter.
_PREFILTER_THRESHOLD_BYTES = 2**30
_FEW_IDS_PREFILTER_THRESHOLD_BYTES = 2**22

# Maximum Bloom filter size in 64-bit words. With ten million ids the false positive rate is about 1 in 16.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_ID = 3


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    *,
    salt: str,
    how: str = "left",
) -> DataFrame:
    """Join the large ``rows`` DataFrame to ``lookup_df``, which has one or a few rows per key.

    Rows with a hot key are spread across all shuffle partitions by ``salt``, an expression that varies among
    them. Only the lookup rows for those keys are replicated for each salt value.
    """
    if not hot_keys:
        return rows.join(lookup_df, key, how)
    num_salts = f"IF({hot_keys.match([key])}, {get_shuffle_partitions(rows)}, 1)"
    salted_df = rows.selectExpr("*", f"pmod(hash({salt}), {num_salts}) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def filter_by_ids(
    rows: DataFrame,
    key: str,
    ids: DataFrame,
    hot_keys: HotKeys,
    is_selective: bool = False,
) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``, a single-column DataFrame that is cheap to read repeatedly.

    Rows with hot keys are never shuffled, so even exact duplicates, which salting cannot separate, stay distributed.
    They are semi-joined to a broadcast of the hot ids, which is bounded by the number of hot keys. A large table is
    prefiltered with a Bloom filter, so the remaining shuffle scales with the ids rather than the table.
    ``is_selective`` hints that the ids probably match a minority of the rows; it does not affect the result.
    """
    ids = ids.toDF(key)
    input_bytes = get_largest_input_bytes(rows)
    if input_bytes >= _PREFILTER_THRESHOLD_BYTES or (
        is_selective and input_bytes >= _FEW_IDS_PREFILTER_THRESHOLD_BYTES
    ):
        rows = maybe_among(rows, key, ids)
    if hot_keys:
        is_hot = hot_keys.match([key])
        hot_df = rows.join(broadcast(ids.filter(is_hot).distinct()), key, "left_semi")
        matched_df = (
            rows.filter(f"NOT {is_hot}").join(ids, key, "left_semi").union(hot_df)
        )
    else:
        matched_df = rows.join(ids, key, "left_semi")
    # Restore the column order: the join moves its key to the front, and column order breaks ties between versions.
    return matched_df.selectExpr(*rows.columns)


def maybe_among(
    rows: DataFrame, key: str, ids: DataFrame, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``ids``, plus a few false positives, without shuffling ``rows``.

    The ids are aggregated into a blocked Bloom filter. It has at most ``words`` rows of two numbers regardless of
    the number of ids, so it can always be broadcast. The ids must have the same data type as the key.
    """
    return _join_bloom_filter(rows, key, ids, words, "left_semi")


def surely_not_among(
    rows: DataFrame, key: str, ids: DataFrame, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows that the Bloom filter rejects: the complement of ``maybe_among``."""
    return _join_bloom_filter(rows, key, ids, words, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, key: str, ids: DataFrame, words: int, how: str
) -> DataFrame:
    word_index = f"pmod(xxhash64({key}), {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, pmod(hash({key}, {seed}), 64))"
        for seed in range(_BLOOM_BITS_PER_ID)
    )
    bloom_df = (
        ids.toDF(key)
        .groupBy(*exprs(f"{word_index} AS _word"))
        .agg(*exprs(f"bit_or({bitmask}) AS _bits"))
    )
    return rows.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits"),
        how,
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if none of its source tables exceeds 1 MiB; otherwise let Spark plan the join.

    ``lookup_df`` must have no more rows than its sources. Spark estimates a join's size as the product of its inputs,
    so without the hint it tends to shuffle a large table on a low-cardinality key when the lookup comes from a join.
    """
    return (
        broadcast(lookup_df)
        if get_largest_input_bytes(lookup_df) <= _BROADCAST_THRESHOLD_BYTES
        else lookup_df
    )
