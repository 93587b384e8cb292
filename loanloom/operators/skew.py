"""Detection of hot keys, which have too many rows for one task, so that scans and joins can split them.

Hot keys only affect partitioning. Results are the same regardless of which keys are marked as hot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from loanloom.operators.sizing import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.loanloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# After splitting this many of the largest keys per task, any remaining key has less than an eighth of the average
# rows per task.
_HOT_KEYS_PER_TASK = 8

_SAMPLED_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """Keys to split across tasks, stored as hashes to support any key type, including nulls."""

    hashes: frozenset[int] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(self.hashes | other.hashes)

    def match(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true for rows with a hot key and never evaluates to null."""
        return f"({_key_hash(keys)} IN ({', '.join(f'{value}L' for value in sorted(self.hashes))}))"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys have more than ``spark.loanloom.hotKeyRows`` rows.

    This reads the key columns once and shuffles only the sample. Even small files are sampled, since hot keys
    compress best. The number of tasks bounds both how many keys are returned and how large any other key can be.
    """
    threshold = hot_key_rows(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        df.selectExpr(f"{_key_hash(keys)} AS key_hash")
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys_df = counts_df.filter(f"count > {threshold * fraction}").orderBy(
        desc("count")
    )
    return HotKeys(
        frozenset(
            row.key_hash
            for row in hot_keys_df.take(_HOT_KEYS_PER_TASK * get_shuffle_partitions(df))
        )
    )


def hot_key_rows(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
