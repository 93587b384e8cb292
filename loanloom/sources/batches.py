"""Crash-safe tables that are updated in numbered batches.

Each batch is written to its own directory and is committed only once its commit marker (``receipt``) exists. Data
files are immutable, so writes don't affect readers, and replaying a committed batch is a no-op. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.dedupe import get_latest_per_key
from loanloom.operators.joins import filter_by_ids
from loanloom.operators.lineage import materialize
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.skew import find_hot_keys
from loanloom.sources import files
from loanloom.sources.tables import Layout, Table

_BATCH_DIR_PREFIX = "batch_no="
_BUCKET_COLUMN = "bucket_no"


class BatchLog:
    """An append-only table. Read as plain Parquet, it is partitioned by ``batch_no`` and then by its layout."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout

    def receipt(self, batch_no: int) -> dict | None:
        """Return a batch's commit metadata, or None if the batch is not committed."""
        return self._batch(batch_no).receipt()

    def finished(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order, optionally only those below ``before``."""
        batches = self._started()
        # ``append`` guarantees that only the last batch can be uncommitted.
        if batches and self.receipt(batches[-1]) is None:
            batches.pop()
        return [batch_no for batch_no in batches if before is None or batch_no < before]

    def append(self, batch_no: int, df: DataFrame, **metadata) -> None:
        """Append a batch unless it is already committed, overwriting partial output from an earlier attempt."""
        if self.receipt(batch_no):
            return
        last_batch = max(self._started(), default=batch_no)
        if last_batch > batch_no:
            raise ValueError(
                f"batch {batch_no} is older than batch {last_batch} of {self.path}"
            )
        if last_batch < batch_no and self.receipt(last_batch) is None:
            raise ValueError(
                f"batch {last_batch} of {self.path} is unfinished; repeat it before batch {batch_no}"
            )
        self._batch(batch_no).write(df, **metadata)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches, including the ``batch_no`` column."""
        batches = self.finished() if batches is None else batches
        if not batches:
            raise FileNotFoundError(f"no finished batch at {self.path}")
        return self.read_folders(
            [self.folder(batch_no) for batch_no in batches], like=batches[-1]
        )

    def read_folders(self, paths: Sequence[str], like: int) -> DataFrame:
        """Read the given directories of committed batches, using the schema of batch number ``like``."""
        schema = StructType.fromJson(self.receipt(like)["schema"]).add(
            "batch_no", "integer"
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's directory."""
        return f"{self.path}/{_BATCH_DIR_PREFIX}{batch_no}"

    def _batch(self, batch_no: int) -> Table:
        return Table(self.spark, self.folder(batch_no), self.layout)

    def _started(self) -> list[int]:
        names = files.list_dir(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_BATCH_DIR_PREFIX))
            for name in names
            if name.startswith(_BATCH_DIR_PREFIX)
        )


class BucketedLog:
    """A log that is hash-bucketed by ``bucket_key``, so that readers can prune buckets.

    A batch adds one segment to each bucket it writes to. A bucket that reaches ``compact_every`` segments is compacted
    with the next batch, independently of the others. Each commit marker lists the older segments still in use.

    Args:
        buckets: Number of buckets, fixed by the first batch. Defaults to the session's shuffle partition count.
        sort_by: Columns to sort files by, so that readers can use file statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_key: str,
        compact_every: int = 16,
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.log = BatchLog(spark, path, Layout(by_bucket=_BUCKET_COLUMN))
        self.group = bucket_key
        self.compact_every = compact_every
        self._buckets = buckets
        self._sort_by = sort_by

    def pieces(self, before: int | None = None) -> dict[int, list[int]]:
        """Map each bucket to the batch numbers of its active segments, optionally as of just ``before`` a batch."""
        if not (batches := self.log.finished(before)):
            return {}
        segments = {
            int(bucket): older
            for bucket, older in self.log.receipt(batches[-1])["older_pieces"].items()
        }
        for name in files.list_dir(self.log.spark, self.log.folder(batches[-1])):
            if name.startswith(f"{_BUCKET_COLUMN}="):
                segments.setdefault(int(name.split("=")[1]), []).append(batches[-1])
        return segments

    def read(
        self,
        before: int | None = None,
        within: DataFrame | None = None,
        condition: str = "true",
    ) -> DataFrame:
        """Read rows matching ``condition`` with their ``batch_no``, optionally only for bucket keys in ``within``."""
        if not (batches := self.log.finished(before)):
            raise FileNotFoundError(f"no finished batch at {self.log.path}")
        segments = self.pieces(before)
        if within is None:
            return self._read_pieces(segments, batches[-1]).filter(condition)
        target_buckets = (
            within.selectExpr(self._bucket(self.log.receipt(batches[-1])["buckets"]))
            .distinct()
            .collect()
        )
        df = self._read_pieces(
            {bucket: segments.get(bucket, []) for (bucket,) in target_buckets},
            batches[-1],
        ).filter(condition)
        return filter_by_ids(df, self.group, within, find_hot_keys(df, [self.group]))

    def append(
        self,
        batch_no: int,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        **metadata,
    ) -> None:
        """Append a batch unless it is already committed. ``compact`` may drop rows from buckets being compacted."""
        batches = self.log.finished(batch_no)
        segments = self.pieces(batch_no)
        buckets = (
            self.log.receipt(batches[-1])["buckets"]
            if batches
            else self._buckets or get_shuffle_partitions(df)
        )
        if to_compact := {
            bucket: older
            for bucket, older in segments.items()
            if len(older) >= self.compact_every
        }:
            # Materialize first, because a streaming micro-batch may be consumed only once.
            df = materialize(df.selectExpr("*", f"{batch_no} AS batch_no"), "batch")
            needs_compaction = (
                f"{self._bucket(buckets)} IN ({', '.join(map(str, to_compact))})"
            )
            compacted = compact(
                self._read_pieces(to_compact, batches[-1]).unionByName(
                    df.filter(needs_compaction)
                )
            )
            df = (
                df.filter(f"NOT {needs_compaction}")
                .drop("batch_no")
                .unionByName(compacted.drop("batch_no"))
            )
        bucketed = _repartition_by_bucket(
            df.selectExpr("*", f"{self._bucket(buckets)} AS {_BUCKET_COLUMN}")
        )
        retained_segments = {
            bucket: older
            for bucket, older in segments.items()
            if bucket not in to_compact
        }
        sorted_df = bucketed.sortWithinPartitions(
            _BUCKET_COLUMN, *self._sort_by, self.group
        )
        self.log.append(
            batch_no,
            sorted_df,
            buckets=buckets,
            older_pieces=retained_segments,
            **metadata,
        )

    def _bucket(self, buckets: int) -> str:
        return f"CAST(pmod(xxhash64({self.group}), {buckets}) AS INT)"

    def _read_pieces(self, segments: dict[int, list[int]], like: int) -> DataFrame:
        paths = [
            f"{self.log.folder(batch_no)}/{_BUCKET_COLUMN}={bucket}"
            for bucket in segments
            for batch_no in segments[bucket]
        ]
        return self.log.read_folders(paths, like).drop(_BUCKET_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, whose write cost scales with changed rows rather than table size.

    A batch stores only upserts and tombstones, and reads take each key's row from the latest batch. Rows are stored
    in a ``BucketedLog`` bucketed by the first key column, whose compaction bounds how much a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
        buckets: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.entries = BucketedLog(spark, path, keys[0], compact_every, buckets)
        self.log = self.entries.log

    def read(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of just ``before`` a batch.

        ``within`` holds values of the first key column to filter on before rows are merged.
        """
        entries = self.entries.read(before, within)
        needs_merge = any(
            len(segments) > 1 for segments in self.entries.pieces(before).values()
        )
        return (self._latest(entries) if needs_merge else entries).drop(
            "_is_removed", "batch_no"
        )

    def upsert(self, batch_no: int, df: DataFrame, **metadata) -> None:
        """Insert or replace the rows of ``df`` by key."""
        self._commit(batch_no, df.selectExpr("*", "false AS _is_removed"), metadata)

    def replace(
        self, batch_no: int, df: DataFrame, within: DataFrame, **metadata
    ) -> None:
        """Replace the rows whose first key column is in ``within`` with ``df``, writing only the changes."""
        if not self.log.finished(batch_no):
            self.upsert(batch_no, df, **metadata)
            return
        key_expr = f"struct({', '.join(self.keys)}) AS key"
        new_df = df.selectExpr(key_expr, "struct(*) AS new")
        old_df = self.read(batch_no, within).selectExpr(
            key_expr, f"struct({', '.join(df.columns)}) AS old"
        )
        changes = new_df.join(old_df, "key", "full").filter("NOT new <=> old")
        entries = changes.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS _is_removed"
        )
        self._commit(batch_no, entries.selectExpr("row.*", "_is_removed"), metadata)

    def superseded_batches(self) -> list[int]:
        """Return the batches that the current state no longer references. Deletion is left to a retention policy."""
        in_use = {
            batch_no
            for segments in self.entries.pieces().values()
            for batch_no in segments
        }
        return [
            batch_no for batch_no in self.log.finished()[:-1] if batch_no not in in_use
        ]

    def _commit(self, batch_no: int, entries: DataFrame, metadata: dict) -> None:
        self.entries.append(batch_no, entries, self._latest, **metadata)

    def _latest(self, entries: DataFrame) -> DataFrame:
        return get_latest_per_key(entries, self.keys, ["batch_no"]).filter(
            "NOT _is_removed"
        )


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket to prevent every task from writing a file to every bucket.

    The rebalance hint also splits skewed buckets, but Spark ignores it without AQE, as in stateful streaming.
    """
    is_adaptive = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        df.hint("rebalance", _BUCKET_COLUMN)
        if is_adaptive
        else df.repartition(_BUCKET_COLUMN)
    )
