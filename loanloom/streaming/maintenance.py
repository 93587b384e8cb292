"""Strategies for incrementally maintaining a table from a stream."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.functions import exprs, literal
from loanloom.operators.lineage import materialize, scratch_scope
from loanloom.session import unless_set
from loanloom.sources.batches import BucketedLog, KeyedTable

# Maps each stream name to its DataFrame and grouping key column.
Streams = Mapping[str, tuple[DataFrame, str]]

# Takes each stream's rows for the affected groups (duplicates included) and the group ids. Returns their output rows.
Recompute = Callable[[dict[str, DataFrame], DataFrame], DataFrame]

# State grows with the data, so keep it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and the ``table`` that it maintains. Restarting it resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    table: KeyedTable

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream, with a trigger such as ``processingTime="5 minutes"``."""
        with unless_set(self.spark, _STATE_SETTINGS):
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()


def maintain_aggregate(
    aggregate: DataFrame, job_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Maintain the result of a streaming aggregation by ``keys``.

    Spark's state store holds the running aggregates, and each micro-batch upserts only the updated keys.
    """
    spark = aggregate.sparkSession
    table = KeyedTable(spark, f"{job_dir}/table", keys)

    @scratch_scope(spark)
    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if table.log.receipt(batch_id):
            # This batch is already written, but the state store commits only if the batch is consumed.
            updates.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_id, updates)

    return StreamJob(
        spark,
        _create_stream_writer(aggregate, job_dir, write_batch).outputMode("update"),
        table,
    )


def maintain_totals(
    events: DataFrame, job_dir: str, keys: Sequence[str], sums: Mapping[str, str]
) -> StreamJob:
    """Maintain ``sums`` by ``keys`` over an event stream, deduplicating identical rows across all batches.

    ``dropDuplicates`` would shuffle every copy of an event to one task. An aggregation combines them map-side first,
    and its state identifies new events: only a new event has the same first and last batch timestamp.
    """
    spark = events.sparkSession
    table = KeyedTable(spark, f"{job_dir}/table", keys)
    grouped_events = events.selectExpr(
        "*", "current_timestamp() AS batch_time"
    ).groupBy(*events.columns)
    distinct_events = grouped_events.agg(
        *exprs("min(batch_time) = max(batch_time) AS is_new")
    )

    @scratch_scope(spark)
    def write_batch(updates: DataFrame, batch_id: int) -> None:
        deltas = (
            updates.filter("is_new")
            .groupBy(*keys)
            .agg(
                *exprs(
                    *(
                        f"sum({expression}) AS {name}"
                        for name, expression in sums.items()
                    )
                )
            )
        )
        # Consume the batch even if it is already written, or the state store won't commit it.
        totals = deltas = materialize(deltas, "added")
        if table.log.finished(batch_id):
            previous = table.read(batch_id, within=deltas.select(keys[0])).join(
                deltas, list(keys), "left_semi"
            )
            totals = (
                deltas.unionByName(previous)
                .groupBy(*keys)
                .agg(*exprs(*(f"sum({name}) AS {name}" for name in sums)))
            )
        table.upsert(batch_id, totals)

    return StreamJob(
        spark,
        _create_stream_writer(distinct_events, job_dir, write_batch).outputMode(
            "update"
        ),
        table,
    )


def maintain_recomputed_groups(
    streams: Streams, recompute: Recompute, job_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Maintain a table in which one late-arriving row can change many rows of its group, such as a loan or a customer.

    Every incoming row is appended to a history log. The groups affected by a micro-batch are recomputed from their
    full history with regular batch code, and only the changes are written. A group never has to fit into a single
    state value, and the batch code can handle skew as usual. The history and the table are bucketed by group, so a
    micro-batch reads only the buckets of its affected groups.

    Args:
        keys: The table's primary key columns. The first is the grouping key.
    """
    history = _StreamHistory(streams, keys[0], f"{job_dir}/history")
    table = KeyedTable(history.spark, f"{job_dir}/table", keys)

    @scratch_scope(history.spark)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        group_ids = history.add(materialize(batch, "batch"), batch_id)
        table.replace(
            batch_id, recompute(history.of(group_ids), group_ids), within=group_ids
        )

    return StreamJob(
        history.spark,
        _create_stream_writer(history.arrivals, job_dir, write_batch),
        table,
    )


def maintain_interval_matches(
    streams: Streams,
    recompute: Recompute,
    job_dir: str,
    key: str,
    time_col: str,
    interval: timedelta,
) -> StreamJob:
    """Maintain one row per ``key`` that joins an event to the events that follow it within ``interval``.

    Works like ``maintain_recomputed_groups``, but a row cannot affect an event more than ``interval`` older. Each
    micro-batch reads the history only that far back from its earliest row, and Parquet statistics prune the rest.
    Unlike a watermark, this drops no data: a very late row just extends the lookback of its batch.

    Args:
        time_col: The event-time column, present in every stream.
    """
    # Spark can skip Parquet row groups on DATE filters, but not on TIMESTAMP_NTZ filters.
    history = _StreamHistory(
        streams,
        key,
        f"{job_dir}/history",
        shared_columns={"day": f"CAST({time_col} AS DATE)"},
    )
    lookback_days = math.ceil(interval / timedelta(days=1))
    table = KeyedTable(history.spark, f"{job_dir}/table", [key])

    @scratch_scope(history.spark)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "batch")
        group_ids = history.add(batch, batch_id)
        first_day = batch.selectExpr("min(day)").first()[0]
        lookback_filter = f"day >= date_sub({literal(first_day)}, {lookback_days})"
        table.upsert(
            batch_id, recompute(history.of(group_ids, lookback_filter), group_ids)
        )

    return StreamJob(
        history.spark,
        _create_stream_writer(history.arrivals, job_dir, write_batch),
        table,
    )


class _StreamHistory:
    """Unions several streams into ``arrivals`` and keeps a log of all rows received."""

    def __init__(
        self,
        streams: Streams,
        group_key: str,
        path: str,
        shared_columns: Mapping[str, str] | None = None,
    ) -> None:
        shared_exprs = [
            f"{expression} AS {name}"
            for name, expression in (shared_columns or {}).items()
        ]
        tagged_streams = (
            df.selectExpr(
                f"{column} AS {group_key}", *shared_exprs, f"struct(*) AS {name}"
            )
            for name, (df, column) in streams.items()
        )
        self.arrivals = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )
        self.spark = self.arrivals.sparkSession
        self.names = list(streams)
        self.group = group_key
        self.log = BucketedLog(
            self.spark, path, group_key, sort_by=list(shared_columns or ())
        )

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append a materialized batch to the log and return its group ids. Compaction deduplicates redelivered rows."""
        self.log.append(
            batch_id, batch, compact=lambda entries: entries.drop("batch_no").distinct()
        )
        return materialize(batch.select(self.group).distinct(), "groups")

    def of(self, group_ids: DataFrame, condition: str = "true") -> dict[str, DataFrame]:
        """Return each stream's logged rows for ``group_ids``, filtered by ``condition``."""
        entries = materialize(
            self.log.read(within=group_ids, condition=condition), "history"
        )
        return {
            name: entries.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in self.names
        }


def _create_stream_writer(
    stream: DataFrame, job_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    # The table uses the checkpoint's batch ids, so the two must be kept or deleted together.
    return stream.writeStream.option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    ).foreachBatch(write_batch)
