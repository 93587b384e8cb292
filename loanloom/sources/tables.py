"""Parquet tables that are partitioned by date, clustered by lookup key, and committed with a manifest."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions import exprs, literal, month_start
from loanloom.operators.joins import filter_by_ids
from loanloom.operators.sizing import repartition_for_write
from loanloom.operators.skew import HotKeys
from loanloom.session import unless_set
from loanloom.sources import files
from loanloom.sources.swaps import ROOT_ENTRY, DirectorySwap

MANIFEST_FILE = "_receipt.json"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering.

    Attributes:
        by_day: Date column for daily partitioning.
        by_month: Date column for monthly partitioning.
        cluster_by: Columns used to split a partition into sorted files, so that a lookup opens only one file.
            Together with the partition column they should form a unique key, so a hot key can span several files.
        by_bucket: Integer partition column for a table that isn't partitioned by date.
    """

    by_day: str | None = None
    by_month: str | None = None
    cluster_by: tuple[str, ...] = ()
    by_bucket: str | None = None

    @property
    def partition(self) -> str | None:
        """Name of the partition column: ``due_month`` for a table partitioned by month of ``due_date``."""
        return (
            f"{self.by_month.removesuffix('_date')}_month"
            if self.by_month
            else self.by_day or self.by_bucket
        )

    @property
    def partition_start(self) -> str | None:
        """SQL expression for the start date of a row's partition."""
        return month_start(self.by_month) if self.by_month else self.by_day

    def stored_columns(self, schema: StructType) -> str:
        """Return ``schema`` as DDL, plus any month column, which partition discovery can't find in an empty table."""
        return (
            f"{schema.toDDL()}, {self.partition} DATE"
            if self.by_month
            else schema.toDDL()
        )

    def folder(self, start_date: date | None) -> str:
        """Return the directory name of the partition that begins on ``start_date``."""
        return f"{self.partition}={start_date or _NULL_PARTITION}"

    def starts(self, names: Iterable[str]) -> list[date | None]:
        """Parse start dates from partition directory names, ignoring other entries."""
        values = (
            name.split("=")[1]
            for name in names
            if name.startswith(f"{self.partition}=")
        )
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def is_among(self, start_dates: Iterable[date | None]) -> str:
        """Build a predicate that selects the given partitions and never evaluates to null."""
        start_dates = set(start_dates)
        date_literals = ", ".join(map(literal, sorted(start_dates - {None}))) or "NULL"
        return f"IF({self.partition} IS NULL, {None in start_dates}, coalesce({self.partition} IN ({date_literals}), false))"

    def writer(self, df: DataFrame, is_repartitioned: bool = False) -> DataFrameWriter:
        """Return a writer for this layout. Set ``is_repartitioned`` if ``df`` is already range-partitioned."""
        if self.by_month:
            df = df.selectExpr("*", f"{self.partition_start} AS {self.partition}")
        partition_cols = [self.partition] if self.partition else []
        if self.cluster_by:
            sort_cols = [*partition_cols, *self.cluster_by]
            df = (
                df if is_repartitioned else repartition_for_write(df, sort_cols)
            ).sortWithinPartitions(*sort_cols)
        return df.write.options(**files.PARQUET_OPTIONS).partitionBy(partition_cols)


class Table:
    """A directory of Parquet files that any Parquet reader can open.

    A manifest with the schema is written after the data. A directory without one is an incomplete write and is never
    read. Every change is staged and then swapped in, so readers see the previous version if a write is interrupted.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout

    def receipt(self) -> dict | None:
        """Return the manifest (schema and metadata) of the last committed write, or None if there is none."""
        return files.read_json(self.spark, self._swap().last_good(MANIFEST_FILE))

    def write(self, df: DataFrame, is_repartitioned: bool = False, **metadata) -> None:
        """Overwrite the table and store ``metadata`` in its manifest."""
        swap = self._swap()
        swap.roll_back()
        target = swap.new_draft() if files.exists(self.spark, self.path) else self.path
        self.layout.writer(df, is_repartitioned).parquet(target)
        files.write_json(
            self.spark,
            f"{target}/{MANIFEST_FILE}",
            {**metadata, "schema": df.schema.jsonValue()},
        )
        if target != self.path:
            swap.publish(target)

    def read(self) -> DataFrame:
        """Read the whole table with the columns of the DataFrame that was written."""
        return self._read_where("true")

    def read_period(self, first_day: date, last_day: date) -> DataFrame:
        """Read the rows dated ``first_day`` to ``last_day`` inclusive, pruning other partitions."""
        layout = self.layout
        first_partition = first_day.replace(day=1) if layout.by_month else first_day
        return self._read_where(
            f"{layout.partition} BETWEEN {literal(first_partition)} AND {literal(last_day)} "
            f"AND {layout.by_month or layout.by_day} BETWEEN {literal(first_day)} AND {literal(last_day)}"
        )

    def read_partitions(self, start_dates: Iterable[date | None]) -> DataFrame:
        """Read the partitions that begin on ``start_dates``."""
        return self._read_where(self.layout.is_among(start_dates))

    def partitions(self) -> list[date | None]:
        """List the start date of each partition."""
        return self.layout.starts(files.list_dir(self.spark, self._swap().last_good()))

    def replace_partitions(
        self,
        df: DataFrame,
        start_dates: Iterable[date | None],
        is_repartitioned: bool = False,
        **metadata,
    ) -> None:
        """Overwrite the given partitions with ``df`` and add ``metadata`` to the manifest in a single commit."""
        if self._schema().names != df.columns:
            raise ValueError(
                f"the columns {df.columns} are not those of the table at {self.path}"
            )
        staging_path = self._swap().new_draft()
        partition_dirs = set(map(self.layout.folder, start_dates))
        if partition_dirs:
            self.layout.writer(df, is_repartitioned).parquet(staging_path)
        self._publish(staging_path, partition_dirs, metadata)

    def note(self, **metadata) -> None:
        """Add ``metadata`` to the manifest."""
        self._publish(self._swap().new_draft(), set(), metadata)

    def replace_within(
        self, df: DataFrame, ids: DataFrame, hot_keys: HotKeys = HotKeys(), **metadata
    ) -> None:
        """Replace the rows matching ``ids`` with ``df``. ``ids`` has a single key column, named as in the table.

        Only changed partitions are rewritten. Both DataFrames are evaluated several times, so they should be
        cheap to read.
        """
        if self.layout.partition:
            self.merge_partitions(
                df, ids, self.changed_partitions(df, ids, hot_keys), **metadata
            )
        elif not self._differences(df, ids, hot_keys).isEmpty():
            self.write(
                self._merged(self.read(), df, ids), **(self.receipt() | metadata)
            )
        else:
            self.note(**metadata)

    def changed_partitions(
        self, df: DataFrame, ids: DataFrame, hot_keys: HotKeys = HotKeys()
    ) -> list[date | None]:
        """Return the start dates of the partitions that ``replace_within`` would rewrite."""
        changed = self._differences(df, ids, hot_keys).selectExpr(
            self.layout.partition_start
        )
        return [row[0] for row in changed.distinct().collect()]

    def merge_partitions(
        self, df: DataFrame, ids: DataFrame, start_dates: list[date | None], **metadata
    ) -> None:
        """Apply ``replace_within`` to the partitions that begin on ``start_dates``."""
        layout = self.layout
        updates = df.withColumn(
            layout.partition, *exprs(layout.partition_start)
        ).filter(layout.is_among(start_dates))
        merged = self._merged(
            self.read_partitions(start_dates), updates.selectExpr(*df.columns), ids
        )
        self.replace_partitions(merged, start_dates, **metadata)

    def register(self, name: str) -> None:
        """Register the table in Spark's catalog as an external table, or sync its partitions if already registered."""
        partition = self.layout.partition
        columns = self.layout.stored_columns(self._schema())
        partition_clause = f"PARTITIONED BY ({partition})" if partition else ""
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, self.path)
        location = literal(fs.makeQualified(hadoop_path).toString())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} LOCATION {location}"
        )
        self.spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if partition
            else f"REFRESH TABLE {name}"
        )

    def _swap(self) -> DirectorySwap:
        return DirectorySwap(self.spark, self.path)

    def _publish(
        self, staging_path: str, partition_dirs: set[str], metadata: dict
    ) -> None:
        files.write_json(
            self.spark, f"{staging_path}/{MANIFEST_FILE}", self.receipt() | metadata
        )
        self._swap().publish(staging_path, partition_dirs | {MANIFEST_FILE})

    def _schema(self) -> StructType:
        manifest = self.receipt()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return StructType.fromJson(manifest["schema"]).toNullable()

    def _differences(
        self, df: DataFrame, ids: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return the rows that would be inserted or deleted."""
        existing = filter_by_ids(self.read(), *ids.columns, ids, hot_keys)
        changes = df.selectExpr("*", "1 AS _change").unionByName(
            existing.selectExpr("*", "-1 AS _change")
        )
        return (
            changes.groupBy(*df.columns)
            .agg(*exprs("sum(_change) AS _change"))
            .filter("_change <> 0")
        )

    @staticmethod
    def _merged(existing: DataFrame, updates: DataFrame, ids: DataFrame) -> DataFrame:
        return updates.unionByName(existing.join(ids, ids.columns, "left_anti"))

    def _read_where(self, condition: str) -> DataFrame:
        schema = self._schema()
        layout = self.layout
        swap = self._swap()
        reader = self.spark.read.schema(layout.stored_columns(schema))
        # By default Spark lists a table with one task per partition directory, which can take longer than reading it.
        with unless_set(
            self.spark,
            {_LISTING_TASKS_SETTING: self.spark.sparkContext.defaultParallelism},
        ):
            df = reader.parquet(swap.last_good())
            if (pending := swap.unfinished()) and ROOT_ENTRY not in pending.entries:
                moved = layout.starts(files.list_dir(self.spark, pending.old))
                df = df.filter(
                    f"NOT {layout.is_among([*moved, *layout.starts(pending.added)])}"
                )
                df = df.unionByName(reader.parquet(pending.old)) if moved else df
        return df.filter(condition).selectExpr(*schema.names)
