"""A warehouse: source tables, parameters, and the models derived from them."""

import inspect
from collections.abc import Callable, Container, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.lineage import materialize
from loanloom.params import Params
from loanloom.plans.catalog import (
    MODELS,
    RUN_ARGUMENTS,
    find_reused_models,
    get_input_tables,
    get_upstream_models,
)
from loanloom.session import new_scratch_path, run_concurrently, submit
from loanloom.sources.schemas import SOURCE_SCHEMAS, read_source
from loanloom.sources.skew import SourceSkew
from loanloom.sources.tables import Layout, Table

Result = TypeVar("Result")


class Warehouse:
    """Exposes every source and model as a lazy DataFrame, e.g. ``warehouse["fact_loan"]``.

    Only a model's dependencies are opened. A stored, materialized or loaded model is tracked in ``at_hand``, and
    models requested later reuse that result instead of recomputing it.

    Args:
        source_dir: Directory with one ``<source>.parquet`` per source table.
        output_dir: Directory for stored tables, as ``<layer>/<table>``. Defaults to a new shared scratch path.
        inputs: DataFrames that override the sources or models of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        output_dir: str | None = None,
        params: Params = Params(),
        inputs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.params = params
        self._output_dir = output_dir
        self._inputs = dict(inputs or {})
        self._locks: dict[str, Lock] = {}
        self.refresh()

    def refresh(self) -> None:
        """Invalidate everything opened or computed so far, so that newly arrived files are picked up."""
        self._frames = dict(self._inputs)
        self.at_hand = set(self._inputs)
        self.skew = SourceSkew(self.__getitem__)

    @property
    def output_dir(self) -> str:
        """The root directory of this warehouse's tables."""
        with self._locks.setdefault("output_dir", Lock()):
            self._output_dir = self._output_dir or new_scratch_path(
                self.spark, "warehouse"
            )
        return self._output_dir

    @property
    def status_edit_table(self) -> Table:
        """The table that persists status mapping edits, so that they apply to all later jobs."""
        return Table(self.spark, f"{self.output_dir}/settings/status_edits")

    @property
    def status_edits(self) -> DataFrame | None:
        """The status mapping edits; None if the mapping was never edited."""
        return (
            self.status_edit_table.read()
            if self._output_dir and self.status_edit_table.receipt()
            else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = self._open(name)
        return self._frames[name]

    def get_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return several sources or models, opened concurrently because each may trigger hot key detection."""
        names = list(names)
        run_concurrently(self.spark, self.__getitem__, set(names) - self._frames.keys())
        return {name: self[name] for name in names}

    def apply(self, function: Callable[..., Result], **overrides) -> Result:
        """Call a function, injecting tables and run arguments by parameter name. ``overrides`` take precedence."""
        parameters = inspect.signature(function).parameters
        arguments = {
            name: getattr(self, name) for name in RUN_ARGUMENTS if name in parameters
        }
        arguments |= self.get_all(
            name for name in get_input_tables(function) if name not in overrides
        )
        return function(**(arguments | overrides))

    def variant(self, params: Params | None = None, **inputs: DataFrame) -> "Warehouse":
        """Return a warehouse on the same directories with overridden parameters or inputs and no cached state."""
        return Warehouse(
            self.spark,
            self.source_dir,
            self.output_dir,
            params or self.params,
            self._inputs | inputs,
        )

    def narrowed(
        self, params: Params | None = None, **inputs: DataFrame
    ) -> "Warehouse":
        """Return a ``variant`` on subsets of the inputs. Subsets add no hot keys, so skew statistics are reused."""
        subset = self.variant(params, **inputs)
        subset.skew = self.skew
        return subset

    def table(self, name: str) -> Table:
        """Return the ``Table`` with a model's storage path and layout."""
        model = MODELS[name]
        return Table(
            self.spark,
            f"{self.output_dir}/{model.layer}/{name}",
            model.layout or Layout(),
        )

    def stored(self) -> list[str]:
        """Return the models that have a fully written table in the output directory."""
        return [
            name
            for name, model in MODELS.items()
            if model.layout and self.table(name).receipt()
        ]

    def stored_as_of(self, name: str) -> date | None:
        """Return the reporting date of a stored table's latest build or load; None if not recorded."""
        params = (self.table(name).receipt() or {}).get("params")
        return params and date.fromisoformat(params["as_of"])

    def store(self, name: str, **metadata) -> DataFrame:
        """Compute a model, overwrite its table, and return the stored rows."""
        self.table(name).write(
            *self.rows_to_write(name), params=self.params.as_text(), **metadata
        )
        return self.load(name)[name]

    def rows_to_write(self, name: str) -> tuple[DataFrame, bool]:
        """Return a recomputed model and whether it is already partitioned for its layout.

        Some models can partition their own output more cheaply than the writer can.
        """
        model_fn = self.recipe(name)
        if "for_writing" in inspect.signature(model_fn).parameters:
            return self.apply(model_fn, for_writing=True), True
        return self.apply(model_fn), False

    def recipe(self, name: str) -> Callable[..., DataFrame]:
        """Return the function that computes a model."""
        return MODELS[name].compute

    def inputs_of(self, name: str) -> tuple[str, ...]:
        """Return the sources and models that a model reads directly."""
        return get_input_tables(self.recipe(name))

    def load(self, *names: str) -> "Warehouse":
        """Load the named models from their stored tables."""
        for name in names:
            self._use_copy(name, self.table(name).read())
        return self

    def keep(
        self, *names: str, columns: Mapping[str, Container[str]] | None = None
    ) -> "Warehouse":
        """Materialize the named models concurrently for downstream reuse. Nothing is published.

        Args:
            columns: Optional per-model column pruning: the only columns that downstream readers need.
        """
        names = [name for name in names if name not in self.at_hand]
        futures: dict[str, Future] = {}

        def materialize_model(name: str, dependencies: list[Future]) -> None:
            for future in dependencies:
                future.result()
            self._use_copy(name, self._copy_of(name, (columns or {}).get(name)))

        with ThreadPoolExecutor(max(len(names), 1)) as pool:
            for name in sorted(names, key=get_upstream_models(names).index):
                dependencies = [
                    futures[upstream]
                    for upstream in get_upstream_models([name])
                    if upstream in futures
                ]
                futures[name] = submit(
                    pool, self.spark, materialize_model, name, dependencies
                )
        for future in futures.values():
            future.result()
        return self

    def keep_shared(self, reads: Iterable[str]) -> "Warehouse":
        """Materialize models that would otherwise be recomputed. ``reads`` names a table once per planned scan."""
        return self.keep(*find_reused_models(reads, self.at_hand, self.inputs_of))

    def register(self, names: Iterable[str], prefix: str = "") -> None:
        """Register stored tables in the SQL catalog as ``<prefix><layer>.<table>``. Call again after loading them."""
        for name in names:
            database = prefix + MODELS[name].layer
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.table(name).register(f"{database}.{name}")

    def publish(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a non-model table, such as a report, and return the stored rows."""
        table = Table(self.spark, f"{self.output_dir}/{namespace}/{name}")
        table.write(df)
        return table.read()

    def _open(self, name: str) -> DataFrame:
        if name in MODELS:
            return self.apply(self.recipe(name))
        if name in SOURCE_SCHEMAS and self.source_dir:
            return read_source(self.spark, self.source_dir, name)
        raise KeyError(f"{name} is neither a model nor an available source")

    def _copy_of(self, name: str, columns: Container[str] | None) -> DataFrame:
        model_fn = self.recipe(name)
        # Unlike source files, a caller-supplied DataFrame may be expensive to read again.
        upstream_tables = {
            table
            for model in get_upstream_models([name])
            for table in self.inputs_of(model)
        }
        if "for_keeping" in inspect.signature(
            model_fn
        ).parameters and upstream_tables.isdisjoint(self._inputs):
            return self.apply(model_fn, for_keeping=True)
        df = self[name]
        return materialize(
            (
                df.select([column for column in df.columns if column in columns])
                if columns
                else df
            ),
            name,
        )

    def _use_copy(self, name: str, materialized_df: DataFrame) -> None:
        """Replace a model with its materialized result and invalidate cached downstream plans."""
        self.at_hand.add(name)
        self._frames[name] = materialized_df
        for other in MODELS.keys() - self.at_hand:
            if other in self._frames and name in get_upstream_models([other]):
                self._frames.pop(other, None)
