"""Hot key detection for the source tables."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import DataFrame

from loanloom.operators.sizing import count_rows_from_footers
from loanloom.operators.skew import HotKeys, find_hot_keys, hot_key_rows
from loanloom.session import run_concurrently


class SourceSkew:
    """Detects hot keys in the sources on first use and caches them for the run.

    A key that is hot in a model is also hot in its upstream sources. Profiling a source costs one scan of a key
    column, whereas profiling the model would compute it a second time.
    """

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = read
        self._found: dict[tuple[str, str], HotKeys] = {}
        self._locks: dict[tuple[str, str], Lock] = {}

    def hot_keys(self, **keys_by_source: str) -> HotKeys:
        """Return the keys that are hot in any of the given sources, e.g. ``hot_keys(fund="loan_id")``.

        Pass a composite key as comma-separated column names.
        """
        if uncached := [
            source_key
            for source_key in keys_by_source.items()
            if source_key not in self._found
        ]:
            run_concurrently(
                self._read(uncached[0][0]).sparkSession, self._measure, uncached
            )
        return reduce(
            or_,
            (self._found[source_key] for source_key in keys_by_source.items()),
            HotKeys(),
        )

    def hot_customers(self, **keys_by_source: str) -> HotKeys:
        """Return customers that have very many versions or are hot in the given sources."""
        return self.hot_keys(
            customer_master="id", credit_assessment="customer_id", **keys_by_source
        )

    def hot_accounts(self) -> HotKeys:
        """Return loans with very many payments or installments, such as a suspense account."""
        return self.hot_keys(repayment="loan_id", repayment_schedule="loan_id")

    def _measure(self, source_key: tuple[str, str]) -> None:
        source, keys = source_key
        with self._locks.setdefault(source_key, Lock()):
            if source_key not in self._found:
                df = self._read(source)
                # Skip detection only when the table's row count is known not to exceed the hot key threshold.
                is_small = (
                    n_rows := count_rows_from_footers(df)
                ) is not None and n_rows <= hot_key_rows(df)
                self._found[source_key] = (
                    HotKeys() if is_small else find_hot_keys(df, keys.split(","))
                )
