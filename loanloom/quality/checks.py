"""Data quality check types, and a runner that batches checks to minimize passes over the data."""

import logging
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from loanloom.functions import exprs
from loanloom.operators.dedupe import find_duplicate_candidates
from loanloom.operators.lineage import materialize
from loanloom.operators.spans import clip_to_day
from loanloom.operators.unions import union_all
from loanloom.plans.catalog import (
    SNAPSHOT,
    find_reused_models,
    get_input_tables,
    get_upstream_models,
)
from loanloom.plans.warehouse import Warehouse
from loanloom.session import run_concurrently

ERROR = "error"
WARN = "warn"

_DAYS_PER_CHUNK = 32

# Checks on these models read only key columns, so Spark prunes the joins that supply their measures.
_CHECKED_BY_KEY = ("mart_loan_performance", "mart_customer_360")

log = logging.getLogger("loanloom.quality")


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on a model. Checks of one type may share a ``name``; ``subject`` distinguishes them."""

    name: str
    model: str
    _: KW_ONLY
    severity: str = ERROR
    subject: str | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The models that the check reads."""
        return (self.model,)

    def columns_read(self, model: str) -> Sequence[str] | None:
        """Return a superset of the ``model`` columns that the check reads; None if it may read any column."""
        return None

    @abstractmethod
    def violations(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per violation; empty when the check passes."""


@dataclass(frozen=True)
class RowRule(Check):
    """Row-level check that fails rows matching ``broken_when``. A row passes if the predicate is null."""

    broken_when: str

    def columns_read(self, model: str) -> Sequence[str]:
        return re.findall(r"\w+", self.broken_when.lower())

    def violations(self, warehouse: Warehouse) -> DataFrame:
        return warehouse[self.model].filter(self.broken_when)


@dataclass(frozen=True)
class UniqueKey(Check):
    """Uniqueness check on ``columns``. Nulls compare as equal."""

    columns: tuple[str, ...]

    def columns_read(self, model: str) -> Sequence[str]:
        return self.columns

    def violations(self, warehouse: Warehouse) -> DataFrame:
        values = ", ".join(
            f"coalesce(CAST({column} AS STRING), '<null>')" for column in self.columns
        )
        return self._repeated(warehouse).selectExpr(
            f"'{self.model}' AS model",
            f"concat_ws('|', {values}) AS key_value",
            "count AS row_count",
        )

    def _repeated(self, warehouse: Warehouse) -> DataFrame:
        df = warehouse[self.model]
        return self._counted(
            find_duplicate_candidates(df, self.columns)
            if self.model in warehouse.at_hand
            else df
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*exprs(*self.columns)).count().filter("count > 1")


@dataclass(frozen=True)
class DailyUniqueKey(UniqueKey):
    """Uniqueness check on a key whose first column is a date, for tables too large to group by the full key."""

    def _repeated(self, warehouse: Warehouse) -> DataFrame:
        df = warehouse[self.model]
        return (
            self._among_suspects(df)
            if self.model in warehouse.at_hand
            else self._by_stretch(df)
        )

    def _by_stretch(self, df: DataFrame) -> DataFrame:
        """Find duplicate keys by aggregating chunks of consecutive days.

        Rows exploded from a span are adjacent, so one group can hold the daily counts for a whole chunk.
        """
        date_col, *other_cols = self.columns
        with_offset = df.selectExpr(
            *self.columns,
            f"coalesce(pmod(unix_date({date_col}), {_DAYS_PER_CHUNK}), 0) AS _place",
        )
        counts = ", ".join(
            f"count_if(_place = {offset})" for offset in range(_DAYS_PER_CHUNK)
        )
        chunks = with_offset.groupBy(
            *exprs(*other_cols, f"date_sub({date_col}, _place) AS _first")
        )
        with_duplicates = chunks.agg(*exprs(f"array({counts}) AS _counts")).filter(
            "array_max(_counts) > 1"
        )
        duplicates = with_duplicates.selectExpr(
            *other_cols, "_first", "posexplode(_counts) AS (_place, count)"
        ).filter("count > 1")
        return duplicates.selectExpr(
            f"date_add(_first, _place) AS {date_col}", *other_cols, "count"
        )

    def _among_suspects(self, df: DataFrame) -> DataFrame:
        """Find duplicate keys in a stored table, where a key's days are not co-located.

        Days are aggregated into one bitmap per hash bucket. Exact counts run only on buckets with more rows
        than set bits.
        """
        date_col, *other_cols = self.columns
        epoch_day = f"coalesce(unix_date({date_col}), 0)"
        hashed = df.selectExpr(
            *self.columns,
            f"xxhash64({', '.join(other_cols)}, shiftright({epoch_day}, 6)) AS _stretch",
        )
        bitmaps = hashed.groupBy("_stretch").agg(
            *exprs("count(*) AS count", f"bit_or(shiftleft(1L, {epoch_day})) AS bits")
        )
        candidates = materialize(
            bitmaps.filter("count > bit_count(bits)").select("_stretch"), "suspects"
        )
        return self._counted(
            df.limit(0)
            if candidates.isEmpty()
            else hashed.join(candidates, "_stretch", "left_semi")
        )


@dataclass(frozen=True)
class ForeignKey(Check):
    """Referential integrity check: every non-null ``column`` value must exist in ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def columns_read(self, model: str) -> Sequence[str]:
        return (self.column, self.parent_column)

    def violations(self, warehouse: Warehouse) -> DataFrame:
        # Pre-aggregate to one row per value so that a hot key can't skew the join.
        children = warehouse[self.model].filter(f"{self.column} IS NOT NULL")
        key_counts = children.groupBy(*exprs(f"{self.column} AS missing_value")).count()
        parent_keys = warehouse[self.parent].selectExpr(
            f"{self.parent_column} AS missing_value"
        )
        return key_counts.join(parent_keys, "missing_value", "left_anti").selectExpr(
            f"'{self.model}' AS model",
            f"'{self.column}' AS column_name",
            "missing_value",
            "count AS row_count",
        )


@dataclass(frozen=True)
class Assertion(Check):
    """Custom check that fails if ``find`` returns any row matching the ``failing`` predicate.

    Attributes:
        find: Query function whose parameters name the models it reads.
        own_columns: The columns that it reads from ``model``, if known.
    """

    find: Callable[..., DataFrame]
    failing: str = "true"
    own_columns: tuple[str, ...] | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return get_input_tables(self.find)

    def columns_read(self, model: str) -> Sequence[str] | None:
        return self.own_columns if model == self.model else None

    def violations(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.apply(self.find).filter(self.failing)


@dataclass(frozen=True)
class ReportingDayAssertion(Assertion):
    """An assertion on the reporting date's snapshot. If the snapshot isn't stored, only that day is computed."""

    def findings(self, warehouse: Warehouse) -> DataFrame:
        """Return all rows from ``find``, before the ``failing`` filter."""
        if SNAPSHOT in warehouse.at_hand:
            return warehouse.apply(self.find)
        spans = clip_to_day(warehouse["loan_spans"], warehouse.params.as_of)
        return warehouse.apply(
            self.find,
            **{SNAPSHOT: warehouse.apply(warehouse.recipe(SNAPSHOT), loan_spans=spans)},
        )

    def violations(self, warehouse: Warehouse) -> DataFrame:
        return self.findings(warehouse).filter(self.failing)


@dataclass(frozen=True)
class CheckResult:
    """A check and its violation count."""

    check: Check
    violations: int

    @property
    def status(self) -> str:
        """The check's severity if it has violations, otherwise 'pass'."""
        return self.check.severity if self.violations else "pass"


def group_by_model(checks: Iterable[Check]) -> dict[str, list[Check]]:
    """Group checks by model name."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.model].append(check)
    return dict(groups)


def get_model_reads(checks: Sequence[Check]) -> list[str]:
    """Return each model's name once per scan that the checks require."""
    row_rule_models = {check.model for check in checks if isinstance(check, RowRule)}
    return [
        *row_rule_models,
        *(
            name
            for check in checks
            if not isinstance(check, RowRule)
            for name in check.inputs
        ),
    ]


def materialize_for_checks(warehouse: Warehouse, checks: Sequence[Check]) -> Warehouse:
    """Materialize models that the checks would recompute. Afterwards, use the warehouse only for these checks.

    Models with no downstream dependents are pruned to the checked columns.
    """

    def get_inputs(name: str) -> tuple[str, ...]:
        return () if name in _CHECKED_BY_KEY else warehouse.inputs_of(name)

    reads = get_model_reads(checks)
    reused_models = find_reused_models(reads, warehouse.at_hand, get_inputs)
    upstream_tables = {
        table
        for name in get_upstream_models(reads)
        for table in warehouse.inputs_of(name)
    }
    columns = {}
    for name in set(reused_models) - upstream_tables:
        columns_per_check = [
            check.columns_read(name) for check in checks if name in check.inputs
        ]
        if None not in columns_per_check:
            columns[name] = set().union(*columns_per_check)
    return warehouse.keep(
        *(name for name in reused_models if name not in _CHECKED_BY_KEY),
        columns=columns,
    )


def find_rule_violations(df: DataFrame, labels: dict[RowRule, str]) -> DataFrame:
    """Evaluate all rules in one pass. Return each row once per violated rule, with the rule's label in ``broken``."""
    label_exprs = ", ".join(
        f"IF({rule.broken_when}, {label}, NULL)" for rule, label in labels.items()
    )
    invalid_df = df.filter(" OR ".join(f"({rule.broken_when})" for rule in labels))
    return invalid_df.selectExpr(
        "*", f"explode(array({label_exprs})) AS broken"
    ).filter("broken IS NOT NULL")


def check_unique_and_foreign_key(
    warehouse: Warehouse, unique_key: UniqueKey, foreign_key: ForeignKey
) -> DataFrame:
    """Check a unique key and a foreign key on one of its columns in one pass.

    Return each foreign key ``value``, the number of duplicate keys that contain it (``repeated_keys``), and whether
    it is absent from the parent table (``is_missing``).
    """
    key_counts = warehouse[unique_key.model].groupBy(*unique_key.columns).count()
    values = key_counts.groupBy(*exprs(f"{foreign_key.column} AS value")).agg(
        *exprs("count_if(count > 1) AS repeated_keys")
    )
    parent_keys = warehouse[foreign_key.parent].selectExpr(
        f"{foreign_key.parent_column} AS value", "true AS is_known"
    )
    return values.join(parent_keys.distinct(), "value", "left").selectExpr(
        "value", "repeated_keys", "value IS NOT NULL AND is_known IS NULL AS is_missing"
    )


def run_checks(warehouse: Warehouse, checks: Iterable[Check]) -> list[CheckResult]:
    """Count violations for every check, with one job per model, and log each failed check at its severity."""
    groups = run_concurrently(
        warehouse.spark,
        lambda group: _check_model(warehouse, group),
        group_by_model(checks).values(),
    )
    return [result for group in groups for result in group]


def _is_foreign_key_in_unique_key(pair: tuple[Check, Check]) -> bool:
    unique_key, foreign_key = pair
    return (
        type(unique_key) is UniqueKey
        and isinstance(foreign_key, ForeignKey)
        and foreign_key.column in unique_key.columns
    )


def _check_model(warehouse: Warehouse, checks: list[Check]) -> list[CheckResult]:
    rules = {
        check: str(index)
        for index, check in enumerate(checks)
        if isinstance(check, RowRule)
    }
    pair = next(filter(_is_foreign_key_in_unique_key, permutations(checks, 2)), ())
    violation_dfs = [
        check.violations(warehouse).selectExpr(f"{index} AS broken", "1L AS times")
        for index, check in enumerate(checks)
        if check not in rules and check not in pair
    ]
    if rules:
        violation_dfs.append(
            find_rule_violations(warehouse[checks[0].model], rules).selectExpr(
                "broken", "1L AS times"
            )
        )
    if pair:
        unique_index, fk_index = map(checks.index, pair)
        unpivot_expr = f"stack(2, {unique_index}, repeated_keys, {fk_index}, bigint(is_missing)) AS (broken, times)"
        violation_dfs.append(
            check_unique_and_foreign_key(warehouse, *pair).selectExpr(unpivot_expr)
        )
    counts = dict(union_all(violation_dfs).groupBy("broken").sum("times").collect())
    results = [
        CheckResult(check, counts.get(index, 0)) for index, check in enumerate(checks)
    ]
    for result in results:
        check = result.check
        target = f"{check.model}({check.subject})" if check.subject else check.model
        log_violations(f"{check.name} on {target}", check.severity, result.violations)
    return results


def log_violations(label: str, severity: str, violations: int) -> None:
    """Log a failed check as an error or a warning."""
    if violations:
        log.log(
            logging.ERROR if severity == ERROR else logging.WARNING,
            "%s: %s, %d found",
            severity,
            label,
            violations,
        )
