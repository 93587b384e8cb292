"""Incremental maintenance of stored customer history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import exprs
from loanloom.incremental.scope import only_customers
from loanloom.models.loans import loan_borrower_at_request
from loanloom.models.lookups import UNKNOWN
from loanloom.operators.joins import filter_by_ids
from loanloom.operators.lineage import materialize
from loanloom.operators.versioning import compute_version_changes
from loanloom.plans.warehouse import Warehouse
from loanloom.session import run_concurrently
from loanloom.sources.batches import BatchLog, KeyedTable

_VERSION_KEY = ("customer_id", "sequence_no")

# Time of the event that created a version. The first version's valid_from is backdated, so use its source timestamp.
_EVENT_TIME_EXPR = "IF(sequence_no = 1, source_updated_at, valid_from) AS event_ts"


class ExtractHistory:
    """SCD Type 2 customer history built from successive extracts of a source that holds only the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = KeyedTable(spark, path, _VERSION_KEY)

    def merge(self, extract: DataFrame, extracted_at: datetime) -> None:
        """Compare an extract (one row per ``customer_id``) with the current versions and upsert the changes.

        Merging the same extract again produces no changes. An extract older than the last merged one is rejected.
        """
        log = self.versions.log
        completed_batches = log.finished()
        if completed_batches and extracted_at < (
            last_extracted_at := datetime.fromisoformat(
                log.receipt(completed_batches[-1])["taken_at"]
            )
        ):
            raise ValueError(
                f"an extract of {extracted_at} can't follow the one of {last_extracted_at}"
            )
        current_versions = (
            self.versions.read().filter("is_current") if completed_batches else None
        )
        changes = compute_version_changes(
            extract, current_versions, "customer_id", extracted_at
        )
        self.versions.upsert(
            max(completed_batches, default=0) + 1,
            changes,
            taken_at=extracted_at.isoformat(),
        )


class CustomerDimension:
    """The customer dimension and the loan foreign keys that reference it, with support for late-arriving history.

    Surrogate keys depend on a customer's version number, so a late-arriving record or assessment renumbers all
    later versions. A repair renumbers only the affected customers and records the old-to-new key mapping in
    ``key_map`` for downstream consumers that stored the old keys.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.dimension = KeyedTable(spark, f"{base_dir}/dim_customer", _VERSION_KEY)
        self.loan_keys = KeyedTable(
            spark, f"{base_dir}/loan_borrower_at_request", ["loan_id"]
        )
        self.key_map = BatchLog(spark, f"{base_dir}/customer_key_map")

    def load(self, warehouse: Warehouse) -> None:
        """Run a full load of both tables as batch 0."""
        warehouse.keep("customer_history")
        tables = {
            "dim_customer": self.dimension,
            "loan_borrower_at_request": self.loan_keys,
        }
        run_concurrently(
            warehouse.spark,
            lambda name: tables[name].upsert(0, warehouse[name]),
            tables,
        )

    def repair(
        self, warehouse: Warehouse, customer_ids: DataFrame, batch_no: int
    ) -> None:
        """Rebuild the given customers' versions from the warehouse sources and update their loans' foreign keys.

        All three tables are derived from the state before ``batch_no``, so if the job fails between writes,
        retrying the same call completes the repair.
        """
        affected_ids = materialize(
            customer_ids.toDF("customer_id")
            .filter(f"customer_id <> '{UNKNOWN}'")
            .distinct()
        )
        rebuilt_versions = only_customers(warehouse, affected_ids)[
            "dim_customer"
        ].filter(f"customer_id <> '{UNKNOWN}'")
        versions = materialize(rebuilt_versions, "versions")

        old_keys = self.dimension.read(batch_no, within=affected_ids).selectExpr(
            "customer_id", _EVENT_TIME_EXPR, "customer_key AS previous_customer_key"
        )
        new_keys = versions.selectExpr("customer_id", _EVENT_TIME_EXPR, "customer_key")
        hot_borrowers = warehouse.skew.hot_keys(loan="borrower_account_id")
        affected_loans = filter_by_ids(
            warehouse["stg_loan"], "borrower_customer_id", affected_ids, hot_borrowers
        )
        write_tasks = [
            lambda: self.key_map.append(
                batch_no, old_keys.join(new_keys, ["customer_id", "event_ts"], "full")
            ),
            lambda: self.dimension.replace(batch_no, versions, within=affected_ids),
            lambda: self.loan_keys.upsert(
                batch_no,
                loan_borrower_at_request(affected_loans, versions, warehouse.skew),
            ),
        ]
        run_concurrently(warehouse.spark, lambda task: task(), write_tasks)

    def repair_report(self, batch_no: int) -> DataFrame:
        """Return every version after a repair, with its previous key and the number of loans remapped to it."""
        old_loan_keys = self.loan_keys.read(batch_no).selectExpr(
            "loan_id", "borrower_customer_key AS old_key"
        )
        new_loan_keys = self.loan_keys.read(batch_no + 1).selectExpr(
            "loan_id", "borrower_customer_key AS customer_key"
        )
        remapped_loans = new_loan_keys.join(old_loan_keys, "loan_id").filter(
            "customer_key <> old_key"
        )
        remapped_counts = remapped_loans.groupBy("customer_key").agg(
            *exprs("count(*) AS loans")
        )
        key_mapping = self.key_map.read([batch_no]).selectExpr(
            "customer_key", "previous_customer_key", "batch_no"
        )
        versions = self.dimension.read(batch_no + 1).filter(
            f"customer_id <> '{UNKNOWN}'"
        )
        return (
            versions.join(key_mapping, "customer_key", "left")
            .join(remapped_counts, "customer_key", "left")
            .selectExpr(
                "customer_key",
                "customer_id",
                "IF(batch_no IS NULL, customer_key, previous_customer_key) AS previous_customer_key",
                "credit_score",
                "valid_from",
                "valid_to",
                "coalesce(loans, 0) AS loans_repointed",
            )
        )
