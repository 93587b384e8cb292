"""Crash-safe replacement of a directory or some of its entries.

The new version is written to a staging path. The planned moves are recorded in a journal, the old entries are moved
out, the new ones are moved in, and the journal is cleared. While a swap is pending, readers are redirected to the old
entries, and the next writer rolls it back. Nothing is deleted: replaced versions stay in the sibling ``_versions``
directory until a retention policy removes them. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loanloom.sources import files

# Entry name that refers to the directory itself.
ROOT_ENTRY = ""


@dataclass(frozen=True)
class PendingSwap:
    """An uncommitted swap of ``entries``. ``added`` lists the entries that did not exist before."""

    version: str
    entries: list[str]
    added: list[str]

    @property
    def old(self) -> str:
        """Backup directory for the replaced entries."""
        return f"{self.version}/old"


class DirectorySwap:
    """Stages, publishes and rolls back versions of a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        parent, name = fs.makeQualified(hadoop_path).toString().rsplit("/", 1)
        self.spark = spark
        self.path = path
        self._versions = f"{parent}/_versions/{name}"
        self._journal = f"{self._versions}/journal.json"

    def new_draft(self) -> str:
        """Return a unique staging path for the next version."""
        return f"{self._versions}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}/new"

    def publish(
        self, staging_path: str, entries: Iterable[str] = (ROOT_ENTRY,)
    ) -> None:
        """Replace ``entries`` with their staged versions. An entry with no staged version is only moved out."""
        self.roll_back()
        entries = sorted(entries)
        added = [
            entry
            for entry in entries
            if not files.exists(self.spark, f"{self.path}/{entry}")
        ]
        swap = PendingSwap(staging_path.removesuffix("/new"), entries, added)
        files.write_json(self.spark, self._journal, asdict(swap))
        for entry in entries:
            files.move(self.spark, f"{self.path}/{entry}", f"{swap.old}/{entry}")
            files.move(self.spark, f"{staging_path}/{entry}", f"{self.path}/{entry}")
        files.write_json(self.spark, self._journal, {})

    def unfinished(self) -> PendingSwap | None:
        """Return the in-progress or interrupted swap, if any."""
        journal = files.read_json(self.spark, self._journal)
        return PendingSwap(**journal) if journal else None

    def last_good(self, entry: str = ROOT_ENTRY) -> str:
        """Return the path of an entry's last committed version."""
        swap = self.unfinished()
        is_moved = (
            swap
            and {ROOT_ENTRY, entry} & set(swap.entries)
            and files.exists(self.spark, f"{swap.old}/{entry}")
        )
        return f"{swap.old if is_moved else self.path}/{entry}".removesuffix("/")

    def roll_back(self) -> None:
        """Roll back an interrupted swap. Safe to retry if the rollback itself is interrupted."""
        if swap := self.unfinished():
            for entry in swap.entries:
                if entry in swap.added or files.exists(
                    self.spark, f"{swap.old}/{entry}"
                ):
                    files.move(
                        self.spark,
                        f"{self.path}/{entry}",
                        f"{swap.version}/new/{entry}",
                    )
                    files.move(
                        self.spark, f"{swap.old}/{entry}", f"{self.path}/{entry}"
                    )
            files.write_json(self.spark, self._journal, {})
