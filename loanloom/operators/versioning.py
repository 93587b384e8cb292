"""Slowly changing dimension (SCD) type 2 history for a source that exposes only its current state."""

from datetime import datetime

from pyspark.sql import DataFrame

from loanloom.functions import END_OF_TIME, literal


def compute_version_changes(
    extract: DataFrame,
    open_versions: DataFrame | None,
    key: str,
    extracted_at: datetime,
) -> DataFrame:
    """Return the SCD type 2 versions that an extract opens and closes.

    Args:
        extract: One row per key. All non-key columns are tracked for changes, using exact, null-safe equality.
        open_versions: The current version of each key, as returned by this function; None on the initial load.
        extracted_at: Extract timestamp, used as ``valid_to`` of closed versions and ``valid_from`` of new ones.

    Returns:
        The extract's columns plus ``sequence_no``, ``valid_from``, ``valid_to`` and ``is_current``. Keys that
        are unchanged or missing from the extract produce no rows.
    """
    tracked_struct = (
        f"struct({', '.join(column for column in extract.columns if column != key)})"
    )
    incoming = extract.selectExpr(key, f"{tracked_struct} AS new")
    if open_versions is None:
        open_versions = extract.limit(0).selectExpr(
            "*", "0 AS sequence_no", f"{literal(extracted_at)} AS valid_from"
        )
    existing = open_versions.selectExpr(
        key,
        f"{tracked_struct} AS old",
        "sequence_no AS old_no",
        "valid_from AS old_from",
    )
    versions = (
        incoming.join(existing, key, "left")
        .filter("NOT new <=> old")
        .selectExpr(
            key,
            f"""stack(2,
                old_no, old, old_from, {literal(extracted_at)}, false,
                coalesce(old_no, 0) + 1, new, {literal(extracted_at)}, {literal(END_OF_TIME)}, true
            ) AS (sequence_no, state, valid_from, valid_to, is_current)""",
        )
    )
    return versions.filter("sequence_no IS NOT NULL").selectExpr(
        key, "sequence_no", "state.*", "valid_from", "valid_to", "is_current"
    )
