"""Check that reports expressible in SQL match their reference SQL definitions."""

import duckdb
import pytest

from loanloom.definitions import build_standalone_sql
from loanloom.llm import queries
from tests.llm.corpus import get_sample_dir
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "deduplicated_passages", "near_duplicate_components"],
)
def test_matches_reference_sql_on_sample_corpus(spark, name):
    sample_dir = get_sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(build_standalone_sql(name)).to_arrow_table()
    result = getattr(queries, name)(spark, sample_dir).toArrow()
    assert result.schema.types == expected.schema.types
    assert_tables_equal(result, expected)
