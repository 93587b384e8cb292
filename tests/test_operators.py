"""Test operators against brute-force Python implementations, with and without hot key splitting."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from loanloom.operators import measures, scans
from loanloom.operators.asof import Events, History, as_of_join
from loanloom.operators.dedupe import drop_copies
from loanloom.operators.joins import filter_by_ids, lookup_join, maybe_among
from loanloom.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, find_hot_keys
from loanloom.operators.spans import explode_days_partitioned
from loanloom.sources.batches import KeyedTable
from loanloom.sources.skew import SourceSkew
from tests.support import collect_sorted_rows


@pytest.fixture(params=["whole", "split"])
def hot_keys_of(request, split_hot_keys):
    """Return a function that asserts hot keys exist, then returns them ("split") or an empty HotKeys ("whole")."""

    def get_hot_keys(df):
        hot_keys = find_hot_keys(df, ["key"])
        assert hot_keys
        return hot_keys if request.param == "split" else HotKeys()

    return get_hot_keys


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, *(f"k{rng.randrange(60)}" for _ in "abc")])


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def assert_rows_equal(actual, expected):
    assert Counter(collect_sorted_rows(actual)) == Counter(expected)


def test_operators_split_hot_key_across_partitions(spark, setting, tmp_path):
    setting(HOT_KEY_ROWS_SETTING, 2000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.range(60_000).selectExpr("IF(id < 20000, -1, id) AS key", "id").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys.hashes) == 1

    numbered_df = scans.scan(
        df, ["key"], ["id"], hot_keys, number=measures.RowNumber()
    ).filter("number > 0")
    joined_df = lookup_join(
        df, df.groupBy("key").count(), "key", hot_keys, salt="id"
    ).filter("count > 0")
    filtered_df = filter_by_ids(df, "key", df.select("key").distinct(), hot_keys)
    table = KeyedTable(spark, str(tmp_path / "table"), ["key", "id"])
    for batch_no in range(2):
        table.upsert(batch_no, df)
    merged_df = table.read(within=df.select("key").distinct())
    same_time_df = df.selectExpr("*", "0 AS time")
    history = History(same_time_df.filter("id = 0"), "key", "time")
    matched_df = as_of_join(
        Events(same_time_df, "key", "time", "id"), history, {"found": "id"}, hot_keys
    ).filter("NOT found <=> 1")
    for result_df in (
        numbered_df,
        joined_df,
        filtered_df,
        merged_df,
        matched_df,
        drop_copies(df, "id", "key", hot_keys),
    ):
        partition_sizes = Counter(
            result_df.selectExpr("spark_partition_id()").toArrow().column(0).to_pylist()
        )
        assert (
            partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 15_000
        )


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 19_000), (100, 1_900), (2**20, 5)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strays
):
    df = spark.range(20_000).selectExpr("id", "concat('k', id) AS key")
    filtered_df = maybe_among(df, "key", df.filter("id < 1000").select("key"), words)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives <= most_strays


def test_detects_hot_key_in_highly_compressed_source(spark, tmp_path):
    spark.range(2_000_000).selectExpr("'one loan' AS key").coalesce(1).write.parquet(
        str(tmp_path / "copies")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000
    skew = SourceSkew(lambda name: spark.read.parquet(str(tmp_path / name)))
    assert len(skew.hot_keys(copies="key").hashes) == 1


def test_non_hot_keys_stay_well_below_average_partition_size(
    spark, split_hot_keys, setting
):
    setting("spark.sql.shuffle.partitions", 200)
    df = spark.range(2_000_000).selectExpr("int(sqrt(id * 4.5)) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    max_non_hot_count = (
        df.filter(f"NOT {hot_keys.match(['key'])}")
        .groupBy("key")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert len(hot_keys.hashes) > 1000 and max_non_hot_count <= 2_000_000 / 200 / 8


def test_span_explode_partition_count_scales_with_days(spark, monkeypatch):
    monkeypatch.setattr("loanloom.operators.spans._DAYS_PER_TASK", 1000)
    spans_df = spark.range(100).selectExpr(
        "id", "DATE'2025-01-01' AS from_date", "DATE'2025-12-31' AS to_date"
    )
    counts_df = (
        explode_days_partitioned(spans_df, "day", "id")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 36_500 and max(partition_sizes) < 2000


def test_spans_are_shuffled_in_four_week_chunks_and_exploded_in_key_order(spark):
    spans_df = spark.range(20).selectExpr(
        "-id AS id", "DATE'2025-01-01' AS from_date", "DATE'2025-12-31' AS to_date"
    )
    daily_rows = explode_days_partitioned(spans_df, "day", "id").collect()
    n_chunks = 1 + sum(
        (row.id, row.day + timedelta(1)) != (next_row.id, next_row.day)
        for row, next_row in zip(daily_rows, daily_rows[1:])
    )
    assert len(set(daily_rows)) == len(daily_rows) == 20 * 365 and n_chunks <= 20 * 14
    assert [row.id for row in daily_rows if row.day == date(2025, 6, 1)] == list(
        range(-19, 1)
    )
