from collections import Counter
from itertools import combinations

from pyspark.sql.functions import udf

from loanloom.llm import queries
from loanloom.llm.documents import store
from loanloom.llm.linking import cluster_linked_nodes, filter_shared_buckets
from loanloom.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns, replace_words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_expected(rows, shingle_size):
    shingles = {}
    for row in corpus.deduplicate_and_sort(rows):
        words = [word.lower() for word in corpus.split_words(row[1])]
        shingles[row] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left, right):
        n_shared = len(shingles[left] & shingles[right])
        return n_shared and 5 * n_shared >= 4 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        )

    representatives = corpus.find_components(
        list(shingles), combinations(shingles, 2), is_similar
    )
    return Counter(
        (
            row[0],
            len(shingles[row]),
            representatives[row][0],
            representatives[row] == row,
        )
        for row in rows
    )


def test_handles_edge_case_rows_transitive_matches_and_large_clusters(spark):
    words = generate_text("chain", 400).split()
    base_text = generate_text("base", 100)
    rows = [(i, " ".join(words[9 * i : 9 * i + 100])) for i in range(20)]
    rows += [
        (100 + i, replace_words(base_text, i, 99 - i * (i % 2))) for i in range(70)
    ]
    rows += [(200 + i, generate_text("copy", 60)) for i in range(70)]
    boundary_words = [f"w{i}" for i in range(104)]
    rows += [
        (300, " ".join(boundary_words)),
        (301, " ".join(boundary_words[:84])),
        (302, " ".join(boundary_words[21:])),
    ]
    rows += [
        (310, "Two Words"),
        (311, "two\nwords"),
        (312, "two words more"),
        (313, "É"),
        (314, "é"),
        (315, ""),
    ]
    rows += corpus.make_edge_case_rows()
    result = cluster_near_duplicates(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert count_by_columns(result, *RESULT_COLUMNS) == compute_expected(rows, 5)
    components = {row.doc_id: row.component_id for row in result}
    assert [components[doc_id] for doc_id in (19, 269, 301, 302, 311, 314, 9002)] == [
        0,
        200,
        300,
        302,
        310,
        314,
        9002,
    ]
    corpus.assert_conflicting_columns_preserved(result, "kept")


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (3, replace_words(generate_text(1, 80), 0)),
        (None, generate_text(2, 80)),
        (4, None),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert count_by_columns(result.collect(), "doc_id") == Counter(
        [(2,), (None,), (4,)]
    )


def test_pivots_find_all_links_in_bucket_with_few_comparisons(spark):
    # One large cluster, plus pairs and singletons that can only be resolved by comparing against all other nodes.
    content_expr = "IF(id < 500, 0, IF(id < 520, id DIV 2, id)) AS content"
    contents_df = store(
        spark.range(530).selectExpr("529 - id AS node", content_expr, "0 AS hint"),
        "contents",
    )
    members_df = store(
        filter_shared_buckets(contents_df.selectExpr("node", "0 AS bucket")), "members"
    )
    n_comparisons = spark.sparkContext.accumulator(0)
    is_link = udf(lambda left, right: n_comparisons.add(1) or left == right, "boolean")
    labels_df = cluster_linked_nodes(
        members_df, contents_df, is_link, lambda left, right: left == right
    )
    pairs = set(
        count_by_columns(
            labels_df.join(contents_df, "node").collect(), "label", "content"
        )
    )
    assert len(pairs) == len({label for label, _ in pairs}) == 21
    assert n_comparisons.value < 530 * 529 / 2 / 5


def test_tensored_lsh_has_low_false_negative_rate():
    assert SimilarityConfig().miss_chance(0.8) < 1e-5
    assert SimilarityConfig().miss_chance(0.2) > 0.999


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_on_sample_corpus(spark):
    rows = [
        tuple(row)[:2]
        for row in queries.read_table(
            spark, corpus.get_sample_dir(), "documents"
        ).collect()
    ]
    result = queries.near_duplicate_components(spark, corpus.get_sample_dir()).collect()
    assert count_by_columns(result, *RESULT_COLUMNS) == compute_expected(rows, 4)
