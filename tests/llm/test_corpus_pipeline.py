from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from loanloom.llm.documents import store
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, replace_words

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [
        (1, f"Shared footer\n{generate_text(1, 80)}"),
        (2, f"{generate_text(2, 80)}\nshared footer!"),
        (3, generate_text(3, 20)),
        (4, generate_text(2, 80)),
        (5, generate_text(1, 80).replace(". ", ".\n")),
        (6, f"{generate_text(6, 80)} {BENCHMARK_ITEM}"),
        *corpus.make_edge_case_rows(),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, rows, lang="xx", source="s").withColumn(
            "n_chars", length("text")
        )
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = Counter(doc_id for doc_id, _ in rows)
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, folder), name)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in output_rows
        )
        corpus.assert_conflicting_columns_preserved(output_rows)
        dropped_by_stage.append(
            remaining_ids - Counter(row.doc_id for row in output_rows)
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage[0] == Counter([3, 9001, 9002, 9003, 9004, None, -7, 2**62])
    assert dropped_by_stage[1:] == [
        Counter([4, None]),
        Counter([5, 9005]),
        Counter([6]),
    ]
    assert docs_df.filter("doc_id = 2").first().text == generate_text(2, 80)
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, folder).collect()
    } == set(remaining_ids)


def test_near_duplicate_with_edited_long_lines_is_dropped_before_packing(spark, folder):
    shared_lines = [generate_text(f"equal {i}", 150) for i in range(4)]
    long_lines = {
        n_changes: generate_text(f"long {n_changes}", 80) for n_changes in range(2, 6)
    }
    edited_lines = [
        replace_words(line, *range(5, 15 * n_changes, 15))
        for n_changes, line in long_lines.items()
    ]
    rows = [
        (1, "\n".join([*shared_lines, *long_lines.values()])),
        (2, "\n".join([*shared_lines, *edited_lines])),
        (3, generate_text(3, 80)),
    ]
    documents(spark, rows, lang="xx", source="s").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        1,
        3,
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_and_empty_texts(spark, folder, stage):
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (None, " ")],
        lang=None,
        source=None,
        n_chars=lit(None).cast("long"),
    )
    assert Counter(
        row.doc_id for row in stage(spark, docs_df, folder).collect()
    ) == Counter([1, 2, None])


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, [], lang="xx", source="s", n_chars=0).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
