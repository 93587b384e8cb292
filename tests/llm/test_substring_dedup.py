import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.substring_dedup import dedup_substrings, estimate_counts
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, split_words, count_by_columns


def compute_expected(rows, window):
    """Return a Counter of the expected (doc id, word count, removed word count, kept text) for each row."""
    seen, results = set(), {}
    for doc_id, text in corpus.deduplicate_and_sort(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = (doc_id, len(words), len(removed), kept_text)
    return Counter(results[row] for row in rows)


def summarize_result(result):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, b" ".join(split_words(row.text)))
        for row in result
    )


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    passage = generate_text("passage", 55)
    rows = [
        (i, f"{generate_text(i, 30)} {passage}\n{generate_text(-i - 1, 9)}")
        for i in range(60)
    ]
    rows += [
        (70, "echo " * 45),
        (71, passage.upper()),
        (72, " ".join(passage.split()[:19])),
        *corpus.make_edge_case_rows(),
    ]
    result = dedup_substrings(
        corpus.with_conflicting_columns(documents(spark, rows)), block_bytes=20_000
    ).collect()
    assert summarize_result(result) == compute_expected(rows, 20)
    assert [row.text for row in result if row.doc_id == 9001] == [None]
    corpus.assert_conflicting_columns_preserved(
        result, "n_words", "n_removed", "removed_spans"
    )


@pytest.mark.parametrize("window", [1, 5])
def test_removes_random_repeats_in_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randrange(40)))) for i in range(50)]
    assert summarize_result(
        dedup_substrings(documents(spark, rows), window).collect()
    ) == compute_expected(rows, window)


def test_preserves_whitespace_of_remaining_words(spark):
    result = dedup_substrings(
        documents(spark, [(1, "a b c"), (2, "x\ty\na b  c z\n\nw a b c")]), 3
    )
    second_doc = result.filter("doc_id = 2").first()
    assert (second_doc.text, [tuple(span) for span in second_doc.removed_spans]) == (
        "x\ty\nz\n\nw ",
        [(2, 5), (7, 10)],
    )


def test_keeps_one_copy_of_passage_when_documents_share_an_id(spark):
    rows = [
        (1, f"{prefix} {generate_text('shared', 25)}") for prefix in ("first", "second")
    ]
    assert sorted(
        row.n_removed for row in dedup_substrings(documents(spark, rows)).collect()
    ) == [0, 25]


def test_sketch_never_underestimates_and_rarely_overestimates():
    items = np.random.default_rng(1).integers(0, 400_000, 50_000).astype(np.int32)
    exact_counts = np.bincount(items)[items]
    estimates = estimate_counts(items, np.ones(len(items)), 3 * len(items))
    assert (estimates >= exact_counts).all()
    assert (estimates[exact_counts == 1] > 1).mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark):
    rows = [
        tuple(row)[:2]
        for row in queries.read_table(
            spark, corpus.get_sample_dir(), "documents"
        ).collect()
    ]
    expected = Counter(
        (*counts, sha256(kept_text).hexdigest())
        for *counts, kept_text in compute_expected(rows, 20)
    )
    result = queries.deduplicated_passages(spark, corpus.get_sample_dir())
    assert (
        count_by_columns(
            result.collect(), "doc_id", "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


def test_span_removal_does_not_shuffle_documents_without_duplicates(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(i, generate_text(i % 195, 90)) for i in range(200)]
    result = dedup_substrings(documents(spark, rows))
    assert summarize_result(result.collect()) == compute_expected(rows, 20)
    assert 0 < corpus.count_shuffled_rows(result) < 50
