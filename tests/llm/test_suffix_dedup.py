import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.suffix_dedup import dedup_byte_repeats
from loanloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns


def compute_expected(rows, length):
    """Return a Counter of the expected (doc id, size, removed byte count, span count, kept bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        n_spans = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        results[
            doc_id,
            len(text),
            removed.sum(),
            n_spans,
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def summarize_result(result):
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_spans), bytes(r.kept_bytes))
        for r in result
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"\0" * 400,
        b"ab" * 500,
        b"\xff\0 " * 200 + b"\0",
        generate_text(1, 60).encode() * 4 + b"!",
    ],
    ids=["empty", "one byte", "zeros", "periodic", "extreme bytes", "long ties"],
)
def test_buckets_respect_size_limit_and_concatenate_to_suffix_array(text):
    buckets = list(
        SuffixSorter(text, bucket_size=50).sorted_buckets(np.arange(len(text)))
    )
    assert max(map(len, buckets)) <= 50
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    exact, short = (
        random.Random(size).randbytes(200).hex()[:size] for size in (400, 399)
    )
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}]"),
        (3, f"<{short}>"),
        (4, f"[{short}]"),
        (5, "z" * 401),
        (6, "w" * 400),
    ]
    rows += [
        (7, exact[:200]),
        (8, exact[200:]),
        (9, "é" + exact[::-1]),
        (10, "©" + exact[::-1]),
        *corpus.make_edge_case_rows(),
    ]
    result = dedup_byte_repeats(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert summarize_result(result) == compute_expected(rows, 400)
    assert [
        n
        for _, n in sorted(
            (r.doc_id, r.n_removed) for r in result if r.doc_id in range(11)
        )
    ] == [
        400,
        400,
        0,
        0,
        401,
        0,
        0,
        0,
        401,
        401,
    ]
    corpus.assert_conflicting_columns_preserved(result, "n_removed", "removed_spans")


def test_anchors_exceeding_shard_size_are_split_without_missing_duplicates(spark):
    rng = random.Random(2)
    passage = generate_text("passage", 9)[:45]
    rows = [
        (
            n,
            passage.join(
                "".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(2)
            ),
        )
        for n in range(150)
    ]
    result = dedup_byte_repeats(
        documents(spark, rows), length=60, shard_bytes=1500
    ).collect()
    assert summarize_result(result) == compute_expected(rows, 60)


def test_empty_input_returns_no_rows(spark):
    assert dedup_byte_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark):
    sample_dir = corpus.get_sample_dir("sf0.001")
    rows = [
        tuple(row)[:2]
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    ]
    expected = Counter(
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in compute_expected(rows, 400)
    )
    result = queries.deduplicated_bytes(spark, sample_dir).collect()
    assert (
        count_by_columns(
            result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_span_removal_does_not_shuffle_documents_without_duplicates(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(i, generate_text(i % 195, 90)) for i in range(200)]
    result = dedup_byte_repeats(documents(spark, rows))
    assert summarize_result(result.collect()) == compute_expected(rows, 400)
    assert 0 < corpus.count_shuffled_rows(result) < 50
