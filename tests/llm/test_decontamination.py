import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from loanloom.llm import decontamination, queries
from loanloom.llm.decontamination import OverlapConfig, find_contamination
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected(rows, items, window=13):
    """Return a Counter of (doc ID, word count, matched word count, matched item IDs, contaminated flag) over the rows."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    results = Counter()
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(matched_ids - {None})),
            20 * len(hit_positions) >= len(words) > 0,
        ] += 1
    return results


def summarize_result(result):
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_handles_edge_case_rows_short_items_and_threshold_boundaries(spark):
    item_words = generate_text("item", 40).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "Red, GREEN; blue!"),
        (3, None),
        (4, " ?! "),
        (5, "word"),
    ]
    items += [
        (None, generate_text("no id", 20)),
        (10, " ".join(item_words[5:25])),
        (11, generate_text("very long", 3000)[9000:]),
    ]
    rows = [
        (1, " -- ".join(item_words[3:16])),
        (2, " ".join(item_words[3:15])),
        (3, f"{generate_text(3, 247)} {' '.join(item_words[:13])}"),
        (4, f"{generate_text(4, 248)} {' '.join(item_words[:13])}"),
        (5, "red green red green blue red green blue"),
        (6, corpus.replace_words(" ".join(item_words), 20)),
        *corpus.make_edge_case_rows(),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    benchmark_df = corpus.with_conflicting_columns(benchmark(spark, items))
    result = find_contamination(docs_df, benchmark_df).collect()
    assert summarize_result(result) == compute_expected(rows, items)
    rows_by_id = {row.doc_id: row for row in result}
    assert [rows_by_id[doc_id].contaminated for doc_id in range(1, 5)] == [
        True,
        False,
        True,
        False,
    ]
    assert [
        [tuple(span) for span in rows_by_id[doc_id].hit_spans] for doc_id in (5, 6)
    ] == [[(2, 8)], [(0, 20), (21, 40)]]
    corpus.assert_conflicting_columns_preserved(result, "n_words", "contaminated")


@pytest.mark.parametrize("gram, bitmap_words", [(2, 1), (7, 2**21)])
def test_result_is_independent_of_ngram_size_and_bitmap_saturation(
    spark, monkeypatch, gram, bitmap_words
):
    monkeypatch.setattr(decontamination, "_MOST_BITMAP_WORDS", bitmap_words)
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(5, 20))))
        for item_id in range(15)
    ]
    result = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        OverlapConfig(window=7, gram=gram),
    )
    assert summarize_result(result.collect()) == compute_expected(rows, items, 7)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert summarize_result(
        find_contamination(documents(spark, rows), benchmark(spark, [])).collect()
    ) == compute_expected(rows, [])


def test_matches_reference_on_sample_corpus(spark):
    sample_dir = corpus.get_sample_dir()
    rows, items = (
        [row[:2] for row in queries.read_table(spark, sample_dir, table).collect()]
        for table in ("documents", "benchmark")
    )
    expected = Counter(
        (
            *id_and_counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in compute_expected(rows, items)
    )
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        count_by_columns(
            result,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
