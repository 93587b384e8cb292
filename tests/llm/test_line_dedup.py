import random
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    equal_null,
    sort_array,
    split,
)

from loanloom.llm import edit_similarity, line_keys, linking, queries
from loanloom.llm.documents import select_keyed_texts
from loanloom.llm.line_dedup import dedup_lines, distinct_lines
from loanloom.llm.line_keys import build_blocking_keys
from loanloom.operators.lineage import materialize
from loanloom.operators.sizing import get_largest_input_bytes
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns, replace_words


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def find_possible_pairs(lines):
    """Yield all pairs that pass the length and shared 4-gram filters. One edit affects at most four 4-grams."""
    lines, ngram_to_id = sorted(lines, key=len), {}
    lengths = list(map(len, lines))
    ngram_ids = np.array(
        [
            ngram_to_id.setdefault(line[offset : offset + 4], len(ngram_to_id))
            for line in lines
            for offset in range(len(line))
        ]
    )
    starts = np.cumsum([0, *lengths])
    for i, line in enumerate(lines):
        max_edits = len(line) // 5
        first_candidate = bisect_left(lengths, len(line) - max_edits)
        ngram_mask = np.zeros(len(ngram_to_id), np.int32)
        ngram_mask[ngram_ids[starts[i] : starts[i + 1]]] = 1
        shared_counts = np.add.reduceat(
            ngram_mask[ngram_ids[starts[first_candidate] : starts[i]]],
            starts[first_candidate:i] - starts[first_candidate],
        )
        yield from (
            (line, lines[first_candidate + offset])
            for offset in np.flatnonzero(shared_counts >= len(line) - 3 - 4 * max_edits)
        )


@lru_cache(maxsize=1)
def places_as_bits(line):
    chars = np.array(list(line))
    return {
        char: int.from_bytes(np.packbits(chars == char, bitorder="little"), "little")
        for char in set(line)
    }


def unmatched_characters(one, other):
    """Count the characters of ``one`` outside a longest common subsequence, a lower bound on edit distance."""
    position_masks = places_as_bits(one)
    row = full_mask = (1 << len(one)) - 1
    for char in other:
        matched = row & position_masks.get(char, 0)
        row = (row + matched) | (row - matched)
    return (row & full_mask).bit_count()


def missing_chunks(one, other):
    """Count 4-character chunks of the longer line ``one`` with no match within the allowed shift. Each costs at least one edit."""
    max_edits = len(one) // 5
    length_diff = len(one) - len(other)
    lookbehind = (max_edits + length_diff) // 2
    lookahead = (max_edits - length_diff) // 2 + 4
    starts = range(0, len(one) - 3, 4)
    return sum(
        [
            one[start : start + 4]
            not in other[
                start - lookbehind if start > lookbehind else 0 : start + lookahead
            ]
            for start in starts
        ]
    )


def edit_distance(one, other):
    code_points = np.array(list(map(ord, other)))
    offsets = np.arange(len(other) + 1)
    row = offsets
    for i, char in enumerate(one, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def compute_expected(rows):
    lines_by_row = {
        row: (row[1] or "").split("\n") for row in corpus.deduplicate_and_sort(rows)
    }
    lines = [
        line
        for line in dict.fromkeys(
            normalise_line(line)
            for doc_lines in lines_by_row.values()
            for line in doc_lines
        )
        if line
    ]

    def is_similar(one, other):
        distance_fns = (missing_chunks, unmatched_characters, edit_distance)
        return all(
            5 * distance_fn(one, other) <= max(len(one), len(other))
            for distance_fn in distance_fns
        )

    representatives = corpus.find_components(
        lines, find_possible_pairs(lines), is_similar
    )
    seen, results = set(), {}
    for row, doc_lines in lines_by_row.items():
        retained_lines = []
        for line in doc_lines:
            component = representatives.get(normalise_line(line))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        results[row] = (row[0], None if row[1] is None else "\n".join(retained_lines))
    return Counter(results[row] for row in rows)


def test_handles_edge_case_rows_boilerplate_and_large_near_duplicate_cluster(spark):
    long_line = generate_text("long", 300)
    rows = [
        (
            n,
            f"Home | About us\n{generate_text(n, 12)}\n\n---\n{replace_words(long_line, n)}\nHOME: about  us!",
        )
        for n in range(40)
    ]
    rows += [
        (50, " ".join(reversed(long_line.split()))),
        (51, "again\nonce\nAgain\n"),
        *corpus.make_edge_case_rows(),
    ]
    result = dedup_lines(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert count_by_columns(result, "doc_id", "text") == compute_expected(rows)
    line_stats = {row.doc_id: (row.n_lines, row.removed_lines) for row in result}
    assert (line_stats[0], line_stats[50], line_stats[51], line_stats[9001]) == (
        (6, [5]),
        (1, []),
        (4, [2]),
        (0, []),
    )
    assert sum(line_stats[doc_id] == (6, [0, 4, 5]) for doc_id in range(1, 40)) >= 37
    corpus.assert_conflicting_columns_preserved(result, "removed_lines")


def test_matches_reference_for_word_edits_around_similarity_threshold(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(600):
        words = generate_text(doc_id, 30).split()
        for _ in range(1 if doc_id < 200 else rng.randint(1, 3)):
            position = rng.randrange(len(words) + 1)
            inserted = ["q" * rng.randint(1, 8 if doc_id < 200 else 60)][
                : rng.randint(0, 2)
            ]
            words[position : position + rng.randint(0, 1)] = inserted
        rows += [(doc_id, generate_text(doc_id, 30)), (1000 + doc_id, " ".join(words))]
    result = dedup_lines(documents(spark, rows)).collect()
    assert count_by_columns(result, "doc_id", "text") == compute_expected(rows)
    assert (
        sum(row.text == "" for row in result if row.doc_id in range(1000, 1200)) >= 170
    )


def test_matches_all_pairs_reference_for_short_and_heavily_edited_lines(spark):
    rng = random.Random(5)
    rows = [(500, "Contact\nPrivacy policy"), (1500, "Contacts\nPrivasy polisy")]
    rows += [(501, "buy now " * 200), (1501, "buy now " * 190)]
    rows += [
        (600 + i, f"{generate_text(f'own {i}', 20)} {generate_text('stock phrase', 8)}")
        for i in range(12)
    ]
    for doc_id, n_words in enumerate([3, 5, 8, 12, 20, 40, 80, 160] * 15):
        line = generate_text(doc_id, n_words)
        rows += [
            (doc_id, line),
            (
                1000 + doc_id,
                replace_words(line, *rng.sample(range(n_words), n_words // 6 + 1)),
            ),
        ]
    result = dedup_lines(documents(spark, rows)).collect()
    assert count_by_columns(result, "doc_id", "text") == compute_expected(rows)
    assert 60 < sum(row.text == "" for row in result) < 121


@pytest.mark.parametrize(("similarity", "longest"), [(0.5, 12), (0.8, 19), (1, 32)])
def test_similar_short_lines_always_share_a_blocking_key(spark, similarity, longest):
    rng = random.Random(6)
    lines = [
        "".join(rng.choices("aé", [3, 1], k=rng.randint(1, longest)))
        for _ in range(150)
    ]
    keys = [set() for _ in lines]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "node long, content string"
    )
    for node, bucket in build_blocking_keys(lines_df, similarity).distinct().collect():
        keys[node].add(bucket)
    for (left, left_keys), (right, right_keys) in combinations(zip(lines, keys), 2):
        assert (
            left_keys & right_keys
            or 1 - edit_distance(left, right) / max(len(left), len(right))
            < similarity - 1e-9
        )


def test_handles_word_counts_exceeding_counter_lane_capacity(spark):
    line = " ".join(f"w{i}" for i in range(70_000))
    result = dedup_lines(
        documents(
            spark,
            [
                (1, line),
                (2, replace_words(line, 69_000).replace("w9 ", "")),
                (3, line.replace("w", "v")),
            ],
        )
    )
    assert {row.doc_id: row.removed_lines for row in result.collect()} == {
        1: [],
        2: [0],
        3: [],
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_matches_reference_on_sample_corpus(spark):
    rows = [
        tuple(row)[:2]
        for row in queries.read_table(
            spark, corpus.get_sample_dir(), "documents"
        ).collect()
    ]
    result = queries.deduplicated_lines(spark, corpus.get_sample_dir()).collect()
    assert count_by_columns(result, "doc_id", "text") == compute_expected(rows)


def find_candidate_pairs(lines_df):
    buckets = defaultdict(set)
    for node, bucket in build_blocking_keys(lines_df, 0.8).collect():
        buckets[bucket].add(node)
    return {
        pair for nodes in buckets.values() for pair in combinations(sorted(nodes), 2)
    }


def test_phrase_shifted_beyond_edit_budget_is_not_a_candidate_regardless_of_slice_count(
    spark, monkeypatch
):
    # These synthetic lines use an alphabet large enough to avoid accidental overlap.
    rng = random.Random(7)
    phrase, prefix, suffix, base_line = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k))
        for k in (100, 200, 200, 300)
    )
    lines = [base_line, phrase + suffix, prefix + phrase, "語" * 70 + base_line, phrase]
    lines_df = materialize(
        spark.createDataFrame(list(enumerate(lines)), "node long, content string")
    )
    assert find_candidate_pairs(lines_df) == {(0, 3)}
    monkeypatch.setattr(
        "loanloom.llm.line_keys._BYTES_PER_SLICE",
        get_largest_input_bytes(lines_df) // 2,
    )
    assert find_candidate_pairs(lines_df) == {(0, 3)}


def test_near_duplicates_remain_candidates_when_ngrams_are_hot_keys(
    spark, split_hot_keys
):
    lines = [
        replace_words(generate_text("hot", 30), position) for position in range(12)
    ]
    lines_df = materialize(
        spark.createDataFrame(list(enumerate(lines)), "node long, content string")
    )
    assert find_candidate_pairs(lines_df) == set(combinations(range(12), 2))


def test_affix_filter_rejects_unrelated_pairs_without_false_negatives(spark):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(8), []
    for length in [1, 5, 20, 60, 200] * 40 + [2500] * 6:
        left = rng.choices("abcdefghijklmnoé語", k=length)
        right = list(left)
        for _ in range(rng.randint(0, length // 3)):
            position = rng.choice([0, len(right), rng.randrange(len(right))])
            right[position : position + rng.randint(0, 1)] = "z" * rng.randint(0, 1)
        pairs += [
            ("".join(left), "".join(right), False),
            ("".join(left), "".join(rng.sample(left, length)), True),
        ]
    left, right = col("one"), col("other")
    max_edits = edit_similarity.allowed_edits(0.8, F.length(left), F.length(right))
    comparisons_df = spark.createDataFrame(
        pairs, "one string, other string, is_shuffled boolean"
    ).select(
        "*",
        edit_similarity._passes_affix_filter(left, right, max_edits),
        edit_similarity.is_similar(0.8, left, right),
    )
    for left, right, is_shuffled, passes_filter, is_similar in comparisons_df.collect():
        assert is_similar == (
            5 * edit_distance(left, right) <= max(len(left), len(right))
        )
        assert passes_filter or not is_similar
        assert not (passes_filter and is_shuffled and len(left) >= 200)


def test_distinguishes_lines_sharing_a_passage_without_shuffling_their_pairs(
    spark, monkeypatch
):
    lines = [
        f"{generate_text(i, 20)} {generate_text('passage', 50)} {generate_text(-i - 1, 20)}"
        for i in range(60)
    ]
    rows = list(
        enumerate([*lines, *(replace_words(line, 3, 80) for line in lines[:5])])
    )
    verify_pairs, pair_counts = linking._judge, []

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(linking, "_judge", count_and_verify_pairs)
    assert count_by_columns(
        dedup_lines(documents(spark, rows)).collect(), "doc_id", "text"
    ) == compute_expected(rows)
    assert sum(pair_counts[1:]) < len(rows)


def test_finds_all_links_in_large_overlapping_buckets_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 7)
    contents_df = spark.range(60).selectExpr(
        "id AS node", "id % 30 AS content", "0 AS hint"
    )
    keys_df = contents_df.selectExpr(
        "node", "explode(sequence(0L, 9L)) AS bucket"
    ).filter("node % 11 <> bucket")
    labels_df = linking.cluster_linked_nodes(
        linking.filter_shared_buckets(keys_df),
        contents_df,
        equal_null,
        equal_null,
        64,
        True,
    )
    clusters = (
        labels_df.groupBy("label").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in clusters) == [
        [node, node + 30] for node in range(30)
    ]


def test_each_distant_ngram_pair_is_generated_once_across_slices(spark):
    ngrams = [(i, 10 * i, 10 * i + 5) for i in range(10)]
    schema = (
        "node long, held array<struct<bucket: long, first: int, last: int>>, latest int"
    )
    lines_df = spark.createDataFrame([(0, ngrams, 95)], schema)
    distant_pairs = [
        (left, right)
        for left, first, _ in ngrams
        for right, _, last in ngrams
        if last - first >= 33
    ]
    expected = spark.createDataFrame(distant_pairs, "one long, other long").selectExpr(
        "0L", "xxhash64(one, other)"
    )
    result = [
        row
        for slice_index in range(3)
        for row in line_keys._distant_pair_keys(lines_df, slice_index, 3).collect()
    ]
    assert sorted(result) == sorted(expected.collect())


def test_distinct_lines_normalises_and_deduplicates(spark):
    rows = [
        (1, " One  two,three - FOUR \n?!\none two three four"),
        (2, "Été\tà\u00a0語 4²"),
        *corpus.make_edge_case_rows(),
    ]
    expected = {
        normalise_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    lines_df = distinct_lines(select_keyed_texts(documents(spark, rows)))
    assert sorted(row.content for row in lines_df.collect()) == sorted(expected)


def test_ngram_sampling_tokenizes_each_line_once(spark, capsys):
    lines_df = spark.createDataFrame(
        [(0, "one two", 7)], "node long, content string, length int"
    )
    line_keys._sample_ngrams(lines_df, 0.8, 19).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_distance_bounds_resolve_shifted_and_repetitive_lines_without_changing_results(
    spark,
):
    # The lines, inserted words and runs of a repeated word are synthetic.
    rng, pairs = random.Random(9), []
    for seed, n_words in enumerate([1, 4, 30, 100, 200] * 12 + [400] * 4):
        words = generate_text(seed, n_words).split()
        n_changes = rng.choice([2, n_words // 4, n_words // 3])
        for _ in range(n_changes):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = [
                rng.choice(["語𝔘", "new", rng.choice(words)])
            ]
        pairs.append(
            (
                generate_text(seed, n_words),
                " ".join(words),
                "shifted" if n_changes == 2 and n_words >= 100 else "",
            )
        )
    for n_replaced in (100, 119, 120, 121, 300):
        pairs.append(
            (
                "éa " * 399 + "éab",
                "éa " * 50 + "語𝔘 " * n_replaced + "éa " * (349 - n_replaced) + "éab",
                "runs",
            )
        )
    left, right = col("one"), col("other")
    left_words = split(left, " ")
    right_words = split(right, " ")
    max_edits = edit_similarity.allowed_edits(0.8, F.length(left), F.length(right))
    comparisons_df = spark.createDataFrame(
        pairs, "one string, other string, kind string"
    ).select(
        "*",
        edit_similarity._anchored_upper_bound(
            left_words, right_words, array_intersect(left_words, right_words), max_edits
        ),
        edit_similarity._passes_histogram_filter(left, right, max_edits),
        edit_similarity.is_similar(0.8, left, right),
    )
    for (
        left,
        right,
        kind,
        upper_bound,
        passes_filter,
        is_similar,
    ) in comparisons_df.collect():
        distance = edit_distance(left, right)
        max_length = max(len(left), len(right))
        assert is_similar == (5 * distance <= max_length)
        assert upper_bound >= distance and (passes_filter or not is_similar)
        assert kind != "shifted" or 5 * upper_bound <= max_length
        assert kind != "runs" or passes_filter == is_similar
