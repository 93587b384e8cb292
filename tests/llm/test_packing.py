import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
import tiktoken

from loanloom.llm import queries
from loanloom.llm.packing import PackingConfig, best_fit, pack_documents, pack_sequences
from loanloom.llm.tokens import (
    SPLIT_PATTERN,
    _count_batch_tokens,
    count_tokens,
    read_ranks,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, replace_words


def brute_force_best_fit(chunks, config):
    bins = []
    for length, source, cluster in chunks:
        candidate_bins = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + length <= config.capacity
            and (
                source < 0
                or sum(chunk[1] == source for chunk in bin_chunks)
                < config.max_per_source
            )
            and (cluster < 0 or all(chunk[2] != cluster for chunk in bin_chunks))
        ]
        negated_offset, bin_index = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))
        yield bin_index, -negated_offset


def validate_and_group_sequences(rows, config):
    """Return chunks grouped by sequence ID, asserting that each sequence satisfies the packing constraints."""
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.sequence_offset
    ):
        assert row.sequence_offset == sum(
            chunk.n_tokens for chunk in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        assert sum(chunk.n_tokens for chunk in chunks) <= config.capacity
        assert (
            max(
                Counter(chunk.source for chunk in chunks if chunk.source).values(),
                default=0,
            )
            <= config.max_per_source
        )
        assert (
            max(
                Counter(chunk.cluster for chunk in chunks if chunk.cluster).values(),
                default=0,
            )
            <= 1
        )
    return sequences


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(max_per_source):
    rng = random.Random(1)
    config = PackingConfig(capacity=100, max_per_source=max_per_source)
    chunks = [
        (rng.randint(1, rng.choice([20, 100])), rng.randint(-1, 4), rng.randint(-1, 90))
        for _ in range(500)
    ]
    assert list(best_fit(chunks, config)) == list(brute_force_best_fit(chunks, config))


def test_handles_source_and_cluster_skew_nulls_and_duplicate_rows(spark):
    rng = random.Random(2)
    config = PackingConfig(capacity=64, shard_pieces=100)
    rows = [
        (
            n,
            rng.randint(1, 150),
            "hot" if n % 3 else f"s{n % 17}",
            "hot" if n % 3 == 1 else None,
        )
        for n in range(600)
    ]
    rows += [(700, 5, None, None)] * 3 + [
        (None, 9, "s1", "c"),
        (701, None, "s1", "c"),
        (702, -4, None, None),
    ]
    items_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens int, source string, cluster string"
    )
    result = pack_sequences(items_df, config).collect()
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in validate_and_group_sequences(result, config)
            }
        )
        > 5
    )
    packed_tokens = Counter(
        (row.doc_id, row.token_start + offset)
        for row in result
        for offset in range(row.n_tokens)
    )
    assert packed_tokens == Counter(
        (row[0], token) for row in rows for token in range(row[1] or 0)
    )
    assert {row.doc_id for row in result if row.sequence_id is None} == {701, 702}
    assert Counter(
        pack_sequences(items_df.repartition(5), config).collect()
    ) == Counter(result)


def test_edge_case_documents_are_packed_with_exact_token_counts(spark):
    rows = [
        (1, "it's  two   spaces \n\n and 's <|endoftext|> 12 345  x \x1cy "),
        (2, " lead"),
        *corpus.make_edge_case_rows(),
    ]
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        expected[doc_id] += len(encoding.encode_ordinary(text or ""))
    result = pack_documents(
        corpus.with_conflicting_columns(documents(spark, rows, source=None))
    ).collect()
    for row in result:
        actual[row.doc_id] += row.n_tokens
    assert dict(actual) == dict(expected)
    assert len({row.sequence_id for row in result if row.doc_id == 9005}) == 2
    validate_and_group_sequences(result, PackingConfig())


def test_per_word_token_counting_matches_full_text_encoding(spark):
    rng = random.Random(3)
    fragments = [*"  \n\t\x1c\x85\xa0\u2003\u3000'.7é—の", "s", "re", "the", ""]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(4000)
    ]
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    result = count_tokens(documents(spark, rows)).collect()
    assert [row.n_tokens for row in result] == [
        len(encoding.encode_ordinary(row.text)) for row in result
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [], source="s")).collect() == []


def test_near_and_exact_duplicates_from_different_sources_never_share_a_sequence(
    spark, tmp_path
):
    clusters = {
        "near": [
            (doc_id, replace_words(generate_text("near", 150), 20 * doc_id))
            for doc_id in range(3)
        ],
        "nameless": [
            (None, replace_words(generate_text("nameless", 150), position))
            for position in (5, 5, 70)
        ],
        "blank": [(10, " \n "), (11, " \n ")],
    }
    rows = [
        (*row, f"{name} {i}")
        for name, cluster in clusters.items()
        for i, row in enumerate(cluster)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert (
        len({(row.sequence_id, row.source.split()[0]) for row in result})
        == len(result)
        == len(rows)
    )
    assert len({row.sequence_id for row in result}) == 3


def test_packing_efficiency_on_sample_corpus(spark):
    result = queries.packed_sequences(spark, corpus.get_sample_dir()).collect()
    assert sum(row.n_tokens for row in result) > 0.98 * 2048 * len(
        validate_and_group_sequences(result, PackingConfig())
    )


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    rng, ranks = random.Random(4), read_ranks()
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))
    texts = ["A lender, a lender. No lender! One lender\nor a lender"]
    texts += [
        "".join(rng.choices("  \n\n.,;:!?'sta7é\xa0", k=rng.randrange(12)))
        for _ in range(4000)
    ]
    encoding_spy = Mock(wraps=encoding)
    counts = _count_batch_tokens(
        [text.encode() for text in texts], encoding_spy, token_byte_lengths
    )
    assert counts.tolist() == [len(encoding.encode_ordinary(text)) for text in texts]
    assert sum(call.args[0].count("lender") for call in encoding_spy.method_calls) == 1
