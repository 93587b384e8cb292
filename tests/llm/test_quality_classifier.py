from collections import Counter
from itertools import product

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.crf import ChainBatch
from loanloom.llm.quality_classifier import LineModel, fit_line_model, score_documents
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, count_by_columns


def good_lines(seed, count):
    return [generate_text((seed, i), 18) for i in range(count)]


def bad_lines(seed, count):
    """Generate synthetic, deliberately corrupted lines."""
    return [line.upper().replace(" ", "!! ") for line in good_lines(seed, count)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, "\n".join((good_lines if n % 4 else bad_lines)(n, 1 + n % 9)))
        for n in range(300)
    ] + corpus.make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (9001, 0),
        (9005, 1),
        (9006, 1),
    ]
    return fit_line_model(
        documents(spark, rows),
        make_labels_df(spark, labels),
        max_documents=250,
        max_lines=6,
    )


def test_forward_backward_matches_brute_force_enumeration():
    lengths = np.array([3, 0, 1, 5, 2])
    transition_weight = 1.3
    emission_scores = np.random.default_rng(1).normal(0, 2, lengths.sum())
    expected = []
    for chain in np.split(emission_scores, np.cumsum(lengths[lengths > 0])[:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + transition_weight * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected.extend(weights @ label_sequences / weights.sum())
    assert ChainBatch(lengths).marginals(
        emission_scores, transition_weight
    ) == pytest.approx(expected)


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    chains = ChainBatch(np.array([4, 1, 6]))
    params = rng.normal(size=4)
    data = (rng.normal(size=(11, 3)), rng.integers(0, 2, 11))
    numerical_gradient = [
        (
            chains.log_loss(params + delta, *data)[0]
            - chains.log_loss(params - delta, *data)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(4)
    ]
    assert chains.log_loss(params, *data)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_mixed_quality_lines_are_classified_and_weighted_by_length(spark, model):
    lines = good_lines("a", 4) + bad_lines("b", 3) + good_lines("c", 2)
    result = score_documents(
        documents(spark, [(1, "\n\n".join(lines))]),
        LineModel.from_json(model.to_json()),
    ).first()
    assert [round(score) for score in result.line_scores] == [1, 1, 1, 1, 0, 0, 0, 1, 1]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=[len(line.encode()) for line in lines])
    )
    assert model.stickiness > 0


def test_handles_edge_case_rows(spark, model):
    rows = [*corpus.make_edge_case_rows(), (1, "line\n" * 20_000)]
    result = score_documents(
        corpus.with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert count_by_columns(result, "doc_id", "text") == Counter(rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.score for row in result if not (row.text or "").strip()} == {0}
    assert len(count_by_columns(result, "text", "score")) == len(
        count_by_columns(result, "text")
    )
    corpus.assert_conflicting_columns_preserved(result, "score")


def test_handles_empty_training_and_scoring_inputs(spark):
    untrained_model = fit_line_model(documents(spark, []), make_labels_df(spark, []))
    assert score_documents(documents(spark, []), untrained_model).collect() == []
    assert (
        score_documents(documents(spark, [(1, "some words")]), untrained_model)
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    scores_df = queries.quality_scores(spark, corpus.get_sample_dir()).filter(
        "held_out"
    )
    labelled_rows = scores_df.join(
        queries.read_table(spark, corpus.get_sample_dir(), "labels"), "doc_id"
    ).collect()
    confusion_matrix = count_by_columns(labelled_rows, "quality", "predicted")
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
    assert confusion_matrix[0, 0] > 5
