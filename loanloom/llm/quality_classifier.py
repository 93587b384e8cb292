"""Score document quality by labelling each line good or bad with a conditional random field (CRF).

Each line is classified from its own features and those of the previous and next lines, and its label also depends on
the adjacent labels. A document's score is the length-weighted mean of its lines' probabilities of being good, which is
the expected fraction of good text. All features are derived from the text alone.
"""

import json
from dataclasses import asdict, dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from loanloom.llm.arrays import ngram_hashes, mix64, is_run_start, concat_ranges
from loanloom.llm.crf import ChainBatch
from loanloom.llm.documents import temp_column_name, text_or_empty
from loanloom.llm.words import TokenizedTexts, iter_text_chunks

# Character classes whose fraction of a line is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~+=_\\",
    "markup": "|<>[]{}",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "ends_sentence",
    "stutters",
    "repeated_phrases",
    "log_word_length",
    "log_words",
    "log_document_words",
)

_NGRAM_SIZE = 3


@dataclass(frozen=True)
class LineModel:
    """Fitted parameters of the line quality CRF.

    Attributes:
        centers, scales: Means and scales used to standardise ``FEATURES``.
        weights: Coefficients for the current, previous and next line's features, the first/last flags and the intercept.
        stickiness: The transition weight: the log-odds of adjacent lines having the same label.
    """

    centers: list[float]
    scales: list[float]
    weights: list[float]
    stickiness: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "LineModel":
        return cls(**json.loads(text))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 64,
    l2_penalty: float = 1.0,
) -> LineModel:
    """Fit a line model, applying each document's label from ``labels`` (``doc_id``, ``quality``) to all of its lines.

    Null ids and labels are ignored, an id with conflicting labels counts as good, and an id with several texts counts
    once. If there are no labelled lines, the model predicts 0.5 for every line.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        labels: Document labels: 1 for good, 0 for bad.
        max_documents: Maximum sample size. The labelled ids with the smallest hashes are selected.
        max_lines: Maximum lines used per sampled document, evenly spaced. Together with ``max_documents``, this limits
            the data collected to the driver, to 50 MB by default. Features are computed on the full texts.
        l2_penalty: The strength of the ridge penalty.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("quality") == 1).alias("good")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "good").agg(F.max("text").alias("text"))

    def sample_lines(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_sample_lines(chunk, max_lines) for chunk in iter_text_chunks(batch)]
        )

    line_features = arrow_udf(sample_lines, "array<double>")("text").alias("lines")
    examples = (
        texts.select(xxhash64("doc_id").alias("draw"), "good", line_features)
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(examples["lines"]).to_numpy().reshape(-1, len(FEATURES))
    n_lines = pc.list_value_length(examples["lines"]).to_numpy() // len(FEATURES)

    # Labels are constant within a document, so concatenate two of every three documents to create label transitions.
    chains = ChainBatch(
        np.add.reduceat(n_lines, np.flatnonzero(np.arange(len(n_lines)) % 3 != 2))
    )
    scaling_data = features if len(features) else np.zeros((1, len(FEATURES)))
    centers = scaling_data.mean(axis=0)
    scales = np.maximum(scaling_data.std(axis=0), 0.05)
    line_labels = np.repeat(examples["good"].to_numpy(), n_lines).astype(float)
    weights, transition_weight = chains.fit(
        _add_context_features((features - centers) / scales, chains),
        line_labels,
        l2_penalty,
    )
    return LineModel(
        centers.tolist(), scales.tolist(), weights.tolist(), transition_weight
    )


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``line_scores`` with one probability per non-blank line.

    Existing columns with these names are overwritten. A null or blank text scores 0. Rows are scored independently,
    without a shuffle, so ids and duplicate rows have no effect.
    """

    def score_texts(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_batch(chunk, model) for chunk in iter_text_chunks(batch)]
        )

    result_col = temp_column_name(docs, "scores")
    scored = docs.withColumn(
        result_col,
        arrow_udf(score_texts, "score double, line_scores array<double>")(
            text_or_empty()
        ),
    )
    return scored.withColumns(
        {name: col(result_col)[name] for name in ("score", "line_scores")}
    ).drop(result_col)


def extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``FEATURES`` and byte length of each non-blank line, and the number of such lines per text."""
    words = TokenizedTexts(texts)
    data = np.frombuffer(words.data, np.uint8)
    line_bounds = np.unique(
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )
    word_offsets = line_bounds[:-1]
    n_words = np.diff(line_bounds)
    starts = words.starts[word_offsets]
    ends = words.ends[line_bounds[1:] - 1]
    doc_indices = words.owners[word_offsets]
    word_bytes = np.add.reduceat(words.ends - words.starts, word_offsets)

    def compute_char_fraction(characters: str) -> np.ndarray:
        mask = words.data.translate(
            bytes(chr(code) in characters for code in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / word_bytes

    hashes = words.hashes()
    repeats_previous_word = ~is_run_start(hashes, words.owners)
    columns = (
        *map(compute_char_fraction, _CHARACTER_CLASSES.values()),
        np.isin(data[ends - 1], list(b'.?"')),
        np.add.reduceat(repeats_previous_word, word_offsets) / n_words,
        np.add.reduceat(_starts_repeated_ngram(words, hashes), word_offsets) / n_words,
        np.log(word_bytes / n_words),
        np.log(n_words),
        np.log(words.counts[doc_indices]),
    )
    return (
        np.column_stack(columns),
        ends - starts,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _starts_repeated_ngram(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start an n-gram occurring more than once in the same text."""
    starts = words.window_starts(_NGRAM_SIZE)
    ngram_keys = ngram_hashes(hashes, _NGRAM_SIZE)[starts] + mix64(
        words.owners[starts].view(np.uint64)
    )
    order = np.argsort(ngram_keys)
    is_first = is_run_start(ngram_keys[order])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[order]] = ~(is_first & np.roll(is_first, -1))
    return is_repeated


def _add_context_features(features: np.ndarray, chains: ChainBatch) -> np.ndarray:
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[chains.firsts] = next_features[chains.lasts] = 0
    flags = np.zeros((len(features), 3))
    flags[chains.firsts, 0] = flags[chains.lasts, 1] = flags[:, 2] = 1
    return np.hstack([features, prev_features, next_features, flags])


def _sample_lines(texts: list[bytes], max_lines: int) -> pa.Array:
    features, _, n_lines = extract_line_features(texts)
    n_sampled = np.minimum(n_lines, max_lines)
    offsets, line_counts, sample_sizes = (
        np.repeat(x, n_sampled)
        for x in (np.cumsum(n_lines) - n_lines, n_lines, n_sampled)
    )
    return _to_list_array(
        features[
            offsets + concat_ranges(0, n_sampled) * line_counts // sample_sizes
        ].ravel(),
        n_sampled * len(FEATURES),
    )


def _score_batch(texts: list[bytes], model: LineModel) -> pa.Array:
    features, lengths, n_lines = extract_line_features(texts)
    chains = ChainBatch(n_lines)
    emissions = (
        _add_context_features((features - model.centers) / model.scales, chains)
        * model.weights
    ).sum(axis=1)
    line_scores = chains.marginals(emissions, model.stickiness)
    doc_indices = np.repeat(np.arange(len(texts)), n_lines)
    good_bytes, total_bytes = (
        np.bincount(doc_indices, weights, len(texts))
        for weights in (line_scores * lengths, lengths)
    )
    scores = good_bytes / np.maximum(total_bytes, 1)
    return pa.StructArray.from_arrays(
        [scores, _to_list_array(line_scores, n_lines)], ["score", "line_scores"]
    )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
