"""Edit similarity checks for lines of space-separated words. Similarity is 1 - edit distance / longer length.

Spark's Levenshtein distance takes quadratic time in the line length, even with a tight threshold. It is therefore
computed only for pairs that cheaper lower and upper bounds cannot resolve. The result is still exact.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    call_function,
    ceil,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    octet_length,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    substr,
    transform,
    when,
    zip_with,
)

from loanloom.llm.expressions import common_prefix_length, let

_CHUNK_WORDS = 64

# A histogram of this many characters is faster than the affix filter, except on shorter lines.
_HISTOGRAM_CHARS = 32
_MIN_HISTOGRAM_LENGTH = 1000

# Unrelated prose averages fewer characters per edit than this.
_AFFIX_CHARS_PER_EDIT = 1.6

# Maximum number of characters probed to decide whether a prefix or suffix is worth comparing.
_PROBE_LENGTH = 32

# Above this length even the affix filter is slow, so the upper bounds are tried first.
_MAX_SPLIT_FIRST_LENGTH = 2000


def lengths_allow(
    similarity: float, one_length: Column, other_length: Column
) -> Column:
    """Check that the length difference alone does not exceed the allowed edit distance."""
    return F.abs(one_length - other_length) <= allowed_edits(
        similarity, one_length, other_length
    )


def is_similar(similarity: float, one: Column, other: Column) -> Column:
    """Check whether the character-level edit similarity of two lines is at least ``similarity``."""
    max_edits = allowed_edits(similarity, length(one), length(other))
    is_long = length(one) > _MAX_SPLIT_FIRST_LENGTH

    def check_distance(threshold: Column) -> Column:
        is_candidate = _passes_histogram_filter(one, other, threshold) & (
            is_long | _passes_affix_filter(one, other, threshold)
        )
        word_arrays = array(split(one, " "), split(other, " "))
        return is_candidate & let(
            word_arrays,
            lambda pair: _within_edit_distance(pair[0], pair[1], threshold, is_long),
        )

    return lengths_allow(similarity, length(one), length(other)) & let(
        max_edits, check_distance
    )


def allowed_edits(
    similarity: float, one_length: Column, other_length: Column
) -> Column:
    """Return the maximum edit distance at which lines of these lengths are still similar."""
    return floor(greatest(one_length, other_length) * (1 - similarity) + 1e-6).cast(
        "int"
    )


def _within_edit_distance(
    one_words: Column, other_words: Column, max_edits: Column, is_long: Column
) -> Column:
    """Check exactly whether the distance is within ``max_edits``, short-circuiting on a low enough upper bound."""

    def check_trimmed(trimmed: Column) -> Column:
        within_chunked_bound = (
            is_long
            & (size(trimmed[0]) > _CHUNK_WORDS)
            & (_chunked_upper_bound(trimmed[0], trimmed[1]) <= max_edits)
        )
        one_trimmed = _with_trailing_spaces(trimmed[0])
        other_trimmed = _with_trailing_spaces(trimmed[1])
        is_candidate = ~is_long | _passes_affix_filter(
            one_trimmed, other_trimmed, max_edits
        )
        return within_chunked_bound | (
            is_candidate
            & (call_function("levenshtein", one_trimmed, other_trimmed, max_edits) >= 0)
        )

    def check_anchored_bound(shared_words: Column) -> Column:
        has_high_overlap = (
            octet_length(_with_trailing_spaces(shared_words))
            > octet_length(_with_trailing_spaces(one_words)) / 2
        )
        return has_high_overlap & (
            _anchored_upper_bound(one_words, other_words, shared_words, max_edits)
            <= max_edits
        )

    within_upper_bound = (
        _wordwise_upper_bound(one_words, other_words) <= max_edits
    ) | let(array_intersect(one_words, other_words), check_anchored_bound)
    return within_upper_bound | let(
        _strip_common_affixes(one_words, other_words), check_trimmed
    )


def _passes_affix_filter(one: Column, other: Column, max_edits: Column) -> Column:
    """Check a lower bound on the edit distance, computed from the lines' prefixes and suffixes.

    Removing the same number of characters from the same end of both lines never increases their distance. For unrelated
    lines, a third of the text already exceeds ``max_edits`` and takes a ninth of the time to compare. A prefix or
    suffix that looks similar is unlikely to reject the pair, so it is skipped.
    """
    affix_length = ceil(_AFFIX_CHARS_PER_EDIT * (max_edits + 2)).cast("int")
    n_trimmed = greatest(
        length(one) - affix_length, length(other) - affix_length, lit(0)
    )

    def check_affixes(params: Column) -> Column:
        prefixes = (
            substr(line, lit(1), length(line) - params[1]) for line in (one, other)
        )
        suffixes = (substr(line, params[1] + 1) for line in (one, other))
        has_similar_prefix, has_similar_suffix = (
            2 * levenshtein(affix_fn(one, params[2]), affix_fn(other, params[2]))
            < params[2]
            for affix_fn in (left, right)
        )
        return (has_similar_prefix | (levenshtein(*prefixes) <= params[0])) & (
            has_similar_suffix | (levenshtein(*suffixes) <= params[0])
        )

    return let(
        array(max_edits, n_trimmed, least(max_edits, lit(_PROBE_LENGTH))), check_affixes
    )


def _wordwise_upper_bound(one_words: Column, other_words: Column) -> Column:
    """Compute an upper bound on the distance by comparing words by position and replacing each mismatch in full."""

    def word_cost(one: Column, other: Column) -> Column:
        return when(one == other, 0).otherwise(greatest(length(one), length(other)) + 1)

    return aggregate(
        zip_with(one_words, other_words, word_cost),
        lit(0),
        lambda acc, cost: acc + cost,
    )


def _anchored_upper_bound(
    one_words: Column, other_words: Column, shared_words: Column, max_edits: Column
) -> Column:
    """Compute a shift-tolerant upper bound by splitting both lines before anchor words and summing segment distances.

    Any ascending split points give a valid bound, but out-of-order anchors would make it loose.
    """
    stride = ceil(sqrt(size(shared_words)) / 2)
    anchor_positions = transform(
        F.filter(shared_words, lambda _, i: i % stride == 0),
        lambda word: array_position(other_words, word),
    )

    def drop_out_of_order(anchors: Column) -> Column:
        return F.filter(
            anchors,
            lambda anchor, i: anchor.between(get(anchors, i - 1), get(anchors, i + 1)),
        )

    def split_at_anchors(words: Column, anchors: Column) -> Column:
        starts = array_prepend(anchors, 1)
        ends = array_append(anchors, size(words) + 1)
        return zip_with(
            starts,
            ends,
            lambda start, end: _with_trailing_spaces(
                F.slice(words, start, end - start)
            ),
        )

    def segment_cost(one: Column, other: Column) -> Column:
        max_length = greatest(length(one), length(other))
        return (
            when(one == other, 0)
            .when(max_length > 2 * max_edits, max_length)
            .otherwise(levenshtein(one, other))
        )

    def sum_segment_costs(other_anchors: Column) -> Column:
        one_anchors = transform(
            other_anchors,
            lambda anchor: array_position(one_words, other_words[anchor - 1]),
        )
        sides = ((one_words, one_anchors), (other_words, other_anchors))
        costs = zip_with(
            *(
                let(sort_array(anchors), partial(split_at_anchors, words))
                for words, anchors in sides
            ),
            segment_cost
        )
        return aggregate(costs, lit(0), lambda acc, cost: acc + cost)

    return let(let(anchor_positions, drop_out_of_order), sum_segment_costs)


def _passes_histogram_filter(one: Column, other: Column, max_edits: Column) -> Column:
    """Check a lower bound on the edit distance, computed from character counts.

    Each edit removes at most one character and adds at most one. Characters outside the histogram share a single bin.
    """

    def count_diff(char: Column) -> Column:
        one_bytes, other_bytes = (
            octet_length(line) - octet_length(replace(line, char))
            for line in (one, other)
        )
        return (one_bytes - other_bytes) / octet_length(char)

    def check_bound(count_diffs: Column) -> Column:
        length_diff = length(one) - length(other)
        residual_diff = aggregate(
            count_diffs, length_diff.cast("double"), lambda acc, diff: acc - diff
        )
        l1_distance = aggregate(
            count_diffs, F.abs(residual_diff), lambda acc, diff: acc + F.abs(diff)
        )
        return l1_distance + F.abs(length_diff) <= 2 * max_edits

    chars = F.slice(array_distinct(split(one, "")), 1, _HISTOGRAM_CHARS)
    return (length(one) < _MIN_HISTOGRAM_LENGTH) | let(
        transform(chars, count_diff), check_bound
    )


def _chunked_upper_bound(one_words: Column, other_words: Column) -> Column:
    """Compute a shift-tolerant upper bound by summing distances over the same number of chunks from each line."""
    n_chunks = ceil(size(one_words) / _CHUNK_WORDS)

    def get_chunk(words: Column, chunk_no: Column) -> Column:
        start, end = (
            floor(size(words) * boundary / n_chunks)
            for boundary in (chunk_no - 1, chunk_no)
        )
        return _with_trailing_spaces(F.slice(words, start + 1, end - start))

    def add_chunk_distance(acc: Column, chunk_no: Column) -> Column:
        return acc + levenshtein(
            get_chunk(one_words, chunk_no), get_chunk(other_words, chunk_no)
        )

    return aggregate(sequence(lit(1), n_chunks), lit(0), add_chunk_distance)


def _strip_common_affixes(one_words: Column, other_words: Column) -> Column:
    """Strip the common prefix and suffix from both word arrays. This preserves their edit distance."""

    def trim(n_leading: Column) -> Column:
        n_trailing = common_prefix_length(reverse(one_words), reverse(other_words))
        n_shared = least(n_leading + n_trailing, size(one_words), size(other_words))
        return array(
            *(
                F.slice(words, n_leading + 1, size(words) - n_shared)
                for words in (one_words, other_words)
            )
        )

    return let(common_prefix_length(one_words, other_words), trim)


def _with_trailing_spaces(words: Column) -> Column:
    """Join ``words`` into a string with a space after every word, including the last."""
    return array_join(array_append(words, ""), " ")
