"""Character-based blocking keys that match similar lines even when none of their SimHash blocks match.

Two lines within edit distance k share a subsequence of n - k characters, where n is the longer length. Short lines are
keyed by all such subsequences, so they have no false negatives. Longer lines have too many subsequences and are keyed
by character n-grams instead, with narrower n-grams for shorter lines. A pair becomes a candidate if it shares one rare
sampled n-gram or two common ones. This is almost certain for word-level changes, but less likely when edits are spread
so evenly that few n-grams remain intact.

The keys a pair matches on depend on its longer line, so each line also gets the keys for every length it could match.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, takewhile
from math import ceil, comb, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    when,
)

from loanloom.functions import exprs
from loanloom.llm.documents import store
from loanloom.llm.edit_similarity import allowed_edits
from loanloom.operators.lineage import passing_copy
from loanloom.operators.sizing import get_largest_input_bytes
from loanloom.operators.skew import find_hot_keys
from loanloom.operators.unions import union_all

# A line counts as short if it has at most this many subsequences and cannot fit several non-overlapping n-grams.
_MAX_SUBSEQUENCES = 1000
_MAX_SHORT_LINE_LENGTH = 32

# Maps the maximum line length to the n-gram width in bytes.
_NGRAM_WIDTHS = {29: 7, 59: 10, 119: 12, 2**31: 16}

# Probability of sampling none of the n-grams left intact by word-level changes, for a pair exactly at the threshold.
_SAMPLING_MISS_PROBABILITY = 1e-6
_WORDS_PER_NGRAM = 4

# An n-gram above this frequency may be boilerplate, which would require comparing all lines that contain it. Similar
# lines match over most of their length, so they also share a second n-gram at least the minimum gap away.
_MAX_RARE_FREQUENCY = 8
_MIN_GAP_PERCENT = 33

# Shuffling all n-grams at once would take several times the disk space of the input lines, so they are processed in
# sequential slices: one per _BYTES_PER_SLICE of stored input, up to _MAX_SLICES. The slice count doesn't affect the keys.
_BYTES_PER_SLICE = 2**25
_MAX_SLICES = 8

# Write and shuffle costs grow with the column count, so fields are packed in pairs until an n-gram is known to repeat.
_PACK_EXPRS = (
    "shiftleft(bigint(width), 48) | shiftrightunsigned(bucket, 16) AS bucket",
    "shiftleft(bigint(length), 32) | (length(bytes) - 2) AS sizes",
)
_UNPACK_EXPRS = (
    "int(shiftright(bucket, 48)) AS width",
    "int(shiftright(sizes, 32)) AS length",
    f"int(sizes & {2**32 - 1}) AS n_bytes",
)

# Spark only uses radix sort when the sort key is a single numeric column.
_BUCKET_WINDOW = "PARTITION BY salted"


def build_blocking_keys(contents: DataFrame, similarity: float) -> DataFrame:
    """Build each ``node``'s blocking keys (``bucket``) from its normalized ``content``. May return duplicates."""
    lines = contents.select("node", "content", F.length("content").alias("length"))
    lengths = range(1, _MAX_SHORT_LINE_LENGTH + 1)
    max_short_length = max(
        takewhile(
            lambda length: comb(length, _max_edits(length, similarity))
            <= _MAX_SUBSEQUENCES,
            lengths,
        )
    )
    n_slices = min(
        get_largest_input_bytes(contents) // _BYTES_PER_SLICE + 1, _MAX_SLICES
    )
    ngram_keys = _ngram_keys(
        _sample_ngrams(lines, similarity, max_short_length), similarity, n_slices
    )
    return _subsequence_keys(lines, similarity, max_short_length).union(ngram_keys)


def _max_edits(length: int, similarity: float) -> int:
    return int(length * (1 - similarity) + 1e-6)


def _subsequence_keys(
    lines: DataFrame, similarity: float, max_short_length: int
) -> DataFrame:
    """Build subsequence keys for pairs whose longer line has at most ``max_short_length`` characters."""
    deletion_specs = set()
    for longer_length in range(1, max_short_length + 1):
        common_length = longer_length - _max_edits(longer_length, similarity)
        deletion_specs |= {
            (length, length - common_length)
            for length in range(common_length, longer_length + 1)
        }

    # Each gap column holds the position of a character to delete. Positions past the end of the line are no-ops.
    gap_cols = [f"gap_{i}" for i in range(_max_edits(max_short_length, similarity) + 1)]
    encoded_patterns = ";".join(
        ",".join(
            map(
                str, (length, *positions, *[length + 1] * (len(gap_cols) - n_deletions))
            )
        )
        for length, n_deletions in sorted(deletion_specs)
        for positions in combinations(range(1, length + 1), n_deletions)
    )
    patterns = lines.sparkSession.range(1, numPartitions=1).select(
        explode(split(lit(encoded_patterns), ";")).alias("way")
    )
    patterns = patterns.selectExpr(
        *(
            f"int(split(way, ',')[{i}]) AS {name}"
            for i, name in enumerate(["length", *gap_cols])
        )
    )
    segments = (
        f"substring(content, {prev_gap} + 1, {gap} - {prev_gap} - 1)"
        for prev_gap, gap in zip(["0", *gap_cols], gap_cols)
    )
    line_patterns = lines.filter(col("length") <= max_short_length).join(
        broadcast(patterns), "length"
    )
    return line_patterns.selectExpr(
        "node", f"xxhash64(concat({', '.join(segments)}), 0) AS bucket"
    )


def _ngram_keys(ngrams: DataFrame, similarity: float, n_slices: int) -> DataFrame:
    """Build keys for longer lines: one per line pair aligned on a rare n-gram, one per distant common n-gram pair."""
    with passing_copy(
        ngrams, "grams", {"parquet.enable.dictionary": "false"}
    ) as sampled:
        slices = _iter_repeated_buckets(
            lambda number, count: sampled.filter(f"pmod(bucket, {count}) = {number}"),
            n_slices,
        )
        matches = union_all(
            [
                store(_match_rare_ngrams(slice_df, similarity), "grams")
                for slice_df in slices
            ]
        )
    rare_keys = matches.filter("partner IS NOT NULL").selectExpr(
        "explode(array(node, partner)) AS member", "xxhash64(node, partner) AS bucket"
    )

    position_percent = "int(start * 100L / greatest(n_bytes + 3 - width, 1))"
    common_ngrams = (
        matches.filter("partner IS NULL")
        .repartition("node")
        .groupBy("node", "width", "bucket")
    )
    spans = common_ngrams.agg(
        *exprs(f"min({position_percent}) AS first", f"max({position_percent}) AS last")
    )
    agg_exprs = (
        "collect_list(struct(bucket, first, last)) AS held",
        "min(first) AS earliest",
        "max(last) AS latest",
    )
    ngrams_by_line = (
        spans.groupBy("node", "width")
        .agg(*exprs(*agg_exprs))
        .filter(f"latest - earliest >= {_MIN_GAP_PERCENT}")
    )
    with passing_copy(ngrams_by_line, "grams") as lines:
        slices = _iter_repeated_buckets(partial(_distant_pair_keys, lines), n_slices)
        common_keys = [
            store(slice_df.select("node", "bucket"), "keys") for slice_df in slices
        ]
    return union_all([rare_keys.toDF("node", "bucket"), *common_keys])


def _distant_pair_keys(lines: DataFrame, number: int, n_slices: int) -> DataFrame:
    """Build one slice of the keys for distant pairs of n-grams in the ``held`` column.

    Pairs that are too close together or belong to other slices are never generated.
    """
    left_filter = f"pmod(gram.bucket, {n_slices}) = {number} AND latest - gram.first >= {_MIN_GAP_PERCENT}"
    right_filter = f"gram.last - one.first >= {_MIN_GAP_PERCENT}"
    left_ngrams = lines.selectExpr(
        "node", "held", f"explode(filter(held, gram -> {left_filter})) AS one"
    )
    pairs = left_ngrams.selectExpr(
        "node", "one", f"explode(filter(held, gram -> {right_filter})) AS other"
    )
    return pairs.selectExpr("node", "xxhash64(one.bucket, other.bucket) AS bucket")


def _iter_repeated_buckets(
    get_slice: Callable[[int, int], DataFrame], n_slices: int
) -> Iterator[DataFrame]:
    """For each slice, yield the rows whose ``bucket`` occurs more than once, with an ``is_rare`` flag.

    ``get_slice`` takes a slice index and the slice count, and must return complete buckets. Hot buckets are known to be
    common, so their rows don't need to be co-located and are salted by node to avoid skew.
    """
    hot_keys = find_hot_keys(get_slice(0, 1), ["bucket"])
    is_hot = hot_keys.match(["bucket"]) if hot_keys else "false"
    is_rare = f"count <= {_MAX_RARE_FREQUENCY} AND salted = bucket AS is_rare"
    for slice_idx in range(n_slices):
        slice_df = get_slice(slice_idx, n_slices).selectExpr(
            "*", f"IF({is_hot}, xxhash64(bucket, node), bucket) AS salted"
        )
        with_counts = slice_df.selectExpr(
            "*", f"count(*) OVER ({_BUCKET_WINDOW}) AS count"
        )
        yield with_counts.filter("count > 1 OR salted <> bucket").selectExpr(
            "*", is_rare
        )


def _match_rare_ngrams(ngrams: DataFrame, similarity: float) -> DataFrame:
    """Emit each rare n-gram once per ``partner``, a later node that could be within the allowed edit distance.

    Common n-grams pass through with a null partner. If an n-gram is intact, the edits must account for the length
    differences both before and after it. Each edit accounts for one byte, or up to four with multibyte characters. This
    position filter rejects most spurious matches.
    """
    ngrams = ngrams.selectExpr("*", *_UNPACK_EXPRS)
    occurrence = "struct(node, start, length, n_bytes)"
    with_peers = ngrams.selectExpr(
        "*",
        f"collect_list(IF(is_rare, {occurrence}, NULL)) OVER ({_BUCKET_WINDOW}) AS peers",
    )
    pairs = with_peers.selectExpr("*", "explode_outer(peers) AS peer")
    max_edits = allowed_edits(similarity, col("length"), col("peer.length"))
    byte_shift = expr(
        "abs(start - peer.start) + abs(n_bytes - start - (peer.n_bytes - peer.start))"
    )
    max_byte_shift = max_edits + least(
        3 * max_edits, expr("n_bytes - length + (peer.n_bytes - peer.length)")
    )
    is_aligned = (expr("abs(length - peer.length)") <= max_edits) & (
        byte_shift <= max_byte_shift
    )
    matches = pairs.filter(~col("is_rare") | (expr("node < peer.node") & is_aligned))
    return matches.selectExpr(
        "node", "width", "bucket", "start", "n_bytes", "peer.node AS partner"
    )


def _sample_ngrams(
    lines: DataFrame, similarity: float, max_short_length: int
) -> DataFrame:
    """Sample n-grams, with their ``start`` and line ``sizes``, by hash so that similar lines get similar samples."""
    n_samples = ceil(-log(_SAMPLING_MISS_PROBABILITY) / similarity**_WORDS_PER_NGRAM)
    widths, min_length = [], max_short_length + 1
    for max_length, width in _NGRAM_WIDTHS.items():
        if min_length <= max_length:
            widths.append(
                when(
                    col("length").between(
                        min_length - _max_edits(min_length, similarity), max_length
                    ),
                    width,
                )
            )
            min_length = max_length + 1
    padded = concat(lit(" "), "content", lit(" ")).cast("binary").alias("bytes")
    # Repetitive lines have fewer distinct n-grams, so they need a higher sampling rate.
    distinct_tokens = array_distinct(regexp_extract_all("content", lit("[^ ]{1,8}"), 0))
    # Make this non-nullable, or Spark would evaluate it a second time for an inferred null filter.
    distinct_bytes = coalesce(
        octet_length(array_join(distinct_tokens, " ")), lit(0)
    ).alias("variety")
    with_widths = lines.select("node", "length", padded, distinct_bytes).select(
        "*", explode(array(*widths)).alias("width")
    )
    with_widths = with_widths.filter("width IS NOT NULL").selectExpr(
        "*", "greatest(length(bytes) - width + 1, 1) AS n_grams"
    )
    starts = with_widths.selectExpr("*", "explode(sequence(1, n_grams)) AS start")
    ngrams = starts.selectExpr(
        "*", "xxhash64(substring(bytes, start, width)) AS bucket"
    )
    sampled = ngrams.filter(
        f"(bucket & {2**30 - 1}) * variety < {float(n_samples * 2**30)}D"
    )
    return sampled.selectExpr("node", "start", *_PACK_EXPRS)
