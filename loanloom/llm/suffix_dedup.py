"""Byte-level exact substring deduplication using blockwise suffix sorting.

Equal substrings are adjacent in a suffix array, but shuffling one entry per byte would move many times the corpus size.
Instead, suffixes are sharded by anchor (a minimizer): the minimum n-gram hash within their first ``length`` bytes.

* Suffixes with the same ``length``-byte prefix have the same anchor, so each shard can be sorted independently.
* Consecutive suffixes usually share an anchor, so they are shuffled together as one text segment.
* A suffix whose anchor is unique in the corpus cannot be a duplicate, so it is filtered out before the shuffle.
* Identical segments are aggregated with a count, so heavily duplicated text is sorted only once.
* Skewed anchors with too much distinct text are split using longer anchors, up to the full ``length``.

Hashes are used only for partitioning. ``SuffixSorter`` compares the actual bytes to determine what is removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanloom.functions import exprs
from loanloom.llm.arrays import (
    ngram_hashes,
    is_run_start,
    concat_ranges,
    sliding_argmin,
)
from loanloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    annotate_sparse,
    select_keyed_texts,
    store,
    text_or_empty,
)
from loanloom.llm.expressions import let, merge_spans, span, total_length
from loanloom.llm.suffix_sort import SuffixSorter
from loanloom.operators.joins import maybe_among
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.operators.unions import union_all

# A run is the suffixes in [``start``, ``end``) that share an ``anchor``, found at ``n_anchors`` distinct positions.
_RUN_COLUMNS = ("start", "end", "anchor", "n_anchors")

# Number of suffixes to compute anchors for at a time, regardless of text length.
_CHUNK_SIZE = 2**16


def dedup_byte_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2**21
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries, and are detected on the original input, before any removal. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Null text is treated as empty, and texts shorter than
    ``length`` are unchanged.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        length: Minimum length of a repeated substring to remove, in bytes.
        shard_bytes: Approximate bytes of text a task sorts at once. Does not affect the result.

    Returns:
        Every row of ``docs`` with ``n_bytes``, the merged byte ranges ``removed_spans``, their total length
        ``n_removed``, and ``kept_bytes``, which is binary because a span may split a multi-byte character. Existing
        columns with these names are overwritten.
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    annotated = annotate_sparse(
        docs, store(_find_repeated_spans(texts, length, shard_bytes), "spans")
    )
    content = text_or_empty().cast("binary")
    nullable_spans = col("removed_spans")
    cleaned = arrow_udf(_remove_byte_spans, "binary")(
        when(F.size(nullable_spans) > 0, content), nullable_spans
    )
    spans = coalesce(nullable_spans, array())
    return annotated.withColumns(
        {
            "n_bytes": F.length(content).cast("long"),
            "removed_spans": spans,
            "n_removed": total_length(spans),
            "kept_bytes": coalesce(cleaned, content),
        }
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    window_size = max(2 * length // 3, 1)
    runs = store(
        texts.select(*KEY, inline(_anchor_runs_column(length, window_size))), "runs"
    )
    dup_anchors = store(
        runs.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "anchors",
    )
    candidates = (
        runs.join(dup_anchors, "anchor")
        .groupBy(*KEY)
        .agg(collect_set(struct(*_RUN_COLUMNS)).alias("runs"))
    )
    candidates = store(candidates, "suspects")

    prefiltered = maybe_among(texts, "variant", candidates.select("variant"))
    candidate_texts = prefiltered.join(candidates, KEY).selectExpr(
        "*", "0L AS offset", "1L AS copies"
    )
    segments = _split_skewed_anchors(
        _extract_segments(candidate_texts, length), length, window_size, shard_bytes
    )
    n_bytes = segments.agg(F.sum("size")).first()[0] or 0
    shard = pmod(
        xxhash64("anchor"),
        lit(max(n_bytes // shard_bytes, get_shuffle_partitions(texts))),
    )
    unique_runs = segments.withColumn("shard", shard).groupBy("shard")
    unique_runs = unique_runs.applyInArrow(
        lambda rows: _find_unique_suffixes(rows, length),
        f"{KEY_SCHEMA}, start long, end long",
    )
    unique_runs = unique_runs.groupBy(*KEY).agg(
        collect_list(struct("start", "end")).alias("singles")
    )
    return candidates.join(unique_runs, KEY, "left").select(
        *KEY, _covered_bytes(length).alias("removed_spans")
    )


def _anchor_runs_column(length: int, window_size: int) -> Column:
    """Compute the anchor runs of the ``text`` column, using a minimizer window of ``window_size`` n-grams."""
    run_type = f"array<struct<{', '.join(f'{name}: long' for name in _RUN_COLUMNS)}>>"

    def find_runs(batch: pa.Array) -> pa.Array:
        all_runs = [_anchor_runs(text.as_py(), length, window_size) for text in batch]
        fields = pa.StructArray.from_arrays(
            list(np.concatenate(all_runs, axis=1)), _RUN_COLUMNS
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(runs.shape[1] for runs in all_runs)], dtype=np.int32),
            fields,
        )

    return arrow_udf(find_runs, run_type)("text")


def _anchor_runs(text: bytes, length: int, window_size: int) -> np.ndarray:
    """Return the anchor runs of one text as an array with one row per field in ``_RUN_COLUMNS``."""
    runs = [np.empty((len(_RUN_COLUMNS), 0), np.int64)]
    for offset in range(0, len(text) - length + 1, _CHUNK_SIZE):
        chunk = np.frombuffer(text, np.uint8)[
            offset : offset + _CHUNK_SIZE + length - 1
        ]
        hashes = ngram_hashes(chunk, length - window_size + 1)
        anchor_positions = sliding_argmin(hashes, window_size)
        changes = np.flatnonzero(is_run_start(anchor_positions))
        anchors = hashes[anchor_positions[changes]].view(np.int64)
        # Periodic text produces consecutive runs with the same anchor. Merge them, up to a bounded length.
        starts = np.flatnonzero(is_run_start(anchors, changes // length))
        bounds = np.append(changes[starts], len(anchor_positions)) + offset
        runs.append(
            np.array(
                [
                    bounds[:-1],
                    bounds[1:],
                    anchors[starts],
                    np.diff(np.append(starts, len(changes))),
                ]
            )
        )
    return np.concatenate(runs, axis=1)


def _extract_segments(texts: DataFrame, length: int) -> DataFrame:
    """Extract and deduplicate the text segment of each run. The key and ``offset`` are valid only if ``copies`` is 1."""

    def build_segments(text: Column) -> Column:
        def build_segment(run: Column) -> Column:
            size = run["end"] - run["start"] + length - 1
            return struct(
                run["anchor"],
                run["start"],
                text.substr((run["start"] + 1).cast("int"), size.cast("int")),
            )

        return transform("runs", build_segment)

    exploded = inline(let(col("text"), build_segments)).alias("anchor", "start", "text")
    grouped = texts.select(*KEY, "offset", "copies", exploded).groupBy("anchor", "text")
    location_aggs = (
        "min(doc) AS doc",
        "min(variant) AS variant",
        "min(offset + start) AS offset",
    )
    deduplicated = grouped.agg(*exprs("sum(copies) AS copies", *location_aggs))
    return store(deduplicated.withColumn("size", F.length("text")), "segments")


def _split_skewed_anchors(
    segments: DataFrame, length: int, window_size: int, shard_bytes: int
) -> DataFrame:
    """Split skewed anchors using longer ones, until each fits in a shard or covers the full ``length`` bytes."""
    balanced_parts = []
    while window_size > 1:
        sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed = store(
            sizes.filter(col("size") > shard_bytes).select("anchor"), "anchors"
        )
        if skewed.isEmpty():
            break
        balanced_parts.append(segments.join(skewed, "anchor", "left_anti"))
        window_size = max(window_size // 4, 1)
        segments = _extract_segments(
            segments.join(skewed, "anchor").withColumn(
                "runs", _anchor_runs_column(length, window_size)
            ),
            length,
        )
    return union_all([*balanced_parts, segments])


def _find_unique_suffixes(segments: pa.Table, length: int) -> pa.Table:
    """Sort a shard's suffixes and return the runs of suffixes whose first ``length`` bytes are unique."""
    sizes, copies, offsets = (
        segments[name].to_numpy().astype(np.int64)
        for name in ("size", "copies", "offset")
    )
    n_suffixes = sizes - length + 1
    sorter = SuffixSorter(b"".join(segments["text"].to_pylist()))
    is_repeat = sorter.repeated(
        concat_ranges(np.cumsum(sizes) - sizes, n_suffixes), length
    )

    segment_indices = np.repeat(np.arange(len(sizes)), n_suffixes)
    is_unique = ~is_repeat & (copies[segment_indices] == 1)
    is_boundary = is_run_start(segment_indices, is_unique)
    starts = concat_ranges(offsets, n_suffixes)
    is_first = is_boundary & is_unique
    is_last = np.roll(is_boundary, -1) & is_unique
    keys = segments.select(KEY).take(segment_indices[is_first])
    return keys.append_column("start", pa.array(starts[is_first])).append_column(
        "end", pa.array(starts[is_last] + 1)
    )


def _covered_bytes(length: int) -> Column:
    """Return the merged byte spans of substrings that start in candidate ``runs`` but not unique runs (``singles``)."""

    def get_bounds(run_field: str, unique_field: str) -> Column:
        return sort_array(
            concat(
                col("runs")[run_field], coalesce(col("singles")[unique_field], array())
            )
        )

    repeat_runs = F.filter(
        zip_with(get_bounds("start", "end"), get_bounds("end", "start"), span),
        lambda s: s["start"] < s["end"],
    )
    return let(
        transform(repeat_runs, lambda run: span(run["start"], run["end"] + length - 1)),
        merge_spans,
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        keep_starts = [0, *(s["end"] for s in text_spans)]
        keep_ends = [*(s["start"] for s in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))

    pairs = zip(texts, spans)
    return pa.array(
        (
            remove_spans(text.as_py(), text_spans.as_py()) if text.is_valid else None
            for text, text_spans in pairs
        ),
        pa.binary(),
    )
