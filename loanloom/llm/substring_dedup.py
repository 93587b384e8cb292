"""Word-level substring deduplication with a count-min sketch prefilter.

Most word windows (n-grams) are unique, and grouping all of them exactly would shuffle several times the corpus size.
Instead, two passes run over the same blocks of documents:

1. Each block emits a sparse sketch, four bytes per distinct window. The sketches are merged, and windows with an
   estimated count above one become duplicate candidates. Count-min never underestimates, so no duplicate is missed.
2. Only the candidates are grouped exactly, by 128-bit hash, to find the first occurrence of each.

A fixed-size sketch would saturate, and one that scales with the corpus can't be broadcast. The sketch is therefore
hash-partitioned into as many shards as there are blocks, and no task holds more than one shard. Each block emits a
distinct window only once, which limits skew: even a very common passage adds at most one entry per block to its shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanloom.llm.arrays import ngram_hashes, mix64, is_run_start
from loanloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    annotate_sparse,
    select_keyed_texts,
    temp_column_name,
    store,
    text_or_empty,
)
from loanloom.llm.expressions import total_length
from loanloom.llm.words import TokenizedTexts, iter_text_chunks
from loanloom.operators.sizing import get_shuffle_partitions

# These settings overestimate the count of about 1% of unique windows.
_SKETCH_DEPTH = 4
_CELLS_PER_WINDOW = 3

# Rows shuffled between blocks and shards hold one array per field, with one element per window.
_ROUTING_SCHEMA = "block long, shard long"
_OCCURRENCES_SCHEMA = "doc array<long>, variant array<long>, start array<int>"

_CLEANED_TEXT_TYPE = pa.struct({"text": pa.string(), "n_words": pa.int64()})


def dedup_substrings(
    docs: DataFrame, window: int = 20, block_bytes: int = 2**22
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word position. Duplicates are detected on the original
    input, before any removal. Words are whitespace-delimited and compared without normalization. Null texts and texts
    shorter than ``window`` are unchanged. Duplicate rows are treated as one document.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        window: Minimum length of a passage to remove, in words.
        block_bytes: Approximate bytes of text a task processes at once. Does not affect the result.

    Returns:
        Every row of ``docs`` with deduplicated ``text``, the original word count ``n_words``, the merged word ranges
        ``removed_spans`` and their total length ``n_removed``. Existing columns with these names are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    annotated = annotate_sparse(
        docs,
        store(
            _find_repeated_spans(select_keyed_texts(docs), window, block_bytes), "spans"
        ),
    )
    annotated = annotated.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    cleaned_col = temp_column_name(docs, "cut")
    annotated = annotated.withColumn(
        cleaned_col,
        arrow_udf(_remove_word_spans, "text string, n_words long")(
            text_or_empty(), "removed_spans"
        ),
    )
    columns = {
        "text": when(col("text").isNotNull(), col(cleaned_col)["text"]),
        "n_words": col(cleaned_col)["n_words"],
        "n_removed": total_length("removed_spans"),
    }
    return annotated.withColumns(columns).drop(cleaned_col)


def estimate_counts(
    items: np.ndarray, counts: np.ndarray, width: int, depth: int = _SKETCH_DEPTH
) -> np.ndarray:
    """Build a count-min sketch from ``items`` and ``counts``, and return an upper bound on each item's total count."""
    estimates = np.full(len(items), np.inf)
    for row in range(depth):
        cells = _scale_hashes(mix64(items.astype(np.uint64), row), width)
        np.minimum(estimates, np.bincount(cells, counts, width)[cells], out=estimates)
    return estimates


def _find_repeated_spans(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(n_bytes // block_bytes, get_shuffle_partitions(texts))
    # Blocks are deterministic, so both passes and any retry see the same data. Duplicate rows are dropped map-side.
    grouped = texts.filter(octet_length("text") >= 2 * window - 1).groupBy(
        pmod(xxhash64(*KEY), lit(n_blocks)).alias("block")
    )
    blocks = grouped.agg(
        sort_array(collect_set(struct(*KEY, "text"))).alias("documents")
    ).groupBy("block")

    sketches = blocks.applyInArrow(
        lambda block: _sketch_block(_Block(block, window), n_blocks),
        f"{_ROUTING_SCHEMA}, item array<int>, count array<byte>",
    )
    candidate_flags = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, f"{_ROUTING_SCHEMA}, suspect array<boolean>"
    )
    candidates = blocks.cogroup(
        store(candidate_flags, "verdicts").groupBy("block")
    ).applyInArrow(
        lambda block, flags: _route_candidates(_Block(block, window), flags, n_blocks),
        f"{_ROUTING_SCHEMA}, high array<long>, low array<long>, later array<boolean>, {_OCCURRENCES_SCHEMA}",
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_repeats, f"{_ROUTING_SCHEMA}, {_OCCURRENCES_SCHEMA}"
    )
    spans = duplicates.groupBy("block").applyInArrow(
        lambda rows: _merge_windows(rows, window), f"{KEY_SCHEMA}, start long, end long"
    )
    return spans.groupBy(*KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_spans")
    )


class _Block:
    """A block's tokenized documents, in corpus order, and their word windows."""

    def __init__(self, row: pa.Table, window: int) -> None:
        self.number = row["block"][0].as_py()
        self.window = window
        self.documents = row["documents"][0].values
        self.words = TokenizedTexts(
            self.documents.field("text").cast(pa.large_binary()).to_pylist()
        )
        self.starts = self.words.window_starts(window)

    def window_hashes(self, seed: int) -> np.ndarray:
        return ngram_hashes(self.words.hashes(seed), self.window)[self.starts]

    def occurrences(self, window_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return the document key and starting word offset of each given window."""
        starts = self.starts[window_indices]
        doc_indices = self.words.owners[starts]
        keys = {
            name: self.documents.field(name).to_numpy()[doc_indices] for name in KEY
        }
        return {
            **keys,
            "start": (starts - self.words.bounds[doc_indices]).astype(np.int32),
        }


def _sketch_block(block: _Block, n_shards: int) -> pa.Table:
    """Build a block's sparse sketch, sorted by hash. The high 32 bits select the shard and the low 32 the cells."""
    hashes, counts = np.unique(block.window_hashes(0), return_counts=True)
    routing_keys = {"block": block.number, "shard": _scale_hashes(hashes, n_shards)}
    return _pack(
        **routing_keys,
        item=hashes.astype(np.int32),
        count=np.minimum(counts, 2).astype(np.int8),
    )


def _merge_sketches(rows: pa.Table) -> pa.Table:
    entries = _unpack(rows)
    estimates = estimate_counts(
        entries["item"], entries["count"], _CELLS_PER_WINDOW * len(entries["item"])
    )
    return _pack(entries["block"], entries["shard"], suspect=estimates > 1)


def _route_candidates(
    block: _Block, candidate_flags: pa.Table, n_shards: int
) -> pa.Table:
    """Route each candidate's first occurrence in the block to the shard for its hash.

    Later occurrences are known duplicates, so their hashes are zeroed and they go to the shard with the block's number.
    """
    high = block.window_hashes(0)
    is_candidate = _unpack(candidate_flags.sort_by("shard"))["suspect"]
    candidates = np.flatnonzero(is_candidate[np.unique(high, return_inverse=True)[1]])
    high = high[candidates]
    low = block.window_hashes(1)[candidates]
    is_local_duplicate = _is_duplicate(high, low)
    shard = np.where(is_local_duplicate, block.number, _scale_hashes(high, n_shards))
    high[is_local_duplicate] = low[is_local_duplicate] = 0
    hashes = {"high": high.view(np.int64), "low": low.view(np.int64)}
    return _pack(
        block.number,
        shard,
        **hashes,
        later=is_local_duplicate,
        **block.occurrences(candidates),
    )


def _find_repeats(rows: pa.Table) -> pa.Table:
    entries = _unpack(rows)
    is_repeat = entries["later"] | _is_duplicate(
        entries["high"], entries["low"], entries["doc"], entries["variant"]
    )
    return _pack(
        **{name: entries[name][is_repeat] for name in ("block", "shard", *KEY, "start")}
    )


def _merge_windows(rows: pa.Table, window: int) -> pa.Table:
    """Merge a block's overlapping or adjacent duplicate windows into spans."""
    duplicates = _unpack(rows)
    order = np.lexsort((duplicates["start"], duplicates["variant"], duplicates["doc"]))
    doc, variant, start = (
        duplicates[name][order].astype(np.int64) for name in (*KEY, "start")
    )
    is_first = is_run_start(doc, variant) | (np.diff(start, prepend=0) > window)
    is_last = np.roll(is_first, -1)
    return pa.table(
        {
            "doc": doc[is_first],
            "variant": variant[is_first],
            "start": start[is_first],
            "end": start[is_last] + window,
        }
    )


def _is_duplicate(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first entry for each hash, ordering by ``sort_keys`` and then by position."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    mask = np.empty(len(order), bool)
    mask[order] = ~is_run_start(high[order], low[order])
    return mask


def _scale_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to the range ``[0, n_buckets)``, preserving their order."""
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _pack(block: np.ndarray | int, shard: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Group entries into one row per (block, shard), collecting each field into a list in input order."""
    block = np.broadcast_to(block, shard.shape)
    order = np.argsort(block << 32 | shard, kind="stable")
    group_starts = np.flatnonzero(is_run_start(block[order], shard[order]))
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(group_starts, len(order)).astype(np.int32)
    )
    list_columns = {
        name: to_list_array(values[order]) for name, values in fields.items()
    }
    return pa.table(
        {
            "block": block[order[group_starts]],
            "shard": shard[order[group_starts]],
            **list_columns,
        }
    )


def _unpack(rows: pa.Table) -> dict[str, np.ndarray]:
    """Flatten the output of ``_pack`` into one array per column, with one element per entry."""
    sizes = pc.list_value_length(rows.columns[-1]).to_numpy()
    keys = {
        name: np.repeat(rows[name].to_numpy(), sizes) for name in ("block", "shard")
    }
    return keys | {
        name: pc.list_flatten(rows[name]).to_numpy()
        for name in rows.column_names
        if name not in keys
    }


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        _iter_cleaned_texts(texts, iter(spans.to_pylist())),
        _CLEANED_TEXT_TYPE,
        size=len(texts),
    )


def _iter_cleaned_texts(
    texts: pa.Array, spans: Iterator[list[dict]]
) -> Iterator[tuple[bytes, int]]:
    """Yield each text with its spans removed, along with its original word count.

    A span's trailing whitespace is removed with it, which preserves the layout of the remaining words.
    """
    for chunk in iter_text_chunks(texts):
        words = TokenizedTexts(chunk)
        for i, n_words in enumerate(words.counts.tolist()):
            first_word = words.bounds[i]
            cursor = words.offsets[i]
            text_end = words.offsets[i + 1] - 1
            parts = []
            for span in next(spans):
                parts.append(
                    words.data[cursor : words.starts[first_word + span["start"]]]
                )
                cursor = (
                    words.starts[first_word + span["end"]]
                    if span["end"] < n_words
                    else text_end
                )
            yield b"".join([*parts, words.data[cursor:text_end]]), n_words
