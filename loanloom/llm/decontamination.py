"""Benchmark contamination detection for training documents, using winnowing.

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. Identical windows select the
same fingerprint, so joining on fingerprints finds every shared window while processing only a fraction of the words
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each fingerprint carries its context words, and matches are
extended by comparing those words directly, so hash collisions cannot cause false positives.

The search never shuffles full texts. A bounded-size bitmap of benchmark fingerprints prefilters the document
fingerprints before the join. If the benchmark saturates the bitmap, the filter is less selective but the result is
unchanged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    sort_array,
    struct,
)

from loanloom.functions import exprs
from loanloom.llm.arrays import ngram_hashes, is_run_start, sliding_argmin
from loanloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    annotate,
    select_keyed_texts,
    store,
    text_or_empty,
    exclude_keys,
)
from loanloom.llm.expressions import common_prefix_length, merge_spans, total_length
from loanloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, iter_row_chunks

# A probe is a fingerprint for windows of ``width`` words plus its context: the preceding words in reverse order
# (``before``) and the words starting at its position (``onward``).
_PROBE_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int64(),
        "position": pa.int64(),
        "before": pa.list_(pa.binary()),
        "onward": pa.list_(pa.binary()),
    }
)
_PROBED_SCHEMA = (
    "n_words long, "
    "probes array<struct<fingerprint: long, width: long, position: long, before: array<binary>, onward: array<binary>>>"
)

# Number of 64-bit bitmap words per fingerprint. The total size is capped at 16 MiB.
_BITMAP_WORDS_EACH = 64
_MOST_BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap detection settings. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    Attributes:
        window: Number of consecutive words of a benchmark item that must match. Shorter items must match in full.
        gram: Words per fingerprint. Trades fingerprint count against spurious candidates without affecting results.
        contaminated_percent: Minimum percentage of matched words for a document to be flagged as contaminated.
    """

    window: int = 13
    gram: int = 6
    contaminated_percent: int = 5

    def __post_init__(self) -> None:
        if min(self.window, self.gram) < 1:
            raise ValueError("window and gram must be at least one word")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag every word in ``docs`` that is part of a window shared with ``benchmark`` (``item_id``, ``text``).

    On either side, null texts and texts without words produce no windows. Duplicate documents get the same result, and
    duplicate items count once. Items with a null id still match but are omitted from ``item_ids``. An empty benchmark
    matches nothing.

    Returns:
        Every row of ``docs`` with ``n_words``, the merged word spans ``hit_spans``, their total length ``n_hit``, the
        sorted matching ``item_ids``, and ``contaminated``. Existing columns with these names are replaced.
    """
    return annotate(docs, _find_overlaps(docs, benchmark, overlap))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving the columns of ``docs``."""
    return exclude_keys(
        docs, _find_overlaps(docs, benchmark, overlap).filter("contaminated")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    item_schema = f"item_id {dict(items.dtypes)['item_id']}, {_PROBED_SCHEMA}"
    items = items.mapInArrow(
        partial(_probe_batches, finder=_BenchmarkFingerprinter(overlap)), item_schema
    )
    items = store(
        items.select("item_id", inline("probes")).drop("position").distinct(),
        "benchmark",
    )

    widths = [row.width for row in items.select("width").distinct().collect()]
    fingerprinter = _DocumentFingerprinter(
        overlap,
        widths,
        docs.sparkSession.sparkContext.broadcast(_build_fingerprint_bitmap(items)),
    )
    doc_probes = select_keyed_texts(docs).mapInArrow(
        partial(_probe_batches, finder=fingerprinter), f"{KEY_SCHEMA}, {_PROBED_SCHEMA}"
    )
    doc_probes = store(doc_probes.dropDuplicates(KEY), "probes")

    hits = _extend_matches(doc_probes.select(*KEY, inline("probes")), items).groupBy(
        *KEY
    )
    hits = hits.agg(
        collect_set(struct("start", "end")).alias("spans"),
        collect_set("item_id").alias("item_ids"),
    )
    annotations = doc_probes.join(hits, KEY, "left").select(
        *KEY,
        "n_words",
        coalesce(merge_spans(col("spans")), array()).alias("hit_spans"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )
    is_contaminated = expr(
        f"n_hit > 0 AND 100 * n_hit >= {overlap.contaminated_percent} * n_words"
    )
    annotations = annotations.withColumn("n_hit", total_length("hit_spans")).withColumn(
        "contaminated", is_contaminated
    )
    return store(annotations, "hits")


def _build_fingerprint_bitmap(item_probes: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each fingerprint. Aggregating in Spark collects at most one row per word."""
    n_words = min(
        1 << (item_probes.count() * _BITMAP_WORDS_EACH).bit_length(), _MOST_BITMAP_WORDS
    )
    words = item_probes.groupBy(
        *exprs(f"shiftright(fingerprint, 6) & {n_words - 1} AS word")
    )
    words = words.agg(
        *exprs("bit_or(shiftleft(1L, CAST(fingerprint & 63 AS INT))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _extend_matches(doc_probes: DataFrame, item_probes: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions while the words match, keeping spans that cover a full window."""
    item_probes = item_probes.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    start = col("position") - common_prefix_length("before", "item_before")
    end = col("position") + common_prefix_length("onward", "item_onward")
    spans = doc_probes.join(item_probes, ["fingerprint", "width"]).withColumns(
        {"start": start, "end": end}
    )
    return spans.filter(col("end") - col("start") >= col("width"))


@dataclass(frozen=True)
class _BenchmarkFingerprinter:
    """Fingerprints each benchmark item at a single width: the smaller of the window size and the item's length."""

    overlap: OverlapConfig

    def widths_for(self, tokens: TokenizedTexts) -> Sequence[int]:
        return np.unique(
            np.minimum(tokens.counts[tokens.counts > 0], self.overlap.window)
        ).tolist()

    def keeps(
        self, fingerprints: np.ndarray, word_counts: np.ndarray, width: int
    ) -> np.ndarray:
        return np.minimum(word_counts, self.overlap.window) == width


@dataclass(frozen=True)
class _DocumentFingerprinter:
    """Fingerprints each document at every benchmark width and prefilters the results with the benchmark bitmap."""

    overlap: OverlapConfig
    widths: Sequence[int]
    bitmap: Broadcast

    def widths_for(self, tokens: TokenizedTexts) -> Sequence[int]:
        return self.widths

    def keeps(
        self, fingerprints: np.ndarray, word_counts: np.ndarray, width: int
    ) -> np.ndarray:
        bitmap = self.bitmap.value
        return (
            bitmap[fingerprints >> 6 & len(bitmap) - 1] >> (fingerprints & 63) & 1 == 1
        )


def _probe_batches(
    batches: Iterator[pa.RecordBatch],
    finder: _BenchmarkFingerprinter | _DocumentFingerprinter,
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches):
        tokens = TokenizedTexts([text.lower() for text in texts], NOT_ALPHANUMERIC)
        rows = rows.append_column("n_words", pa.array(tokens.counts))
        yield rows.append_column(
            "probes", pa.array(_winnow(tokens, finder), pa.list_(_PROBE_TYPE))
        )


def _winnow(
    tokens: TokenizedTexts, finder: _BenchmarkFingerprinter | _DocumentFingerprinter
) -> list[list[tuple]]:
    """Select fingerprints by winnowing and return a list of probes for each text."""
    hashes = tokens.hashes()
    probes: list[list[tuple]] = [[] for _ in tokens.counts]
    for width in finder.widths_for(tokens):
        gram_size = min(finder.overlap.gram, width)
        gram_hashes = ngram_hashes(hashes, gram_size)
        positions = sliding_argmin(gram_hashes, width - gram_size + 1)[
            tokens.window_starts(width)
        ]
        positions = positions[is_run_start(positions)]
        fingerprints = gram_hashes.view(np.int64)
        for pos in positions[
            finder.keeps(
                fingerprints[positions], tokens.counts[tokens.owners[positions]], width
            )
        ]:
            text_idx = tokens.owners[pos]
            text_start, text_end = tokens.bounds[text_idx : text_idx + 2]
            left_context = tokens.spell(max(text_start, pos - width + gram_size), pos)[
                ::-1
            ]
            right_context = tokens.spell(pos, min(text_end, pos + width))
            probes[text_idx].append(
                (
                    fingerprints[pos],
                    width,
                    pos - text_start,
                    left_context,
                    right_context,
                )
            )
    return probes
