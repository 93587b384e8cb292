"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a few small collections of
minhashes, and every pair of collections forms the key for one table, so the number of minhashes grows only with the
square root of the number of tables: 112 minhashes give 378 tables of eight, which would otherwise take 3,024. The scheme
is from Andoni and Indyk's E2LSH. A pair of collections can only be shared if both are, so keys are built from shared
collections only, and a document that resembles no other produces none. Every link is verified on the full shingle sets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    unhex,
)

from loanloom.functions import exprs
from loanloom.llm.arrays import ngram_hashes, mix64, is_run_start
from loanloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    annotate,
    select_keyed_texts,
    store,
    text_or_empty,
    exclude_and_deduplicate,
)
from loanloom.llm.linking import cluster_linked_nodes, filter_shared_buckets
from loanloom.llm.words import TokenizedTexts, iter_row_chunks
from loanloom.operators.joins import maybe_among

# Number of 64-bit words in a shingle set's parity bitmap.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle, split on whitespace and ASCII-lowercased. A shorter text is one shingle.
        threshold: Minimum Jaccard similarity between two shingle sets for their documents to be linked.
        collections: Number of minhash collections. Higher values miss fewer links.
        collection_size: Minhashes per collection. Higher values produce fewer false-positive candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    collections: int = 28
    collection_size: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.collection_size, self.collections - 1) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"cannot search with {self}")

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that a pair with this similarity shares no bucket (8e-6 at 0.8 with the defaults)."""
        match_prob = jaccard**self.collection_size
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    A text that is null or has no words has no shingles and is never linked. Duplicate rows get the same result. Null
    ids sort last, so a component's id is null only if all its ids are.

    Returns:
        Every row of ``docs`` with its ``n_shingles``, its ``component_id`` (the minimum ``doc_id`` in its component) and
        ``kept``, true for the component's first document. Existing columns with these names are overwritten.
    """
    return annotate(
        docs, _find_components(docs, _compute_sketches(docs, similarity), similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` component, even if that row is duplicated. Columns are unchanged."""
    sketches = _compute_sketches(docs, similarity)
    duplicate_keys = store(
        sketches.groupBy(*KEY).count().filter("count > 1"), "repeated"
    )
    return exclude_and_deduplicate(
        docs,
        _find_components(docs, sketches, similarity).filter("NOT kept"),
        duplicate_keys,
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    schema = f"{KEY_SCHEMA}, doc_id long, digest binary, n_shingles long, collections array<long>, parity array<long>"
    texts = select_keyed_texts(docs, col("doc_id").cast("long"), digest)
    return store(
        texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema),
        "sketches",
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Collapse exact duplicates into one node, represented by the first document.
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    parity_fields = ", ".join(
        f"parity[{i}] AS parity_{i}" for i in range(_PARITY_WORDS)
    )
    sketch_exprs = (
        "first(collections) AS collections",
        f"first(struct(n_shingles, {parity_fields})) AS hint",
    )
    nodes = by_digest.agg(
        *exprs("min(struct(doc, variant, doc_id)) AS first", *sketch_exprs)
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()), "nodes")
    members = store(filter_shared_buckets(_lsh_bucket_keys(nodes)), "members")
    contents = store(_fetch_texts(nodes, members, select_keyed_texts(docs)), "contents")
    is_link = arrow_udf(_make_jaccard_verifier(similarity), "boolean")
    labels = cluster_linked_nodes(
        members,
        contents,
        is_link,
        partial(_passes_bitmap_filter, threshold=similarity.threshold),
    )

    labelled = nodes.join(labels, "node", "left").selectExpr(
        "digest", "first", "coalesce(label, node) AS label"
    )
    labelled = store(labelled, "labels")
    leaders = store(
        labelled.groupBy("label").agg(F.min("first").alias("leader")), "leaders"
    )
    leader_by_digest = labelled.join(leaders, "label").select("digest", "leader")
    documents = (
        sketches.drop("collections", "parity")
        .distinct()
        .join(leader_by_digest, "digest", "left")
    )
    leader_expr = "coalesce(leader, struct(doc, variant, doc_id))"
    result_exprs = (
        f"{leader_expr}.doc_id AS component_id",
        f"{leader_expr} <=> struct(doc, variant, doc_id) AS kept",
    )
    return store(documents.selectExpr(*KEY, "n_shingles", *result_exprs), "components")


def _lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Generate one ``bucket`` key for every pair of collections that a node shares with other nodes."""
    shared = filter_shared_buckets(
        nodes.select("node", explode("collections").alias("bucket"))
    )
    half_keys = store(
        shared.groupBy("node").agg(sort_array(collect_list("bucket")).alias("halves")),
        "halves",
    )
    exploded = half_keys.select("*", posexplode("halves").alias("place", "one"))
    pairs = exploded.selectExpr(
        "node", "one", "explode(slice(halves, 1, place)) AS other"
    )
    return pairs.selectExpr("node", "xxhash64(one, other) AS bucket")


def _fetch_texts(nodes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.doc", "first.variant", "hint"
    )
    candidates = store(candidates, "wanted")
    candidate_texts = maybe_among(texts, "variant", candidates.select("variant")).join(
        candidates, KEY
    )
    return candidate_texts.groupBy("node").agg(
        *exprs("first(text) AS content", "first(hint) AS hint")
    )


def _passes_bitmap_filter(one: Column, other: Column, threshold: float) -> Column:
    """Check a similarity upper bound against ``threshold`` (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

    Each shingle flips one bit of its set's bitmap, so the Hamming distance is a lower bound on the differing shingles.
    """
    fields = (f"parity_{i}" for i in range(_PARITY_WORDS))
    n_differing = sum(
        bit_count(one[field].bitwiseXOR(other[field])) for field in fields
    )
    n_differing = greatest(n_differing, F.abs(one["n_shingles"] - other["n_shingles"]))
    return (
        n_differing
        <= (one["n_shingles"] + other["n_shingles"]) * (1 - threshold) / (1 + threshold)
        + 1e-6
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_chunks(batches):
        shingle_sets = _hashed_shingles(texts, similarity.shingle_words)
        batch = batch.append_column(
            "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
        )
        batch = batch.append_column(
            "collections",
            _matrix_to_list_array(_collection_keys(shingle_sets, similarity)),
        )
        yield batch.append_column(
            "parity", _matrix_to_list_array(_parity_bitmaps(shingle_sets))
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _parity_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    n_bits = 64 * _PARITY_WORDS
    bits = np.array(
        [
            np.bincount((hashes.view(np.int64) >> 32) % n_bits, minlength=n_bits) & 1
            > 0
            for hashes in shingle_sets
        ]
    )
    return np.packbits(bits, axis=1).view(np.uint64)


def _hashed_shingles(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    words = TokenizedTexts([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_size)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < shingle_size:
            shingle_sets.append(
                ngram_hashes(hashes[start : start + count], max(count, 1))
            )
        else:
            doc_shingles = np.sort(shingles[start : start + count - shingle_size + 1])
            shingle_sets.append(doc_shingles[is_run_start(doc_shingles)])
    return shingle_sets


def _collection_keys(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one key per shingle set and collection, hashed from the collection's index and its minhashes."""
    # Pad empty sets with a placeholder to keep rows aligned. Their keys are never used.
    shingle_sets = [
        hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in shingle_sets
    ]
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    shape = (similarity.collection_size, similarity.collections)
    seeds = mix64(np.arange(shape[0] * shape[1], dtype=np.uint64))
    minima, permuted = [], np.empty_like(shingles)
    for multiplier, increment in zip(
        (seeds | 1).astype(np.uint32), (seeds >> 32).astype(np.uint32)
    ):
        np.multiply(shingles, multiplier, out=permuted)
        permuted += increment
        minima.append(np.minimum.reduceat(permuted, offsets))
    keys = mix64(np.arange(similarity.collections, dtype=np.uint64))[:, None]
    for minhashes in np.reshape(minima, (*shape, len(shingle_sets))):
        keys = mix64(keys + minhashes)
    return keys.T


def _make_jaccard_verifier(
    similarity: SimilarityConfig,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build an exact Jaccard threshold check for text pairs, comparing the actual shingles rather than their hashes."""
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))

    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
        )

    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        # Pairs arrive sorted by one side, so a small cache avoids rebuilding that side's shingle set.
        cached_shingles = lru_cache(maxsize=4)(get_shingles)
        results = []
        for pair in zip(
            left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
        ):
            left, right = (cached_shingles(text.as_py()) for text in pair)
            n_common = len(left & right)
            results.append(n_common >= threshold * (len(left) + len(right) - n_common))
        return pa.array(results, pa.bool_())

    return verify_pairs
