"""Best-fit packing of documents into training sequences, with per-sequence source and duplicate-cluster limits.

A document is split only if it is longer than a sequence (Ding et al., "Fewer truncations improve language modeling",
2024). The chunks are hash-partitioned into shards of bounded size, so a skewed source or a large duplicate cluster is
spread evenly across shards. Each shard is packed independently, longest chunk first.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from loanloom.llm.documents import store, text_or_empty
from loanloom.llm.tokens import count_tokens

_CHUNK_COLUMNS = ("doc_id", "source", "cluster", "copy", "token_start", "n_tokens")
_COPIES_PER_BATCH = 2**16


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Sequence length in tokens.
        max_per_source: Maximum chunks from one source in a sequence. A duplicate cluster is always limited to one.
        shard_pieces: Approximate number of chunks per shard. Larger shards pack more tightly but take longer.
    """

    capacity: int = 2048
    max_per_source: int = 1
    shard_pieces: int = 2048

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.shard_pieces) < 1:
            raise ValueError(f"cannot pack with {self}")


@dataclass(slots=True)
class _Bin:
    """A partially filled sequence, with bitmasks of the sources at their limit and the clusters it contains."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    cluster: Column | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens of ``docs`` (``doc_id``, ``text``, ``source``) and pack them with ``pack_sequences``.

    ``cluster`` identifies each document's duplicate cluster, such as the ``component_id`` from near-duplicate detection.
    It defaults to a hash of the text, which keeps exact duplicates in separate sequences. A null text has no tokens.
    """
    cluster = xxhash64(text_or_empty()) if cluster is None else cluster
    with_cluster = docs.select("doc_id", "text", "source", cluster.alias("cluster"))
    return pack_sequences(count_tokens(with_cluster, vocabulary), config)


def pack_sequences(
    items: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign every token of ``items`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to exactly one sequence.

    A null source or cluster is unconstrained. An item whose length is null or not positive gets one row without a
    sequence. Duplicate rows are packed separately and numbered by ``copy``. Other columns are ignored. The result is
    independent of input order and partitioning.

    Returns:
        One row per chunk: ``doc_id``, ``source``, ``cluster``, ``copy``, its ``token_start`` in the document,
        ``n_tokens``, ``sequence_id`` and ``sequence_offset``.
    """
    length_expr = "greatest(CAST(n_tokens AS BIGINT), 0) AS length"
    normalized = items.selectExpr(
        "doc_id", "string(source) AS source", "string(cluster) AS cluster", length_expr
    )
    item_counts = store(normalized.groupBy(*normalized.columns).count(), "items")
    n_chunks = (
        item_counts.selectExpr(
            f"sum(count * greatest(ceil(length / {config.capacity}), 1))"
        ).first()[0]
        or 0
    )

    # Number duplicates in two steps with a shuffle in between, so no single task has to explode all copies of a row.
    batches = item_counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPIES_PER_BATCH})) AS first"
    ).hint("rebalance")
    copies = batches.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, count) - 1)) AS copy",
    )
    start_expr = f"explode(sequence(0L, greatest(length - 1, 0), {config.capacity})) AS token_start"
    chunk_size = least(col("length") - col("token_start"), lit(config.capacity))
    chunks = (
        copies.selectExpr("*", start_expr)
        .withColumn("n_tokens", chunk_size)
        .select(*_CHUNK_COLUMNS)
    )

    shard_id = pmod(xxhash64(*_CHUNK_COLUMNS), lit(n_chunks // config.shard_pieces + 1))
    schema = f"{chunks.schema.toDDL().replace(' NOT NULL', '')}, sequence_id long, sequence_offset long"
    shards = chunks.withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(lambda table: _pack_shard(table, config), schema)


def best_fit(
    chunks: Iterable[tuple[int, int, int]], config: PackingConfig
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (length, source, cluster) chunk. A code of -1 is unconstrained.

    Open bins are sorted by remaining capacity. The search starts at the first bin that fits the chunk and continues
    until one has neither the chunk's source bit nor its cluster bit set. Ties go to the oldest bin.
    """
    open_bins: list[_Bin] = []
    source_counts: Counter[tuple[int, int]] = Counter()
    n_bins = 0
    for length, source, cluster in chunks:
        source_bit, cluster_bit = (
            1 << code if code >= 0 else 0 for code in (source, cluster)
        )
        for index in range(
            bisect_left(open_bins, length, key=attrgetter("room")), len(open_bins)
        ):
            if not (
                open_bins[index].sources & source_bit
                or open_bins[index].clusters & cluster_bit
            ):
                best_bin = open_bins.pop(index)
                break
        else:
            best_bin = _Bin(config.capacity, n_bins)
            n_bins = n_bins + 1
        yield best_bin.number, config.capacity - best_bin.room
        best_bin.room -= length
        best_bin.clusters |= cluster_bit
        source_counts[best_bin.number, source] += 1
        if source_counts[best_bin.number, source] == config.max_per_source:
            best_bin.sources |= source_bit
        if best_bin.room:
            insort(open_bins, best_bin, key=attrgetter("room", "number"))


def _pack_shard(table: pa.Table, config: PackingConfig) -> pa.Table:
    table = table.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _CHUNK_COLUMNS[:-1]),
        ]
    )
    codes = (
        table[name].combine_chunks().dictionary_encode().indices.fill_null(-1)
        for name in ("source", "cluster")
    )
    chunks = zip(*(column.to_pylist() for column in (table["n_tokens"], *codes)))
    bin_numbers, offsets = np.array(list(best_fit(chunks, config))).T
    # Empty chunks sort last, so they do not affect the placement of other chunks.
    is_empty = table["n_tokens"].to_numpy() == 0
    packed = table.append_column(
        "sequence_id",
        pa.array(table["shard"].to_numpy() << 32 | bin_numbers, mask=is_empty),
    )
    return packed.append_column(
        "sequence_offset", pa.array(offsets, mask=is_empty)
    ).drop_columns("shard")
