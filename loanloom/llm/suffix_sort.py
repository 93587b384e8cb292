"""Blockwise suffix sorting within a task, using a difference cover to break ties on long common prefixes.

For any two positions, some offset smaller than the cover's period shifts both into the difference cover sample. Once
the sampled suffixes are ranked, any two suffixes can be compared using one period of bytes and one pair of ranks,
regardless of the length of their common prefix.

The method is from Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from loanloom.llm.arrays import is_run_start

# The powers of 2 modulo 73 are a perfect difference set: nine residues whose differences give every residue.
PERIOD = 73
DIFFERENCE_COVER = sorted({pow(2, exponent, PERIOD) for exponent in range(9)})

_SPLITTER_SAMPLE = 15


class SuffixSorter:
    """Sorts the suffixes of a text. Besides the text and its ranks, it uses ``PERIOD`` bytes per suffix in a bucket."""

    def __init__(self, text: bytes, bucket_size: int = 2**15) -> None:
        self._text, self._bucket_size = text, bucket_size
        self._heads = _substring_view(text + bytes(PERIOD), PERIOD)
        self._random = np.random.default_rng(0)
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._steps = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._ranks = self._rank_sample()

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions as consecutive buckets of bounded size."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= self._bucket_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(
                self._random.choice(
                    bucket, min(_SPLITTER_SAMPLE, len(bucket)), replace=False
                )
            )
            chunks = np.array_split(bucket, len(bucket) // self._bucket_size + 1)
            is_less = np.concatenate(
                [self._precede(chunk, sample[len(sample) // 2]) for chunk in chunks]
            )
            stack += [bucket[~is_less], bucket[is_less]]

    def repeated(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes that share their first ``length`` bytes with another of the given suffixes."""
        substrings = _substring_view(self._text, length)
        is_repeat = np.zeros(len(self._text), bool)
        last_suffix = suffixes[:0]
        for bucket in self.sorted_buckets(suffixes):
            order = np.concatenate([last_suffix, bucket])
            last_suffix = bucket[-1:]
            duplicate_indices = np.flatnonzero(~is_run_start(substrings[order]))
            is_repeat[order[duplicate_indices]] = is_repeat[
                order[duplicate_indices - 1]
            ] = True
        return is_repeat[suffixes]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling."""
        size = len(self._text)
        # Ranks decrease past the end of the text, so a suffix sorts before any longer suffix it is a prefix of.
        ranks = np.concatenate(
            [np.zeros(size, np.int32), -1 - np.arange(PERIOD, dtype=np.int32)]
        )
        sample = (np.arange(0, size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        order, is_group_start = self._sort_by_head(sample[sample < size])
        indices = np.arange(len(order))
        prefix_length = PERIOD
        while len(order):
            ranks[order] = np.maximum.accumulate(indices * is_group_start)
            tied = _is_tied(is_group_start)
            order, indices = order[tied], indices[tied]
            next_pos = order + prefix_length
            next_ranks = np.where(
                next_pos < size, ranks[np.minimum(next_pos, size)], size - 1 - next_pos
            )
            order, is_group_start = _sort_by(
                order, (ranks[order].astype(np.int64) << 33) + next_ranks
            )
            prefix_length *= 2
        return ranks

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties with a vectorized quicksort on the sample ranks."""
        order, is_group_start = self._sort_by_head(suffixes)
        indices = np.arange(len(order))
        while (tied := _is_tied(is_group_start)).any():
            indices = indices[tied]
            is_group_start = is_group_start[tied]
            members = order[indices]
            group_ids = np.cumsum(is_group_start) - 1
            starts = np.flatnonzero(is_group_start)
            pivots = members[
                self._random.integers(starts, np.append(starts[1:], len(indices)))
            ]
            order[indices], is_group_start = _sort_by(
                members, 3 * group_ids + self._compare_ranks(members, pivots[group_ids])
            )
        return order

    def _sort_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _sort_by(suffixes, self._heads[suffixes])

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        prefixes = self._heads[suffixes]
        splitter_prefix = self._heads[splitter : splitter + 1]
        is_less = prefixes < splitter_prefix
        tied = prefixes == splitter_prefix
        is_less[tied] = self._compare_ranks(suffixes[tied], splitter) < 0
        return is_less

    def _compare_ranks(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each pair."""
        offsets = self._steps[left % PERIOD, right % PERIOD]
        return np.sign(self._ranks[left + offsets] - self._ranks[right + offsets])


def _substring_view(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of the ``length``-byte substring at each position."""
    return np.ndarray(max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,))


def _sort_by(items: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the items sorted by key, and a mask marking the start of each group of equal keys."""
    order = np.argsort(keys)
    return items[order], is_run_start(keys[order])


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))
