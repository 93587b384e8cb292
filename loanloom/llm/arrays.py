"""NumPy routines that tasks use on many words or bytes at once."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and the golden ratio as an odd 64-bit number.
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_LOW_32_MASK = 2**32 - 1


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, differently for each ``seed``."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values. It is a rolling polynomial, as cheap at any width."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_GOLDEN_GAMMA, len(values)), out=sums[1:])
    return mix64(
        (sums[width:] - sums[:count]) * _powers(pow(_GOLDEN_GAMMA, -1, 2**64), count)
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the least by its upper half, leftmost among equals."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_32_MASK).view(np.int64)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before in any of ``columns``."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and lengths, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
