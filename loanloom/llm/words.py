"""Vectorized word splitting and hashing for a task's texts, without creating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.arrays import mix64, is_run_start, concat_ranges

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a whitespace-delimited word in Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's arrays to fit in the CPU cache.
_CACHE_CHUNK_BYTES = 2**19


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CACHE_CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield ``texts`` as UTF-8 bytes in chunks of about ``chunk_bytes``, preserving order."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy() + 1
    chunk_starts = np.flatnonzero(is_run_start(np.cumsum(sizes) // chunk_bytes))
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:stop].to_pylist()


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of the ``text`` column, each paired with the other columns of the same rows."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        for texts in iter_text_chunks(batch["text"]):
            yield other_columns[: len(texts)], texts
            other_columns = other_columns[len(texts) :]


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, each preceded by a newline.
        starts, ends: Byte offsets of each word in ``data``.
        offsets: Start offset of each text in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
        owners: Index of the text that contains each word.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths), seed)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        idx = np.repeat(long_word_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._load(self.starts[idx] + offsets, lengths[idx] - offsets) ^ mix64(
            offsets.view(np.uint64), seed
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(blocks, seed), np.cumsum(n_extra_blocks) - n_extra_blocks
        )
        return mix64(hashes + lengths.view(np.uint64), seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spell(self, start_idx: int, stop_idx: int) -> list[bytes]:
        """Return the bytes of each word from ``start_idx`` (inclusive) to ``stop_idx`` (exclusive)."""
        spans = zip(
            self.starts[start_idx:stop_idx].tolist(),
            self.ends[start_idx:stop_idx].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack the given number of bytes at each position, up to eight, into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] << (8 * np.maximum(8 - lengths, 0)).view(
            np.uint64
        )
