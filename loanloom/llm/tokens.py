"""Token counting with a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loanloom.llm.documents import text_or_empty
from loanloom.llm.words import iter_text_chunks

# Pre-tokenization pattern for byte-level BPE: contractions, letters, numbers, other characters, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Each distinct word is encoded once per chunk of this size.
_CHUNK_BYTES = 2**24

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*b" \t\n\x0b\x0c\r", 0xC2, 0xE1, 0xE2, 0xE3]

# Lookup tables for ``bytes.translate``: common trailing punctuation, and ASCII letters.
_IS_PUNCTUATION = bytes(code in b".,;:!?\n" for code in range(256))
_IS_LETTER = bytes(bytes([code]).isalpha() for code in range(256))

_EMPTY_SEPARATOR = pa.scalar("", pa.large_string())


def read_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a local ``.tiktoken`` file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``."""
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the exact token count of each full text. Null text counts as zero tokens.

    The vocabulary is broadcast, so executors don't need a copy of the file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def iter_token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        token_sizes = np.zeros(encoding.n_vocab, np.int64)
        token_sizes[list(ranks.value.values())] = list(map(len, ranks.value))
        for texts in batches:
            counts = [
                _count_batch_tokens(chunk, encoding, token_sizes)
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn(
        "n_tokens", arrow_udf(iter_token_counts, "long")(text_or_empty())
    )


def _count_batch_tokens(
    texts: list[bytes], encoding: tiktoken.Encoding, token_sizes: np.ndarray
) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct segment only once.

    Texts are split at known token boundaries: a space before a word, or punctuation after one.
    """
    data = b"".join(texts)
    text_sizes = np.array(list(map(len, texts)))
    codes = np.frombuffer(data, np.uint8)
    text_ends = np.cumsum(text_sizes)
    is_word_start = np.append(codes == ord(" "), False)
    is_word_start[text_ends - 1] = False
    space_offsets = np.flatnonzero(is_word_start)
    is_word_start[space_offsets] = ~np.isin(
        codes[space_offsets + 1], _WHITESPACE_LEAD_BYTES
    )
    is_boundary = is_word_start.copy()
    punct_offsets = np.flatnonzero(np.frombuffer(data.translate(_IS_PUNCTUATION), bool))
    is_boundary[punct_offsets] = np.frombuffer(
        codes[punct_offsets - 1].tobytes().translate(_IS_LETTER), bool
    )
    is_boundary[0] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )

    is_word = is_word_start[boundaries[:-1]]
    counts = np.zeros(len(segments), np.int64)
    words = segments.filter(is_word).dictionary_encode()
    joined_words = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(words.dictionary)], words.dictionary),
        _EMPTY_SEPARATOR,
    )
    token_ends = np.cumsum(
        token_sizes[encoding.encode_to_numpy(joined_words[0].as_py())]
    )
    word_ends = np.cumsum(pc.binary_length(words.dictionary).to_numpy())
    counts[is_word] = np.diff(
        np.searchsorted(token_ends, word_ends, "right"), prepend=0
    )[words.indices.to_numpy()]
    non_words = segments.filter(~is_word).dictionary_encode()
    non_word_counts = np.array(
        [
            len(encoding.encode_ordinary(segment))
            for segment in non_words.dictionary.to_pylist()
        ]
    )
    counts[~is_word] = non_word_counts[non_words.indices.to_numpy()]
    return np.diff(
        np.append(0, np.cumsum(counts))[np.searchsorted(boundaries, text_ends)],
        prepend=0,
    )
