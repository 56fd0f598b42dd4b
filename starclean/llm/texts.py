"""Process texts within a task in slices of a few megabytes, and tokenize them into word hashes.

Words and n-grams are compared by 64-bit hash, so a collision occurs about once in 10^19
comparisons.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starclean.llm.arrays import (
    GOLDEN_GAMMA,
    run_offsets,
    find_equal_runs,
    mix64,
    run_sums,
    concat_ranges,
)

# Bounds task memory: intermediate arrays are about 30 times the size of the input text.
SLICE_BYTES = 4 * 1024 * 1024

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables for tokenization: any byte mapped to a space is a word separator. Case folding
# applies only to A-Z, and non-ASCII characters are never separators.
CASE_SENSITIVE_TABLE = _build_translation_table(WHITE_SPACE, fold_case=False)
CASE_FOLDED_TABLE = _build_translation_table(WHITE_SPACE, fold_case=True)
TERMS_TABLE = _build_translation_table(_NOT_ALPHANUMERIC, fold_case=True)
LETTERS_TABLE = _build_translation_table(
    _NOT_ALPHANUMERIC + string.digits.encode(), fold_case=True
)

_BYTE_CLASSES = bytes((code != ord(" ")) + (code in PUNCTUATION) for code in range(256))
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The word hashes of a batch of texts, in order, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into even slices of whole values, each up to ``max_bytes`` plus one value."""
    offsets = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_slices = -(-offsets[-1] // max_bytes)
    starts, _ = find_equal_runs(offsets[:-1] * num_slices // max(offsets[-1], 1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_slices(texts)]
        )

    # Mark as nondeterministic so the optimizer does not inline it into a filter and run it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def hash_words(
    texts: list[bytes], byte_map: bytes, split_punctuation: bool = False
) -> HashedWords:
    """Split texts into words and hash each word, eight bytes at a time.

    With ``split_punctuation``, each run of ASCII punctuation is a separate word.
    """
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(byte_map)
    starts, lengths = _token_spans(buffer) if split_punctuation else _word_spans(buffer)
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_idx] - 1) // 8
    idx = np.repeat(long_idx, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    hashes[long_idx] += run_sums(
        hash_blocks(starts[idx] + offsets, lengths[idx] - offsets), extra_blocks
    )
    text_offsets = run_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return HashedWords(hashes, np.diff(np.searchsorted(starts, text_offsets)))


def _word_spans(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = find_equal_runs(np.frombuffer(buffer, np.uint8) != ord(" "))
    return starts[1::2], lengths[1::2]


def _token_spans(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_classes = np.frombuffer(buffer.translate(_BYTE_CLASSES), np.uint8)
    starts, lengths = find_equal_runs(byte_classes)
    is_token = byte_classes[starts] != 0
    return starts[is_token], lengths[is_token]


def window_starts(word_counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word window within a text, and counts per text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    return concat_ranges(run_offsets(word_counts)[:-1], window_counts), window_counts


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words at each start index."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined)
