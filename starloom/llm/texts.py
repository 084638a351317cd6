"""Utilities for processing Arrow text batches inside tasks with bounded memory."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

# Processing needs tens of bytes per word, so text is handled in chunks of about this size.
CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 encodings of the General Punctuation block and of the Latin-1 spaces and symbols.
_MULTIBYTE_PUNCTUATION = re.compile(
    rb"\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\xaf]|\xc2[\x80-\xbf]"
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    With Spark's 64 MB default, copies of a text batch use hundreds of MB off-heap per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            pending = [pa.concat_batches(pending)]
            yield pending.pop()
    if pending:
        pending = [pa.concat_batches(pending)]
        yield pending.pop()


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    binary = as_binary(texts)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    byte_offsets = text_buffer(texts)[1][:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, replacing nulls with empty values."""
    for chunk in iter_chunk_slices(texts):
        yield from as_binary(texts[chunk]).to_numpy(zero_copy_only=False)


def split_ascii_words(text: bytes) -> list[bytes]:
    """Lower-case ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def split_normalized_words(text: bytes) -> list[bytes]:
    """Apply Unicode case folding and split on whitespace and punctuation."""
    if not text.isascii():
        text = _MULTIBYTE_PUNCTUATION.sub(
            b" ", text.decode(errors="replace").casefold().encode()
        )
    return text.lower().translate(_PUNCTUATION_TO_SPACES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def concat_with_offsets(arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated arrays, and their start offsets plus the end offset."""
    arrays = list(arrays)
    return np.concatenate(arrays), sizes_to_offsets([len(array) for array in arrays])


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to offsets, e.g. ``[2, 3]`` to ``[0, 2, 5]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert offsets to a group id per element, e.g. ``[0, 2, 5]`` to ``[0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def byte_class(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)
