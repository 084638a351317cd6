"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.texts import (
    byte_class,
    iter_chunk_slices,
    concat_with_offsets,
    is_space,
    sizes_to_offsets,
    text_buffer,
)

DEFAULT_FILE = "byte_bpe_50k.json"
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 64
# UTF-8 lead bytes of characters that are never whitespace. Every non-ASCII Unicode space
# starts with C2, E1, E2 or E3.
_VISIBLE_LEAD_BYTES = byte_class(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF)]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError("Name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return Path(path).read_text(encoding="utf-8")


class BatchEncoder:
    """Encodes full texts without adding special tokens. Any in the input are treated as plain text.

    A byte-level BPE never merges across the space before a word. For such a tokenizer, each
    distinct word in a batch is encoded only once, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core. By default the library starts a thread per machine core, each
        # with a word cache that outlives the tokenizer.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and per-text offsets of each chunk."""
        chunks = list(iter_chunk_slices(texts))
        if self._token_bytes is None:
            for chunk in chunks:
                yield chunk, *self._encode_each(*text_buffer(texts[chunk]))
            return
        splits = [_split_before_words(texts[chunk]) for chunk in chunks]
        words = pa.chunked_array(
            [chunk_words for chunk_words, _ in splits], pa.binary()
        ).dictionary_encode()
        words = words.combine_chunks()
        ids_by_word = self._encode_words(words.dictionary)
        start = 0
        for chunk, (chunk_words, word_offsets) in zip(chunks, splits):
            ids = ids_by_word.take(words.indices[start : start + len(chunk_words)])
            start += len(chunk_words)
            yield chunk, ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each run of words as one text, then split the ids per word by byte offset."""
        data, offsets = text_buffer(words)
        is_joinable = np.isin(offsets, _find_word_starts(data, offsets), kind="table")
        is_joinable[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(data, offsets[~is_joinable])
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.empty(0, "<u4")]
        for batch_start in range(0, len(offsets) - 1, _CALLS_PER_BATCH):
            bounds = offsets[batch_start : batch_start + _CALLS_PER_BATCH + 1]
            texts = [
                data[start:end].tobytes().decode()
                for start, end in zip(bounds, bounds[1:])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_arrays += [np.array(encoding.ids, "<u4") for encoding in encodings]
        ids, id_offsets = concat_with_offsets(id_arrays)
        return ids, id_offsets[1:]


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length for each token id, or None if this is not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and per-text offsets."""
    data, offsets = text_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[_find_word_starts(data, offsets)] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of whitespace followed by a visible character in the same text."""
    is_candidate = is_space(data)
    is_candidate[offsets[offsets > 0] - 1] = False
    positions = np.flatnonzero(is_candidate)
    return positions[_VISIBLE_LEAD_BYTES[data[positions + 1]]]
