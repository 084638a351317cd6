"""Sentence segmentation and hashing of sentence spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.texts import (
    byte_class,
    iter_texts,
    concat_with_offsets,
    hash_words,
    is_space,
    offsets_to_group_ids,
    text_buffer,
)

_SENTENCE_TERMINATORS = byte_class(b".!?")
_CLOSING_PUNCTUATION = byte_class(b"\"')]")
# Base of the rolling hash. Any large odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SpanSettings:
    """Span size thresholds and sentence splitting options.

    A span needs either ``sentences`` sentences and ``min_words`` words, or ``long_words`` words.
    The minimum word count prevents chance matches between short sentences. With
    ``split_at_capitals``, a capitalised word starts a sentence even without a preceding terminator,
    which detects passages pasted mid-sentence.

    When sentences are long, a passage of ``long_words`` words may contain no complete span.
    Winnowing then selects a *fallback span* of ``stand_in_words`` words, so no passage is missed.

    A *short span* has ``sentences`` sentences but fewer than ``min_words`` words. It is only
    deduplicated if it occurs in at least ``common_texts`` distinct texts. Short spans ignore
    ``split_at_capitals`` to avoid removing proper names.
    """

    sentences: int = 3
    min_words: int = 30
    long_words: int = 50
    split_at_capitals: bool = True
    common_texts: int = 10

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")

    @property
    def stand_in_words(self) -> int:
        """Fallback span length: midway from ``min_words`` to ``long_words``, capped at the latter.

        Longer fallback spans would each be shared by fewer passages.
        """
        return min(self.long_words, (self.min_words + self.long_words) // 2)


def hash_spans(
    texts: pa.Array, settings: SpanSettings, short: bool = False
) -> dict[str, np.ndarray]:
    """Hash the minimal spans starting or ending at each sentence, plus the fallback spans.

    Any longer span is covered by the minimal spans it contains. Returns each span's text index
    (``row``), byte offsets in that text (``start``, ``end``) and the hash of its words (``span``).
    If ``short`` is set, returns the short spans instead.
    """
    data, text_starts = text_buffer(texts)
    word_starts, word_ends = _find_word_bounds(data, text_starts)
    word_hashes, word_offsets = concat_with_offsets(
        hash_words(text.split()) for text in iter_texts(texts)
    )
    split_at_capitals = settings.split_at_capitals and not short
    is_start = _find_sentence_starts(data, word_starts, word_ends, split_at_capitals)
    is_start[word_offsets] = True
    bounds = np.flatnonzero(is_start)
    text_ids = offsets_to_group_ids(word_offsets)
    hasher = _RangeHasher(word_hashes)

    if short:
        starts, ends = _find_short_spans(bounds, settings)
    else:
        fallback_spans = _winnow_passages(
            _find_passages_without_spans(bounds, text_ids, settings), hasher, settings
        )
        starts, ends = np.hstack(
            [_find_minimal_spans(bounds, settings), fallback_spans]
        )
    in_same_text = text_ids[starts] == text_ids[ends - 1]
    starts, ends, rows = (
        starts[in_same_text],
        ends[in_same_text],
        text_ids[starts[in_same_text]],
    )
    return {
        "row": rows,
        "span": hasher.of(starts, ends),
        "start": (word_starts[starts] - text_starts[rows]).astype(np.int32),
        "end": (word_ends[ends - 1] - text_starts[rows]).astype(np.int32),
    }


def _find_word_bounds(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = ~is_space(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[text_starts] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def _find_sentence_starts(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, split_at_capitals: bool
) -> np.ndarray:
    """Return a mask of sentence starts, with one entry per word and one past the last word.

    A sentence starts after a terminator or newline, and optionally at a capitalised word.
    """
    last_byte = data[ends - 1]
    prev_byte = data[np.maximum(ends - 2, starts)]
    is_start = np.append(
        False,
        _SENTENCE_TERMINATORS[last_byte]
        | _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte],
    )
    is_start[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
    if split_at_capitals:
        is_start[:-1] |= _build_uppercase_lookup()[
            data[starts], data[np.minimum(starts + 1, ends - 1)]
        ]
    return is_start


def _build_uppercase_lookup() -> np.ndarray:
    """Build a mask of 1- and 2-byte uppercase letters, indexed by a word's first two bytes."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isupper, map(chr, range(0x800))):
        table[tuple(letter.encode())] = True
    return table


def _find_span_ends(bounds: np.ndarray, settings: SpanSettings) -> np.ndarray:
    """For each sentence boundary, return the index of the boundary that ends its minimal span."""
    sentence_ends = np.arange(len(bounds)) + settings.sentences
    min_ends = np.maximum(
        sentence_ends, np.searchsorted(bounds, bounds + settings.min_words)
    )
    return np.minimum(min_ends, np.searchsorted(bounds, bounds + settings.long_words))


def _find_minimal_spans(
    bounds: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of the minimal spans, given the sentence boundaries."""
    indices = np.arange(len(bounds))
    ends = _find_span_ends(bounds, settings)
    starts = len(bounds) - 1 - _find_span_ends(-bounds[::-1], settings)[::-1]
    forward_mask = ends < len(bounds)
    backward_mask = (starts >= 0) & (ends[starts.clip(min=0)] != indices)
    return (
        bounds[np.concatenate([indices[forward_mask], starts[backward_mask]])],
        bounds[np.concatenate([ends[forward_mask], indices[backward_mask]])],
    )


def _find_short_spans(
    bounds: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    starts = bounds[: -settings.sentences]
    ends = bounds[settings.sentences :]
    is_short = ends - starts < settings.min_words
    return starts[is_short], ends[is_short]


def _find_passages_without_spans(
    bounds: np.ndarray, text_ids: np.ndarray, settings: SpanSettings
) -> np.ndarray:
    """Return the start offset of each passage of ``long_words`` words that contains no span.

    Spans touching a passage's edge are ignored, since other copies may not break a sentence there.
    """
    span_ends = np.append(bounds, len(text_ids))[_find_span_ends(bounds, settings)]
    next_span_end = np.repeat(span_ends[1:], np.diff(bounds))
    last_idx = np.arange(settings.long_words - 1, len(text_ids))
    starts = np.arange(len(last_idx))
    return starts[
        (next_span_end[starts] > last_idx) & (text_ids[starts] == text_ids[last_idx])
    ]


def _winnow_passages(
    starts: np.ndarray, hasher: _RangeHasher, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select each passage's minimum-hash n-gram by winnowing (Schleimer et al., SIGMOD 2003).

    All copies of a passage select the same n-gram, and overlapping passages usually do too.
    """
    size = settings.stand_in_words
    best = starts
    min_hash = hasher.of(starts, starts + size)
    for shift in range(1, settings.long_words - size + 1):
        hashes = hasher.of(starts + shift, starts + shift + size)
        best = np.where(hashes < min_hash, starts + shift, best)
        min_hash = np.minimum(hashes, min_hash)
    span_starts = np.flatnonzero(np.bincount(best))
    return span_starts, span_starts + size


class _RangeHasher:
    """Computes the polynomial hash of any word range using prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64)).view(np.int64)

        self._sums = np.append(0, np.cumsum(word_hashes * compute_powers(_HASH_BASE)))
        self._inverse_powers = compute_powers(pow(_HASH_BASE, -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
