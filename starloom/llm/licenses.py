"""Detect license notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression over binary unigram and bigram features. In
addition to the license families, an "unknown" class covers ordinary text, passing mentions and
unrecognized licenses. Calibration fits a temperature and an offset for that class on held-out data.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, repeat
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm import license_texts as wording
from starloom.llm.documents import bounded_sample
from starloom.llm.license_texts import UNKNOWN
from starloom.llm.optimize import log_softmax, minimize
from starloom.llm.texts import (
    iter_chunk_slices,
    iter_texts,
    sizes_to_offsets,
    offsets_to_group_ids,
    split_normalized_words,
)

FAMILIES = (UNKNOWN, *dict.fromkeys([*wording.NAMES, *wording.NOTICES]))

Words = list[bytes]

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))\s*")
_PARAGRAPHS_PER_BATCH = 5_000
_MIN_EXCERPT_WORDS = 8
_MAX_SHUFFLED_WORDS = 80
_GRANT_WORDS = frozenset(
    split_normalized_words(" ".join([*wording.GRANT_PHRASES, "a"]).encode())
)
# Words that are common in license notices but rare in ordinary text.
_LICENSE_KEYWORDS = frozenset(
    split_normalized_words(
        "license licence licensed licenses copyright reserved vorbehalten réservés reservados "
        "redistribution redistributions permission domain commons cc gpl spdx".encode()
    )
)
_FINDINGS_SCHEMA = (
    "array<struct<paragraph:int, family:string, probability:double, similarity:double, "
    "confirmed:boolean>>"
)


@dataclass(frozen=True)
class LicenseSettings:
    """Classifier training settings. The scan itself processes every document, regardless of size.

    Training generates ``examples`` paragraphs from known license phrases and background text, which
    is sampled from up to ``sample_docs`` documents of at most ``sample_doc_bytes`` each. A
    prediction is confirmed if the paragraph contains at least a ``min_similarity`` fraction of the
    bigrams in one of the predicted family's templates.
    """

    examples: int = 8_000
    sample_docs: int = 200
    sample_doc_bytes: int = 100_000
    penalty: float = 0.05
    iterations: int = 60
    min_similarity: float = 0.85
    seed: int = 7


class NGramVocabulary:
    """Map the unigrams and bigrams of a corpus to feature ids."""

    def __init__(self, texts: Sequence[Words]):
        unique_words = dict.fromkeys(chain.from_iterable(texts))
        self._words = {word: word_id for word_id, word in enumerate(unique_words)}
        encoded_texts = ([self._words[word] for word in words] for words in texts)
        bigram_codes = [
            a * len(unique_words) + b for ids in encoded_texts for a, b in pairwise(ids)
        ]
        self._pairs = np.unique(bigram_codes)
        self.size = len(unique_words) + len(self._pairs)

    def find(self, paragraphs: Sequence[Words]) -> tuple[np.ndarray, np.ndarray]:
        """Return paragraph indices and feature ids of matching n-grams, deduplicated and sorted."""
        lookups = map(self._words.get, chain.from_iterable(paragraphs), repeat(-1))
        word_ids = np.fromiter(lookups, np.int64)
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions]
        rows = offsets_to_group_ids(sizes_to_offsets(list(map(len, paragraphs))))[
            positions
        ]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_codes = (
            word_ids[bigram_starts] * len(self._words) + word_ids[bigram_starts + 1]
        )
        bigram_ids = np.searchsorted(self._pairs, bigram_codes).clip(
            max=len(self._pairs) - 1
        )
        is_known = self._pairs[bigram_ids] == bigram_codes
        bigram_flat_indices = (
            rows[bigram_starts[is_known]] * self.size
            + len(self._words)
            + bigram_ids[is_known]
        )
        flat_indices = np.sort(
            np.append(rows * self.size + word_ids, bigram_flat_indices)
        )
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size)


class TemplateMatcher:
    """Match paragraphs against each license family's templates by bigram overlap."""

    def __init__(self) -> None:
        self._pairs = defaultdict(list)
        for family, text in wording.templates():
            self._pairs[family].append(
                frozenset(pairwise(split_normalized_words(text.encode())))
            )

    def best_match(self, words: Words, family: str) -> tuple[float, frozenset]:
        """Return the highest fraction of a template's bigrams in ``words``, and those bigrams."""
        bigrams = set(pairwise(words))
        best = max(
            self._pairs[family], key=lambda t: (len(t & bigrams) / len(t), len(t))
        )
        return len(best & bigrams) / len(best), best & bigrams


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier and the templates used to confirm its predictions.

    ``weights`` has one row per n-gram plus a final intercept row, and one column per family.
    """

    ngrams: NGramVocabulary
    weights: np.ndarray
    templates: TemplateMatcher
    min_similarity: float

    def probabilities(self, paragraphs: Sequence[Words]) -> np.ndarray:
        """Return calibrated probabilities over ``FAMILIES`` for each paragraph."""
        features = self.ngrams.find(paragraphs)
        return np.exp(log_softmax(_logits(self.weights, *features, len(paragraphs))))

    def findings(self, words: Words) -> list[dict]:
        """Detect the licenses in a paragraph, masking each confirmed notice to search for more."""
        findings_by_family: dict[str, dict] = {}
        while True:
            probs = self.probabilities([words])[0]
            family = FAMILIES[probs.argmax()]
            if family == UNKNOWN or family in findings_by_family:
                return list(findings_by_family.values())
            similarity, matched_bigrams = self.templates.best_match(words, family)
            confirmed = similarity >= self.min_similarity
            if confirmed or not findings_by_family:
                match_result = {"similarity": similarity, "confirmed": confirmed}
                findings_by_family[family] = {
                    "family": family,
                    "probability": probs.max(),
                    **match_result,
                }
            if not confirmed:
                return list(findings_by_family.values())
            words_to_mask = {
                word for bigram in matched_bigrams for word in bigram
            } - _GRANT_WORDS
            words = [b"" if word in words_to_mask else word for word in words]


def train_license_model(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> LicenseModel:
    """Train and calibrate the classifier, using a bounded sample of ``docs`` as background text."""
    small_docs = docs.where(F.octet_length("text") <= settings.sample_doc_bytes)
    sample_df = bounded_sample(
        small_docs.select("doc_id", "text"), settings.sample_docs, "doc_id"
    )
    texts = iter_texts(sample_df.toArrow()["text"].combine_chunks())
    matcher = TemplateMatcher()
    background = [
        words
        for text in texts
        for words in split_paragraphs(text)
        if _has_no_license_keywords(words)
    ]

    examples = list(
        _generate_examples(Random(settings.seed), background or [[]], settings.examples)
    )
    phrases, paragraphs, families = zip(*examples)
    labels = np.array([FAMILIES.index(family) for family in families])
    vocab = NGramVocabulary(phrases)
    n_train = len(labels) * 4 // 5
    weights = _fit(vocab, paragraphs[:n_train], labels[:n_train], settings)
    weights = _calibrate(weights, vocab, paragraphs[n_train:], labels[n_train:])
    return LicenseModel(vocab, weights, matcher, settings.min_similarity)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Classify every paragraph of each full ``text`` and return ``doc_id`` and ``findings``.

    Each finding holds the zero-based ``paragraph`` index, the ``family``, its ``probability``, the
    ``similarity`` to that family's closest template, and whether the match ``confirmed`` it.
    Paragraphs classified as "unknown" and null or empty texts produce no findings. All rows are
    returned, including duplicates and rows with a null id. Other columns are ignored.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def detect_licenses(texts: pa.Array) -> pa.Array:
        findings_by_doc = [[] for _ in range(len(texts))]
        for chunk in iter_chunk_slices(texts):
            for row, paragraph_index, words in _find_candidate_paragraphs(
                texts[chunk], model
            ):
                for finding in model.findings(words):
                    findings_by_doc[chunk.start + row].append(
                        finding | {"paragraph": paragraph_index}
                    )
        return pa.array(findings_by_doc, arrow_type)

    return docs.select("doc_id", detect_licenses("text").alias("findings"))


def split_paragraphs(text: bytes) -> list[Words]:
    """Split ``text`` into paragraphs of case-normalized words, with punctuation removed."""
    return [
        split_normalized_words(paragraph) for paragraph in _PARAGRAPH_BREAK.split(text)
    ]


def _find_candidate_paragraphs(
    texts: pa.Array, model: LicenseModel
) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(row, paragraph_index, words)`` for each paragraph not classified as "unknown"."""
    paragraphs = [
        (row, paragraph_index, words)
        for row, text in enumerate(iter_texts(texts))
        for paragraph_index, words in enumerate(split_paragraphs(text))
    ]
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch = paragraphs[start : start + _PARAGRAPHS_PER_BATCH]
        predictions = model.probabilities([words for _, _, words in batch]).argmax(
            axis=1
        )
        yield from (batch[i] for i in np.flatnonzero(predictions))


def _has_no_license_keywords(words: Words) -> bool:
    """Return whether a paragraph has no license keywords and is safe to label as "unknown"."""
    return _LICENSE_KEYWORDS.isdisjoint(words)


def _generate_examples(
    rng: Random, background: list[Words], n_examples: int
) -> Iterator[tuple]:
    """Yield ``(phrase, paragraph, family)`` examples, embedding some phrases in background text."""
    all_names = list(chain.from_iterable(wording.NAMES.values()))
    notices = [
        (family, text) for family, texts in wording.NOTICES.items() for text in texts
    ]
    # Shuffled boilerplate words teach the model that these words alone do not indicate a notice.
    phrases = [
        *wording.GRANT_PHRASES,
        *wording.NOTICE_PREFIXES,
        *wording.NOTICE_SUFFIXES,
        *(text for _, text in notices),
    ]
    name_words = (
        set(split_normalized_words(" ".join(all_names).encode())) - _GRANT_WORDS
    )
    common_words = [
        word
        for word in split_normalized_words(" ".join(phrases).encode())
        if word not in name_words
    ]

    def sample_or_empty(options: Sequence[str]) -> str:
        return rng.choice(options) if rng.random() < 0.6 else ""

    def sample_grant(names: Sequence[str]) -> str:
        name = f"{sample_or_empty(('the', 'the', 'a'))} {rng.choice(names)}"
        grant = rng.choice(wording.GRANT_PHRASES).format(name)
        return f"{sample_or_empty(wording.NOTICE_PREFIXES)} {grant} {sample_or_empty(wording.NOTICE_SUFFIXES)}"

    def sample_excerpt(notice: str) -> str:
        words = notice.split()
        if len(words) < 2 * _MIN_EXCERPT_WORDS:
            return notice
        size = rng.randint(_MIN_EXCERPT_WORDS, len(words))
        return " ".join(rng.choice((words[:size], words[-size:])))

    for _ in range(n_examples):
        draw = rng.random()
        if draw < 0.35:
            mention = rng.choice(wording.MENTIONS).format(rng.choice(all_names))
            negatives = (
                mention,
                sample_grant(wording.OTHER_NAMES),
                sample_or_empty(wording.NOTICE_PREFIXES),
                "",
            )
            family, text = UNKNOWN, rng.choice(negatives)
        elif draw < 0.75:
            family = rng.choice(list(wording.NAMES))
            text = sample_grant(wording.NAMES[family])
        else:
            family, notice = rng.choice(notices)
            text = (
                f"{sample_or_empty(wording.NOTICE_PREFIXES)} {sample_excerpt(notice)}"
            )
        words = split_normalized_words(text.encode())
        context = []
        if not words or rng.random() < 0.5:
            shuffled_words = rng.choices(
                common_words, k=rng.randint(1, _MAX_SHUFFLED_WORDS)
            )
            context = rng.choice((rng.choice(background), shuffled_words))
        insert_at = rng.randint(0, len(context))
        yield words, context[:insert_at] + words + context[insert_at:], family


def _logits(
    weights: np.ndarray, rows: np.ndarray, feature_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    sums = [
        np.bincount(rows, column[feature_ids], n_rows)
        for column in np.ascontiguousarray(weights.T)
    ]
    return np.transpose(sums) + weights[-1]


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    log_probs = log_softmax(logits)
    one_hot = np.eye(len(FAMILIES))[labels]
    return -(log_probs * one_hot).sum(), np.exp(log_probs) - one_hot


def _fit(
    vocab: NGramVocabulary,
    paragraphs: Sequence[Words],
    labels: np.ndarray,
    settings: LicenseSettings,
) -> np.ndarray:
    rows, feature_ids = vocab.find(paragraphs)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(
            _logits(weights, rows, feature_ids, len(labels)), labels
        )
        class_errors = np.ascontiguousarray(errors.T)
        coef_gradient = np.transpose(
            [np.bincount(feature_ids, e[rows], vocab.size) for e in class_errors]
        )
        gradient = (
            np.vstack([coef_gradient, errors.sum(axis=0)]) + settings.penalty * weights
        )
        return loss + settings.penalty * (weights**2).sum() / 2, gradient

    return minimize(
        objective, np.zeros((vocab.size + 1, len(FAMILIES))), settings.iterations
    )


def _calibrate(
    weights: np.ndarray,
    vocab: NGramVocabulary,
    paragraphs: Sequence[Words],
    labels: np.ndarray,
) -> np.ndarray:
    """Apply temperature scaling and offset the "unknown" logit. A weak prior keeps both finite."""
    logits = _logits(weights, *vocab.find(paragraphs), len(labels))
    is_unknown = np.array(FAMILIES) == UNKNOWN

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(params[0])
        loss, errors = _log_loss(scaled_logits + params[1] * is_unknown, labels)
        gradient = np.array(
            [(errors * scaled_logits).sum(), errors[:, is_unknown].sum()]
        )
        return loss + (params**2).sum(), gradient + 2 * params

    log_scale, offset = minimize(objective, np.zeros(2), 50)
    calibrated_weights = weights * np.exp(log_scale)
    calibrated_weights[-1] += offset * is_unknown
    return calibrated_weights
