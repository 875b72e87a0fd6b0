"""Feature extraction for the two co-training views, and the classifier trained on each view.

A view is a set of hashed features. The content view uses the words, ignoring case and surrounding punctuation.
For long words, such as clauses in a script without spaces, it also uses character n-grams across the whole word.
The metadata view uses everything but the words: the document's source, size, lines and character classes.
"""

import math
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowmill.llm.hashing import mix64, normalized_words
from rowmill.models.lbfgs import minimize

N_FEATURES = 2**22

# Words are represented by prefixes of these byte lengths, so that words with the same stem share features.
_PREFIX_BYTES = (4, 5, 6, 7, 8, 10, 16)
_SHORTER_PREFIX_BYTES = np.array([0, *_PREFIX_BYTES[:-1]])[:, None]
_MASK_BY_SIZE = (
    np.array([b"\xff" * size for size in range(17)], "S16").view("<u8").reshape(-1, 2)
)
_PREFIX_MASKS = _MASK_BY_SIZE[list(_PREFIX_BYTES), :, None]
_IS_PREFIX_SIZE = np.isin(range(17), _PREFIX_BYTES)

# N-gram lengths in bytes, rounded up to whole characters: 3 to 8 Latin letters, or 1 to 3 Chinese characters.
_NGRAM_BYTES = (3, 4, 6, 8)
_ASCII = bytes(range(128))

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line ends": "\n",
    "sentence marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(code) in chars for code in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)

# Feature selection thresholds: the G statistic (p = 0.001) and the absolute log ratio of the per-class frequencies.
_MIN_EVIDENCE, _MIN_LOG_RATIO = 10.83, 0.7
_MAX_SELECTED_FEATURES = 8192
_REG_PARAM = 8.0


def content_features(text: bytes) -> np.ndarray:
    """Return hashed features for word prefixes, n-grams of long words, repeats of either, and lexical diversity."""
    words = _split_words(text)
    distinct = list(set(words))
    prefixes = np.array(distinct, "S16")
    sizes = np.strings.str_len(prefixes)
    halves = prefixes.view("<u8").reshape(-1, 2).T & _PREFIX_MASKS
    term_keys = (halves[:, 0] + 31 * halves[:, 1])[sizes > _SHORTER_PREFIX_BYTES]
    if long_words := [
        word
        for i in np.flatnonzero(sizes == 16).tolist()
        if len(word := distinct[i]) > 16
    ]:
        term_keys = np.concatenate([term_keys, *_ngrams(long_words)])
    features, counts = np.unique(
        (mix64(term_keys) & N_FEATURES - 2).astype(np.int32), return_counts=True
    )
    diversity = _bin_features(
        "variety", math.log(len(distinct) + 2) / math.log(len(words) + 2), 8
    )
    return np.concatenate(
        [features, features[counts > 1] + 1, _hash_features(diversity)]
    )


def _split_words(text: bytes) -> list[bytes]:
    """Tokenize text into normalized words, also splitting on Unicode whitespace and punctuation."""
    for character in set(text.translate(None, _ASCII).decode(errors="ignore")):
        if (
            unicodedata.category(character)[0] in "PZ"
            or character in "\N{NEXT LINE}\N{ZERO WIDTH SPACE}"
        ):
            text = text.replace(character.encode(), b" ")
    return normalized_words(text)


def _ngrams(words: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield keys for the n-grams starting at each character, excluding those already counted as word prefixes.

    N-grams use the same encoding as prefixes, so a term learned as a word also matches inside a longer word.
    """
    joined = np.frombuffer(b" ".join(words) + b" " * 16, np.uint8)
    is_space = joined == ord(" ")
    is_boundary = (joined & 0xC0) != 0x80
    spaces, boundaries, starts = map(
        np.flatnonzero, (is_space, is_boundary, is_boundary & ~is_space)
    )
    remaining_bytes = spaces[spaces.searchsorted(starts)] - starts
    is_word_start = is_space[starts - 1]
    windows = sliding_window_view(joined, 16)
    prev_sizes = 0
    for min_bytes in _NGRAM_BYTES:
        sizes = np.minimum(
            boundaries[boundaries.searchsorted(starts + min_bytes)] - starts, 16
        )
        is_new = (
            (prev_sizes < sizes)
            & (sizes <= remaining_bytes)
            & ~(is_word_start & _IS_PREFIX_SIZE[sizes])
        )
        halves = windows[starts[is_new]].view("<u8") & _MASK_BY_SIZE[sizes[is_new]]
        yield halves[:, 0] + 31 * halves[:, 1]
        prev_sizes = sizes


def metadata_features(text: bytes, metadata: Sequence[str | None]) -> np.ndarray:
    """Return hashed features for the metadata values, text size, compression ratio and character class fractions."""
    size = len(text) + 1
    fractions = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / size
    )
    return _hash_features(
        chain(
            (f"{i}={value!r}".encode() for i, value in enumerate(metadata)),
            _bin_features("size", math.log2(size), 0.5),
            _bin_features(
                "compressed", min(1.0, len(pa.compress(text, "lz4_raw")) / size), 4
            ),
            *(
                _bin_features(name, math.sqrt(frac), 8)
                for name, frac in zip(_CHARACTER_CLASSES, fractions.tolist())
            ),
        )
    )


def _bin_features(name: str, value: float, bins_per_unit: float) -> Iterator[bytes]:
    """Bin a value on two staggered grids, so that nearby values share a feature."""
    return (
        f"{name} {shift} {int(value * bins_per_unit + shift)}".encode()
        for shift in (0, 0.5)
    )


def _hash_features(features: Iterable[bytes]) -> np.ndarray:
    return (np.fromiter(map(crc32, features), np.uint32) % N_FEATURES).view(np.int32)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression on the most discriminative features.

    Each feature is scaled by the log ratio of its per-class frequencies (Wang and Manning, 2012), so that one rare,
    informative word can outweigh the many common words in a long text.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: Sequence[np.ndarray], labels: np.ndarray) -> Self:
        """Fit a model to examples with 0/1 labels. With fewer than two classes, it predicts the smoothed prior."""
        features, log_ratios = _select_features(examples, labels)
        feature_to_column = np.full(N_FEATURES, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        active_columns = [
            columns[columns >= 0] for columns in map(feature_to_column.take, examples)
        ]
        rows = np.repeat(np.arange(len(active_columns)), list(map(len, active_columns)))
        columns = np.concatenate([np.empty(0, np.int64), *active_columns])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, bias = params[:-1], params[-1]
            margins = (
                np.bincount(rows, (weights * log_ratios)[columns], len(active_columns))
                + bias
            )
            errors = sigmoid(margins) - labels
            # Smooth the bias with one pseudo-count per class.
            loss = (
                (np.logaddexp(0, margins) - labels * margins).sum()
                + 2 * np.logaddexp(0, bias)
                - bias
            )
            grad = (
                np.bincount(columns, errors[rows], len(features)) * log_ratios
                + _REG_PARAM * weights
            )
            return loss + _REG_PARAM * weights @ weights / 2, np.append(
                grad, errors.sum() + 2 * sigmoid(bias) - 1
            )

        params = minimize(objective, np.zeros(len(features) + 1), tolerance=1e-4)
        return cls(features, params[:-1] * log_ratios, float(params[-1]))

    def scaled(self, slope: float, offset: float) -> Self:
        """Return a copy of the model with its margins rescaled to ``slope * margin + offset``."""
        return type(self)(
            self.features, self.weights * slope, self.bias * slope + offset
        )


def _select_features(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return them with the log ratios of their per-class frequencies."""
    if labels.all() or not labels.any():
        return np.empty(0, np.int64), np.empty(0)
    counts = np.zeros((2, N_FEATURES), np.int32)
    for example, label in zip(examples, labels.astype(int).tolist()):
        counts[label][example] += 1
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    class_sizes = np.array([[len(labels) - labels.sum()], [labels.sum()]]) + 1
    smoothed_counts = counts[:, candidates] + class_sizes / class_sizes.sum()
    observed = np.stack([smoothed_counts, class_sizes - smoothed_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_stats = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    log_ratios = np.diff(np.log(smoothed_counts / class_sizes), axis=0)[0]
    significant = np.flatnonzero(
        (g_stats >= _MIN_EVIDENCE) & (np.abs(log_ratios) >= _MIN_LOG_RATIO)
    )
    selected = significant[
        np.argsort(-g_stats[significant], kind="stable")[:_MAX_SELECTED_FEATURES]
    ]
    return candidates[selected], log_ratios[selected]


def calibrate(margins: np.ndarray, labels: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Calibrate holdout ``margins`` to log odds (Platt, 1999), returning one slope per column and then an intercept.

    The parameters are regularized towards ``start``, and equal it if there are no examples.
    """
    inputs = np.column_stack([margins, np.ones(len(labels))])
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds, delta = inputs @ params, params - start
        loss = (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + delta @ delta / 2
        return loss, (sigmoid(log_odds) - targets) @ inputs + delta

    return minimize(objective, start)
