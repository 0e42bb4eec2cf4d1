"""Text statistics used as features by the quality classifier. None depends on a language's vocabulary."""

from __future__ import annotations

import operator
import unicodedata

import numpy as np

from tillstream.llm.tasks import code_points

_LOWER, _UPPER, _DIGIT, _SPACE, _PAUSE, _SYMBOL = range(6)

# Punctuation that is common in ordinary prose.
_PUNCTUATION = ".,;:'\"’“”-。、，"

# This code point is an ideograph, as are nearly all assigned characters above it.
_FIRST_RARE_IDEOGRAPH = 0x20000

# Pseudocounts added to the denominators so that very short texts do not produce extreme ratios.
_PRIOR_CHARACTERS = 50
_PRIOR_WORDS = 10
_PRIOR_LINES = 3

# Added to ratios before the log transform so that a single stray symbol does not create an outlier.
_RATIO_SMOOTHING = 0.1

STATISTICS = (
    "words",
    "word length",
    "upper-case characters",
    "digits",
    "pause marks",
    "symbols",
    "short words",
    "repeated words",
    "words said twice in a row",
    "repeated word triples",
    "repeated lines",
)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class. Code points past the end use the last entry."""
    return np.array(
        [_classify_character(chr(point)) for point in range(_FIRST_RARE_IDEOGRAPH + 1)],
        dtype=np.uint8,
    )


def compute_statistics(texts: list[str], class_lookup: np.ndarray) -> np.ndarray:
    """Return a row of ``STATISTICS`` for each text, log-transformed to be closer to normally distributed."""
    return np.log([_extract_features(text, class_lookup) for text in texts])


def _extract_features(text: str, class_lookup: np.ndarray) -> list[float]:
    char_classes = class_lookup.take(code_points(text), mode="clip")
    class_counts = np.bincount(char_classes, minlength=_SYMBOL + 1).tolist()
    word_lengths = (
        np.diff(
            np.flatnonzero(np.concatenate([[True], char_classes == _SPACE, [True]]))
        )
        - 1
    )
    words = text.split()
    trigrams = set(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if line]

    word_counts = (
        np.count_nonzero((word_lengths > 0) & (word_lengths <= 3)),
        len(words) - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 2, 0) - len(trigrams),
    )
    ratios = [
        *(
            class_counts[class_id] / (len(text) + _PRIOR_CHARACTERS)
            for class_id in (_UPPER, _DIGIT, _PAUSE, _SYMBOL)
        ),
        *(count / (len(words) + _PRIOR_WORDS) for count in word_counts),
        (len(lines) - len(set(lines))) / (len(lines) + _PRIOR_LINES),
    ]
    mean_word_length = (len(text) - class_counts[_SPACE] + _PRIOR_CHARACTERS) / (
        len(words) + _PRIOR_WORDS
    )
    return [
        len(words) + _PRIOR_WORDS,
        mean_word_length,
        *(ratio + _RATIO_SMOOTHING for ratio in ratios),
    ]


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION:
        return _PAUSE
    category = unicodedata.category(character)
    return (
        _UPPER
        if category == "Lu"
        else {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )
