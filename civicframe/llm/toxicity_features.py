"""Extraction of dense features and lexicon terms for toxicity scoring."""

import re
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np

# Common insults and second-person pronouns in English, Spanish, French and German.
INSULTS = frozenset("""asshole bastard bitch dumb idiot imbecile jerk moron stupid
    cabrón estúpido gilipollas idiota imbécil pendejo
    abruti connard crétin imbécile salaud salope
    arschloch depp dummkopf trottel vollidiot""".split())
SECOND_PERSON = frozenset("""you your yours yourself
    tú usted ustedes vosotros
    toi tu vous votre
    dein deine dich dir du euch""".split())

FEATURES = (
    "insult_density",
    "strong_word_density",
    "weak_word_density",
    "strong_stem_density",
    "weak_stem_density",
    "second_person_density",
    "obfuscation_rate",
    "abuse_density",
    "n_abusive_words",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "n_words",
)
# Bit flags for word categories, in the same order as the first entries of FEATURES.
_TERM_FLAGS = (
    _INSULT,
    STRONG_WORD,
    WEAK_WORD,
    STRONG_STEM,
    WEAK_STEM,
    _ADDRESS,
    _OBFUSCATED,
) = (1, 2, 4, 8, 16, 32, 64)
_ABUSIVE_MASK = _INSULT | STRONG_WORD | STRONG_STEM

_STEM_LENGTHS = range(4, 8)
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas", "*_")
_OBFUSCATION_PATTERN = re.compile(r"[013457@$*_]|(.)\1\1")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")

# Lookup tables by BMP code point: character class (1 = uppercase, 2 = punctuation) and normalized word character.
_CHAR_CLASS_TABLE = np.array(
    [c.isupper() if c.isalnum() or c.isspace() else 2 for c in map(chr, range(2**16))],
    np.uint8,
)
_WORD_CHAR_TABLE = np.array(
    [
        c.lower()[0] if c.isalnum() or ord(c) in _LEETSPEAK_TABLE else " "
        for c in map(chr, range(2**16))
    ]
)


def extract_terms(text: str) -> list[str]:
    """Return the deobfuscated form and dash-suffixed stems of each distinct word in the text."""
    return [
        term
        for word in set(_tokenize(_code_points(text)))
        for term in _word_and_stems(_deobfuscate(word))
    ]


def make_feature_extractor(lexicon: Mapping[str, int]) -> Callable[[str], list[float]]:
    """Build a function that computes a text's ``FEATURES``, given the flags of the learned terms."""
    prefixes = {
        term[: _STEM_LENGTHS.start] for term in (*lexicon, *INSULTS, *SECOND_PERSON)
    }

    @lru_cache(2**15)
    def get_flags(word: str) -> int:
        normalized = _deobfuscate(word)
        flags = _OBFUSCATED * (normalized != word)
        if normalized[: _STEM_LENGTHS.start] in prefixes:
            flags |= _INSULT * (normalized in INSULTS) | _ADDRESS * (
                normalized in SECOND_PERSON
            )
            for term in _word_and_stems(normalized):
                flags |= lexicon.get(term, 0)
        return flags

    def extract_features(text: str) -> list[float]:
        code_points = _code_points(text)
        flags = np.fromiter(map(get_flags, _tokenize(code_points)), np.uint8)
        char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
        abuse_positions = np.flatnonzero(flags & _ABUSIVE_MASK)
        word_counts = [
            *[np.count_nonzero(flags & flag) for flag in _TERM_FLAGS],
            len(abuse_positions),
        ]
        char_counts = [
            np.count_nonzero(char_classes == 1),
            np.count_nonzero(char_classes == 2),
            text.count("!"),
        ]
        return [
            *[count / max(len(flags), 1) for count in word_counts],
            len(abuse_positions),
            _proximity(abuse_positions, np.flatnonzero(flags & _ADDRESS)),
            *[count / max(len(text), 1) for count in char_counts],
            len(flags),
        ]

    return extract_features


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _tokenize(code_points: np.ndarray) -> list[str]:
    return (
        _WORD_CHAR_TABLE.take(code_points, mode="clip")
        .tobytes()
        .decode("utf-32-le")
        .split()
    )


def _deobfuscate(word: str) -> str:
    """Normalize obfuscated spellings such as 1d1ot or idiooot. Numbers are left unchanged."""
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        if _OBFUSCATION_PATTERN.search(word) and not word.isdigit()
        else word
    )


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *[f"{word[:length]}-" for length in _STEM_LENGTHS if len(word) >= length],
    ]


def _proximity(abuse_positions: np.ndarray, pronoun_positions: np.ndarray) -> float:
    """Return the inverse minimum word distance from abuse to a second-person pronoun, or 0 if either is absent."""
    if not (len(abuse_positions) and len(pronoun_positions)):
        return 0.0
    neighbors = pronoun_positions.take(
        np.searchsorted(pronoun_positions, abuse_positions) - [[0], [1]], mode="clip"
    )
    return 1 / max(np.abs(neighbors - abuse_positions).min(), 1)
