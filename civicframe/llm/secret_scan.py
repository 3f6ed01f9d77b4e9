"""Secret detection using three well-known regex patterns and a Shannon entropy check for other random strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from civicframe.llm.rows import valid_utf8_text

ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: the last capture group of ``pattern`` is a secret if it is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode keys, with the entropy threshold (bits per character) for flagging a window."""

    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
# Hexadecimal, Base32 and Base64.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.0),
    CharacterClass("A-Z0-9", 20, 3.4),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.8),
)
# High-entropy false positives: UUIDs, integrity hashes, inline images, placeholders, alphabets, and paths or
# identifiers made of words and short numbers.
ALLOW_LIST = (
    r"\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b",
    r"\bsha(?:1|256|384|512)-[A-Za-z0-9+/]+",
    r"\bdata:image/[\w+.-]+;base64,[A-Za-z0-9+/]+",
    r"(?<![\w+/-])[\w+/-]*?(?i:example|placeholder|abcdefghij|0123456789)[\w+/-]*",
    r"(?<![\w+/-])(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+(?![a-z0-9])|(?:[A-Za-z]{1,2}|v?\d{1,4})(?![^\W_])|[/_-])++(?![\w+])",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, in code points, sorted by start.

    Each rule in ``SECRET_PATTERNS`` is matched leftmost and without overlap, and is always reported. For an assignment,
    the span covers the value, or the keyword through the value if ``whole_matches`` is set. High-entropy windows are
    reported with kind ``entropy`` when they fall in a run of one character class that mixes letters with digits, or
    upper with lower case. These are suppressed if covered by pattern findings or ``allow_list`` matches.
    Null or empty text has no findings. Each row is scanned in full and independently.
    Empty input yields empty output. Added columns overwrite existing columns of the same name.
    """
    patterns = [rule.pattern for rule in SECRET_PATTERNS] + [
        f"[{char_class.characters}]{{{char_class.window},}}" for char_class in classes
    ]

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's fast regex engine, then extract offsets only from the texts that match.
        match_flags = zip(
            *[
                pc.match_substring_regex(texts, pattern).to_pylist()
                for pattern in patterns
            ]
        )
        findings = []
        for value, row_flags in zip(texts, match_flags):
            text = value.as_py() if any(row_flags) else ""
            matches = [
                re.finditer(pattern, text, re.ASCII) if has_match else ()
                for pattern, has_match in zip(patterns, row_flags)
            ]
            findings.append(
                _scan_text(
                    text,
                    dict(zip([*SECRET_PATTERNS, *classes], matches)),
                    classes,
                    allow_list,
                    whole_matches,
                )
            )
        return pa.array(
            findings,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
            ),
        )

    return docs.withColumn("secrets", scan(valid_utf8_text()))


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character, updating only two terms per step."""
    terms = [0.0, *[count * math.log2(count) for count in range(1, window + 1)]]
    counts = Counter(candidate[:window])
    total = sum(terms[count] for count in counts.values())
    yield math.log2(window) - total / window
    for outgoing, incoming in zip(candidate, candidate[window:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += terms[counts[character] + delta] - terms[counts[character]]
            counts[character] += delta
        yield math.log2(window) - total / window


def _scan_text(
    text: str,
    matches: dict,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_matches: bool,
) -> list[tuple[str, int, int]]:
    rule_matches = [
        (rule, match) for rule in SECRET_PATTERNS for match in matches[rule]
    ]
    group = 0 if whole_matches else 1
    findings = [
        (rule.kind, *match.span(group))
        for rule, match in rule_matches
        if len(match[1]) >= rule.min_length
    ]
    if entropy_spans := _merge_overlapping_spans(
        [
            span
            for char_class in classes
            for match in matches[char_class]
            for span in _high_entropy_spans(match, char_class)
        ]
    ):
        excluded_spans = [span for _, *span in findings]
        excluded_spans += [
            match.span()
            for pattern in allow_list
            for match in re.finditer(pattern, text, re.ASCII)
        ]
        covered = bytearray(len(text))
        for start, end in excluded_spans:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            (ENTROPY, start, end)
            for start, end in entropy_spans
            if 0 in covered[start:end]
        ]
    return sorted(findings, key=lambda finding: finding[1])


def _high_entropy_spans(
    match: re.Match, char_class: CharacterClass
) -> list[tuple[int, int]]:
    # Skip ordinary words, which use a single case after the first letter.
    if (
        sum(
            bool(re.search(pattern, match[0][1:]))
            for pattern in ("[0-9]", "[a-z]", "[A-Z]")
        )
        < 2
    ):
        return []
    windows = enumerate(window_entropies(match[0], char_class.window), match.start())
    return _merge_overlapping_spans(
        [
            (start, start + char_class.window)
            for start, entropy in windows
            if entropy >= char_class.min_bits
        ]
    )


def _merge_overlapping_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
