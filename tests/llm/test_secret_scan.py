"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicframe.llm.queries import secret_findings
from civicframe.llm.secret_scan import ALLOW_LIST, find_secrets, window_entropies
from tests.llm.corpus import (
    make_invalid_utf8_document,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

RANDOM_TOKEN = "q7Zt2LxV9bKp4RmW8sNc3HyD6fJg"
ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "9f3b7c1e5a08d2469f3b7c1e"
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(doc_id, text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        ":".join(map(str, finding))
        for finding in sorted(findings, key=lambda finding: finding[1])
    )
    counts = Counter(kind for kind, *_ in findings)
    return (
        doc_id,
        *[counts[kind] for kind in SECRET_RULES],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def collect_secrets(spark, texts, **kwargs):
    rows = find_secrets(documents(spark, texts), **kwargs).collect()
    return [
        [(secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets]
        for row in rows
    ]


@given(st.text("abc019", min_size=8, max_size=200), st.integers(1, 8))
def test_sliding_window_entropy_matches_direct_computation(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_known_patterns_and_high_entropy_strings(spark):
    cases = {
        f"\N{DECIDUOUS TREE} API_KEY' : '{HEX}' token=short": [
            ("assign", HEX),
            ("hex", HEX),
        ],
        f"{ACCESS} {ACCESS[:-1]} {'0' * 23} {'0' * 24}": [
            ("access", ACCESS),
            ("hex", "0" * 24),
        ],
        "\N{LATIN SMALL LETTER LONG S}ecret=notascii to\N{KELVIN SIGN}en=notascii": [],
        f"bearer {RANDOM_TOKEN}, {HEX.upper()}": [
            ("entropy", RANDOM_TOKEN),
            ("entropy", HEX.upper()),
        ],
    }
    assert collect_secrets(spark, cases) == list(cases.values())


def test_reports_only_high_entropy_span_of_long_token(spark):
    [[(kind, secret)]] = collect_secrets(spark, ["A" * 500 + RANDOM_TOKEN + "A" * 500])
    assert (
        kind == "entropy"
        and RANDOM_TOKEN in secret
        and len(secret) < len(RANDOM_TOKEN) + 12
    )


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(100)
    ]
    assert sum(map(bool, collect_secrets(spark, keys))) >= 396


def test_ignores_benign_strings_but_never_suppresses_pattern_matches(spark):
    benign_texts = [
        "Pneumonoultramicroscopicsilicovolcanoconiosis thequickbrownfoxjumpsoverlazydog",
        "AbstractSingletonProxyFactoryBean src/main/java/org/Quickly2024/HTTP_bridge-v2",
        "3f2b8c1e-9d47-4a6b-b5e0-7c1d2e3f4a5b",
        f"sha384-{RANDOM_TOKEN} data:image/png;base64,{RANDOM_TOKEN} {RANDOM_TOKEN}EXAMPLE ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    ]
    assert collect_secrets(spark, benign_texts) == [[]] * 4
    assert collect_secrets(
        spark, [f"{RANDOM_TOKEN} {HEX}"], allow_list=[*ALLOW_LIST, RANDOM_TOKEN, HEX]
    ) == [[("hex", HEX)]]


def test_handles_edge_cases(spark):
    long_text = prose(0, 200_000) + " " + "word-" * 50_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (None, HEX),
        (3, long_text + RANDOM_TOKEN),
        (3, long_text + RANDOM_TOKEN),
    ]
    result = find_secrets(with_conflicting_columns(documents(spark, rows), "secrets"))
    expected = [(1, None, None, None), (2, None, None, None), (None, "hex", 0, 24)]
    expected += [(3, "entropy", len(long_text), len(long_text + RANDOM_TOKEN))] * 2
    assert_rows_equal(result.selectExpr("doc_id", "inline_outer(secrets)"), expected)
    assert_columns_preserved(result)
    assert collect_rows(find_secrets(documents(spark, []))) == []
    assert_rows_equal(
        find_secrets(make_invalid_utf8_document(spark, HEX)).selectExpr(
            "inline(secrets)"
        ),
        [("hex", 2, 26)],
    )


def test_reported_assignment_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    text = f"\N{DECIDUOUS TREE} Token = '{HEX}' password=short"
    documents(spark, [text]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert_rows_equal(
        secret_findings(spark, str(tmp_path)), [(0, 1, 0, 1, digest, spans, 0)]
    )


def test_overlapping_fragments_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "Passwd",
        "apikey",
        "=",
        ": ",
        "'",
        '"',
        "AKIA",
        "ABCD1234",
        "0123abcd",
        "ñ",
        " ",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_findings(spark, str(tmp_path)).drop("spans", "n_entropy")
    assert_rows_equal(result, [brute_force(*row) for row in enumerate(texts)])


def test_full_dataset_matches_brute_force(spark, data):
    result = secret_findings(spark, data.path).drop("spans", "n_entropy")
    assert_rows_equal(
        result,
        [brute_force(row["doc_id"], row["text"]) for row in data.rows("documents")],
    )
