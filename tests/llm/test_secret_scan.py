"""Test the secret scanner against a Python reference. All credentials here are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from policymart.llm.secret_scan import (
    Scanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from policymart.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    check_and_collect_texts,
    with_extra_columns,
)
from tests.plans import get_physical_plan

RANDOM_KEY = "q7Zp2LxW9vKd4TbY6mRc8HsN3fJg"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def known_shapes(text, whole_matches=False):
    matches = sorted(
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [(start, end, kind) for start, _, end, kind in matches]


def scan_secrets(spark, texts, scanner=Scanner()):
    findings = find_secrets(
        with_extra_columns(documents(spark, enumerate(texts))), scanner
    ).collect()
    return [list(map(tuple, secrets)) for _, secrets in sorted(findings)]


def test_known_patterns_are_reported_with_code_point_offsets(spark):
    fragments = "Token|PASSWD|apikey|api_Key|ſecret|=|: |\"|'| |\n|😀|é|AKIA|Z9Z9Z9Z9|abc|0f0f0f0f0f0f"
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments.split("|"), k=80)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token=abcdef",
        "secret=token:abcdef",
        "é token=abcdef " * 20_000,
    ]
    texts += [
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "a" * 23,
        "a" * 24,
        "token=" + "a" * 30_000,
    ]
    expected = list(map(known_shapes, texts))
    assert {kind for spans in expected for *_, kind in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = [
        [span for span in spans if "entropy" not in span[2]]
        for spans in scan_secrets(spark, texts)
    ]
    assert actual == expected


def test_incremental_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(1)
    candidates = [
        "a" * 8,
        *("".join(rng.choices("aaabbcdef", k=8 + n)) for n in range(60)),
    ]
    df = literal_table(spark, zip(candidates), "candidate string")
    actual = [
        row[0]
        for row in df.select(peak_entropy(col("candidate"), "abcdef", 8)).collect()
    ]
    expected = [
        max(compute_entropy(text[i : i + 8]) for i in range(len(text) - 7))
        for text in candidates
    ]
    assert actual == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_keys_without_known_pattern(spark):
    padded_key = "a" * 10 + "z" * 200 + RANDOM_KEY + "z" * 200
    texts = [
        f"é {RANDOM_KEY}.",
        padded_key,
        "9F3A7C1E5B8D2064ACE97B31D5F0",
        "KR5XG2LOM4QHI3DPZB7W",
    ]
    assert scan_secrets(spark, texts) == [
        [(2, 30, "entropy_base64")],
        [(0, len(padded_key), "entropy_base64")],
        [(0, 28, "entropy_hex")],
        [(0, 20, "entropy_base32")],
    ]


def test_detects_nearly_all_random_keys(spark):
    rng = random.Random(2)
    for char_class in Scanner().classes:
        keys = ["".join(rng.choices(char_class.alphabet, k=40)) for _ in range(200)]
        assert sum(map(bool, scan_secrets(spark, keys))) >= 196


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns(spark):
    non_secrets = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "/usr/share/quickly/jumping_fox-2024/bzw",
        "3F2504E0-4F89-11D3-9A0C-7B56E82C3301",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    ]
    assert not any(scan_secrets(spark, non_secrets))
    assert sum(map(bool, scan_secrets(spark, non_secrets, Scanner(allow_list=())))) >= 5
    assert scan_secrets(spark, ["password=changeme"]) == [[(9, 17, "assign")]]


def test_redacts_overlapping_secrets_once_without_python_udfs(spark):
    cases = [
        (1, '😀 token = "' + "0f" * 15 + '" é', '😀 token = "[SECRET]" é'),
        (
            2,
            f"{RANDOM_KEY} and secret=x.{RANDOM_KEY}.y",
            "[SECRET] and secret=[SECRET]",
        ),
        *[(3, "passwd:abcdef\n", "passwd:[SECRET]\n")] * 2,
        (None, "token=abcdef " * 5000, "token=[SECRET] " * 5000),
        *((9, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_extra_columns(
        documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    redacted_df = redact_secrets(docs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))
    assert check_and_collect_texts(redacted_df, docs) == sorted_rows(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_scan_and_redaction_handle_empty_input(spark):
    assert (
        scan_secrets(spark, []) == redact_secrets(documents(spark, [])).collect() == []
    )
