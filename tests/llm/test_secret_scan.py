"""All credentials in this file are fake."""

import random

import pytest
from pyspark.sql import functions as F

from quarterbook.llm import jobs
from quarterbook.llm.secret_scan import (
    CHARACTER_CLASSES,
    ENTROPY_WINDOW,
    max_window_entropy,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.samples import documents
from tests.support import assert_rows

SAMPLE_SECRET = "q7Zr2Kx9LmW4vB8nT1sYc6Hd"
FUZZ_FRAGMENTS = [
    *"token PassWord api_key APIKEY ſecret toKen = : abc 12345 0a1b2c3d4e5f é 😀 AKIA".split(),
    *["QWERTY12", " ", '"', "'", "\n", "\x00", "﻿", "secret=", "passwd: "],
]


def redact_secrets(text: str, secrets: list) -> str:
    redacted_positions = {
        i for secret in secrets for i in range(secret.start, secret.end)
    }
    return "".join(
        (
            char
            if i not in redacted_positions
            else "" if i - 1 in redacted_positions else "[SECRET]"
        )
        for i, char in enumerate(text)
    )


def test_rules_and_redaction_on_edge_case_and_fuzzed_rows(spark, odd_rows):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 80))) for _ in range(1500)
    ]
    texts += [
        "token=token = abcdefgh",
        f"AKIA{'Q' * 15} AKIA{'Q' * 16} {'f' * 23} {'f' * 24}",
    ]
    texts += [f"secret={'0' * 24}﻿😀", "é token=abcdef " * 20_000]
    rows = [*odd_rows, *enumerate(texts, 100)]
    results = scan_secrets(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        rule_matches = [
            (secret.kind, secret.start, secret.end)
            for secret in row.secrets
            if secret.bits is None
        ]
        assert rule_matches == brute_force.find_known_secrets(row.text)
        assert row.redacted_text == redact_secrets(row.text or "", row.secrets)


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    alphabet = CHARACTER_CLASSES[-1].alphabet
    texts = [
        "".join(
            rng.choices(
                alphabet[: rng.randint(1, 66)], k=rng.randint(ENTROPY_WINDOW, 90)
            )
        )
        for _ in range(300)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        max_window_entropy(F.col("text"), F.lit(alphabet))
    )
    expected = [brute_force.peak_entropy(text, ENTROPY_WINDOW) for text in texts]
    assert [entropy for (entropy,) in entropy_df.collect()] == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(0)
    keys = [
        (class_index, "".join(rng.choices(character_class.alphabet, k=40)))
        for class_index, character_class in enumerate(CHARACTER_CLASSES)
        for _ in range(200)
    ]
    results = scan_secrets(documents(spark, keys), rules=[]).collect()
    is_correct = [
        secret.kind == CHARACTER_CLASSES[row.doc_id].kind
        for row in results
        for secret in row.secrets
    ]
    assert sum(is_correct) >= 0.98 * len(keys)


def test_detects_padded_keys_and_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "3f2b8c1e-9a4d-4e7f-b6c5-0d1a2e3f4b5c",
        "Bezirksschornsteinfegermeisterwohnung",
        "quickBrownFoxJumpsOverLazyDogs",
        "com/2024/Quick-guide/JSON_v2/big-data",
        "Zq8kEXAMPLE3mV7xR2pLw9Tb",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    texts = [
        f"see {'A' * 300}{SAMPLE_SECRET}{'A' * 300}.",
        "z1" * 30,
        " ".join(non_secrets),
    ]
    docs_df = documents(spark, enumerate(texts))
    redacted = [row.redacted_text for row in scan_secrets(docs_df).collect()]
    assert redacted == ["see [SECRET].", *texts[1:]]
    assert (
        len(scan_secrets(docs_df, allow_list=[]).collect()[2].secrets)
        >= len(non_secrets) - 1
    )


def test_placeholder_suppresses_only_overlapping_windows(spark):
    adjacent = [
        f"com/examples/hooks/{SAMPLE_SECRET}",
        f"{SAMPLE_SECRET}_changeme",
        f"xxxxxxx{SAMPLE_SECRET[:ENTROPY_WINDOW]}EXAMPLE",
    ]
    overlapping = [
        f"{SAMPLE_SECRET[: ENTROPY_WINDOW - 1]}{word}{SAMPLE_SECRET[: ENTROPY_WINDOW - 1]}"
        for word in ("example", "x" * 8)
    ]
    results = scan_secrets(
        documents(spark, enumerate(adjacent + overlapping))
    ).collect()
    assert [row.redacted_text for row in results] == ["[SECRET]"] * len(
        adjacent
    ) + overlapping
    assert results[2].secrets[0].bits == pytest.approx(
        brute_force.peak_entropy(SAMPLE_SECRET[:ENTROPY_WINDOW], ENTROPY_WINDOW)
    )


def test_allow_list_does_not_suppress_rule_matches(spark):
    result = scan_secrets(
        documents(spark, [(1, f"token={SAMPLE_SECRET}")]), allow_list=[SAMPLE_SECRET]
    ).first()
    assert [secret.kind for secret in result.secrets] == ["assign"]


def test_scans_long_candidates_without_truncation(spark):
    texts = ["Ab" * 30_000 + SAMPLE_SECRET, "ab/" * 20_000 + SAMPLE_SECRET]
    result_df = scan_secrets(documents(spark, enumerate(texts)))
    assert_rows(result_df.select("redacted_text"), [("[SECRET]",)] * 2)


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    results = jobs.find_secrets(spark, sample_dir).collect()
    assert len(results) == len(sample_texts) and any(row.spans for row in results)
    for row in results:
        secrets = brute_force.find_known_secrets(sample_texts[row.doc_id])
        spans = [":".join(map(str, secret)) for secret in secrets]
        kinds = [secret[0] for secret in secrets]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == brute_force.sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
