"""Tests for secret scanning against Python's ``re``, and for incremental scans using the ledger."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterflow.llm.secret_scans import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST0" * 4
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    " ",
    "=",
    ":",
    '"',
    "abc",
    "abcdef",
    "😀",
    "\n",
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:19],
    "ghp_" + "x" * 36,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "token: token : abcdefgh",
    f'😀 token = "{HEX}" and {ACCESS}',
    f"{generate_text(0, 50_000)} {HEX}",
    f"{HEX} é " * 3_000,
    *("".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(200)),
    *[HEX] * 100,
]


def brute_force(text, rules=DEFAULT_RULES):
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_findings_match_brute_force(spark):
    rows = collect_sorted(scan_secrets(make_documents_df(spark, TEXTS)))
    assert [list(map(tuple, row.secrets)) for row in rows] == list(
        map(brute_force, TEXTS)
    )


def test_redaction_masks_only_detected_secrets(spark):
    def redact(text):
        secret_positions = {
            pos for _, start, end in brute_force(text) for pos in range(start, end)
        }
        return text and "".join(
            (
                char
                if pos not in secret_positions
                else "" if pos - 1 in secret_positions else "[REDACTED]"
            )
            for pos, char in enumerate(text)
        )

    docs_df = make_documents_df(spark, TEXTS)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted(redacted_df)] == list(map(redact, TEXTS))


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    history = [
        ("a.txt", 1, HEX),
        ("a.txt", 2, "clean"),
        ("b.txt", 1, HEX),
        *[(None, None, ACCESS)] * 2,
    ]

    def scan_and_count_ledger_pairs(versions, rules):
        versions_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        rows = scan_secrets(
            versions_df, ledger_path, keys=["path", "revision"], rules=rules
        ).collect()
        assert Counter(
            (row.path, row.revision, *map(tuple, row.secrets)) for row in rows
        ) == Counter(
            (path, revision, *brute_force(text, rules))
            for path, revision, text in versions
        )
        return sum(
            len(entry.rules) for entry in read_ledger(spark, ledger_path).collect()
        )

    assert scan_and_count_ledger_pairs(history, BASE_RULES) == 3 * 3
    history += [("c.txt", 3, HEX), ("a.txt", 3, "secret=abcdef")]
    assert scan_and_count_ledger_pairs(history[:-1], BASE_RULES) == 3 * 3
    stricter_rules = (*BASE_RULES[:2], Rule("hex", r"[0-9a-f]{40,}"))
    assert scan_and_count_ledger_pairs(history, stricter_rules) == 3 * 3 + 3 + 3


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
