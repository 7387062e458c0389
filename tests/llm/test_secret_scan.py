"""Tests for secret scanning and redaction. All credentials are fake."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from quantloom.llm import secret_scan
from quantloom.llm.secret_scan import BASE_RULES, SecretRule
from quantloom.runtime import checkpointed
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)

HEX = "0123456789abcdef"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = (
    "PassWord",
    "token",
    "api_key",
    "ſecret",
    "=",
    " : ",
    '"',
    "'",
    " ",
    "\n",
    "🙂",
    "AKIA",
    "AB12",
    HEX,
    "abc",
)


def reference_findings(text: str | None) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assign_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span(group), match.start())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_findings_match_reference(scanned, rows):
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.findings)) for row in scanned.collect()
    )
    assert actual == Counter(
        (doc_id, text, *reference_findings(text)) for doc_id, text in rows
    )


def count_scanned_pairs(entries) -> int:
    """Count the distinct (blob, rule version) pairs recorded as scanned in the ledger entries."""
    return entries.selectExpr("blob", "explode(scanned_with)").distinct().count()


def test_findings_match_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    # A match below the minimum length still consumes the keyword of the next assignment.
    texts += [
        "token=secret: abcdefghijklmnop",
        f"{LONG_TEXT} {ACCESS_KEY}",
        f"é {HEX} " * 5000,
        ACCESS_KEY[:17],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert {span[0] for text in texts for span in reference_findings(text)} == {
        "assign",
        "access",
        "hex",
    }
    assert_findings_match_reference(
        secret_scan.scan_secrets(documents(spark, rows), str(tmp_path)), rows
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_duplicate_text_is_scanned_once_and_reported_for_every_document(
    spark, tmp_path
):
    rows = [
        (doc_id, f"{HEX} {doc_id if doc_id % 8 == 0 else ''}") for doc_id in range(2400)
    ]
    assert_findings_match_reference(
        secret_scan.scan_secrets(documents(spark, rows), str(tmp_path), BASE_RULES),
        rows,
    )
    assert secret_scan.read_ledger(spark, str(tmp_path)).count() == 301
    assert count_scanned_pairs(
        secret_scan.read_ledger(spark, str(tmp_path))
    ) == 301 * len(BASE_RULES)


@pytest.mark.parametrize("n_secrets", [3, 400])
@pytest.mark.usefixtures("tiny_tasks")
def test_findings_join_does_not_shuffle_clean_documents(
    spark, tmp_path, capsys, n_secrets
):
    rows = [
        *((doc_id, f"{HEX * (doc_id < n_secrets)} {doc_id}") for doc_id in range(500)),
        *EDGE_CASE_ROWS,
    ]
    scanned = secret_scan.scan_secrets(
        checkpointed(documents(spark, rows)), str(tmp_path), BASE_RULES
    )
    scanned.explain()
    plan = capsys.readouterr().out
    # A small findings table is broadcast. Otherwise, only the first union branch (":" prefix in the plan) shuffles.
    shuffles = re.findall(r"^(.*)Exchange hashpartitioning", plan, re.MULTILINE)
    assert ("Union" in plan) == bool(shuffles) == (n_secrets > 3) and all(
        ":" in prefix for prefix in shuffles
    )
    assert_findings_match_reference(scanned, rows)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan_and_count_pairs(texts, rules):
        return count_scanned_pairs(
            secret_scan.update_ledger(
                documents(spark, enumerate(texts)), str(tmp_path), rules
            )
        )

    digits = SecretRule("digits", "[0-9]+")
    letters = SecretRule("letters", "[a-z]+")
    assert scan_and_count_pairs(["a1", "a1", "bb22"], [digits, letters]) == 4
    assert scan_and_count_pairs(["bb22", "a1"], [digits, letters]) == 0
    assert scan_and_count_pairs(["a1", "-"], [digits, letters]) == 2

    stricter_rules = [replace(digits, min_length=2), letters]
    assert scan_and_count_pairs(["a1", "bb22", "-"], stricter_rules) == 3
    scanned = secret_scan.scan_secrets(
        documents(spark, [(1, "a1"), (2, "bb22")]), str(tmp_path), stricter_rules
    )
    assert collect_sorted_rows(scanned.select("doc_id", "findings.kind")) == [
        (1, ["letters"]),
        (2, ["letters", "digits"]),
    ]


def test_uncommitted_scan_is_rerun(spark, tmp_path):
    rows = [(1, HEX)]
    secret_scan.update_ledger(documents(spark, rows), str(tmp_path), BASE_RULES)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert count_scanned_pairs(
        secret_scan.update_ledger(documents(spark, rows), str(tmp_path), BASE_RULES)
    ) == len(BASE_RULES)
    assert_findings_match_reference(
        secret_scan.scan_secrets(documents(spark, rows), str(tmp_path), BASE_RULES),
        rows,
    )


def test_redaction_replaces_secrets_and_preserves_other_text(spark, tmp_path):
    expected = {
        f"🙂 password = '{HEX}-{HEX}' é {ACCESS_KEY}": "🙂 password = '#' é #",
        f"﻿{HEX}﻿{HEX}": "﻿#﻿#",
        "a -----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY----- b": "a # b",
        "Bearer eyJmadeupmade.upmadeupma.deupmadeup, ftp://me:madeup@host/": "Bearer #, ftp://me:#@host/",
        f"é {HEX} " * 5000: "é # " * 5000,
    }
    rows = [*enumerate(expected), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(documents(spark, rows))
    redacted = secret_scan.redact(docs, str(tmp_path), placeholder="#")
    assert redacted.columns == docs.columns
    assert Counter(row[:2] for row in redacted.collect()) == Counter(
        (i, expected.get(text, text)) for i, text in rows
    )
    assert_clashing_columns_preserved(redacted)


def test_empty_table_has_no_findings(spark, tmp_path):
    assert secret_scan.scan_secrets(documents(spark, []), str(tmp_path)).collect() == []
