"""Test secret detection and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    write_corpus,
)
from tracecost.llm import queries
from tracecost.llm.secret_scan import SecretScanner, redact_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_fixed_pattern_spans(text: str) -> list[str]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    matches = [
        *(("assign", m) for m in assignments if len(m[2]) >= 12),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


def random_value(seed, length: int = 24) -> str:
    return (
        "".join(
            random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
        )
        + "7"
    )


def find_novel_values(text: str, scanner: SecretScanner = SecretScanner()) -> list[str]:
    (findings,) = scanner.scan(pa.array([text]))
    return [
        text[finding.start : finding.end]
        for finding in findings
        if finding.kind == "novel"
    ]


def test_fixed_pattern_findings_match_reference(spark, sample_texts, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "paſſwd",
        "=",
        ": '",
        " ",
        "é😀",
        "AKIA",
        "Q7ZX4W9",
        "0123abcd",
        ".",
    ]
    fuzz_texts = [
        "".join(random.Random(n).choices(fragments, k=60)) for n in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *sample_texts,
        generate_text(0, 200_000) + " secret=" + "a" * 16,
    ]
    data_dir = write_corpus(
        tmp_path, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    result_df = queries.secret_spans(spark, data_dir)
    for (*counts, digest, spans), text in zip(
        collect_by_doc_id(result_df, *result_df.columns[1:]), texts, strict=True
    ):
        expected = find_fixed_pattern_spans(text or "")
        kinds = [span.split(":")[0] for span in expected]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):[\d:]+", spans) == expected


@pytest.mark.parametrize(
    "place",
    [
        'db_pass = "{}"',
        "signingKey: {}",
        "Authorization: Bearer {}",
        "postgres://app:{}@db.example.com/x",
        "the password is {} for now",
    ],
)
def test_flags_random_values_in_sensitive_contexts_as_novel(place):
    for seed in range(20):
        value = random_value(seed)
        text = f"{generate_text(seed, 10 * seed)} é {place.format(value)}\n{place.format(value)}"
        assert find_novel_values(text) == [value, value]


@pytest.mark.parametrize(
    "text",
    [
        "signing_key = database_connection_string",
        "auth_key: YOUR_SECRET_PASSWORD_HERE",
        "db_pass = settings.DefaultAdminPassword",
        "db_pass = xxxxxxxxxxxxxxxxxxxxxxxx",
        f"checksum = {random_value(0)}",
        f"def {random_value(0)}(): pass\ncache_key = {random_value(0)}",
        "the key misunderstandings of the token internationalisation",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert find_novel_values(text) == []


def test_custom_identifiers_suppress_false_positives():
    text = "cache_key = zorblax_quuxifier"
    assert find_novel_values(text) == ["zorblax_quuxifier"]
    assert (
        find_novel_values(
            text, SecretScanner(identifiers=["zorblax", "other", "quuxifier"])
        )
        == []
    )


def test_redaction_merges_overlapping_spans_and_returns_null_without_findings(spark):
    texts = [
        f'é token = "{"0123abcd" * 4}" and pwd={random_value(1)} end',
        "clean",
        None,
    ]
    actual = collect_by_doc_id(redact_secrets(documents(spark, texts)), "redacted")
    assert actual == ['é [REDACTED]" and pwd=[REDACTED] end', None, None]
