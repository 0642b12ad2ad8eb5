"""Secret detection and redaction using fixed regex patterns and a Zstandard novelty score.

A value in a sensitive context, such as the right side of ``db_pass = ...``, may be a secret or
just an identifier or placeholder. Identifiers consist of common words and nearby text, so they
compress to a few bytes with a dictionary containing both. A secret is nearly incompressible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tracecost.llm.blocks import annotate

# Maps each finding kind to (regex, capture group to check, minimum length of that group).
_FIXED_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
FIXED_KINDS = tuple(_FIXED_PATTERNS)
NOVEL = "novel"

_SENSITIVE_NAME = "pass|pwd|secret|token|key|credential|auth|signature|cookie"
# Prefixes of JSON Web Tokens and of API tokens from widely used services.
_TOKEN_PREFIX = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ"
_VALUE = r"""[^\x00-\x20\x7F-\U0010FFFF"'`,;()<>{}\[\]]{12,}"""
# Contexts in which a value may be a secret. Each pattern's only capture group is the candidate.
_SENSITIVE_CONTEXT_PATTERNS = (
    rf"""(?i:{_SENSITIVE_NAME})[\w.-]{{0,24}}["']?[ \t]*(?:=>|:=|[:=])[ \t]*["'`]?({_VALUE})""",
    rf"""\b(?i:password|passphrase|secret|token|key) (?:is )?["'`]?(?=\S{{0,40}}\d)({_VALUE})""",
    r"\b(?:Bearer|Basic) ([\w+/=.~-]{16,})",
    r"://[^\s/:@]{1,64}:([^\s/@]{8,})@",
    rf"\b((?:{_TOKEN_PREFIX})[\w.-]{{16,}})",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]{40,})",
)
# Matches every text that has a finding, and filters out most prose in one linear pass.
_PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_NAME})|\b(?:{_TOKEN_PREFIX})|Bearer |Basic |://|AKIA|[0-9a-f]{{16}}"

# Common words in identifiers, paths and placeholders in code and configuration.
IDENTIFIER_WORDS = tuple("""
    access account address admin algorithm application argument attribute authentication
    authorization backend bucket buffer cache callback certificate change changeme client cluster
    column config configuration connection consumer container content context controller create
    credentials current customer database default description development directory disabled
    document dummy enabled encrypted encryption endpoint environ environment example expired
    factory field file filename foreign format function generate getenv handler header here
    https:// identifier index insert instance internal length local localhost location manager
    message metadata missing name namespace number object options parameter password path
    placeholder prefix primary private process production profile project property provider public
    random redacted refresh region registry replace repository request required resource response
    sample secret security server service session settings shared signature signing staging storage
    string system template temporary test timeout timestamp token undefined update user username
    validate value variable version your
    """.split())

_COMPRESSION_LEVEL = 9
_CHUNK_BYTES = 48
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, novelty: double>>"
)


class Finding(NamedTuple):
    """A zero-based, end-exclusive span in code points. Only `NOVEL` findings set ``novelty``."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """A configurable scanner for secrets in text.

    A candidate's novelty is its compressed size divided by its raw size, using a dictionary of
    ``identifiers`` and ``context_chars`` characters on either side. It is reported if its novelty
    is at least ``min_novelty``, unless a fixed pattern already covers it.
    """

    identifiers: Sequence[str] = IDENTIFIER_WORDS
    context_chars: int = 600
    min_novelty: float = 0.9

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return each text's findings, sorted by start and then by kind in `FIXED_KINDS` order."""
        case_funcs = (str.upper, str.capitalize, str.lower)
        vocabulary = " ".join(
            "_".join(map(case_func, self.identifiers)) for case_func in case_funcs
        )
        findings = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            fixed_findings = list(_find_fixed_patterns(text))
            novel_findings = self._novel_findings(text, fixed_findings, vocabulary)
            findings[row] = sorted(
                [*fixed_findings, *novel_findings], key=lambda finding: finding.start
            )
        return findings

    def _novel_findings(
        self, text: str, fixed_findings: list[Finding], vocabulary: str
    ) -> Iterator[Finding]:
        spans = {
            m.span(1)
            for pattern in _SENSITIVE_CONTEXT_PATTERNS
            for m in re.finditer(pattern, text, re.A)
        }
        # Mask all candidates, or a repeated secret would compress well against its own copy.
        masked = _replace_spans(text, sorted(spans), lambda length: "\0" * length)
        reported = np.zeros(len(text), bool)
        for finding in fixed_findings:
            reported[finding.start : finding.end] = True
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            if reported[start:end].all():
                continue
            context = masked[
                max(0, start - self.context_chars) : end + self.context_chars
            ]
            novelty = _novelty_score(
                text[start:end].encode(),
                (vocabulary + context.replace("\0", "")).encode(),
            )
            if novelty >= self.min_novelty:
                reported[start:end] = True
                yield Finding(NOVEL, start, end, novelty)


def _novelty_score(value: bytes, dict_data: bytes) -> float:
    """Return compressed bytes per raw byte of ``value``, using ``dict_data`` as the dictionary.

    Chunks are too short for entropy coding, so a small alphabet alone does not lower the score.
    Each chunk follows a known prefix whose compressed size is subtracted to exclude frame overhead.
    """
    dictionary = zstandard.ZstdCompressionDict(
        dict_data, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress
    prefix = dict_data[:_CHUNK_BYTES]
    chunks = (
        value[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(value), _CHUNK_BYTES)
    )
    overhead = len(compress(prefix))
    return sum(len(compress(prefix + chunk)) - overhead for chunk in chunks) / len(
        value
    )


def _find_fixed_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in _FIXED_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield Finding(kind, *match.span())


def _replace_spans(
    text: str, spans: Sequence[tuple], replacement: Callable[[int], str]
) -> str:
    """Merge overlapping spans (sorted by start) and replace each with ``replacement(length)``."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    parts, prev_end = [], 0
    for start, end in merged:
        parts += [text[prev_end:start], replacement(end - start)]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), *, text_col: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of `Finding` (empty for null or empty text), without a shuffle.

    A fixed pattern's span covers its entire match. Spans of different kinds may overlap.
    """
    return annotate(
        docs,
        text_col,
        f"secrets {_FINDINGS_SCHEMA}",
        lambda texts: [scanner.scan(texts)],
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Add ``secrets`` and ``redacted``: the text with secrets masked, or null if it has none."""

    def redact(texts: pa.Array) -> tuple:
        findings = scanner.scan(texts)
        redacted = [
            (
                _replace_spans(
                    text.as_py(),
                    [(f.start, f.end) for f in text_findings],
                    lambda _: marker,
                )
                if text_findings
                else None
            )
            for text, text_findings in zip(texts, findings)
        ]
        return findings, redacted

    return annotate(
        docs, text_col, f"secrets {_FINDINGS_SCHEMA}, redacted string", redact
    )
