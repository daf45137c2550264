"""Credential detection and redaction.

Three base patterns report anything that looks like a password assignment, an access key id or a long hex value. Other
base64 or hex strings are only *candidates*: they are decoded and reported only if they parse as a private key or a
signed token, or encode text that contains one. Images, digests, certificates and public keys therefore add no spans.

Scanning is map-only and needs no shuffle. Null texts are treated as empty, and each row is processed independently.
"""

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.key_formats import (
    from_base64,
    detect_private_key,
    detect_jose_token,
)
from tillwright.llm.tasks import (
    Columns,
    temp_column_name,
    whole_text,
    with_computed_columns,
)

# Maps each base kind to its pattern and the minimum length of its last capture group. Listed in tie-breaking order.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_LINE_BREAK_PATTERN = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*| )"
# Encoded strings that could hold a key. Base64 may span line breaks, including ones escaped or replaced by spaces.
_BASE64_PATTERN = re.compile(
    rf"(?<!\\)[A-Za-z0-9+/]{{40,}}+(?:{_LINE_BREAK_PATTERN}[A-Za-z0-9+/]++)*+=*"
)
_BASE64_URL_PATTERN = re.compile(r"(?<!\\)[A-Za-z0-9][A-Za-z0-9_-]{39,}=*")
_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{2}(?:[:\s]*+[0-9A-Fa-f]{2}){29,}+", re.ASCII)
_HEX_BYTE_PATTERN = re.compile("[0-9A-Fa-f]{2}")
_BASE64_LINE_PATTERN = re.compile(r"(?:\\[rn])*+([A-Za-z0-9+/_-]*)")
_JOSE_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{10,}+(?:\.[A-Za-z0-9_-]*+){2,4}"
)
# Every finding contains a match of this prefilter, which Arrow runs in linear time. Only matching texts reach Python.
_PREFILTER_PATTERN = "|".join(
    [
        *(f"(?:{pattern})" for pattern, _ in BASE_PATTERNS.values()),
        r"[A-Za-z0-9+/_-]{40}",
        r"e[wy][A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*\.",
        r"(?:[0-9A-Fa-f]{2}[:\s]*){30}",
    ]
)
_MAX_ENCODING_DEPTH = 3


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: (kind, start, end) spans of ``text`` in code points, sorted by start, then base kinds first."""
    schema_ddl = "secrets array<struct<kind string, start long, end long>>"
    return with_computed_columns(
        docs, lambda texts: [scan_all(texts)], schema_ddl, whole_text()
    )


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlaps. Texts without secrets are unchanged."""

    def redact(texts: pa.Array) -> Columns:
        spans_per_text = scan_all(texts)
        return [
            [
                _redact_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
        ]

    redacted_col = temp_column_name()
    redacted_docs = with_computed_columns(
        docs, redact, f"{redacted_col} string", whole_text()
    )
    return redacted_docs.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def scan(text: str) -> list[Span]:
    """Return the spans of all secrets in ``text``, sorted by start offset."""
    base_spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(
        [*base_spans, *sorted(set(_find_validated_spans(text, _MAX_ENCODING_DEPTH)))],
        key=lambda span: span.start,
    )


def scan_all(texts: pa.Array) -> list[list[Span]]:
    """Return the secret spans of each text, scanning only texts that match the prefilter."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_validated_spans(text: str, remaining_depth: int) -> Iterator[Span]:
    for match in _JOSE_TOKEN_PATTERN.finditer(text):
        parts = match[0].split(".")
        if token := detect_jose_token(parts):
            yield Span(
                token[0],
                match.start(),
                match.start() + len(".".join(parts[: token[1]])),
            )
    for match in _HEX_PATTERN.finditer(text):
        if key := detect_private_key(bytes.fromhex(match[0].replace(":", ""))):
            last_byte = next(
                islice(
                    _HEX_BYTE_PATTERN.finditer(text, match.start()), key[1] - 1, None
                )
            )
            yield Span(key[0], match.start(), last_byte.end())
    for pattern in (_BASE64_PATTERN, _BASE64_URL_PATTERN):
        for match in pattern.finditer(text):
            line_spans = [
                line.span(1)
                for line in _BASE64_LINE_PATTERN.finditer(text, *match.span())
                if line[1]
            ]
            for block in _blocks(line_spans):
                yield from _find_validated_base64_spans(text, block, remaining_depth)


def _blocks(line_spans: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group lines into line-wrapped base64 blocks: equal-width lines followed by an optional shorter line.

    The shorter line may begin a different value, so it also starts the next block.
    """
    widths = [end - start for start, end in line_spans]
    block_start = 0
    while block_start < len(line_spans):
        block_end = block_start + 1
        while block_end < len(line_spans) and widths[block_end] == widths[block_start]:
            block_end += 1
        if widths[block_start] >= 40:
            yield line_spans[
                block_start : block_end
                + (
                    block_end < len(line_spans)
                    and widths[block_end] < widths[block_start]
                )
            ]
        block_start = block_end


def _find_validated_base64_spans(
    text: str, line_spans: list[tuple[int, int]], remaining_depth: int
) -> Iterator[Span]:
    encoded = "".join(text[start:end] for start, end in line_spans)
    decoded = from_base64(encoded[: len(encoded) - (len(encoded) % 4 == 1)])
    detection = detect_private_key(decoded)
    if (
        not detection
        and remaining_depth
        and (
            nested_spans := list(
                _find_validated_spans(decoded.decode("latin-1"), remaining_depth - 1)
            )
        )
    ):
        detection = f"wrapped_{nested_spans[0].kind.removeprefix('wrapped_')}", max(
            span.end for span in nested_spans
        )
    if detection:
        kind, num_bytes = detection
        remaining_chars = -(-num_bytes * 4 // 3)
        for start, end in line_spans:
            if remaining_chars <= end - start:
                padding = re.match(
                    "=*", text[start + remaining_chars : start + remaining_chars + 2]
                ).end()
                yield Span(kind, line_spans[0][0], start + remaining_chars + padding)
                return
            remaining_chars -= end - start


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], marker]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
