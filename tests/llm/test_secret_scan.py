"""All keys, tokens and passwords here are synthetic test data generated from seeded random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, write_corpus
from tests.support import sort_rows, collect_sorted_rows
from tillwright.llm import queries
from tillwright.llm.secret_scan import (
    BASE_PATTERNS,
    find_secrets,
    redact_secrets,
    scan_all,
)

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def b64_url(content: bytes) -> str:
    return base64.urlsafe_b64encode(content).decode().rstrip("=")


def token(header: object, *parts: bytes) -> str:
    return ".".join(map(b64_url, [json.dumps(header).encode(), *parts]))


ALGORITHM = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *(
            encode_der(0x02, random_bytes(size))
            for size in (129, 3, 128, 65, 65, 64, 64, 64)
        ),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *(encode_der(0x02, random_bytes(35)) for _ in range(5)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, random_bytes(32)),
        encode_der(0xA0, encode_der(0x06, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ALGORITHM,
        encode_der(0x04, encode_der(0x04, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, random_bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_fields(
        encode_ssh_fields(b"ssh-ed25519", random_bytes(32)), random_bytes(136)
    ),
}
ENCODINGS = {
    "one line": b64,
    "url": b64_url,
    "lines": lambda key: "\n".join(textwrap.wrap(b64(key), 64)),
    "indented": lambda key: "\r\n    ".join(textwrap.wrap(b64(key), 70)),
    "escaped": lambda key: "\\n".join(textwrap.wrap(b64(key), 64)),
    "flattened": lambda key: " ".join(textwrap.wrap(b64(key), 64)),
    "hex": lambda key: key.hex().upper(),
    "colons": lambda key: key.hex(":"),
}
JWT = token({"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', random_bytes(32))


def scan_text(text: str) -> list[tuple]:
    return scan_all(pa.array([text]))[0]


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in BASE_PATTERNS
    ]


def reference_regex_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "around", ["é {} and so on", "-----\n{}\n-----", '"-----\\n{}\\n-----"', "key={}"]
)
@pytest.mark.parametrize("encoding", ENCODINGS)
def test_validates_keys_and_reports_exact_spans(encoding, around):
    for kind, key in KEYS.items():
        encoded_key = ENCODINGS[encoding](key)
        assert find_validated_secrets(around.format(encoded_key)) == [
            (kind, encoded_key)
        ]


def test_validates_tokens_and_wrapped_keys():
    unsigned_jwt = token({"alg": "none"}, b"{}", b"")
    jwe = token({"alg": "dir", "enc": "A128GCM"}, b"", *map(random_bytes, [12, 9, 16]))
    wrapped_key = b64(
        b64(f"-----\n{ENCODINGS['lines'](KEYS['rsa_key'])}".encode()).encode()
    )
    assert find_validated_secrets(
        f"Bearer {JWT}. Or {unsigned_jwt} or {jwe}, data: {wrapped_key}"
    ) == [
        ("jwt", JWT),
        ("jwt", unsigned_jwt),
        ("jwe", jwe),
        ("wrapped_rsa_key", wrapped_key),
    ]


@pytest.mark.parametrize(
    "text",
    [
        b64(random_bytes(3000)),
        random_bytes(300).hex(),
        b64(KEYS["rsa_key"][:-1]),
        b64(KEYS["openssh_key"][:-1]),
        b64(KEYS["rsa_key"].replace(b"\x02\x03", b"\x02\x04", 1)),
        b64(encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33)))),
        b64(encode_der(0x30, ALGORITHM, encode_der(0x04, random_bytes(32)))),
        token({"typ": "JWT"}, b"{}", random_bytes(32)),
        token({"alg": "HS256"}, b"{}", random_bytes(31)),
        token({"alg": ["HS256"]}, b"{}", random_bytes(32)),
        "eyewitnesses.example.com",
    ],
    ids=range(11),
)
def test_validation_rejects_false_positives(text):
    assert find_validated_secrets(text) == []


FRAGMENTS = [
    "token",
    "ToKeN",
    "toKen",
    "api_key",
    "apikey",
    "=",
    ":",
    " ",
    "'",
    "abcd",
    "AKIA",
    "0123456789AB",
    "😀",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "0123456789abcdef", "secret=", "\n"]), max_size=25
    ).map("".join)
)
def test_base_spans_match_reference_regex_scan(text):
    assert scan_text(text) == reference_regex_scan(text)


@pytest.mark.parametrize("unit", ["a", "30", "ey", "token ", "A" * 40 + "\n", "ab "])
def test_finds_secret_at_end_of_long_repetitive_text(unit):
    assert find_validated_secrets(f"{unit * (200_000 // len(unit))}, {JWT}") == [
        ("jwt", JWT)
    ]


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    row_with_secrets = (
        9,
        f'é token = "{"ab" * 20}" and {JWT} and {b64(KEYS["ec_key"])}!',
    )
    docs_df = documents(spark, [*make_edge_case_rows(), row_with_secrets]).withColumn(
        "secrets", F.lit("mine")
    )
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [*(row[:2] for row in make_edge_case_rows()), (9, 'é #" and # and #!')]
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_secret_spans_query_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, [(1, None), (2, f"😀 secret={'f' * 32} AKIA{'X' * 12} {JWT}")]
    )
    base_spans = "assign:2:41,hex:9:41,access:42:58"
    assert collect_sorted_rows(queries.secret_spans(spark, corpus_dir)) == [
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            2,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},jwt:59:{59 + len(JWT)}",
        ),
    ]
