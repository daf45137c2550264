"""Detect private keys and signed tokens by decoding and parsing them rather than by pattern matching."""

import base64
import binascii
import json

# ASN.1 tags in DER. The last is the context-specific tag [0], used for a structure's first optional field.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_FIRST_OPTION = 0xA0
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 (PKCS #5) and 1.2.840.113549.1.12 (PKCS #12).
_PASSWORD_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes for JOSE algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "none": 0,
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key(content: bytes) -> tuple[str, int] | None:
    """Return the format and byte size of the private key at the start of ``content``.

    Return None if no key is recognised or its nested length fields are inconsistent.
    """
    try:
        if content.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _parse_openssh_size(content)
        tag, body, size = _parse_der_element(content, 0)
        key_format = (
            _detect_der_key_format(_parse_der_children(body))
            if tag == _SEQUENCE
            else None
        )
    except (ValueError, IndexError):
        return None
    return (key_format, size) if key_format else None


def detect_jose_token(parts: list[str]) -> tuple[str, int] | None:
    """Return the format and part count of a compact JOSE token at the start of the dot-separated ``parts``, or None."""
    try:
        header = json.loads(from_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if "enc" in header:
        return (
            ("jwe", 5)
            if len(parts) >= 5 and all(map(from_base64, parts[2:5]))
            else None
        )
    if len(parts) < 3 or not from_base64(parts[1]):
        return None
    signature = from_base64(parts[2])
    return (
        ("jwt", 3)
        if len(signature)
        == _SIGNATURE_BYTES.get(header["alg"], max(len(signature), 32))
        else None
    )


def _parse_der_element(content: bytes, start: int) -> tuple[int, bytes, int]:
    """Return the tag, body and end offset of the DER element at ``start``."""
    tag = content[start]
    length = content[start + 1]
    body_start = start + 2
    if length >= 0x80:
        body_start += length - 0x80
        length = int.from_bytes(content[start + 2 : body_start])
        if length < 0x80:
            raise ValueError("DER writes short lengths in one byte.")
    if body_start + length > len(content):
        raise ValueError("An element is longer than what holds it.")
    return tag, content[body_start : body_start + length], body_start + length


def _parse_der_children(body: bytes) -> list[tuple[int, bytes]]:
    children, start = [], 0
    while start < len(body):
        tag, child, start = _parse_der_element(body, start)
        children.append((tag, child))
    return children


def _detect_der_key_format(fields: list[tuple[int, bytes]]) -> str | None:
    """Identify the private key format from its DER field layout, or return None.

    Public keys, certificates, signatures and digests also use DER, but match none of these layouts.
    """
    tags = [tag for tag, _ in fields if tag < _FIRST_OPTION]
    version = fields[0][1]
    if tags[:9] == [_INTEGER] * 9 and version in (b"\0", b"\1"):
        return "rsa_key"
    if tags == [_INTEGER] * 6 and version == b"\0":
        return "dsa_key"
    if (
        tags == [_INTEGER, _OCTET_STRING]
        and version == b"\1"
        and len(fields[1][1]) >= 20
    ):
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]
        and version in (b"\0", b"\1")
        and _parse_algorithm_oid(fields[1][1])
    ):
        return "pkcs8_key"
    if tags == [_SEQUENCE, _OCTET_STRING] and _parse_algorithm_oid(
        fields[0][1]
    ).startswith(_PASSWORD_ENCRYPTION_OIDS):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, oid = _parse_der_children(identifier)[0]
    return oid if tag == _OBJECT_ID else b""


def _parse_openssh_size(content: bytes) -> int:
    """Return an OpenSSH key's byte size by parsing its cipher, KDF, KDF options, public keys and private section."""

    def skip_string(start: int) -> int:
        end = start + 4 + int.from_bytes(content[start : start + 4])
        if end > len(content):
            raise ValueError("A field is longer than the key.")
        return end

    position = skip_string(skip_string(skip_string(len(_OPENSSH_MAGIC)))) + 4
    for _ in range(int.from_bytes(content[position - 4 : position])):
        key_type_end = skip_string(position + 4)
        position = skip_string(position)
        if key_type_end > position:
            raise ValueError("A key type is longer than its public key.")
    return skip_string(position)
