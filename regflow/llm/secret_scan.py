"""Finding secrets in texts, with structural confirmation of encoded keys and tokens.

Three patterns find assigned passwords and tokens (``assign``), cloud access keys (``access``) and
long hexadecimal strings (``hex``). Beyond them, base64 and hexadecimal candidates are decoded and
only reported when their content has the structure of a secret:

* ``key``: a private key, as nested ASN.1 records whose lengths fill one another exactly, or in
  OpenSSH's own encoding with its length-prefixed fields. Keys under a passphrase count too: as an
  algorithm with its parameters beside the encrypted octets, or as an armoured block whose header
  names a cipher and whose content fills the cipher's blocks. Armoured keys may stand in JSON,
  settings or source code, with escaped or quoted lines;
* ``signed``: a signed token whose first part is a JSON header naming an algorithm.

Spans count code points, with the end excluded. A null text has no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from regflow.llm.batches import annotate_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----((?:[^-]|-(?!----))*+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
# What stands between the pieces of an armoured key in JSON, settings or source code.
ESCAPED = re.compile(r"\\++(?:[nrt]|u000[aAdD9]|u003[dD])?")
QUOTES = re.compile(r"""["'`]\s*+(?:[+.,&]\s*+)?["'`]|["'`]""")
CIPHER = re.compile(r"DEK-Info:\s*[A-Za-z0-9-]+\s*,\s*([0-9A-Fa-f]+)")
KEY_HEADER = re.compile(rf"Proc-Type:\s*[0-9]+\s*,\s*[A-Z-]+|{CIPHER.pattern}")
HEADER_LINE = re.compile(r"^[^\S\n]*[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)
ENCODED_HEX = re.compile(r"[0-9A-Fa-f]{32,}")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# Every text with a secret matches this: whatever any pattern finds contains one of its alternatives.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|PRIVATE KEY|eyJ|[A-Za-z0-9+/]{32}"""
ASSIGN_LENGTH = 8
INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def asn1_records(data: bytes) -> list[tuple[int, bytes]] | None:
    """The records (tag, content) that fill the data exactly, or None."""
    records, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        records.append((tag, data[at : at + length]))
        at += length
    return records


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key in one of the common encodings."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        fields, at = 0, len(magic)
        while fields < 3 and at + 4 <= len(data):  # cipher, key derivation and its options
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        return fields == 3 and at < len(data)
    outer = asn1_records(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = asn1_records(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags == [SEQUENCE, OCTET_STRING]:  # encrypted; the algorithm has parameters, unlike that of a digest
        return [tag for tag, _ in asn1_records(inner[0][1]) or []] == [OBJECT_ID, SEQUENCE]
    if len(tags) < 2 or tags[0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1] == SEQUENCE:  # algorithm, then the key inside an octet string
        algorithm = asn1_records(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and tags[2:3] == [OCTET_STRING]
    return tags[1] == OCTET_STRING or (len(tags) >= 6 and set(tags) == {INTEGER})


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, white space and missing padding allowed; nothing if it is not."""
    plain = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_armoured_key(label: str, block: str) -> bool:
    """Whether the text between the first and last line of an armoured block is a private key."""
    block = QUOTES.sub("", ESCAPED.sub("\n", block))
    data = _decoded(HEADER_LINE.sub("", KEY_HEADER.sub("", block)))
    if cipher := CIPHER.search(block):
        size = len(cipher[1]) // 2  # the initial vector is as long as a block
        return size >= 8 and len(data) >= size and len(data) % size == 0
    if is_private_key(data):
        return True
    outer = asn1_records(data) or []
    inner = asn1_records(outer[0][1]) or [] if label.startswith("ENCRYPTED") and len(outer) == 1 else []
    return [tag for tag, _ in inner] == [SEQUENCE, OCTET_STRING] and inner[0][1][:1] == bytes([OBJECT_ID])


def names_algorithm(header: str) -> bool:
    """Whether a token's first part decodes to a JSON object with an algorithm."""
    try:
        content = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(content, dict) and isinstance(content.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """All spans as (start, number of the kind, end), in order."""
    text = text or ""

    def found() -> Iterator[tuple[int, int, re.Match]]:
        yield from ((0, m) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH)
        yield from ((1, m) for m in ACCESS.finditer(text))
        yield from ((2, m) for m in HEX.finditer(text))
        yield from ((3, m) for m in ENCODED_HEX.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])))
        yield from ((3, m) for m in ARMOURED.finditer(text) if is_armoured_key(m[1], m[2]))
        yield from ((3, m) for m in ENCODED.finditer(text) if is_private_key(_decoded(m[0])))
        yield from ((4, m) for m in SIGNED.finditer(text) if names_algorithm(m[1]))

    return sorted({(m.start(), kind, m.end()) for kind, m in found()})


def may_hold_secrets(texts: list[str | None]) -> list[bool | None]:
    """False or null for texts without a secret, found in one pass over the whole batch."""
    return pc.match_substring_regex(pa.array(texts, pa.string()), HINT).to_pylist()


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """For every document: ``row`` (its kept columns) and ``secrets``, an array of kind, start, end.

    Most texts hold nothing that looks like a secret, so only the others are searched pattern by pattern.
    """

    def spans(text: str) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text)]

    def make():
        return lambda texts: [[spans(t) if hinted else [] for t, hinted in zip(texts, may_hold_secrets(texts), strict=True)]]

    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    return annotate_texts(docs, "text", keep, StructType([StructField("secrets", ArrayType(span))]), make)
