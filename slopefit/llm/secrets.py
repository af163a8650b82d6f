"""Secrets in whole texts: patterns, and candidates whose decoded structure confirms a key or token."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.shipping import ship_package

#: Kinds in the order that breaks ties between spans of one start.
KINDS = ("assign", "access", "hex", "der", "ssh", "jwt")

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_BYTES = bytes(104 if chr(i) in "0123456789abcdef" else 46 for i in range(256))
#: First line of base64 that can start with a DER sequence (byte 0x30) or an OpenSSH key; an escaped line break may stand before it.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))M[A-P][A-Za-z0-9+/]{20,}|b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]+")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
#: A line break, as it is or escaped (as in JSON), and the next line's indent; a line that starts an OpenSSH key continues nothing.
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*(?!b3BlbnNzaC1rZXktdjE)")
_PADDING = re.compile("={0,2}")
#: Hex that can start with a DER sequence.
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){20,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")


def _der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the value whose length field stands at ``at``; None if it leaves ``data``."""
    if at >= len(data):
        return None
    size, start = data[at], at + 1
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4:
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return (start, start + size) if start + size <= len(data) else None


def der_key_end(data: bytes) -> int:
    """Length of the private key in DER at the start of ``data``, or 0.

    It is a sequence that opens with a version number (0 or 1), and whose parts, by their own lengths,
    fill it exactly: at least two, among them an octet string or numbers alone.
    """
    outer = _der_length(data, 1) if data[:1] == b"\x30" else None
    if not outer:
        return 0
    at, end = outer
    tags = []
    while at < end:
        part = _der_length(data[:end], at + 1)
        if not part:
            return 0
        if not tags and (data[at] != 2 or data[part[0] : part[1]] not in (b"\x00", b"\x01")):
            return 0
        tags.append(data[at])
        at = part[1]
    return end if len(tags) >= 3 and (4 in tags or set(tags) == {2} and len(tags) >= 6) else 0


def ssh_key_end(data: bytes) -> int:
    """Length of the OpenSSH private key at the start of ``data``, or 0: the magic word, three length-prefixed strings, a count and the keys."""
    magic = b"openssh-key-v1\x00"
    at = len(magic)
    if not data.startswith(magic):
        return 0
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at + 4 > len(data):
            return 0
    count = int.from_bytes(data[at : at + 4], "big")
    at += 4
    for _ in range(count + 1):  # ends with the data, whatever the count says
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at if count > 0 and at <= len(data) else 0


def _decode64(text: str) -> bytes:
    clean = text.rstrip("=").replace("-", "+").replace("_", "/")
    clean = clean[: len(clean) - (len(clean) % 4 == 1)]
    try:
        return base64.b64decode(clean + "=" * (-len(clean) % 4))
    except binascii.Error:
        return b""


def _read_lines(text: str, at: int, size: float) -> tuple[bytes, int]:
    """What the base64 lines from ``at`` on decode to, up to the line that completes ``size`` bytes, and where that line ends."""
    lines, held = [], 0
    while line := _LINE.match(text, at):
        lines.append(line[0])
        held, end = held + len(line[0]), line.end()
        if held * 3 >= size * 4 or not (gap := _BREAK.match(text, end)):
            break
        at = gap.end()
    return _decode64("".join(lines)), _PADDING.match(text, end).end()


def _base64_key(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of the private key whose base64 starts at ``start``, over one or several lines."""
    if text[start] == "M":
        head = _decode64(text[start : start + 20])
        n = head[1] & 0x7F if head[1] & 0x80 else 0
        if n > 4 or head[2 + n : 3 + n] != b"\x02":  # no version number
            return None
        data, end = _read_lines(text, start, 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1]))
        return ("der", end) if der_key_end(data) else None
    size = ssh_key_end(_read_lines(text, start, float("inf"))[0])
    return ("ssh", _read_lines(text, start, size)[1]) if size else None


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(_decode64(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then in the order of ``KINDS``."""
    found: list[tuple[str, int, int]] = []
    lower = text.lower()
    if any(h in lower for h in _ASSIGN_HINTS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    if b"h" * 16 in text.encode("utf-8", "surrogatepass").translate(_HEX_BYTES):
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    free = 0
    for m in _BASE64.finditer(text):
        if m.start() >= free and (key := _base64_key(text, m.start())):
            kind, free = key
            found.append((kind, m.start(), free))
    if "30" in text:
        for m in _HEX_DER.finditer(text):
            if der_key_end(bytes.fromhex(m[0])):
                found.append(("der", m.start(), m.end()))
    if "eyJ" in text:
        found += [("jwt", m.start(), m.end()) for m in _SIGNED.finditer(text) if _is_token_header(m[1])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end`` for every whole text.

    ``docs`` needs ``text``; rows and other columns stay. Null and empty texts have an empty array. Kinds:
    ``assign`` (a named password, secret, token or key and its value of 12 characters or more), ``access`` (access key
    ids), ``hex`` (16 or more lower-case hex digits), and those confirmed by what they decode to: ``der`` and ``ssh``
    private keys and ``jwt`` signed tokens. Spans of different kinds may overlap; those of one kind don't.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (find_secrets(t.as_py() or "") for t in batch)
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], pa.list_(span))

    return docs.withColumn("secrets", F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")("text"))
