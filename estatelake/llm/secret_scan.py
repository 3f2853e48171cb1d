"""Find secrets in texts: by their usual wording, and by decoding what may be a key or a signed token.

Long runs of base64 or hexadecimal digits are common in clean texts. So a run
only counts as a key if its bytes have the structure of a private key, with
every nested length filled exactly, and as a token only if its header names the
algorithm that signed it.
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

from estatelake.llm.wordhash import text_blocks

#: Kinds of spans; those that start at the same place stand in this order.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LEAST_ASSIGNED = 12
#: Any text with a secret matches this; it is for Arrow's linear-time search, which rules out most texts.
_LIKELY = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9A-Fa-f]{16}"
           r"|(?:M[A-P]|b3Bl)[A-Za-z0-9+/_-]{14}|ey[A-Za-z0-9_-]{8,}\.")

#: Base64 of a DER sequence, or of the first bytes of an OpenSSH key; its lines may be broken.
_BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/_-]{14,}(?:[\x20\t]*(?:\r?\n|\\n)[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30[0-9A-Fa-f]{32,}|6[Ff]70656[Ee]7373682[Dd][0-9A-Fa-f]+)")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|\\n)[\x20\t]*")
_SSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _NAME, _SEQUENCE = 2, 4, 6, 0x30


def found_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All spans of each text that look like a secret.

    Spans of ``assign``, ``access`` and ``hex`` follow from their wording alone:
    a value of 12 or more characters given to a password, secret, token or API
    key; an access key id; 16 or more lower-case hexadecimal digits.
    ``private_key`` and ``signed_token`` are confirmed by their decoded
    structure. Spans of different kinds may overlap.

    Null counts as the empty text, which has none. Repeated rows and ids, also
    null ones, are scanned like any other row, and other columns are ignored.
    Returns ``id_column`` and ``spans``, a list of ``kind``, ``start`` and
    ``end`` by start and then in the order of ``KINDS``; places count characters
    and ``end`` is the one after the last.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
    return found.withColumnRenamed("id", id_column)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind``, ``start`` and ``end`` of every secret in ``text``, in order."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _LEAST_ASSIGNED]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _BASE64_KEY.finditer(text):
        if size := _base64_key_length(m.group()):
            spans.append(("private_key", m.start(), m.start() + size))
    spans += [("private_key", *m.span()) for m in _HEX_KEY.finditer(text) if _is_hex_key(m.group())]
    spans += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _names_algorithm(m.group(1))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        for block in text_blocks(batch, "text"):
            likely = pc.match_substring_regex(block["text"], _LIKELY).to_pylist()
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py())] if hit else []
                     for text, hit in zip(block["text"], likely)]
            yield pa.RecordBatch.from_arrays([block["id"], pa.array(spans, pa.list_(span))], ["id", "spans"])


def _base64_key_length(run: str) -> int:
    """Characters that a private key at the start of ``run`` takes; 0 if there is none.

    Text may follow the key on a line of its own, so the key's own lengths tell
    after how many digits it ends, and a line has to end there as well.
    """
    digits = _BREAK.sub("", run).rstrip("=")
    total = _private_key_length(_bytes_of(digits[:len(digits) - (len(digits) % 4 == 1)]) or b"")
    left, start = -(-total * 4 // 3), 0
    for end, following in [*(m.span() for m in _BREAK.finditer(run)), (len(run), len(run))]:
        left -= len(run[start:end].rstrip("="))
        if left <= 0:
            return end if total and left == 0 else 0
        start = following
    return 0


def _is_hex_key(digits: str) -> bool:
    return len(digits) % 2 == 0 and _private_key_length(bytes.fromhex(digits)) * 2 == len(digits)


def _bytes_of(digits: str) -> bytes | None:
    """Decode base64 with either alphabet, with or without padding."""
    digits = digits.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except binascii.Error:
        return None


def _header(raw: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and length of the DER value at ``at``; None if its header is cut off or not the shortest one."""
    if at + 2 > len(raw):
        return None
    tag, size, start = raw[at], raw[at + 1], at + 2
    if size > 0x7F:
        more = size - 0x80
        if not 1 <= more <= 4 or start + more > len(raw):
            return None
        size, start = int.from_bytes(raw[start:start + more], "big"), start + more
        if size <= 0x7F:
            return None
    return tag, start, size


def _parts(raw: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values between two places as tag, start and end; None unless they fill the space exactly."""
    parts = []
    while start < end:
        header = _header(raw, start)
        if header is None or header[1] + header[2] > end:
            return None
        tag, first, size = header
        start = first + size
        parts.append((tag, first, start))
    return parts


def _private_key_length(raw: bytes) -> int:
    """Bytes of the RSA, DSA, elliptic-curve, PKCS #8 or OpenSSH private key, plain or encrypted, that ``raw`` starts with; else 0."""
    if raw.startswith(_SSH):
        return _ssh_key_length(raw)
    outer = _header(raw, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[1] + outer[2] > len(raw):
        return 0
    end = outer[1] + outer[2]
    parts = _parts(raw, outer[1], end)
    if not parts or any(tag == _SEQUENCE and _parts(raw, *inside) is None for tag, *inside in parts):
        return 0
    tags = [tag for tag, _, _ in parts]
    if tags[0] == _INTEGER:
        version = int.from_bytes(raw[parts[0][1]:parts[0][2]], "big")
        numbers = version in (0, 1) and len(tags) in (6, 9, 10) and set(tags[:9]) == {_INTEGER}
        curve = version == 1 and tags[1:2] == [_OCTETS] and parts[1][2] - parts[1][1] >= 16
        wrapped = version in (0, 1) and tags[1:3] == [_SEQUENCE, _OCTETS] and _names_method(raw, parts[1])
        return end if numbers or curve or wrapped else 0
    # Encrypted keys name a method with settings; digests look alike but have none.
    return end if tags == [_SEQUENCE, _OCTETS] and _names_method(raw, parts[0], [_SEQUENCE]) else 0


def _names_method(raw: bytes, part: tuple[int, int, int], settings: list[int] | None = None) -> bool:
    """Whether a sequence starts with an object identifier, as the name of a key's method does, followed by ``settings`` if given."""
    inner = [tag for tag, _, _ in _parts(raw, *part[1:]) or []]
    return inner[:1] == [_NAME] and settings in (None, inner[1:])


def _ssh_key_length(raw: bytes) -> int:
    """Bytes of an OpenSSH key: cipher, key derivation, its options, a count, as many public keys, the private part."""
    ends = [len(_SSH)]
    for _ in range(3):
        ends.append(_field_end(raw, ends[-1]))
    cipher = raw[ends[0] + 4:ends[1]]
    at, keys = ends[-1] + 4, int.from_bytes(raw[ends[-1]:ends[-1] + 4], "big")
    if not 1 <= keys <= 64:
        return 0
    for _ in range(keys + 1):
        at = _field_end(raw, at)
    at += 16 * any(name in cipher for name in (b"gcm", b"poly1305"))  # these put a tag at the end
    return at if at <= len(raw) else 0


def _field_end(raw: bytes, at: int) -> int:
    """Where the field at ``at`` ends, by the length before it; beyond ``raw`` if it is cut off."""
    return at + 4 + int.from_bytes(raw[at:at + 4], "big") if at + 4 <= len(raw) else len(raw) + 1


def _names_algorithm(digits: str) -> bool:
    """Whether a token's first part is a JSON object that names a signing algorithm."""
    try:
        header = json.loads(_bytes_of(digits) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() not in ("", "none")
