"""Secrets in texts. All keys, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import json
import random
import re

from estatelake.llm.secret_scan import found_secrets, secret_spans

SCHEMA = "doc_id bigint, text string, id string, spans string"


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body).to_bytes(2, "big").lstrip(b"\0") or b"\0"
    return bytes([tag]) + (size if len(body) < 128 else bytes([0x80 + len(size)]) + size) + body


def made_up_key() -> bytes:
    numbers = random.Random(5)
    return der(0x30, der(2, b"\0"), *(der(2, numbers.randbytes(n)) for n in (128, 3, 128, 64, 64, 64, 64, 64)))


def wrapped(raw: bytes, width: int = 64) -> str:
    digits = base64.b64encode(raw).decode()
    return "\n".join(digits[k:k + width] for k in range(0, len(digits), width))


def token(header: dict) -> str:
    return ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps(header).encode(), b'{"sub":"me"}', b"signature of it"))


def kinds(text: str) -> dict[str, str]:
    return {kind: text[start:end] for kind, start, end in secret_spans(text)}


def test_private_keys_are_found_by_their_nested_lengths():
    key = made_up_key()
    for digits in (wrapped(key), wrapped(key, 5000), key.hex().upper(), wrapped(key).replace("\n", "\\n")):
        assert kinds(f"Été:\n{digits}\nand so on")["private_key"] == digits
    assert kinds(f"{wrapped(key[:-1])}") == {}
    assert kinds(wrapped(der(0x30, der(2, b"\1" * 128), der(2, b"\3")))) == {}, "a public key is no secret"
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"\0\0\0\x33" + b"p" * 51 + b"\0\0\0\x90" + b"s" * 144
    assert kinds(f"key\n{wrapped(ssh, 70)}\nWords") == {"private_key": wrapped(ssh, 70)}
    assert kinds(wrapped(ssh[:-8], 70)) == {}


def test_tokens_are_found_by_their_header():
    signed = token({"alg": "HS256", "typ": "JWT"})
    assert kinds(f"see {signed}, or not") == {"signed_token": signed}
    assert kinds(token({"alg": "none"})) == kinds(token({"typ": "JWT"})) == kinds("eyelashes.are.long") == {}


def test_spans_by_wording_equal_the_plain_patterns():
    plain = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    numbers = random.Random(3)
    parts = ["token", "Secret", "api_key", "APIKEY", "=", ": ", '"', "'", "AKIA", "AKIAAKIA", "ABCDEFGH", "0123456789abcdef", "dead", "é", " ", "\n", "xyz-_.", "Z9Z9Z9Z9Z9Z9", "ſ", "passwd"]
    for _ in range(3000):
        text = "".join(numbers.choices(parts, k=numbers.randrange(12)))
        want = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text, re.ASCII)
                if len(m.group(1) if kind == "assign" else m.group()) >= least[kind]]
        assert secret_spans(text) == sorted(want, key=lambda s: (s[1], list(plain).index(s[0])))


def test_rows_of_all_sorts(spark):
    long = "mot " * 500_000
    rows = [(1, None, "x", "y"), (2, "", None, None), (None, "password = hunter2hunter2", None, None), (3, long + "f" * 16, None, None), (3, "clean", None, None)]
    got = {(r.doc_id, tuple(map(tuple, r.spans))) for r in found_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, ()), (2, ()), (None, (("assign", 0, 25),)), (3, (("hex", len(long), len(long) + 16),)), (3, ())}
    assert found_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
