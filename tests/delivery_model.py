"""A plain-Python model of the delivery rules, used to check the Spark jobs line by line.

It walks every line with a character loop instead of regular expressions,
so it is an independent statement of the same rules.
"""

from __future__ import annotations

import datetime as dt
import re


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def is_whole(v: str) -> bool:
    s = v[1:] if v[:1] in "+-" else v
    if "." in s:
        a, b = s.split(".", 1)
        return a.isdigit() and a.isascii() and len(b) > 0 and set(b) == {"0"}
    return s.isdigit() and s.isascii()


def is_number(v: str) -> bool:
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None
