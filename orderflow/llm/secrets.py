"""Secret scans: fixed patterns, and literals assigned to sensitive names.

Source code and configuration are read as assignments: a name, an operator and
an expression of quoted literals, bare values and earlier names. Constants are
carried along, so a literal kept under a harmless name is found when a
sensitive name takes it over. A literal counts as a secret if the name it ends
up under and its own make-up score high enough together.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds found by fixed patterns, and those found by reading assignments and key files.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "key_block")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+(?:-----END [A-Z ]*PRIVATE KEY-----)?+")
#: A text without any of these has no assignment that ``TARGET`` finds.
OPERATORS = "=:"

NAME = r"[A-Za-z_$][\w$.-]*+"
#: What may stand between a declared name and its value: ``: str``, ``: string | null``, ``: Dict[str, str]`` or `` string``.
TYPE = r"""(?::[ \t]*+([\w$.?*]++)(?:\[[^\]\n:=]*+\]|<[^>\n:=]*+>)?+(?:[ \t]*+\|[ \t]*+[\w$.]++)*+|[ \t]++(?:string|\[\]byte))"""
#: Before a quoted literal, the value may start on a later line or in brackets.
LATER_LINE = r"""(?:[(\\]?+\s*+(?=["'`]))?+"""
#: A name, maybe quoted or in brackets, with a type or not, and an assignment operator after it. Or an entry that
#: gives a name and its value side by side, such as ``key="..." value="..."``.
TARGET = re.compile(
    rf"""(?<![\w$.-])(?:(?:key|name)["']?+\s*+[:=]\s*+["']?+({NAME})["']?+,?+\s*+["']?+value["']?+\s*+[:=][ \t]*+"""
    rf"""|({NAME})["'?]?+\]?+(?:{TYPE}[ \t]*+=(?![=>])[ \t]*+{LATER_LINE}"""
    rf"""|[ \t]*+(?:(?::=|=(?![=:>]))[ \t]*+{LATER_LINE}|(?:=>|:(?![=:]))[ \t]*+)))""", re.A)
#: One part of an expression: a literal of several lines, a quoted literal, a name that isn't called or indexed, or a bare value.
TERM = re.compile(rf"""("{{3}}|'{{3}}|`)((?s:.*?))\1|(["'])((?:\\.|(?!\3)[^\\\n])*+)\3|({NAME})(?![\w(\[+/=-])"""
                  r"""|([^\s"'`,;(){}\[\]<>]++)""", re.A)
PLUS = re.compile(r"\s*+\+\s*+", re.A)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)

#: How much each part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "auth": 2, "private": 2, "signing": 2, "encryption": 2, "access": 1, "api": 1, "client": 1, "key": 1,
}
#: Words of messages about secrets, which passphrases do not hold.
MESSAGE_WORDS = {*SENSITIVE, "a", "an", "the", "your", "you", "is", "are", "was", "not", "no", "to", "for", "please", "enter", "invalid"}
#: Values that stand for a secret and are none.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|your[_-].*|example.*|placeholder|<.*>|\$\{.*|%.*%)$")
LEAST_SCORE = 6.0
JOINED_LENGTH = 1024  # a joined value is scored by about this much of it, since constants may double themselves again and again


def name_parts(name: str) -> list[str]:
    """Words of the last component of a dotted name."""
    return [part.lower() for part in NAME_PART.findall(name.rpartition(".")[2])]


def name_score(name: str) -> int:
    """Sum of the ``SENSITIVE`` parts of a name."""
    return sum(SENSITIVE.get(part, 0) for part in set(name_parts(name)))


def literal_score(value: str, passphrase: bool = False) -> float:
    """Bits per character, and one more for letters mixed with digits; 0 for short values and placeholders.

    Values of several words count only where a passphrase may stand, and not if they read like a message.
    """
    if len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    if " " in value.strip() and not (passphrase and MESSAGE_WORDS.isdisjoint(re.findall("[a-z]+", value.lower()))):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return entropy + (any(c.isdigit() for c in value) and any(c.isalpha() for c in value))


def is_secret(names: list[str], value: str) -> bool:
    name = max(names, key=name_score)
    weight, last = name_score(name), name_parts(name)[-1:]
    score = literal_score(value, passphrase=bool(last) and SENSITIVE.get(last[0], 0) == 3) if weight >= 2 else 0.0
    return score > 0 and weight + score >= LEAST_SCORE


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that end up under a sensitive name."""
    constants: dict[str, tuple[str, list]] = {}  # the value of each name, and its parts: spans, and the parts of other names
    found, taken = set(), set()
    for target in TARGET.finditer(text):
        value, terms, parts, at = "", [], [], target.end()
        while term := TERM.match(text, at):
            _, long, _, quoted, name, bare = term.groups()
            if name in constants:
                more, of_name = constants[name]
                parts.append(of_name)
            elif name or bare:
                more = name or bare
                if any(c.isdigit() for c in more):  # else most likely a word or a name
                    parts.append(term.span())
            else:
                more = quoted if long is None else long
                parts.append(term.span(4 if long is None else 2))
            terms.append(more)
            if len(value) < JOINED_LENGTH:
                value = value + more[:JOINED_LENGTH] if value else more
            at = term.end()
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        if not parts:
            continue
        names = [name for name in target.groups() if name]  # of "level: name = value", either may be the name
        constants.update(dict.fromkeys(names, (value, parts)))
        if any(is_secret(names, v) for v in {value, *terms}):
            waiting = [parts]
            while waiting:
                part = waiting.pop()
                if isinstance(part, tuple):
                    found.add(part)
                elif id(part) not in taken:  # the parts of a constant are taken once, however often it is used
                    taken.add(id(part))
                    waiting += part
    return sorted(span for span in found if span[0] < span[1])


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all secrets of a whole text in order, with ``kind`` as its place in ``KINDS``."""
    if not text:
        return []
    spans = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    spans += [(*m.span(), 4) for m in KEY_BLOCK.finditer(text)]
    if any(operator in text for operator in OPERATORS):
        spans += [(*span, 3) for span in assigned_literals(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_secrets(text: Column | str) -> Column:
    """Secrets of a string column: an array of ``(kind, start, end)`` in code points, the end exclusive.

    Null and empty texts have none, and texts of any length are read whole.
    Secrets of different kinds may overlap.
    """
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[(KINDS[k], start, end) for start, end, k in secret_spans(t)] for t in texts], dtype=object)
    return F.pandas_udf(find, "array<struct<kind:string,start:long,end:long>>")(text)


def redact(text: Column | str, mark: str = "[SECRET]") -> Column:
    """The text with each run of overlapping secrets replaced by ``mark``; a null text stays null."""
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, mark) for t in texts], dtype=object)
    return F.pandas_udf(replace, "string")(text)


def redacted(text: str | None, mark: str) -> str | None:
    parts, done = [], 0
    for start, end, _ in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text
