"""Find secrets in texts by their form and by the names that they are assigned to.

Fixed patterns find passwords and tokens after well-known names, access keys and
long hexadecimal runs. Beyond these, a small lexer reads assignments of source
and configuration syntax as pairs of a name and a literal. Constants are followed
(``k = "..."`` and, before or after it, ``password = k``), and a literal is reported
when a sensitive target name and the literal's own look score high enough together.
Literals that one assignment joins are judged as one value.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

_LITERAL = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`"""
_OPERAND = rf"""(?:{_LITERAL}|[^\s"'`,;(){{}}\[\]<>+]++)"""
_BLOCK = r"""[|>][+-]?[ \t]*+(?:\n[ \t]++[^\s][^\n]*+)++"""  # indented lines below a name, as in YAML
PAIR = re.compile(
    rf"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["']?[ \t]*+(?::=|=>|=(?!=)|:(?!//))[ \t]*+"""
    rf"""(?:({_BLOCK})|\(?({_OPERAND}(?:\s*+\+\s*+{_OPERAND}|[ \t]*+(?:\\\n[ \t]*+)?(?:{_LITERAL}))*+))"""
)
OPERAND = re.compile(_OPERAND)
BLOCK_LINE = re.compile(r"\n[ \t]++([^\n]*[^\s])")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# How much a word in a target's name speaks for a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "pass": 0.8, "auth": 0.7, "bearer": 0.7, "private": 0.7, "key": 0.6,
    "signature": 0.6, "salt": 0.6, "pin": 0.6,
}
# Last words of names for something that belongs to a secret or is found by it, such as auth_url.
ATTRIBUTES = {
    "algorithm", "count", "endpoint", "expiry", "file", "host", "id", "length", "name", "path", "type", "uri", "url",
}
# Keys that find or order things and open nothing.
PLAIN_KEYS = {"cache", "foreign", "index", "partition", "primary", "public", "row", "sort", "unique"}
# Words that turn a name such as password_hint into one for a text about the secret.
DESCRIBING = {"description", "error", "help", "hint", "label", "message", "msg", "placeholder", "prompt", "text", "title"}
_STAND_IN = r"""
    [$\#]?\{[^{}]*+\}\}? | \{\{[^{}]*+\}\} | \$\([^()]*+\) | <[^<>]*+>             # ${NAME}, {{ name }}, <name>
    | \$(?:[A-Z_][A-Z0-9_]*+|[A-Za-z_]++)(?![\w$]) | %[A-Za-z_]\w*+% | %(?:\(\w++\))?[sdr](?!\w)  # $NAME, %NAME%, %s
"""
# A value that as a whole stands for one that is filled in elsewhere.
PLACEHOLDER = re.compile(
    rf"""(?x)
    (?:(?i:bearer|basic|token)\x20)?(?:(?:{_STAND_IN})[-_:/@.,\x20]*+)++
    | (?i:(?:[a-z]++[-_])*[x*.\-]{{3,}}
        | change[-_\x20]?(?:me|it) | none | null | true | false | todo | undefined
        | (?:(?:enter|insert|put|type|use)[-_\x20])?(?:(?:your|example|placeholder|sample|dummy)[-_\x20]?)
          (?:[a-z]++[-_\x20])?(?:password|passphrase|secret|token|key|apikey|credentials?)?(?:[-_\x20]?(?:here|value))?)
    """
)
THRESHOLD = 0.5


def name_parts(name: str) -> list[str]:
    return [part.lower() for part in NAME_PART.findall(name)]


def name_score(name: str) -> float:
    """0 to 1: how surely a variable or setting of this name holds a secret."""
    parts = name_parts(name)
    if not parts or parts[-1] in ATTRIBUTES or (parts[-1] == "key" and not PLAIN_KEYS.isdisjoint(parts)):
        return 0.0
    return max(SENSITIVE.get(part, 0.0) for part in parts)


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks like a secret: long, no placeholder and with varied characters."""
    if len(value) < 6 or PLACEHOLDER.fullmatch(value):
        return 0.0
    n = len(value)
    bits = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    return min(1.0, bits / 3) * (1.0 if any(c.isdigit() for c in value) else 0.7)


def holds_phrases(name: str) -> bool:
    """Whether a value with white space can be the secret itself, as a passphrase is, and not a text about it."""
    return name_score(name) == 1.0 and DESCRIBING.isdisjoint(name_parts(name))


@dataclass
class Assignment:
    name: str
    literals: list[tuple[int, int]]
    sources: list[str]  # names whose values it takes over


def assignments(text: str) -> list[Assignment]:
    """All pairs of a name and what is assigned to it, in order."""
    found = []
    for pair in PAIR.finditer(text):
        literals, sources = [], []
        if pair[2]:
            literals = [(m.start(1) + pair.start(2), m.end(1) + pair.start(2)) for m in BLOCK_LINE.finditer(pair[2])]
        for value in OPERAND.finditer(pair[3] or ""):
            start, end = value.start() + pair.start(3), value.end() + pair.start(3)
            if value[0][0] in "\"'`" and len(value[0]) > 1:
                literals.append((start + 1, end - 1))
            else:
                sources.append((value[0], start, end))
        found.append((pair[1], literals, sources))
    names = {name for name, _, _ in found}
    result = []
    for name, literals, sources in found:
        # Configuration files leave quotes out.
        bare = [(a, b) for word, a, b in sources if word not in names and any(c.isdigit() for c in word)]
        literals = sorted(literals + bare) if name_score(name) == 1.0 else literals
        result.append(Assignment(name, literals, [word for word, _, _ in sources if word in names]))
    return result


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants.

    A constant stands for its last value before the place that uses it, or else for
    its first one after it. Each assignment is judged once, by the most sensitive
    name that it reaches, so chains and circles of constants take linear time.
    """
    pairs = assignments(text)
    places: dict[str, list[int]] = {}
    for i, pair in enumerate(pairs):
        places.setdefault(pair.name, []).append(i)
    found = []
    judged = set()
    targets = [(name_score(pair.name), holds_phrases(pair.name), i) for i, pair in enumerate(pairs)]
    for score, phrases, target in sorted(targets, key=lambda t: (-t[0], not t[1], t[2])):
        waiting = [target] if score else []
        while waiting:
            i = waiting.pop()
            if i in judged:
                continue
            judged.add(i)
            value = "".join(text[a:b] for a, b in pairs[i].literals)
            if score * literal_score(value) >= THRESHOLD:
                found += [(a, b) for a, b in pairs[i].literals if a < b and (phrases or not any(map(str.isspace, text[a:b])))]
            for name in pairs[i].sources:
                at = bisect_left(places[name], i)
                later = [j for j in places[name][at : at + 2] if j != i]
                waiting += places[name][at - 1 : at] if at else later[:1]
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in characters, by start and then kind."""
    if not text:
        return []
    spans = [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "=" in text or ":" in text:
        spans += [("literal", a, b) for a, b in assigned_literals(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(secret_spans)


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every secret replaced by ``mark``; spans that overlap give one mark."""
    parts, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the spans found in ``text``. Null and empty texts have none; repeated rows stay."""
    return docs.withColumn("secrets", _spans("text"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` counted anew; null texts stay null."""
    return docs.withColumn("text", _redacted("text")).withColumn("n_chars", F.char_length("text").cast("long"))
