"""Finding credentials in text by well-known forms and by what they are assigned to.

Three patterns find the usual forms: a literal given to a password or key
name, a cloud access key, and a long hexadecimal string. Beyond these, source
and configuration syntax is read as names and the literals given to them.
Constants are followed through later assignments, and a literal is reported
when it reaches a sensitive name and looks like a credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.llm.common import pieces

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A name, the sign of assignment, and what follows to the end of the expression.
STATEMENT = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["']?+[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"""
                       r"""((?:"[^"\n]*+"|'[^'\n]*+'|[\w.$+/=@!%^&*~-]++|[ \t]*+\+[ \t]*+)++)""")
OPERAND = re.compile(r""""([^"\n]*+)"|'([^'\n]*+)'|([^\s"'+][^\s"']*+)""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# Parts of names, with how strongly each says that the value is a credential.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 3, "credential": 3,
             "credentials": 3, "apikey": 3, "private": 1, "access": 1, "api": 1, "auth": 2, "signing": 1,
             "encryption": 1, "client": 1, "key": 2}
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|redacted|your[_-]|xxxx|^(true|false|null|none)$|^[$%{<]")


def _sensitivity(name: str) -> int:
    return sum(SENSITIVE.get(p.lower(), 0) for p in set(NAME_PARTS.findall(name)))


def _credible(literal: str) -> int:
    """0 to 3: long, of several kinds of characters, and without blanks or placeholder words."""
    if len(literal) < 8 or re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return 0
    kinds = sum(bool(re.search(p, literal)) for p in (r"[a-z]", r"[A-Z]", r"\d", r"[^A-Za-z\d]"))
    return min(3, kinds - 1 + (len(set(literal)) >= 10))


def assigned_literals(text: str, least: int = 5) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    # Each assignment has its own literals and the earlier assignments whose names it uses.
    literals: list[list[tuple[int, int]]] = []
    earlier: list[list[int]] = []
    latest: dict[str, int] = {}
    # The weight with which an assignment was last walked. Only a greater one can find more below it.
    walked: list[int] = []
    found = set()
    for s in STATEMENT.finditer(text):
        own, links = [], []
        for o in OPERAND.finditer(text, s.start(2), s.end(2)):
            kind = o.lastindex
            if kind == 3 and o[3] in latest:
                links.append(latest[o[3]])
            elif o[kind]:
                own.append(o.span(kind))
        latest[s[1]] = len(literals)
        literals.append(own)
        earlier.append(links)
        walked.append(0)
        # With this weight every credible literal is reported.
        weight = min(_sensitivity(s[1]), least - 1)
        ahead = [latest[s[1]]]
        while ahead:
            at = ahead.pop()
            if walked[at] < weight:
                walked[at] = weight
                found.update(x for x in literals[at] if (c := _credible(text[x[0] : x[1]])) and weight + c >= least)
                ahead += earlier[at]
    return sorted(found)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then in the order of ``KINDS``; literals only where nothing else was found."""
    low = text.lower()
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in low for n in NAMES) else []
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    more = [(start, 3, end) for start, end in assigned_literals(text)
            if not any(start < b[2] and b[0] < end for b in base)]
    return [(KINDS[k], start, end) for start, k, end in sorted(base + more)]


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with every run of overlapping spans replaced by ``mask``."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame, mask: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in code points, end exclusive.

    Whole texts are read; a null text has none. With ``mask`` given, the
    found spans in ``text`` are replaced by it, while ``secrets`` still
    refers to the original. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    at = docs.columns.index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    schema = T.StructType([*docs.schema, T.StructField("secrets", SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans, texts = [], []
            for value in batch.column(at):
                text = value.as_py()
                spans.append(secret_spans(text or ""))
                if mask is not None:
                    texts.append(masked(text, spans[-1], mask) if spans[-1] else text)
            columns = list(batch.columns)
            if mask is not None:
                columns[at] = pa.array(texts, columns[at].type)
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, schema)


def span_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
