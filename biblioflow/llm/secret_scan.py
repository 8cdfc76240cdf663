"""Secrets in texts, found by reading assignments.

Source code and configuration give most secrets away by the name they are
assigned to.  Each text is read once for secrets of a fixed shape and once for
assignments: ``name = "literal"``, ``"name": 'literal'``, ``name := first + other``
and ``export NAME=literal``.  Where a literal reaches a sensitive name through
other names (``key = "..."``, then ``client_secret = key``), it counts for the
sensitive one.  A literal's score is how telling the name is times how much the
literal looks like a secret rather than a placeholder or a plain word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of findings in their order: a sensitive word with a value, an access key id,
# a long hexadecimal number, and a literal assigned to a sensitive name.
KINDS = ("assign", "access", "hex", "literal")
FIXED_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_LEAST_VALUE = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How surely a name holds a secret, by the words in it.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "auth": 0.6, "bearer": 0.8,
}
# Words that make a following "key" a secret one.
SECRET_KEYS = {"api", "access", "private", "secret", "encryption", "signing", "master", "auth"}
# Last words of names that speak about a secret without holding it.
ABOUT = {"name", "url", "uri", "length", "len", "count", "size", "id", "path", "file", "field", "hint", "type", "policy", "expiry", "ttl"}
LEAST_SCORE = 0.5

_TARGET = re.compile(
    r"""(?<![\w.$-])["']?([A-Za-z_][\w.-]*+(?:\[["']?[\w.-]++["']?\])*+)["']?[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"""
)
_VALUE = re.compile(
    r"""[rbufRBUF]{0,2}(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\]|\\.)*+)`)|([^\s"'`,;(){}\[\]<>+]++)"""
)
_JOINED = re.compile(r"[ \t]*+\+[ \t]*+")
_REFERENCE = re.compile(r"\$\{(\w+)\}|\$?([A-Za-z_][\w.]*)")
# In "name: type = value".
_TYPE = re.compile(r"[A-Za-z_][\w.]*+[ \t]*+=(?!=)[ \t]*+")
_PLACEHOLDER = re.compile(r"[<{$%].*|(.)\1*|none|null|true|false|undefined|(?:example|change|your|insert).*", re.I | re.S)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_weight(name: str) -> float:
    """How surely ``name`` holds a secret, from 0 to 1."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words:
        return 0.0
    weight = max(SENSITIVE.get(w, 0.0) for w in words)
    if any(b == "key" and a in SECRET_KEYS for a, b in zip(words, words[1:])):
        weight = max(weight, 0.9)
    return weight * (0.2 if words[-1] in ABOUT else 1.0)


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 1."""
    if len(value) < _LEAST_VALUE or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if value.isalpha():
        return 0.4
    return 0.6 if any(c.isspace() for c in value) else 1.0


def assignments(text: str) -> list[tuple[str, list[tuple[int, int, bool]]]]:
    """Each assigned name with its values: where they start and end, and if they are quoted."""
    found, end = [], 0
    for target in _TARGET.finditer(text):
        if target.start() < end:  # inside a value
            continue
        typed = _TYPE.match(text, target.end())
        values, at = [], (typed or target).end()
        while value := _VALUE.match(text, at):
            kind = value.lastindex
            values.append((*value.span(kind), kind < 4))
            end = value.end()
            more = _JOINED.match(text, end)
            if not more:
                break
            at = more.end()
        if values:
            found.append((target[1], values))
    return found


def sensitive_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """``(start, end, name, score)`` of each literal that a sensitive name gets, directly or through others."""
    found = assignments(text)
    weights = {name: name_weight(name) for name, _ in found}
    if not any(weights.values()):
        return
    literals, sources = defaultdict(list), defaultdict(list)
    for name, values in found:
        for start, end, quoted in values:
            used = None if quoted else _REFERENCE.fullmatch(text, start, end)
            used = used and (used[1] or used[2])
            if used in weights:
                sources[name].append(used)
            else:
                literals[name].append((start, end))
    # From the most telling name on, each name counts for the first that gets its value.
    seen = set()
    for top in sorted(weights, key=weights.get, reverse=True):
        stack = [top]
        while stack:
            name = stack.pop()
            if name in seen:
                continue
            seen.add(name)
            stack += sources[name]
            for start, end in literals[name]:
                score = weights[top] * literal_weight(text[start:end])
                if score >= LEAST_SCORE:
                    yield start, end, top, score


def scan(text: str) -> list[dict]:
    """All findings of a text in the order of their start, then kind; places are code points."""
    found = [(m.start(), 0, m.end(), m[1], None) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    found += [(*(m.start(), kind, m.end()), None, None) for kind, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    found += [(start, 3, end, name, score) for start, end, name, score in sensitive_literals(text)]
    found.sort(key=lambda f: f[:3])
    return [{"kind": KINDS[k], "start": s, "end": e, "name": n, "score": p} for s, k, e, n, p in found]


FINDINGS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, findings)``: what each text gives away, with kind, place, name and score.

    One row per row of ``docs``: repeated rows and missing ids count for
    themselves, a null or empty text has no findings, and an empty table gives
    none.  A text is read whole however long it is, in time that grows with its
    length; one task holds it.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([scan(t.as_py() or "") for t in b.column(1)], FINDINGS)
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["doc_id", "findings"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, findings array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>",
    )


def span_list(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """How many secrets of each fixed shape a document holds, a digest of their places, and all places."""
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FIXED_KINDS]
    return find_secrets(docs).select(
        "doc_id",
        *counts,
        F.sha2(span_list(of(*FIXED_KINDS)), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )
