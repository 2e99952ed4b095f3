"""Secrets in texts: keyword automaton, anchored patterns, checksums.

One Aho-Corasick pass finds the keywords that secrets start with. Patterns
are tried only where a keyword was found, anchored to it. Access tokens that
carry a checksum count only if it is right. Hexadecimal runs have no keyword;
their alphabet and least length find them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "github", "npm"]
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:long,end:long>>"


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of an access token's random part."""
    n, out = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        out = DIGITS[d] + out
    return out


def automaton() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for w in words:
            a.add_word(w, (kind, len(w)))
    a.make_automaton()
    return a


def secret_spans(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then kind."""
    # Only this capital grows when lowered, which would shift positions.
    lowered = text.replace("İ", "i").lower()
    starts = sorted((end - n + 1, kind) for end, (kind, n) in keywords.iter(lowered))
    found, free = [], dict.fromkeys(KINDS, 0)
    for start, kind in starts:
        if start < free[kind]:
            continue  # inside the previous match of this kind
        if kind == "assign":
            if m := ASSIGN.match(text, start):
                free[kind] = m.end()
                if len(m[2]) >= 6:
                    found.append((start, kind, m.end()))
        elif kind == "access":
            if m := ACCESS.match(text, start):
                free[kind] = m.end()
                if m.end() - start >= 20:
                    found.append((start, kind, m.end()))
        elif (m := CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
            free[kind] = m.end()
            found.append((start, kind, m.end()))
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the spans of secrets in column ``text``, in code points
    with exclusive ends, ordered by start and then kind.

    Kinds: ``assign`` (a credential's name, a sign and a value of 6 or more
    characters), ``access`` (cloud access key ids), ``hex`` (24 or more
    lower-case hexadecimal digits), ``github`` and ``npm`` (access tokens
    whose built-in checksum is right). Spans of different kinds may overlap.
    Null and empty texts have an empty list. Other columns pass unchanged;
    a column already named ``out`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = automaton()
        for texts in batches:
            yield pd.Series([
                [{"kind": k, "start": s, "end": e} for s, k, e in secret_spans(t, keywords)] if t else []
                for t in texts
            ], dtype=object)

    return docs.withColumn(out, spans(F.col(text)))
