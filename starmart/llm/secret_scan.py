"""Secrets in texts: known forms of credentials, and strings too random to be words.

Known forms are patterns.  Beyond them, a window slides over every long string of key characters, and
the Shannon entropy of what it holds is kept up to date by adding one character and removing another.  How much
is suspicious depends on the characters that a string draws on: random hexadecimal digits have less than
random letters and digits of both cases.  Strings on an allow list, such as UUIDs, are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known forms: the pattern, which of its groups must be long enough, and how long.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
KINDS = (*KNOWN, RANDOM)

WINDOW = 24


class CharacterClass(NamedTuple):
    """Strings over one alphabet: the least entropy of a window, in bits, and characters that it must mix."""

    strings: re.Pattern
    least_entropy: float
    mixes: tuple[str, ...]


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A window of 24 random characters has about 3.5 bits over 16 characters, 4.0 over 36 and 4.2 over 64; words have 3.5 or less.
CLASSES = (
    CharacterClass(re.compile(f"(?:[0-9a-f]{{{WINDOW},}}|[0-9A-F]{{{WINDOW},}})"), 3.0, (_DIGITS, "abcdefABCDEF")),
    CharacterClass(re.compile(f"(?:[0-9a-z]{{{WINDOW},}}|[0-9A-Z]{{{WINDOW},}})"), 3.7, (_DIGITS, _LOWER + _UPPER)),
    CharacterClass(re.compile(f"[A-Za-z0-9+/_-]{{{WINDOW},}}"), 3.9, (_DIGITS, _LOWER, _UPPER)),
)
_CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{WINDOW},}}")

#: Strings that look random but are no secrets: UUIDs, digests that say so, and documented examples.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"sha(?:1|256|384|512)-.*",
    r".*EXAMPLE.*",
)

_TERM = [n * log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def random_windows(text: str, begin: int, end: int, kind: CharacterClass) -> Iterator[int]:
    """Begins of the windows between ``begin`` and ``end`` with enough entropy.

    The entropy of a window is log2(size) - sum(n * log2(n)) / size over its characters' counts n.
    """
    counts: dict[str, int] = {}
    total, most = 0.0, WINDOW * (log2(WINDOW) - kind.least_entropy)
    for i in range(begin, end):
        n = counts.get(text[i], 0)
        counts[text[i]] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        first = i - WINDOW + 1
        if first < begin:
            continue
        if total <= most and all(any(counts.get(c) for c in mixed) for mixed in kind.mixes):
            yield first
        n = counts[text[first]]
        counts[text[first]] = n - 1
        total -= _TERM[n] - _TERM[n - 1]


def _random_spans(text: str, allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    for candidate in _CANDIDATE.finditer(text):
        if allowed.fullmatch(text, *candidate.span()):
            continue
        spans: list[list[int]] = []
        for kind in CLASSES:
            for string in kind.strings.finditer(text, *candidate.span()):
                for first in random_windows(text, *string.span(), kind):
                    if spans and spans[-1][0] <= first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], first + WINDOW)
                    else:
                        spans.append([first, first + WINDOW])
        done = 0
        for begin, end in sorted(spans):
            if end > done:
                yield max(begin, done), end
                done = end


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, begin, end) of each secret, by begin and then by the order of the kinds."""
    found = []
    for kind, (pattern, group, least) in KNOWN.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    taken, at, reach = found[:], 0, 0
    for begin, end in _random_spans(text, allowed):
        while at < len(taken) and taken[at][1] < end:
            reach, at = max(reach, taken[at][2]), at + 1
        if reach <= begin:
            found.append((RANDOM, begin, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """(doc_id, secrets) for each row of ``docs`` (doc_id, text): where its whole text holds secrets.

    A secret has a ``kind`` ('assign', 'access' or 'hex' for known forms, 'random' for the rest) and spans the characters
    from ``begin`` to before ``end``.  Random strings that a known form covers in part aren't named again, nor are those
    that match one of the ``allowed`` patterns.  Null and empty texts have none; repeated rows stay, and other
    columns are left out.
    """
    listed = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "begin", "end"), s, strict=True)) for s in secret_spans(text.as_py() or "", listed)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,begin:int,end:int>>")
