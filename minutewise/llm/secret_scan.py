"""Finding credentials in texts.

An Aho-Corasick automaton runs over each text once and reports where a keyword such as ``token``
or ``ghp_`` starts. Only there is a regular expression tried, anchored at that position. Token
kinds that carry a checksum count only if it holds, so random text of the same shape is left out.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from minutewise.functions.shipping import ship_package
from minutewise.llm.words import text_slices

BASE_KINDS = ("assign", "access", "hex")
#: Kinds in the order in which spans of equal start are listed.
KINDS = (*BASE_KINDS, "github", "npm")

#: Keywords in lower case, and the kind of secret that may start there.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
}
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
}
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

RESULT_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                 "spans string, n_checked long")


def base62_checksum(body: str) -> str:
    """The six base-62 digits of the text's CRC-32 that end a GitHub or npm token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def is_secret(kind: str, found: re.Match) -> bool:
    """Whether a match is long enough, or its embedded checksum holds."""
    if kind == "assign":
        return len(found[2]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    body = found[0].partition("_")[2]
    return base62_checksum(body[:-6]) == body[-6:]


def find_secrets(automaton, text: str, lowered: str) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, ``kind:start:end``) of every secret, in that order.

    ``lowered`` is the text with A-Z in lower case. Matches of a kind don't overlap: the leftmost
    counts, and one that turns out not to be a secret still takes up its characters.
    """
    spans = [(m.start(), KINDS.index("hex"), f"hex:{m.start()}:{m.end()}") for m in HEX.finditer(text)]
    taken = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((end - length + 1, kind) for end, (length, kind) in automaton.iter(lowered)):
        if start >= taken[kind] and (found := PATTERNS[kind].match(text, start)):
            taken[kind] = found.end()
            if is_secret(kind, found):
                spans.append((start, KINDS.index(kind), f"{kind}:{start}:{found.end()}"))
    return sorted(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan every text of ``docs`` (doc_id, text); one row per document, secrets or not.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and then by kind;
    ``base_sha256`` is the digest of the part of that list that needs no checksum. A null or empty
    text has no secrets. ``n_checked`` counts the secrets with a valid checksum.
    """
    ship_package()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            automaton.add_word(word, (len(word), kind))
        automaton.make_automaton()
        for batch in batches:
            for part in text_slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                found = [find_secrets(automaton, text, lowered) for text, lowered
                         in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True)]
                counts = [[sum(s[1] == k for s in spans) for spans in found] for k in range(len(KINDS))]
                base = [",".join(s[2] for s in spans if s[1] < len(BASE_KINDS)) for spans in found]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
                    "base_sha256": [sha256(b.encode()).hexdigest() for b in base],
                    "spans": [",".join(s[2] for s in spans) for spans in found],
                    "n_checked": [a + b for a, b in zip(counts[3], counts[4], strict=True)],
                })

    return docs.select("doc_id", "text").mapInArrow(scan, RESULT_SCHEMA)
