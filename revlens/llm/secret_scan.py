"""Secrets in whole texts: a keyword automaton first, regular expressions only at its hits.

One Aho-Corasick pass over a text finds every place where a secret can begin. Each rule's
regular expression is then matched at that place alone, so texts without keywords cost one
pass and no expression ever searches. Tokens that carry their own checksum are reported
only if it is right.

Three rules follow fixed patterns: assignments such as ``password = ...``, cloud access keys and
long hexadecimal strings. The last has no keyword of its own, so all four-digit groups stand for
it. Two more rules rest on checksums: platform tokens, whose last six characters hold the CRC-32
of the others, and extended private keys of wallets in Base58Check.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def platform_checksum(body: str) -> str:
    """The six characters that close a platform token: the CRC-32 of ``body`` in base 62."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits


def base58_check(text: str) -> bool:
    """Whether the last four of the 82 bytes that ``text`` encodes are the checksum of the others."""
    number = 0
    for character in text:
        number = number * 58 + _BASE58.index(character)
    if number.bit_length() > 82 * 8:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


@dataclass(frozen=True)
class Rule:
    """What begins a secret (in lower case), its pattern from there on, and a check of the match.

    No keyword of a rule contains another, so hits come in the order in which matches begin.
    """
    kind: str
    keywords: Sequence[str]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
         lambda m: len(m[1]) >= 6),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("hex", [*map("".join, product("0123456789abcdef", repeat=4))], re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    Rule("platform", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), lambda m: platform_checksum(m[1]) == m[2]),
    Rule("wallet", ("xprv",), re.compile(f"xprv[{_BASE58}]{{107}}(?![A-Za-z0-9])"), lambda m: base58_check(m[0])),
)


@cache
def _automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for word in rule.keywords:
            keywords.add_word(word, (number, len(word) - 1))
    keywords.make_automaton()
    return keywords


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, rule, end) of all secrets, in order; those of one rule are leftmost and do not overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased
        lower = text.translate(_LOWER)
    read = [0] * len(RULES)
    found = []
    for last, (number, before) in _automaton().iter(lower):
        start = last - before
        if start >= read[number] and (match := RULES[number].pattern.match(text, start)):
            read[number] = match.end()
            if RULES[number].valid(match):
                found.append((start, number, match.end()))
    return sorted(found)


_SPAN = pa.struct([("start", pa.int32()), ("rule", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, spans = [0], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans += [{"start": a, "rule": rule, "kind": RULES[rule].kind, "end": b, "value": text[a:b]} for a, rule, b in find_secrets(text)]
            ends.append(len(spans))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(spans, _SPAN))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs`` (doc_id, text).

    ``secrets`` is an array of (start, rule, kind, end, value), by start and then in the order
    of ``RULES``; offsets count code points from 0 and ``end`` is exclusive. Null and empty
    texts have an empty array. Repeated rows are reported one by one, a null doc_id is kept,
    other columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, secrets array<struct<start int, rule int, kind string, end int, value string>>")
