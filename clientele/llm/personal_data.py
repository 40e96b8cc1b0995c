"""Finding and masking personal data, also where it is disguised.

Plain identifiers (e-mail addresses, IPv4 addresses, payment cards and phone
numbers) are matched in the text as it is. A second pass reads a normalised
copy: look-alike letters, full-width digits, invisible characters, spelled
digits and "at"/"dot" disguises become the characters they stand for, and every
normalised character remembers its source position, so what is found there is
reported as a span of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clientele.llm.batches import append_columns

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Look-alikes of Latin letters, digits and marks, and what they stand for.
LOOK_ALIKES = dict(zip("аеорсхуіјѕһԁАВЕКМНОРСТХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijshdABEKMHOPCTXIJSoapvABEZHIKMNOPTYX", strict=True))
LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
LOOK_ALIKES |= {"。": ".", "․": ".", "﹒": ".", "﹫": "@", "‐": "-", "‑": "-", "–": "-", " ": " "}
MATHEMATICAL = {chr(c): unicodedata.normalize("NFKC", chr(c)) for c in range(0x1D400, 0x1D800)}  # letters and digits such as bold ones
LOOK_ALIKES |= {sign: plain for sign, plain in MATHEMATICAL.items() if plain.isascii()}
LOOK_ALIKES |= {chr(c): str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x20000) if chr(c).isdecimal()}  # digits of all scripts
STANDS_FOR = str.maketrans(LOOK_ALIKES)
INVISIBLE = "­​‌‍⁠﻿"
# May also find a rare character that stands for itself. Those beyond U+FFFF are one range, since ``re`` compares them one by one.
UNUSUAL = re.compile(f"[{re.escape(''.join(c for c in LOOK_ALIKES if ord(c) < 0x10000))}{INVISIBLE}\U00010000-\U0001FFFF]")

DIGIT_WORDS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + r")\b"
_GAP = r"[ \t]{0,3}"
# What every disguise begins with; most places of a text are passed over by this alone.
_BEGINNING = rf"(?:(?=[ \t\[({{<&{INVISIBLE}])(?={_GAP}[\[({{<&{INVISIBLE}ad])|\b(?=[zotfsenp]))"
DISGUISE = re.compile(
    rf"""{_BEGINNING}(?:(?P<at> {_GAP}(?:\[{_GAP}(?:at|@){_GAP}\]|\({_GAP}(?:at|@){_GAP}\)|\{{{_GAP}(?:at|@){_GAP}\}}|<{_GAP}at{_GAP}>){_GAP}
        | &(?:\#64|commat); | [ \t]{{1,3}}at[ \t]{{1,3}}(?=[a-z0-9-]{{1,63}}{_GAP}[ \t(\[{{]{_GAP}dot\b))
    |(?P<dot> {_GAP}(?:\[{_GAP}(?:dot|\.){_GAP}\]|\({_GAP}(?:dot|\.){_GAP}\)|\{{{_GAP}(?:dot|\.){_GAP}\}}){_GAP}
        | &(?:\#46|period); | [ \t]{{1,3}}dot[ \t]{{1,3}})
    |(?P<plus>\bplus[ \t]{{1,3}}(?=[0-9]|{_DIGIT}))
    |(?P<digit>\b{_DIGIT}(?:[ \t-]{{1,3}}(?={_DIGIT}))?)
    |(?P<gone>[{INVISIBLE}]+))""",
    re.IGNORECASE | re.VERBOSE,
)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        total += n if i % 2 == 0 else 2 * n - 9 * (n > 4)
    return total % 10 == 0


def emails(text: str) -> Iterable[Span]:
    """Leftmost addresses; each at-sign is looked at once, so long runs cost no more."""
    low, at = 0, text.find("@")
    while at >= 0:
        local = text[low:at]
        start = low + len(local.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        low = found.end() if found else at + 1
        at = text.find("@", low)


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers by kind, then start; positions are code points, ends exclusive."""
    spans = list(emails(text)) if "@" in text else []
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def disguised_spans(text: str) -> list[Span]:
    """Identifiers of the normalised text as spans of ``text``; none where nothing is disguised."""
    unusual = UNUSUAL.search(text)
    if not unusual and not DISGUISE.search(text):
        return []
    source = text.translate(STANDS_FOR) if unusual else text
    parts: list[str] = []
    starts, origins, ends = [], [], []  # of runs: normalised start, source start, and source end where one character stands for more
    length = last = 0

    def add(part: str, start: int, end: int | None) -> None:
        nonlocal length
        if part:
            parts.append(part)
            starts.append(length)
            origins.append(start)
            ends.append(end)
            length += len(part)

    for m in DISGUISE.finditer(source):
        add(source[last : m.start()], last, None)
        kind, end = m.lastgroup, m.end()
        if kind == "digit":
            word = re.match("[a-z]+", m[0], re.IGNORECASE)[0]
            add(DIGIT_WORDS[word.lower()], m.start(), m.start() + len(word))
        elif kind != "gone":
            add({"at": "@", "dot": ".", "plus": "+"}[kind], m.start(), end)
        last = end
    add(source[last:], last, None)
    if not parts:
        return []

    def origin(i: int, end: bool) -> int:
        run = bisect_right(starts, i) - 1
        if ends[run] is not None:
            return ends[run] if end else origins[run]
        return origins[run] + i - starts[run] + end

    return [(kind, origin(s, False), origin(e - 1, True)) for kind, s, e in plain_spans("".join(parts))]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and those that only the normalised text shows."""
    plain = plain_spans(text)
    more = []
    for kind, start, end in disguised_spans(text):
        if not any(k == kind and s <= start and end <= e for k, s, e in plain):
            more.append((kind, start, end))
    return plain, more


def mask(text: str, spans: Iterable[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])


SPAN_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
FOUND = T.StructType([T.StructField("plain_spans", SPAN_TYPE), T.StructField("disguised_spans", SPAN_TYPE)])


def find_personal_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``plain_spans`` and ``disguised_spans``: arrays of kind, start and end.

    Works row by row: repeated rows are searched alike, a null or empty text
    has no spans, an empty table stays empty, and columns of the added names
    are replaced.
    """
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = [find_spans(t) if t else ([], []) for t in texts]
        rows = [[[{"kind": k, "start": s, "end": e} for k, s, e in f[i]] for f in found] for i in (0, 1)]
        return [pa.array(r, type=arrow) for r in rows]

    return append_columns(docs, text, FOUND, compute, carry)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts stay null."""

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([mask(t, [s for found in find_spans(t) for s in found]) if t else t for t in texts], type=pa.string())]

    added = T.StructType([T.StructField(text, T.StringType())])
    return append_columns(docs, text, added, compute).select(*docs.columns)
