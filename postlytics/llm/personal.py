"""Personal data in texts, also where it is disguised.

Four kinds are found: ``email``, ``ip``, ``card`` (12 to 19 digits that pass the
Luhn check) and ``phone`` (international, 9 to 15 digits).  Each text is searched
twice, as it is and in plain form.  The plain form comes from transducers that
note which source characters every plain one stands for:

* look-alike letters and digits of other scripts become ASCII, one for one;
* invisible characters go;
* spelled digits ("plus four nine ...") become digits;
* "(at)", "[dot]" and the like become ``@`` and ``.``, as do a bare "at" and
  "dot" within a spelled-out address ("jo at mail dot example").

What the plain form holds is mapped back to the characters of the source.
Spans are places in the source text, in code points, with the end excluded.

Null and empty texts hold nothing.  Every row is judged alone, so repeated rows
get equal results.  All columns but ``text`` stay, whatever their names, except
that ``spans`` is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.common import map_texts, read_table

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
Span = tuple[int, int, int]  # start, number of the kind, end

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No number starts amid the digits of another, so runs of digits are read once.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters, and the ASCII letters they look like.
LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινα", "ABESIJKMHOPCTXaesijopcyxdqwABEZHIKMNOPTYXoiva", strict=True))
#: Blocks with other forms of ASCII characters: digits of all scripts, letter-like, enclosed, full-width and mathematical ones.
FORMS = [*range(0x2100, 0x2150), *range(0x2460, 0x2500), *range(0xFE50, 0xFF5F), *range(0x1D400, 0x1D800)]

INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
_DIGIT = rf"(?:{'|'.join(DIGITS)})\b"
DISGUISES = re.compile(
    r"(?P<hidden>\0+)"  # see plain_characters
    rf"|\b(?P<digit>{'|'.join(DIGITS)})\b(?:[ -]{{1,3}}(?={_DIGIT}))?"  # with the gap before the next one
    rf"|\b(?P<plus>plus)[ -]{{1,3}}(?={_DIGIT}|[0-9])"
    r"|\ {0,3}[\[({<]\ {0,3}(?:(?P<at>at|@)|(?P<dot>dot|\.))\ {0,3}[\])}>]\ {0,3}"
    r"|(?<=[a-z0-9])\ {1,3}(?:(?P<bare_at>at)(?=\ {1,3}[a-z0-9-]+(?:\ {1,3}dot\ {1,3}[a-z0-9-]+)+)|(?P<bare_dot>dot))\ {1,3}(?=[a-z0-9])",
    re.IGNORECASE,
)
#: A text without any of these, in lower case, has nothing to replace that could be part of an identifier.
SIGNS = [re.compile("dot"), re.compile(r"[\[({<] {0,3}(?:at|@|\.)"), re.compile(r"[0-9+] {0,3}" + _DIGIT), re.compile(rf"[zotfsen](?:ero|ne|wo|hree|our|ive|ix|even|ight|ine)[ -]{{1,3}}(?:{_DIGIT}|[0-9])")]


@cache
def plain_codes() -> np.ndarray:
    """For every code point the ASCII one it looks like, itself if there is none, and 0 if it is invisible."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in FORMS:
        plain = normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii() and plain.isprintable():
            table[code] = ord(plain)
    for code in range(0x80, 0x20000):
        if chr(code).isdecimal():
            table[code] = ord("0") + int(chr(code))
    for look_alike, plain in LOOK_ALIKES.items():
        table[ord(look_alike)] = ord(plain)
    table[list(map(ord, INVISIBLE))] = 0
    return table


def plain_characters(text: str) -> str:
    """The text with ASCII in place of look-alikes and a null character for each invisible one."""
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    plain = plain_codes()[codes]
    return text if np.array_equal(plain, codes) else plain.tobytes().decode("utf-32-le")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  The local part is read back from each ``@``, which no local part holds."""
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """All identifiers as they are written, by start, then kind; those of one kind don't overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x.lstrip("0")[:4] or 0) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def undisguise(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """The plain form of a text, and a function from a span of it to the source's span."""
    text = plain_characters(text)
    out, size, end = [], 0, 0
    plain_at, source_at = [0], [0]  # where stretches begin; a replaced one has one plain character at most
    low = text.lower()
    signs = "\0" in text or any(sign.search(low) for sign in SIGNS)
    for m in DISGUISES.finditer(text) if signs else ():
        plain = {"hidden": "", "digit": "", "plus": "+", "at": "@", "bare_at": "@", "dot": ".", "bare_dot": "."}[m.lastgroup or ""]
        if m.lastgroup == "digit":
            plain = str(DIGITS.index(m["digit"].lower()))
        out += [text[end : m.start()], plain]
        size += m.start() - end
        end = m.end()
        plain_at += [size, size + len(plain)]
        source_at += [m.start(), end]
        size += len(plain)
    out.append(text[end:])

    def source(a: int, b: int) -> tuple[int, int]:
        first, last = bisect_right(plain_at, a) - 1, bisect_right(plain_at, b - 1) - 1
        start = source_at[first] + a - plain_at[first]
        if last % 2 == 0:  # stretches alternate between kept and replaced ones
            return start, source_at[last] + b - plain_at[last]
        return start, start + len(text[start : source_at[last + 1]].rstrip(" -"))  # without the gap after a digit

    return "".join(out), source


def find_personal(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, for everything found.

    What the plain form shows is added unless an identifier that is written
    openly covers it.
    """
    open_ = identifiers(text)
    plain, source = undisguise(text)
    added = set()
    if plain != text:
        for a, kind, b in identifiers(plain):
            start, end = source(a, b)
            if not any(k == kind and s <= start and end <= e for s, k, e in open_):
                added.add((start, kind, end))
    return [(KINDS[kind], a, b, disguised) for a, kind, b, disguised in sorted([*((*x, False) for x in open_), *((*x, True) for x in added)])]


def mark_personal(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans``: ``kind``, ``start``, ``end`` and ``disguised`` of all personal data."""

    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        return lambda texts: [([dict(zip(("kind", "start", "end", "disguised"), x, strict=True)) for x in find_personal(t.decode())],) for t in texts]

    return map_texts(docs, prepare, f"spans {SPANS}", keep_text)


def document_personal(spark: SparkSession, base: str) -> DataFrame:
    """Openly written identifiers of every document by kind, a digest of their places, and all places, disguised ones included."""
    marked = mark_personal(read_table(spark, base, "documents").select("doc_id", "text"), keep_text=False)
    open_ = F.filter("spans", lambda s: ~s["disguised"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(open_, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return marked.select("doc_id", *map(number, KINDS), F.sha2(joined(open_).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

