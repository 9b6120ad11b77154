"""Find personal data by expanding anchors.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus
signs, digits, URL schemes and identifier cues.  Each kind of anchor has a
deterministic local parser that expands it to the boundaries of an e-mail
address, network address, card, phone or account number, password, key or identity
number and validates it.
Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret", "identity")

# The parsers' character classes, each applied at a known position.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

# An account number after its cue: country, check digits and 11 to 30 characters.
IBAN = re.compile(r"[\s:.#-]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# Name and password in an address: scheme://name:password@host
LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")

# Words before a value that nobody else should know: keys and tokens, passwords, and identity numbers.
KEY_CUES = ("token", "secret", "api key", "api_key", "api-key", "apikey", "access key", "access_key", "private_key", "bearer")
PASSWORD_CUES = ("password", "passwd", "passphrase", "pwd")
IDENTITY_CUES = ("ssn", "social security")
# What stands between a cue and its value: the end of a quoted name, then an equals sign, a colon or "is".
ASSIGNED = r"""["'`]?(?:\s{0,3}(?:=>|:=|=|:)\s{0,3}|\s{1,3}is\s{1,3})["'`]?"""
KEY = re.compile(rf"(?:{ASSIGNED}|\s)([A-Za-z0-9_+/.~-]{{16,}}=*)")
PASSWORD = re.compile(rf"{ASSIGNED}([^\s\"'`,;<>]{{6,}})")
# Area, group and serial number; none is all zeros, and areas 666 and from 900 on are never given out.
IDENTITY = re.compile(rf"(?:\s[Nn](?:umber|o\.?|r\.?))?(?:{ASSIGNED}|\s)((?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}})(?![0-9-])")


def spellings(*cues: str) -> set[str]:
    """Each cue in lower case, in capitals, as it starts a sentence, and as a name such as ``apiKey``."""
    joined = lambda cue: cue[0] + cue.title().replace(" ", "")[1:]
    return {form for cue in cues for form in (cue, cue.upper(), cue.capitalize(), cue.title(), joined(cue))}


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("iban", spellings("iban")), ("login", ("://",)),
                        ("key", spellings(*KEY_CUES)), ("password", spellings(*PASSWORD_CUES)), ("identity", spellings(*IDENTITY_CUES))):
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_length(text: str) -> int:
    """Length of the longest start of ``text`` that ends with a group and whose
    check digits are right (rearranged, modulo 97, it is 1), else 0."""
    for end in sorted({len(text), *(m.start() for m in re.finditer(" ", text))}, reverse=True):
        number = text[:end].replace(" ", "")
        if len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end
    return 0


def mixed(value: str) -> bool:
    """Whether letters stand together with digits, as in keys and unlike in words."""
    return any(c.isalpha() for c in value) and any(c.isdigit() for c in value)


def find(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by kind and start.

    Spans of a kind don't overlap; the leftmost wins.  A candidate that fails
    validation is used up: nothing is looked for inside it again.
    """
    text = text or ""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    over = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended

    def use(kind: str, start: int, end: int, valid: bool) -> None:
        over[kind] = end
        if valid:
            spans[kind].append((start, end))

    for last, kind in anchors().iter(text):
        if kind == "0":
            # Called at a number's first digit, or where a used-up candidate ended.
            if last >= over["ip"] and (last == over["ip"] or text[last - 1] not in "0123456789") and (m := QUAD.match(text, last)):
                use("ip", m.start(), m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if last >= over["card"] and (m := NUMBER.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                use("card", m.start(), m.end(), 16 <= len(digits) <= 19 and luhn(digits))
        elif kind == "@":
            start = last
            while start > over["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                use("email", start, m.end(), True)
        elif kind == "+":
            if last >= over["phone"] and (m := PHONE.match(text, last)):
                use("phone", last, m.end(), 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15)
        elif kind == "iban":
            if last >= over["iban"] and (m := IBAN.match(text, last + 1)):
                length = iban_length(m[1])
                use("iban", m.start(1), m.start(1) + length, length > 0)
        elif kind in ("key", "password"):
            if last >= over["secret"] and (m := (KEY if kind == "key" else PASSWORD).match(text, last + 1)) and mixed(m[1]):
                use("secret", m.start(1), m.end(1), True)
        elif kind == "identity":
            if last >= over["identity"] and (m := IDENTITY.match(text, last + 1)):
                use("identity", m.start(1), m.end(1), True)
        elif last >= over["login"] and (m := LOGIN.match(text, last + 1)):
            use("login", m.start(1), m.end(1), True)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end), for every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Whole texts are
    searched; NULL and empty texts have no spans.  Repeated rows are searched one by
    one; an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, found array<struct<kind: string, start: int, end: int>>")
