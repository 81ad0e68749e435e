"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the places where personal data can start: at-signs, plus
signs, digits, URL schemes and identifier cues.  A small deterministic parser then expands each
anchor to the boundaries of an address, number or account and validates it.  Text without anchors
costs nothing more.

A NULL or empty text has no findings.  Matches of one kind never overlap; different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from slicewise.llm.spans import Span, ordered, find_spans

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban")

SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgres://", "mysql://", "mongodb://")
ACCOUNT_CUES = ("IBAN", "Iban", "iban")

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")
IBAN = re.compile(r"[\s:.#]{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b")

#: Characters of an IBAN by country code.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789", *SCHEMES, *ACCOUNT_CUES):
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_length(text: str) -> int:
    """Length of the IBAN that opens a text of capitals, digits and single spaces; 0 if there is none.

    Words after the account look like more of it, so it may end at any space.  Its country tells its
    length; without a known country the longest end with right check digits is taken.
    """
    while len(account := text.replace(" ", "")) >= 15:
        if ACCOUNT_LENGTHS.get(account[:2], len(account)) == len(account) and passes_mod_97(account):
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


def find_in_text(text: str) -> list[Span]:
    """All findings of one text, by start and kind."""
    spans: list[Span] = []
    # Per kind, the offset before which no new match may start.
    email_free = local_floor = ip_free = card_free = phone_free = 0
    for last, anchor in _anchors().iter(text):
        if anchor == "@":
            if last >= email_free:
                local = text[local_floor:last]
                start = local_floor + len(local.rstrip(LOCAL_CHARACTERS))
                if start < last and (match := DOMAIN.match(text, last + 1)):
                    spans.append(("email", start, match.end()))
                    email_free = match.end()
                local_floor = max(email_free, last + 1)
        elif anchor == "+":
            if last >= phone_free and (match := PHONE.match(text, last)):
                phone_free = match.end()
                if 9 <= sum(map(str.isdigit, match.group())) <= 15:
                    spans.append(("phone", last, phone_free))
        elif anchor in SCHEMES:
            if match := LOGIN.match(text, last + 1):
                spans.append(("login", last + 1 - len(anchor), match.end()))
        elif anchor in ACCOUNT_CUES:
            if (match := IBAN.match(text, last + 1)) and (length := account_length(match[1])):
                spans.append(("iban", match.start(1), match.start(1) + length))
        else:
            if last >= ip_free:
                if match := IP.match(text, last):
                    ip_free = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
                        spans.append(("ip", last, ip_free))
                else:
                    ip_free = _end_of_digits(text, last)
            if last >= card_free:
                match = CARD.match(text, last)
                card_free = match.end() if match else last + 1
                if match and 12 <= len(digits := match.group().replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                    spans.append(("card", last, card_free))
    return ordered(spans, KINDS)


_DIGITS = re.compile(r"[0-9]*")


def _end_of_digits(text: str, start: int) -> int:
    return _DIGITS.match(text, start).end()


def find_personal_data(text: Column) -> Column:
    """Spans of personal data in a text, as an array of (kind, start, end)."""
    return find_spans(find_in_text, text)


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; see ``redact``."""
    pieces, upto = [], 0
    for kind, start, end in spans:
        if start >= upto:
            pieces += text[upto:start], f"<{kind.upper()}>"
        upto = max(upto, end)
    return "".join([*pieces, text[upto:]])


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of overlapping spans the first is named and all are removed.  A NULL text stays NULL.
    """

    @arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = ((text.as_py(), row.as_py() or ()) for text, row in zip(texts, found))
        return pa.array((text and redact_text(text, (tuple(span.values()) for span in row)) for text, row in rows), pa.string())

    return redacted(text, spans)
