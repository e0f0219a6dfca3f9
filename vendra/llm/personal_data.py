"""Finding personal data in texts: patterns propose, checksums confirm, context decides.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are reported wherever their pattern and check hold. Bank accounts
(IBAN, mod 97) and phone numbers without a country code are added on top; the
latter are too vague alone and need a word such as "phone" nearby.

The patterns take time in proportion to the text, also on long runs of digits
or signs, because no quantifier gives back what it has taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")

#: Score of a pattern that passed its check; what a context word adds; what a span needs to be reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.9, "local phone": 0.3}
CONTEXT_SCORE, NEEDED_SCORE, CONTEXT_CHARS = 0.3, 0.5, 40

_CONTEXT = {
    "email": r"e-?mail|mail|contact|correo|courriel",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|debit|tarjeta|carte|karte",
    "phone": r"phone|tel\b|tel[.:]|call|fax|mobile|telefon|téléphone|teléfono|handy",
    "iban": r"iban|account|bank|konto|cuenta|compte",
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in _CONTEXT.items()}

_DIGIT = re.compile(r"[0-9]")
_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_AT = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+.@-])(?:\([0-9]{2,5}\) ?|0)[0-9]{1,5}(?:[ ./-]?[0-9]{2,5}){1,4}(?![\w@-])")

_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the right check digit for payment cards."""
    own = sum(map(int, digits[-1::-2]))
    return (own + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without blanks has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _AT.finditer(text):
        at = m.start()
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        if m[1] and start < at:
            yield start, m.end()
            free = m.end()
        else:
            free = at + 1


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        if 15 <= len(account := m[0].replace(" ", "")) <= 34 and mod97(account):
            yield m.span()


def _local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12)


def _apart(found: Iterator[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans of ``found`` that overlap none of ``taken``; both are in order, so one pass is enough."""
    at, reach = 0, 0
    for start, end in found:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            yield start, end


def find_spans(text: str) -> list[dict]:
    """All personal data of a text by start, then kind; ``end`` is exclusive, ``certain`` needs no context."""
    spans = []

    def add(kind: str, found: Iterator[tuple[int, int]], score: float, certain: bool) -> None:
        for start, end in found:
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            total = score + (CONTEXT_SCORE if _CONTEXT[kind].search(near) else 0)
            if certain or total >= NEEDED_SCORE:
                spans.append({"kind": kind, "start": start, "end": end, "score": round(min(total, 1.0), 2), "certain": certain})

    if "@" in text:
        add("email", _emails(text), SCORES["email"], True)
    if _DIGIT.search(text):
        add("ip", _ips(text), SCORES["ip"], True)
        add("card", _cards(text), SCORES["card"], True)
        if "+" in text:
            add("phone", _phones(text), SCORES["phone"], True)
        add("iban", _ibans(text), SCORES["iban"], False)
        taken = sorted((s["start"], s["end"]) for s in spans)
        if _CONTEXT["phone"].search(text):
            add("phone", _apart(_local_phones(text), taken), SCORES["local phone"], False)
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"]))


SPANS = "array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"
_SPAN = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64(), "certain": pa.bool_()}
_SPANS = pa.list_(pa.struct(list(_SPAN.items())))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text: ``id_col`` and ``spans``, one row per input row.

    A span has its ``kind``, ``start`` and ``end`` (in characters, end
    exclusive), a ``score`` up to 1 and ``certain``, which is false for kinds
    that were only added by context or as a bank account. Null and empty texts
    have no spans; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [find_spans(t.as_py() or "") for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(spans, _SPANS)], ["id", "spans"])

    return rows.mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)
