"""Personal data in texts: propose, validate, weigh by context.

Regular expressions propose spans, checksums and value ranges confirm them
(Luhn for payment cards, modulo 97 for bank accounts), and words shortly
before a span raise its score. A span counts from ``THRESHOLD`` on. E-mail
addresses, IPv4 addresses, cards and international phone numbers reach it
by their form alone; bank accounts need their checksum, and local phone
numbers and social security numbers need a word such as "phone" nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "ssn")
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+)(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

_CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(card|credit|visa|payment|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
    "ssn": re.compile(r"\b(ssn|social security)\b", re.I),
}
_CONTEXT["local_phone"] = _CONTEXT["phone"]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Domains are found first and extended to the left, up to the e-mail
    before, so long runs without an @ cost nothing."""
    done = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        low = max(done, text.rfind("@", done, at) + 1)
        start = low + len(text[low:at].rstrip(_LOCAL_PART))
        if start < at:
            done = match.end()
            yield start, done


def _proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Confirmed spans with the score that their form alone gives."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end, 0.9
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
            yield "ip", *match.span(), 0.6
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() <= 37 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span(), 0.8
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                yield "phone", *match.span(), 0.6
    for match in _IBAN.finditer(text):
        account = match[0].replace(" ", "")
        if 15 <= len(account) <= 34 and passes_mod97(account):
            yield "iban", *match.span(), 0.8
    for match in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *match.span(), 0.3
    for match in _SSN.finditer(text):
        yield "ssn", *match.span(), 0.3


def spans_in(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of each span,
    by start and then by kind as listed in ``KINDS``."""
    found = []
    for kind, start, end, score in _proposals(text or ""):
        if _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + CONTEXT_BONUS)
        if score >= THRESHOLD:
            found.append((kind, start, end, round(score, 2)))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def mask_spans(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """The text with each span replaced by its kind, as in ``<EMAIL>``;
    of overlapping spans the first names the whole stretch."""
    if not spans:
        return text
    parts, done, upto = [], 0, 0
    for kind, start, end, _ in spans:
        if start >= upto:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = upto = max(upto, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; more columns are ignored)
    with doc_id and the spans of its whole text; null and empty texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in spans_in(text.as_py())] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other
    columns and rows stay. Null texts stay null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([mask_spans(text.as_py(), spans_in(text.as_py())) for text in texts], pa.string())

    return docs.withColumn("text", mask("text"))


def joined_spans(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the stored documents: counts of the four basic kinds,
    the SHA-256 of their joined spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = _of_kinds(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))
