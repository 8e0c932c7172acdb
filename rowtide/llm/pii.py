"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them,
and context words raise or lower their score. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import make_scalar_udf
from rowtide.llm.corpus import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS, SUPPORT, DOUBT = 40, 0.3, 0.2
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    iban = iban.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Recogniser:
    """Detector for one kind of PII. Texts that fail the ``prefilter`` regex cannot match and are skipped."""

    _WORD = regex.compile(r"\p{L}+")

    def __init__(
        self,
        kind: str,
        prefilter: str,
        pattern: str,
        validator: Callable[[str], bool],
        score: float,
        context: str,
    ):
        self.kind = kind
        self.clue = regex.compile(prefilter)
        self.pattern = regex.compile(pattern)
        self.valid = validator
        self.score = score
        self.context = frozenset(context.split())

    def spans(self, text: str) -> Iterator[Span]:
        for match in self.pattern.finditer(text) if self.clue.search(text) else ():
            if self.valid(match[0]):
                start, end = match.span()
                context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(self._WORD.findall(context_text.lower()))
                score = (
                    self.score
                    + SUPPORT * bool(words & self.context)
                    - DOUBT * bool(words & NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(self.kind, start, end, round(min(score, 1.0), 2))


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login server"
# The first four reach MIN_SCORE in any context. The last two have no checksum and require a positive context word.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        # Anchor at the start of a run of local-part characters or the previous match's end, to scan long runs once.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        lambda text: True,
        0.9,
        "contact correo courriel email mail",
    ),
    Recogniser(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "amex card carte karte mastercard tarjeta visa",
    ),
    Recogniser(
        "phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_CONTEXT_WORDS
    ),
    Recogniser(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recogniser(
        "ipv6",
        ":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        "-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recogniser(
        "local_phone",
        "[0-9]",
        r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w|[ .-][0-9])",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return PII spans in :data:`RECOGNISERS` order, then by start. Only spans of different kinds can overlap."""
    return [
        span
        for recogniser in RECOGNISERS
        for span in recogniser.spans(text)
        if span.score >= min_score
    ]


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column with the result of :func:`find_pii_spans`. It is empty for null and empty texts."""
    spans_udf = make_scalar_udf(
        docs.sparkSession, lambda text: find_pii_spans(text, min_score), SPANS_TYPE
    )
    return docs.withColumn("spans", spans_udf(text_or_empty()))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with tags. Null texts and texts without PII are left unchanged."""

    def mask(text: str) -> str | None:
        return (
            mask_spans(text, spans)
            if (spans := find_pii_spans(text, min_score))
            else None
        )

    return docs.withColumn(
        "text",
        F.coalesce(
            make_scalar_udf(docs.sparkSession, mask, "string")(text_or_empty()), "text"
        ),
    )
