"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on both the raw text and its normalised form (see ``deobfuscation``). Matches in the normalised text
are mapped back to offsets in the original. Processing is linear in the text length and requires no shuffle.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from logtriage.llm.deobfuscation import Transducer, normalise, build_default_transducers
from logtriage.llm.texts import map_texts

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or overwrite a ``personal_data`` column listing each row's PII spans. Only ``text`` is read.

    Spans are (``kind``, ``start``, ``end``, ``disguised``), sorted by start and then in ``PII_KINDS`` order. Offsets are
    in code points and end-exclusive. If part of an obfuscated identifier also matches as is, both spans are returned.

    Null and empty texts have no spans, and very long texts are scanned in full. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    transducers = build_default_transducers()

    def detect_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                find_pii_spans(text.decode(errors="replace"), transducers)
                for text in texts
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("personal_data", map_texts(detect_batch, _SPANS_TYPE))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. Null text becomes an empty string.

    Overlapping spans are merged and replaced with the first span's placeholder.
    """
    transducers = build_default_transducers()

    def redact_text(text: str) -> str:
        segments, cursor = [], 0
        for span in find_pii_spans(text, transducers):
            if span.start >= cursor:
                segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*segments, text[cursor:]])

    def redact_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [redact_text(text.decode(errors="replace")) for text in texts], pa.string()
        )

    return docs.withColumn("text", map_texts(redact_batch, "string"))


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    plain_spans = set(_detect(text))
    obfuscated_spans = set()
    normalised = normalise(text, transducers)
    if normalised.text != text:
        for kind, start, end, _ in _detect(normalised.text):
            span = Span(kind, *normalised.original_span(start, end))
            # Prose such as "sold @ 4.50" looks like an email address once normalised, but has no top-level domain.
            if span not in plain_spans and (
                kind != "email" or normalised.text[end - 2 : end].isalpha()
            ):
                obfuscated_spans.add(span._replace(disguised=True))
    return sorted(
        plain_spans | obfuscated_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _detect(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not shortened."""
    yield from _find_emails(text)
    if any(digit in text for digit in string.digits):
        yield from _find_valid_matches(text, "ip", _IP, _is_ip)
        yield from _find_valid_matches(text, "card", _CARD, _is_card)
        yield from _find_valid_matches(text, "phone", _PHONE, _is_phone)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding outwards from ``@``; a left-to-right search would be quadratic in word length."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_valid_matches(
    text: str, kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15
