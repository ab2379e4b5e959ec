"""Transducers that deobfuscate identifiers and track the source offsets of each output character."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek letters, dashes and full stops, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    "аеорсухіјѕԁһӏԛԝ": "aeopcyxijsdhlqw",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−。｡": "-----..",
}
# Latin letters, mapped to the digits they resemble.
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Large public email providers, and phrases that typically precede an email address.
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex".split()
)
_CONTACT_PHRASES = ("contact", "mail", "mail is", "mail to", "write to")

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%(?:40|2[BbEe])"
)
_NOT_ASCII = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_DIGIT_BESIDE_HOMOGLYPH = re.compile(
    r"[0-9](?:[.-]?[OoIl]|(?<=[OoIl].)|(?<=[OoIl][.-].))"
)
_NUMBER_LIKE = re.compile(r"\b[0-9OoIl]++(?:[.-][0-9OoIl]++)*+\b")
_DIGIT_WORD = re.compile(
    rf"[^a-z](?=[defnopstz])(?P<word>(?:(?P<repeater>{'|'.join(_REPEAT_COUNTS)}) )?"
    rf"(?P<name>{'|'.join(_DIGIT_NAMES)}|oh|plus))(?![a-z])"
)
_BRACKETED = re.compile(r"[\[({<] {0,3}(at|@|dot|\.) {0,3}[\])}>] {0,3}")
_SPACED_DOT = re.compile(r"([ _-])(?:dot|point(?= [0-9])|\.(?= ))\1(?=[a-z0-9])")
_SPACED_AT = re.compile(
    r"([ _-])(at|@)\1(?=(?P<domain>[a-z0-9][a-z0-9-]{0,62}+(?:\.[a-z0-9-]{1,63}+)++)(?!@))"
)
_MAILBOX_END = re.compile(r"(?:[a-z0-9][._+][a-z0-9]+|[a-z][0-9]+)\Z")
_MAILBOX_AFTER_CONTACT_PHRASE = re.compile(
    rf"(?:{'|'.join(_CONTACT_PHRASES)}):? (?!(?:me|us|him|her|them)\Z)[a-z]+\Z"
)
_DIGIT_WORD_SEPARATOR = re.compile(r"[ ,-]{1,3}")
_MAX_MAILBOX_LENGTH = 64


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class Rewritten:
    """A text derived from ``source`` by ordered, non-overlapping edits, or the original text if there is no source."""

    def __init__(
        self, text: str, source: "Rewritten | None" = None, edits: Sequence[Edit] = ()
    ):
        self.text = text
        self._source = source
        self._edits = edits
        self._edit_starts = []
        length_delta = 0
        for start, end, replacement in edits:
            self._edit_starts.append(start + length_delta)
            length_delta += len(replacement) - (end - start)

    def edited(self, edits: Iterable[Edit]) -> "Rewritten":
        edits = list(edits)
        if not edits:
            return self
        parts, prev_end = [], 0
        for start, end, replacement in edits:
            parts += [self.text[prev_end:start], replacement]
            prev_end = end
        return Rewritten("".join([*parts, self.text[prev_end:]]), self, edits)

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this text back to its span in the original text."""
        if self._source is None:
            return start, end
        return self._source.original_span(
            self._source_of(start)[0], self._source_of(end - 1)[1]
        )

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._edit_starts, position) - 1
        if edit_index < 0:
            return position, position + 1
        start, end, replacement = self._edits[edit_index]
        offset_after_edit = position - self._edit_starts[edit_index] - len(replacement)
        return (
            (start, end)
            if offset_after_edit < 0
            else (end + offset_after_edit, end + offset_after_edit + 1)
        )


Transducer = Callable[[Rewritten], Iterator[Edit]]


def build_default_transducers() -> list[Transducer]:
    """Return the default transducers, ordered so that each also handles obfuscation exposed by the earlier ones."""
    return [
        _decode_escapes,
        partial(_replace_homoglyphs, _build_homoglyph_table()),
        _replace_spelled_digits,
        _replace_bracketed_symbols,
        _replace_spaced_dots,
        _replace_spaced_at_signs,
        _replace_digit_homoglyphs,
    ]


def normalise(text: str, transducers: Iterable[Transducer]) -> Rewritten:
    current = Rewritten(text)
    for transducer in transducers:
        current = current.edited(transducer(current))
    return current


def _decode_escapes(current: Rewritten) -> Iterator[Edit]:
    """Decode HTML character references, such as ``&#64;``, and percent-encoded ``@``, ``+`` and ``.``."""
    for match in _ESCAPE.finditer(current.text):
        yield Edit(*match.span(), html.unescape(unquote(match[0])))


def _build_homoglyph_table() -> dict[str, str]:
    """Map homoglyphs, Unicode digits and full-width or styled forms to ASCII, and invisible characters to ``""``."""
    table = {
        glyph: target
        for glyphs, targets in _HOMOGLYPHS.items()
        for glyph, target in zip(glyphs, targets, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Nd":
            table[character] = str(unicodedata.digit(character))
        elif category == "Cf":
            table[character] = ""
        elif (target := unicodedata.normalize("NFKC", character)).isascii():
            table[character] = target
    return table


def _replace_homoglyphs(table: dict[str, str], current: Rewritten) -> Iterator[Edit]:
    for match in _NOT_ASCII.finditer(current.text):
        if match[0] in table:
            yield Edit(*match.span(), table[match[0]])


def _replace_spelled_digits(current: Rewritten) -> Iterator[Edit]:
    """Replace digit words and short separators between them, so ``plus four double two`` becomes ``+422``."""
    text = _lowercase_ascii(current)
    prev_end = None
    for match in _DIGIT_WORD.finditer(" " + text):
        start = match.start("word") - 1
        end = match.end("word") - 1
        if (
            prev_end
            and _DIGIT_WORD_SEPARATOR.fullmatch(text, prev_end, start)
            and match["name"] != "plus"
        ):
            start = prev_end
        if match["name"] == "plus":
            end += text.startswith(" ", end)
            yield Edit(start, end, "+")
        else:
            digit = 0 if match["name"] == "oh" else _DIGIT_NAMES.index(match["name"])
            yield Edit(
                start, end, str(digit) * _REPEAT_COUNTS.get(match["repeater"], 1)
            )
        prev_end = end


def _replace_bracketed_symbols(current: Rewritten) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)`` and similar forms, including surrounding spaces, with ``@`` or ``.``."""
    text = _lowercase_ascii(current)
    cursor = 0
    for match in _BRACKETED.finditer(text):
        prefix = text[max(cursor, match.start() - 3) : match.start()]
        num_spaces = len(prefix) - len(prefix.rstrip(" "))
        cursor = match.end()
        yield Edit(
            match.start() - num_spaces, cursor, "@" if match[1] in ("at", "@") else "."
        )


def _replace_spaced_dots(current: Rewritten) -> Iterator[Edit]:
    for match in _SPACED_DOT.finditer(_lowercase_ascii(current)):
        yield Edit(*match.span(), ".")


def _replace_spaced_at_signs(current: Rewritten) -> Iterator[Edit]:
    """Replace a delimited ``at`` or ``@`` before a domain with ``@``.

    The plain word needs further evidence, or "look at example.org" would become an email address: an obfuscated domain,
    a known email provider, a mailbox name that is not an ordinary word, or a preceding contact phrase.
    """
    text = _lowercase_ascii(current)
    for match in _SPACED_AT.finditer(text):
        start, end = current.original_span(*match.span("domain"))
        prefix = text[max(0, match.start() - _MAX_MAILBOX_LENGTH) : match.start()]
        if (
            current.text[match.start() : match.end()] != " at "
            or end - start > len(match["domain"])
            or match["domain"].partition(".")[0] in _MAIL_PROVIDERS
            or _MAILBOX_END.search(prefix)
            or _MAILBOX_AFTER_CONTACT_PHRASE.search(prefix)
        ):
            yield Edit(*match.span(), "@")


def _replace_digit_homoglyphs(current: Rewritten) -> Iterator[Edit]:
    """Replace letters that resemble digits, so ``l92.O.2.1`` becomes ``192.0.2.1``.

    The number must contain at least one actual digit, so words such as "Ill" are left unchanged.
    """
    # Few texts have such a number, and checking only the digits is much faster than scanning every word.
    if not _DIGIT_BESIDE_HOMOGLYPH.search(current.text):
        return
    for match in _NUMBER_LIKE.finditer(current.text):
        if any(map(str.isdigit, match[0])):
            for position, character in enumerate(match[0], match.start()):
                if character in _DIGIT_HOMOGLYPHS:
                    yield Edit(position, position + 1, _DIGIT_HOMOGLYPHS[character])


def _lowercase_ascii(current: Rewritten) -> str:
    """Lowercase only ASCII letters, which preserves character offsets."""
    return current.text.encode().lower().decode()
