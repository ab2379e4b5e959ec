"""Chat template for serializing conversations as delimited turns, with escaping to prevent delimiter injection."""

import re
from dataclasses import dataclass
from functools import cached_property

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Loss is computed on ``learned_roles`` only.

    In roles and text, backslashes are doubled and delimiters are escaped with a backslash after their first character.
    Text containing a delimiter therefore stays a single turn, and removing the escape backslashes restores it.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in (self.opening, self.separator, self.closing)
        ):
            raise ValueError("A mark needs at least two characters and no backslash.")
        for delimiter in (self.separator, self.closing):
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so it could start inside the content before it."
                )

    def header(self, role: str) -> str:
        return (
            self.opening + self._unsafe_in_role.sub(r"\g<0>\\", role) + self.separator
        )

    def escape(self, text: str) -> str:
        if "\\" in text or self.opening in text or self.closing in text:
            return self._unsafe_in_text.sub(r"\g<0>\\", text)
        return text

    def unescape(self, escaped: str) -> str:
        return _ESCAPED.sub(r"\1", escaped)

    def turns(self, conversation: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        *turns, remainder = conversation.split(self.closing)
        if remainder or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError(
                "The text is not a sequence of whole turns in this template."
            )
        fields = (
            turn.removeprefix(self.opening).split(self.separator, 1) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in fields]

    @cached_property
    def _unsafe_in_text(self) -> re.Pattern:
        return _compile_escape_pattern(self.opening, self.closing)

    @cached_property
    def _unsafe_in_role(self) -> re.Pattern:
        return _compile_escape_pattern(self.opening, self.closing, self.separator)


def _compile_escape_pattern(*delimiters: str) -> re.Pattern:
    """Compile a regex that matches backslashes and the first character of each delimiter, including overlaps."""
    return re.compile(
        "|".join(
            [
                r"\\",
                *[
                    f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
                    for delimiter in delimiters
                ],
            ]
        )
    )
