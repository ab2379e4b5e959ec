"""Extract the literal substrings that every match of a regular expression must contain.

Patterns use Java syntax, as in ``rlike``. The analysis is conservative: it may omit required literals but never adds
optional ones, and it returns no requirements if a pattern uses unsupported syntax.
"""

import re
from collections.abc import Iterator

#: An OR of alternatives, each of which is an AND of literal substrings and nested requirements.
LiteralRequirement = list[list["str | Need"]]

_QUOTED = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_TOKEN = re.compile(
    r"""(?P<bar>\|)
      | (?P<flags>\(\?[ismd-]*\))
      | (?P<look>\(\?<?[=!])
      | (?P<group>\((?:\?>|\?[ismd-]*:|\?<[A-Za-z][A-Za-z0-9]*>|(?!\?)))
      | (?: (?P<close>\))
          | (?P<wild>[.^$] | \\[AbBdDGhHRsSvVwWXzZtnrfae] | \\[pP]\{[\w=]+\} | \[\^?+(?:[^\[\]\\]|\\[^c])+\])
          | (?P<plain>\\[^A-Za-z0-9] | [^\\\[({*+?])
        ) (?P<repeat>(?:[*?+]|\{[0-9]+(?:,[0-9]*)?\})[?+]?)?
      | (?P<unknown>.)""",
    re.VERBOSE | re.DOTALL,
)
_OPTIONAL_QUANTIFIER = re.compile(r"[*?]|\{0+[,}]")


class _UnsupportedSyntaxError(Exception):
    pass


def extract_required_literals(pattern: str) -> LiteralRequirement:
    """Return the literals that every match of ``pattern`` must contain, ignoring ASCII case.

    For example, ``.*(lost|gone) node[0-9]`` yields ``[[[["lost"], ["gone"]], " node"]]``.
    """
    unquoted = _QUOTED.sub(
        lambda match: match[0] if match[1] is None else re.escape(match[1]), pattern
    )
    try:
        return _parse_alternatives(_TOKEN.finditer(unquoted), in_group=False)[0]
    except _UnsupportedSyntaxError:
        return [[]]


def _parse_alternatives(
    tokens: Iterator[re.Match], in_group: bool
) -> tuple[LiteralRequirement, bool]:
    """Parse to the end of the current group or pattern. Return its requirements and whether the group is optional."""
    alternatives, is_optional = [[""]], False
    for token in tokens:
        terms, is_optional = alternatives[-1], bool(
            _OPTIONAL_QUANTIFIER.match(token["repeat"] or "")
        )
        if token["unknown"] or (token["close"] and not in_group):
            raise _UnsupportedSyntaxError
        if token["close"]:
            break
        if token["bar"]:
            alternatives.append([""])
        elif token["look"] or token["group"]:
            nested, nested_is_optional = _parse_alternatives(tokens, in_group=True)
            terms += [""] if token["look"] or nested_is_optional else [nested, ""]
        else:
            if token["plain"] and not is_optional:
                terms[-1] += token["plain"][-1]
            if token["wild"] or token["repeat"]:
                terms.append("")
    else:
        if in_group:
            raise _UnsupportedSyntaxError
    return [[term for term in terms if term] for terms in alternatives], is_optional
