"""Extract typed fields from log lines that fully match a regular expression.

``regexp_extract`` evaluates the regex once per field. A ``LineForm`` evaluates it once per line: it rewrites the line
as its captured fields, delimited by carriage returns, and splits the result. Input lines must therefore contain no
carriage returns; use ``strip_carriage_returns`` to remove them.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"\(\?<([a-z_]+)(?::(int|bigint))?>")
_SEPARATOR = "\r"


def strip_carriage_returns(text: Column) -> Column:
    """Remove carriage returns. They are rare, and checking first is several times cheaper than a no-op replace."""
    return F.when(text.contains("\r"), F.replace(text, F.lit("\r"))).otherwise(text)


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression at both ends and enable DOTALL mode."""
    return rf"(?s)\A(?:{pattern})\z"


def last_pair_pattern(first: str, second: str) -> str:
    """Build a linear-time equivalent of ``.+{first}.+{second}``. ``second`` must not be able to start inside ``first``.

    The naive pattern scans to the end of the line from every occurrence of ``first``. Occurrences are tried right to
    left, so each scan can stop at the next occurrence, which has already failed to match.
    """
    next_first = _FIELD.sub("(?:", first)
    next_second = _FIELD.sub("(?:", second)
    return rf".+{first}(?=(?>.+?(?:(?={next_second})|{next_first})){next_second}).+{second}"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("\r", "\\r")
        .replace("${", "$\\{")
    )
    return f"'{escaped}'"


@dataclass(frozen=True)
class LineForm:
    """A regex-based parser for one type of log line.

    ``pattern`` is a Java regular expression that must match the whole line. ``(?<name>...)`` declares a string field,
    and ``(?<name:int>...)`` or ``(?<name:bigint>...)`` a numeric field; all other groups must be non-capturing. A line
    does not match if a numeric field overflows its type. ``cue`` is a literal substring of every matching line, used
    to prefilter lines before the regex is evaluated.
    """

    pattern: str
    cue: str = ""

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of field name to data type, in capture group order."""
        return {
            name: data_type or "string"
            for name, data_type in _FIELD.findall(self.pattern)
        }

    def with_text(self) -> "LineForm":
        """Return a copy that also captures the whole line as ``line_text``."""
        return LineForm(f"(?<line_text>{self.pattern})", self.cue)

    def all_in(self, log_col: str) -> Column:
        """Parse all matching lines of a multi-line string into an array of structs; empty or null if none match."""
        lines = rf"split({log_col}, '\n')"
        return F.expr(f"if({self.cue_sql(log_col)}, {self.read_sql(lines)}, NULL)")

    def first_in(self, log_col: str) -> Column:
        """Return the fields of the first matching line in a multi-line string, or null."""
        return F.get(self.all_in(log_col), 0)

    def fits(self, line: str) -> Column:
        """Return whether a single line matches; false for null."""
        is_match = f"exists(array({self.capture_sql(line, self.fields)}), parts -> {_match_condition_sql('parts', self.fields)})"
        return F.expr(f"if({self.cue_sql(line)}, {is_match}, FALSE)")

    def read_sql(self, lines: str) -> str:
        """Build SQL that parses the matching elements of the SQL array ``lines`` into structs, preserving order."""
        candidates = f"filter({lines}, line -> {self.cue_sql('line')})"
        captures = (
            f"transform({candidates}, line -> {self.capture_sql('line', self.fields)})"
        )
        casts = ", ".join(_cast_fields_sql("parts", self.fields))
        return f"transform(filter({captures}, parts -> {_match_condition_sql('parts', self.fields)}), parts -> struct({casts}))"

    def cue_sql(self, text: str) -> str:
        """Build the SQL prefilter that checks whether ``text`` contains ``cue``."""
        return f"contains({text}, {sql_string(self.cue)})"

    def capture_sql(
        self, line: str, field_names: Iterable[str], label: str = ""
    ) -> str:
        """Build SQL returning ``[label, field, ...]`` on a match, else ``[line]``. Undeclared fields are empty."""
        # Java does not allow underscores in capture group names.
        regex = _FIELD.sub(
            lambda match: f"(?<{match[1].replace('_', '')}>", self.pattern
        )
        group_refs = {
            name: f"${index}" for index, name in enumerate(self.fields, start=1)
        }
        replacement = _SEPARATOR.join(
            [label, *[group_refs.get(name, "") for name in field_names]]
        )
        delimited = f"regexp_replace({line}, {sql_string(anchor_pattern(regex))}, {sql_string(replacement)})"
        return f"split({delimited}, {sql_string(_SEPARATOR)})"


class MessagePattern(LineForm):
    """A pattern that starts with ``.+`` followed by ``cue``, for messages with an arbitrary timestamp or prefix.

    The prefix is irrelevant, so a long log is searched directly for ``cue`` instead of being split into lines.
    """

    def all_in(self, log_col: str) -> Column:
        literal = re.escape(self.cue)
        message_regex = sql_string(rf"(?d){literal}(?<=.{literal}).*")
        return F.expr(
            self.read_sql(
                f"transform(regexp_extract_all({log_col}, {message_regex}, 0), rest -> ' ' || rest)"
            )
        )


def extract_by_patterns(
    df: DataFrame,
    line: Column,
    patterns: Mapping[str, LineForm],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match ``line`` against all patterns in a single pass, returning one row per input row and matching pattern.

    The result has the ``keep`` columns, the pattern name as ``kind`` and the fields of all patterns, null where unset.
    Filters on the fields stay above the ``explode``, so predicate pushdown never duplicates a regex evaluation.
    """
    fields = {
        name: data_type
        for pattern in patterns.values()
        for name, data_type in pattern.fields.items()
    }
    captures = [
        f"if({pattern.cue_sql('_line')}, {pattern.capture_sql('_line', fields, kind)}, NULL)"
        for kind, pattern in patterns.items()
    ]
    return (
        df.withColumn("_line", line)
        .selectExpr(*keep, f"explode(array({', '.join(captures)})) AS _parts")
        .filter(_match_condition_sql("_parts", fields))
        .selectExpr(
            *keep,
            "get(_parts, 0) AS kind",
            *_cast_fields_sql("_parts", fields, empty_is_null=True),
        )
    )


def extract(
    df: DataFrame, line: Column, pattern: LineForm, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the extracted fields for each row whose ``line`` matches ``pattern``."""
    return extract_by_patterns(df, line, {"": pattern}, keep).drop("kind")


def _match_condition_sql(parts: str, fields: Mapping[str, str]) -> str:
    cast_checks = [
        f"(get({parts}, {position}) = '' OR try_cast(get({parts}, {position}) AS {data_type}) IS NOT NULL)"
        for position, data_type in enumerate(fields.values(), start=1)
        if data_type != "string"
    ]
    return " AND ".join([f"size({parts}) > 1", *cast_checks])


def _cast_fields_sql(
    parts: str, fields: Mapping[str, str], empty_is_null: bool = False
) -> list[str]:
    columns = []
    for position, (name, data_type) in enumerate(fields.items(), start=1):
        value = f"get({parts}, {position})"
        if empty_is_null or data_type != "string":
            value = f"if({value} = '', NULL, try_cast({value} AS {data_type}))"
        columns.append(f"{value} AS {name}")
    return columns
