"""Parse an aggregated log file into sections, one per container and upload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage.formats import LOG_TIME, SECTION_PREFIX
from logtriage.functions.forms import sql_string, strip_carriage_returns


def split_sections(content_col: str) -> Column:
    """The text without carriage returns, cut before every line that opens a section."""
    return F.split(
        strip_carriage_returns(F.col(content_col)), rf"\n(?={SECTION_PREFIX})"
    )


def header_line(section_col: str) -> Column:
    return strip_carriage_returns(F.substring_index(section_col, "\n", 1))


def section_text(section_col: str) -> Column:
    """Return the section text without its prefix or trailing newlines."""
    return F.rtrim(strip_section_prefix(section_col), F.lit("\n"))


def strip_section_prefix(section_col: str) -> Column:
    text = F.col(section_col)
    return F.when(
        text.startswith(SECTION_PREFIX), F.substr(text, F.lit(len(SECTION_PREFIX) + 1))
    ).otherwise(text)


def parse_node_host(node_col: str) -> Column:
    """Extract the host from a header's ``<host>_<port>`` node ID."""
    return F.regexp_replace(node_col, r"_\d++\z", "")


def timed_lines(log_col: str) -> Column:
    """Count the lines that start with the log timestamp pattern."""
    timestamp_regex = sql_string(rf"\A{LOG_TIME}")
    return F.expr(
        rf"size(filter(split({log_col}, '\n'), line -> line RLIKE {timestamp_regex}))"
    )
