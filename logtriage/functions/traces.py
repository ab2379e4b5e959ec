"""Extract stack traces from logs and parse their exceptions, causes and frames."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.formats import STRICT, Conventions
from logtriage.functions.forms import LineForm, sql_string


def extract_error_block(log_col: str, marker: str) -> Column:
    """Return the text after the first ``marker``, up to the next marker or log timestamp; null if not found."""
    after_marker = f"split({log_col}, {sql_string(re.escape(marker))}, 3)[1]"
    before_next_entry = f"split({after_marker}, {sql_string(formats.LOG_TIME)}, 2)[0]"
    return F.expr(
        rf"if(contains({log_col}, {sql_string(marker)}), trim(TRAILING '\n' FROM {before_next_entry}), NULL)"
    )


def substring_after_marker(text_col: str, marker: str) -> Column:
    """Return all text after the first ``marker``, or null if the marker is not found."""
    return F.when(
        F.contains(text_col, F.lit(marker)),
        F.get(F.split(text_col, re.escape(marker), 2), 1),
    )


def truncate_at_block_end(text_col: str, marker: str) -> Column:
    """Truncate an open error block's text at the next ``marker`` or log timestamp, keeping trailing newlines."""
    return F.substring_index(
        F.get(F.split(text_col, formats.LOG_TIME, 2), 0), marker, 1
    )


def error_type(block_col: str) -> Column:
    """Return the block's second line up to its first colon, or null if the block was truncated before that line."""
    return F.expr(rf"substring_index(get(split({block_col}, '\n', 3), 1), ':', 1)")


def extract_cause_types(block_col: str) -> Column:
    """Extract the exception types from a complete block's ``Caused by`` lines, outermost first."""
    from_second_line = F.get(F.split(block_col, "\n", 2), 1)
    return F.regexp_extract_all(from_second_line, F.lit(formats.CAUSE_TYPE))


def extract_frame_names(block_col: str) -> Column:
    """Extract the class and method name of each stack frame, from top to bottom."""
    return F.regexp_extract_all(block_col, F.lit(formats.FRAME_NAME))


def extract_program_frames(block_col: str, conventions: Conventions = STRICT) -> Column:
    """Extract user code stack frames: closures first, then main methods, each from top to bottom.

    Each frame is a struct of ``program``, ``frame_kind``, ``code_line`` and ``origin``. Executor logs do not identify
    their program, so this compact array replaces the full block until the row is joined to its Spark driver's row.
    """
    closures = _frames(block_col, "closure", conventions.closure_frame)
    return F.concat(closures, _frames(block_col, "main", conventions.main_frame))


def find_user_frame(frames_col: str, app_name_col: str) -> Column:
    """Return the first frame from ``extract_program_frames`` that belongs to the given application, or null."""
    return F.expr(
        f"get(filter({frames_col}, frame -> frame.program = {app_name_col}), 0)"
    )


def origin_sql(callee: str) -> str:
    """Build SQL that classifies a frame's callee (the preceding line) as Spark, Scala or unknown code."""
    return f"""CASE WHEN contains({callee}, '{formats.SPARK_PACKAGE}') THEN 'spark'
                    WHEN contains({callee}, '{formats.SCALA_PACKAGE}') THEN 'scala' ELSE 'unknown' END"""


def _frames(block_col: str, kind: str, frame_pattern: LineForm) -> Column:
    """Parse matching stack frames. ``origin`` depends on the callee, so each line is paired with the previous one."""
    lines = rf"split({block_col}, '\n')"
    pair = rf"if(contains(line, {sql_string(frame_pattern.cue)}), concat(above, '\n', line), NULL)"
    line_pairs = (
        f"zip_with(concat(array(''), {lines}), {lines}, (above, line) -> {pair})"
    )
    pair_pattern = LineForm(
        rf"(?<callee>[^\n]*+)\n(?:{frame_pattern.pattern})", frame_pattern.cue
    )
    return F.expr(f"""transform({pair_pattern.read_sql(line_pairs)}, frame -> struct(
            frame.program AS program,
            '{kind}' AS frame_kind,
            frame.code_line AS code_line,
            {origin_sql('frame.callee')} AS origin))""")
