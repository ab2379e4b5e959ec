"""Deleting later copies of repeated runs of lines, with built-in functions only.

Each line becomes an id. A line that occurs once can be part of no repeat, so a document falls into *stretches* of lines
that occur more often. The distinct stretches go into one suffix array (see ``suffix_array``), whose intervals give each
line the longest run from there that also starts earlier in the corpus.

The corpus is ordered by ``doc_id``, null first. Lines end at line feeds and are compared by a 128-bit digest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.documents import doc_join_key, restore_columns, set_aside
from logtriage.llm.suffix_array import longest_earlier_matches, build_suffix_array


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of lines that also starts earlier, in the same document or another, however short.

    The columns are ``doc_id``, ``first_line`` (from 0) and ``n_lines``, then ``source_doc_id`` and ``source_line`` for
    an earlier copy. Runs of one document may overlap, but none lies within another.
    """
    return _find_repeated_runs(docs, with_source=True).selectExpr(
        "doc.doc_id",
        "first_line",
        "n_lines",
        "source.doc.doc_id AS source_doc_id",
        "source.line_no AS source_line",
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1, drop_emptied: bool = False
) -> DataFrame:
    """Every row, its ``text`` without the ``repeated_runs`` that hold more than white space.

    By default every later copy of a non-blank line goes, however short; a caller can spare the runs that fall short of
    ``min_lines`` or ``min_chars``. Blank lines go only with repeated text, and a line's first occurrence stays.
    ``removed_lines`` counts what went and ``removed_runs`` lists it; they replace columns of those names, and all
    others are kept. A null text stays null. A text that loses every line becomes empty, or with ``drop_emptied`` its
    row goes. Repeated rows, equal in id and text, are one document and get the same result; other texts that tie for an
    id are ordered by their hash. An empty text stays, a very long one is read whole, and an empty table gives no rows.
    """
    runs = _find_repeated_runs(docs, with_source=False).filter(
        F.col("n_lines") >= min_lines
    )
    by_doc = runs.groupBy("doc").agg(
        F.expr("sort_array(collect_list(struct(first_line, n_lines))) AS runs")
    )
    run_text = "array_join(slice(lines, r.first_line + 1, r.n_lines), '')"
    to_delete = rf"filter(runs, r -> length({run_text}) >= {min_chars:d} AND {run_text} RLIKE r'\S')"
    between_runs = """flatten(zip_with(
        array_prepend(transform(runs, r -> r.first_line + r.n_lines), 0),
        array_append(runs.first_line, size(lines)),
        (start, stop) -> slice(lines, start + 1, greatest(stop - start, 0))))"""
    cut = (
        set_aside(docs, doc=doc_join_key())
        .join(by_doc, "doc", "left")
        .withColumn("lines", F.split("own_text", "\n"))
        .withColumn("runs", F.coalesce(F.expr(to_delete), F.array()))
        .withColumn("kept", F.expr(between_runs))
    )
    if drop_emptied:
        # A filter would be pushed below the steps above, and then split the text again for every run.
        cut = cut.withColumn(
            "stays", F.expr("explode(if(array_size(kept) = 0, NULL, array(TRUE)))")
        )
    return restore_columns(
        cut,
        text=F.array_join("kept", "\n"),
        removed_lines=F.zeroifnull(F.array_size("lines") - F.array_size("kept")),
        removed_runs=F.col("runs"),
    )


def _find_repeated_runs(docs: DataFrame, with_source: bool) -> DataFrame:
    """``doc``, ``first_line``, ``n_lines`` and, for one more join, ``source``. Equal stretches are sorted only once."""
    stretches = _find_candidate_runs(docs)
    distinct = materialize_as_table(
        stretches.groupBy("line_ids").agg(F.min("place").alias("source"))
    )
    copies = stretches.join(distinct, "line_ids").filter("source < place")
    whole = copies.selectExpr(
        "place.doc",
        "place.line_no AS first_line",
        "size(line_ids) AS n_lines",
        "source",
    )

    # Positions follow the corpus. The appended null uses up the position that must separate two stretches.
    suffixes = materialize_as_table(
        distinct.orderBy("source")
        .selectExpr(
            "source",
            "size(line_ids) AS size",
            "posexplode(array_append(line_ids, NULL)) AS (shift, symbol)",
        )
        .selectExpr(
            "monotonically_increasing_id() AS position",
            "symbol",
            "size - shift AS remaining",
            "struct(source.doc, source.line_no + shift AS line_no) AS place",
        )
    ).filter("remaining > 0")
    matches = longest_earlier_matches(build_suffix_array(suffixes))
    # Of the matches that end at one line, the longest holds the others.
    maximal = matches.groupBy(F.col("position") + F.col("length")).agg(
        F.min("position").alias("position"),
        F.max("length").alias("length"),
        F.min_by("origin", "position").alias("origin"),
    )
    partial = maximal.join(suffixes, "position").selectExpr(
        "place.doc", "place.line_no", "int(length)", "origin"
    )
    if not with_source:
        return whole.drop("source").union(partial.drop("origin"))
    sources = suffixes.selectExpr("position AS origin", "place AS source")
    return whole.union(partial.join(sources, "origin").drop("origin"))


def _find_candidate_runs(docs: DataFrame) -> DataFrame:
    """The ``place`` and the ``line_ids`` of each maximal run of lines that all occur more than once."""
    digests = F.transform(F.split("text", "\n"), lambda line: F.unhex(F.md5(line)))
    digested = materialize_as_table(
        docs.select(doc_join_key().alias("doc"), digests.alias("digests"))
    )
    lines = digested.selectExpr("doc", "posexplode(digests) AS (line_no, digest)")
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize_as_table(
        repeated.selectExpr("digest", "monotonically_increasing_id() AS line_id")
    )
    # The set drops the lines of a repeated row before they are shuffled.
    by_doc = (
        lines.join(line_ids, "digest")
        .groupBy("doc")
        .agg(F.expr("collect_set(struct(line_no, line_id)) AS lines"))
    )
    return materialize_as_table(
        by_doc.selectExpr("doc", "posexplode(sort_array(lines)) AS (number, line)")
        .groupBy("doc", F.expr("line.line_no - number"))
        .agg(F.expr("sort_array(collect_list(line)) AS lines"))
        .selectExpr(
            "struct(doc, lines[0].line_no AS line_no) AS place",
            "lines.line_id AS line_ids",
        )
    )
