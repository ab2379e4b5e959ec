"""Concatenate each attempt's sections into one document, sorted by container number and text (Spark driver first)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.distributed.copies import count_duplicates
from logtriage.distributed.ordered import running
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY

PART_BYTES = 16 * 1024 * 1024

_SECTION_SEPARATOR = "\n\n"


def logs_per_attempt(sections: DataFrame) -> DataFrame:
    """Return each attempt's full ``bundle`` in one row, which must fit in a task. ``bundle_parts`` has no such limit."""
    sorted_sections = F.col("ordered")
    return (
        sections.groupBy(*ATTEMPT_KEY)
        .agg(_collect_sorted_sections().alias("ordered"))
        .select(
            *ATTEMPT_KEY,
            F.size(sorted_sections).cast("bigint").alias("log_count"),
            F.size(F.array_distinct(sorted_sections["container_no"]))
            .cast("bigint")
            .alias("container_count"),
            F.array_join(sorted_sections["log_text"], _SECTION_SEPARATOR).alias(
                "bundle"
            ),
        )
    )


def bundle_parts(sections: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Split each attempt's bundle into parts at section boundaries. Supports attempts of any size.

    A part holds the sections that start in the same byte range of size ``part_bytes``. ``byte_offset`` is its position
    in the bundle; joining the parts in that order with two newlines reconstructs the bundle.
    """

    def copies_before_sql(range_index: str) -> str:
        return f"least(copies, greatest(0, (({range_index}) * {part_bytes} - start + length - 1) DIV length))"

    range_indices_sql = f"explode(sequence(start DIV {part_bytes}, (start + (copies - 1) * length) DIV {part_bytes}))"
    texts = F.transform(
        _collect_sorted_sections("copies"),
        lambda section: F.array_repeat(
            section["log_text"], section["copies"].cast("int")
        ),
    )
    return (
        _compute_section_offsets(sections)
        .withColumn("stretch", F.expr(range_indices_sql))
        .withColumn(
            "byte_offset", F.expr(f"start + {copies_before_sql('stretch')} * length")
        )
        .withColumn(
            "copies",
            F.expr(
                f"{copies_before_sql('stretch + 1')} - {copies_before_sql('stretch')}"
            ),
        )
        .filter("copies > 0")
        .groupBy(*ATTEMPT_KEY, "stretch")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            F.array_join(F.flatten(texts), _SECTION_SEPARATOR).alias("part_text"),
        )
        .drop("stretch")
    )


def _compute_section_offsets(sections: DataFrame) -> DataFrame:
    """Deduplicate sections and add ``copies``, the ``length`` per copy and the first copy's ``start`` in the bundle.

    Container offsets are computed from byte totals alone, so log text is only compared within a container.
    """
    length = F.octet_length("log_text").cast("bigint") + len(_SECTION_SEPARATOR)
    section_counts = materialize_as_table(
        count_duplicates(sections.select(*CONTAINER_KEY, "log_text")).withColumn(
            "length", length
        )
    )
    size_bytes = F.col("length") * F.col("copies")
    container_sizes = section_counts.groupBy(*CONTAINER_KEY).agg(
        F.sum(size_bytes).alias("total")
    )
    end_offsets = running(
        container_sizes,
        ATTEMPT_KEY,
        ["container_no"],
        sums={"container_end": F.col("total")},
    )
    remaining_bytes = F.sum(size_bytes).over(
        Window.partitionBy(*CONTAINER_KEY).orderBy(F.desc("log_text"))
    )
    return section_counts.join(end_offsets, CONTAINER_KEY).withColumn(
        "start", F.col("container_end") - remaining_bytes
    )


def _collect_sorted_sections(*extra_fields: str) -> Column:
    return F.sort_array(
        F.collect_list(F.struct("container_no", "log_text", *extra_fields))
    )
