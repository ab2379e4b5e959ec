"""Source tables in a data directory and the derived DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logtriage.distributed.branches import run_in_parallel
from logtriage.operators import containers, diagnosis, events, history, labels, rules
from logtriage.sources.tables import read_table


class Inputs:
    """Query inputs, built lazily and memoized so that a query parses each log only once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def both(self, rm_attr: str, container_attr: str) -> list[DataFrame]:
        """Evaluate the named ResourceManager log property and container log property in parallel."""
        return run_in_parallel(
            self._spark,
            lambda: getattr(self, rm_attr),
            lambda: getattr(self, container_attr),
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("rm_log")

    @cached_property
    def records(self) -> DataFrame:
        return self.table("container_records")

    @cached_property
    def dumps(self) -> DataFrame:
        return self.table("log_dumps")

    @cached_property
    def events(self) -> DataFrame:
        return events.rm_events(self.lines)

    @cached_property
    def history(self) -> DataFrame:
        return history.attempt_history(self.events)

    @cached_property
    def placements(self) -> DataFrame:
        return history.container_placements(
            events.rm_events(self.lines, history.PLACEMENT_FORMATS)
        )

    @cached_property
    def sections(self) -> DataFrame:
        return containers.parse_container_sections(self.records)

    @cached_property
    def clues(self) -> DataFrame:
        return diagnosis.extract_container_signals(self.sections)

    @cached_property
    def verdicts_with_evidence(self) -> DataFrame:
        return diagnosis.diagnose_from_signals(self.clues)

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.verdicts_with_evidence.select(*diagnosis.DIAGNOSIS_COLUMNS)

    @cached_property
    def blamed(self) -> DataFrame:
        return diagnosis.filter_by_rules(
            self.verdicts_with_evidence, rules.EXECUTOR_RULES
        )

    @cached_property
    def labels(self) -> DataFrame:
        return labels.attempt_labels(self.table("triage_labels"))


class ClusterInputs(Inputs):
    """Inputs for container lifecycle queries, which also parse container releases and node losses in the same pass."""

    @cached_property
    def events(self) -> DataFrame:
        return history.cluster_events(self.lines)

    @cached_property
    def placements(self) -> DataFrame:
        return history.container_placements(self.events)

    @cached_property
    def spans(self) -> DataFrame:
        return history.container_spans(self.events, self.history)
