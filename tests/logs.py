"""Builders for test log text. All lines, names and hosts are synthetic."""

from datetime import datetime, timedelta
from typing import NamedTuple

CLUSTER_TIMESTAMP = 1700000000000
NOON = datetime(2025, 3, 10, 12)

CLASS_NOT_FOUND = "java.lang.ClassNotFoundException"
ILLEGAL_ARGUMENT = "java.lang.IllegalArgumentException"
INVALID_INPUT = "org.apache.hadoop.mapred.InvalidInputException"
OUT_OF_MEMORY = "java.lang.OutOfMemoryError"
SPARK_EXCEPTION = "org.apache.spark.SparkException"

RESULT_GETTER_ERROR = "ERROR Utils: Uncaught exception in thread task-result-getter-0"
SPARK_CONTEXT_ERROR = "ERROR SparkContext: Error initializing SparkContext."
APP_MASTER_ERROR = "ERROR ApplicationMaster: User class threw exception"
EXECUTOR_ERROR = "ERROR Executor: Exception in task 0.0 in stage 2.0 (TID 7)"

SPARK_FRAME = "org.apache.spark.rdd.RDD.collect(RDD.scala:989)"
SCALA_FRAME = "scala.collection.immutable.List.map(List.scala:273)"
JDK_FRAME = "java.util.Arrays.copyOf(Arrays.java:3332)"
MAIN_FRAME = "Job1$.main(Job1.scala:21)"
CLOSURE_FRAME = "Job1$$anonfun$1.apply(Job1.scala:33)"

MAX_RESULT_SIZE_MESSAGE = (
    "Total size of results (2.0 GB) is bigger than spark.driver.maxResultSize (1.0 GB)"
)


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def format_rm_time(time: datetime | str) -> str:
    return (
        time
        if isinstance(time, str)
        else f"{time:%Y-%m-%d %H:%M:%S},{time.microsecond // 1000:03}"
    )


class Attempt(NamedTuple):
    """A YARN application attempt, with builders for its ResourceManager and container log lines."""

    app: int = 1
    number: int = 1
    cluster: int = CLUSTER_TIMESTAMP
    epoch: str = "e02_"

    @property
    def key(self) -> tuple[int, int, int]:
        return self.cluster, self.app, self.number

    @property
    def id(self) -> str:
        return f"appattempt_{self.cluster}_{self.app:04}_{self.number:06}"

    def container(self, container_no: int) -> str:
        return f"container_{self.epoch}{self.cluster}_{self.app:04}_{self.number:02}_{container_no:06}"

    def activation(self, user: str = "ana", time=NOON, queue: str = "default") -> str:
        return (
            f"{format_rm_time(time)} INFO  capacity.LeafQueue (LeafQueue.java:activateApplications(77)) - "
            f"Application application_{self.cluster}_{self.app:04} from user: {user} activated in queue: {queue}"
        )

    def allocation(
        self,
        container_no: int = 1,
        host: str = "n1.example.org",
        time=NOON,
        memory=1024,
    ) -> str:
        return (
            f"{format_rm_time(time)} INFO  fica.FiCaSchedulerNode (FiCaSchedulerNode.java:allocateContainer(42)) - Assigned "
            f"container {self.container(container_no)} of capacity <memory:{memory}, vCores:1> on host {host}:45454"
        )

    def release(self, container_no: int, time=NOON) -> str:
        return f"{format_rm_time(time)} INFO  fica.FiCaSchedulerNode - Released container {self.container(container_no)}"

    def change(self, old_state: str, new_state: str, time=NOON) -> str:
        return f"{format_rm_time(time)} INFO  attempt.RMAppAttemptImpl - {self.id} State change from {old_state} to {new_state}"

    def start(self, time=NOON) -> str:
        return self.change("ALLOCATED", "LAUNCHED", time)

    def end(self, state: str = "FAILED", time=at(minutes=1)) -> str:
        return self.change("FINAL_SAVING", state, time)

    def exit(self, exit_code: int = 15, time=at(minutes=1)) -> str:
        return (
            f"{format_rm_time(time)} INFO  attempt.RMAppAttemptImpl "
            "(RMAppAttemptImpl.java:rememberTargetTransitionsAndStoreState(9)) - "
            f"Updating application attempt {self.id} with final state: X, and exit status: {exit_code}"
        )

    def events(
        self, state="FAILED", exit_code=15, user="ana", start=NOON, end=at(minutes=1)
    ) -> list[str]:
        """Return the five ResourceManager log lines required by the report."""
        launch_lines = [
            self.activation(user, start),
            self.allocation(time=start),
            self.start(start),
        ]
        return [*launch_lines, self.exit(exit_code, end), self.end(state, end)]

    def successful_events(self, **kwargs) -> list[str]:
        return self.events("FINISHING", 0, **kwargs)

    def log_text(self, container_no: int, *lines: str) -> str:
        return self.section(container_no, *lines).removeprefix("Container: ")

    def section(self, container_no: int, *lines: str) -> str:
        header = f"Container: {self.container(container_no)} on n1.example.org_45454"
        return "\n".join([header, "LogType:stderr", *lines])

    def blame(self, container_no: int) -> str:
        return f"Container marked as failed: {self.container(container_no)} on host n1.example.org"


def node_loss(host: str, time=NOON) -> str:
    return f"{format_rm_time(time)} INFO  rmnode.RMNodeImpl - Node {host}:45454 changed from RUNNING to LOST"


def entry(text: str, time: datetime | str = NOON) -> str:
    return (
        f"{time if isinstance(time, str) else format(time, '%y/%m/%d %H:%M:%S')} {text}"
    )


def app_name_entry(name: str = "Nightly Job1") -> str:
    return entry(f"INFO SparkContext: Submitted application: {name}")


def success() -> str:
    return entry("INFO ApplicationMaster: Final app status: SUCCEEDED, exitCode: 0")


def failure(exception: str, message: str = ": boom") -> str:
    reason = f"User class threw exception: {exception}{message}"
    return entry(
        f"INFO ApplicationMaster: Final app status: FAILED, exitCode: 15, (reason: {reason})"
    )


def stage_failure_entry(
    message: str = "Job aborted", stage: int = 2, line: int = 40
) -> str:
    call_site = f"collect at Job1.scala:{line}"
    return entry(
        f"INFO DAGScheduler: ResultStage {stage} ({call_site}) failed in 1.5 s due to {message}"
    )


def make_stack_trace(marker: str, exception: str, *frames: str, time=NOON) -> str:
    return "\n".join(
        [
            entry(marker, time),
            f"{exception}: boom",
            *[f"\tat {frame}" for frame in frames],
        ]
    )
