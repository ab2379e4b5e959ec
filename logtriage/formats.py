"""YARN and Spark log formats: all line patterns, markers and placeholder values in one place.

Numbers and tokens use possessive quantifiers (``++``), so they always consume a whole run of characters. Wildcards are
greedy, so the last id is captured when two lines have been concatenated. A leading wildcard is lazy only if another
wildcard precedes the first field. This captures the same fields faster, and an atomic group prevents backtracking into
it. Every pattern runs in time linear in the line length, however many messages the line contains.
"""

from dataclasses import dataclass

from logtriage.functions.forms import LineForm, MessagePattern, last_pair_pattern

# ASCII whitespace. Java uses a lookup table for explicit character classes, several times faster than negating ``\s``.
BLANKS = r" \t\n\x0B\f\r"
_TOKEN = rf"[^{BLANKS}]++"

# Timestamp formats in ResourceManager and container logs.
RM_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"
LOG_TIME = r"\d\d/\d\d/\d\d \d\d:\d\d:\d\d"

# YARN ids.
_APPLICATION_NUMBERS = r"(?<cluster_ts:bigint>\d++)_(?<app_id:int>\d++)"
_ATTEMPT_NUMBERS = rf"{_APPLICATION_NUMBERS}_(?<attempt:int>\d++)"
APPLICATION_ID = rf"application_{_APPLICATION_NUMBERS}"
ATTEMPT_ID = rf"appattempt_{_ATTEMPT_NUMBERS}"
CONTAINER_ID = (
    rf"container_(?:e(?<epoch:int>\d++)_)?{_ATTEMPT_NUMBERS}_(?<container_no:int>\d++)"
)

# ResourceManager log line patterns.
_TIME = rf"(?<event_time>{RM_TIME})"
_HOST = rf"(?<host>[^:{BLANKS}]++)"
START = LineForm(
    _TIME + last_pair_pattern(ATTEMPT_ID, "from ALLOCATED to LAUNCHED") + ".*",
    cue="ALLOCATED to LAUNCHED",
)
ACTIVATION = LineForm(
    rf"(?>.+?java:activateApplications\(\d++\)\)).+{APPLICATION_ID} from user: (?<user_name>{_TOKEN})"
    rf"(?: activated in queue: (?<queue>{_TOKEN}))?.*",
    cue="java:activateApplications(",
)
ALLOCATION = LineForm(
    r"(?>.+?FiCaSchedulerNode\.java:allocateContainer\(\d++\)\))"
    + last_pair_pattern(CONTAINER_ID, f"host {_HOST}")
    + ".*",
    cue="java:allocateContainer(",
)
END = LineForm(
    _TIME
    + last_pair_pattern(ATTEMPT_ID, f"from FINAL_SAVING to (?<final_state>{_TOKEN})")
    + ".*",
    cue="FINAL_SAVING to ",
)
EXIT = LineForm(
    r"(?>.+?\(RMAppAttemptImpl\.java:rememberTargetTransitionsAndStoreState\(\d++\)\))"
    + last_pair_pattern(ATTEMPT_ID, r"exit status: (?<exit_code:int>-?\d++)\z"),
    cue="java:rememberTargetTransitionsAndStoreState(",
)
RELEASE = LineForm(
    rf"{_TIME}.+Released container {CONTAINER_ID}.*", cue="Released container "
)
NODE_LOSS = LineForm(
    rf"{_TIME}.+Node {_HOST}:\d++ changed from RUNNING to LOST.*", cue="RUNNING to LOST"
)
STATE_CHANGE = LineForm(
    rf"{_TIME}.+{ATTEMPT_ID} State change from (?<from_state>{_TOKEN}) to (?<to_state>{_TOKEN}).*",
    cue="State change from ",
)
ANY_TIMED_LINE = LineForm(rf"{_TIME}.*")
ALLOCATED_MEMORY = r"<memory:(\d++),"
FAILED_STATE = "FAILED"

# Header line of a container's section in an aggregated log.
SECTION_PREFIX = "Container: "
SECTION_HEADER = LineForm(rf".*{CONTAINER_ID} on (?<node>{_TOKEN}).*", cue="container_")

# Container log levels.
PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")
ERROR_LEVELS = ("ERROR", "FATAL")
ALL_LEVELS = ("TRACE", "DEBUG", "INFO", *PROBLEM_LEVELS)

# Spark driver log markers and line patterns.
SUCCESS_PHRASE = "INFO ApplicationMaster: Final app status: SUCCEEDED"
RESULT_TOO_LARGE_PHRASE = "is bigger than spark.driver.maxResultSize"
FINAL_FAILURE = MessagePattern(
    r"(?>.+?INFO ApplicationMaster: Final app status: FAILED)"
    r".+\(reason:(?>.*?(?:(?=: )|\(reason(?=:))): (?<exception>[^:]*+):.+",
    cue="INFO ApplicationMaster: Final app status: FAILED",
)
FAILED_STAGE = LineForm(
    "(?>.+?INFO DAGScheduler:)"
    + last_pair_pattern(
        r"Stage (?<stage:int>\d++) \(", r":(?<stage_line:int>\d++)\) failed in"
    )
    + "(?<stage_message>.*)",
    cue=") failed in",
)
BLAMED_CONTAINER = r".+container_(?:e\d++_)?\d++_\d++_\d++_(\d++).+"
MEMORY_KILL = MessagePattern(
    rf".+WARN YarnAllocator: {CONTAINER_ID} stopped over its memory limit: "
    r"(?<used_mb:int>\d++) MB used of (?<limit_mb:int>\d++) MB.*",
    cue="WARN YarnAllocator: ",
)
LOST_TASK = MessagePattern(
    r".+WARN TaskSetManager: Lost task (?<task:int>\d++)\.\d++ in stage (?<stage:int>\d++)\.\d++ "
    rf"\(TID \d++, (?<host>[^,{BLANKS}]++), executor \d++\).*",
    cue="WARN TaskSetManager: Lost task ",
)

# Log messages that precede a stack trace in Spark's output.
ERROR_MARKERS = {
    "getter": "ERROR Utils: Uncaught exception in thread task-result-getter-",
    "context": "ERROR SparkContext",
    "master": "ERROR ApplicationMaster",
    "executor": "ERROR Executor",
}

# Stack trace patterns, and package prefixes used to classify frames.
FRAME_NAME = rf"(?md)^[ \t\x0B\f]++at ([^({BLANKS}]+)\("
CAUSE_PREFIX = "Caused by: "
CAUSE_TYPE = rf"\n{CAUSE_PREFIX}([^:\n]*+)"
SPARK_PACKAGE = "org.apache.spark"
SCALA_PACKAGE = "scala."

# Exception types that are sufficient to determine a diagnosis.
CLASS_NOT_FOUND = "java.lang.ClassNotFoundException"
ILLEGAL_ARGUMENT = "java.lang.IllegalArgumentException"
INVALID_INPUT = "org.apache.hadoop.mapred.InvalidInputException"

# Report placeholders for values missing from the logs.
UNNAMED_EXCEPTION = "Exception"
UNREADABLE_DRIVER_TRACE = "ErrorDriver"
UNREADABLE_STARTUP_TRACE = "Log incomplete"
MISSING_NUMBER = -1


@dataclass(frozen=True)
class Conventions:
    """Site-specific application naming conventions, used to locate user code in a stack trace.

    ``submission`` must capture ``app_name``. Both frame patterns must capture ``program`` and ``code_line``; a frame
    is user code if its ``program`` equals the attempt's ``app_name``.
    """

    submission: LineForm
    closure_frame: LineForm
    main_frame: LineForm


_SUBMISSION_PHRASE = "INFO SparkContext: Submitted application:"
_PROGRAM_FILE_PATTERN = r"\(\k<program>\.scala:(?<code_line:int>\d++)\)"

# For failure diagnosis, a Spark driver log with none of these markers is equivalent to an empty log.
DRIVER_LOG_MARKERS = (
    _SUBMISSION_PHRASE,
    FINAL_FAILURE.cue,
    FAILED_STAGE.cue,
    RESULT_TOO_LARGE_PHRASE,
    *[marker for name, marker in ERROR_MARKERS.items() if name != "executor"],
)

# Requires a multi-word application name ending in a default-package Scala object with numbered closure classes.
STRICT = Conventions(
    submission=MessagePattern(
        rf".+{_SUBMISSION_PHRASE}.+ (?<app_name>\w++)", cue=_SUBMISSION_PHRASE
    ),
    closure_frame=LineForm(
        rf".+at (?<program>\w++)\$\$anonfun\$\d++\.apply{_PROGRAM_FILE_PATTERN}",
        cue="$anonfun$",
    ),
    main_frame=LineForm(
        rf".+at (?<program>\w++)\$\.main{_PROGRAM_FILE_PATTERN}", cue="$.main("
    ),
)

# Also accepts single-word names, package-qualified objects and the closure names used by newer Scala versions.
_QUALIFIED_FRAME_PREFIX = r".+at (?:[\w.]+\.)?(?<program>\w++)"
RELAXED = Conventions(
    submission=MessagePattern(
        rf".+{_SUBMISSION_PHRASE}.* (?<app_name>\w++)", cue=_SUBMISSION_PHRASE
    ),
    closure_frame=LineForm(
        rf"{_QUALIFIED_FRAME_PREFIX}\$(?:\$anonfun\$\d++\.apply|\.\$anonfun\$main\$\d++){_PROGRAM_FILE_PATTERN}",
        cue="$anonfun$",
    ),
    main_frame=LineForm(
        rf"{_QUALIFIED_FRAME_PREFIX}\$\.main{_PROGRAM_FILE_PATTERN}", cue="$.main("
    ),
)
