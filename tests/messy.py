"""Generate test data for a small synthetic cluster with a high rate of edge cases.

Low-cardinality hosts, users and timestamps produce many ties and gaps of exactly 1, 30 or 60 minutes. The timestamps
span a daylight saving time transition. A sizable fraction of the text is deliberately corrupted.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from tests import logs
from tests.logs import Attempt, entry

OVERSIZED_INT = 7351984620000001
HOSTS = ["n1.example.org", "N1.example.org", "n-2", "a.b.c.d.e"]
NODES = [
    (HOSTS[0], "/r1", 4096),
    (HOSTS[2], None, 0),
    (HOSTS[3], "/r2", None),
    ("idle", "/r2", 1),
]
USERS = ["ana", "ana", "Ana", "bjørn.k-x"]
CONTAINERS = [1, 2, 2, 3, 3, 10, OVERSIZED_INT]
MEMORY = [1024, 2048, "lots", OVERSIZED_INT]
FINAL_STATES = ["FAILED", "KILLED", "FINISHING", "FINISHING"]
EXIT_CODES = [0, 0, 0, 0, 15, -1000, -(2**31), OVERSIZED_INT]
APP_NAMES = ["Nightly Job1", "a b Job1", "Nightly Job2", "Job1", "x Job-1"]
EXCEPTIONS = [
    logs.CLASS_NOT_FOUND,
    logs.ILLEGAL_ARGUMENT,
    logs.INVALID_INPUT,
    "",
    *[logs.OUT_OF_MEMORY, "größe.E"] * 2,
]
NOISE_MESSAGES = [
    "INFO A: done 1",
    "INFO B2: ",
    "INFO C:",
    "WARN D: late  by 3ms",
    "FATAL E: a: b",
    "NOTE F: x",
    "ERROR G: 7",
]
OUTPUT_LINES = ["", "| Container: crate |", "x 25/03/30 01:00:00 INFO A: in mid-line"]
LIBRARY_FRAMES = [logs.SPARK_FRAME, logs.SCALA_FRAME, logs.JDK_FRAME]
USER_FRAMES = [
    *[logs.MAIN_FRAME, logs.CLOSURE_FRAME] * 3,
    "Job2$.main(Job2.scala:5)",
    "Job1$.main(Job2.scala:6)",
    "com.example.Job1$.main(Job1.scala:7)",
    "Job1$.$anonfun$main$2(Job1.scala:8)",
    f"Job1$$anonfun$4.apply(Job1.scala:{OVERSIZED_INT})",
]
SPECIAL_CHARACTERS = "\r \t\f\n:🙂\N{LINE SEPARATOR}\N{NEXT LINE}\N{NO-BREAK SPACE}\N{ARABIC-INDIC DIGIT THREE}"
SEARCH_PHRASES = [
    None,
    "",
    "boom",
    "boom",
    "Boom",
    "$$anonfun$",
    "größe",
    "Job1$.main(",
    ".*",
    "stderr\n25",
    "0%_",
    "'\\E",
]
RANGE_BOUNDS = [
    None,
    -5,
    0,
    1,
    3,
    7,
    15,
    16,
    17,
    300,
    70_000,
    2**31 - 1,
    2**63 - 1,
    -(2**63),
]
ARRIVAL_DAYS = [datetime(2025, 3, 11), datetime(2025, 3, 12), datetime(2025, 3, 20, 15)]


class MessyCluster:
    def __init__(self, seed: int, applications: int):
        self._random = Random(seed)
        self._attempts = [
            Attempt(app, attempt_no, cluster, self._pick("", "e02_", "e117_"))
            for cluster in (logs.CLUSTER_TIMESTAMP, 9)
            for app in [*range(applications // 2), 70_000, 2**31 - 1]
            for attempt_no in self._pick([1], [1, 2], [1, 2, 3], [1, 3], [100, 101])
        ]

    def tables(self) -> dict[str, list[tuple]]:
        pick = self._pick
        lines = [line for attempt in self._attempts for line in self._rm_lines(attempt)]
        lines += [logs.node_loss(pick(*HOSTS, "idle"), self._time()) for _ in range(25)]
        lines += [
            None,
            "",
            " \t",
            "\r",
            f"{logs.format_rm_time(self._time())} ERROR ipc.Server - Call broke off",
        ]
        records = [
            record for attempt in self._attempts for record in self._records(attempt)
        ]
        records += [
            None,
            "",
            "\r\n",
            "Fetching logs",
            entry(f"INFO A: Placing {Attempt(3).container(9)} on host x"),
        ]
        dumps = [
            "\n".join([pick("", "Fetching logs"), *self._records(attempt)])
            for attempt in self._attempts[::3]
        ]
        dumps += [None, ""]
        return {
            "rm_log": self._delivered([self._damaged(line, lines) for line in lines]),
            "container_records": self._delivered(
                [self._damaged(record, records) for record in records]
            ),
            "log_dumps": [
                (n, "dump", logs.NOON, self._damaged(dump, dumps))
                for n, dump in enumerate(dumps)
            ],
            "report_requests": [
                (n, logs.NOON, pick(*RANGE_BOUNDS), pick(*RANGE_BOUNDS))
                for n in range(40)
            ],
            "triage_labels": [self._label(n) for n in range(len(self._attempts))],
            "cluster_nodes": NODES,
            "known_issues": [
                (n, None, phrase) for n, phrase in enumerate(SEARCH_PHRASES)
            ],
        }

    def _rm_lines(self, attempt: Attempt) -> list[str]:
        repeat = self._about
        pick = self._pick
        valid_time = self._time
        fuzzed_time = self._rm_time
        return [
            *repeat(
                1,
                lambda: attempt.activation(
                    pick(*USERS), valid_time(), pick("a", "b", "")
                ),
            ),
            *repeat(1, lambda: attempt.start(fuzzed_time())),
            *repeat(1, lambda: attempt.end(pick(*FINAL_STATES), fuzzed_time())),
            *repeat(1, lambda: attempt.exit(pick(*EXIT_CODES), valid_time())),
            *repeat(
                4,
                lambda: attempt.allocation(
                    pick(*CONTAINERS), pick(*HOSTS), fuzzed_time(), pick(*MEMORY)
                ),
            ),
            *repeat(4, lambda: attempt.release(pick(*CONTAINERS), fuzzed_time())),
            *repeat(
                4,
                lambda: attempt.change(
                    pick("RUNNING", "LAUNCHED", "NEW"),
                    pick("RUNNING", "NEW"),
                    valid_time(3),
                ),
            ),
        ]

    def _records(self, attempt: Attempt) -> list[str]:
        records = [
            *self._about(
                1,
                lambda: attempt.section(
                    1, *self._shuffled(self._driver_entries(attempt))
                ),
            ),
            *self._about(
                1, lambda: attempt.section(2, *self._shuffled(self._executor_entries()))
            ),
            *self._about(
                1, lambda: attempt.section(3, *self._shuffled(self._executor_entries()))
            ),
        ]
        return [record + self._pick("", "\n", "\n\n") for record in records]

    def _driver_entries(self, attempt: Attempt) -> list[str]:
        repeat, pick = self._about, self._pick
        failure_reasons = [
            *[attempt.blame(2), attempt.blame(3)] * 2,
            attempt.blame(pick(1, 9, OVERSIZED_INT)),
            f"{attempt.blame(3)} then {attempt.container(2)}",
            logs.MAX_RESULT_SIZE_MESSAGE,
            "Job aborted",
        ]
        lost_task = "WARN TaskSetManager: Lost task {}.0 in stage {}.1 (TID 4, {}, executor 2): gone"
        memory_kill = (
            "WARN YarnAllocator: {} stopped over its memory limit: {} MB used of {} MB"
        )
        return [
            *repeat(1, lambda: logs.app_name_entry(pick(*APP_NAMES))),
            *repeat(0.3, logs.success),
            *repeat(
                0.8,
                lambda: logs.failure(pick(*EXCEPTIONS), pick(": boom", ": a: b", "")),
            ),
            *repeat(
                0.8,
                lambda: logs.stage_failure_entry(
                    pick(*failure_reasons), pick(0, 2, 2, 5, OVERSIZED_INT)
                ),
            ),
            *repeat(0.15, lambda: self._trace(logs.RESULT_GETTER_ERROR)),
            *repeat(0.4, lambda: self._trace(logs.SPARK_CONTEXT_ERROR)),
            *repeat(0.9, lambda: self._trace(logs.APP_MASTER_ERROR)),
            *repeat(
                2,
                lambda: entry(
                    lost_task.format(
                        pick(1, 2, OVERSIZED_INT), pick(0, 1), pick(*HOSTS)
                    )
                ),
            ),
            *repeat(
                2,
                lambda: entry(
                    memory_kill.format(
                        attempt.container(pick(2, 3)), pick(9, 10, 11), pick(4, 8)
                    )
                ),
            ),
        ]

    def _executor_entries(self) -> list[str]:
        repeat, pick = self._about, self._pick
        return [
            *repeat(0.9, lambda: self._trace(logs.EXECUTOR_ERROR)),
            *repeat(
                3,
                lambda: entry(
                    pick(*NOISE_MESSAGES),
                    pick(self._time(), self._time(), "25/02/30 01:00:00"),
                ),
            ),
            *repeat(1, lambda: pick(*OUTPUT_LINES)),
        ]

    def _trace(self, marker: str) -> str:
        repeat, pick = self._about, self._pick
        first_step = self._random.randrange(8)
        frames = [
            *repeat(2, lambda: f"{pick(*LIBRARY_FRAMES)}\n\tat {pick(*USER_FRAMES)}"),
            *[
                f"lib.Step{step}.run(Step.java:1)"
                for step in range(first_step, first_step + pick(0, 6, 7, 8))
            ],
        ]
        causes = repeat(1, lambda: f"Caused by: {pick(*EXCEPTIONS)}{pick('', ': x')}")
        full_trace = "\n".join(
            [
                logs.make_stack_trace(
                    marker, pick(*EXCEPTIONS), *frames, time=self._time()
                ),
                *causes,
            ]
        )
        return pick(
            *[full_trace] * 5,
            entry(marker),
            f"{entry(marker)} at {logs.MAIN_FRAME}\nCaused by: first.Line",
        )

    def _label(self, label_id: int) -> tuple:
        valid_id = self._pick(*self._attempts).id
        fuzzed_id = self._pick(
            *[valid_id] * 8,
            valid_id.upper(),
            f"{valid_id} ",
            f"{valid_id}\n",
            f"{valid_id}\r",
            None,
        )
        return (
            label_id,
            fuzzed_id,
            self._pick(None, 0, 10, *range(1, 10)),
            self._pick(None, self._time(2)),
        )

    def _damaged(self, text: str | None, other_texts: list) -> str | None:
        if not text or self._random.random() > 0.12:
            return text
        offset = self._pick(
            0,
            len(text),
            self._random.randrange(len(text)),
            self._random.randrange(len(text)),
        )
        return self._pick(
            text[:offset],
            text[:offset] + (self._pick(*other_texts) or ""),
            text[:offset] + self._pick(*SPECIAL_CHARACTERS) + text[offset:],
            text[:offset] + self._pick(*SPECIAL_CHARACTERS) + text[offset:],
            text.replace("\n", "\r\n") + "\r",
            text[:offset] + text[offset:].replace("\n", ""),
        )

    def _delivered(self, values: list[str | None]) -> list[tuple]:
        rows = []
        for row_id, value in enumerate(self._shuffled(values)):
            arrived_at = self._pick(*ARRIVAL_DAYS, *[self._time()] * 3) + timedelta(
                microseconds=self._pick(0, 0, 1)
            )
            rows += [
                (row_id, self._pick("a.log", "b.log"), arrived_at, value)
            ] * self._pick(*[1] * 12, 2, 3)
        return rows

    def _rm_time(self) -> datetime | str:
        return self._pick(
            *[self._time()] * 20, "2025-02-30 01:00:00,000", "2025-03-30 24:00:00,000"
        )

    def _time(self, num_intervals: int = 24) -> datetime:
        minutes = 10 * self._random.randrange(num_intervals) + self._pick(0, 0, 0, 1, 2)
        return datetime(2025, 3, 29, 23, 30) + timedelta(
            minutes=minutes, milliseconds=self._pick(0, 0, 0, 1)
        )

    def _about(self, target_count: float, factory: Callable[[], str]) -> list[str]:
        """Generate roughly ``target_count`` values with ``factory``, occasionally one fewer or one more."""
        count = int(target_count + self._random.random()) + self._pick(
            *[0] * 12, -1, 1, 1
        )
        return [factory() for _ in range(count)]

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _shuffled(self, values: list) -> list:
        return self._random.sample(values, len(values))
