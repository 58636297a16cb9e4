"""Read executed plans and task metrics from the Spark event log, including a job's intermediate actions."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


class EventLog:
    """Reader for the session events logged after this object is created."""

    def __init__(self, spark: SparkSession):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._file = next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))
        self._start = 0
        self.forget()

    def forget(self) -> None:
        """Advance the read offset past all events logged so far."""
        self._bus.waitUntilEmpty()
        self._start = self._file.stat().st_size

    def steps(self) -> list[str]:
        """Return a one-line description of every physical plan node, including those from adaptive execution."""

        def walk(node: dict) -> Iterator[str]:
            yield node["simpleString"]
            for child in node["children"]:
                yield from walk(child)

        return [
            plan_node
            for event in self._events('"sparkPlanInfo"')
            for plan_node in walk(event["sparkPlanInfo"])
        ]

    def unscalable_steps(self) -> list[str]:
        return [
            plan_node
            for plan_node in self.steps()
            if plan_node.startswith(_NON_SCALABLE_OPERATORS)
            or _UNPARTITIONED_WINDOW.search(plan_node)
        ]

    def actions_reading(self, table: str) -> int:
        return sum(
            table in event["physicalPlanDescription"]
            for event in self._events("SQLExecutionStart")
        )

    def rows_scanned(self) -> int:
        return sum(
            event["Task Metrics"]["Input Metrics"]["Records Read"]
            for event in self._events('"Task Metrics"')
        )

    def rows_written(self) -> int:
        return sum(
            event["Task Metrics"]["Output Metrics"]["Records Written"]
            for event in self._events('"Task Metrics"')
        )

    def cpu_seconds(self) -> float:
        return (
            sum(
                event["Task Metrics"]["Executor CPU Time"]
                for event in self._events('"Task Metrics"')
            )
            / 1e9
        )

    def shuffled_rows(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        stages = defaultdict(list)
        for event in self._events('"Task Metrics"'):
            stages[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(stages.values())

    def _events(self, marker: str) -> Iterator[dict]:
        self._bus.waitUntilEmpty()
        with self._file.open(encoding="utf-8", errors="replace") as log_file:
            log_file.seek(self._start)
            for line in log_file:
                if (
                    line.startswith('{"Event"')
                    and line.endswith("\n")
                    and marker in line
                ):
                    yield json.loads(line)
