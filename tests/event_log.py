"""Capture query plans and task metrics for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionLog:
    """Physical plans for all queries, including eager steps, and metrics for all tasks."""

    plans: list[str] = field(default_factory=list)
    tasks: list[dict] = field(default_factory=list)

    @property
    def rows_scanned(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    @property
    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks
        )

    @property
    def most_rows_dealt_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )


def event_log_settings(folder: Path) -> dict[str, str]:
    """Return the session settings required by ``record_execution``."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [
                "SparkListenerTaskStart",
                "SparkListenerJobStart",
                "SparkListenerStageSubmitted",
                "SparkListenerStageCompleted",
                "SparkListenerSQLAdaptiveExecutionUpdate",
            ]
        ),
    }


@contextmanager
def record_execution(spark: SparkSession) -> Iterator[ExecutionLog]:
    """Yield an ``ExecutionLog`` that is populated when the block exits."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    execution = ExecutionLog()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield execution
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as file:
        file.seek(start_offset)
        complete_lines = (
            line for line in file if line.startswith(b'{"Event"') and line[-1:] == b"\n"
        )
        for event in map(json.loads, complete_lines):
            if event["Event"].endswith("SQLExecutionStart"):
                execution.plans.append(event["physicalPlanDescription"])
            elif "Task Metrics" in event:
                execution.tasks.append(event["Task Metrics"])
