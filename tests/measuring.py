"""Helpers for measuring the rows read and written by Spark tasks."""

import json
from collections.abc import Callable
from pathlib import Path


def measure_row_io(
    spark, action: Callable[[], object], log_dir: Path
) -> tuple[int, int]:
    """Run an action with a dedicated event log and return the total rows read and written."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "costs").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics),
    )
