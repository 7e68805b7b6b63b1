"""Collect task read and write metrics from Spark's event log."""

import json
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def task_metrics(spark, folder: Path):
    """Yield a list that is filled on exit with the metrics of every task in the block. The log folder must not exist."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "log").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]
