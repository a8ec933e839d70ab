"""Capture executed Spark plans, including those that only write a scratch table."""

import re
import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def executed_plans(spark):
    """Yield a list populated on exit with the ``text``, ``steps`` and Parquet ``scans`` of each plan run in the block."""
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    plans = []
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    for execution in _items(status_store.executionsList()):
        if execution.description() == job_description:
            nodes = _items(status_store.planGraph(execution.executionId()).allNodes())
            metric_values = {
                entry._1(): entry._2()
                for entry in _items(
                    status_store.executionMetrics(execution.executionId())
                )
            }
            scans = [
                _get_scan_metrics(node, metric_values)
                for node in nodes
                if node.name().startswith("Scan parquet")
            ]
            node_names = [node.name() for node in nodes]
            plans.append(
                SimpleNamespace(
                    text=execution.physicalPlanDescription(),
                    steps=node_names,
                    scans=scans,
                )
            )


def _get_scan_metrics(node, metric_values):
    """Return the columns read by a scan node and its output row count."""
    (accumulator_id,) = [
        metric.accumulatorId()
        for metric in _items(node.metrics())
        if metric.name() == "number of output rows"
    ]
    return re.findall(r"(\w+)#", node.desc().partition("]")[0]), int(
        metric_values.get(accumulator_id, "0").replace(",", "")
    )


def _items(collection):
    iterator = collection.iterator()
    return [iterator.next() for _ in range(collection.size())]
