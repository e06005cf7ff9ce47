"""What a query moved between tasks, read from its executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Collect ``df`` and sum ``metric`` (rows, or ``shuffleBytesWritten``) over its shuffles."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            found = node.metrics().get(metric)
            total += found.get().value() if found.isDefined() else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total
