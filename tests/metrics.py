"""Collect shuffle metrics from executed query plans."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[str, int]]:
    """Execute the query and return the output partitioning and row count of each shuffle."""

    def walk_plan(node) -> Iterator[tuple[str, int]]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield node.outputPartitioning().toString(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))
