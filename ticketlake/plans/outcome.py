"""Logging and summaries of the metrics for each table written during a run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableWriteResult:
    """The row count and table-specific audit metrics of a table write."""

    table: str
    rows: int
    figures: dict[str, object]

    def __str__(self) -> str:
        details = (f"{name}={value}" for name, value in self.figures.items())
        return ", ".join([f"{self.table}: {self.rows} rows", *details])


def log_write_result(table: str, rows: int, **metrics: object) -> TableWriteResult:
    """Log and return the result of a table write."""
    result = TableWriteResult(table, rows, metrics)
    log.info("%s", result)
    return result


def summarize_write_results(
    spark: SparkSession, results: list[TableWriteResult], *metric_names: str
) -> DataFrame:
    """Return one row per write result with ``table_name``, the requested metrics and ``row_count``."""
    rows = (
        struct(
            lit(result.table).alias("table_name"),
            *(
                lit(result.figures[name]).cast("long").alias(name)
                for name in metric_names
            ),
            lit(result.rows).cast("long").alias("row_count"),
        )
        for result in results
    )
    return spark.tvf.inline(array(*rows))
