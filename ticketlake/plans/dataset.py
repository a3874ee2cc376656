"""Input tables for all reports: raw and cleaned people, automobiles and tickets."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans.cleaning import CLEANERS, cast_ticket_fields
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS, Entity
from ticketlake.sources.tables import Lakehouse


class Dataset:
    """Reader for the tables in ``data_dir``. Each table comes from the first available source:

    - A silver table written by the batch job, which is read as stored.
    - A bronze table, or a raw export at ``<table>.parquet``. These are cleaned on read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._dir = data_dir
        self._lake = Lakehouse(spark, data_dir)
        self._raw: dict[Entity, DataFrame] = {}

    def as_landed(self, entity: Entity) -> DataFrame:
        """Return the raw table exactly as stored, including unknown columns."""
        bronze = self._lake.table(f"bronze/{entity.name}")
        return (
            bronze.read()
            if bronze.exists()
            else self._spark.read.parquet(f"{self._dir}/{entity.name}.parquet")
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Return the raw table's known columns and ``landed_at``, with the export schema's types."""
        if entity not in self._raw:
            df = self._typed(entity, self.as_landed(entity))
            self._raw[entity] = df.select(*entity.columns, "landed_at")
        return self._raw[entity]

    @cached_property
    def people(self) -> DataFrame:
        return self._cleaned(PEOPLE)

    @cached_property
    def automobiles(self) -> DataFrame:
        return self._cleaned(AUTOMOBILES)

    @cached_property
    def tickets(self) -> DataFrame:
        return self._cleaned(TICKETS)

    @cached_property
    def fee_schedules(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._dir}/fee_schedules.parquet")

    def _cleaned(self, entity: Entity) -> DataFrame:
        silver = self._lake.table(f"silver/{entity.name}")
        return (
            self._typed(entity, silver.read())
            if silver.exists()
            else CLEANERS[entity](self.raw(entity))
        )

    def _typed(self, entity: Entity, df: DataFrame) -> DataFrame:
        needs_cast = entity is TICKETS and ("ticket_id", "string") in df.dtypes
        return cast_ticket_fields(df) if needs_cast else df
