"""Parquet tables with crash-safe commits and a record of the loads applied to them.

A plain overwrite deletes the old rows before the new ones are written. Here each write goes to a
staging directory first, and is then renamed into place::

    gold/top_spenders/part-*.parquet    current data, readable by any Parquet reader
    gold/_top_spenders/staged/          uncommitted writes
    gold/_top_spenders/replaced/        overwritten data, left to your retention policy
    gold/_top_spenders/loads/           one commit marker per applied load

The renames are recorded in a manifest before they begin, and any pending ones are completed on the
next access. A failed write therefore changes nothing, and a restart needs no cleanup. A table supports
one writer at a time and requires a file system with atomic directory renames.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ticketlake.functions.text import quoted
from ticketlake.sources.filesystem import Folder
from ticketlake.workspace import create_scratch_folder

log = logging.getLogger(__name__)

# The partition column of tables bucketed by key, and the config key for the number of buckets.
BUCKET_COLUMN = "key_bucket"
BUCKETS_SETTING = "spark.ticketlake.buckets"
DEFAULT_BUCKETS = 8

_LAYOUT_FILE = "_layout.json"
# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A Parquet table with staged writes.

    Every write returns the number of rows written and accepts an optional ``load_id``. The load's marker
    is committed together with the data, so ``has_load`` reports exactly which loads a retry must skip.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path
        parent, _, self._name = path.rpartition("/")
        self._notes = f"_{self._name}"
        self.notes_path = f"{parent}/{self._notes}"
        self._parent = Folder(spark, parent)
        self._buckets = buckets

    def exists(self) -> bool:
        self._complete_moves()
        return self._parent.exists(f"{self._name}/{_LAYOUT_FILE}")

    def has_load(self, load_id: str) -> bool:
        self._complete_moves()
        return self._parent.exists(f"{self._notes}/loads/{load_id}")

    def loads(self) -> set[str]:
        self._complete_moves()
        return set(self._parent.names(f"{self._notes}/loads"))

    def buckets(self) -> int:
        """Return the number of hash buckets, which cannot change after the first write."""
        return self._layout()["buckets"] if self.exists() else self._buckets

    def is_partitioned_by(self, column: str | None) -> bool:
        return self.exists() and self._layout()["partition_by"] == column

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame with ``like``'s schema, or raise without one."""
        return self._scan([self.path], like)

    def read_partitions(
        self, values: Collection[str | None], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        return self._scan(
            [f"{self.path}/{folder}" for folder in self._partition_folders(values)],
            like,
        )

    def replace(
        self, df: DataFrame, load_id: str | None = None, partition_by: str | None = None
    ) -> int:
        """Overwrite the whole table with ``df``."""
        self._complete_moves()
        return self._write(
            df,
            load_id,
            partition_by,
            [self._name] if self._parent.exists(self._name) else [],
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, partition_by: str | None = None
    ) -> int:
        """Append ``df``, unless ``load_id`` has already been committed."""
        return (
            0
            if load_id and self.has_load(load_id)
            else self._write(df, load_id, partition_by, [])
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        values: Collection[str | None],
        load_id: str | None = None,
    ) -> int:
        """Overwrite the partitions in ``values`` with ``df``, whose schema becomes the table schema.

        Files in other partitions are unchanged, and any columns they lack are read as null.
        """
        names = (
            [*self._partition_folders(values), _LAYOUT_FILE] if self.exists() else []
        )
        return self._write(
            df, load_id, partition_by, [f"{self._name}/{name}" for name in names]
        )

    def start_over(self) -> None:
        """Move the data and then its metadata to ``_retired``, so the table is rebuilt from scratch."""
        self._complete_moves()
        retired_dir = f"_retired/{uuid.uuid4().hex}"
        for name in filter(self._parent.exists, [self._name, self._notes]):
            self._parent.move(name, f"{retired_dir}/{name}")

    def _layout(self) -> dict:
        return json.loads(self._parent.read_text(f"{self._name}/{_LAYOUT_FILE}"))

    def _partition_folders(self, values: Collection[str | None]) -> list[str]:
        self._complete_moves()
        target_values = {
            _NULL_PARTITION if value is None else value for value in values
        }
        return [
            name
            for name in self._parent.names(self._name)
            if unquote(name.partition("=")[2]) in target_values
        ]

    def _scan(self, paths: list[str], like: DataFrame | None) -> DataFrame:
        if not self.exists():
            if like is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return like.limit(0)
        layout = self._layout()
        schema = StructType.fromJson(layout["schema"])
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = self.spark.createDataFrame([], schema).limit(0)
        return (
            df.select(*map(quoted, schema.names)).drop(BUCKET_COLUMN)
            if layout["partition_by"]
            else df
        )

    def _write(
        self,
        df: DataFrame,
        load_id: str | None,
        partition_by: str | None,
        replaced_paths: list[str],
    ) -> int:
        if (
            self.exists()
            and self._name not in replaced_paths
            and not self.is_partitioned_by(partition_by)
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {partition_by}; replace it as a whole"
            )
        write_id = uuid.uuid4().hex
        staging_dir = f"{self._notes}/staged/{write_id}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self.notes_path}/staged/{write_id}/{self._name}",
            partitionBy=partition_by,
        )
        layout = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "buckets": self.buckets(),
        }
        self._parent.publish_text(
            f"{staging_dir}/{self._name}/{_LAYOUT_FILE}", json.dumps(layout)
        )

        def iter_paths_to_commit(path: str) -> Iterator[str]:
            if path in replaced_paths or not self._parent.exists(path):
                yield path
            elif not path.rpartition("/")[2].startswith("_"):
                for entry in self._parent.names(f"{staging_dir}/{path}"):
                    yield from iter_paths_to_commit(f"{path}/{entry}")

        marker = (
            f"loads/{load_id}"
            if load_id and not self.has_load(load_id)
            else f"staged/{write_id}/done"
        )
        moves = {
            "write": write_id,
            "out": replaced_paths,
            "in": list(iter_paths_to_commit(self._name)),
            "mark": marker,
        }
        self._parent.publish_text(f"{self._notes}/moves.json", json.dumps(moves))
        self._complete_moves()
        if load_id:
            log.info("applied %s to %s", load_id, self.path)
        return observation.get["rows"]

    def _complete_moves(self) -> None:
        """Finish any pending commit. Each step is idempotent, and the manifest becomes the commit marker."""
        parent = self._parent
        manifest_path = f"{self._notes}/moves.json"
        if not parent.exists(manifest_path):
            return
        moves = json.loads(parent.read_text(manifest_path))
        staging_dir, replaced_dir = (
            f"{self._notes}/{subdir}/{moves['write']}"
            for subdir in ("staged", "replaced")
        )
        for path in moves["out"]:
            if not parent.exists(f"{replaced_dir}/{path}"):
                parent.move(path, f"{replaced_dir}/{path}")
        for path in moves["in"]:
            if parent.exists(f"{staging_dir}/{path}"):
                parent.move(f"{staging_dir}/{path}", path)
        parent.move(manifest_path, f"{self._notes}/{moves['mark']}")


class Lakehouse:
    """The tables under one root, addressed by names such as ``silver/people``.

    ``buckets`` applies to new tables that are kept per key. Aim at a few hundred megabytes a bucket.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lakehouse":
        """Open the lakehouse at ``root``, defaulting to a temporary directory that lasts until the JVM exits."""
        return cls(spark, root or create_scratch_folder(spark, "tables"))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", self.buckets)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
