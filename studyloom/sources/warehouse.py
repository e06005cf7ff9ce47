"""Parquet table store with atomic publishing of whole table sets.

Every run writes its tables into a fresh folder ``<root>/runs/<run_id>/<table>``; nothing
a reader sees is ever overwritten in place.  A run becomes visible only when a commit
record naming its tables is appended to ``<root>/_commits`` in one single-file write,
so a set of tables (for example the eight curated tables) is published together or
not at all.  A run that fails or stops before its commit leaves the published tables
readable and unchanged; a rerun simply writes a new run folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_id, read_stored

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_runs: set[str] = set()

    # ------------------------------------------------------------ writing

    def new_run(self) -> str:
        run_id = new_run_id()
        self._own_runs.add(run_id)
        return run_id

    def location(self, run_id: str, table: str, attempt: str | None = None) -> str:
        suffix = f"@{attempt}" if attempt else ""
        return f"{self.root}/runs/{run_id}/{table}{suffix}"

    def write(
        self,
        df: DataFrame,
        run_id: str,
        table: str,
        partition_by: list[str] | None = None,
        attempt: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as ``table`` of ``run_id`` (not yet published) and return it read back.

        ``attempt`` gives a resumed step its own folder, so nothing already written by an
        earlier attempt is ever replaced.
        """
        return self.write_counted(df, run_id, table, partition_by, attempt)[0]

    def write_counted(
        self,
        df: DataFrame,
        run_id: str,
        table: str,
        partition_by: list[str] | None = None,
        attempt: str | None = None,
    ) -> tuple[DataFrame, int]:
        """Like ``write``, also returning the number of rows written; counting the written
        Parquet files reads only their footers."""
        path = self.location(run_id, table, attempt)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        return written, written.count()

    def commit(self, run_id: str, tables: list[str] | dict[str, str]) -> None:
        """Publish tables of ``run_id`` together, in one atomic append.

        ``tables`` lists table names at their default locations, or maps names to the
        locations written by ``write``.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        if isinstance(tables, dict):
            rows = [(now, run_id, t, loc) for t, loc in tables.items()]
        else:
            rows = [(now, run_id, t, self.location(run_id, t)) for t in tables]
        (
            self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self.root}/_commits")
        )

    def remove_run(self, run_id: str) -> None:
        """Remove the data of a run that this object started; others are refused."""
        if run_id not in self._own_runs:
            raise ValueError(f"run {run_id} was not started here")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs/{run_id}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    # ------------------------------------------------------------ reading

    def published(self) -> dict[str, str]:
        """Table name to location of its latest published version."""
        log = read_stored(self.spark, f"{self.root}/_commits", _COMMIT_SCHEMA)
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(
            F.max_by("location", F.struct("committed_at", "run_id")).alias("location")
        )
        return {r["table_name"]: r["location"] for r in latest.collect()}

    def published_runs(self) -> list[str]:
        """Ids of every committed run."""
        log = read_stored(self.spark, f"{self.root}/_commits", _COMMIT_SCHEMA)
        if log is None:
            return []
        return [r["run_id"] for r in log.select("run_id").distinct().collect()]

    def runs_of(self, table: str) -> list[str]:
        """Ids of the runs that published ``table``, the latest first."""
        log = read_stored(self.spark, f"{self.root}/_commits", _COMMIT_SCHEMA)
        if log is None:
            return []
        return [r["run_id"] for r in log.where(F.col("table_name") == table).orderBy(F.desc("committed_at"), F.desc("run_id")).collect()]

    def read(self, table: str) -> DataFrame:
        locations = self.published()
        if table not in locations:
            raise KeyError(f"table {table!r} has not been published under {self.root}")
        return self.spark.read.parquet(locations[table])

    def has(self, table: str) -> bool:
        return table in self.published()

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every published table as a temporary view (``prefix`` + table name)
        so the current versions can be queried with SQL; returns the view names."""
        names = []
        for table, location in sorted(self.published().items()):
            self.spark.read.parquet(location).createOrReplaceTempView(f"{prefix}{table}")
            names.append(f"{prefix}{table}")
        return names
