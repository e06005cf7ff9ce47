"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_session(app_name: str = "studyloom", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the jobs in this package.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions (one sponsor or condition can dominate the data).
    Session time is UTC so that zone-less timestamps never shift.  Streaming state (the
    change ids already seen, open days) lives in RocksDB, which keeps large state off the
    JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Checkpoints that cut long lineages go there, so they survive the loss of any
    executor.  The SparkContext's checkpoint folder is pointed at it when unset.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the whole cluster")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of any executor, unlike cached or locally
    checkpointed data, and keep plans short in iterative jobs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_frame(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Like a checkpoint, but each reader takes only the columns it needs, and the size is known
    when a join is planned: a small table is broadcast, and the large one is not shuffled.
    """
    path = f"{shared_dir(df.sparkSession)}/studyloom-frames/{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Only a missing path, or a folder that holds no finished file, counts as nothing.  Any
    other failure, such as a refused listing, is raised: stored data must not look empty.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    import datetime as _dt

    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"
