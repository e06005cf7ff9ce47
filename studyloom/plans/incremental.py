"""Keeping the curated tables current as export files arrive, without rebuilding.

Files are applied in ascending name order.  Because a study's surviving row is its first by
(source_file_name, row_num), a later file can only add studies, dimension names, bridge rows
and outcomes; nothing stored ever changes, so every table only grows, and ids continue from
the current maximum.

All files that wait are applied in one pass, so the work depends on their rows and not on
their number.  Every new row carries ``inc``, the number of the file that brings it, and ids
follow that order: the tables as they are after any one file can be read at any time.

A pass writes ``<root>/tables/<table>/load=<first inc>`` for all eight tables.  It becomes
visible only when its files are recorded in ``<root>/_applied`` in one write; readers ignore
rows of later numbers.  A file already recorded is skipped, so a re-delivered file changes
nothing, and a pass interrupted before its record is simply written again by the next one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_free_text, is_placeholder
from ..functions.terms import explode_terms
from ..operators.ids import with_dense_id
from ..schemas import CURATED_TABLES, TERM_FIELDS
from ..session import read_stored
from .curated import EMPTY_SCHEMAS, run_parallel, utc_now
from .model import KEY, ROW_ID, run_timestamp, study_columns, valid_rows, whole_first_row_per_key

APPLIED_SCHEMA = "file_name string, inc long, applied_at timestamp_ntz"


class CuratedIncrements:
    """Curated tables stored as ordered increments under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def applied(self) -> DataFrame:
        stored = read_stored(self.spark, f"{self.root}/_applied", APPLIED_SCHEMA)
        return self.spark.createDataFrame([], APPLIED_SCHEMA) if stored is None else stored

    def last_increment(self) -> int:
        value = self.applied().agg(F.max("inc")).first()[0]
        return -1 if value is None else int(value)

    def table(self, name: str, after: str | None = None) -> DataFrame:
        """The committed rows of a table, as of the recorded file ``after`` if given."""
        if after is None:
            last = self.last_increment()
        else:
            last = self.applied().where(F.col("file_name") == after).first()["inc"]
        schema = EMPTY_SCHEMAS[name]
        stored = read_stored(self.spark, f"{self.root}/tables/{name}") if last >= 0 else None
        if stored is None:
            return self.spark.createDataFrame([], schema)
        # An interrupted load lies in a later folder, which is never opened.
        return stored.where((F.col("load") <= last) & (F.col("inc") <= last)).select(*CURATED_TABLES[name])

    def write_load(self, name: str, first: int, rows: DataFrame) -> DataFrame:
        """Write what the files from ``first`` on add to a table; return it read back."""
        path = f"{self.root}/tables/{name}/load={first}"
        rows.select("inc", *CURATED_TABLES[name]).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def record(self, file_names: list[str], first: int) -> None:
        now = utc_now()
        rows = [(name, first + i, now) for i, name in enumerate(file_names)]
        self.spark.createDataFrame(rows, APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_applied")


def _max_id(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return 0 if value is None else int(value)


def _append_ids(new_rows: DataFrame, id_col: str, after: int) -> DataFrame:
    """Ids that continue from ``after`` in the order of files."""
    in_order = new_rows.repartitionByRange("inc", F.xxhash64(*new_rows.columns)).sortWithinPartitions("inc")
    return with_dense_id(in_order, id_col).frame.withColumn(id_col, F.col(id_col) + F.lit(after))


def apply_files(store: CuratedIncrements, staging: DataFrame, file_names: list[str], created_at=None) -> None:
    """Add the studies, names, links and outcomes that the given new files bring, in ascending name order."""
    first = store.last_increment() + 1
    created_at = created_at or utc_now()
    numbers = store.spark.createDataFrame(
        [(name, first + i) for i, name in enumerate(file_names)], "source_file_name string, inc long"
    )
    rows = staging.join(F.broadcast(numbers), "source_file_name")
    valid = valid_rows(rows)

    studies = store.table("studies")
    fresh = whole_first_row_per_key(valid).join(studies.select(KEY), KEY, "left_anti")
    new_studies = _append_ids(study_columns(fresh, keep=["inc"]), "study_id", _max_id(studies, "study_id"))
    written = store.write_load("studies", first, new_studies.withColumn("created_at", run_timestamp(created_at)))
    study_ids = studies.select(KEY, "study_id").unionByName(written.select(KEY, "study_id"))

    def add_terms(field: str) -> None:
        source, dim_table, id_col, name, bridge_table = TERM_FIELDS[field]
        dim = store.table(dim_table)
        names = explode_terms(rows, source, name, keep=["inc"]).groupBy(name).agg(F.min("inc").alias("inc"))
        new_dim = _append_ids(names.join(dim.select(name), name, "left_anti"), id_col, _max_id(dim, id_col))
        all_dim = dim.unionByName(store.write_load(dim_table, first, new_dim).drop("inc"))
        links = explode_terms(valid, source, name, keep=[KEY, "inc"]).groupBy(KEY, name).agg(F.min("inc").alias("inc"))
        pairs = links.join(study_ids, KEY).join(all_dim, name).select("inc", "study_id", id_col)
        store.write_load(bridge_table, first, pairs.join(store.table(bridge_table), ["study_id", id_col], "left_anti"))

    def add_outcomes() -> None:
        outcomes = store.table("outcomes")
        with_outcome = valid.where(~is_placeholder("outcome_measure_raw")).dropDuplicates(ROW_ID)
        cleaned = with_outcome.select("inc", KEY, clean_free_text("outcome_measure_raw").alias("outcome_measure"))
        new_outcomes = cleaned.join(study_ids, KEY).select("inc", "study_id", "outcome_measure")
        store.write_load("outcomes", first, _append_ids(new_outcomes, "outcome_id", _max_id(outcomes, "outcome_id")))

    run_parallel({**{field: partial(add_terms, field) for field in TERM_FIELDS}, "outcomes": add_outcomes})
    store.record(file_names, first)


def apply_files_in_order(store: CuratedIncrements, staging: DataFrame) -> list[str]:
    """Apply every file of ``staging`` not yet applied, in ascending file name order."""
    waiting = staging.select(F.col("source_file_name").alias("file_name")).distinct().join(store.applied(), "file_name", "left_anti")
    names = [r[0] for r in waiting.orderBy("file_name").collect()]
    if names:
        apply_files(store, staging, names)
    return names
