"""Whole-table integrity checks run before publishing, and cascading deletes.

A database rejects a bad row when it is written.  Here a whole table set is written to
an unpublished run folder first, and these checks scan it: NULLs in required columns,
repeated keys, and child rows whose parent is missing.  Each check is one aggregation
or one anti join per table, so it scales with the data like any other job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required (NOT NULL) columns per table.
REQUIRED_COLUMNS = {
    "staging": ["source_file_name", "ingested_at"],
    "studies": ["study_id", "study_business_key", "brief_title", "created_at"],
    "conditions": ["condition_id", "condition_name"],
    "study_conditions": ["study_id", "condition_id"],
    "interventions": ["intervention_id", "intervention_name"],
    "study_interventions": ["study_id", "intervention_id"],
    "outcomes": ["outcome_id", "study_id", "outcome_measure"],
    "mesh_terms": ["mesh_term_id", "mesh_term"],
    "study_mesh_terms": ["study_id", "mesh_term_id"],
}

# Primary keys and unique columns, plus staging's file position.
UNIQUE_KEYS = [
    ("studies", ["study_id"]),
    ("studies", ["study_business_key"]),
    ("conditions", ["condition_id"]),
    ("conditions", ["condition_name"]),
    ("study_conditions", ["study_id", "condition_id"]),
    ("interventions", ["intervention_id"]),
    ("interventions", ["intervention_name"]),
    ("study_interventions", ["study_id", "intervention_id"]),
    ("outcomes", ["outcome_id"]),
    ("mesh_terms", ["mesh_term_id"]),
    ("mesh_terms", ["mesh_term"]),
    ("study_mesh_terms", ["study_id", "mesh_term_id"]),
    ("staging", ["source_file_name", "row_num"]),
]

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("study_conditions", "study_id", "studies", "study_id"),
    ("study_conditions", "condition_id", "conditions", "condition_id"),
    ("study_interventions", "study_id", "studies", "study_id"),
    ("study_interventions", "intervention_id", "interventions", "intervention_id"),
    ("outcomes", "study_id", "studies", "study_id"),
    ("study_mesh_terms", "study_id", "studies", "study_id"),
    ("study_mesh_terms", "mesh_term_id", "mesh_terms", "mesh_term_id"),
]

# Tables whose rows hang from a study.
STUDY_CHILDREN = ["study_conditions", "study_interventions", "outcomes", "study_mesh_terms"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column: (table_name, column_name, null_count)."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
            ).alias("s")
        )
        frames.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count"))
    return _union(frames)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values seen more than once: (table_name, key_columns, key_value, occurrences)."""
    frames = []
    for table, key in UNIQUE_KEYS:
        if table not in tables:
            continue
        repeated = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
        frames.append(
            repeated.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                value.alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child ids with no parent row: (child_table, child_column, id_value, child_rows)."""
    frames = []
    for child, child_col, parent, parent_col in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        ids = tables[child].where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("id_value")).count()
        parents = tables[parent].select(F.col(parent_col).alias("id_value"))
        dangling = ids.join(parents, "id_value", "left_anti")
        frames.append(
            dangling.select(
                F.lit(child).alias("child_table"),
                F.lit(child_col).alias("child_column"),
                F.col("id_value").cast("long"),
                F.col("count").alias("child_rows"),
            )
        )
    return _union(frames)


class IntegrityError(RuntimeError):
    """Raised when a table set fails its checks and must not be published."""


def assert_publishable(tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` when any required column holds NULLs, any key repeats, or
    any reference dangles.  Staging's own repeats are tolerated (exact copies are data)."""
    nulls = check_required(tables).where("null_count > 0").limit(20).collect()
    repeats = check_unique({k: v for k, v in tables.items() if k != "staging"}).limit(20).collect()
    dangling = check_references(tables).limit(20).collect()
    if nulls or repeats or dangling:
        raise IntegrityError(f"integrity check failed: nulls={nulls} repeats={repeats} dangling={dangling}")


def cascade_delete(tables: dict[str, DataFrame], study_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the given studies and every bridge and outcome row that refers to them.

    ``study_ids`` holds one column, ``study_id``.  Dimensions are returned unchanged, even
    when no study links to a term any more.  Each child is one left-anti join.
    """
    doomed = study_ids.select("study_id").distinct()
    out = dict(tables)
    for name in ["studies", *STUDY_CHILDREN]:
        columns = tables[name].columns
        out[name] = tables[name].join(doomed, "study_id", "left_anti").select(*columns)
    return out
