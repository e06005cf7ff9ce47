"""Building, checking and publishing the eight curated tables as one set."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CURATED_TABLES
from ..sources.staging import with_ingested_at
from ..sources.warehouse import Warehouse
from .integrity import check_references, check_required, check_unique, IntegrityError
from .model import StudyModel

# Independent Spark jobs submitted together from driver threads; the scheduler runs their
# stages side by side, which keeps the cluster busy when single jobs are small.
PARALLEL_JOBS = 8


def run_parallel(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent job thunks concurrently and return their results by name."""
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def check_publishable(tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` when required columns hold NULLs, keys repeat, or
    references dangle; the three scans run concurrently.  Staging's whole-row repeats
    are data, not errors."""
    curated = {k: v for k, v in tables.items() if k != "staging"}
    found = run_parallel(
        {
            "nulls": lambda: check_required(tables).where("null_count > 0").limit(20).collect(),
            "repeats": lambda: check_unique(curated).limit(20).collect(),
            "dangling": lambda: check_references(tables).limit(20).collect(),
        }
    )
    if any(found.values()):
        raise IntegrityError(f"integrity check failed: {found}")

EMPTY_SCHEMAS = {
    "studies": (
        "study_id long, source_row_num long, study_business_key string, organization_full_name string, "
        "organization_class string, responsible_party string, brief_title string, full_title string, "
        "overall_status string, start_date date, start_date_precision string, standard_age string, "
        "primary_purpose string, study_type string, phase string, intervention_description string, "
        "created_at timestamp_ntz"
    ),
    "conditions": "condition_id long, condition_name string",
    "study_conditions": "study_id long, condition_id long",
    "interventions": "intervention_id long, intervention_name string",
    "study_interventions": "study_id long, intervention_id long",
    "outcomes": "outcome_id long, study_id long, outcome_measure string",
    "mesh_terms": "mesh_term_id long, mesh_term string",
    "study_mesh_terms": "study_id long, mesh_term_id long",
    "staging": (
        "row_num long, organization_full_name string, organization_class string, responsible_party string, "
        "brief_title string, full_title string, overall_status string, start_date_raw string, "
        "standard_age_raw string, conditions_raw string, primary_purpose string, interventions_raw string, "
        "intervention_description_raw string, study_type string, phases_raw string, outcome_measure_raw string, "
        "medical_subject_headings_raw string, source_file_name string, ingested_at timestamp_ntz"
    ),
}


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def init_tables(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Publish an empty version of every table that has never been published."""
    published = warehouse.published()
    missing = [t for t in EMPTY_SCHEMAS if t not in published]
    if missing:
        run = warehouse.new_run()
        run_parallel(
            {
                table: (lambda table=table: warehouse.write(spark.createDataFrame([], EMPTY_SCHEMAS[table]), run, table))
                for table in missing
            }
        )
        warehouse.commit(run, missing)
    return missing


def write_curated(
    staging: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    created_at=None,
    publish: bool = True,
    attempt: str | None = None,
    model: StudyModel | None = None,
) -> tuple[str, dict[str, int], dict[str, str]]:
    """Write the eight curated tables built from ``staging`` into one run, check them and
    publish them together.  ``model`` is the model of ``staging``, if the caller has one.

    Returns the run id, each table's row count and each table's written location.  Any failure, including an impossible
    start date on a surviving study or a failed integrity check, raises before the commit,
    so the previously published tables stay as they were.
    """
    created_at = created_at or utc_now()
    run_id = run_id or warehouse.new_run()
    model = model or StudyModel(staging, created_at=created_at)
    frames = model.curated_tables()
    results = run_parallel(
        {
            table: (
                lambda table=table: warehouse.write_counted(
                    frames[table].select(*CURATED_TABLES[table]), run_id, table, attempt=attempt
                )
            )
            for table in frames
        }
    )
    written = {table: results[table][0] for table in frames}
    model.use_stored(written)
    locations = {table: warehouse.location(run_id, table, attempt) for table in frames}
    checked = dict(written)
    checked["staging"] = with_ingested_at(staging, created_at)
    check_publishable(checked)
    if publish:
        warehouse.commit(run_id, locations)
    return run_id, {table: results[table][1] for table in frames}, locations
