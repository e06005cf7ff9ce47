"""Job entry points: one function per job, each taking a SparkSession and the folder that
holds the input tables (``<folder>/<table>.parquet``) and returning a DataFrame.

Jobs that store tables write them under ``warehouse`` (a folder shared by the cluster);
when it is not given they use ``<spark.checkpoint.dir>/studyloom-warehouse``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (
    analytics,
    changes,
    comparisons,
    duplicates,
    helper_rules,
    incremental,
    integrity,
    json_profile,
    learning,
    quality,
    refresh,
    reports,
    stages,
    terms,
)
from .plans.curated import check_publishable, init_tables, run_parallel, utc_now, write_curated
from .plans.model import KEY, StudyModel
from .schemas import CURATED_TABLES, TERM_FIELDS
from .session import shared_dir
from .sources import export_csv
from .sources.export_csv import parse_exports, read_records
from .sources.staging import CHANGES_TABLE, CODE_DOMAINS_TABLE, read_staging, read_table, with_ingested_at
from .sources.warehouse import Warehouse


def warehouse_at(spark: SparkSession, warehouse: str | None = None) -> Warehouse:
    root = warehouse or f"{shared_dir(spark)}/studyloom-warehouse"
    return Warehouse(spark, root)


def staging_model(spark: SparkSession, folder: str, created_at=None) -> StudyModel:
    return StudyModel(read_staging(spark, folder), created_at=created_at or utc_now())


def _write_all(wh: Warehouse, run: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables of one run concurrently; return them read back, in order."""
    return {name: df for name, (df, _) in _write_all_counted(wh, run, frames).items()}


def _write_all_counted(wh: Warehouse, run: str, frames: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, int]]:
    """Write independent tables of one run concurrently; return each read back with its row count."""
    written = run_parallel({name: (lambda name=name: wh.write_counted(frames[name], run, name)) for name in frames})
    return {name: written[name] for name in frames}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


# ---------------------------------------------------------------- curated model


def _publish_model(
    spark: SparkSession, folder: str, warehouse: str | None
) -> tuple[StudyModel, Warehouse, str, dict[str, str]]:
    """Publish the whole curated model, so that no stored table keeps ids of an older build.

    Returns the model, its store, the run and each table's location.
    """
    wh = warehouse_at(spark, warehouse)
    model = staging_model(spark, folder)
    run, _, locations = write_curated(model.staging, wh, created_at=model.created_at, model=model)
    return model, wh, run, locations


def build_studies(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The studies table built from staging under the pipeline rules; publishes the whole model."""
    _, _, _, locations = _publish_model(spark, folder, warehouse)
    return spark.read.parquet(locations["studies"])


def _dimension(spark: SparkSession, folder: str, field: str, warehouse: str | None) -> DataFrame:
    _, table, _, _, _ = TERM_FIELDS[field]
    _, _, _, locations = _publish_model(spark, folder, warehouse)
    return spark.read.parquet(locations[table])


def dim_conditions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The conditions dimension: (condition_id, condition_name); publishes the whole model."""
    return _dimension(spark, folder, "conditions", warehouse)


def dim_interventions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The interventions dimension: (intervention_id, intervention_name); publishes the whole model."""
    return _dimension(spark, folder, "interventions", warehouse)


def dim_mesh_terms(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The subject-heading dimension: (mesh_term_id, mesh_term); publishes the whole model."""
    return _dimension(spark, folder, "mesh_terms", warehouse)


def _bridge(spark: SparkSession, folder: str, field: str, warehouse: str | None) -> DataFrame:
    _, dim_table, id_col, name, table = TERM_FIELDS[field]
    _, wh, run, locations = _publish_model(spark, folder, warehouse)
    links, names, studies = (spark.read.parquet(locations[t]) for t in (table, dim_table, "studies"))
    named = links.join(names, id_col).join(studies.select("study_id", KEY), "study_id").select(KEY, name, "study_id", id_col)
    return wh.write(named, run, f"{table}_named")


def bridge_conditions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Study-condition links with keys, names and ids; publishes the whole model."""
    return _bridge(spark, folder, "conditions", warehouse)


def bridge_interventions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Study-intervention links with keys, names and ids; publishes the whole model."""
    return _bridge(spark, folder, "interventions", warehouse)


def bridge_mesh_terms(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Study-heading links with keys, names and ids; publishes the whole model."""
    return _bridge(spark, folder, "mesh_terms", warehouse)


def child_outcomes(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """One outcome per staging row that carries one, with lineage; publishes the whole model."""
    model, wh, run, _ = _publish_model(spark, folder, warehouse)
    return wh.write(model.outcomes, run, "outcomes_lineage")


def build_curated_model(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the eight curated tables together; return their row counts."""
    wh = warehouse_at(spark, warehouse)
    _, counts, _ = write_curated(read_staging(spark, folder), wh)
    return _counts_frame(spark, counts)


# ---------------------------------------------------------------- the five reports


def trials_by_type_phase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trials_by_type_phase(staging_model(spark, folder))


def top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_conditions(staging_model(spark, folder))


def intervention_completion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.intervention_completion(staging_model(spark, folder))


def organization_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.organization_distribution(staging_model(spark, folder))


def timeline_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.timeline_by_year(staging_model(spark, folder))


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of each of the five reports, in each report's order."""
    return reports.report_preview(staging_model(spark, folder))



# ---------------------------------------------------------------- helper rules


def squish_columns(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.squish_columns(read_staging(spark, folder))


def scrub_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.scrub_placeholders(read_staging(spark, folder))


def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.standardize_categories(read_staging(spark, folder))


def parse_partial_dates(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.parse_partial_dates(read_staging(spark, folder))


def split_term_lists(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.split_term_lists(read_staging(spark, folder))


def normalized_key(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.normalized_key(read_staging(spark, folder))


def build_studies_helper_rules(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.build_studies_helper_rules(read_staging(spark, folder), created_at=utc_now())


def rule_set_differences(spark: SparkSession, folder: str) -> DataFrame:
    return helper_rules.rule_set_differences(read_staging(spark, folder))


# ---------------------------------------------------------------- analytics


def completion_by_org_class(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.completion_by_org_class(staging_model(spark, folder))


def top_interventions_per_condition(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_interventions_per_condition(staging_model(spark, folder))


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_cooccurrence(staging_model(spark, folder))


def sponsor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sponsor_leaderboard(staging_model(spark, folder))


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.activity_cube(staging_model(spark, folder))


def studies_by_single_phase(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.studies_by_single_phase(staging_model(spark, folder))


def age_group_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.age_group_distribution(staging_model(spark, folder))


def top_outcome_measures(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_outcome_measures(staging_model(spark, folder))


def condition_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_trends(staging_model(spark, folder))


def rolling_starts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_starts_by_month(staging_model(spark, folder))


def organization_yearly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.organization_yearly_activity(staging_model(spark, folder))


def start_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.start_precision_profile(staging_model(spark, folder))


def condition_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_name_variants(staging_model(spark, folder))


def organization_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.organization_name_variants(staging_model(spark, folder))


# ---------------------------------------------------------------- data quality


def validate_and_quarantine(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine table and the rows that passed; return the quarantine rows."""
    violations, passed = quality.validate_and_quarantine(
        read_staging(spark, folder), read_table(spark, folder, CODE_DOMAINS_TABLE)
    )
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(violations, run, "quarantine")
    wh.write(passed, run, "staging_validated")
    wh.commit(run, ["quarantine", "staging_validated"])
    return out


def rejected_rows_audit(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(quality.rejected_rows_audit(read_staging(spark, folder)), run, "rejected_rows")
    wh.commit(run, ["rejected_rows"])
    return out


def load_reconciliation(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(quality.load_reconciliation(read_staging(spark, folder)), run, "load_metrics")
    wh.commit(run, ["load_metrics"])
    return out


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_quality_profile(read_staging(spark, folder))


def date_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_consistency_check(read_staging(spark, folder))


def duplicate_rate_by_sponsor(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rate_by_sponsor(read_staging(spark, folder))


def study_delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.study_delivery_history(read_staging(spark, folder))


# ---------------------------------------------------------------- change feed


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHANGES_TABLE)


def latest_status_per_study(spark: SparkSession, folder: str) -> DataFrame:
    model = staging_model(spark, folder)
    return changes.latest_status(_changes(spark, folder), model.study_rows)


def status_history_scd2(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(changes.status_history(_changes(spark, folder)), run, "status_history")
    wh.commit(run, ["status_history"])
    return out


def status_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return changes.status_transitions(changes.status_history(_changes(spark, folder)))


def reopened_studies(spark: SparkSession, folder: str) -> DataFrame:
    history = changes.status_history(_changes(spark, folder))
    return changes.reopened(history, read_table(spark, folder, CODE_DOMAINS_TABLE))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return changes.lateness_buckets(_changes(spark, folder))


def rolling_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    return changes.rolling_change_volume(_changes(spark, folder))


def change_feed_orphans(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    model = staging_model(spark, folder)
    orphans = changes.orphan_events(_changes(spark, folder), model.study_rows)
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(orphans, run, "change_quarantine")
    wh.commit(run, ["change_quarantine"])
    return out


def time_to_completion(spark: SparkSession, folder: str) -> DataFrame:
    model = staging_model(spark, folder)
    return changes.time_to_completion(model.study_rows, _changes(spark, folder))


def apply_study_changes(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merge the change feed into the curated model and publish it; return the studies."""
    model = staging_model(spark, folder)
    feed = _changes(spark, folder)
    tables = model.curated_tables()
    merged = changes.apply_changes(model.studies, feed)
    pruned = changes.apply_deletes_to_model(tables, model.study_ids, changes.deleted_keys(feed))
    pruned["studies"] = merged
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    written = _write_all(wh, run, pruned)
    check_publishable(written)
    wh.commit(run, list(written))
    return written["studies"]


STUDIES_AS_OF_DEFAULT = "2024-07-01 00:00:00"


def studies_as_of(spark: SparkSession, folder: str, as_of: str = STUDIES_AS_OF_DEFAULT) -> DataFrame:
    """The studies table as known at ``as_of``: only changes that happened and arrived by then."""
    model = staging_model(spark, folder)
    moment = _dt.datetime.fromisoformat(as_of)
    return changes.apply_changes(model.studies, _changes(spark, folder), as_of=moment)


# ---------------------------------------------------------------- export files and refresh


def ingest_export_folder(spark: SparkSession, export_folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the CSV exports in ``export_folder`` and atomically replace staging.

    Returns the staged rows; the rejected files and their reasons are published beside
    them as ``rejected_files``.
    """
    staged, _, _ = refresh.ingest_exports(spark, export_folder, warehouse_at(spark, warehouse))
    return staged


def schema_drift(spark: SparkSession, export_folder: str) -> DataFrame:
    """Each export file's header and row shape against the expected layout."""
    return parse_exports(read_records(spark, export_folder)).files


def refresh_all(
    spark: SparkSession,
    export_folder: str,
    warehouse: str | None = None,
    resume: bool = False,
    until: str | None = None,
) -> DataFrame:
    """Create missing tables, load the exports, rebuild the model and the reports, and
    publish everything together; return the row count of each stored table."""
    counts = refresh.full_refresh(spark, export_folder, warehouse_at(spark, warehouse), resume=resume, until=until)
    return _counts_frame(spark, counts)


# ---------------------------------------------------------------- integrity and deletes


def _unpublished_model(spark: SparkSession, folder: str, warehouse: str | None) -> dict[str, DataFrame]:
    """Staging with its load time and the eight curated tables written to an unpublished run."""
    wh = warehouse_at(spark, warehouse)
    model = staging_model(spark, folder)
    run = wh.new_run()
    frames = model.curated_tables()
    tables = _write_all(wh, run, frames)
    tables["staging"] = with_ingested_at(read_staging(spark, folder), model.created_at)
    return tables


def check_required(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return integrity.check_required(_unpublished_model(spark, folder, warehouse))


def check_unique(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return integrity.check_unique(_unpublished_model(spark, folder, warehouse))


def check_references(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return integrity.check_references(_unpublished_model(spark, folder, warehouse))


def cascade_delete(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Delete every WITHDRAWN study with its bridge and outcome rows; publish the result
    and return per-table row counts before and after."""
    wh = warehouse_at(spark, warehouse)
    _, counts_before, locations = write_curated(read_staging(spark, folder), wh)
    before = {name: spark.read.parquet(loc) for name, loc in locations.items()}
    doomed = before["studies"].where(F.col("overall_status") == "WITHDRAWN").select("study_id")
    after = integrity.cascade_delete(before, doomed)
    run = wh.new_run()
    written = _write_all_counted(wh, run, after)
    wh.commit(run, list(written))
    rows = []
    for name in before:
        b, a = counts_before[name], written[name][1]
        rows.append((name, b, a, b - a))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_deleted long")


# ---------------------------------------------------------------- duplicates, graphs, estimates


def duplicate_study_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_study_candidates(staging_model(spark, folder))


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_clusters(staging_model(spark, folder))


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.near_duplicate_titles(staging_model(spark, folder))


def condition_components(spark: SparkSession, folder: str) -> DataFrame:
    return terms.condition_components(staging_model(spark, folder))


def condition_to_mesh_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return terms.condition_to_mesh_mapping(staging_model(spark, folder))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_distinct_terms(staging_model(spark, folder))


def approx_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_top_conditions(staging_model(spark, folder))


def approx_start_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return terms.approx_start_date_quantiles(staging_model(spark, folder))


def study_wide_view(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(terms.study_wide_view(staging_model(spark, folder)), run, "study_wide")
    wh.commit(run, ["study_wide"])
    return out


# ---------------------------------------------------------------- learned jobs


def completion_prediction(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Completion probability of every unfinished study; the held-out ROC area is
    published beside the scores as ``completion_model_metrics``."""
    result = learning.completion_prediction(staging_model(spark, folder))
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    out = wh.write(result.scores, run, "completion_scores")
    metrics = spark.createDataFrame([("holdout_roc_auc", float(result.holdout_auc))], "metric string, value double")
    wh.write(metrics, run, "completion_model_metrics")
    wh.commit(run, ["completion_scores", "completion_model_metrics"])
    return out


def mesh_term_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    return learning.mesh_term_suggestion(staging_model(spark, folder))


def mesh_term_suggestion_quality(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Heading suggestions for studies whose headings are hidden; the share of right ones
    is published beside them as ``heading_suggestion_shares``."""
    found, shares = learning.heading_suggestion_quality(read_table(spark, folder, "indexed_studies"))
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    written = _write_all(wh, run, {"heading_suggestions": found, "heading_suggestion_shares": shares})
    wh.commit(run, list(written))
    return written["heading_suggestions"]


# ---------------------------------------------------------------- incremental model


def incremental_curated_update(spark: SparkSession, folder: str, store: str | None = None, deliveries: int = 4) -> DataFrame:
    """Apply the files of staging, in name order and in a few deliveries, to incrementally
    maintained curated tables; return the row count of each table after the last file."""
    root = store or f"{shared_dir(spark)}/studyloom-increments/{utc_now().strftime('%Y%m%dT%H%M%S%f')}"
    increments = incremental.CuratedIncrements(spark, root)
    staging = read_staging(spark, folder)
    names = [r[0] for r in staging.select("source_file_name").distinct().orderBy("source_file_name").collect()]
    for i in range(deliveries):
        last = names[: len(names) * (i + 1) // deliveries][-1:]
        if last:  # earlier files are delivered again and change nothing
            incremental.apply_files_in_order(increments, staging.where(F.col("source_file_name") <= last[0]))
    counts = {name: increments.table(name).count() for name in CURATED_TABLES}
    return _counts_frame(spark, counts)


# ---------------------------------------------------------------- single build steps


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return stages.blank_to_null(read_staging(spark, folder))


def placeholder_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return stages.placeholder_to_null(read_staging(spark, folder))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return stages.category_codes(read_staging(spark, folder))


def clean_free_text(spark: SparkSession, folder: str) -> DataFrame:
    return stages.clean_free_text(read_staging(spark, folder))


def require_title(spark: SparkSession, folder: str) -> DataFrame:
    return stages.require_title(read_staging(spark, folder))


def business_key(spark: SparkSession, folder: str) -> DataFrame:
    return stages.business_key(read_staging(spark, folder))


def parse_start_date(spark: SparkSession, folder: str) -> DataFrame:
    return stages.parse_start_date(read_staging(spark, folder))


def date_precision(spark: SparkSession, folder: str) -> DataFrame:
    return stages.date_precision(read_staging(spark, folder))


def explode_terms(spark: SparkSession, folder: str) -> DataFrame:
    return stages.explode_terms(read_staging(spark, folder))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return stages.dedup_first(read_staging(spark, folder))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return stages.surrogate_ids(read_staging(spark, folder))


def backfill_start_date(spark: SparkSession, folder: str) -> DataFrame:
    return stages.backfill_start_date(read_staging(spark, folder))


def create_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Publish an empty version of every table not yet published; list what was created.

    ``folder`` is not read: the table layouts are fixed."""
    created = init_tables(spark, warehouse_at(spark, warehouse))
    return spark.createDataFrame([(t,) for t in created], "table_name string")


def scan_export_folder(spark: SparkSession, export_folder: str) -> DataFrame:
    """Every CSV record of the export files with its position and cells."""
    return export_csv.scanned_records(read_records(spark, export_folder))


def null_missing_tokens(spark: SparkSession, export_folder: str) -> DataFrame:
    return export_csv.tokens_to_null(read_records(spark, export_folder))


def map_headers(spark: SparkSession, export_folder: str) -> DataFrame:
    return export_csv.header_mapping(read_records(spark, export_folder))


def number_rows(spark: SparkSession, export_folder: str) -> DataFrame:
    return export_csv.row_numbers(parse_exports(read_records(spark, export_folder)))


def stamp_lineage(spark: SparkSession, export_folder: str) -> DataFrame:
    staging, _ = export_csv.staging_from_exports(parse_exports(read_records(spark, export_folder)), utc_now())
    return export_csv.lineage(staging)


def sponsor_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each study's sponsor with the canonical spelling of its name."""
    return analytics.sponsor_canonical_names(staging_model(spark, folder))


# ---------------------------------------------------------------- studies beside one another


def similar_studies(spark: SparkSession, folder: str) -> DataFrame:
    """For each study the five others that share the most, and the rarest, terms with it."""
    return comparisons.similar_studies(staging_model(spark, folder))


def shared_terms_between_classes(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Estimated numbers of terms that organization classes share, from stored sketches."""
    wh = warehouse_at(spark, warehouse)
    run = wh.new_run()
    sketches = wh.write(comparisons.class_term_sketches(staging_model(spark, folder)), run, "class_term_sketches")
    wh.commit(run, ["class_term_sketches"])
    return comparisons.shared_terms(sketches)


def peak_recruiting_per_condition(spark: SparkSession, folder: str) -> DataFrame:
    """When the most studies of each condition were recruiting at once."""
    history = changes.status_history(_changes(spark, folder))
    return comparisons.peak_recruiting(history, staging_model(spark, folder).links("conditions"))


def changes_against_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each change event beside the status that the latest earlier export showed."""
    return comparisons.changes_against_exports(_changes(spark, folder), read_staging(spark, folder))


def enrollment_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Total and median enrollment per phase and organization class."""
    return comparisons.enrollment_by_phase(staging_model(spark, folder), read_table(spark, folder, "study_enrollments"))


def event_props_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON fields and their types that each type of usage event carries."""
    return json_profile.field_profile(read_table(spark, folder, "events"), "event_type", "props")
