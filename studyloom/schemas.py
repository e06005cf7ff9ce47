"""Column lists and declared schemas of the staging table, the curated model and the change feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen descriptive text columns of a registry export row, in export order.
TEXT_COLUMNS = [
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "brief_title",
    "full_title",
    "overall_status",
    "start_date_raw",
    "standard_age_raw",
    "conditions_raw",
    "primary_purpose",
    "interventions_raw",
    "intervention_description_raw",
    "study_type",
    "phases_raw",
    "outcome_measure_raw",
    "medical_subject_headings_raw",
]

# Display headers of the CSV exports, mapped to the staging column they fill (export order).
DISPLAY_HEADERS = {
    "Organization Full Name": "organization_full_name",
    "Organization Class": "organization_class",
    "Responsible Party": "responsible_party",
    "Brief Title": "brief_title",
    "Full Title": "full_title",
    "Overall Status": "overall_status",
    "Start Date": "start_date_raw",
    "Standard Age": "standard_age_raw",
    "Conditions": "conditions_raw",
    "Primary Purpose": "primary_purpose",
    "Interventions": "interventions_raw",
    "Intervention Description": "intervention_description_raw",
    "Study Type": "study_type",
    "Phases": "phases_raw",
    "Outcome Measure": "outcome_measure_raw",
    "Medical Subject Headings": "medical_subject_headings_raw",
}

# Multi-valued term columns and the dimension each one feeds:
# (staging column, dimension table, id column, name column, bridge table).
TERM_FIELDS = {
    "conditions": ("conditions_raw", "conditions", "condition_id", "condition_name", "study_conditions"),
    "interventions": (
        "interventions_raw",
        "interventions",
        "intervention_id",
        "intervention_name",
        "study_interventions",
    ),
    "mesh_terms": ("medical_subject_headings_raw", "mesh_terms", "mesh_term_id", "mesh_term", "study_mesh_terms"),
}

STAGING_COLUMNS = ["row_num", *TEXT_COLUMNS, "source_file_name"]

STUDY_COLUMNS = [
    "study_id",
    "source_row_num",
    "study_business_key",
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "brief_title",
    "full_title",
    "overall_status",
    "start_date",
    "start_date_precision",
    "standard_age",
    "primary_purpose",
    "study_type",
    "phase",
    "intervention_description",
    "created_at",
]

# Curated tables, in the order they are published, with their stored columns.
CURATED_TABLES = {
    "studies": STUDY_COLUMNS,
    "conditions": ["condition_id", "condition_name"],
    "study_conditions": ["study_id", "condition_id"],
    "interventions": ["intervention_id", "intervention_name"],
    "study_interventions": ["study_id", "intervention_id"],
    "outcomes": ["outcome_id", "study_id", "outcome_measure"],
    "mesh_terms": ["mesh_term_id", "mesh_term"],
    "study_mesh_terms": ["study_id", "mesh_term_id"],
}

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("brief_title", T.StringType()),
        T.StructField("organization_full_name", T.StringType()),
        T.StructField("start_date_raw", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("overall_status", T.StringType()),
        T.StructField("phases_raw", T.StringType()),
        T.StructField("conditions_raw", T.StringType()),
        T.StructField("outcome_measure_raw", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
