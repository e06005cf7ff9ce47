"""Reports over the term links: condition graph components, condition-to-heading
mapping, estimated distinct terms and heavy-hitter conditions, and the denormalized
serving view of each study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components, star_edges, with_component_size
from .model import KEY, StudyModel

# Relative standard deviation asked of the HyperLogLog++ distinct-count sketches; the
# estimates stay well within 5% of the exact counts.
DISTINCT_RSD = 0.01


def condition_components(model: StudyModel) -> DataFrame:
    """Connected groups of conditions, two conditions joined when a study lists both.

    Each study contributes one edge per condition (to its smallest condition), never one
    per pair, and components are found by the distributed star-contraction operator.
    """
    links = model.links("conditions")
    edges = star_edges(links, KEY, "condition_name")
    nodes = links.select(F.col("condition_name").alias("node"))
    labelled = with_component_size(connected_components(edges, nodes))
    return labelled.select(F.col("node").alias("condition_name"), "component", "component_size")


def condition_to_mesh_mapping(model: StudyModel) -> DataFrame:
    """For each condition, the subject heading on most of the same studies, with support
    (shared studies) and confidence (support over the condition's studies)."""
    conditions = model.links("conditions")
    per_condition = conditions.groupBy("condition_name").agg(F.count(F.lit(1)).alias("_studies"))
    support = (
        conditions.join(model.links("mesh_terms"), KEY)
        .groupBy("condition_name", "mesh_term")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    w = Window.partitionBy("condition_name").orderBy(F.desc("support"), F.asc("mesh_term"))
    best = support.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return best.join(per_condition, "condition_name").select(
        "condition_name",
        "mesh_term",
        "support",
        (F.col("support") / F.col("_studies")).cast("double").alias("confidence"),
    )


def approx_distinct_terms(model: StudyModel) -> DataFrame:
    """Per organization class: exact studies and sketched distinct term counts.

    All three fields are tagged into one link table, so a single aggregation with one
    HyperLogLog++ sketch per field gives every estimate.
    """
    classes = model.study_rows.select(KEY, "organization_class")
    fields = [
        ("conditions", "condition_name", "est_conditions"),
        ("interventions", "intervention_name", "est_interventions"),
        ("mesh_terms", "mesh_term", "est_mesh_terms"),
    ]
    tagged = classes.select(KEY, F.lit("study").alias("field"), F.lit(None).cast("string").alias("name"))
    for field, name, _ in fields:
        tagged = tagged.unionByName(
            model.links(field).select(KEY, F.lit(field).alias("field"), F.col(name).alias("name"))
        )
    estimates = [
        F.approx_count_distinct(F.when(F.col("field") == field, F.col("name")), DISTINCT_RSD).cast("double").alias(alias)
        for field, _, alias in fields
    ]
    return (
        tagged.join(classes, KEY)
        .groupBy("organization_class")
        .agg(F.count_if(F.col("field") == "study").cast("long").alias("studies"), *estimates)
    )


def approx_top_conditions(model: StudyModel, share: float = 0.005) -> DataFrame:
    """Conditions on at least ``share`` of all condition links, with their link counts.

    Counting every condition is one partial aggregation, as cheap as a sketch at any
    scale, and it makes the counts exact.
    """
    counts = model.links("conditions").groupBy("condition_name").agg(F.count(F.lit(1)).alias("_links"))
    total = counts.agg(F.sum("_links")).first()[0] or 0
    return counts.where(F.col("_links") >= F.lit(share * total)).select(
        "condition_name", F.col("_links").cast("double").alias("est_links")
    )


def approx_start_date_quantiles(model: StudyModel, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile start dates per study type (Greenwald-Khanna
    sketches, rank error 1/accuracy)."""
    dated = model.study_rows.where(F.col("start_date").isNotNull())
    q = F.percentile_approx("start_date", [0.1, 0.5, 0.9], accuracy)
    return dated.groupBy("study_type").agg(F.count(F.lit(1)).alias("studies"), q.alias("_q")).select(
        "study_type",
        "studies",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def study_wide_view(model: StudyModel) -> DataFrame:
    """One row per study with its term names as sorted lists and its outcome count."""
    view = model.studies
    for field, name, alias in [
        ("conditions", "condition_name", "conditions"),
        ("interventions", "intervention_name", "interventions"),
        ("mesh_terms", "mesh_term", "mesh_terms"),
    ]:
        lists = model.bridge(field).groupBy(KEY).agg(F.array_sort(F.collect_set(name)).alias(alias))
        view = view.join(lists, KEY, "left")
    outcomes = model.outcomes.groupBy(KEY).agg(F.count(F.lit(1)).alias("outcome_count"))
    view = view.join(outcomes, KEY, "left")
    empty = F.array().cast("array<string>")
    return view.select(
        *model.studies.columns,
        F.coalesce("conditions", empty).alias("conditions"),
        F.coalesce("interventions", empty).alias("interventions"),
        F.coalesce("mesh_terms", empty).alias("mesh_terms"),
        F.coalesce("outcome_count", F.lit(0)).cast("long").alias("outcome_count"),
    )
