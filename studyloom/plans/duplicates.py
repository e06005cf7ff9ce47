"""Finding studies that the pipeline rules keep apart but are probably one study.

Rows are linked when they share a key; groups are never expanded into all their pairs
except where the pairs themselves are the answer.  Clusters follow links transitively
through the connected-components operator over star edges (each row joined to the
smallest row of each group it belongs to).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import scrub
from ..functions.dates import helper_start_date
from ..operators.graph import connected_components, star_edges, with_component_size
from ..operators.similarity import similar_pairs, with_word_shingles
from ..session import reliable_checkpoint
from .model import KEY, StudyModel

ROW_ID = ["source_file_name", "row_num"]


def _folded(c: str) -> F.Column:
    """The folding of the helper key: squished, placeholders as '', lower-cased."""
    return F.lower(F.coalesce(scrub(c), F.lit("")))


def _signatures(rows: DataFrame) -> DataFrame:
    """Helper key, folded title and sponsor, and helper-rule date of each row.

    The cleaned parts are computed once in their own columns and reused, which keeps the
    generated code of the projection small.
    """
    cleaned = rows.select(
        *rows.columns,
        F.coalesce(scrub("brief_title"), F.lit("")).alias("_t"),
        F.coalesce(scrub("organization_full_name"), F.lit("")).alias("_o"),
        scrub("start_date_raw").alias("_d"),
    )
    date, _ = helper_start_date("_d", cleaned=True)
    key = F.md5(F.concat_ws("||", F.lower("_t"), F.lower("_o"), F.lower(F.coalesce("_d", F.lit("")))))
    return cleaned.select(
        *rows.columns,
        key.alias("_helper_key"),
        F.lower("_t").alias("_title"),
        F.lower("_o").alias("_org"),
        date.alias("_date"),
    )


def duplicate_study_candidates(model: StudyModel) -> DataFrame:
    """Pairs of studies (key_a < key_b) with the same helper key, or the same folded
    title and sponsor and the same parsed date written in two shapes."""
    survivors = model.survivor_columns(["brief_title", "organization_full_name", "start_date_raw"]).select(
        KEY, "brief_title", "organization_full_name", "start_date_raw"
    )
    studies = _signatures(survivors)
    a = studies.select(*[F.col(c).alias(f"a{c}") for c in studies.columns])
    b = studies.select(*[F.col(c).alias(f"b{c}") for c in studies.columns])
    by_key = (
        a.join(b, (F.col("a_helper_key") == F.col("b_helper_key")) & (F.col(f"a{KEY}") < F.col(f"b{KEY}")))
        .select(F.col(f"a{KEY}").alias("key_a"), F.col(f"b{KEY}").alias("key_b"), F.lit("helper_key").alias("reason"))
    )
    by_shape = (
        a.where(F.col("a_date").isNotNull())
        .join(
            b,
            (F.col("a_title") == F.col("b_title"))
            & (F.col("a_org") == F.col("b_org"))
            & (F.col("a_date") == F.col("b_date"))
            & (F.col(f"a{KEY}") < F.col(f"b{KEY}")),
        )
        .where(~F.col("astart_date_raw").eqNullSafe(F.col("bstart_date_raw")))
        .select(F.col(f"a{KEY}").alias("key_a"), F.col(f"b{KEY}").alias("key_b"), F.lit("date_shape").alias("reason"))
    )
    return by_key.unionByName(by_shape).distinct()


def duplicate_clusters(model: StudyModel) -> DataFrame:
    """Each distinct valid staging row with the first row of its cluster and the size.

    Rows are linked by a shared pipeline key, a shared helper key, or agreeing date-shape
    fields (same folded title and sponsor and the same parsed date), transitively.
    """
    distinct = model.distinct_valid
    rows = _signatures(distinct.select(*ROW_ID, KEY, "brief_title", "organization_full_name", "start_date_raw"))
    # Four branches below read the signatures; materialize them once.
    rows = reliable_checkpoint(
        rows.select(KEY, "_helper_key", "_title", "_org", "_date", F.struct(*ROW_ID).alias("node"))
    )
    shape = F.when(F.col("_date").isNotNull(), F.struct("_title", "_org", "_date"))
    groups = [
        rows.select(F.col(KEY).alias("g"), "node"),
        rows.select(F.col("_helper_key").alias("g"), "node"),
        rows.where(shape.isNotNull()).select(F.to_json(shape).alias("g"), "node"),
    ]
    edges = star_edges(groups[0], "g", "node")
    for g in groups[1:]:
        edges = edges.unionByName(star_edges(g, "g", "node"))
    labelled = with_component_size(connected_components(edges, rows.select("node")))
    return labelled.select(
        F.col("node.source_file_name").alias("source_file_name"),
        F.col("node.row_num").alias("row_num"),
        F.col("component.source_file_name").alias("cluster_file"),
        F.col("component.row_num").alias("cluster_row"),
        F.col("component_size").alias("cluster_size"),
    )


def near_duplicate_titles(model: StudyModel, threshold: float = 0.8) -> DataFrame:
    """Pairs of studies whose folded titles' word 3-shingle sets have Jaccard >= threshold."""
    survivors = model.survivor_columns(["brief_title"]).select(KEY, _folded("brief_title").alias("_title"))
    titles = with_word_shingles(survivors, F.col("_title"), "_shingles").select(KEY, "_shingles")
    pairs = similar_pairs(titles, KEY, "_shingles", threshold)
    return pairs.select(F.col("id_a").alias("key_a"), F.col("id_b").alias("key_b"), "jaccard")
