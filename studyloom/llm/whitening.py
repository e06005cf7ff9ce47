"""PCA whitening of embeddings by a weighted covariance over distinct vectors.

Rows with identical vectors form one group, which stands in the fit once: its weight is
its number of rows, or one if each distinct vector shall count alike.  Tasks sum weighted
vectors for the mean, then multiply centred blocks for the covariance, and only these
small matrices leave them.  Each distinct vector is whitened once, and rows fetch the
result of their vector by its digest.  Vectors that many rows share get several copies of
their result, so that their rows spread over several tasks.

Vectors are lists of whole numbers, so that equality and deviations are exact;
``on_grid`` makes them from floating-point embeddings.

Defined results: rows whose vector is NULL or has a NULL or non-finite entry are left out,
and so are those whose length is not the most frequent one (of equally frequent ones the
largest); rows that repeat get the same result; components without variance are left out,
so a table of equal vectors, like an empty one, gives no rows; a deviation beyond 64 bits
is NULL; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

COMPONENTS = 16
BLOCK_ROWS = 4096
HOT_ROWS = 50_000  # rows with one vector that one copy of its result serves
GRID_LIMIT = 2.0**40  # larger entries are cut to it, so that sums stay within 64 bits
LEAST_VARIANCE = 1e-12  # of the total; less is rounding

RESULT = "digest binary, copies int, deviation bigint, whitened array<double>, weight bigint"


def on_grid(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """``floor(steps * entry) + shift`` for each entry; NULL if an entry is NULL or not finite."""
    numbers = vector.cast("array<double>")
    broken = F.exists(numbers, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    limit = F.lit(GRID_LIMIT)
    cells = F.transform(
        numbers, lambda c: F.greatest(-limit, F.least(limit, F.floor(c * steps).cast("double"))).cast("bigint") + shift
    )
    return F.when(~broken, cells)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sum_cells(parts: DataFrame) -> np.ndarray:
    """The sum over tasks of each numbered cell, as one flat array."""
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(cells)])


def _sums(vectors: DataFrame) -> np.ndarray:
    """(total weight, weighted sum of each dimension), exact in 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            weights, x = batch["weight"].to_numpy(), _matrix(batch["x"])
            total = total + np.append(weights.sum(), (weights[:, None] * x).sum(axis=0))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    return _sum_cells(vectors.select("x", "weight").mapInArrow(run, "cell bigint, value bigint"))


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray, weight: int) -> np.ndarray:
    """The weighted covariance of a column of equally long lists, centred before multiplying."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                centred = _matrix(part[column]) - mean
                total += (centred * part["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = _sum_cells(vectors.select(column, "weight").mapInArrow(run, "cell bigint, value double"))
    return cells.reshape(len(mean), len(mean)) / weight


def whiten(rows: DataFrame, components: int = COMPONENTS, count_repeats: bool = False) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for rows of (vec_id, x).

    ``n`` is the total weight of the fit and ``deviation`` the sum over dimensions of
    ``(n * x - sum)^2``.  ``whitened`` has an entry per component, by falling variance, and
    ``explained`` each component's share of the total variance.  ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the identity.
    """
    spark = rows.sparkSession
    known = rows.where(F.col("x").isNotNull() & (F.size("x") > 0)).select(F.col("vec_id").cast("bigint"), "x")
    groups = reliable_checkpoint(known.groupBy("x").agg(F.count("*").alias("rows")))
    length = groups.groupBy(F.size("x").alias("length")).agg(F.sum("rows").alias("rows"))
    usual = length.orderBy(F.desc("rows"), F.desc("length")).first()
    empty = "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if usual is None:
        return spark.createDataFrame([], empty)
    weight = F.col("rows") if count_repeats else F.lit(1).cast("bigint")
    vectors = groups.where(F.size("x") == usual["length"]).withColumn("weight", weight)

    total, *sums = _sums(vectors).tolist()
    sums = np.array(sums)
    mean = sums / total
    covariance = _covariance(vectors, "x", mean, total)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * np.trace(covariance)]
    if not len(order):
        return spark.createDataFrame([], empty)
    projection = directions[:, order] / np.sqrt(variances[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = _matrix(part["x"])
                whitened = (x - mean) @ projection
                offsets = np.arange(0, whitened.size + 1, len(order), dtype=np.int32)
                far = total * x - sums
                fits = ((total * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                columns = {
                    "digest": part["digest"],
                    "copies": part["copies"],
                    "deviation": pa.array((far * far).sum(axis=1), mask=~fits),
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                    "weight": part["weight"],
                }
                yield pa.RecordBatch.from_pydict(columns)

    digest = F.unhex(F.sha2(F.to_binary(F.array_join("x", ","), F.lit("utf-8")), 256))
    copies = F.ceil(F.col("rows") / HOT_ROWS).cast("int")
    keyed = vectors.select(digest.alias("digest"), copies.alias("copies"), "weight", "x")
    results = reliable_checkpoint(keyed.mapInArrow(project, RESULT))
    whitened_covariance = _covariance(results, "whitened", np.zeros(len(order)), total)
    error = float(np.abs(whitened_covariance - np.eye(len(order))).max())

    # Few vectors can have so many rows, so their copies are few and small enough to travel.
    hot = F.broadcast(results.where("copies > 1").select("digest", "copies"))
    asked = known.select("vec_id", digest.alias("digest")).join(hot, "digest", "left")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.coalesce("copies", F.lit(1)))).drop("copies")
    copied = results.select("digest", "deviation", "whitened", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    explained = F.array(*(F.lit(float(v)) for v in variances[order] / np.trace(covariance)))
    return asked.join(copied, ["digest", "copy"]).select(
        "vec_id",
        F.lit(total).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
