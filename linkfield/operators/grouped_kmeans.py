"""Fit a separate K-means model for each group of positions.

There is no limit on the number or size of groups: the models are stored in a table that is joined to
the positions, so a large group is spread over many tasks and no model is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkfield.functions.geometry import nearest_center_expr
from linkfield.functions.kernels import stack_arrow_columns, seed_centers
from linkfield.operators.kmeans import NEGLIGIBLE_ERROR, SEED, CONVERGENCE_GAIN
from linkfield.operators.seeding import distinct_positions, importance_sample
from linkfield.operators.skew import LookupTable
from linkfield.sources.positions import POSITION
from linkfield.storage.scratch import releasing_scratch, save

MODEL = (
    "positions bigint, centers array<struct<cluster_no: int, lat: double, lon: double>>"
)

# Move each center to its cluster mean. Reseed an empty cluster at the point farthest from its nearest center.
NEXT_CENTERS = """
    transform(
        concat(clusters.mean, if(needs_refill, array(farthest), array())),
        (center, i) -> struct(i AS cluster_no, center.lat AS lat, center.lon AS lon)
    )
"""


@releasing_scratch
def fit_groups(
    rows: DataFrame, group: str, row_id: str, k: int, seed: int = SEED
) -> DataFrame:
    """Fit k non-empty clusters per ``group`` value and return their ``cluster_no, lat, lon, points, sse``.

    ``group`` is a string or integer column. A group with fewer than k distinct positions gets one cluster
    per position. Each group converges independently, so its result does not depend on the others.
    """
    valid_rows = rows.where(F.col(group).isNotNull())
    positions = save(distinct_positions(valid_rows, [group, *POSITION], row_id))

    def build_model_lookup(df: DataFrame) -> LookupTable:
        return LookupTable(
            df, group, weight="positions", width=k, unsettled=F.count("centers")
        )

    models = build_model_lookup(_start_models(positions.table, group, k, seed))
    converged: list[DataFrame] = []
    while not converged or models.totals["unsettled"]:
        joined = models.attach(positions.table, group, centers="centers").where(
            "centers IS NOT NULL"
        )
        models = build_model_lookup(_update_group_centers(joined, group, k))
        converged.append(models.table.where("centers IS NULL"))
    clusters = reduce(DataFrame.union, converged).select(
        group, F.posexplode("clusters").alias("cluster_no", "cluster")
    )
    return clusters.select(
        group, "cluster_no", "cluster.center.*", "cluster.points", "cluster.sse"
    )


def _start_models(positions: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """Seed each group's centers from a sample of a few hundred of its positions."""
    moments = {
        "positions": "count(*)",
        "points": "sum(weight)",
        "mean_lat": "avg(lat)",
        "mean_lon": "avg(lon)",
        "scatter": "count(*) * (var_pop(lat) + var_pop(lon))",
    }
    summary = positions.groupBy(group).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in moments.items())
    )
    with_stats = LookupTable(summary, group, "positions").attach(
        positions, group, **{n: n for n in moments}
    )
    importance_terms = [
        F.expr("1 / positions"),
        F.expr("weight / points"),
        F.expr("try_divide(pow(lat - mean_lat, 2) + pow(lon - mean_lon, 2), scatter)"),
    ]
    schema = StructType([positions.schema[group], *StructType.fromDDL(MODEL)])
    arrow_schema = to_arrow_schema(schema)

    def init_model(sample: pa.Table) -> pa.Table:
        block = stack_arrow_columns(
            sample.sort_by("first_id").select(["weight", "lat", "lon"]).columns
        )
        centers = seed_centers(block[1:], block[0], k, seed).tolist()
        model = sample.slice(0, 1).to_pylist()[0]
        model["centers"] = [
            (cluster_no, *center) for cluster_no, center in enumerate(centers)
        ]
        return pa.Table.from_pylist([model], arrow_schema)

    samples = importance_sample(with_stats, POSITION, importance_terms, k, seed)
    samples = samples.select(group, "positions", "first_id", "weight", *POSITION)
    return samples.groupBy(group).applyInArrow(init_model, schema)


def _update_group_centers(positions: DataFrame, group: str, k: int) -> DataFrame:
    """Run one iteration and return each group's current ``clusters`` and next ``centers`` (null once converged)."""
    assigned = positions.withColumn(
        "nearest", nearest_center_expr("centers", k)
    ).select("*", "nearest.*")
    clusters = assigned.groupBy(group, "cluster_no").agg(
        F.expr("count(*) AS positions"),
        F.expr("max(size(centers)) AS k"),
        F.expr("sum(weight) AS points"),
        F.expr("sum(weight * sq_dist) AS sse"),
        F.expr("max(sq_dist) AS reach"),
        _position("max(centers[cluster_no].{})").alias("center"),
        _position("sum(weight * {}) / sum(weight)").alias("mean"),
        _position("max_by({}, sq_dist)").alias("farthest"),
    )
    sq_shift = "pow(mean.lat - center.lat, 2) + pow(mean.lon - center.lon, 2)"
    models = clusters.groupBy(group).agg(
        F.expr("sum(positions) AS positions"),
        F.expr(
            "sort_array(collect_list(struct(cluster_no, center, mean, points, sse))) AS clusters"
        ),
        F.expr("count(*) < max(k) AND max(reach) > 0 AS needs_refill"),
        F.expr("max_by(farthest, reach) AS farthest"),
        F.expr(
            f"nanvl(sum(points * ({sq_shift})), 0) > {CONVERGENCE_GAIN} * sum(sse) + {NEGLIGIBLE_ERROR}"
        ).alias("would_gain"),
    )
    centers = f"if(needs_refill OR would_gain, {NEXT_CENTERS}, NULL) AS centers"
    return models.select(group, "positions", "clusters", F.expr(centers))


def _position(sql_template: str) -> Column:
    return F.struct(
        *(F.expr(sql_template.format(name)).alias(name) for name in POSITION)
    )
