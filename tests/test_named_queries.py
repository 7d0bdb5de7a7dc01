"""Test every named query against sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkfield.plans import discover_queries
from linkfield.session import configured
from tests.conftest import LARGE_DATA_SETTINGS
from tests.definitions import REFERENCE_IMPLEMENTATIONS, assert_matches_reference
from tests.guarantees import PROPERTY_CHECKS
from tests.sql_support import assert_same_table, run_sql, get_sql_by_query_name
from tests.tables import write_tables

QUERIES = discover_queries()
SQL = get_sql_by_query_name()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcomes(request, spark) -> tuple[str, dict[str, Future]]:
    """Run the selected queries concurrently on each dataset and return its directory and futures by query name.

    The edge-case ("odd") dataset runs with the large-data settings.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    names = [case["name"] for case in cases if case["outcomes"] == request.param]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    settings = LARGE_DATA_SETTINGS if request.param == "odd" else {}
    with configured(spark, settings), ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return data_dir, {
            name: (stream_pool if "stream" in name else batch_pool).submit(
                run_query, name
            )
            for name in names[::-1]
        }


def test_every_query_has_reference_sql_or_property_check():
    assert sorted(QUERIES) == sorted([*SQL, *PROPERTY_CHECKS])
    assert REFERENCE_IMPLEMENTATIONS.keys() <= SQL.keys()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_and_reference_implementation(outcomes, name):
    data_dir, futures = outcomes
    assert_same_table(futures[name].result(), run_sql(data_dir, SQL[name]))
    if name in REFERENCE_IMPLEMENTATIONS:
        assert_matches_reference(futures[name].result(), name, data_dir)


@pytest.mark.parametrize("name", PROPERTY_CHECKS)
def test_query_passes_property_checks(outcomes, name):
    data_dir, futures = outcomes
    PROPERTY_CHECKS[name](futures[name].result().to_pandas(), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_large_k",
        "follow_communities",
        *(name for name in PROPERTY_CHECKS if name.startswith("approx")),
    ],
)
def test_properties_hold_when_sketches_and_samples_reach_capacity(
    spark, medium_dir, name
):
    PROPERTY_CHECKS[name](
        QUERIES[name](spark, medium_dir).toArrow().to_pandas(), medium_dir
    )


def test_approx_triangle_count_is_within_bounds_when_sampling(spark, large_dir):
    estimate = QUERIES["approx_triangle_count"](spark, large_dir).toArrow().to_pandas()
    PROPERTY_CHECKS["approx_triangle_count"](estimate, large_dir)
    assert (
        estimate.triangles_estimate[0]
        != run_sql(large_dir, SQL["triangle_list"]).num_rows
    )


# Synthetic outliers: latitudes with a missing decimal point, and latitudes that grow exponentially.
@pytest.mark.parametrize(
    "outliers",
    [
        [(410312, -97.455), (388821, -90.1), (296604, -114.2)],
        [(41 * 2**i, -97) for i in range(41)],
    ],
    ids=["three", "doubling"],
)
def test_kmeans_large_k_beats_farthest_first_baseline_with_outliers(
    spark, large_dir, tmp_path, outliers
):
    points = run_sql(
        large_dir, "SELECT point_id, NULL, NULL, lat, lon FROM incident_points"
    )
    rows = [*zip(*(column.to_pylist() for column in points.columns), strict=True)]
    assert len({row[3:] for row in rows}) >= 50_000
    rows += [(10**12 + i, None, None, *position) for i, position in enumerate(outliers)]
    data_dir = write_tables(tmp_path, incident_points=rows)
    PROPERTY_CHECKS["kmeans_large_k"](
        QUERIES["kmeans_large_k"](spark, data_dir).toArrow().to_pandas(), data_dir
    )


@pytest.mark.parametrize("name", ["kmeans_large_k", "kmeans_per_area"])
def test_seeded_fits_are_independent_of_row_order_and_partitioning(
    spark, medium_dir, tmp_path, name
):
    points_df = spark.read.parquet(f"{medium_dir}/incident_points.parquet")
    points_df.orderBy(F.rand(1)).repartition(5).write.parquet(
        f"{tmp_path}/incident_points.parquet"
    )
    assert_same_table(
        *(
            QUERIES[name](spark, data_dir).toArrow()
            for data_dir in (medium_dir, str(tmp_path))
        )
    )
