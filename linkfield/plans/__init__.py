"""Named queries that run the operators and jobs on a data directory with default settings.

Each query is a function of ``(spark, data_dir)``. Queries that run a job write its output to a scratch
directory; call the job directly to choose the output path. Each module has a ``<module>_sql``
counterpart with reference queries in plain DuckDB SQL, and the tests check that the results match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkfield.plans import (
    clusters,
    connectivity,
    deliveries,
    followers,
    ranks,
    streams,
    triangles,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (deliveries, followers, triangles, ranks, connectivity, clusters, streams)


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
