"""Jobs that clean, cluster and upsert raw incident exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import run_concurrently
from linkfield.jobs.clustering import write_centers
from linkfield.operators.cluster_reports import cluster_table, fit_from
from linkfield.operators.density import density_clusters
from linkfield.sources.incidents import (
    parse_incident_records,
    latest_reports,
    parse_locations,
    extract_raw_locations,
    get_rejected_lines,
)
from linkfield.sources.lines import is_table, read_lines
from linkfield.sources.positions import (
    POSITION,
    read_centers,
    read_points,
    filter_finite_points,
)
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Folder, Location, init_job_folder
from linkfield.storage.sinks import (
    read_delimited,
    write_csv,
    write_delimited,
    write_table,
)
from linkfield.storage.store import Store, TableSpec, split_into_loads, without_repeats

REPORT_SCHEMA = (
    "report_no bigint, line_id bigint, reported_on date, occurred_on date, area string, "
    "offence string, address string, notes string, lat double, lon double, origin string"
)


def clean_locations(
    spark: SparkSession, source: Location, output: Location, single_file: bool = False
) -> DataFrame:
    """Write each export line's trailing location as latitude,longitude CSV, without validation."""
    locations = extract_raw_locations(read_lines(spark, source))
    write_csv(locations.drop("line_id"), Folder(spark, output), single_file)
    return locations


def fit_hotspots(
    spark: SparkSession,
    source: Location,
    start_centers: Location,
    output: Location,
    k: int = 9,
) -> DataFrame:
    """Clean the locations of raw exports, store them and cluster them into k hotspots.

    Writes lat,lon lines and a table of rejected lines to ``cleaned``, which is reused on restart.
    Writes the centers and a table of clusters with their sizes to ``hotspots``.
    """
    job_dir = init_job_folder(
        spark, output, source=source, start_centers=start_centers, k=k
    )
    cleaned_dir = job_dir / "cleaned"
    hotspots_dir = job_dir / "hotspots"
    if not cleaned_dir.is_finished():
        lines = parse_locations(read_lines(spark, source))
        valid_lines = lines.filter("problem IS NULL")
        rejected_lines = lines.filter("problem IS NOT NULL")
        with cleaned_dir.publishing() as staging_dir:
            run_concurrently(
                spark,
                lambda: write_delimited(
                    valid_lines.select(*POSITION), staging_dir / "positions"
                ),
                lambda: write_table(
                    rejected_lines.drop(*POSITION), staging_dir / "skipped"
                ),
            )
    if hotspots_dir.is_finished():
        return spark.read.parquet((hotspots_dir / "clusters").path)
    positions = filter_finite_points(
        read_delimited(cleaned_dir / "positions", "lat double, lon double")
    )
    initial_centers = read_centers(spark, start_centers, k)
    clusters = cluster_table(
        spark, fit_from(positions, initial_centers), initial_centers.numbers
    )
    with hotspots_dir.publishing() as staging_dir:
        write_centers(clusters, staging_dir)
        write_table(clusters.coalesce(1), staging_dir / "clusters")
    return clusters


def find_dense_hotspots(
    spark: SparkSession,
    source: Location,
    output: Location,
    radius: float = 0.05005,
    min_points: int = 10,
) -> DataFrame:
    """Find hotspots of any shape and number by density-based clustering, labelling outliers as noise.

    Writes three tables: ``members`` (clustered points), ``noise`` (outliers) and ``sizes`` (the
    number of points and core points per hotspot).
    """
    labelled = density_clusters(
        read_points(spark, source).select("point_id", *POSITION), radius, min_points
    )
    members = labelled.filter("role != 'noise'")
    count_exprs = F.expr("count(*) AS points"), F.expr(
        "count_if(role = 'core') AS core_points"
    )
    sizes = members.groupBy("hotspot_id").agg(*count_exprs)
    noise = labelled.filter("role = 'noise'").select("point_id", *POSITION)
    with Folder(spark, output).publishing() as staging_dir:
        tables = {"members": members, "sizes": sizes, "noise": noise}
        run_concurrently(
            spark,
            *(
                partial(write_table, df, staging_dir / name)
                for name, df in tables.items()
            ),
        )
    return labelled.drop(*POSITION)


class IncidentTable:
    """A persistent table of the latest version of each report, regardless of load order."""

    def __init__(self, spark: SparkSession, location: Location):
        table_specs = {
            "reports": TableSpec(REPORT_SCHEMA, latest_reports),
            "rejected": TableSpec(
                f"{SCHEMAS['incident_lines']}, problem string", without_repeats
            ),
        }
        self.store = Store(Folder(spark, location), table_specs)

    def upsert(self, lines: DataFrame, by_file: bool = False) -> None:
        """Upsert a batch of export lines. This operation is idempotent.

        If the lines are numbered ``by_file``, ties between files go to the file name that sorts last.
        """
        records = parse_incident_records(
            lines.withColumn("origin", F.col("file_name") if by_file else F.lit("")),
            "origin",
        )
        with self.store.loading() as load:
            load.write_all(
                reports=latest_reports(records), rejected=get_rejected_lines(lines)
            )

    def reports(self) -> DataFrame:
        return self.store.read("reports").drop("origin")

    def rejected(self) -> DataFrame:
        """Return the lines that were neither records nor headers, with the reason in ``problem``."""
        return self.store.read("rejected")


def upsert_reports(
    spark: SparkSession, source: Location, table: Location, loads: int = 1
) -> DataFrame:
    """Upsert export lines into a table of the latest reports, in one or more batches.

    Text lines are identified by full file path and line number, so files may be loaded separately
    or together, in any order and more than once.
    """
    incident_table = IncidentTable(spark, table)
    for batch in split_into_loads(
        read_lines(spark, source, by_file=True), "line_id", loads
    ):
        incident_table.upsert(batch, by_file=not is_table(source))
    return incident_table.reports()
