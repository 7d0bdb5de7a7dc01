"""Parsers for incident exports: CSV lines that end in a quoted ``"(lat, lon)"`` location.

``parse_locations`` reads only the end of each line, so it works on exports with any column layout.
``parse_incident_records`` parses and validates all eight fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.frames import with_columns_evaluated_once
from linkfield.functions import text

# The fields of an export, in order.
FIELDS = (
    "report_no",
    "reported_on",
    "occurred_on",
    "area",
    "offence",
    "address",
    "notes",
    "location",
)
HEADER_PATTERN = "\ufeff?" + ",".join(f'"?{name}"?' for name in FIELDS) + r"\s*"
OTHER_FIELDS_PATTERN = f"(?:,{text.CSV_FIELD}){{{len(FIELDS) - 1}}}"
RECORD_PATTERN = f'(?:{text.IDENTIFIER}|"{text.IDENTIFIER}"){OTHER_FIELDS_PATTERN}'
LOCATION = rf"\A\( *+({text.PLAIN_NUMBER}) *+, *+({text.PLAIN_NUMBER}) *+\)\z"


def extract_raw_locations(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and unvalidated ``latitude, longitude`` strings for lines ending in a location."""
    lat_field, lon_field, has_location = _last_two_fields()
    return lines.filter(has_location).select(
        "line_id",
        _strip_characters(lat_field, '"(').alias("latitude"),
        _strip_characters(lon_field, '")').alias("longitude"),
    )


def parse_locations(lines: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to each line, setting ``problem`` to no_location or unreadable on failure."""
    lat_field, lon_field, has_location = _last_two_fields()
    raw_coords = {
        "lat_text": _strip_characters(lat_field, '"()'),
        "lon_text": _strip_characters(lon_field, '"()'),
    }
    is_lat_numeric, is_lon_numeric = (
        text.matches(F.col(name), text.PLAIN_NUMBER) for name in raw_coords
    )
    rejection_reason = F.when(~has_location, "no_location").when(
        ~(is_lat_numeric & is_lon_numeric), "unreadable"
    )
    validated_lines = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, **raw_coords), problem=rejection_reason
    )
    coords = {
        name: F.expr(f"if(problem IS NULL, double({name}_text), NULL)")
        for name in ("lat", "lon")
    }
    return with_columns_evaluated_once(validated_lines, **coords).drop(*raw_coords)


def parse_incident_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse well-formed lines into typed reports. Empty strings and invalid dates or locations become null.

    The columns named in ``passthrough_cols`` are included in the output unchanged.
    """
    line = F.col("line")
    split_lines = with_columns_evaluated_once(
        lines.filter(text.matches(line, RECORD_PATTERN)),
        fields=text.split_csv_fields(line),
    )
    raw_fields = {
        name: text.unquote_csv_field(F.expr(f"fields[{i}]"))
        for i, name in enumerate(FIELDS)
    }
    typed_fields = {
        **{
            name: text.parse_iso_date(raw_fields[name])
            for name in ("reported_on", "occurred_on")
        },
        **{
            name: F.nullif(raw_fields[name], F.lit(""))
            for name in ("area", "offence", "address", "notes")
        },
    }
    lat, lon = (
        F.regexp_extract(raw_fields["location"], LOCATION, group).try_cast("double")
        for group in (1, 2)
    )
    return with_columns_evaluated_once(split_lines, lat=lat, lon=lon).select(
        raw_fields["report_no"].try_cast("bigint").alias("report_no"),
        "line_id",
        *(column.alias(name) for name, column in typed_fields.items()),
        "lat",
        "lon",
        *passthrough_cols,
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are neither records nor headers, with the rejection reason in ``problem``."""
    line = F.col("line")
    rejection_reason = (
        F.when(F.expr("coalesce(trim(line), '') = ''"), "blank")
        .when(
            text.matches(line, text.CSV_FIELD + OTHER_FIELDS_PATTERN), "bad_report_no"
        )
        .otherwise("not_eight_fields")
    )
    return lines.filter(
        ~text.matches(line, f"{RECORD_PATTERN}|{HEADER_PATTERN}")
    ).withColumn("problem", rejection_reason)


def latest_reports(records: DataFrame) -> DataFrame:
    """Return each report's latest version by ``reported_on``, breaking ties by highest ``origin, line_id``."""
    order_cols = ["reported_on", "origin", "line_id"]
    value_cols = [
        name for name in records.columns if name not in ("report_no", *order_cols)
    ]
    latest = records.groupBy("report_no").agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select("report_no", "latest.*").select(*records.columns)


def _last_two_fields() -> tuple[Column, Column, Column]:
    """Return the last two fields of ``line``, and whether both exist and the last contains ``)``."""
    suffix = F.substring_index(text.strip_trailing_commas(F.col("line")), ",", -2)
    has_location = suffix.isNotNull() & suffix.like("%,%)%")
    return text.first_field(suffix), text.second_field(suffix), has_location


def _strip_characters(field: Column, characters: str) -> Column:
    for character in characters:
        field = F.replace(field, F.lit(character))
    return F.trim(field)
