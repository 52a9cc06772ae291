"""Parsing, validation and deduplication of sessions from JSON Lines exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType, StructField, StructType

from comeback.functions.dates import parse_day
from comeback.functions.visits import (
    HAS_VISIT_KEY,
    HIT_COUNT,
    REVENUE_MICROS,
    VISIT_KEY,
)
from comeback.sources.schemas import INTEGER, SESSION_SCHEMA, TEXT

# A visit that spans midnight is exported as two lines, so the key includes the date.
LINE_KEY = [*VISIT_KEY, "date"]

LINE_SUMMARY_COLUMNS = (
    *LINE_KEY,
    "geonetwork.country",
    f"IF(status = 'malformed', NULL, {HIT_COUNT}) AS n_hits",
    f"{REVENUE_MICROS} AS revenue_micros",
)

_ENVELOPE_SCHEMA = StructType(
    [
        StructField("content", ArrayType(SESSION_SCHEMA)),
        StructField("seal", INTEGER),
        StructField("unreadable", TEXT),
    ]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse payloads into session columns and add `fault`: 'malformed', 'no_key', 'bad_date' or null.

    Spark's JSON parser ignores anything after the first value. To verify that a payload holds
    exactly one value, it is wrapped in an envelope with a trailing checksum (`seal`).
    """
    envelope = expr(
        """concat('{"content":[', payload, '],"seal":', xxhash64(payload), '}')"""
    )
    is_well_formed = (
        "unreadable IS NULL AND seal = xxhash64(payload) AND array_size(content) = 1"
    )
    fault_expr = f"""
        CASE WHEN session IS NULL THEN 'malformed'
             WHEN NOT {HAS_VISIT_KEY} THEN 'no_key'
             WHEN {parse_day("date")} IS NULL THEN 'bad_date' END"""
    return (
        lines.withColumn(
            "envelope", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .selectExpr(*lines.columns, "envelope.*")
        .selectExpr(
            *lines.columns, f"IF({is_well_formed}, get(content, 0), NULL) AS session"
        )
        .selectExpr("*", "session.*")
        .selectExpr("* EXCEPT (session)", f"{fault_expr} AS fault")
    )


def with_load_status(parsed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Replace `fault` with `status`: the fault if there is one, otherwise 'loaded' or 'repeat'.

    A valid line is a duplicate ('repeat') if its key matches a line with a lower id or an existing
    session. The flag is joined back on the unique line id to avoid skew from heavily duplicated keys.
    """
    first_lines = (
        parsed.filter("fault IS NULL")
        .groupBy(*LINE_KEY)
        .agg(expr("min(line_id) AS line_id"))
    )
    if existing is not None:
        first_lines = first_lines.join(
            existing.select(*LINE_KEY), LINE_KEY, "left_anti"
        )
    status_expr = "coalesce(fault, IF(is_first, 'loaded', 'repeat')) AS status"
    flagged = parsed.join(
        first_lines.selectExpr("line_id", "true AS is_first"), "line_id", "left"
    )
    return flagged.selectExpr("* EXCEPT (fault, is_first)", status_expr)
