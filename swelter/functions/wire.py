"""The JSON and HTTP conventions shared by the weather service, the stream and the dashboard.

JSON objects are represented as ``map<string, variant>``, which preserves extra fields and
distinguishes quoted from unquoted numbers and missing fields from null ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.functions.heat import NOT_AVAILABLE
from swelter.functions.numbers import finite_or_null, is_finite, parse_measurement

JSON_OBJECT = "map<string, variant>"

# Mappings from column names to JSON field names.
MEASUREMENT_FIELDS = {
    "temp_mean": "TEMP_MED",
    "temp_min": "TEMP_MIN",
    "temp_max": "TEMP_MAX",
    "humidity": "UMID_MED",
}
LABEL_FIELDS = {"obs_date": "DT_MEDICAO", "station_name": "DC_NOME"}
SUMMARY_FIELDS = MEASUREMENT_FIELDS | LABEL_FIELDS
HEAT_FIELDS = {"heat_index": "HI", "alert": "HI_ALERTA"}
CATALOG_FIELDS = {
    "station_code": "CD_ESTACAO",
    "state": "SG_ESTADO",
    "station_name": "DC_NOME",
}

READINGS = tuple(MEASUREMENT_FIELDS)


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Extract a finite number, quoted or unquoted, returning null for anything else."""
    return finite_or_null(parse_measurement(value.cast("string")))


def json_kind(type_name: Column, value: Column) -> Column:
    """Return the JSON type of ``value``, given its ``schema_of_variant``.

    Numeric strings are classified separately from other strings.
    """
    is_numeric = is_finite(parse_measurement(value.cast("string")))
    return (
        F.when(
            type_name == "STRING",
            F.when(is_numeric, "numeric_string").otherwise("other_string"),
        )
        .when(type_name == "VOID", "json_null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def summary_from_fields(fields: Column) -> Column:
    """Build the summary struct from a JSON object, preserving types. Missing fields are null."""
    return F.struct(*(fields[name].alias(name) for name in SUMMARY_FIELDS.values()))


def summary_from_columns() -> Column:
    """Build the summary struct from the columns of a typed observation row."""
    return F.struct(
        *(F.col(column).alias(name) for column, name in SUMMARY_FIELDS.items())
    )


def encode_record(station_code: Column, payload: Column) -> Column:
    """Serialize a stream record as a JSON object keyed by station code, including null fields."""
    return F.to_json(F.create_map(station_code, payload), {"ignoreNullFields": "false"})


def merge_fields(fields: Column, updates: Column) -> Column:
    """Merge ``updates`` into ``fields``, overwriting existing keys."""
    unchanged = F.map_filter(
        fields, lambda name, _: ~F.array_contains(F.map_keys(updates), name)
    )
    return F.map_concat(unchanged, updates)


def fill_nulls(fields: Column) -> Column:
    """Replace null fields with "N/A". Nested nulls and missing fields are left unchanged."""
    default = F.lit(NOT_AVAILABLE).cast("variant")
    return F.transform_values(
        fields,
        lambda _, value: F.when(
            value.isNull() | F.is_variant_null(value), default
        ).otherwise(value),
    )


def is_success(http_status: Column) -> Column:
    """Return true for a 2xx status, and false for any other status or null (no response)."""
    return F.coalesce(http_status.between(200, 299), F.lit(False))


def catalog_path(station_type: Column) -> Column:
    return F.concat(F.lit("/estacoes/"), station_type)


def daily_path(start_date: Column, end_date: Column, station_code: Column) -> Column:
    dates = (start_date.cast("string"), end_date.cast("string"))
    return F.concat_ws("/", F.lit("/estacao/diaria"), *dates, station_code)


def telemetry_url(base_url: str, device_token: Column) -> Column:
    return F.concat(
        F.lit(f"{base_url.rstrip('/')}/api/v1/"), device_token, F.lit("/telemetry")
    )
