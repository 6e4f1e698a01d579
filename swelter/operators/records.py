"""Decoding, validating and enriching stream records, in both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions import wire
from swelter.functions.dates import parse_day
from swelter.functions.numbers import parse_measurement
from swelter.operators.enrich import DEPLOYED_RULES, HeatRules, enrich, uses_bad_number
from swelter.operators.evaluation import built_once, with_columns_evaluated_once
from swelter.operators.json_text import with_parsed_json
from swelter.operators.stations import filter_valid_dates

ENRICHED_RECORD_SCHEMA = (
    "sequence_no bigint, station_code string, obs_date string, obs_day date, heat_index double, "
    "alert string, enriched string"
)


def is_accepted() -> Column:
    return F.col("reason").isNull()


def rejected_value() -> Column:
    """Return the raw ``value`` for rejected records, and null for accepted ones to save space."""
    return F.when(~is_accepted(), F.col("value")).alias("value")


def parse_envelopes(records: DataFrame, json_col: str = "value") -> DataFrame:
    """Add the ``station_code`` and ``fields`` of each record's first station.

    ``reason`` is malformed_json or empty_envelope for a record that has no fields, otherwise null.
    """
    envelope = F.col("envelope")
    # Parsing sorts object keys, so with multiple stations read the key order from the raw JSON.
    keys = F.when(F.size(envelope) > 1, F.json_object_keys(json_col)).otherwise(
        F.map_keys(envelope)
    )
    parsed = with_parsed_json(
        records, "envelope", F.col(json_col), wire.JSON_OBJECT
    ).withColumn("station_code", F.get(keys, 0))
    extracted = with_columns_evaluated_once(
        parsed,
        station_code=F.col("station_code"),
        fields=envelope[F.col("station_code")].try_cast(wire.JSON_OBJECT),
    )
    reason = F.when(envelope.isNull(), "malformed_json").when(
        F.col("fields").isNull(), "empty_envelope"
    )
    return extracted.withColumn("reason", reason).drop("envelope")


def validate_fields(parsed: DataFrame) -> DataFrame:
    """Extract the summary columns from ``fields`` and record validation failures in ``reason``.

    A record is also rejected as missing_field if a measurement is absent, and as bad_number if
    enrichment would use one that is not a finite number. Unused non-numeric values are kept as
    NaN. The summary columns of a rejected record are null.
    """
    validated = (
        parsed.withColumns(
            {name: _field(name).cast("string") for name in wire.READINGS}
        )
        .withColumns(_parsed_readings())
        .withColumn("reason", F.coalesce("reason", _field_reject_reason()))
    )
    evaluated = with_columns_evaluated_once(
        validated, reason=F.col("reason"), **_accepted_readings()
    )
    return evaluated.withColumns(_accepted_labels())


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record into one row with its station and typed summary, or a reject ``reason``."""
    return validate_fields(parse_envelopes(records))


def enrich_records(records: DataFrame, rules: HeatRules = DEPLOYED_RULES) -> DataFrame:
    """Decode and enrich raw records in a narrow transformation, keeping one row per record."""
    return enrich_decoded(decode_records(records), rules)


def select_dated_heat_records(records: DataFrame) -> DataFrame:
    """Return the station, day, heat index and alert of accepted records that have a valid date."""
    return enrich(filter_valid_dates(decode_records(records))).select(
        "station_code", "obs_day", "sequence_no", "arrived_at", "heat_index", "alert"
    )


def enrich_decoded(decoded: DataFrame, rules: HeatRules = DEPLOYED_RULES) -> DataFrame:
    """Add ``obs_day``, ``heat_index``, ``alert`` and the enriched JSON; null for a rejected record.

    ``enriched_fields`` is the station's dashboard payload: the original fields plus any imputed
    mean, the heat index and the alert, with nulls replaced by "N/A". ``enriched`` serializes it as
    a stream record, and ``body`` as a request body. Spark prunes whichever columns are unused.
    """
    return (
        enrich(decoded, rules)
        .withColumn("computed_fields", _computed_fields())
        .withColumn("enriched_fields", _enriched_fields())
        .withColumns(_accepted_results())
        .drop("computed_fields")
    )


@built_once
def _parsed_readings() -> dict[str, Column]:
    return {name: parse_measurement(F.col(name)) for name in wire.READINGS}


@built_once
def _field_reject_reason() -> Column:
    all_present = F.least(*(_field(name).isNotNull() for name in wire.READINGS))
    return F.when(~all_present, "missing_field").when(uses_bad_number(), "bad_number")


@built_once
def _accepted_readings() -> dict[str, Column]:
    return _null_unless_accepted({name: F.col(name) for name in wire.READINGS})


@built_once
def _accepted_labels() -> dict[str, Column]:
    return _null_unless_accepted(
        {name: wire.json_string(_field(name)) for name in wire.LABEL_FIELDS}
    )


@built_once
def _computed_fields() -> Column:
    heat_map = _to_field_map(wire.HEAT_FIELDS)
    mean_map = _to_field_map({"temp_mean": wire.MEASUREMENT_FIELDS["temp_mean"]})
    return F.when(F.col("imputed"), F.map_concat(mean_map, heat_map)).otherwise(
        heat_map
    )


@built_once
def _enriched_fields() -> Column:
    merged = wire.merge_fields(F.col("fields"), F.col("computed_fields"))
    return F.when(is_accepted(), wire.fill_nulls(merged))


@built_once
def _accepted_results() -> dict[str, Column]:
    return _null_unless_accepted(
        {
            "obs_day": parse_day(F.col("obs_date")),
            "alert": F.col("alert"),
            "enriched": wire.encode_record(
                F.col("station_code"), F.col("enriched_fields")
            ),
            "body": F.to_json(F.array("enriched_fields")),
        }
    )


def _field(column_name: str) -> Column:
    return F.col("fields")[wire.SUMMARY_FIELDS[column_name]]


def _null_unless_accepted(columns: dict[str, Column]) -> dict[str, Column]:
    return {name: F.when(is_accepted(), value) for name, value in columns.items()}


def _to_field_map(column_to_field: dict[str, str]) -> Column:
    values = [F.col(column).cast("variant") for column in column_to_field]
    return F.map_from_arrays(F.lit(list(column_to_field.values())), F.array(*values))
