"""Tests for decoding, enriching and repairing stream records. The corrupt values are synthetic."""

import json

import pytest

from swelter.operators.records import decode_records, enrich_records
from swelter.plans.enrichment import validate_stream_records
from swelter.plans.ingest.stored import with_stream_record
from swelter.plans.recovery import repair_rejected_records
from swelter.sinks.output import read_rejects
from swelter.sources.tables import read_table
from tests.rows import (
    ABSENT,
    envelope,
    make_df,
    record,
    make_daily_summary,
    to_sorted_tuples,
    write_tables,
)

HEAT_FIELDS = {"TEMP_MED": 26.5, "HI": 28.04, "HI_ALERTA": "CAUTELA"}


@pytest.fixture
def records(spark):
    return lambda values: make_df(
        spark, "stream_records", map(record, range(len(values)), values)
    )


def test_decode_assigns_expected_reject_reasons(records):
    cases = {
        envelope(): None,
        f" \n{envelope()}\r\n": None,
        envelope(TEMP_MED=26.5, TEMP_MIN="junk"): None,
        envelope(TEMP_MED="junk", UMID_MED=None): None,
        envelope(TEMP_MIN=None, TEMP_MAX="junk", UMID_MED="junk"): None,
        "": "malformed_json",
        "null": "malformed_json",
        envelope()[:-1]: "malformed_json",
        envelope() + "}": "malformed_json",
        envelope() + ",0]": "malformed_json",
        envelope() + envelope(): "malformed_json",
        envelope().replace('"', "'"): "malformed_json",
        envelope(TEMP_MED=float("nan")): "malformed_json",
        json.dumps(envelope()): "malformed_json",
        f"[{envelope()}]": "malformed_json",
        "[" * 5000: "malformed_json",
        "{}": "empty_envelope",
        '{"A1": null}': "empty_envelope",
        '{"A1": "{}"}': "empty_envelope",
        '{"A1": {}}': "missing_field",
        envelope(TEMP_MIN=ABSENT, temp_min="22"): "missing_field",
        envelope(TEMP_MED="25,1"): "bad_number",
        envelope(TEMP_MED="1e999"): "bad_number",
        envelope(TEMP_MAX=True, UMID_MED=None): "bad_number",
        envelope(UMID_MED=[70]): "bad_number",
    }

    reasons = to_sorted_tuples(decode_records(records(cases)), "sequence_no", "reason")

    assert dict(zip(cases, (reason for _, reason in reasons))) == cases


def test_enriched_json_preserves_input_fields_and_fills_nulls(records):
    nested = {"battery": None, "channels": [1, None]}
    cases = [
        ({}, HEAT_FIELDS),
        ({"TEMP_MED": "26.50"}, HEAT_FIELDS | {"TEMP_MED": "26.50"}),
        ({"DC_NOME": None}, HEAT_FIELDS | {"DC_NOME": "N/A"}),
        ({"DC_NOME": ABSENT}, HEAT_FIELDS | {"DC_NOME": ABSENT}),
        ({"DC_NOME": 'CHÃ "D\\"\n'}, HEAT_FIELDS | {"DC_NOME": 'CHÃ "D\\"\n'}),
        ({"HI": -1, "HI_ALERTA": "?"}, HEAT_FIELDS),
        (
            {"SENSOR": nested, "RAIN": None},
            HEAT_FIELDS | {"SENSOR": nested, "RAIN": "N/A"},
        ),
        (
            {"UMID_MED": None},
            HEAT_FIELDS | dict.fromkeys(("UMID_MED", "HI", "HI_ALERTA"), "N/A"),
        ),
    ]

    enriched_df = enrich_records(
        records([envelope(**overrides) for overrides, _ in cases])
    )

    assert [
        json.loads(payload)
        for _, payload in to_sorted_tuples(enriched_df, "sequence_no", "enriched")
    ] == [{"A1": make_daily_summary(**expected)} for _, expected in cases]


def test_invalid_mean_is_not_overwritten_by_imputation(records):
    enriched_row = enrich_records(
        records([envelope(TEMP_MED="--", UMID_MED=None)])
    ).first()

    assert json.loads(enriched_row.body)[0]["TEMP_MED"] == "--"


def test_decode_uses_first_station_in_payload(records):
    value = json.dumps(
        {"Z1": make_daily_summary(), "A1": make_daily_summary(UMID_MED="junk")}
    )

    assert to_sorted_tuples(
        decode_records(records([value])), "station_code", "reason"
    ) == [("Z1", None)]


def test_encode_decode_round_trip(spark, awkward_dir):
    encoded_df = with_stream_record(read_table(spark, awkward_dir, "observations"))
    columns = encoded_df.drop("fetched_at").columns

    decoded_df = decode_records(encoded_df.select("response_pos", "value"))

    assert to_sorted_tuples(decoded_df, *columns) == to_sorted_tuples(
        encoded_df, *columns
    )


def test_validation_preserves_raw_value_of_rejected_record(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, stream_records=[record(1, envelope()), record(2, "{\n")]
    )

    validate_stream_records(spark, data_dir, output=output)

    rejects = to_sorted_tuples(
        read_rejects(spark, output), "source_id", "reason", "value"
    )
    assert rejects == [(2, "malformed_json", "{\n")]


def test_repair_writes_recovered_records_and_rejects_unrecoverable_ones(
    spark, tmp_path, output
):
    all_three_faults = json.dumps(
        envelope(TEMP_MED=ABSENT, TEMP_MIN="22,0", DC_NOME="A, B")
    )
    triple_encoded = json.dumps(json.dumps(envelope()))
    values = [envelope(), all_three_faults, triple_encoded]
    data_dir = write_tables(tmp_path, stream_records=map(record, range(3), values))

    repair_rejected_records(spark, data_dir, output=output)

    recovered_df = spark.read.parquet(
        f"{output}/repair_rejected_records/recovered_records"
    )
    assert [
        json.loads(payload) for (payload,) in to_sorted_tuples(recovered_df, "enriched")
    ] == [{"A1": make_daily_summary(**HEAT_FIELDS, TEMP_MIN="22.0", DC_NOME="A, B")}]
    assert to_sorted_tuples(read_rejects(spark, output), "source_id", "value") == [
        (2, triple_encoded)
    ]
