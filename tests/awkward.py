"""A small, seeded dataset for every input table, with far more dirty data than real inputs.

All data here, including the tokens and the malformed JSON, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta, timezone
from itertools import accumulate, count

from tests.rows import ABSENT, make_daily_summary, parse_utc

HOT_KEY_STATION = "K7"
# Codes that differ only in case, padding or leading zeros, and two that sort differently in UTF-16.
STATION_CODES = (
    HOT_KEY_STATION,
    "A1",
    "a1",
    "A1 ",
    "007",
    "7",
    "",
    'Q"\\/',
    "É1",
    "Ａ",
    "\U0001f321",
    "B2",
)
MOVED_STATION = "007"
UNCATALOGUED_STATION = "Z9"
STATION_NAMES = (
    None,
    "",
    " padded ",
    'SÃO "JOSÉ", 2\\',
    "two\nlines",
    "dos\r\nlines\r",
    "#hash",
    "N/A",
    '""',
    "\ttab",
)
BAD_DATES = (
    None,
    "",
    "2023-02-30",
    "2024-1-5",
    " 2024-01-15",
    "2024-01-15\n",
    "15/01/2024",
)
EXTREME_DATES = ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31")
EDGE_CASE_READINGS = (
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -9999.0,
    60.0,
    100.5,
    0.0,
    -0.001,
)
EDGE_CASE_FIELDS = (
    *(
        None,
        None,
        None,
        ABSENT,
        True,
        [],
        {"x": None},
        "",
        "25,1",
        "25d",
        "1_0",
        "nan",
        "1e999",
    ),
    *(" 28.5 ", "+2.9e1", ".5", "30.", "28\n", "٢٥", 0, -9999),
)
MALFORMED_JSON = (
    "",
    " ",
    "<html>",
    '[{"a":',
    "[] []",
    "{} x",
    "{'A1': {}}",
    "null",
    "7",
    '"text"',
)
FIRST_RUN_DATE = date(2024, 1, 5)
RUN_DAYS = 32


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    records = _generate_stream_records(rng)
    return {
        "stations": _generate_stations(rng),
        "observations": _generate_observations(rng),
        "ingest_runs": [*runs[:-1], (1, parse_utc("2018-01-16 02:30"))],
        "catalog_responses": _generate_catalog_responses(rng, runs),
        "daily_responses": _generate_daily_responses(rng, runs),
        "stream_status": _generate_status_checks(rng, runs),
        "stream_records": records,
        "routes": [
            (code, f"fake-{i % 8}")
            for i, code in enumerate((*STATION_CODES[:-2], "IDLE"))
        ],
        "device_outages": _generate_outages(rng, records),
        "telemetry_posts": _generate_posts(rng, records),
    }


def _generate_stations(rng: random.Random) -> list[tuple]:
    locations = [(-8.0, -35.0)] * 3 + [
        (90.0, 10.0),
        (0.0, 179.9),
        (-0.0, -180.0),
        (math.nan, 1.0),
    ]
    locations += [(-8 - rng.random(), -35 - rng.random()) for _ in range(4)] + [
        (-8.0, 181.0)
    ]
    states = ["PE"] * 7 + ["BA", "BA", "BA", "pe", None]
    entries = [
        (code, rng.choice("TM"), state, rng.choice(STATION_NAMES), *location, altitude)
        for code, state, location in zip(STATION_CODES, states, locations, strict=True)
        for altitude in [rng.choice((None, math.nan, 5.0, 700.0))]
    ]
    entries += [
        (
            code,
            rng.choice("TMX"),
            rng.choice(("PE", "PE ", None)),
            "again",
            None,
            None,
            None,
        )
        for code in (HOT_KEY_STATION, HOT_KEY_STATION, "A1", "B2", None, None, "SILENT")
    ]
    return _shuffled(rng, [(i * 3, *entry) for i, entry in enumerate(entries)])


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows, positions = [], count(1 << 40, 7)
    anomalies = list(
        accumulate(range(431), lambda prev, _: 0.8 * prev + rng.gauss(0, 1.2))
    )
    for code in (*STATION_CODES, UNCATALOGUED_STATION):
        days = 430 if code in STATION_CODES[:5] else rng.choice((1, 45, 150, 430))
        baseline, readings = rng.uniform(26, 33), None
        for days_ago in range(days, 0, -1):
            day = date(2024, 3, 2) - timedelta(days_ago)
            mean = rng.gauss(baseline + anomalies[days_ago], 0.5) + 2 * math.cos(
                days_ago / 58
            )
            mean += 3 * (code == MOVED_STATION and days_ago < 100)
            if readings is None or days_ago % 90 > 6:
                raw = (mean, mean - rng.uniform(2, 5), mean + 5, rng.uniform(5, 100))
                readings = [round(value, rng.choice((1, 2))) for value in raw]
            for _ in range(
                4 if code == HOT_KEY_STATION else rng.choices((0, 1, 2), (1, 17, 2))[0]
            ):
                reported = [
                    _maybe_replace(rng, value, EDGE_CASE_READINGS, 0.06)
                    for value in readings
                ]
                date_str = _maybe_replace(
                    rng, day.isoformat(), BAD_DATES + EXTREME_DATES, 0.02
                )
                fetched_at = _midnight(day) + timedelta(rng.choice((1, 1, 40)))
                row = (
                    next(positions),
                    code,
                    rng.choice(STATION_NAMES),
                    date_str,
                    *reported,
                    fetched_at,
                )
                rows += [row] * rng.choices((1, 2), (20, 1))[0]
    return _shuffled(rng, rows)


def _generate_runs(rng: random.Random) -> list[tuple]:
    start_times = [
        _midnight(FIRST_RUN_DATE)
        + timedelta(day, hours=_maybe_replace(rng, 9, (2.999, 3), 0.3))
        for day in range(RUN_DAYS)
        for _ in range(rng.choices((0, 1, 2), (1, 8, 1))[0])
    ]
    return list(zip(rng.sample(range(100, 900), len(start_times)), start_times))


def _generate_catalog_responses(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    def make_entry(code: str):
        fields = {
            "CD_ESTACAO": _maybe_replace(rng, code, (None, 7), 0.05),
            "SG_ESTADO": _maybe_replace(rng, "PE", ("pe", "BA", None, ["PE"]), 0.2),
            "DC_NOME": _maybe_replace(rng, "USUAL", STATION_NAMES, 0.1),
            "sg_estado": "PE",
        }
        return _maybe_replace(rng, fields, (None, "PE", {}, [fields]), 0.05)

    responses = [
        (
            run_id,
            kind,
            started_at,
            *_generate_response(
                rng, [make_entry(code) for code in rng.sample(STATION_CODES, 7)]
            ),
        )
        for run_id, started_at in runs
        for kind in "TMX"
    ]
    return _with_shuffled_ids(rng, responses)


def _generate_daily_responses(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    responses = []
    for run_id, started_at in runs:
        for code in rng.choices((*STATION_CODES, UNCATALOGUED_STATION), k=20):
            day = started_at.date() - timedelta(_maybe_replace(rng, 1, (2,), 0.1))
            summaries = [
                _maybe_replace(rng, _generate_fields(rng, day), (None, 5, {}), 0.05)
                for _ in range(rng.choices((0, 1, 2), (1, 10, 1))[0])
            ]
            fetched_at = started_at + timedelta(minutes=rng.choice((0, 5, 10)))
            responses.append(
                (run_id, code, day, fetched_at, *_generate_response(rng, summaries))
            )
    return _with_shuffled_ids(rng, responses)


def _generate_status_checks(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    statuses = ("UPDATING", "CREATING", "DELETING", "active", None)
    checks = [
        (
            started_at + timedelta(minutes=minutes),
            _maybe_replace(rng, "ACTIVE", statuses, 0.4),
        )
        for _, started_at in runs[2:10] + runs[15:-4]
        for minutes in rng.choices((-600, 0, 5, 7), k=3)
    ]
    return _with_shuffled_ids(rng, checks)


def _generate_stream_records(rng: random.Random) -> list[tuple]:
    rows, arrived_at = [], _midnight(FIRST_RUN_DATE)
    for sequence_no in range(1 << 35, (1 << 35) + 3 * 900, 3):
        arrived_at += timedelta(minutes=rng.choice((0, 0, 5, 55, 60, 180)))
        code = _maybe_replace(
            rng, HOT_KEY_STATION, (*STATION_CODES, UNCATALOGUED_STATION), 0.7
        )
        day = arrived_at.date() - timedelta(
            _maybe_replace(rng, 1, (0, 2, 3, 7, 8), 0.3)
        )
        fields = _maybe_replace(rng, _generate_fields(rng, day), (None, [], "{}"), 0.02)
        extras = _maybe_replace(
            rng, {}, ({"!second": make_daily_summary()}, {"!second": 5}), 0.05
        )
        payload = json.dumps(
            {code: fields} | extras, indent=rng.choice((None, None, 1))
        )
        bad_payloads = (
            *MALFORMED_JSON,
            "{}",
            payload[:-1],
            payload + "}",
            f"[{payload}]",
            *[json.dumps(payload)] * 4,
        )
        shard_and_key = (
            f"shard-{len(code) + (arrived_at.month > 1)}",
            _maybe_replace(rng, code, ("1",), 0.3),
        )
        rows.append(
            (
                sequence_no,
                *shard_and_key,
                arrived_at,
                _maybe_replace(rng, payload, bad_payloads, 0.08),
            )
        )
    return rows


def _generate_outages(rng: random.Random, records: list[tuple]) -> list[tuple]:
    outages = []
    for _, _, _, arrived_at, _ in rng.sample(records, 150):
        start = arrived_at + timedelta(minutes=rng.choice((-30, 0, 10)))
        end = start + timedelta(minutes=rng.choice((0, 10, 60, 2000)))
        token = f"fake-{_maybe_replace(rng, 0, range(1, 9), 0.6)}"
        status = rng.choice((500, 429, 204, None))
        outages.append((token, start, _maybe_replace(rng, end, (None,), 0.02), status))
    return _with_shuffled_ids(rng, outages)


def _generate_posts(rng: random.Random, records: list[tuple]) -> list[tuple]:
    posts = [
        (
            _maybe_replace(
                rng, sequence_no, (None, -1, records[0][0], records[0][0]), 0.2
            ),
            arrived_at
            + timedelta(seconds=rng.choice((-1, 0, 0.5, 400, 600, 600.000001, 9e4))),
            _maybe_replace(rng, 200, (299, 300, 199, 500, None), 0.4),
            _maybe_replace(rng, rng.randrange(900), (None, 2**31 - 1), 0.1),
        )
        for sequence_no, _, _, arrived_at, _ in rng.choices(records, k=1500)
    ]
    posts_with_ids = _with_shuffled_ids(rng, posts)
    return _shuffled(rng, posts_with_ids + posts_with_ids[:100])


def _generate_fields(rng: random.Random, day: date) -> dict:
    mean = round(rng.uniform(26, 36), 2)
    humidity = rng.randrange(100)
    readings = {
        "TEMP_MED": mean,
        "TEMP_MIN": 24.25,
        "TEMP_MAX": 37,
        "UMID_MED": humidity,
    }
    measurements = {
        name: _maybe_replace(
            rng, rng.choice((value, str(value))), EDGE_CASE_FIELDS, 0.08
        )
        for name, value in readings.items()
    }
    extras = ({"HI": -1, "HI_ALERTA": "?"}, {"RAIN": None, "temp_med": {"a": [None]}})
    edge_case_dates = (*BAD_DATES, EXTREME_DATES[0], 20240115, ABSENT)
    return make_daily_summary(
        **(measurements | _maybe_replace(rng, {}, ({"TEMP_MED": None}, *extras), 0.3)),
        DT_MEDICAO=_maybe_replace(rng, day.isoformat(), edge_case_dates, 0.05),
        DC_NOME=rng.choice((*STATION_NAMES, 5, ABSENT)),
    )


def _generate_response(
    rng: random.Random, elements: list
) -> tuple[int | None, str | None]:
    body = json.dumps(elements)
    return (
        _maybe_replace(rng, 200, (None, 199, 299, 300, 503), 0.1),
        _maybe_replace(
            rng, body, (None, *MALFORMED_JSON, body[:-1], body + "]", '{"a":[]}'), 0.1
        ),
    )


def _maybe_replace(rng: random.Random, value, replacements, probability: float):
    return rng.choice(replacements) if rng.random() < probability else value


def _with_shuffled_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return _shuffled(
        rng, [(row_id, *row) for row_id, row in enumerate(_shuffled(rng, rows))]
    )


def _shuffled(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)
