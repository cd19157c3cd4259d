"""Small input tables covering the edge cases that the formats allow.

All names, readings and API responses are synthetic, and the malformed JSON is intentional. The
dates span a leap day, a daylight-saving transition and a time block boundary.
"""

import json
import math
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import NAN, write_inputs
from veleta.schemas import MEASURES

FIRST_HOUR = datetime(2024, 2, 27)
DAYS = 30

VALLEY_LOCATIONS = [
    (f"Valle {index}", -40 + index * 0.11, -63 + index * 0.07) for index in range(5)
]
DATELINE_LOCATIONS = [
    ("Este", -17.0, 179.95),
    ("Oeste", -17.1, -179.9),
    ("Borde", -17.05, 180.0),
    ("Otro Borde", -17.05, -180.0),
]
POLAR_LOCATIONS = [
    ("Polo", 90.0, 10.0),
    ("Casi Polo", 89.8, -170.0),
    ("Polo Sur", -90.0, 0.0),
]
NAME_VARIANT_LOCATIONS = [
    ("Río Ñandú", -31.0, -64.0),
    (unicodedata.normalize("NFD", "Río Ñandú"), -31.15, -64.0),
    ("  RIO \t NANDU ", -31.3, -64.0),
    ("rio nandu", -33.0, -64.0),
    ("Sin dato", 0.00001, -0.000123),
    ("", -0.0, 0.0),
    ("Paso ~ Faro* 100% & más+/🌵", -45.123456789012345, 100.0),
    ("Paso Ａ", -45.123456789012345, 100.0),
]
INVALID_LOCATIONS = [
    (None, -40.0, -63.0),
    ("Sin Lugar", None, -63.0),
    ("Sin Número", NAN, -63.0),
    ("Fuera", 91.0, 12345678.5),
    ("Valle 0", -39.0, -63.0),
    ("Valle 1", -39.89, -62.93),
]
# Enough coincident and nearby locations to trigger dense-cluster handling, plus an outward chain.
COINCIDENT_LOCATIONS = [(f"Torre {index:02}", 10.0, 20.0) for index in range(70)]
DENSE_GRID_LOCATIONS = [
    (f"Barrio {n:02}", 10 + n % 9 * 0.004, 20 + n // 9 * 0.02) for n in range(72)
]
CHAINED_LOCATIONS = [(f"Posta {index}", 10.0, 20.5 + index * 0.4) for index in range(4)]

LOCATIONS = (
    VALLEY_LOCATIONS
    + DATELINE_LOCATIONS
    + POLAR_LOCATIONS
    + NAME_VARIANT_LOCATIONS
    + INVALID_LOCATIONS
    + COINCIDENT_LOCATIONS
    + DENSE_GRID_LOCATIONS
    + CHAINED_LOCATIONS
)

VALID_TIMEZONES = ["America/New_York", "Asia/Kathmandu", "Pacific/Kiritimati"]
TIMEZONES = [*VALID_TIMEZONES, "Zona/Falsa", "+03:00", "PST", None]

# Boundary values for every threshold, plus out-of-range and missing values.
EDGE_VALUES = (
    [None, NAN, 10.0, 9.9, 20.0, -0.0, 0.04, -99.9, 60.0, 60.1, 35.0],
    [None, NAN, 65.9, 65.2, -1.9, 100.0, 127.0],
    [None, NAN, 4.8, 4.9, 50.0, 50.1, -1.0, 512.0],
    [None, NAN, 0.1, 0.125, -0.1, 655.3],
    [None, NAN, 61.5, 61.2, -1.0, -0.5, 255.0],
)


def build(folder: Path, seed: int = 7) -> str:
    """Write all seven tables to the folder."""
    rng = random.Random(seed)
    history = []
    for location in (
        VALLEY_LOCATIONS
        + DATELINE_LOCATIONS
        + POLAR_LOCATIONS[:2]
        + NAME_VARIANT_LOCATIONS[:2]
        + NAME_VARIANT_LOCATIONS[4:]
        + INVALID_LOCATIONS[:3]
    ):
        history += _generate_poll_rows(
            rng, location, range(rng.choice([0, 0, 3]), DAYS - rng.choice([0, 0, 2]))
        )
    for location in (
        COINCIDENT_LOCATIONS[::7]
        + DENSE_GRID_LOCATIONS[::9]
        + CHAINED_LOCATIONS
        + [("Ya No Listada", 5.0, 5.0)]
    ):
        history += _generate_poll_rows(rng, location, range(16, 19))
    history += _make_outage_boundary_rows()

    batch = rng.sample(history, 30)
    batch += [(*row[:1], 33.3, *row[2:]) for row in rng.sample(history, 30)]
    for location in [VALLEY_LOCATIONS[0], INVALID_LOCATIONS[0], ("Nueva", 1.0, 1.0)]:
        batch += _generate_poll_rows(rng, location, [5, DAYS - 1, DAYS])
    variant = [
        (
            city,
            time,
            wind,
            rng.choice([NAN, None, 70.5]),
            celsius,
            rng.choice([None, 80]),
            3,
            *rest,
        )
        for time, celsius, _, wind, _, _, city, *rest in batch
    ]
    rng.shuffle(history)
    return write_inputs(
        folder,
        ciudades=LOCATIONS + VALLEY_LOCATIONS[:1],
        ciudades_metadata=_generate_metadata_rows(rng),
        clima_horario=history,
        clima_lote=batch,
        clima_variante=variant,
        forecast_responses=_generate_forecast_responses(rng),
        geocode_responses=_generate_geocode_responses(rng),
    )


def _generate_measures(rng: random.Random, hour: int) -> list:
    is_raining = hour // 5 % 4 == 0 and rng.random() < 0.6
    values = [
        round(
            12
            + 6 * math.sin(hour * math.pi / 12)
            + 9 * math.sin(hour / 90)
            + rng.random(),
            1,
        ),
        float(rng.randint(40, 100)),
        round(32 + 22 * math.sin(hour / 13) + rng.uniform(-4, 4), 1),
        round(rng.uniform(0.1, 4), 1) if is_raining else 0.0,
        61.0 if is_raining else float(rng.randint(0, 3)),
    ]
    return [
        rng.choice(edge) if rng.random() < 0.03 else x
        for x, edge in zip(values, EDGE_VALUES)
    ]


def _generate_poll_rows(rng: random.Random, location: tuple, days) -> list[tuple]:
    rows = []
    for day in days:
        midnight = FIRST_HOUR + timedelta(days=day)
        missing_hours = range(start := rng.randint(0, 90), start + rng.randint(1, 8))
        flatline_hours = range(start := rng.randint(0, 90), start + rng.randint(5, 7))
        delays = [timedelta(hours=hours) for hours in (-5, 12, 12, 12, 200)]
        delays += [timedelta(hours=12, microseconds=micros) for micros in (1, 500_000)]
        for delay in rng.sample(delays, rng.choice([0] + [1] * 12 + [2, 2, 3, 6])):
            for hour in set(range(24)) - set(missing_hours):
                values = _generate_measures(rng, day * 24 + hour)
                if hour in flatline_hours:
                    values[0] = 7.7
                rows.append(
                    _make_raw_row(
                        midnight + timedelta(hours=hour),
                        values,
                        location,
                        midnight + delay,
                    )
                )
    duplicates = rng.sample(rows, len(rows) // 50)
    return (
        rows
        + duplicates
        + [
            _make_partition_mismatch_row(rng, row)
            for row in rng.sample(rows, len(rows) // 50)
        ]
    )


def _make_partition_mismatch_row(rng: random.Random, row: tuple) -> tuple:
    """Shift the row's timestamp so it no longer matches its `fecha` and `hora` partition values."""
    shifted_time = datetime.fromisoformat(row[0]) + timedelta(
        hours=rng.choice([-30, -3, 1, 12])
    )
    return (shifted_time.isoformat(timespec="minutes"), *row[1:])


def _make_outage_boundary_rows() -> list[tuple]:
    """Return polls spaced exactly 36 hours apart, and one microsecond either side of that."""
    fetched_at, rows = datetime(2024, 3, 9, 2, 30), []
    for micros in (-1, 0, 1, -1, 0):
        rows.append(
            _make_raw_row(
                FIRST_HOUR,
                [1.0, 2.0, 60.0, 0.0, 0.0],
                ("A Ratos", 2.0, 2.0),
                fetched_at,
            )
        )
        fetched_at += timedelta(hours=36, microseconds=micros)
    return rows


def _make_raw_row(
    hour: datetime, values: list, location: tuple, fetched_at: datetime
) -> tuple:
    time = hour.isoformat(timespec="minutes")
    return (time, *values, *location, fetched_at.isoformat(), time[:10], time[11:13])


def _generate_metadata_rows(rng: random.Random) -> list[tuple]:
    locations = (
        VALLEY_LOCATIONS[1:]
        + DATELINE_LOCATIONS
        + NAME_VARIANT_LOCATIONS
        + INVALID_LOCATIONS[1:]
        + COINCIDENT_LOCATIONS[:3]
        + DENSE_GRID_LOCATIONS[-2:]
    )
    locations += [
        VALLEY_LOCATIONS[2],
        VALLEY_LOCATIONS[2],
        NAME_VARIANT_LOCATIONS[4],
        ("Sin Uso", 3.0, 3.0),
    ]
    return [
        (
            name,
            index,
            name.upper(),
            rng.choice([latitude, latitude, 12.0, NAN, None]),
            rng.choice([longitude, -longitude]),
            rng.choice([None, NAN, *range(0, 2000, 250)]),
            rng.choice(["Norte", "Sur", None]),
            "XX",
            rng.choice(["Alta", "alta", "Baja", "Sin dato", None, None]),
            TIMEZONES[index % len(TIMEZONES)],
            rng.choice([None, 0, -5, 120, 4_000_000_000]),
            rng.choice(
                ["2024-02-19T06:00:00", "2024-03-25T06:00:00", "2024-05-01T06:00:00"]
            ),
        )
        for index, (name, latitude, longitude) in enumerate(locations)
    ]


TIMES_JSON = '"time": ["2024-03-10T02:00", "2024-02-29T23:30"]'

# Maps each forecast response body to its expected rejection reason, or None if it is valid.
FORECAST_BODIES = {
    '{"hourly": {%s, "temperature_2m": [5, null], "weather_code": [61.0, 3e0]}}'
    % TIMES_JSON: None,
    '\n {"hourly": {"precipitation": [null, null], %s, "cloud/cover": ["x"]}}\n'
    % TIMES_JSON: None,
    '{"hourly": {%s, "wind_speed_10\\u006d": [-0.0, 0.30000000000000004]}}'
    % TIMES_JSON: None,
    '{"hourly": {%s, "Precipitation": 1}, "hourly_units": {"time": "\\u00b0C"}}'
    % TIMES_JSON: None,
    '{"hourly": {"time": [], "precipitation": []}, "hourly_units": {"precipitation": 5}}': None,
    '{"hourly": {%s}} and more' % TIMES_JSON: "bad_json",
    '{"hourly": {%s}}]' % TIMES_JSON: "bad_json",
    '{"hourly": {%s}}, {}' % TIMES_JSON: "bad_json",
    '{"hourly": {%s}' % TIMES_JSON: "bad_json",
    '[{"hourly": {%s}}]' % TIMES_JSON: "bad_json",
    "{'hourly': {'time': []}}": "bad_json",
    "<html>" + "🌩" * 300: "bad_json",
    "null": "bad_json",
    "": "bad_json",
    None: "bad_json",
    "{}": "no_time",
    '{"hourly": [1]}': "no_time",
    '{"Hourly": {%s}}' % TIMES_JSON: "no_time",
    '{"hourly": {"time": null}}': "no_time",
    '{"hourly": {"time": "[]", "precipitation": 1}}': "no_time",
    '{"hourly": {%s, "precipitation": [1]}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": []}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": null}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": "[1, 2]"}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": [1, "2"]}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": ["NaN", null]}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": [true, 1]}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {%s, "precipitation": [[1], [2]]}}' % TIMES_JSON: "bad_arrays",
    '{"hourly": {"time": ["soon"], "precipitation": [1, 2]}}': "bad_arrays",
    '{"hourly": {"time": ["2023-02-29T00:00"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01T24:00"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01T00:60"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01 00:00"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01T00:00:00"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01T00:00\\n"]}}': "bad_time",
    '{"hourly": {"time": ["2024-03-01T00:00", null]}}': "bad_time",
    '{"hourly": {"time": [1709251200]}}': "bad_time",
}


def _generate_forecast_responses(rng: random.Random) -> list[tuple]:
    def make_valid_body() -> str:
        readings = [_generate_measures(rng, hour) for hour in range(6)]
        columns = [
            [None if x is NAN else x for x in column] for column in zip(*readings)
        ]
        arrays = dict(zip(MEASURES, columns))
        times = [f"2024-04-01T{hour:02}:00" for hour in range(6)]
        return json.dumps({"latitude": 0.5, "hourly": {"time": times, **arrays}})

    edge_cases = [(200, body) for body in FORECAST_BODIES]
    edge_cases += [
        (None, None),
        (203, make_valid_body()),
        (429, '{"error": true}'),
        (500, None),
    ]
    responses = []
    for run_id, (status, body) in enumerate(edge_cases):
        date = rng.choice(["2024-03-31", "2024-04-01"])
        fetched_at = (
            datetime(2024, 3, 10) + timedelta(minutes=30 * rng.randint(0, 30))
        ).isoformat()
        responses.append(
            (
                run_id,
                *rng.choice(VALLEY_LOCATIONS + INVALID_LOCATIONS),
                date,
                status,
                body,
                fetched_at,
            )
        )
        responses.append(
            (
                run_id,
                *rng.choice(VALLEY_LOCATIONS + NAME_VARIANT_LOCATIONS),
                date,
                200,
                make_valid_body(),
                fetched_at,
            )
        )
    # Duplicate one response within its own run, and again in a much later run.
    responses += [responses[1], (999, *responses[1][1:])]
    return [(index, *response) for index, response in enumerate(responses)]


def _generate_geocode_responses(rng: random.Random) -> list[tuple]:
    def make_valid_body() -> str:
        match = {
            "id": rng.choice([1, 1, 2**53 + 1]),
            "name": "Añil",
            "latitude": 1,
            "extra": [1],
        }
        match |= rng.choice(
            [{}, {"admin1": "Alta"}, {"admin1": "alta", "population": 500.0}]
        )
        return json.dumps({"results": [rng.choice([match] * 5 + [{}]), {"id": 9}]})

    no_match_bodies = [
        "{}",
        '{"results": []}',
        '{"results": null}',
        '{"results": {"id": 1}}',
    ]
    edge_cases_by_date = {
        "2024-02-26": [],
        "2024-03-04": [(None, None)],
        "2024-03-11": [(200, body) for body in no_match_bodies],
        "2024-03-18": [(200, make_valid_body() + "x"), (200, "[]")],
        "2024-03-25": [(203, make_valid_body())],
    }
    names = (
        [name for name, _, _ in VALLEY_LOCATIONS + NAME_VARIANT_LOCATIONS]
        + [None, "Nueva"]
        + ["Valle 0"] * 12
    )
    responses = [("2024-04-01", "Valle 1", 200, "{}", "2024-04-01T06:00:00")]
    for date, edge_cases in edge_cases_by_date.items():
        outcomes = [(name, 200, make_valid_body()) for name in names] + [
            ("Este", *e) for e in edge_cases
        ]
        responses += [
            (date, *outcome, f"{date}T06:00:0{rng.randint(0, 1)}")
            for outcome in outcomes
        ]
    rng.shuffle(responses)
    return [(index, *response) for index, response in enumerate(responses)]
