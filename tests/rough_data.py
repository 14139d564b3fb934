"""A small edge-case dataset covering every input, within the limits of each input's contract.

All data is synthetic, including the deliberately corrupted JSON. Values are sampled from small
pools, so ties, duplicates and nulls are common. The data is also skewed: one driver and one
session each account for about a third of the results.
"""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql.types import ArrayType, StructType

from gridledger.schemas.catalogs import CAR_FETCH, TRACK_FETCH
from gridledger.schemas.results import DOCUMENT_HEADER, ENTRY, SIMSESSION, STAGED_RESULT
from gridledger.schemas.seasons import WEEK_DOCUMENT, FORECAST, SEASON
from gridledger.schemas.sessions import LAP, LOG_EVENT, SESSION_HEADER
from gridledger.schemas.types import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP
from gridledger.sources.inputs import INPUT_SCHEMAS
from tests.support import at, append_input_file

BASE_DATES = [
    at(day)
    for day in ("2023-03-31", "2023-06-30", "2024-03-31", "2024-07-01", "2024-12-01")
]
TIMESTAMPS = [
    day + timedelta(hours=hours, microseconds=micros)
    for day in BASE_DATES
    for hours, micros in [
        (0, 0),
        (0, -1),
        (1, 0),
        (2, 0),
        (4, 1),
        (23, 0),
        (24, 0),
        (25, 0),
    ]
]
ISO_TIMES = [timestamp.isoformat().replace("+00:00", "Z") for timestamp in TIMESTAMPS]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05\n",
    "tbd",
    "",
]
SESSION_IDS = list(range(1, 50)) + [2**33, -4]
DRIVER_IDS = list(range(1, 20)) + [0, 0, 2**32]
URLS = ["forecast/a", "forecast/A", "forecast/b", "forecast/unknown"]

VALUES_BY_TYPE = {
    BIGINT: [0, 1, 1, 2, -1, 255, 256, 2**31, -(2**31) - 1],
    BOOLEAN: [True, False],
    DOUBLE: [0.0, 1.5, -2.25, 1234567.125],
    STRING: ["", " ", "a", "A", "a ", "é", "é", "￮", "\U0001f3c1", 'x\n"y"\\\r\t'],
    TIMESTAMP: [
        at("1970-01-01"),
        at("1969-12-31 23:59:59.5"),
        at("2024-01-01 10:00:00.123"),
    ],
}
VALUES_BY_COLUMN = {
    "subsession_id": SESSION_IDS + [1] * 25,
    "cust_id": DRIVER_IDS + [7] * 11,
    "group_id": [1, 2, 7, 7, -5],
    "simsession_number": [0] * 8 + [-1],
    "simsession_type": [6] * 8 + [3],
    "license_category_id": [1, 1, 1, 2, 6, 7],
    "license_category": ["Oval", "Oval", "oval", "Road"],
    "season_year": [2023, 2024],
    "season_quarter": [1, 1, 2],
    "season_id": [1, 2, 3],
    "race_week_num": [0, 1, 2, -1],
    "event_type": [5, 5, 2],
    "car_id": [1, 2, 3],
    "track_id": [1, 2, 3],
    "series_id": list(range(9)),
    "oldi_rating": [-1, 0, 1300, 1350, 1350, 1399],
    "newi_rating": [-1, -51, 0, 49, 1300, 1350, 1350, 1399, 2**31],
    "finish_position": [-1, 0, 0, 1, 2, 3, 3, 9],
    "incidents": [0, 0, 0, 4],
    "reason_out_id": [0, 0, 32],
    "best_lap_time": [-1, 0, *range(900, 930)],
    "lap_number": list(range(-1, 9)),
    "lap_time": [-1, 0, 900, 901, 905, 929],
    "lap_position": [1, 2, 3],
    "session_time": [-1, 10, 20, 30, 40],
    "lap_events": [
        [],
        [],
        [],
        [],
        ["pitted"],
        ["Pitted"],
        [None],
        ["invalid", "pitted"],
    ],
    "max_weeks": [1, 2, 3],
    "drops": [0, 1, 4],
    "precip_chance": [-1, 0, 1, 49, 50],
    "weather_url": URLS,
    "session_times": [
        [],
        [None, "tbd"],
        ISO_TIMES[::2],
        [*ISO_TIMES, "2024-07-01T02:00:00+02:00"],
    ],
    "opens": DATES,
    "closes": DATES,
    "start_date": DATES,
}
WRONG_TYPE_VALUES = ["n/a", "12", "", 7, 1.5, True, [], [1], {}, {"a": [1]}]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [\n] ",
    "{}",
    "null",
    '"[]"',
    "[1]",
    "[{}]",
    "[[{}]]",
    "[{}, null]",
    '{"error": "too many requests"}',
    "<html>Down for maintenance</html>",
    '[{"subsession_id": 1, "season_id": 1}',
    '[{"subsession_id": 1}] and more',
    '[{"subsession_id": 1}][{"subsession_id": 2}]',
    '[{"subsession_id": 1}],[{"subsession_id": 2}]',
    "[{'subsession_id': 1}]",
    '[{"subsession_id": 1, "session_results": [{"results": [{"cust_id": oops}]}]}]',
    '{"season_id": 1} and more',
    '{"season_id": 1, "schedules": [{"race_week_num": 1}',
    '{"season_id": "1"}',
    '[{"season_id": 1}]',
]
EDGE_CASE_PATHS = [
    "results/held/a.json",
    "results/a.json.tmp",
    "results/.json",
    "results/a.JSON",
    "results/a.json\n",
    "a.json",
    "results/",
]


class EdgeCaseDataGenerator:
    """Generates random rows for each input; the output is deterministic for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.versions = []
        template = self.row(STAGED_RESULT)
        for _ in range(700):
            overrides = {
                name: self.value(name, BIGINT)
                for name in VALUES_BY_COLUMN
                if name in template
            }
            self.versions.append(self.varied(template | overrides, STAGED_RESULT, 4))
            if self.chance(0.3):
                self.versions.append(self.varied(self.versions[-1], STAGED_RESULT, 2))

    def chance(self, probability):
        return self.random.random() < probability

    def pick(self, pool):
        return self.random.choice(pool)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def value(self, name, data_type):
        if self.chance(0.08):
            return None
        if name in VALUES_BY_COLUMN:
            return self.pick(VALUES_BY_COLUMN[name])
        if isinstance(data_type, StructType):
            return self.row(data_type)
        if isinstance(data_type, ArrayType):
            return self.some(lambda: self.value("", data_type.elementType), 3)
        return self.pick(VALUES_BY_TYPE[data_type])

    def row(self, schema):
        return {field.name: self.value(field.name, field.dataType) for field in schema}

    def varied(self, row, schema, num_fields):
        return row | self.row(self.random.sample(schema.fields, num_fields))

    def spoiled(self, value):
        """Corrupt a JSON value by randomly dropping fields or substituting wrongly typed values."""
        if self.chance(0.01):
            return self.pick(WRONG_TYPE_VALUES)
        if isinstance(value, dict):
            return {
                k: self.spoiled(v) for k, v in value.items() if not self.chance(0.01)
            }
        return list(map(self.spoiled, value)) if isinstance(value, list) else value

    def body(self, value):
        json_options = {"indent": self.pick([None, 1]), "sort_keys": self.chance(0.5)}
        value = self.spoiled(value) if self.chance(0.6) else value
        return json.dumps(
            value,
            default=datetime.isoformat,
            ensure_ascii=self.chance(0.5),
            **json_options,
        )

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def with_nan(self, row, column):
        return row | {column: float("nan")} if row[column] == 1.5 else row

    def result_history(self):
        rows = [
            self.with_nan(row, "old_cpi")
            | {"cust_id": row["cust_id"] or 0, "loaddate": self.pick(TIMESTAMPS[::4])}
            for row in self.with_repeats(self.versions)
            if row["subsession_id"] not in (None, 5, 6, 7, 8) and self.chance(0.9)
        ]
        return self.with_repeats(rows)

    def result_batches(self):
        rows = self.with_repeats(self.random.sample(self.versions, 400))
        return [
            self.with_nan(row, "old_cpi") | {"batch_at": self.pick(TIMESTAMPS)}
            for row in rows
        ]

    def document(self):
        def make_team_member():
            laps = self.pick([None, 0, 0, 3, 10])
            return {"cust_id": self.pick([None, *range(300)]), "laps_complete": laps}

        def make_simsession():
            row = self.pick(session_rows)
            entry = {name: row[name] for name in ENTRY.names}
            team = entry | {
                "team_id": -9,
                "driver_results": self.some(make_team_member, 5),
                "Livery": {},
            }
            results = self.some(
                lambda: self.pick([entry, entry, team, team, None, {}]), 3
            )
            return {name: row[name] for name in SIMSESSION.names} | {"results": results}

        subsession_id = self.pick(self.versions)["subsession_id"]
        session_rows = [
            row for row in self.versions if row["subsession_id"] == subsession_id
        ]
        return self.row(DOCUMENT_HEADER) | {
            "subsession_id": subsession_id,
            "start_time": self.pick(ISO_TIMES),
            "session_results": (
                self.some(make_simsession, 4) if self.chance(0.9) else None
            ),
        }

    def result_files(self):
        well_formed_bodies = [self.body(self.some(self.document, 4)) for _ in range(50)]
        files = [
            (f"results/{n % 40} a.json", body)
            for n, body in enumerate(well_formed_bodies + MALFORMED_BODIES)
        ]
        files += [(path, self.pick(well_formed_bodies)) for path in EDGE_CASE_PATHS]
        return [
            {
                "file_id": n,
                "path": path,
                "landed_at": self.pick(TIMESTAMPS),
                "body": body,
            }
            for n, (path, body) in enumerate(self.with_repeats(files))
        ]

    def session_headers(self):
        rows = []
        for subsession_id in (
            SESSION_IDS[:45] + SESSION_IDS[-2:] + list(range(100, 130))
        ):
            start = self.pick(TIMESTAMPS)
            end = start + timedelta(minutes=self.pick([-30, 0, 59, 60]))
            published_at = end + timedelta(minutes=self.pick([0, 1, 60, 61]))
            times = {"start_time": start, "end_time": end, "published_at": published_at}
            rows.append(
                self.row(SESSION_HEADER) | times | {"subsession_id": subsession_id}
            )
        return self.with_repeats(rows)

    def lap_charts(self):
        return [
            {
                "chart_id": n,
                "subsession_id": self.pick(SESSION_IDS[:20] + [999]),
                "fetched_at": self.pick(BASE_DATES),
                "laps": (
                    self.some(lambda: self.value("", LAP), 80)
                    if self.chance(0.9)
                    else None
                ),
            }
            for n in range(40)
        ]

    def event_logs(self):
        rows_by_key = {}
        for _ in range(300):
            key = {
                "subsession_id": self.pick(VALUES_BY_COLUMN["subsession_id"]),
                "simsession_number": self.pick([0, 0, -1]),
                "event_seq": self.pick(range(-1, 60)),
            }
            rows_by_key[tuple(key.values())] = self.row(LOG_EVENT) | key
        return self.with_repeats(list(rows_by_key.values()))

    def season_docs(self):
        seasons = [self.row(SEASON) for _ in range(12)]
        weeks = [self.value("", WEEK_DOCUMENT) for _ in range(30)]
        bodies = [
            self.body(
                self.pick(seasons)
                | {"schedules": self.some(lambda: self.pick(weeks), 9)}
            )
            for _ in range(40)
        ]
        bodies += [self.body(season) for season in seasons[:3]] + MALFORMED_BODIES
        return [
            {"doc_id": n, "fetched_at": self.pick(TIMESTAMPS), "body": body}
            for n, body in enumerate(bodies)
        ]

    def weather_forecasts(self):
        return [
            self.row(FORECAST) | {"weather_url": url}
            for url in [*URLS[:3], "forecast/unused"]
        ]

    def fetches(self, schema):
        states = [self.row(schema) for _ in range(8)]
        states += [self.varied(self.pick(states), schema, 2) for _ in range(30)]
        return [
            self.with_nan(self.pick(states), "price")
            | {"fetched_at": self.pick(TIMESTAMPS[8:])}
            for _ in range(150)
        ]

    def car_fetches(self):
        return [row for row in self.fetches(CAR_FETCH) if row["car_id"] in (1, 2)]

    def track_fetches(self):
        return self.fetches(TRACK_FETCH)

    def write(self, data_dir):
        """Write each input as a folder of two Parquet files."""
        for name in INPUT_SCHEMAS:
            rows = getattr(self, name)()
            append_input_file(data_dir, name, rows[::2])
            append_input_file(data_dir, name, rows[1::2])
        return str(data_dir)


def write_empty_inputs(data_dir):
    """Write an empty Parquet file for every input."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, [])
    return str(data_dir)
