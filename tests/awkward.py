"""Small synthetic tables with many nulls, NaNs, ties, duplicates and boundary values.

Values are sampled from short lists so that otherwise rare combinations occur frequently.
"""

import math
import random
from datetime import date, datetime, time, timedelta

from cadencia.sources import tables

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
USERS = [
    None,
    "",
    "Desconocido",
    "ana",
    "Ana",
    "ana ",
    *[f"u{n}" for n in range(24)],
    "ｕ",
    "💃",
]
TITLES = [
    None,
    "",
    "Desconocido",
    "Salsa",
    "salsa",
    "Salsa ",
    'Pop, "Live"',
    "Back\\slash",
    "Café",
    "Café",
    "NA",
    *[f"Class {n}" for n in range(30)],
    "ｚ",
    "🎵",
]
COUNTRIES = [
    None,
    "Colombia",
    " COLOMBIA ",
    "British Columbia",
    "PERÚ",
    "Peru",
    "Perú",
    "méxico",
    "Desconocido",
]
RHYTHMS = [
    None,
    "",
    " , ",
    "Salsa",
    "Salsa,Salsa",
    " Salsa , Pop",
    "pop,,Tango",
    "\tPop",
    "Ska",
]
INTENSITIES = [None, "Low", "Medium", "High", "high", "Low "]
FRACTIONS = [
    None,
    math.nan,
    -0.5,
    0.0,
    0.05,
    0.25,
    0.3,
    0.5,
    0.55,
    0.75,
    0.8,
    0.9,
    1.0,
    1.0,
    1.2,
]
EVENT_NAMES = [
    None,
    "click",
    "PLAYBACK_ERROR",
    *["APP_OPEN", "CLICK", "VIDEO_WATCHED"] * 3,
]

# Dates on both sides of every period boundary, plus the start of North American daylight saving.
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2024-12-31 2025-01-01 2025-01-02 2025-01-30 2025-01-31 2025-02-14 2025-02-15 2025-03-01 "
        "2025-03-02 2025-03-09 2025-03-17 2025-03-18 2025-03-30 2025-03-31 2025-04-01"
    ).split()
]

PROPERTIES = [
    None,
    "",
    "{}",
    '["ios"]',
    '{"platform": "ios", "app": {"version": "1.0"}}',
    '{"platform": "ios", "app": {"version": "1.0"}} and more',
    '{"platform": "ios", "app": {"version": "1.',
    "{'platform': 'ios'}",
    '{"platform": null, "app": {"version": "cat\\u00e1logo"}}',
    '{"platform": 7, "app": "2.0"}',
    '{"platform": "null", "app": {"version": 2}}',
    '{"platform": "tv", "app": {"version": "1", "k": 1, "k": 2}, "x": {"k": 1, "k": 2}}',
    '{"app": ["version"], "platform": "web", "marker": [], "fault": 1}',
    '{"platform": "ios"},"end of text"',
]

# A mix of valid and deliberately malformed CSV fields.
CSV_FIELDS = {
    "EVENT_DATE": [
        *["2025-01-06", "2025-01-07T08:00:00", '"2025-01-08 late"', "2024-02-29"] * 8,
        "",
        "NA",
        "2025-02-30",
        "2025-1-6",
        "0000-01-01",
        " 2025-01-06",
        "2025-01-066",
        "EVENT_DATE",
    ],
    "EVENT_HOUR": [
        *["8", "8.0", "+8", "1e1", "-1", "99"] * 5,
        "",
        "8.5",
        "8 ",
        "3000000000",
    ],
    "USER_ID": ["a", "b", "c", " a", '"b"', "", '""', '"NULL"', "none", "#N/A N/A"],
    "USER_COUNTRY": ["Colombia", '"Colombia, Republic of"', "Perú", "<NA>"],
    "VIDEO_NAME": [
        *[f"Class {n}" for n in range(20)],
        '"Pop, ""Live"""',
        "Back\\",
        '"Back\\"',
        '""""',
        "🎵",
        '"open',
        'in"side',
        '"closed"late',
    ],
    "VIDEO_LENGTH_MIN": [*["10", "2.", ".5", "-1E+1"] * 6, "nan", "inf", "1d", "0x1"],
    "VIDEO_WATCHED_PERCENTAGE": [
        *["0", "0.25", "0.6", "1", '"0.75"'] * 4,
        "-1.#IND",
        "50%",
    ],
    "APP_BUILD": ["1", "-2", "+3"],
    "USER_AGE": [*[""] * 30, "17", "34.0", "2e1", "60.5", "old"],
    "USER_GENDER_IDENTITY": [*["NA"] * 30, "Man", "Woman"],
    "CLASS_RHYTHMS": ["", "Salsa", '" Salsa , Pop"', '"pop,,Tango"'],
    "CLASS_INTENSITY": ["", "Low", "High", "high"],
}


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on, or a microsecond after, a half-hour mark to test gap thresholds."""
    offset = timedelta(minutes=30 * rng.choice([-1, 0, 1, 2, 4, 5, 8]))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    return datetime.combine(rng.choice(DAYS), time()) + offset + jitter


def _random_activity(rng: random.Random) -> dict:
    """Generate the columns shared by the activity tables, skewed to one viewer and one title."""
    return {
        "event_id": rng.randrange(700),
        "event_date": rng.choice([None, *DAYS]),
        "event_ts": _random_timestamp(rng) if rng.random() < 0.9 else None,
        "user_id": "hot" if rng.random() < 1 / 3 else rng.choice(USERS),
        "video_name": "Warm-up" if rng.random() < 1 / 3 else rng.choice(TITLES),
        "received_at": datetime.combine(rng.choice(DAYS[1::3]), time()),
    }


def _random_play(rng: random.Random) -> dict:
    return {
        **_random_activity(rng),
        "event_hour": rng.choice([None, -1, 0, 6, 12, 18, 23, 24]),
        "utc_offset_min": rng.choice([None, -480, 0, 345]),
        "user_country": rng.choice(COUNTRIES),
        "user_age": rng.choice([None] * 20 + [-1, 17, 18, 18, 24, 25, 34, 35, 49, 50]),
        "user_gender_identity": rng.choice([None] * 20 + ["", "Man", "Woman"]),
        "user_class_per_week_goal": rng.choice([None, math.nan, 0.0, 2.0, 2.0, 3.0]),
        "video_length_min": rng.choice(
            [None, math.nan, -1.0, 0.0, 5.0, 10.0, 44.9, 45.0, 1440.0]
        ),
        "video_watched_percentage": rng.choice(FRACTIONS),
        "video_rating": rng.choice(FRACTIONS),
        "class_rhythms": rng.choice(RHYTHMS),
        "class_intensity": rng.choice(INTENSITIES),
    }


def _random_app_event(rng: random.Random) -> dict:
    event = _random_activity(rng)
    user_device_id = f"device of {event['user_id']}"
    return {
        **event,
        "event_name": rng.choice(EVENT_NAMES),
        "device_id": rng.choice(
            [None, f"shared {rng.randrange(20)}", *[user_device_id] * 20]
        ),
        "event_props": rng.choice(PROPERTIES),
    }


def _random_impression(rng: random.Random, impression_id: int) -> dict:
    event = _random_activity(rng)
    return {
        **event,
        "impression_id": impression_id,
        "request_id": impression_id // 5,
        "shown_at": event["event_ts"],
        "slot": rng.choice([None, 1, 2, 5]),
        "model_version": rng.choice([None, "Desconocido", "v1", "V1"]),
        "model_score": rng.choice([None, math.nan, 0.0, 0.5, 1.0, rng.random()]),
        "clicked": rng.choice([None, False, False, True, True]),
    }


def _random_revision(rng: random.Random, revision_id: int) -> dict:
    return {
        **_random_play(rng),
        "revision_id": revision_id,
        "event_id": rng.randrange(620, 720),
        "revised_at": datetime(2025, 4, rng.choice([1, 2])),
        "change_type": rng.choice([None, "UPSERT", "upsert", "upsert", "delete"]),
    }


def _random_catalog_entry(video_id: int) -> dict:
    rng = random.Random(video_id)
    return {
        "video_id": video_id,
        "video_length_min": rng.choice([None, math.nan, 10.0, 45.0]),
        "published_on": rng.choice([None, *DAYS[1::5]]),
    }


def _random_assignment(rng: random.Random, assignment_id: int) -> dict:
    return {
        "assignment_id": assignment_id,
        "user_id": rng.choice(USERS),
        "model_version": rng.choice([None, "popular_v0", "v1", "V1"]),
        "assigned_at": datetime(2025, 2, rng.choice([15, 15, 20])),
    }


def _random_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for file_id, num_rows in ((-3, 0), (1, 1), (2, 40), (3, 120), (2**40, 200)):
        header = rng.sample(list(CSV_FIELDS), k=len(CSV_FIELDS) - file_id % 3)
        texts = [",".join(header)]
        for _ in range(num_rows):
            fields = [*(rng.choice(CSV_FIELDS[name]) for name in header), ""]
            texts.append(
                ",".join(fields[: rng.choice([0, 3, len(fields), *[len(header)] * 20])])
            )
        line_numbers = sorted(rng.sample(range(1000), len(texts)))
        for line_no, text in zip(line_numbers, texts):
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    return rng.sample(lines, len(lines))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    return {
        tables.PLAYS.name: add_duplicates([_random_play(rng) for _ in range(800)]),
        tables.APP_EVENTS.name: add_duplicates(
            [_random_app_event(rng) for _ in range(1200)]
        ),
        tables.RECOMMENDATIONS.name: add_duplicates(
            [_random_impression(rng, n) for n in range(800)]
        ),
        tables.PLAY_REVISIONS.name: add_duplicates(
            [_random_revision(rng, n) for n in range(200)]
        ),
        tables.VIDEO_CATALOG.name: [
            {**_random_catalog_entry(video_id), "video_name": rng.choice(TITLES)}
            for video_id in range(60)
        ],
        tables.EXPORT_LINES.name: _random_export_lines(rng),
        tables.MODEL_ASSIGNMENTS.name: add_duplicates(
            [_random_assignment(rng, n) for n in range(50)]
        ),
    }
