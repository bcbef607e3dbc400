"""Generate synthetic datasets from small pools of edge-case values, with injected data errors."""

from collections.abc import Callable, Sequence
from datetime import date
from random import Random

from tests.records import (
    make_event,
    make_file_rows,
    make_line_rows,
    log_line,
    iso_to_millis,
    record,
    song_body,
)

# The last two titles sort in opposite orders by code point and by UTF-16 code unit.
TITLES = [
    "Tune",
    "tune",
    " Tune",
    "Tu  ne",
    "Tu ne",
    "Tunes",
    "",
    "Café",
    "～",
    "\U0001f3b5",
]
UNMATCHED_TITLES = ["TUNE ", "Tnue", "Café", "x", "Nothing like it"]
ARTISTS = ["Band", "band ", "Duo", "Échos", "Folk", ""]
PAGES = [
    "Home",
    "Plans",
    "Checkout",
    "Upgraded",
    "Advert",
    "Advert",
    "nextsong",
    "Error",
]

FILE_DATES = [
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
BASE_TIMESTAMPS = [
    "1969-12-31 23:59:58",
    "2024-11-30 23:30",
    "2024-12-22 23:15",
    "2024-12-29 23:30",
]
BASE_TIMESTAMPS += ["2024-12-31 23:59:59", "2025-01-01 23:00"]
OFFSETS_MS = [
    0,
    1,
    999,
    1000,
    29_999,
    30_000,
    1_800_000,
    3_600_000,
    3_600_001,
    5_400_002,
]

# Song sets covering: identical sets, Jaccard similarity at and just below 0.5, and too few songs.
PLAYLISTS = [range(12), range(12), range(4, 16), range(5, 17), range(9)]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = _inject_nulls_and_duplicates(
        rng, [_generate_event(rng) for _ in range(900)]
    )
    records = _inject_nulls_and_duplicates(
        rng, [_generate_song_record(rng) for _ in range(90)]
    )
    records += [record(), record(song_id="S2", file_date=FILE_DATES[-1])]
    events += [
        make_event(userid=userid, page="CloseAccount") for userid in (3, 3, 99, None)
    ]
    events += [make_event(ts=iso_to_millis("2024-12-01 08:00") // 1000)] * 2
    for userid, item in ((1, 0), (2, 1), (4, None), (None, 0)):
        events += [make_event(userid=userid, page="Dislike", iteminsession=item)] * 2
        events += [
            make_event(userid=userid, page="Like", song=song)
            for song in ("Tune", "tune", None)
        ]
    events += [
        make_event(ts=iso_to_millis("2024-11-03") + n * 600, file_date=FILE_DATES[n])
        for n in range(4)
    ]
    events += [
        make_event(ts=iso_to_millis("2024-11-10") + n * 600, file_date=FILE_DATES[-1])
        for n in range(3)
    ]
    for userid, songs in enumerate(PLAYLISTS, start=50):
        events += [make_event(userid=userid, song=f"Part {number}") for number in songs]

    lines = [
        _serialize_with_random_corruption(rng, log_line, row, "userid", "gender")
        for row in events[:300]
    ]
    bodies = [
        _serialize_with_random_corruption(rng, song_body, row, "year", "title")
        for row in records
    ]
    log_files = {f"log_data/{n % 3}/{n}.json": lines[n::30] for n in range(30)}
    log_files |= {"log_data/blank.json": ["", " "], "log_data_old/0.json": lines[:9]}
    return {
        "activity_log": events,
        "song_catalog": records,
        "log_lines": [
            row
            for path, file_lines in log_files.items()
            for row in make_line_rows(file_lines, path)
        ],
        "song_files": make_file_rows(bodies)
        + make_file_rows(bodies[:9], "song_data_old"),
    }


def _generate_event(rng: Random) -> dict:
    choice = rng.choice
    song_fields = {"artist": choice(ARTISTS), "song": choice(TITLES + UNMATCHED_TITLES)}
    user_fields = {
        "userid": choice([2, 3, 4, 10, -5, 2**40]),
        "sessionid": choice([1, 2, 2**35]),
    }
    return make_event(
        **choice([{}, song_fields, song_fields]),
        **choice([{}, user_fields, user_fields]),
        page=choice(["NextSong", "NextSong", choice(PAGES)]),
        ts=iso_to_millis(choice(BASE_TIMESTAMPS)) + choice(OFFSETS_MS),
        iteminsession=rng.randrange(0, 12, 2),
        lastname=choice(["Lind", "Lind", "", "é" * 129]),
        length=choice(
            [-1.0, 0.5, 1.0, 199.0, 200.0, 200.5, 1800.9, 86_400.0, 86_400.5]
        ),
        level=choice(["free", "free", "paid", "paid", "Paid"]),
        location=choice(["Town, North", "Bay, South", ""]),
        status=choice([200, 399, 400, 503]),
        useragent=choice(
            ["Player/1.0 (os) Kit/2", "Player/", "/2 x", "a b/c/d e", "curl", ""]
        ),
        file_date=choice(FILE_DATES),
    )


def _generate_song_record(rng: Random) -> dict:
    choice = rng.choice
    return record(
        artist_id=f"A{rng.randrange(40)}",
        artist_name=choice([*ARTISTS, f"Guest {rng.randrange(9)}"]),
        artist_latitude=choice([-90.0, -0.1, 0.0, 5.0, 90.5]),
        artist_longitude=choice([-180.0, 4.999, 180.0, 181.0]),
        artist_location=choice(["Harbour", "Hill", ""]),
        song_id=f"S{rng.randrange(30)}",
        title=choice(TITLES),
        duration=choice([-1.5, -0.5, 0.4, 199.0, 201.0, 201.9]),
        year=choice([0, 1989, 1990, 1999, 2000]),
        file_date=choice(FILE_DATES),
    )


def _inject_nulls_and_duplicates(rng: Random, rows: Sequence[dict]) -> list[dict]:
    rows_with_nulls = [
        row
        | {name: None for name in row if name != "file_date" and rng.random() < 0.05}
        for row in rows
    ]
    duplicates = rng.choices(rows_with_nulls, k=len(rows) // 5)
    return rows_with_nulls + [
        row | {"file_date": rng.choice(FILE_DATES)} for row in duplicates
    ]


def _serialize_with_random_corruption(
    rng: Random,
    serialize: Callable[..., str],
    row: dict,
    numeric_field: str,
    text_field: str,
) -> str:
    serialized = serialize(**row)
    numeric_variants = [
        serialize(**row | {numeric_field: value})
        for value in ("7", "", "n/a", 1.5, 2**63)
    ]
    corrupt_variants = [
        *numeric_variants,
        serialize(**row | {text_field: "é" * 129}),
        serialized[:40],
        "[0, 1]",
        "null",
        " ",
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.15 else serialized
