"""Generate a small version of every input table, covering edge cases.

All data is synthetic, including the malformed lines. One user writes a third of the reviews, another likes every item,
one review is heavily duplicated, a third of the items have identical features and share one location, ids include
non-ASCII characters, and timestamps fall exactly on window boundaries.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

FEATURES = ["pois_100_count", "roads_100_len", "roads_200_len", "water_100_area"]
ITEMS = [f"b{i:02d}" for i in range(24)] + [
    "B00",
    "b00 ",
    "é",
    "～",
    "\U0001f35c",
    'say "hi", ok',
]
USERS = [f"u{i:02d}" for i in range(30)] + ["Ü", "9007199254740993"]
HOT_USER = "u00"
START_TIME = datetime(2023, 2, 20)
EDGE_CASE_CELLS = [
    None,
    "",
    "NaN",
    "inf",
    "1d",
    "2f",
    "12,5",
    "1e999",
    " 7 ",
    "+3",
    "-4.25",
    "1.2e+03",
    ".5",
    "5.",
    "7\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-03-05",
    "2023-02-30 12:00:00",
    "2023-03-05 24:00:00",
    " 2023-03-05 10:00:00",
]
# Towns as (latitude, longitude): on the equator and the prime meridian, in the south-west, and near the polar limit.
TOWN_COORDINATES = [(0.0, 0.0), (-33.3, -70.6), (84.99, 120.0)]
PATHS_TYPE = pa.list_(
    pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))
)
INT_COLUMNS = {
    "line_no",
    "epoch",
    "step",
    "batch_rows",
    "feature_no",
    "layer_no",
    "unit_no",
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    reviews = _make_reviews(rng)
    businesses = _make_businesses(rng)
    tables = {
        "reviews": reviews,
        "businesses": businesses,
        "item_features": _make_item_features(rng),
        "map_features": _make_map_features(rng),
        "review_feed": _generate_review_feed(rng, _make_review_records(rng, reviews)),
        "business_feed": _generate_review_feed(
            rng, _make_business_records(rng, businesses)
        ),
        "feature_files": _generate_feature_files(rng),
        "served_lists": _generate_served_lists(rng),
        "batch_losses": _generate_batch_losses(rng),
        "model_features": [
            {"feature": name, "feature_no": index, "mean": 1.5, "scale": 0.5 + index}
            for index, name in enumerate(reversed(FEATURES))
        ],
        "model_weights": _generate_model_weights(rng),
        "embeddings": _generate_embeddings(rng),
    }
    column_types = dict.fromkeys(INT_COLUMNS, pa.int32()) | {
        "paths": PATHS_TYPE,
        "embedding": pa.list_(pa.float32()),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = {
            column: pa.array([row[column] for row in rows], column_types.get(column))
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def _user(rng: Random) -> str | None:
    return HOT_USER if rng.random() < 1 / 3 else rng.choice([*USERS, None])


def _random_timestamp(rng: Random) -> datetime:
    """Sample from a few timestamps so ties are common. 02:30 on 12 March falls in a DST gap in some time zones."""
    return START_TIME + timedelta(days=5 * rng.randrange(24), minutes=150)


def _random_location(rng: Random) -> tuple[float, float]:
    latitude, longitude = rng.choice(TOWN_COORDINATES)
    longitude_offset = rng.uniform(-0.006, 0.006) / math.cos(math.radians(latitude))
    return latitude + rng.uniform(-0.006, 0.006), longitude + longitude_offset


def _make_reviews(rng: Random) -> list[dict]:
    def make_review(
        user_id: str | None,
        business_id: str | None,
        rating: float | None,
        date: str | None,
    ) -> dict:
        ids = {
            "review_id": f"r{rng.getrandbits(40):x}",
            "user_id": user_id,
            "business_id": business_id,
        }
        return ids | {"rating": rating, "review_date": date}

    rows = [
        make_review(
            _user(rng),
            rng.choice([*ITEMS[2:], "unlisted", None]),
            rng.choice([1.0, 2.0, 3.0, 3.0, 4.0, 4.0, 5.0, 5.0, None, math.nan]),
            (
                rng.choice(EDGE_CASE_DATES)
                if rng.random() < 0.08
                else str(_random_timestamp(rng))
            ),
        )
        for _ in range(400)
    ]
    rows += [make_review("fan", item, 5.0, str(START_TIME)) for item in ITEMS[2:]]
    rows += [
        make_review("critic", ITEMS[5], 1.0, str(START_TIME)),
        make_review("newcomer", ITEMS[1], 5.0, "2023-12-31 23:59:59"),
    ]
    return rows + 40 * [make_review("u01", ITEMS[3], 4.0, str(START_TIME))] + rows[:15]


def _make_businesses(rng: Random) -> list[dict]:
    categories = [
        "Restaurants",
        " RESTAURANTS ",
        "Bars,restaurants, Restaurants",
        "Restaurants",
        "Restaurant Supplies",
    ]
    fixed_locations = [TOWN_COORDINATES[0]] * 10 + [
        (None, 1.0),
        (math.nan, 1.0),
        (85.5, 120.0),
    ]
    rows = []
    for index, item in enumerate([*ITEMS[:-1], "uncatalogued"]):
        latitude, longitude = (
            fixed_locations[index]
            if index < len(fixed_locations)
            else _random_location(rng)
        )
        city = rng.choice(["Alba", "Alba", "alba", "Évora", "", None])
        record = {
            "business_id": item,
            "city": city,
            "latitude": latitude,
            "longitude": longitude,
        }
        rows.append(
            record
            | {
                "categories": (
                    rng.choice([*categories, None]) if index < 24 else "Restaurants"
                )
            }
        )
    return rows


def _random_cell(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_CELLS)
        if rng.random() < 0.3
        else str(round(rng.expovariate(0.05), 2))
    )


def _make_item_features(rng: Random) -> list[dict]:
    def make_features() -> dict:
        return {name: _random_cell(rng) for name in FEATURES[:-1]} | {
            FEATURES[-1]: "0",
            "floor.no": _random_cell(rng),
        }

    shared_features = make_features()
    return [
        {"business_id": item, "name": "Diner"}
        | (make_features() if index % 3 else shared_features)
        for index, item in enumerate(ITEMS)
    ]


def _make_map_features(rng: Random) -> list[dict]:
    def make_path(
        centre: tuple[float, float],
        num_vertices: int,
        radius: float,
        jitter: float = 0.3,
    ) -> list[dict]:
        latitude, longitude = centre
        angle_step = rng.choice([-2, 2]) * math.pi / num_vertices
        longitude_scale = 1 / math.cos(math.radians(latitude))
        polar_coords = [
            (radius * rng.uniform(1 - jitter, 1), angle_step * i + 0.1)
            for i in range(num_vertices)
        ]
        return [
            {
                "lon": longitude + longitude_scale * r * math.cos(a),
                "lat": latitude + r * math.sin(a),
            }
            for r, a in polar_coords
        ]

    def make_ring(centre: tuple[float, float], radius: float) -> list[dict]:
        vertices = make_path(centre, rng.randint(5, 12), radius)
        return vertices + vertices[:1]

    shapes = []
    for _ in range(25):
        centre, radius = _random_location(rng), rng.choice([0.0003, 0.001, 0.004])
        line = make_path(centre, 3, radius, jitter=1)
        shapes += [(rng.choice(["pois", "places", "traffic"]), [line[:1]])]
        shapes += [
            (
                rng.choice(["roads", "waterways"]),
                [line + line[-1:], make_path(centre, 2, radius)],
            )
        ]
        shapes += [
            (
                rng.choice(["buildings", "water"]),
                [make_ring(centre, radius), make_ring(centre, radius / 3)],
            )
        ]
    origin = {"lon": 0.0, "lat": 0.0}
    distant_point = {"lon": -141.2, "lat": -66.6}
    shapes += [
        ("natural", [make_ring(TOWN_COORDINATES[0], 3.0)]),
        (
            "landuse",
            [make_ring(TOWN_COORDINATES[1], 0.3), make_ring(TOWN_COORDINATES[1], 0.05)],
        ),
    ]
    shapes += [
        ("railways", [[origin, distant_point]]),
        ("pois", [[origin]]),
        ("pois", [[origin]]),
        ("power", [[origin]]),
    ]
    shapes += [
        ("roads", paths)
        for paths in (None, [], [None], [[]], [[origin]], [[origin, None]])
    ]
    shapes += [("pois", [[{"lon": None, "lat": 0.0}]]), ("pois", [[origin], [origin]])]
    shapes += [
        ("water", [make_path(TOWN_COORDINATES[0], 5, 1)]),
        ("water", [[origin, distant_point, origin]]),
    ]
    rows = [
        {
            "feature_id": feature_id,
            "layer": layer,
            "fclass": rng.choice(["a", "A", "unknown", None]),
            "paths": paths,
        }
        for feature_id, (layer, paths) in enumerate(shapes)
    ]
    return rows + rows[:10] + 30 * [rows[2]]


def _make_review_records(rng: Random, reviews: list[dict]) -> list[dict]:
    review_ids = (
        [row["review_id"] for row in reviews[:40]]
        + [f"new{i}" for i in range(30)]
        + [12345, None]
    )
    records = [
        {
            "votes": {"rating": 0, "user_id": "nested"},
            "review_id": rng.choice(review_ids),
            "user_id": rng.choice(
                [_user(rng), _user(rng), 9007199254740993, "stranger"]
            ),
            "business_id": rng.choice([*ITEMS, "unlisted", None]),
            "rating": rng.choice([1, 2.0, 3, 4.0, 5, "5", " 4 ", "five", None, True]),
            "review_date": rng.choice(
                [str(_random_timestamp(rng)), rng.choice(EDGE_CASE_DATES)]
            ),
        }
        for _ in range(120)
    ]
    only_positive_review = next(row for row in reviews if row["user_id"] == "newcomer")
    return records + 20 * records[:1] + [only_positive_review | {"rating": 1}]


def _make_business_records(rng: Random, businesses: list[dict]) -> list[dict]:
    records = businesses[:4] + businesses[24:26]
    for _ in range(30):
        latitude, longitude = _random_location(rng)
        records.append(
            {
                "business_id": rng.choice([*ITEMS[8:20], "opened", 77, None]),
                "latitude": rng.choice(
                    [latitude, latitude, str(latitude), "north", None]
                ),
                "longitude": longitude,
                "categories": rng.choice(
                    ["Restaurants", "Café, Restaurants", "Florists", None]
                ),
            }
        )
    return records


def _generate_review_feed(rng: Random, records: list[dict]) -> list[dict]:
    valid_lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
    ]
    sample = valid_lines[-1]
    malformed_lines = [
        None,
        "",
        "null",
        "[1,2]",
        f"[{sample}]",
        sample[:-1],
        sample + " x",
        sample + sample,
        sample.replace('"', "'"),
    ]
    return [
        {"line_id": line_id, "received_at": _random_timestamp(rng), "raw_line": line}
        for line_id, line in enumerate([*valid_lines, f" {sample} ", *malformed_lines])
    ]


def _generate_feature_files(rng: Random) -> list[dict]:
    def format_csv_cell(cell: str | None) -> str:
        text = (cell or "").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    headers = {
        "plain.csv": ["business_id", *FEATURES],
        "padded.csv": [
            f" {name} " for name in ["extra", *reversed(FEATURES), "business_id"]
        ],
        "short.csv": ["business_id", *FEATURES[1:], FEATURES[0].upper()],
    }
    rows = []
    for file_name, header in headers.items():
        business_ids = [*rng.choices([*ITEMS[:6], ITEMS[-1], "fresh"], k=6), ""]
        data_rows = [
            [
                item if "business_id" in column else _random_cell(rng)
                for column in header
            ]
            for item in business_ids
        ]
        for line_no, cells in enumerate(
            [header, *data_rows, data_rows[0][:-1], [*data_rows[0], ""]], 1
        ):
            line = ",".join(map(format_csv_cell, cells))
            rows.append(
                {
                    "line_id": len(rows),
                    "file_name": file_name,
                    "line_no": line_no,
                    "raw_line": line,
                }
            )
    return rows


def _generate_served_lists(rng: Random) -> list[dict]:
    rows = [
        {
            "list_id": list_id,
            "user_id": None if list_id < 2 else _user(rng),
            "ranker": "idle" if list_id < 2 else rng.choice(["popular", "near"]),
            "served_at": _random_timestamp(rng),
            "business_ids": (
                rng.choices([*ITEMS, "unlisted", None], k=list_id % 25)
                if list_id % 19
                else None
            ),
        }
        for list_id in range(60)
    ]
    return rows + rows[:8]


def _generate_batch_losses(rng: Random) -> list[dict]:
    def make_run(
        run_id: str,
        base_losses: list[float | None],
        phases: tuple[str, ...] = ("train", "validation"),
    ) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "epoch": epoch,
                "phase": phase,
                "step": step,
                "batch_rows": 8 if step < 50 else 3,
            }
            | {
                "loss": (
                    None if base_loss is None or step == 7 else base_loss + step / 64
                )
            }
            for epoch, base_loss in enumerate(base_losses, 1)
            for phase in phases
            for step in (0, 7, 49, 50, 51)
        ]

    rows = make_run("plateau", [0.9, 0.5, 0.5, None, 0.6, 0.7, 0.1]) + make_run(
        "007", [0.9, 0.8, 0.85, 0.7, 0.75]
    )
    rows += make_run("a/b=c", [0.9, math.nan, math.inf]) + make_run(
        "unvalidated", [0.9], ("train",)
    )
    return rows + rng.sample(rows, 20)


def _generate_model_weights(rng: Random) -> list[dict]:
    return [
        {
            "tower": tower,
            "layer_no": layer,
            "unit_no": unit,
            "bias": rng.uniform(-0.5, 0.5),
        }
        | {"weights": [rng.uniform(-1, 1) for _ in range(num_inputs)]}
        for tower in ("user", "item")
        for layer, num_inputs, num_units in ((1, len(FEATURES), 8), (2, 8, 4))
        for unit in range(num_units)
    ]


def _generate_embeddings(rng: Random) -> list[dict]:
    valid_vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(20)]
    invalid_vectors = [
        None,
        [],
        valid_vectors[0][:63],
        [None, *valid_vectors[0][1:]],
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    vectors = valid_vectors + 12 * valid_vectors[:1] + [[0.0] * 64] + invalid_vectors
    return [
        {"vec_id": index - 5, "embedding": vector}
        for index, vector in enumerate(vectors)
    ]
