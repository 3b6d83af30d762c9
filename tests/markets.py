"""Small market datasets for tests. All names and texts are synthetic, some deliberately invalid."""

import csv
import datetime as dt
import io
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from lodgelens.sources.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    NEIGHBOURHOODS,
    REVIEWS,
)

# Consecutive ids this large collide when cast to double.
BIG_ID = 2**60

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}
_COLUMNS = {dataset.table: dataset.columns for dataset in DATASETS} | {
    "boundary_files": {"file_name": "string", "content": "string"},
    "export_files": {
        "file_id": "bigint",
        "dataset": "string",
        "delivered_at": "timestamp",
        "content": "string",
    },
}
_AREAS = ["Harbour", "Mill, Upper", "de l'Étang", "Zed", "Tiny"]
_SQUARE = [[[0.5, 0.5], [0.5, 1.5], [-1.5, 1.5], [-1.5, 0.5], [0.5, 0.5]]]


def write_table(path, table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in _COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_market(folder, **tables):
    """Write all six snapshot tables and return the folder path.

    Omitted tables are written empty, and missing fields are null.
    """
    for table in _COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def csv_text(dataset, rows, line_end="\n"):
    def format_field(value):
        return "ft"[value] if isinstance(value, bool) else value

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(dataset.columns)
    writer.writerows(
        [format_field(row.get(name)) for name in dataset.columns] for row in rows
    )
    return buffer.getvalue()


def export_file(file_id, dataset, rows, day=1):
    """Build an ``export_files`` row from records or raw CSV text."""
    return {
        "file_id": file_id,
        "dataset": dataset.name,
        "delivered_at": dt.datetime(2023, 11, day),
        "content": rows if isinstance(rows, str) else csv_text(dataset, rows),
    }


def feature_collection(names_and_geometries, **dump_options):
    features = [
        {"type": "Feature", "properties": {"neighbourhood": name}, "geometry": geometry}
        for name, geometry in names_and_geometries
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, **dump_options
    )


def make_edge_case_tables():
    """Build market tables with nulls, NaNs, malformed text, duplicates and skewed keys.

    Each hot key accounts for about a third of its table's rows.
    """
    rng = random.Random(7)
    listings = [_random_listing(rng, index) for index in range(360)]
    rng.shuffle(listings)
    listing_ids = [listing["id"] for listing in listings[:12]] + [5]
    calendar = [
        _random_calendar_row(rng, _skewed_choice(rng, listing_ids)) for _ in range(1500)
    ]
    reviews = [
        _random_review(rng, _skewed_choice(rng, listing_ids), index)
        for index in range(200)
    ]
    reviews += reviews[:1] * 100 + reviews[5:15]
    neighbourhoods = [{"neighbourhood": name} for name in [*_AREAS, "Harbour", "Empty"]]
    neighbourhoods.append(
        {"neighbourhood": "Outskirts", "neighbourhood_group": "North"}
    )
    polygon = {"type": "Polygon", "coordinates": _SQUARE * 2}
    multipolygon = {"type": "MultiPolygon", "coordinates": [_SQUARE, _SQUARE * 2]}
    boundaries = [
        *((name, polygon) for name in _AREAS),
        ("Zed", multipolygon),
        ("Nowhere", None),
    ]
    contents = [
        feature_collection(boundaries, indent=1),
        feature_collection(boundaries)[:-40],
        "[]",
        "",
    ]
    recrawled = [_random_listing(rng, rng.randrange(340, 380)) for _ in range(60)]
    return {
        "listings": listings,
        "listing_calendar": calendar,
        "reviews": reviews,
        "neighbourhoods": neighbourhoods,
        "boundary_files": [
            {"file_name": f"{index}.geojson", "content": content}
            for index, content in enumerate(contents)
        ],
        "export_files": [
            export_file(9, LISTINGS, [*recrawled[:30], {"id": "two"}, {"name": "N/A"}]),
            export_file(1, LISTINGS, recrawled[25:]),
            export_file(
                2, CALENDAR, [*calendar[:90], {"date": "2024-02-30", "available": "T"}]
            ),
            export_file(3, REVIEWS, reviews[150:220]),
            export_file(4, REVIEWS, []),
            export_file(
                5, NEIGHBOURHOODS, [*neighbourhoods, {"neighbourhood": "None"}]
            ),
        ],
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_listing(rng, index):
    def add_noise(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else value

    def random_date():
        text = str(dt.date(2023, 10, 15) + dt.timedelta(rng.randrange(4)))
        return add_noise(
            text, "", "2023-02-30", "15/10/2023", "2023", "2023-1-5", text + "\n"
        )

    def random_flag():
        return add_noise(rng.choice("tf"), "T", "true", "", " t")

    def random_rate():
        return add_noise(
            f"{rng.randrange(90, 101)}%", "N/A", "150%", " 97.5% ", "88", "%"
        )

    room_type = rng.choices(
        ["Entire home/apt", "Private room", "Hotel room", "Shared room"], [12, 6, 1, 1]
    )[0]
    guests = rng.randint(1, 8)
    price = round(
        math.exp(3.6 + guests / 5 + room_type.startswith("E") / 2 + rng.gauss(0, 0.4))
    )
    amenities = rng.sample(
        ["Wifi", "Free PARKING", "Private entrance", 'Bathtub "XL"', "Café"], 2
    )
    edge_case_amenities = ['["parking', "[1]", "[null]"]
    edge_case_prices = [
        "$9,999.00",
        "9999.09",
        "$9,999.10",
        "-$45.00",
        "$0.00",
        "nan",
        "1d",
        "£8",
        " 9 ",
    ]
    return {
        "id": BIG_ID + index,
        "listing_url": f"https://rentals.example/{index}",
        "scrape_id": 1,
        "name": add_noise(
            f"Flat {rng.randrange(999)}", 'A "quiet", bright\r\nloft \\', " ", "NA"
        ),
        "description": add_noise(
            "Long text. " * 20 + rng.choice("ab"), "", "é", "e\u0301"
        ),
        "host_id": add_noise(BIG_ID + _skewed_choice(rng, range(150))),
        "host_name": add_noise("Ana", "Bo", ""),
        "host_listings_count": add_noise(1, 2),
        "host_verifications": add_noise(
            "['email', 'phone']", "[]", "['work_email']", "None"
        ),
        "neighbourhood_cleansed": add_noise(
            _skewed_choice(rng, _AREAS[:4]), "Tiny", "HARBOUR", "Zed "
        ),
        "latitude": add_noise(rng.choice([47.5, 47.25]), 90.0, 90.1, math.nan, 0.0),
        "longitude": add_noise(rng.choice([-31.5, -31.25]), -180.0, 200.0, math.nan),
        "property_type": add_noise(
            "Entire loft", "Private room in BnB", "SHARED ROOM", "Boat"
        ),
        "room_type": add_noise(room_type),
        "accommodates": add_noise(guests),
        "bedrooms": add_noise(1 + guests // 3 + rng.randrange(2)),
        "bathrooms": rng.choice([1.0, 1.0, 1.5, 2.0, None, math.nan]),
        "bathrooms_text": add_noise(
            "1.5 Shared baths", "Half bath", "approx. 2 baths", "baths: 3"
        ),
        "amenities": add_noise(
            json.dumps(amenities * rng.randint(1, 2)), *edge_case_amenities
        ),
        "price": (
            rng.choice(edge_case_prices)
            if index % 9 == 0
            else add_noise(f"${price:,.2f}")
        ),
        "minimum_nights": add_noise(rng.randint(1, 5), 0, -1, 365),
        "number_of_reviews": add_noise(rng.randrange(24), 1024),
        "review_scores_rating": add_noise(
            rng.choice([3.9, 4.0, 4.5, 4.8, 4.9, 5.0]), math.nan
        ),
        "estimated_occupancy_l365d": add_noise(rng.randrange(255)),
        "estimated_revenue_l365d": add_noise(
            float(price * rng.randrange(255)), math.nan, 0.0
        ),
        "license": add_noise(None, "", "X-1"),
        **{
            name: random_date()
            for name in ("last_scraped", "host_since", "first_review", "last_review")
        },
        **{name: random_flag() for name in ("host_is_superhost", "instant_bookable")},
        **{
            name: random_rate()
            for name in ("host_response_rate", "host_acceptance_rate")
        },
    }


def _random_calendar_row(rng, listing_id):
    return {
        "listing_id": listing_id,
        "date": dt.date(2023, 11, 20)
        + dt.timedelta(rng.choice([*range(20), *range(25, 400, 9)])),
        "available": rng.choice([True, True, False, False, None]),
        "price": rng.choice([None, None, None, "", "$80.00"]),
        "minimum_nights": rng.choice([1, 1, None]),
        "maximum_nights": 30,
    }


def _random_review(rng, listing_id, index):
    return {
        "listing_id": listing_id,
        "id": BIG_ID + index,
        "date": dt.date(2022, 12, 1) + dt.timedelta(rng.randrange(90)),
        "reviewer_id": rng.randrange(40),
        "reviewer_name": rng.choice(["Cy", " Di ", "NA", None]),
        "comments": rng.choice(
            ['Said "fine",\nleft.', "a\r\nb", "C:\\", "N/A", "良い 🌿", None]
        ),
    }
