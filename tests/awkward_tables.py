"""Small raw tables of edge cases: nulls, duplicates, ties, boundary values, and IDs wider than 32 bits.

All data is synthetic, including the people, the addresses and the corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

LARGE_INT = 2**40


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_order(
    order_id,
    customer_id=1,
    day="2026-03-02",
    product="Poncho",
    quantity=1,
    price="10.00",
    status="completed",
    loaded="2026-03-02T10:00",
):
    day = day and date.fromisoformat(day)
    price = price and Decimal(price)
    return (
        order_id,
        customer_id,
        day,
        product,
        quantity,
        price,
        status,
        parse_timestamp(loaded),
    )


def forecast(fetch_id, extracted_at, coordinates=(10.0, 20.0), daily=None, hourly=None):
    """Build a forecast envelope row. ``daily`` and ``hourly`` each hold a list of times and four metric lists."""
    data = coordinates and {
        "latitude": coordinates[0],
        "longitude": coordinates[1],
        "timezone": "Europe/Oslo",
        "elevation": 12.0,
        "daily": daily,
        "hourly": hourly,
    }
    return (
        fetch_id,
        parse_timestamp(extracted_at),
        "weather",
        f"point {coordinates}",
        "https://weather.example",
        1,
        data,
    )


def make_departure(
    journey_id, stop_id, scheduled, late=0, line=1, mode="BUS", direction=1
):
    """Build a departure board entry delayed by ``late`` seconds."""
    scheduled_at = scheduled and parse_timestamp(scheduled)
    return {
        "direction_code": direction,
        "destination": "Harbour",
        "state": "EXPECTED",
        "scheduled": scheduled_at,
        "expected": (
            None
            if None in (scheduled_at, late)
            else scheduled_at + timedelta(seconds=late)
        ),
        "journey": journey_id and {"id": journey_id},
        "stop_point": stop_id and {"id": stop_id, "name": f"Stop {stop_id}"},
        "line": line
        and {"id": line, "designation": f"L{line}", "transport_mode": mode},
    }


def make_poll(fetch_id, site_id, extracted_at, departures):
    source_fields = ("operator", "departures", "https://transit.example")
    return (
        fetch_id,
        site_id,
        parse_timestamp(extracted_at),
        *source_fields,
        1,
        {"departures": departures},
    )


def make_response(fetch_id, source, endpoint, fetched_at, body, status=200):
    url = f"https://{source}.example/{endpoint}"
    return (
        fetch_id,
        source,
        endpoint,
        url,
        parse_timestamp(fetched_at),
        status,
        40,
        body,
    )


def endpoint(name, path="/items", method="GET", params=None):
    return {"name": name, "path": path, "method": method, "params": params}


def make_delivery(
    file_id, file_name, content, landed="2026-03-01T08:00", folder="shop"
):
    return file_id, folder, file_name, parse_timestamp(landed), content


def make_envelope_json(data, record_count, extracted_at="2026-03-08T02:30:00.5Z"):
    fields = {"extracted_at": extracted_at, "source": "s", "endpoint": "e", "url": "u"}
    return json.dumps({**fields, "record_count": record_count, "data": data}, indent=2)


ORDERS = [
    *[make_order(n, day=f"2026-03-{n:02}", quantity=n % 4 + 1) for n in range(1, 19)],
    make_order(1),
    make_order(1),
    make_order(2, status="cancelled", loaded="2026-03-09T10:00"),
    make_order(3, day="2026-03-03", status="pending"),
    make_order(3, day="2026-03-03", status=None),
    make_order(
        4, customer_id=2, day="2026-02-28", product="Kettle", loaded="2026-03-20T10:00"
    ),
    make_order(18, day=None, loaded="2026-03-21T10:00"),
    make_order(
        LARGE_INT,
        customer_id=LARGE_INT,
        day="2025-12-31",
        price="1250.00",
        loaded="2025-12-31T23:00",
    ),
    make_order(
        LARGE_INT + 1, customer_id=2, quantity=LARGE_INT, price="9999999999999999.99"
    ),
    *[
        make_order(30 + n, customer_id=3, status="pending", loaded="2026-01-01T00:00")
        for n in range(5)
    ],
    make_order(None, customer_id=4, day="2025-10-01", loaded="2025-10-01T10:00"),
    make_order(None, customer_id=4, day="2025-10-01", loaded="2025-10-01T10:00"),
    make_order(40, customer_id=5, quantity=-2),
    make_order(
        41, customer_id=5, price="0.00", day="2024-02-29", loaded="2024-03-01T00:00"
    ),
    make_order(42, customer_id=6, price=None, loaded="2026-02-01T00:00"),
    make_order(42, customer_id=6, quantity=None, loaded="2026-03-01T00:00"),
    make_order(43, customer_id=None, product=None),
    make_order(43, customer_id=None, product=None, loaded="2026-02-02T10:00"),
    make_order(44, customer_id=999, product="poncho "),
    make_order(45, customer_id=8, price="1250.00", product="Gift"),
    make_order(46, customer_id=9, status="Completed", product=""),
    make_order(47, customer_id=9, status="", product='Größe "2",\nXL'),
    make_order(48, customer_id=9, price="1234.50", day="2025-09-30"),
    make_order(48, customer_id=9, status="refunded", loaded="2026-03-30T10:00"),
]

CUSTOMERS = [
    (
        1,
        "Ada",
        " ÅSA@Example.COM",
        "Port",
        "Nordland",
        parse_timestamp("2026-03-08T02:30"),
    ),
    (
        2,
        'Bo, "the second"\nof Port',
        "",
        "Port",
        "Nordland",
        parse_timestamp("2024-02-29T23:59:59"),
    ),
    (3, None, None, "PORT", "Nordland", None),
    (4, "Cy", "cy@example.com", "Port", "Sudland", parse_timestamp("2025-01-01")),
    (5, "Di", "di@example.com", None, "Nordland", parse_timestamp("2025-01-01")),
    (6, "Ed", "di@example.com", "Mill", "Nordland", parse_timestamp("2025-01-01")),
    (7, "Flo", "flo@example.com", None, None, parse_timestamp("2025-01-01")),
    (8, "Twin", "one@example.com", "Ford", "Nordland", parse_timestamp("2025-01-01")),
    (9, "Gus", "gus@example.com", "Ford", None, parse_timestamp("2025-01-01")),
    (
        LARGE_INT,
        "Twin",
        "two@example.com",
        "Dale",
        "Nordland",
        parse_timestamp("2025-01-01"),
    ),
]

PRODUCTS = [
    ("P2", "Poncho", "Rainwear", 30.0, 12.5, "Acme"),
    ("P10", "Poncho", "Outdoor", 29.0, 31.0, None),
    ("P3", "Poncho", "Rainwear", 8.0, 7.9996, "Acme"),
    ("P4", "Kettle", None, 0.0, 2.0, "Acme"),
    ("P5", "Gift", "Toys", 5.0, None, "Acme"),
    ("P6", None, "Rainwear", None, 1.0, "Acme"),
]

PLACES = [
    (1, "Port", "Nordland", 10.0, 20.0),
    (2, "Mill", "Nordland", 10.0, 20.0),
    (3, "Port", "Sudland", 0.0, -3.5),
    (4, "Ford", "Nordland", None, None),
    (LARGE_INT, "Dale", "Nordland", 77.0, 77.0),
]

_MARCH_DAILY_FORECAST = (
    [f"2026-03-{day:02}" for day in range(1, 21)],
    [5.0] * 8 + [5.5, 6.0, 4.5, 5.0, 30.0, 0.0, 10.0, 20.0, -0.1, 50.0, -99.9, None],
    [-5.1, 0.3, 1.0, None] + [2.0] * 15 + [-50.1],
    [0.0, 2.0, 5.0, 10.0, 10.1, 0.1, -1.0] + [0.0, 1.5] * 6,
    [5.0, 20.0, 40.0, 60.0, 4.9] * 4,
)
_HOURLY_FORECAST = (
    [
        "2026-03-08T01:00",
        "2026-03-08T02:00",
        "2026-03-08T02:00",
        "2026-03-08 03:00",
        None,
    ]
    + [
        "2026-03-08T24:00",
        "2026-03-09T00:00",
        "2026-03-09T01:00",
        "2026-03-10T01:00:00",
    ],
    [1.5, 99.0, -50.0, 1.0, 1.0, 1.0, 50.5, None, 3.0, -60.0],
    [0.1, 0.2, -0.3],
    [10.0] * 9,
    [80, 70, 100, 1, 1, 1, 55, None],
)
_REVISED_DAILY_FORECAST = (
    ["2026-03-02", "2026-03-03", "2026-03-03"],
    [7.0, 8.0, None],
    [1.0] * 3,
    [0.0] * 3,
    None,
)
_INVALID_DATE_FORECAST = (
    [
        "2026-02-30",
        "2026-3-4",
        " 2026-03-05",
        "2026-03-06\n",
        None,
        "2026-03-07",
        "2024-02-29",
    ],
    [1.0] * 8,
    [],
    [3.0] * 7,
    [9.0] * 7,
)
FORECASTS = [
    forecast(
        5, "2026-03-01T06:00", daily=_MARCH_DAILY_FORECAST, hourly=_HOURLY_FORECAST
    ),
    forecast(
        5, "2026-03-01T06:00", daily=_MARCH_DAILY_FORECAST, hourly=_HOURLY_FORECAST
    ),
    forecast(
        LARGE_INT,
        "2026-02-27T23:59",
        daily=_REVISED_DAILY_FORECAST,
        hourly=(_HOURLY_FORECAST[0], None, [], None, None),
    ),
    forecast(4, "2026-03-01T06:00", daily=_REVISED_DAILY_FORECAST),
    forecast(6, "2026-03-01T06:00", (0.0, -3.5), daily=_MARCH_DAILY_FORECAST),
    forecast(7, "2026-03-02T06:00", (0.0, -3.5), daily=_REVISED_DAILY_FORECAST),
    forecast(8, "2026-03-01T06:00", (1.0, 1.0), daily=_INVALID_DATE_FORECAST),
    forecast(9, "2026-03-01T06:00", (2.0, 2.0), daily=_REVISED_DAILY_FORECAST),
    forecast(10, "2026-03-02T06:00", (2.0, 2.0), daily=([], None, None, [], None)),
    forecast(
        11,
        "2026-03-02T06:00",
        (None, 2.0),
        daily=_MARCH_DAILY_FORECAST,
        hourly=_HOURLY_FORECAST,
    ),
    forecast(12, "2026-03-02T06:00", None),
]

# Line 1 has three delay streaks. An on-time departure ends the first, and a long gap ends the second.
_RUSH_HOUR_DEPARTURES = [
    make_departure(1, 10, "2026-03-16T07:55", late=301),
    make_departure(2, 10, "2026-03-16T08:00", late=600),
    make_departure(3, 11, "2026-03-16T08:00", late=900),
    make_departure(4, 10, "2026-03-16T08:10", late=300),
    make_departure(5, 10, "2026-03-16T08:10", late=400),
    make_departure(6, 10, "2026-03-16T08:59:59", late=None),
    make_departure(7, 10, "2026-03-16T09:00", late=400),
    make_departure(8, 10, "2026-03-16T10:00", late=400),
    make_departure(9, 10, "2026-03-16T11:00:01", late=400),
    make_departure(10, 10, "2026-03-16T11:30", late=400),
]
_EDGE_CASE_ENTRIES = [
    None,
    make_departure(None, 10, "2026-03-16T08:00"),
    make_departure(20, None, "2026-03-16T08:00"),
    make_departure(20, 10, None, line=2),
    make_departure(21, 12, "2026-03-08T01:59", late=3600.5, line=None),
    make_departure(
        22, 12, "2026-03-19T05:59", late=-30, line=2, mode="bus", direction=None
    ),
    make_departure(
        23, 12, "2026-03-19T06:00", late=120, line=2, mode="", direction=None
    ),
    make_departure(
        23, 12, "2026-03-19T06:00", late=121, line=2, mode=None, direction=None
    ),
    make_departure(24, 12, "2026-03-25T19:00", late=None, line=5, mode="TRAM"),
]
POLLS = [
    make_poll(1, 1, "2026-03-16T07:00", _RUSH_HOUR_DEPARTURES),
    make_poll(1, 1, "2026-03-16T07:00", _RUSH_HOUR_DEPARTURES),
    make_poll(
        9,
        1,
        "2026-03-16T06:00",
        [make_departure(1, 10, "2026-03-16T07:55", mode="METRO")],
    ),
    make_poll(2, 1, "2026-03-16T07:00", _EDGE_CASE_ENTRIES),
    make_poll(
        3,
        2,
        "2026-03-16T07:00",
        [make_departure(22, 20, "2026-03-19T06:20", late=90, line=2)],
    ),
    make_poll(
        4,
        2,
        "2026-03-16T08:00",
        [make_departure(LARGE_INT, 20, "2026-03-16T15:00", line=3, mode="FERRY")],
    ),
    make_poll(5, 2, "2026-03-16T09:00", None),
    make_poll(
        6,
        LARGE_INT,
        "2026-03-16T07:00",
        [make_departure(LARGE_INT, 30, "2026-03-16T18:59", late=-60, line=3)],
    ),
    make_poll(7, LARGE_INT, "2026-03-16T08:00", []),
    make_poll(
        8, 4, "2026-03-16T07:00", [make_departure(30, 40, "2026-03-16T14:59", line=4)]
    ),
    make_poll(
        10,
        99,
        "2026-03-16T07:00",
        [make_departure(n, 50, "2026-03-16T00:00", line=n) for n in (3, 4)],
    ),
    (*make_poll(11, 4, "2026-03-17T07:00", None)[:-1], None),
]
SITES = [
    (1, "Quay", 1),
    (2, "Quay", 3),
    (LARGE_INT, "Hill", None),
    (4, "Moor", 4),
    (5, "Unpolled", 77),
]

API_SOURCES = [
    (
        "blog",
        True,
        "https://blog.example",
        "bearer",
        "BLOG_TOKEN",
        2,
        [
            endpoint("posts"),
            endpoint("posts"),
            None,
            endpoint("users", path=None, method=None),
            endpoint("status", method="POST"),
            endpoint("settings", method="get"),
            endpoint("orders"),
            endpoint("slow"),
            endpoint(None),
        ],
    ),
    ("Zeta", None, "https://zeta.example", "api_key", None, 0, [endpoint("posts")]),
    ("alpha", False, "https://alpha.example", "basic", None, None, [endpoint("posts")]),
    ("rail", True, "https://rail.example", "Bearer", None, 60, [endpoint("lines")]),
    ("idle", True, "https://idle.example", None, None, 5, None),
]

_POSTS = r"""[
  {"userId": 1, "id": 1, "title": " café \"x\"", "body": "a\nb😀", "extra": {"id": 9}},
  {"userId": 1, "id": 1, "title": null},
  {"userId": "2", "id": 2.0, "body": "lost"},
  {"userId": 1099511627776, "id": {"id": 3}, "body": ""},
  null, 7, [{"id": 4}], "{\"id\": 5}"
]"""
_USERS = json.dumps(
    [
        {
            "id": 1,
            "username": None,
            "address": {"zipcode": "007", "geo": {"lat": "-1.5", "lng": "1e3"}},
        },
        {"id": 1, "username": "second", "address": None, "company": {"name": "Acme"}},
        {
            "id": 2,
            "username": "quiet",
            "email": "Q@Example.com",
            "address": {"geo": {"lat": " 4"}},
        },
        {"name": "No id", "address": "nowhere", "company": []},
    ]
)
_LINES = (
    '[{"id": 1, "transport_mode": "BUS"}, {"id": "2", "transport_mode": "bus"}, {}]'
)
RESPONSES = [
    make_response(1, "blog", "posts", "2026-03-08T02:29:00", '[{"id": 99}]'),
    make_response(2, "blog", "posts", "2026-03-08T02:30:00", _POSTS),
    make_response(2, "blog", "posts", "2026-03-08T02:30:00", _POSTS),
    make_response(3, "blog", "posts", "2026-03-08T02:30:00.120", "[1] [2]"),
    make_response(4, "blog", "users", "2026-03-08T02:30:00", _USERS, status=399),
    make_response(
        5, "blog", "status", "2026-03-08T02:30:59.999999", "null", status=600
    ),
    make_response(6, "blog", "orders", "2026-03-08T02:31:00", "[]", status=400),
    make_response(7, "blog", "slow", "2026-03-09T00:00:00", None, status=None),
    make_response(8, "blog", "settings", "2026-03-09T00:00:00", '{"a": 1, "a": 2}'),
    make_response(9, "Zeta", "posts", "2026-03-09T01:00:00", _POSTS),
    make_response(LARGE_INT, "Zeta", "posts", "2026-03-09T01:00:00", " [ ]\n"),
    make_response(11, "rail", "lines", "2026-03-09T01:00:00", _LINES),
    make_response(12, "rail", "lines", "2026-03-09T02:00:00", '{"id": 5}'),
    make_response(13, "ghost", "users", "2026-03-09T02:00:00", ""),
    make_response(14, "ghost", "users", "2026-03-09T03:00:00", "[{'id': 1}]"),
    make_response(
        15, "ghost", "posts", "2026-03-09T03:00:00", '[{"userId": 1, "body": "cut'
    ),
    make_response(16, "ghost", "status", "2026-03-09T03:00:00", '"[1, 2]"'),
]

_HEADER = "order_id,customer_id,order_date,product_name,quantity,unit_price,status"
LANDING_FILES = [
    make_delivery(
        1,
        "orders.csv",
        f'{_HEADER}\n1,2,2026-03-01,"Pot, ""XL""\n\nred",3,4.5,completed\n',
    ),
    make_delivery(
        2,
        "orders.csv",
        '\N{BOM}"status",order_id,gift\r\n\r\n"",7,TRUE\r\n x ,-8,false',
    ),
    make_delivery(3, "orders.csv", f"{_HEADER}\n", landed="2026-03-02T08:00"),
    make_delivery(
        4, "orders.csv", "order_id,order_id\n1.5,x\n", landed="2026-03-03T08:00"
    ),
    make_delivery(5, "orders.csv", "order_id\n9\n", landed="2026-02-01T08:00"),
    make_delivery(6, "orders.csv", "order_id\n2026-02-28\n\n\n", folder="other"),
    make_delivery(
        7, "Web Orders-EU.v2.CSV", 'order_id,status\n1\n2,a,b\n3,ok\n4,"cut\n5,off\n'
    ),
    make_delivery(
        8,
        "bad.csv",
        f"{_HEADER}\n+1, 2,2026-02-30,,99999999999999999999,1.234,\n,,,,,,\n",
    ),
    make_delivery(9, "stray.csv", 'order_id,status\n1,12" wide\n2,"a"b\n3,fine\n'),
    make_delivery(
        10, "wide.csv", 'n,blank,,d\n1234567890123456789,"",,2026-02-30\n-1,,,\n'
    ),
    make_delivery(11, "empty.csv", ""),
    make_delivery(12, "blank.csv", "\N{BOM}\r\n\n"),
    make_delivery(13, "gone.csv", None),
    make_delivery(14, "read me.txt", None),
    make_delivery(15, "README", "text"),
    make_delivery(
        16, "rows.json", '{"a": 1}\r\n\r\n{"a": 2.5, "b c": {"OBJECT<": null}}\n'
    ),
    make_delivery(17, "Rows.JSON", '[\n  1,\n  {"a": [2]},\n  null\n]'),
    make_delivery(18, "scalar.json", "42"),
    make_delivery(19, "mixed.json", '{"a": 1}\n[1]\n'),
    make_delivery(20, "none.json", "[ ]"),
    make_delivery(21, "api_empty.json", ""),
    make_delivery(22, "api_posts.json", make_envelope_json([{"id": 1}, None], 2)),
    make_delivery(
        23, "api_posts.json", make_envelope_json("[1, 2]", 2, "2026-03-08T02:30:00")
    ),
    make_delivery(
        24, "api_posts.json", make_envelope_json([], None, "2026-02-30T00:00:00Z")
    ),
    make_delivery(25, "api_posts.json", make_envelope_json([1], 1)[:-2]),
    make_delivery(26, "api_status.json", "{}"),
    make_delivery(27, "api_list.json", "[{}]"),
    make_delivery(28, "API_other.json", "{}"),
    make_delivery(29, "api_gone.json", None),
    make_delivery(30, "_hidden [1] 100%.csv", "a\n" + "é\n" * 426),
]

_MODIFIED = parse_timestamp("2026-03-01T00:00")
STORAGE_OBJECTS = [
    ("shop/orders.csv", "local", "raw", 10, _MODIFIED),
    ("shop/orders.csv", "local", "raw", 10, _MODIFIED),
    ("shop/orders.csv", "cloud", "raw", 10, None),
    ("shop/a.json", "local", "raw", None, None),
    ("shop/a.json", "cloud", "raw", LARGE_INT, _MODIFIED),
    ("shop/B.CSV", "local", "raw", 0, _MODIFIED),
    ("shop/B.CSV", "cloud", "raw", 1, _MODIFIED),
    ("shop/c.csv.gz", "local", "raw", 5, _MODIFIED),
    ("shop/d.parquet", "local", "raw", None, _MODIFIED),
    ("shop/orders.csv", "local", "warehouse", 3, _MODIFIED),
    ("csv", "cloud", "warehouse", None, None),
    ("a.log.log", "local", "logs", 7, _MODIFIED),
    ("a.log.log", "cloud", "logs", 6, _MODIFIED),
    ("b.log", "local", "logs", 2, _MODIFIED),
    ("b_20260410_060000.log", "cloud", "logs", 1, _MODIFIED),
    ("c.LOG", "local", "logs", 2, _MODIFIED),
]

_LOG_LINES = [
    "[2026-03-01T06:00:00] INGESTED file=Stock Count.csv table=raw_stock rows=100",
    "[2026-03-01T06:00:00.000000] INGESTED file=Stock Count.csv table=raw_stock rows=0100",
    "[2026-03-02T06:00:00] INGESTED file=a.csv table=raw_stock rows=50",
    "[2026-03-02T06:00:00] INGESTED file=B.csv table=raw_stock rows=200",
    "[2026-03-03T06:00:00] INGESTED file=a.csv table=raw_stock rows=101",
    "[2026-03-04T06:00:00] INGESTED file=a.csv table=raw_stock rows=0",
    "[2026-03-08T02:30:00.120000] INGESTED file=a.csv table=raw_stock rows=999999999999999999",
    "[2026-03-01T06:00:00] INGESTED file=x table=y.csv table=raw_x rows=0",
    "[2026-02-30T06:00:00] INGESTED file=a.csv table=raw_a rows=1",
    "[2026-03-01T24:00:00] INGESTED file=a.csv table=raw_a rows=1",
    "[2026-03-01T06:00:00.12] INGESTED file=a.csv table=raw_a rows=1",
    "[2026-03-01T06:00:00] INGESTED file=a.csv table=raw_a rows=1 (partial)",
    "[2026-03-01T06:00:00] INGESTED file=a.csv table=raw_a rows=1\n",
    "[2026-03-01T06:00:00] INGESTED file= table=raw_a rows=1",
    "[2026-03-01T06:00:00] INGESTED file=a.csv table=raw_a rows=1234567890123456789",
    "[2026-03-01T06:00:00] ingested file=a.csv table=raw_a rows=1",
    "[2026-03-02T06:05:00] ERROR file=b.csv could not be read",
    "[2026-03-02T06:05:00.000000] ERROR file=b.csv could not be read",
    "[2026-03-02T06:09:00] BUILD finished models=7 failed=0",
    "[2026-03-09T06:09:00] BUILD finished models=7 failed=2",
    "[2026-03-09T06:10:00] BUILD finished models=7 fai",
    "",
    None,
]

TABLES = {
    "raw_orders": ORDERS,
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "places": PLACES,
    "forecast_envelopes": FORECASTS,
    "transit_sites": SITES,
    "departure_envelopes": POLLS,
    "api_sources": API_SOURCES,
    "api_responses": RESPONSES,
    "landing_files": LANDING_FILES,
    "storage_objects": STORAGE_OBJECTS,
    "run_log": [
        (line_number, "runs.log", line) for line_number, line in enumerate(_LOG_LINES)
    ],
}
