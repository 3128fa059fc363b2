"""Tests for API extraction. All requests are stubbed, so no test opens a network connection."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid
from email.message import Message
from types import SimpleNamespace

import pytest

from martloom.sources import network, rest
from martloom.workflows import extract
from tests.awkward_tables import RESPONSES, endpoint, make_response
from tests.support import create_raw_df, collect_sorted_rows

# Dummy credential used only in tests.
SECRET = "made-up-secret"


def registry(spark, *endpoints, auth="none", variable="SHOP_SECRET", enabled=True):
    source = (
        "shop",
        enabled,
        "https://shop.example",
        auth,
        variable,
        None,
        list(endpoints),
    )
    return create_raw_df(spark, "api_sources", [source])


def read_stored_envelopes(warehouse, table=rest.ENVELOPES_TABLE):
    return [
        json.loads(line) for (line,) in warehouse.read(table).select("value").collect()
    ]


@pytest.mark.parametrize(
    ("auth", "variable", "expected"),
    [
        ("bearer", "SHOP_SECRET", {"Authorization": f"Bearer {SECRET}"}),
        ("api_key", "SHOP_SECRET", {"X-api-key": SECRET}),
        ("bearer", "SHOP_SECRET_NOT_SET", {}),
        ("api_key", None, {}),
        ("none", "SHOP_SECRET", {}),
    ],
)
def test_auth_header_is_sent_only_when_configured_and_secret_is_set(
    spark, monkeypatch, auth, variable, expected
):
    monkeypatch.setenv("SHOP_SECRET", SECRET)
    params = [{"key": "q", "value": "a b&c"}, None, {"key": "unset", "value": None}]
    sources_df = registry(
        spark, endpoint("a", method="POST", params=params), auth=auth, variable=variable
    )
    row = rest.select_requests(sources_df).first().asDict(recursive=True)
    request = network.build_request(row)
    assert (request.method, request.data) == ("POST", None)
    assert request.full_url == "https://shop.example/items?q=a+b%26c"
    assert dict(request.header_items()) == {"Accept": "application/json", **expected}
    assert SECRET not in str(row)


def test_send_request_decodes_body_and_returns_error_status(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "application/json; charset=latin-1"

    def urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "Not Found", headers, io.BytesIO()
            )
        return urllib.response.addinfourl(
            io.BytesIO(b'"\xe9"'), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    responses = [
        network.send_request(urllib.request.Request(f"https://shop.example/{path}"), 1)
        for path in ("here", "gone")
    ]
    assert responses == [(200, '"é"'), (404, None)]


def test_throttle_waits_only_between_requests_to_rate_limited_source(monkeypatch):
    delays = []
    monkeypatch.setattr(
        network,
        "time",
        SimpleNamespace(monotonic=lambda: sum(delays), sleep=delays.append),
    )
    rate_limits = [
        ("slow", 30),
        ("slow", 30),
        ("fast", 240),
        ("fast", 240),
        ("free", None),
        ("free", None),
    ]
    requests = [
        {"source": source, "requests_per_minute": limit}
        for source, limit in rate_limits
    ]
    send_times = [
        (request["source"], sum(delays))
        for request in network.throttle_requests(requests)
    ]
    assert send_times == [
        ("slow", 0),
        ("fast", 0),
        ("free", 0),
        ("free", 0),
        ("fast", 0.25),
        ("slow", 2),
    ]


def test_each_endpoint_is_called_once_and_failures_are_isolated(
    spark, warehouse, tmp_path
):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def send(request, timeout):
        name = request.full_url.rpartition("/")[2]
        (call_log_dir / uuid.uuid4().hex).write_text(f"{name} {timeout}")
        if name == "slow":
            raise TimeoutError
        return {"list": (200, "[1, 2]"), "down": (503, "[]"), "page": (200, "<html>")}[
            name
        ]

    valid_endpoints = ["down", "list", "page", "slow"]
    sources_df = registry(
        spark,
        *[endpoint(name, f"/{name}") for name in valid_endpoints],
        endpoint("put", "/put", "PUT"),
        endpoint("nowhere", None),
    )
    calls_df = extract.extract_apis(
        warehouse, sources_df, network.http_transport(2, send=send)
    )
    for _ in range(2):
        assert collect_sorted_rows(calls_df, "endpoint", "outcome", "record_count") == [
            ("down", "http_error", None),
            ("list", "ok", 2),
            ("nowhere", "no_response", None),
            ("page", "bad_json", None),
            ("put", "bad_method", None),
            ("slow", "no_response", None),
        ]
    assert sorted(path.read_text() for path in call_log_dir.iterdir()) == [
        f"{n} 30" for n in valid_endpoints
    ]


def test_failed_endpoint_preserves_previous_envelope(spark, warehouse):
    sources_df = registry(spark, endpoint("posts"), endpoint("users"), enabled=False)

    def run(day, posts, users, **selection):
        responses = [
            make_response(1, "shop", "posts", day, posts),
            make_response(2, "shop", "users", day, users),
        ]
        transport = rest.recorded_transport(
            create_raw_df(spark, "api_responses", responses)
        )
        extract.extract_apis(warehouse, sources_df, transport, **selection)
        return sorted(
            (envelope["endpoint"], envelope["data"])
            for envelope in read_stored_envelopes(warehouse)
        )

    assert run("2026-03-01", "[1]", "[2]") == []
    assert run("2026-03-01", "[1]", "[2]", api="shop", endpoint="users") == [
        ("users", [2])
    ]
    assert run("2026-03-02", "[3]", "[cut", api="shop") == [
        ("posts", [3]),
        ("users", [2]),
    ]
    assert run("2026-03-03", "", "[]", api="shop") == [("posts", [3]), ("users", [])]


def test_archived_envelopes_store_payload_as_nested_json(spark, warehouse):
    archived_df = extract.archive_responses(
        warehouse, create_raw_df(spark, "api_responses", RESPONSES)
    )
    expected = [
        {**row.asDict(), "data": json.loads(row.data)}
        for row in sorted(archived_df.collect())
    ]
    stored_envelopes = read_stored_envelopes(warehouse, extract.ARCHIVE_TABLE)
    assert (
        sorted(stored_envelopes, key=lambda envelope: envelope["fetch_id"]) == expected
    )


def test_land_envelopes_writes_output_files_and_preserves_them_on_failure(
    spark, warehouse, tmp_path
):
    root = tmp_path / "landing"
    (root / "taken" / "by a folder").mkdir(parents=True)
    files = {
        "a": "api/_a.json",
        "b": "b.json",
        "c": "b.json",
        "up": "../up.json",
        "none": None,
        "t": "taken",
    }
    sources_df = registry(
        spark,
        *[{**endpoint(name), "output_file": path} for name, path in files.items()],
    )

    def run(day, **bodies):
        responses = [
            make_response(1, "shop", name, day, bodies.get(name, "null"))
            for name in files
        ]
        transport = rest.recorded_transport(
            create_raw_df(spark, "api_responses", responses)
        )
        return dict(
            collect_sorted_rows(
                extract.land_envelopes(warehouse, sources_df, transport, str(root)),
                "endpoint",
                "outcome",
            )
        )

    run("2026-03-01", a='[1,\n {"data": 2}]')
    outcomes = run("2026-03-02", a="[cut", c='"third"')
    assert [outcomes[name] for name in files] == [
        "bad_json",
        "ok",
        "ok",
        *["bad_output_file"] * 2,
        "write_failed",
    ]
    assert collect_sorted_rows(
        warehouse.read(extract.LANDED_TABLE),
        "output_file",
        "run_no",
        "endpoint",
        "data",
    ) == [
        ("api/_a.json", 1, "a", '[1,{"data": 2}]'),
        ("b.json", 2, "c", '"third"'),
    ]
    payloads = {
        path.name: json.loads(path.read_text())["data"]
        for path in root.rglob("*")
        if path.is_file()
    }
    assert (
        payloads == {"_a.json": [1, {"data": 2}], "b.json": "third"}
        and not (tmp_path / "up.json").exists()
    )
