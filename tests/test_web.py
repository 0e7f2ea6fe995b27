"""Offline tests for page fetching and model inference. All sites, replies and the API key are fake."""

import io
import json
import urllib.request
from datetime import date, datetime
from email import message_from_string
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from priceflow.jobs import fetch
from priceflow.remarks import extraction
from priceflow.remarks.replies import parse_reply
from priceflow.sources import web
from priceflow.sources.web import NO_WAITS, Response, RetryPolicy
from priceflow.tables import LANDED_PAGES
from tests import market
from tests.support import SimulatedCrash, CrashingStore, collect_sorted_rows

VALID_REPLY = '{"default": {"weight": "kg", "price": "USD"}, "commodities": {}}'


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a helper that stubs urlopen with a body or an error and returns the list of captured requests."""

    def stub_urlopen(
        outcome: bytes | Exception, content_type: str = "text/html"
    ) -> list:
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if isinstance(outcome, Exception):
                raise outcome
            return addinfourl(
                io.BytesIO(outcome),
                message_from_string(f"Content-Type: {content_type}"),
                "",
                200,
            )

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return stub_urlopen


def test_page_is_decoded_with_declared_charset(answer_with):
    answer_with("Öl".encode("latin-1"), "text/html; charset=iso-8859-1")
    assert web.get_page({"url": "https://site.example/"}) == (200, "Öl")


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (HTTPError("", 503, "busy", None, None), 503),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_request_failures_are_returned_not_raised(answer_with, error, status):
    answer_with(error)
    assert web.send_request("https://site.example/") == (status, None)


def test_request_includes_site_headers_and_sends_form_only_on_post(answer_with):
    requests = answer_with(b"")
    fields = [{"name": "Accept-Language", "value": "de & en"}, None]
    site_config = {
        "url": "https://site.example/",
        "request_headers": fields,
        "form_fields": fields,
    }
    for method in ("GET", "POST"):
        web.get_page(site_config | {"method": method})
    actual = [
        (request.get_method(), request.get_header("Accept-language"), request.data)
        for request in requests
    ]
    assert actual == [
        ("GET", "de & en", None),
        ("POST", "de & en", b"Accept-Language=de+%26+en"),
    ]


def test_send_request_rejects_file_urls(answer_with):
    requests = answer_with(b"secret")
    assert web.send_request("file:///etc/hostname") == (None, None) and not requests


def test_retries_use_capped_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(web.time, "sleep", delays.append)
    responses = list(
        RetryPolicy(tries=4, rest_seconds=5).attempts(
            lambda request: Response(500, None), {}
        )
    )
    assert len(responses) == 4 and delays == [4, 8, 10, 5]


def test_chat_model_reads_api_key_from_environment(answer_with, monkeypatch):
    monkeypatch.setenv("PRICEFLOW_MODEL_KEY", "made-up-key")
    requests = answer_with(
        json.dumps({"choices": [{"message": {"content": VALID_REPLY}}]}).encode()
    )
    assert web.ChatModel("https://model.example/chat", "small")(
        {"prompt": "Units?"}
    ) == (200, VALID_REPLY)
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "Units?"}
    ]


def test_every_attempt_is_persisted_and_only_missing_skips_fetched_pages(make_store):
    web_config = {
        "start_date": datetime(2019, 3, 27),
        "base_url": "https://alpha.example/REPLACEDATEHERE",
    }
    store = make_store(
        sources=[{"source_id": 1, "source_name": "Alpha", "web_config": web_config}]
    )

    def flaky_site(request):
        request["tries"] = request.get("tries", 0) + 1
        min_attempts = {
            "https://alpha.example/2019-0327": 2,
            "https://alpha.example/2019-0328": 4,
        }
        return (
            Response(200, "<p>")
            if request["tries"] >= min_attempts.get(request["url"], 1)
            else Response(503, None)
        )

    def build_fetch_plan(**options):
        return fetch.plan_requests(
            store, date(2019, 3, 28), "https://rates.example/history", **options
        )

    fetch.fetch_pages(store, build_fetch_plan(), flaky_site, NO_WAITS)
    pages_df = store.read(LANDED_PAGES)
    assert collect_sorted_rows(pages_df.groupBy("page_kind").count()) == [
        ("currency", 1),
        ("price", 5),
        ("rate", 54),
    ]
    assert pages_df.select("page_id").distinct().count() == 60
    attempts = collect_sorted_rows(
        pages_df.filter("page_kind = 'price'"), "day(page_date)", "http_status"
    )
    assert attempts == [(27, 200), (27, 503), (28, 503), (28, 503), (28, 503)]
    assert (
        pages_df.filter(
            "url LIKE '%C1=USD&C2=INR&DD1=01&DD2=31&MM1=05&MM2=08&YYYY1=2019&YYYY2=2019%'"
        ).count()
        == 1
    )
    assert collect_sorted_rows(build_fetch_plan(only_missing=True), "url") == [
        ("https://alpha.example/2019-0328",),
        ("https://rates.example/history",),
    ]


def test_interrupted_fetch_preserves_committed_chunks(make_store):
    store = make_store(
        landed_pages=[market.page(page_id, "price", None) for page_id in range(20)]
    )

    def fetch_into(target_store, html):
        requests_df = store.read(LANDED_PAGES).filter("page_id < 20")
        options = {"run": "june", "chunk_requests": 10}
        return fetch.fetch_pages(
            target_store,
            requests_df,
            lambda request: Response(200, html),
            NO_WAITS,
            **options,
        )

    with pytest.raises(SimulatedCrash):
        fetch_into(CrashingStore(store, after=LANDED_PAGES), "first")
    urls, bodies = zip(*collect_sorted_rows(fetch_into(store, "second"), "url", "html"))
    assert len(urls) == len(set(urls)) == 20 and set(bodies) == {"first", "second"}


def test_large_fetch_persists_all_pages_in_bounded_number_of_writes(make_store):
    urls = sorted(f"https://site{i // 2}.example/{i}" for i in range(1200))
    store = make_store(
        landed_pages=[
            market.page(i, "price", None) | {"url": url} for i, url in enumerate(urls)
        ]
    )
    requests_df = store.read(LANDED_PAGES)
    options = {"chunk_requests": 100, "max_chunks": 2}
    pages_df = fetch.fetch_pages(
        store,
        requests_df,
        lambda request: Response(200, request["url"]),
        NO_WAITS,
        **options,
    )
    assert collect_sorted_rows(pages_df, "url", "html") == list(zip(urls, urls))
    assert (
        pages_df.select("page_id").distinct().count() == len(urls)
        and store.version(LANDED_PAGES) == 2
    )


@pytest.mark.parametrize(
    "reply",
    [
        f"```json\n{VALID_REPLY}\n```",
        VALID_REPLY.replace('"kg"', "null"),
        VALID_REPLY.replace("weight", "Weight"),
        VALID_REPLY.replace("{}", '{}, "note": NaN'),
        VALID_REPLY.replace('"', "'"),
        "[" * 100_000,
    ],
    ids=["fenced", "null", "other-case", "nan", "single-quotes", "deep"],
)
def test_parse_reply_requires_strict_json_matching_schema(reply):
    assert parse_reply(reply) == [("rejected", "", None, None)]


def test_parse_reply_uses_last_value_for_duplicate_key():
    assert parse_reply(VALID_REPLY.replace('"kg"', '1, "weight": " \\u00b5g"')) == [
        ("default", "", " µg", "USD")
    ]


def test_remarks_are_deduplicated_and_failed_prompts_stay_pending(make_store):
    remarks = ["Per kilogram.", " Per kilogram.\n", "Unclear.", " ", None]
    store = make_store(
        landed_pages=[
            market.page(i, "price", None, remarks=text)
            for i, text in enumerate(remarks)
        ]
    )

    def fake_model(request):
        return Response(
            200, VALID_REPLY if "kilogram" in request["prompt"] else "Sorry"
        )

    prompts_df = extraction.build_pending_prompts(store)
    assert prompts_df.count() == 2
    extraction.run_model_inference(store, prompts_df, fake_model, NO_WAITS)
    answers = collect_sorted_rows(
        extraction.get_answers_by_page(store), "page_id", "entry", "weight"
    )
    assert answers == [
        (0, "default", "kg"),
        (1, "default", "kg"),
        (2, "unanswered", None),
    ]
    assert collect_sorted_rows(
        store.read(extraction.REJECTED_ANSWERS), "unit_reply"
    ) == [("Sorry",)]
    assert collect_sorted_rows(
        extraction.build_pending_prompts(store), "prompt LIKE '%Unclear%'"
    ) == [(True,)]


def test_inference_retries_invalid_replies_and_preserves_committed_answers_after_crash(
    make_store,
):
    store = make_store(
        landed_pages=[
            market.page(i, "price", None, remarks=f"Note {i}.") for i in range(20)
        ]
    )

    def run_fake_inference(target_store, unit):
        def fake_model(request):
            return Response(
                200,
                VALID_REPLY.replace("kg", unit) if request["attempt"] == 3 else "Sorry",
            )

        extraction.run_model_inference(
            target_store,
            extraction.build_pending_prompts(store),
            fake_model,
            NO_WAITS,
            2,
            questions_per_caller=5,
        )

    with pytest.raises(SimulatedCrash):
        run_fake_inference(
            CrashingStore(store, after=extraction.REMARK_ANSWERS), "first"
        )
    run_fake_inference(store, "second")
    units = [
        unit
        for (unit,) in collect_sorted_rows(
            extraction.get_answers_by_page(store), "weight"
        )
    ]
    assert len(units) == 20 and set(units) == {"first", "second"}


def test_chunked_inference_does_not_broadcast_answers_or_failures(
    make_store, monkeypatch, capsys
):
    store = make_store(
        landed_pages=[
            market.page(i, "price", None, remarks=f"Note {i}.") for i in range(20)
        ]
    )
    original_write = store._write

    def explain_and_write(table, df, kind, batch):
        df.explain()
        return original_write(table, df, kind, batch)

    def fake_model(request):
        return Response(200, "Sorry" if "Note 1" in request["prompt"] else VALID_REPLY)

    monkeypatch.setattr(store, "_write", explain_and_write)
    extraction.run_model_inference(
        store,
        extraction.build_pending_prompts(store),
        fake_model,
        NO_WAITS,
        2,
        questions_per_caller=5,
    )
    query_plans = capsys.readouterr().out
    assert "Join" in query_plans and "Broadcast" not in query_plans
    assert [
        store.read(table).count()
        for table in (extraction.REMARK_ANSWERS, extraction.REJECTED_ANSWERS)
    ] == [9, 11]
