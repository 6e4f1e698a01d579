import json
from types import SimpleNamespace

import pytest

from swelter.connectors.web import PAGE_COUNT_HEADER, HttpWeatherService
from swelter.plans.ingest.catalogs import FALLBACK_PAGE_COUNT, fetch_catalog_pages
from swelter.sinks.output import JobOutput
from tests.fakes import FakeCatalogService
from tests.rows import make_df, to_sorted_tuples


def make_catalog_response(**states: str) -> tuple[int, str]:
    entries = [
        {"CD_ESTACAO": code, "SG_ESTADO": state} for code, state in states.items()
    ]
    return 200, json.dumps(entries)


def runs(spark, *run_ids: int):
    return make_df(spark, "run_id bigint", [(run_id,) for run_id in run_ids])


def test_continues_after_failed_pages_and_keeps_duplicate_entries(
    spark, tmp_path, output
):
    flaky_responses = [
        None,
        make_catalog_response(A1="BA", A2="PE"),
        (503, "[]"),
        (200, "[]"),
        make_catalog_response(A3="BA"),
    ]
    pages = {
        "/estacoes/T": flaky_responses,
        "/estacoes/M": [make_catalog_response(A1="BA")],
    }
    service = FakeCatalogService(tmp_path, pages)
    job_output = JobOutput(spark, output, "catalogs")

    pages_df = fetch_catalog_pages(
        runs(spark, 7), service.connect, job_output, state="BA"
    )

    assert to_sorted_tuples(
        pages_df, "station_type", "page_no", "reason", "entry_count", "state_entries"
    ) == [
        ("M", 1, None, 1, 1),
        ("T", 1, "no_reply", 0, 0),
        ("T", 2, None, 2, 1),
        ("T", 3, "http_error", 0, 0),
        ("T", 4, None, 0, 0),
        ("T", 5, None, 1, 1),
    ]
    assert to_sorted_tuples(
        job_output.table("state_entries").read(), "station_code"
    ) == [("A1",), ("A1",), ("A3",)]
    assert to_sorted_tuples(job_output.rejects.read(), "reason", "source_id") == [
        ("http_error", 7),
        ("no_reply", 7),
    ]
    assert len(service.calls) == 6


def test_skips_saved_catalogs_and_distributes_pages_across_tasks(
    spark, tmp_path, output
):
    service = FakeCatalogService(
        tmp_path, {"/estacoes/T": [make_catalog_response(A1="PE")] * 40}
    )
    job_output = JobOutput(spark, output, "catalogs")
    pages_per_run = 40 + FALLBACK_PAGE_COUNT

    fetch_catalog_pages(runs(spark, 1), service.connect, job_output)
    tasks = {
        call["task"] for call in service.calls if call["page_no"] > FALLBACK_PAGE_COUNT
    }
    pages_df = fetch_catalog_pages(runs(spark, 1, 2), service.connect, job_output)

    assert pages_df.count() == len(service.calls) == 2 * pages_per_run
    assert job_output.rejects.read().count() == 2 * FALLBACK_PAGE_COUNT
    assert len(tasks) > 1


@pytest.mark.parametrize(
    "status, headers, page_count",
    [
        (200, {PAGE_COUNT_HEADER: "9"}, 9),
        (200, {}, 2),
        (503, {PAGE_COUNT_HEADER: "?"}, None),
    ],
)
def test_http_client_parses_page_count(status, headers, page_count):
    def fake_get(url: str, timeout: float):
        return SimpleNamespace(
            status_code=status, headers=headers, content=url.encode()
        )

    client = HttpWeatherService(
        "https://weather.invalid", session=SimpleNamespace(get=fake_get)
    )

    assert client.get_page(1, "/a", 2) == (
        status,
        "https://weather.invalid/a?page=2",
        page_count,
    )
