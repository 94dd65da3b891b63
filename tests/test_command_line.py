from datetime import date

import pytest

from tallyhouse import __main__ as command_line
from tallyhouse.catalog import discover_jobs, get_job_description
from tallyhouse.feeds import CUSTOMERS, EVENTS, ORDERS


def test_every_job_has_description():
    assert all(get_job_description(job) for job in discover_jobs().values())


@pytest.fixture
def csv_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    lines_by_feed = {
        CUSTOMERS: ["1,2026-06-01,pl,,True", "1,2026-06-01,de,,True"],
        ORDERS: [
            "7,1,2026-07-01,2026-07-01,paid,10,0,PLN",
            "8,2,2026-07-01,2026-07-01,paid,10,0,PLN",
        ],
        EVENTS: [],
    }
    (input_dir := tmp_path / "in").mkdir()
    for feed, lines in lines_by_feed.items():
        (input_dir / feed.file_name).write_text(
            "\n".join([",".join(feed.columns), *lines])
        )
    return input_dir
