"""Column profiles and the quality page of each run."""

from __future__ import annotations

from html.parser import HTMLParser
from pathlib import Path

import pytest

from stationflow.plans import reports
from stationflow.schemas import STAGED
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(reports.run_quality_reports(spark, data_dir), data_dir, reports.RUN_QUALITY_REPORTS_SQL) > 0


class Cells(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.tags, self.text = set(), []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)

    def handle_data(self, data):
        self.text.append(data)


def test_each_run_gets_a_page_that_shows_its_checks(spark, scratch):
    # made-up readings; one run's name tries to be markup
    good = ("Riga", "LV", 4.0, 3.0, 80, 1000, 2.0, 90, "Rain", "rain", 9, "2026-03-01T05:00:00")
    bad = ("Riga", "LV", float("nan"), None, 101, 1000, -0.0, 90, "Rain", "rain", 9, "2026-03-01T06:00:00")
    evil = "<script>alert('x')</script>\n& more"
    rows = [("r1", *good), ("r1", *bad), (evil, *good[:4], 130, *good[5:]), ("r3", *bad)]
    spark.createDataFrame(rows, STAGED).write.parquet(f"{scratch}/staged_readings.parquet")
    found = {(r["run_id"], r["column_name"]): r for r in reports.run_quality_reports(spark, scratch, f"{scratch}/pages").collect()}
    assert len(found) == 36
    assert found["r1", "temp_c"][2:] == (2, 0, 1, 1, 4.0, 4.0)
    pages = [Cells(p.read_text()) for p in Path(scratch, "pages").rglob("*.html")]
    by_run = {p.text[0].removeprefix("Data quality of run "): p for p in pages}
    assert by_run.keys() == {"r1", "r3", evil.replace("\n", " ")}
    for page in pages:
        assert "script" not in page.tags and {"table", "h1"} <= page.tags

    def verdicts(run):
        text = by_run[run].text
        return [text[text.index(check) + 1] for check in ("not empty", "temp not null", "humidity range")]

    assert verdicts("r1") == ["passed", "passed", "passed"]
    assert verdicts("r3") == ["failed", "passed", "passed"]
    assert verdicts(evil.replace("\n", " ")) == ["passed", "passed", "failed"]
