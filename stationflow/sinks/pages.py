"""Readable reports: HTML pages that need no network, written by the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.quality import CHECKS

STYLE = "body{font:16px sans-serif;margin:2em}table{border-collapse:collapse;margin:1em 0}th,td{padding:.3em .8em;border-bottom:1px solid #ccc;text-align:right}th:first-child,td:first-child{text-align:left}.failed{color:#b00020;font-weight:bold}"
#: A line of a page holds no control characters, so the writer adds nothing to it.
PLAIN = {"extension": "html", "sep": "\x01", "quote": "", "escape": "", "lineSep": "\n"}
FIGURES = ("rows", "nulls", "nans", "distinct_values", "min_value", "max_value")


def as_text(value: Column) -> Column:
    """A value as HTML text on one line: nothing in it acts as markup, null is a dash."""
    text = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("–")), r"[\x00-\x1F\x7F]", " ")
    for char, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        text = F.replace(text, F.lit(char), F.lit(name))
    return text


def _row(cells: list[Column], tag: str = "td") -> Column:
    return F.concat(F.lit("<tr>"), *(part for cell in cells for part in (F.lit(f"<{tag}>"), cell, F.lit(f"</{tag}>"))), F.lit("</tr>"))


def _table(names: list[str], rows: Column) -> Column:
    return F.concat(F.lit("<table>"), _row([F.lit(n.replace("_", " ")) for n in names], "th"), rows, F.lit("</table>"))


def quality_pages(profiles: DataFrame, checks: DataFrame) -> DataFrame:
    """``run_id`` and ``page`` from the column profiles of runs and their checks
    (:func:`~stationflow.operators.quality.checks_by_run`)."""
    figures = F.struct("column_name", *FIGURES)
    runs = profiles.groupBy("run_id").agg(F.sort_array(F.collect_list(figures)).alias("columns")).join(checks, "run_id")
    profile = F.array_join(F.transform("columns", lambda c: _row([as_text(c[name]) for name in ("column_name", *FIGURES)])), "")

    def verdict(check: str) -> Column:
        return F.when(F.col(check) == 0, F.lit("passed")).otherwise(F.lit('<span class="failed">failed</span>'))

    tested = F.concat(*(_row([F.lit(check.replace("_", " ")), verdict(check), as_text(F.col(check))]) for check in CHECKS))
    run = as_text(F.col("run_id"))
    page = F.concat(
        F.lit('<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Data quality of run '),
        run,
        F.lit(f"</title><style>{STYLE}</style></head><body><h1>Data quality of run "),
        run,
        F.lit("</h1><h2>Checks before loading</h2><p>Clean readings: "),
        as_text(F.col("readings")),
        F.lit("</p>"),
        _table(["check", "result", "failures"], tested),
        F.lit("<h2>Columns as staged</h2>"),
        _table(["column", *FIGURES], profile),
        F.lit("</body></html>"),
    )
    return runs.select("run_id", page.alias("page"))


def write_pages(pages: DataFrame, path: str) -> None:
    """Write every page to ``<path>/run_id=<run>/`` as an ``.html`` file; the folder must be new."""
    pages.select("run_id", "page").write.partitionBy("run_id").options(**PLAIN).csv(path)


def write_dashboard(figures: DataFrame, path: str) -> None:
    """Write the rows of :func:`~stationflow.operators.dashboard.totals` as one ``.html`` file into the new folder ``path``.

    The page has a table for each level, the shortest first. Each row is a line of the file, and
    the lines are sorted and written one by one, so the page may be longer than memory.
    """
    names = [c for c in figures.columns if c != "level"]
    sections = {"all": "All observations", "day": "By day", "country": "By country", "country_day": "By country and day"}
    cells = [as_text(F.round(c, 2) if c.startswith(("mean", "rainy")) else F.col(c)) for c in names]
    part = F.coalesce(*(F.when(F.col("level") == level, F.lit(place)) for place, level in enumerate(sections)))
    rows = figures.select(part.alias("part"), F.lit(1).alias("line"), "country", "date", _row(cells).alias("html"))
    head = '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Weather and air quality</title>'
    frame = [(-1, 0, f"{head}<style>{STYLE}</style></head><body><h1>Weather and air quality</h1>"), (len(sections), 0, "</body></html>")]
    titles = "".join(f"<th>{name.replace('_', ' ')}</th>" for name in names)
    for place, title in enumerate(sections.values()):
        frame += [(place, 0, f"<h2>{title}</h2><table><tr>{titles}</tr>"), (place, 2, "</table>")]
    lines = rows.unionByName(figures.sparkSession.createDataFrame(frame, "part int, line int, html string"), allowMissingColumns=True)
    lines.repartition(1).sortWithinPartitions("part", "line", "country", "date").select("html").write.options(**PLAIN).csv(path)
