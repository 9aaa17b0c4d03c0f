"""Jobs that have a SQL statement of their result, compared with DuckDB.

Each statement runs over the same Parquet tables registered as views; the
Spark job must return the same multiset of rows.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from farelens.plans import jobs

CASES = {
    "flatten_pages": (jobs.flatten_pages, jobs.FLATTEN_PAGES_SQL),
    "filter_geotagged": (jobs.filter_geotagged, jobs.GEOTAGGED_POSTS_SQL),
    "filter_valid_posts": (jobs.filter_valid_posts, jobs.VALID_POSTS_SQL),
    "filter_radius": (jobs.filter_radius, jobs.POSTS_IN_RADIUS_SQL),
    "extract_coordinates": (jobs.extract_coordinates, jobs.POST_COORDINATES_SQL),
    "page_since_id": (jobs.page_since_id, jobs.FIRST_IDS_PAST_CURSOR_SQL),
    "decode_quotes": (jobs.decode_quotes, jobs.DECODED_QUOTES_SQL),
    "strip_newlines": (jobs.strip_newlines, jobs.POST_TEXT_WITHOUT_LINE_FEEDS_SQL),
    "ascii_replace": (jobs.ascii_replace, jobs.POST_TEXT_ASCII_SQL),
    "format_coordinates": (jobs.format_coordinates, jobs.POINT_GEOCODE_TEXT_SQL),
    "iso_timestamp": (jobs.iso_timestamp, jobs.REQUEST_TIME_ISO_SQL),
    "latest_quote_per_post": (jobs.latest_quote_per_post, jobs.WINNING_QUOTE_SQL),
    "fold_quotes": (jobs.fold_quotes, jobs.FOLDED_QUOTES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("search_pages", "quote_responses", "archive_records", "gazetteer"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = [tuple(_norm(v) for v in row) for row in job(spark, folder).collect()]
    want = _duck(folder, sql)
    assert Counter(got) == Counter(want)
    assert len(got) > 0 or which == "odd"
