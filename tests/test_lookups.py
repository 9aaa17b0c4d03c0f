"""Calls to an outside service, MLlib's fit, and road lookups with one crowded point."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import types as T

from farelens.operators import nearest, providers
from farelens.plans import jobs


def test_calls_are_retried_and_failures_kept(spark):
    schema = T.StructType([T.StructField("answer", T.StringType())])

    def call(seen, request):
        seen[request["id"]] = seen.get(request["id"], 0) + 1
        if request["id"] == 2 or seen[request["id"]] < 3:
            raise TimeoutError("no answer")
        return {"answer": f"after {seen[request['id']]}"}

    requests = spark.createDataFrame([(1,), (2,)], "id long")
    got = providers.lookup_with_provider(requests, dict, call, schema, max_attempts=3).collect()
    assert sorted(tuple(r) for r in got) == [(1, "after 3", 3, None), (2, None, 3, "TimeoutError: no answer")]


def test_random_start_fit_covers_every_observation(spark, small):
    fit = jobs.kmeans_fit_mllib(spark, small).collect()
    assert 0 < len(fit) <= 8 and [r["cluster"] for r in sorted(fit)] == list(range(len(fit)))
    assert sum(r["n"] for r in fit) == jobs.drop_incomplete(spark, small).count()


def test_half_of_all_posts_on_one_point(spark):
    posts = [(i, 37.0, -122.0) for i in range(50)] + [(50 + i, 37.0 + i / 1000, -122.0) for i in range(1, 50)]
    posts.append((200, 10.0, 10.0))
    places = spark.createDataFrame([(1, "First", 37.0, -122.0), (2, "Second", 37.03, -122.0), (3, None, 10.0, 10.0)],
                                   "place_id long, road string, latitude double, longitude double")
    table = spark.createDataFrame(posts, "id long, latitude double, longitude double")
    for busy_points in (10, 1_000_000):
        got = {r["id"]: r["road"] for r in nearest.nearest_road_per_post(table, places, 2.0, busy_points=busy_points).collect()}
        assert len(got) == len(posts) and got[200] is None
        assert all(got[i] == "First" for i in range(50))
        assert Counter(got.values())["Second"] == sum(1 for _, a, _ in posts if abs(a - 37.03) < abs(a - 37) and abs(a - 37.03) * 111.19493 <= 2)


@pytest.mark.parametrize("job, absent", [(jobs.filter_geotagged, "text"), (jobs.strip_newlines, "coordinates"),
                                         (jobs.format_coordinates, "text")])
def test_page_scans_read_only_needed_fields(spark, small, job, absent):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert absent not in scan.partition("ReadSchema")[2]
