"""Calls to an outside quote or address service, one per request row.

The caller supplies a factory that builds one client per partition and a
function that calls it for one request. Each call is retried a bounded
number of times; the last failure is kept in an ``error`` column instead of
failing the job. Task retries repeat calls, so store this output before
joining it to anything.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The per-partition function and the bundled client live in this module;
# shipping the module by value lets executors run them without the package
# being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lookup_with_provider(requests: DataFrame, make_client: Callable[[], Any],
                         call: Callable[[Any, dict], dict], result_schema: T.StructType,
                         max_attempts: int = 3, backoff_s: float = 0.0,
                         partitions: int | None = None) -> DataFrame:
    """One output row per request: the request columns, the result fields
    (NULL on failure), attempts and error."""
    out_schema = T.StructType(list(requests.schema.fields) + list(result_schema.fields) + [
        T.StructField("attempts", T.IntegerType(), False),
        T.StructField("error", T.StringType(), True),
    ])
    result_names = [f.name for f in result_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for pdf in batches:
            results, attempts, errors = [], [], []
            for req in pdf.to_dict("records"):
                res, err, n = None, None, 0
                while n < max_attempts:
                    n += 1
                    try:
                        res = call(client, req)
                        err = None
                        break
                    except Exception as e:
                        err = f"{type(e).__name__}: {e}"
                        if backoff_s:
                            time.sleep(backoff_s * n)
                results.append(res or {})
                attempts.append(n)
                errors.append(err)
            out = pdf.copy()
            for name in result_names:
                out[name] = [r.get(name) for r in results]
            out["attempts"] = attempts
            out["error"] = errors
            yield out

    src = requests.repartition(partitions) if partitions else requests
    return src.mapInPandas(run, out_schema)


class GeocodeTextClient:
    """An offline address service: names a point by its search-area text.

    It needs no network, so jobs and tests can run the lookup path end to
    end; it raises on points it cannot describe, which exercises retries.
    """

    def __init__(self, radius_km: float = 85.0):
        self.radius_km = radius_km

    def describe(self, req: dict) -> dict:
        lat, lon = req.get("start_latitude"), req.get("start_longitude")
        if lat is None or lon is None or pd.isna(lat) or pd.isna(lon):
            raise ValueError("request has no point")
        if not (-90.0 <= lat <= 90.0 and -180.0 <= lon <= 180.0):
            raise ValueError("point out of range")
        return {"address": f"{lat:.6f},{lon:.6f},{int(round(self.radius_km))}km"}


ADDRESS_SCHEMA = T.StructType([T.StructField("address", T.StringType(), True)])
