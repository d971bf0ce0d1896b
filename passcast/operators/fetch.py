"""Enrichment of location requests from outside providers.

Requests are a DataFrame (one row per location); the request path or query is
built with column expressions, then ``mapInPandas`` calls the provider from
the executors.  Each task gets its own transport from ``transport_factory``
(so credentials are added inside the transport and never enter a column or a
plan), spends an equal share of the overall call rate, and retries a failed
call (no answer, HTTP 429 or 5xx) up to ``max_attempts`` times with
exponential backoff.  The output adds ``status``, ``body``, ``error`` and
``attempts``.

Calls are side effects: write the fetched responses once (a response log)
and transform from storage, so a task retry or a second action does not spend
quota again.
"""

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pass request defaults: satellite catalogue number, observer altitude (m),
# days of prediction, minimum visibility (s).
PASS_DEFAULTS = {"satellite": 25544, "altitude": 0.0, "days": 1, "min_visibility": 60}
# Forecast request defaults: excluded blocks and units.
WEATHER_DEFAULTS = {"exclude": "current,minutely,daily,alerts", "units": "metric"}
RETRY_STATUSES = {429, 500, 502, 503, 504}

Transport = Callable[[str, dict], tuple[int | None, str | None]]

# Executors may not have this package installed: ship the functions of this
# module with the task instead of importing them by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pass_request_path(satellite=PASS_DEFAULTS["satellite"], altitude=PASS_DEFAULTS["altitude"],
                      days=PASS_DEFAULTS["days"], min_visibility=PASS_DEFAULTS["min_visibility"],
                      lat="lat", lon="lon") -> Column:
    """``satellite/lat/lon/altitude/days/min_visibility`` of a pass request."""
    return F.format_string("%s/%s/%s/%s/%s/%s", F.lit(str(satellite)), F.col(lat), F.col(lon),
                           F.lit(str(altitude)), F.lit(str(days)), F.lit(str(min_visibility)))


def weather_request_query(exclude=WEATHER_DEFAULTS["exclude"], units=WEATHER_DEFAULTS["units"],
                          lat="lat", lon="lon") -> Column:
    """Query string of a forecast request."""
    return F.format_string("lat=%s&lon=%s&exclude=%s&units=%s", F.col(lat), F.col(lon), F.lit(exclude), F.lit(units))


def http_transport(base_url: str, credential: Callable[[], str] | None = None, timeout: float = 30.0,
                   key_param: str | None = None) -> Callable[[], Transport]:
    """A factory of HTTP GET transports; the credential is read inside each task."""

    def factory() -> Transport:
        import urllib.error
        import urllib.request

        key = credential() if credential else None

        def call(request: str, row: dict) -> tuple[int | None, str | None]:
            url = f"{base_url.rstrip('/')}/{request}"
            if key and key_param:
                url += ("&" if "?" in url else "?") + f"{key_param}={key}"
            elif key:
                url += ("&" if "?" in url else "?") + f"apiKey={key}"
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
            except (urllib.error.URLError, TimeoutError, OSError):
                return None, None

        return call

    return factory


def _call_with_retries(call: Transport, request: str, row: dict, max_attempts: int, backoff: float,
                       pace: Callable[[], None]):
    status, body, error, attempt = None, None, None, 0
    for attempt in range(1, max_attempts + 1):
        pace()
        try:
            status, body = call(request, row)
            error = None if status == 200 else f"status {status}"
        except Exception as err:  # a transport failure is data, not a task failure
            status, body, error = None, None, f"{type(err).__name__}: {err}"
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < max_attempts and backoff > 0:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return status, body, error, attempt


def fetch(requests: DataFrame, request_col: str, transport_factory: Callable[[], Transport],
          partitions: int, calls_per_second: float | None = None, max_attempts: int = 3,
          backoff_seconds: float = 1.0) -> DataFrame:
    """Call the provider once per request row, spread over ``partitions`` tasks.

    ``calls_per_second`` is the overall budget; each task paces itself to
    an equal share.
    """
    per_task = (calls_per_second / partitions) if calls_per_second else None
    schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()), T.StructField("attempts", T.IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = transport_factory()
        last = [0.0]

        def pace():
            if per_task:
                wait = last[0] + 1.0 / per_task - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last[0] = time.monotonic()

        for pdf in batches:
            results = [
                _call_with_retries(call, req, row, max_attempts, backoff_seconds, pace)
                for req, row in zip(pdf[request_col], pdf.to_dict("records"))
            ]
            out = pdf.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            out["attempts"] = pd.array([r[3] for r in results], dtype="Int32")
            yield out

    return requests.repartition(partitions).mapInPandas(run, schema)
