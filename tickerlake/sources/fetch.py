"""Fetching provider payloads for a table of requests.

A provider answers URLs: it takes a DataFrame with a column ``url`` and returns one
answer for each. `http_provider` makes one from a function that fetches a single URL; recorded
answers can stand in for it through a join. Credentials are added inside the provider, so that none
is ever in a column.
"""

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Provider = Callable[[DataFrame], DataFrame]
Transport = Callable[[str], tuple[int, str | None, str | None]]

ANSWERS = "url string, http_status int, error string, body string, fetched_at timestamp"


def http_provider(get: Transport, concurrency: int = 8) -> Provider:
    """A provider that calls ``get(url)``, which returns (http_status, body, error), inside tasks.

    At most ``concurrency`` fetches run at once. An exception becomes an answer with
    its text and without a status. Every answer has the time at which it arrived.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for url in batch.column("url").to_pylist():
                try:
                    status, body, error = get(url)
                except Exception as failure:
                    status, body, error = None, None, f"{type(failure).__name__}: {failure}"
                answers.append((url, status, error, body, dt.datetime.now(dt.timezone.utc)))
            types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC")]
            columns = zip(*answers) if answers else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["url", "http_status", "error", "body", "fetched_at"])

    return lambda urls: urls.select("url").repartition(concurrency).mapInArrow(run, ANSWERS)


def fetch_payloads(requests: DataFrame, provider: Provider) -> DataFrame:
    """Fetch the URL of every request: each distinct URL once, failures as rows.

    ``requests`` has payload_id, request_id, object_key and url. Returns them with
    fetched_at, http_status (NULL if no answer came), error (never empty unless the status
    is 200) and body (only with status 200). Fetching happens again whenever the
    result is evaluated again; land it first.
    """
    answers = provider(requests.select("url").distinct())
    fine = F.coalesce(F.col("http_status") == 200, F.lit(False))
    told = F.when(F.trim("error") != "", F.col("error"))
    status = F.concat(F.lit("HTTP status "), F.col("http_status").cast("string"))
    return (requests.join(answers, "url", "left")
            .select("payload_id", "request_id", "url", "object_key",
                    F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"), "http_status",
                    F.when(~fine, F.coalesce(told, status, F.lit("no answer"))).alias("error"),
                    F.when(fine, F.col("body")).alias("body")))
