"""The weather service as a Spark data source: `spark.read` or `spark.readStream` polls it.

Every `every_seconds` from `first` on, a poll sends each request of a plan once and gives one row
for each, with the service's final answer.  Timeouts and answers that tell to come again (429 and
500 to 599) are retried.  As a batch the source returns all polls up to `last`; as a
stream it sends the polls that are due and remembers in the checkpoint how many are finished, so
a restarted query goes on with the next one.

    source = weather_service(http_service(url))
    spark.dataSource.register(source)
    write_requests(request_plan(catalogue), folder, slices=8)
    polls = spark.readStream.format("weather_service").options(requests=folder, first="2026-04-01T00:00:00+00:00").load()

The plan lies in a shared folder with one file for each slice, and a task works through one slice, so
`slices` caps how many requests run at once.  The slices share the allowed `requests_per_second`.

The service is a function from a request to its answer that runs on the executors and reads the API
key there.  A missing key fails when the source is created, before any request is sent.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from skyledger.sources.fetch import api_key, http_transport

POLLED_SCHEMA = (
    "name string, lat double, lon double, kind string, poll_time timestamp, attempts int, "
    "doc_id bigint, fetched_at timestamp, http_status int, raw_json string"
)
REQUEST_COLUMNS = ["name", "lat", "lon", "kind", "query"]


class Request(NamedTuple):
    """One attempt at a planned request; attempts count from 1."""

    name: str
    lat: float
    lon: float
    kind: str
    query: str
    poll_time: dt.datetime
    attempt: int


class Answer(NamedTuple):
    """What the service answered, and when."""

    http_status: int
    raw_json: str
    fetched_at: dt.datetime
    doc_id: int


Service = Callable[[Request], Answer]  # raises TimeoutError when there is no answer


def http_service(base_url: str, key_env: str = "WEATHER_API_KEY", timeout: float = 30.0) -> Service:
    """The service behind an HTTP address.  A connection that fails counts as a timeout."""
    transport = http_transport(base_url, key_env, timeout)

    def answer(request: Request) -> Answer:
        try:
            status, body = transport(request.kind, request.query)
        except OSError as error:
            raise TimeoutError(type(error).__name__) from None
        now = dt.datetime.now(dt.timezone.utc)
        name = repr((request.name, request.kind, request.query, now.isoformat()))
        return Answer(status, body, now, int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "big", signed=True))

    return answer


class Pace:
    """Lets a caller pass at most `rate` times a second."""

    def __init__(self, rate: float, clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
        self.gap, self.clock, self.sleep = 1 / rate, clock, sleep
        self.free_at = clock()

    def wait(self) -> None:
        now = self.clock()
        if now < self.free_at:
            self.sleep(self.free_at - now)
        self.free_at = max(now, self.free_at) + self.gap


def write_requests(plan: DataFrame, folder: str, slices: int = 8, together: Column | None = None) -> None:
    """Write a request plan for the source; a request without a place can't be sent and is left out.

    Requests with equal values of `together` go to one slice, for services that keep something for each value.
    """
    sendable = plan.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    spread = sendable.repartition(slices) if together is None else sendable.repartitionByRange(slices, together)
    spread.select(*REQUEST_COLUMNS).write.parquet(folder)


def _opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class Slice(InputPartition):
    """One file of requests and the polls [start, end) to send them in."""

    def __init__(self, file: str, start: int, end: int, share: int):
        self.file, self.start, self.end, self.share = file, start, end, share


class Polls:
    """The schedule and the sending of requests, shared by both readers."""

    def __init__(self, service: Service, options: dict[str, str]):
        self.service = service
        self.requests = options["requests"]
        self.first = dt.datetime.fromisoformat(options["first"])
        self.last = dt.datetime.fromisoformat(options["last"]) if "last" in options else None
        self.every = dt.timedelta(seconds=float(options.get("every_seconds", 3600)))
        self.rate = float(options.get("requests_per_second", 10))
        self.attempts = int(options.get("attempts", 3))
        self.retry_seconds = float(options.get("retry_seconds", 1))

    def due(self) -> int:
        """Number of polls whose time has come."""
        now = dt.datetime.now(dt.timezone.utc)
        until = min(now, self.last) if self.last else now
        return max(0, (until - self.first) // self.every + 1)

    def slices(self, start: int, end: int) -> list[Slice]:
        files, root = _opened(self.requests)
        found = files.get_file_info(pyarrow.fs.FileSelector(root))
        names = sorted(f.path for f in found if f.path.endswith(".parquet"))
        return [Slice(name, start, end, len(names)) for name in names] if end > start else []

    def final_answer(self, request: Request, pace: Pace) -> tuple[int, Answer | None]:
        """Attempts made and the last one's answer, None after a timeout."""
        for attempt in range(1, self.attempts + 1):
            pace.wait()
            try:
                answer = self.service(request._replace(attempt=attempt))
            except TimeoutError:
                answer = None
            if answer and answer.http_status != 429 and not 500 <= answer.http_status <= 599:
                break
            if attempt < self.attempts:
                time.sleep(self.retry_seconds * 2 ** (attempt - 1))
        return attempt, answer

    def send(self, part: Slice) -> Iterator[tuple]:
        requests = pyarrow.parquet.read_table(part.file, filesystem=_opened(self.requests)[0]).to_pylist()
        pace = Pace(self.rate / part.share)
        for poll in range(part.start, part.end):
            poll_time = self.first + poll * self.every
            for planned in requests:
                attempts, answer = self.final_answer(Request(**planned, poll_time=poll_time, attempt=0), pace)
                final = (answer.doc_id, answer.fetched_at, answer.http_status, answer.raw_json) if answer else (None,) * 4
                yield (planned["name"], planned["lat"], planned["lon"], planned["kind"], poll_time, attempts, *final)


class BatchPolls(DataSourceReader):
    def __init__(self, polls: Polls):
        self.polls = polls

    def partitions(self) -> list[Slice]:
        return self.polls.slices(0, self.polls.due()) or [Slice("", 0, 0, 1)]

    def read(self, partition: Slice) -> Iterator[tuple]:
        return self.polls.send(partition) if partition.file else iter(())


class StreamPolls(DataSourceStreamReader):
    """Offsets count finished polls; Spark stores them in the query's checkpoint."""

    def __init__(self, polls: Polls):
        self.polls = polls

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        return {"polls": self.polls.due()}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        return self.polls.slices(start["polls"], end["polls"])

    def read(self, partition: Slice) -> Iterator[tuple]:
        return self.polls.send(partition)


def weather_service(service: Service, key_env: str = "WEATHER_API_KEY") -> type[DataSource]:
    """A data source, to be registered, that polls `service`.  Fails without the service's API key.

    Options: `requests` (folder of `write_requests`), `first`, `last` (ISO times with offset, `last`
    optional), `every_seconds` (3600), `requests_per_second` (10), `attempts` (3), `retry_seconds` (1).
    """
    api_key(key_env)

    class WeatherService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "weather_service"

        def schema(self) -> str:
            return POLLED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return BatchPolls(Polls(service, self.options))

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamPolls(Polls(service, self.options))

    return WeatherService


def polled_as_landed(polled: DataFrame) -> DataFrame:
    """Answered polls in the landed-document shape, ready for the archive and the loads."""
    return polled.where(F.col("http_status").isNotNull()).select(
        "doc_id", F.concat("name", F.lit("_"), "kind", F.lit(".json")).alias("file_name"), F.col("name").alias("city"),
        "kind", "fetched_at", "http_status", "raw_json")
