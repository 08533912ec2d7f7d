"""A Spark data source for a paged JSON API: `?per_page=N&page=P`, from page 1
until the first empty page.

The number of pages is found on the Spark driver with a few probes (doubling,
then bisection between the last page with records and the first empty one),
which assumes pages have no gaps; the pages are then fetched by executor
tasks, each taking a contiguous range.  `requests_per_second` bounds the rate
of all tasks together: there are at most `tasks` of them, and each waits its
share between requests.  Any failed request fails its task, and Spark retries
the task.

Register once per session with `register(spark)`, then
`spark.read.format("paged_json").option("url", template).load()`, where the
template contains `{page}` and optionally `{per_page}`.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page int, body string, records int"
HEADERS = {"Accept": "application/json", "User-Agent": "snapshot-lake-ingest/1.0"}


def fetch(url: str, timeout: float = 15.0) -> str:
    """The response body of one page request as text."""
    req = urllib.request.Request(url, headers=HEADERS)
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def page_url(template: str, page: int, per_page: int) -> str:
    return template.format(page=page, per_page=per_page)


def count_records(body: str) -> int:
    data = json.loads(body)
    if not isinstance(data, list):
        raise ValueError("a page must be a JSON array")
    return len(data)


def last_page(template: str, per_page: int, timeout: float = 15.0, pause: float = 0.0) -> int:
    """The last page with records (0 when page 1 is empty), in O(log pages) probes."""

    def has_records(p: int) -> bool:
        time.sleep(pause)
        return count_records(fetch(page_url(template, p, per_page), timeout)) > 0

    if not has_records(1):
        return 0
    lo, hi = 1, 2
    while has_records(hi):
        lo, hi = hi, hi * 2
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if has_records(mid):
            lo = mid
        else:
            hi = mid
    return lo


class PageRange(InputPartition):
    """Pages first..last, fetched `pause` seconds apart after a wait of `delay` seconds."""

    def __init__(self, first: int, last: int, delay: float = 0.0, pause: float = 0.0):
        self.first = first
        self.last = last
        self.delay = delay
        self.pause = pause


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        self.per_page = int(options.get("per_page", 200))
        self.timeout = float(options.get("timeout", 15))
        self.interval = 1 / float(options.get("requests_per_second", 5))
        self.tasks = int(options.get("tasks", 4))
        pages = options.get("pages")
        self.pages = int(pages) if pages is not None else last_page(self.template, self.per_page, self.timeout, self.interval)

    def partitions(self):
        step = max(1, -(-self.pages // self.tasks))
        firsts = range(1, self.pages + 1, step)
        return [
            PageRange(p, min(self.pages, p + step - 1), n * self.interval, len(firsts) * self.interval)
            for n, p in enumerate(firsts)
        ] or [PageRange(1, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        time.sleep(partition.delay)
        for page in range(partition.first, partition.last + 1):
            body = fetch(page_url(self.template, page, self.per_page), self.timeout)
            yield (page, body, count_records(body))
            if page < partition.last:
                time.sleep(partition.pause)


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its code travels with the job, so Python workers
    need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedJsonSource)


def read_pages(spark: SparkSession, url_template: str, per_page: int = 200, **options) -> DataFrame:
    """All non-empty pages of the API as (page, body, records) rows."""
    register(spark)
    reader = spark.read.format("paged_json").option("url", url_template).option("per_page", per_page)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def landed(pages: DataFrame, run_date: str) -> DataFrame:
    """Fetched pages in the shape of a landing: run_date, page, landed_at, body."""
    return pages.select(
        F.concat(F.lit("brewery_directory/run_date="), F.lit(run_date), F.lit("/page="),
                 F.format_string("%04d", "page"), F.lit("/breweries.json")).alias("object_key"),
        F.lit(run_date).alias("run_date"),
        F.col("page").cast("int").alias("page"),
        F.current_timestamp().alias("landed_at"),
        "body",
    )
