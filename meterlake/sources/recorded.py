"""Replay a feed's recorded responses through the same client that downloads from the live API."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.feeds import Feed, TripWindow
from meterlake.sources.api import DOWNLOAD_SCHEMA, ApiResponse, TripApi, fetch_lane
from meterlake.sources.pages import PAGE_KEY, page_index

_LANE_KEY = ("load_id", "page_limit", "lane")


@dataclass(frozen=True)
class RecordedApi:
    """An endpoint that replays the responses in a fetch log, including failures.

    Each recorded load is replayed with its original id and page size. No rate limiting is needed,
    so there are no delays and each load gets one lane per core.
    """

    feed: Feed
    fetches: DataFrame
    page_size = "as recorded"

    def download(
        self, spark: SparkSession, window: TripWindow, load_id: int, pages: range
    ) -> DataFrame:
        """Replay a range of each load's pages and return the resulting fetch log."""
        fetches = self.fetches.where(page_index().between(pages.start, pages.stop - 1))
        max_attempts = fetches.groupBy(*PAGE_KEY).count().agg(F.max("count")).first()[0]
        client = TripApi(
            self.feed,
            "recorded:",
            lanes=spark.sparkContext.defaultParallelism,
            attempts=max_attempts or 1,
            pause_seconds=0,
            backoff_seconds=0,
            cautious=False,
        )

        def replay_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in _iter_fetches(batch))
            for (recorded_load_id, page_size, lane), responses in groupby(
                rows, itemgetter(*_LANE_KEY)
            ):
                lane_client = replace(
                    client, page_size=page_size, transport=_ReplayTransport(responses)
                )
                yield from fetch_lane(
                    lane_client, window, recorded_load_id, pages, lane
                )

        lane_ids = F.explode(F.sequence(F.lit(0), F.lit(client.lanes - 1)))
        loads = self.fetches.select("load_id", "page_limit").distinct()
        lanes = loads.withColumn("lane", lane_ids)
        return (
            fetches.withColumn("lane", (page_index() - pages.start) % client.lanes)
            .drop("fetched_at")
            .unionByName(
                lanes.withColumn("page_offset", F.lit(-1)), allowMissingColumns=True
            )
            .repartition(client.lanes, *_LANE_KEY)
            .sortWithinPartitions(*_LANE_KEY, "page_offset", "fetch_id")
            .mapInArrow(replay_lanes, from_arrow_schema(DOWNLOAD_SCHEMA))
        )


def _iter_fetches(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over `batch` rows. Bodies stay in Arrow, as Python strings can use 4x the memory."""
    metadata = batch.select([*_LANE_KEY, "page_offset", "http_status"]).to_pylist()
    return (
        row | {"body": body} for row, body in zip(metadata, batch["body"], strict=True)
    )


class _ReplayTransport:
    """Replays one lane's fetches in order. An offset with none left gets an empty response."""

    def __init__(self, fetches: Iterator[dict]) -> None:
        self._fetches = fetches
        self._next = next(fetches, None)

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> ApiResponse:
        offset = int(parse_qs(urlsplit(url).query)["$offset"][0])
        while self._next and self._next["page_offset"] <= offset:
            fetch, self._next = self._next, next(self._fetches, None)
            if fetch["page_offset"] == offset:
                return ApiResponse(fetch["http_status"], fetch["body"].as_py())
        return ApiResponse(None, None)
