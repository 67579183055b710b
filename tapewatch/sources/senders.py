"""Ways to hand notifications to the receiving service.

A sender takes a DataFrame of valid notifications and adds ``status_code``, null if no answer came,
and ``error_text``. It may have side effects, so its result must be computed only once.
"""

import http.client
import json
import select
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.times import DAY, period_index
from tapewatch.schemas import RESPONSE_SCHEMA, NOTIFICATION_SCHEMA

Sender = Callable[[DataFrame], DataFrame]
PostFunction = Callable[[str, bytes, float], int]

HTTP_OK = 200


@contextmanager
def kept_alive() -> Iterator[PostFunction]:
    """Posts to one address over connections that stay open until the block ends.

    A post returns the status of any answer, and raises if there is none. Threads may share it.
    """
    idle: deque[http.client.HTTPConnection] = deque()

    def post(url: str, body: bytes, timeout: float) -> int:
        address = urlsplit(url)
        try:
            connection = idle.pop()
        except IndexError:
            secure = address.scheme == "https"
            connect = (
                http.client.HTTPSConnection if secure else http.client.HTTPConnection
            )
            connection = connect(address.netloc, timeout=timeout)
        try:
            # An idle socket is readable only if the receiver has hung up. A closed one reconnects.
            if connection.sock and select.select([connection.sock], [], [], 0)[0]:
                connection.close()
            target = urlunsplit(("", "", address.path or "/", address.query, ""))
            connection.request(
                "POST", target, body, {"Content-Type": "application/json"}
            )
            response = connection.getresponse()
            response.read()
            return response.status
        except BaseException:
            connection.close()
            raise
        finally:
            idle.append(connection)

    try:
        yield post
    finally:
        for connection in idle:
            connection.close()


@dataclass(frozen=True)
class HttpSender:
    """Posts each notification once, as JSON, from ``lanes`` tasks with ``connections`` each."""

    url: str
    timeout_seconds: float = 5.0
    lanes: int | None = None
    connections: int = 8
    post: PostFunction | None = None

    def __call__(self, notifications: DataFrame) -> DataFrame:
        url = self.url
        timeout = self.timeout_seconds
        threads = self.connections
        given = self.post
        fields = NOTIFICATION_SCHEMA.fieldNames()
        answered = StructType([*notifications.schema, *RESPONSE_SCHEMA])

        def attempt(
            post: PostFunction, notification: dict
        ) -> tuple[int | None, str | None]:
            try:
                return post(url, json.dumps(notification).encode(), timeout), None
            except (OSError, http.client.HTTPException) as failure:
                return None, str(failure) or type(failure).__name__

        def post_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with kept_alive() as post, ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    rows = batch.select(fields).to_pylist()
                    answers = list(pool.map(partial(attempt, given or post), rows))
                    statuses = pa.array([status for status, _ in answers], pa.int32())
                    errors = pa.array([error for _, error in answers], pa.string())
                    yield pa.record_batch(
                        [*batch.columns, statuses, errors], answered.fieldNames()
                    )

        lanes = self.lanes or notifications.sparkSession.sparkContext.defaultParallelism
        return notifications.repartition(lanes).mapInArrow(post_all, answered)


def accept_all(notifications: DataFrame) -> DataFrame:
    """A dry run: nothing is posted, and everything counts as accepted."""
    return notifications.withColumns(
        {"status_code": F.lit(HTTP_OK), "error_text": F.lit(None).cast("string")}
    )


@dataclass(frozen=True)
class OutageSender:
    """A dry run against a table of outages, to rehearse what they would cost.

    A notification gets the answer of the lowest ``outage_id`` that covers its ``cycle_end``.
    """

    outages: DataFrame

    @classmethod
    def never_recording(cls, outages: DataFrame) -> "OutageSender":
        """A receiver that takes nothing during any outage, not even one listed with status 200."""
        return cls(
            outages.withColumn("status_code", F.nullif("status_code", F.lit(HTTP_OK)))
        )

    def __call__(self, notifications: DataFrame) -> DataFrame:
        days = F.sequence(period_index("starts_at", DAY), period_index("ends_at", DAY))
        cycle_end = F.col("cycle_end")
        answers = (
            notifications.select(
                "cycle_end", period_index("cycle_end", DAY).alias("day")
            )
            .distinct()
            .join(self.outages.withColumn("day", F.explode(days)), "day")
            .filter((F.col("starts_at") <= cycle_end) & (cycle_end < F.col("ends_at")))
            .groupBy("cycle_end")
            .agg(
                F.min_by(F.struct(*RESPONSE_SCHEMA.fieldNames()), "outage_id").alias(
                    "outage"
                )
            )
        )
        outage = F.col("outage")
        status = F.when(outage.isNull(), HTTP_OK).otherwise(outage["status_code"])
        return notifications.join(answers, "cycle_end", "left").select(
            *notifications.columns, status.alias("status_code"), "outage.error_text"
        )
