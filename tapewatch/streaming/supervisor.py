"""Supervise a job's streaming queries: await them, count late rows and advance idle inputs."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tapewatch.functions.times import SECOND, now
from tapewatch.streaming.clock import InputClock

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


def _started_at(progress: StreamingQueryProgress) -> int:
    return int(datetime.fromisoformat(progress.timestamp).timestamp() * SECOND)


class _TrackedQuery:
    """A streaming query and the time it last polled its inputs."""

    def __init__(self, start: Callable[[], StreamingQuery]) -> None:
        self.start, self.running = start, start()
        self.looked_at: int | None = None
        self._last_batch = -1

    def new_batches(self) -> list[StreamingQueryProgress]:
        """Return progress reports for the micro-batches completed since the last call."""
        latest = self.running.lastProgress
        if latest is None:
            return []
        self.looked_at = max(self.looked_at or 0, _started_at(latest))
        # A report without addBatch is a trigger that found no data; it carries the next batch ID.
        last_completed = (
            latest.batchId if "addBatch" in latest.durationMs else latest.batchId - 1
        )
        new_ids, self._last_batch = (
            range(self._last_batch + 1, last_completed + 1),
            last_completed,
        )
        reports = self.running.recentProgress if new_ids else []
        return [
            r for r in reports if r.batchId in new_ids and "addBatch" in r.durationMs
        ]


class QuerySupervisor:
    """Monitors queries, treating an input as idle once polls find no data for ``idle_after``.

    Idle time is measured up to the last poll rather than the current time, so a slow micro-batch
    isn't mistaken for an idle input.
    """

    def __init__(self, every: int, idle_after: int) -> None:
        self._every, self._idle_after = every, idle_after
        self._queries: list[_TrackedQuery] = []
        self._clocks: dict[str, InputClock] = {}
        self._ending: list[InputClock] = []
        self.late_rows = 0

    def run(self, start: Callable[[], StreamingQuery]) -> None:
        self._queries.append(_TrackedQuery(start))

    def mind(self, clock: InputClock) -> None:
        self._clocks[clock.name] = clock
        clock.resume()

    def close_at_the_end(self, clock: InputClock) -> None:
        """Defer closing ``clock`` so its final tick follows all of its input's micro-batches."""
        self._ending.append(clock)

    def count_late(self, query_name: str, row_count: int) -> None:
        if row_count:
            self.late_rows += row_count
            log.warning("%s dropped at least %d late rows", query_name, row_count)

    def finish(self) -> None:
        """Await self-terminating queries, rerunning them once if an input is idle or has ended."""
        self._wait_for_each(StreamingQuery.awaitTermination)
        clocks_to_close, self._ending = self._ending, []
        for clock in clocks_to_close:
            clock.close()
        if clocks_to_close or self._advance_idle_inputs():
            for clock in self._clocks.values():
                clock.resume()
            for query in self._queries:
                query.running = query.start()
            self._wait_for_each(StreamingQuery.awaitTermination)
        self.stop()

    def watch(self, should_continue: Callable[[], bool] = lambda: True) -> None:
        """Monitor live queries. If one terminates, stop them all and raise its error, if any."""
        while self._queries and should_continue():
            time.sleep(_POLL_SECONDS)
            for query in self._queries:
                if not query.running.isActive:
                    self.stop()
                    query.running.awaitTermination()
                    return
                last_trigger = now() - self._every
                awaiting_data = (
                    query.looked_at and not query.running.status["isDataAvailable"]
                )
                self._read_progress(query)
                if awaiting_data:
                    query.looked_at = max(query.looked_at, last_trigger)
            self._advance_idle_inputs()

    def catch_up(self) -> None:
        """Block until live queries process all available data and no idle input delays output."""

        def has_lagging_input() -> bool:
            clocks = self._clocks.values()
            targets = [
                self._idle_target(clock, clock.when_idle.run_on) for clock in clocks
            ]
            return any(target is not None for target in targets)

        self._wait_for_each(StreamingQuery.processAllAvailable)
        self.watch(has_lagging_input)
        self._wait_for_each(StreamingQuery.processAllAvailable)

    def stop(self) -> None:
        for query in self._queries:
            query.running.stop()
        for clock in self._clocks.values():
            clock.save()
        self._queries, self._clocks = [], {}

    def _wait_for_each(self, wait_fn: Callable[[StreamingQuery], object]) -> None:
        for query in self._queries:
            wait_fn(query.running)
            self._read_progress(query)

    def _read_progress(self, query: _TrackedQuery) -> None:
        for progress in query.new_batches():
            for name, stats in progress.observedMetrics.items():
                if name in self._clocks:
                    self._clocks[name].note(
                        _started_at(progress), stats["rows"], stats["newest"]
                    )
                    self._clocks[name].discard_ticks_before(_started_at(progress))
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            self.count_late(progress.name, late_count)

    def _idle_target(self, clock: InputClock, lead: int) -> int | None:
        """Return the group's max event time plus ``lead``, or None if unknown or reached."""
        peers = [
            c
            for c in self._clocks.values()
            if c.when_idle.group == clock.when_idle.group
        ]
        max_time = max(
            (peer.newest for peer in peers if peer.newest is not None), default=None
        )
        if max_time is None:
            return None
        target = max_time + lead
        return target if clock.position is None or clock.position < target else None

    def _advance_idle_inputs(self) -> bool:
        poll_times = [query.looked_at for query in self._queries]
        if not poll_times or None in poll_times:
            return False
        advanced = False
        for clock in self._clocks.values():
            clock.note(min(poll_times), 0, None)
            idle_duration = min(poll_times) - clock.heard_at
            lead = clock.when_idle.lead_after(idle_duration // SECOND * SECOND)
            target = self._idle_target(clock, lead)
            if idle_duration >= self._idle_after and target is not None:
                clock.advance(target)
                advanced = True
        return advanced
