"""Stateful processors for quotas, matching, timeouts and streaks, using keyed state and timers.

All rows of a key are processed in one task, so callers must first bound the rows per key.
"""

import math
import sys
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Generator, Iterator, Sequence
from typing import ClassVar, NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from eventlens.streaming import event_time
from eventlens.streaming.event_time import watermark_to_clock_s, timer_ms, timestamp

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(event_time)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Yields output rows and returns the state to persist, if any.
Advance = Generator[Row, None, tuple | None]


class ExpiringCounter(StatefulProcessor):
    """Assigns each key's rows a ``row_no`` in ``seq`` order and emits the first ``limit``.

    The last key field is the counter's expiry time, which is also the event time ``ts`` of the
    emitted rows.
    """

    def __init__(self, limit: int):
        self._limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._counter = handle.getValueState("counter", "n bigint")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (previous_count,) = self._counter.get() or (0,)
        accepted_rows = sorted(rows, key=lambda row: row.seq)[
            : self._limit - previous_count
        ]
        if accepted_rows:
            self._counter.update((previous_count + len(accepted_rows),))
        if not previous_count:
            self._timers.registerTimer(timer_ms(key[-1]))
        for row_no, row in enumerate(accepted_rows, previous_count + 1):
            yield Row(**row.asDict(), row_no=row_no, ts=timestamp(key[-1]))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self._counter.clear()
        return iter(())


class ReorderBuffer(StatefulProcessor):
    """Buffers a key's events until no earlier event can arrive, then processes them in order.

    An input row contains the key, a ``whole_key``, a ``frontier`` (a lower bound on event times in
    later batches) and the event fields, starting with event time, input index and ``seq``. Each of
    the ``inputs`` has a list state of buffered events. Each key has one timer, which is deleted as
    soon as it is no longer needed.

    State does not carry across a gap longer than ``reach_s``. A row with a ``whole_key`` is an
    event of that key between two such gaps. These events all arrive together and need no state.
    """

    inputs: ClassVar[Sequence[str]]
    event_schema: ClassVar[str]
    memory_schema: ClassVar[str]

    reach_s: int

    @abstractmethod
    def advance(
        self, key: object, state: tuple | None, events: list, frontier: float
    ) -> Advance:
        """Process the next ``events`` in order. No further events occur before ``frontier``."""

    @abstractmethod
    def expiry_s(self, state: tuple) -> int:
        """Return the frontier at which ``state`` changes even if no event arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._alarm = handle.getValueState("alarm", "timer_ms bigint")
        self._memory = handle.getValueState("memory", self.memory_schema)
        self._queues = [
            handle.getListState(name, self.event_schema) for name in self.inputs
        ]

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        events_by_key = defaultdict(list)
        for _, whole_key, frontier, *event in rows:
            events_by_key[whole_key].append(tuple(event))
        if stateful_events := events_by_key.pop(None, None):
            yield from self._release(
                key[0], stateful_events, -math.inf if frontier is None else frontier
            )
        for whole_key, events in events_by_key.items():
            yield from self.advance(whole_key, None, sorted(events), math.inf)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._release(
            key[0], [], watermark_to_clock_s(timerValues.getCurrentWatermarkInMs())
        )

    def _release(
        self, key: object, events: list[tuple], frontier: float
    ) -> Iterator[Row]:
        state, buffered_events = self._take_state()
        events = sorted([*buffered_events, *events])
        ready_events = [event for event in events if event[0] < frontier]
        state = yield from self.advance(key, state, ready_events, frontier)
        self._leave_state(state, events[len(ready_events) :])

    def _take_state(self) -> tuple[tuple | None, list[tuple]]:
        # A key without a timer has no state, so a new key costs a single lookup.
        if (timer := self._alarm.get()) is None:
            return None, []
        state = self._memory.get()
        buffered_events = [
            tuple(event) for queue in self._queues for event in queue.get()
        ]
        self._timers.deleteTimer(timer[0])
        for state_var in (self._alarm, self._memory, *self._queues):
            state_var.clear()
        return state, buffered_events

    def _leave_state(self, state: tuple | None, buffered_events: list[tuple]) -> None:
        deadlines = [event[0] + 1 for event in buffered_events[:1]]
        if state:
            self._memory.update(tuple(state))
            deadlines.append(self.expiry_s(state))
        for input_index, queue in enumerate(self._queues):
            if input_events := [
                event for event in buffered_events if event[1] == input_index
            ]:
                queue.put(input_events)
        if deadlines:
            self._alarm.update((timer_ms(min(deadlines)),))
            self._timers.registerTimer(timer_ms(min(deadlines)))


class AdjacentPairProcessor(ReorderBuffer):
    """Pairs an event with the previous one if that is unmatched, from the other side and recent.

    ``tolerances_s`` gives the maximum delay from an event to its match, for each side.
    """

    inputs = ("left", "right")
    event_schema = memory_schema = "epoch_s bigint, side int, seq bigint"

    def __init__(self, tolerances_s: tuple[int, int]):
        self._waits_s = tolerances_s
        self.reach_s = max(tolerances_s)

    def advance(
        self, key: object, state: tuple | None, events: list, frontier: float
    ) -> Advance:
        def build_row(
            epoch_s: int, side: int, seq: int, partner_seq: int | None = None
        ) -> Row:
            return Row(
                key=key, epoch_s=epoch_s, side=side, seq=seq, partner_seq=partner_seq
            )

        unmatched = state
        for event in events:
            epoch_s, side, seq = event
            if (
                unmatched
                and side != unmatched[1]
                and epoch_s < self.expiry_s(unmatched)
            ):
                yield from (build_row(*unmatched, seq), build_row(*event, unmatched[2]))
                unmatched = None
                continue
            if unmatched:
                yield build_row(*unmatched)
            unmatched = event
        if unmatched and self.expiry_s(unmatched) <= frontier:
            yield build_row(*unmatched)
            return None
        return unmatched

    def expiry_s(self, state: tuple) -> int:
        epoch_s, side, _ = state
        return epoch_s + self._waits_s[side] + 1


class TimeoutProcessor(ReorderBuffer):
    """Opens an interval on a side 0 event, unless one is open, and closes it on a side 1 event.

    An interval that is still open after ``limit_s`` times out.
    """

    inputs = ("opening", "closing")
    event_schema = "epoch_s bigint, side int, seq bigint"
    memory_schema = "seq bigint, opened_s bigint"

    def __init__(self, limit_s: int):
        self._limit_s = self.reach_s = limit_s

    def advance(
        self, key: object, state: tuple | None, events: list, frontier: float
    ) -> Advance:
        for epoch_s, side, seq in [*events, (frontier, None, None)]:
            if state and epoch_s >= self.expiry_s(state):
                yield Row(key=key, seq=state[0], opened_s=state[1], closed_s=None)
                state = None
            if side == 0 and not state:
                state = seq, epoch_s
            elif side == 1:
                yield Row(
                    key=key, seq=seq, opened_s=state and state[1], closed_s=epoch_s
                )
                state = None
        return state

    def expiry_s(self, state: tuple) -> int:
        return state[1] + self._limit_s + 1


class RunPattern(NamedTuple):
    """Any ``n`` consecutive hits whose first and last are at most ``span_s`` apart."""

    name: str
    n: int
    span_s: int


class BurstPattern(NamedTuple):
    """At least ``n`` hits and no misses within ``span_s`` of the first. Bursts don't overlap."""

    name: str
    n: int
    span_s: int


class StreakProcessor(ReorderBuffer):
    """Detects runs and bursts. The state holds a run's latest hit times and one open burst.

    An event may aggregate several rows from the same second: ``n_hits`` consecutive hits, preceded
    by a miss if ``breaks`` is set. Only ``is_single`` events are checked for completing a run.
    """

    inputs = ("waiting",)
    event_schema = "epoch_s bigint, side int, seq bigint, breaks boolean, n_hits bigint, is_single boolean"
    memory_schema = (
        "recent_s array<bigint>, first_seq bigint, first_s bigint, n_hits bigint"
    )

    def __init__(self, runs: Sequence[RunPattern], burst: BurstPattern):
        self._runs, self._burst = runs, burst
        self._n_recent = max(2, *(run.n for run in runs)) - 1
        self.reach_s = max(pattern.span_s for pattern in (*runs, burst))

    def advance(
        self, key: object, state: tuple | None, events: list, frontier: float
    ) -> Advance:
        def build_row(pattern: str, seq: int, first_s: int, last_s: int, n: int) -> Row:
            return Row(
                key=key, pattern=pattern, seq=seq, first_s=first_s, last_s=last_s, n=n
            )

        recent_s, first_seq, first_s, n_burst_hits = state or ([], None, None, 0)
        sentinel = (frontier, 0, 0, False, 0, False)
        for epoch_s, _, seq, breaks_streak, n_hits, is_single in [*events, sentinel]:
            if n_burst_hits and epoch_s > first_s + self._burst.span_s:
                if n_burst_hits >= self._burst.n:
                    yield build_row(
                        self._burst.name, first_seq, first_s, recent_s[-1], n_burst_hits
                    )
                n_burst_hits = 0
            if breaks_streak or recent_s and epoch_s > recent_s[-1] + self.reach_s:
                recent_s, n_burst_hits = [], 0
            if not n_hits:
                continue
            hit_times = [*recent_s, *min(n_hits, self._n_recent) * [epoch_s]]
            for name, n, span_s in self._runs:
                if (
                    is_single
                    and len(hit_times) >= n
                    and epoch_s - hit_times[-n] <= span_s
                ):
                    yield build_row(name, seq, hit_times[-n], epoch_s, n)
            if not n_burst_hits:
                first_seq, first_s = seq, epoch_s
            recent_s = hit_times[-self._n_recent :]
            n_burst_hits = n_burst_hits + n_hits
        return (recent_s, first_seq, first_s, n_burst_hits) if recent_s else None

    def expiry_s(self, state: tuple) -> int:
        recent_s, _, first_s, n_burst_hits = state
        return 1 + (
            first_s + self._burst.span_s
            if n_burst_hits
            else recent_s[-1] + self.reach_s
        )
