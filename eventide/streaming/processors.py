"""Keyed state of the event-time streams: typed lists and values, with one timer for what a key has due next.

A row is *final* once the horizon, the watermark less an optional hold, has passed it: no earlier
row of its key is folded after that. Results come from final rows alone, in event order, so they do
not depend on how the input is cut into batches. A row that arrives behind the horizon is not folded.
It leaves as a row of its own, with its time in ``late_us``, and ``eventide.streaming.repair`` puts its visit right.

New rows are appended to their key's state; nothing else of it is rewritten until its timer fires, which
finishes all that is due by then. So a key's state is read once a batch, however many visits it holds.
Times are epoch microseconds. Rows without a key only move the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from eventide.operators.keyed import ABANDONED, ADDED, ORDERED


class Keyed(StatefulProcessor):
    """Base of all jobs. ``events`` are the fields of a row, its time ``t`` first; ``results`` those of a result."""

    events = "t long"
    results = ""

    def __init__(self, hold_us: int = 0):
        self.hold_us = hold_us
        self.output = StructType.fromDDL(f"key string, {self.results}, late_us long")
        self.names = StructType.fromDDL(self.events).names

    def init(self, handle) -> None:
        self.handle = handle
        self.due = handle.getValueState("due", "at long")
        self.make = Row(*self.output.names)
        self.open()

    def open(self) -> None:
        """Declares the state."""
        self.waiting = self.handle.getListState("waiting", self.events)

    def horizon(self, timer_values) -> int:
        return timer_values.getCurrentWatermarkInMs() * 1000 - self.hold_us

    def wake_after(self, t: int) -> None:
        """Fires the key's timer once the horizon has passed ``t``, unless it is set to fire earlier."""
        at = (t + self.hold_us) // 1000 + 1
        due = self.due.get()
        if due and due[0] <= at:
            return
        if due:
            self.handle.deleteTimer(due[0])
        self.handle.registerTimer(at)
        self.due.update((at,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:
            return
        horizon, fresh = self.horizon(timerValues), []
        for row in rows:
            event = tuple(row[name] for name in self.names)
            if event[0] < horizon:
                yield self.make(key[0], *[None] * (len(self.make) - 2), event[0])
            else:
                fresh.append(event)
        if fresh:
            for result in self.take(sorted(fresh, key=self.order)):
                yield self.make(key[0], *result, None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.due.clear()
        for result in self.finish(self.horizon(timerValues)):
            yield self.make(key[0], *result, None)

    def close(self) -> None:
        pass

    @staticmethod
    def order(event: tuple) -> tuple:
        return event

    def take(self, fresh: list[tuple]) -> Iterator[tuple]:
        """Stores new rows, which come in order; returns running results."""
        raise NotImplementedError

    def finish(self, horizon: int) -> Iterator[tuple]:
        """Final results once ``horizon`` is reached. Sets the timer for what is left."""
        raise NotImplementedError


def replace(state, rows: list) -> None:
    """Puts ``rows`` in place of a list state; none leave no state behind."""
    if rows:
        state.put(rows)
    else:
        state.clear()


def visits_of(events: list[tuple], gap_us: int) -> list[list[tuple]]:
    """Ordered rows cut where the next one comes more than ``gap_us`` later."""
    visits: list[list[tuple]] = []
    for event in events:
        if visits and event[0] - visits[-1][-1][0] <= gap_us:
            visits[-1].append(event)
        else:
            visits.append([event])
    return visits


class Carts(Keyed):
    """An alert for each visit that ends with something in the cart."""

    events = "t long, partition int, offset long, event string, items array<string>"
    results = "alert_us long, event string, items array<string>"

    def __init__(self, gap_us: int, hold_us: int = 0):
        super().__init__(hold_us)
        self.gap_us = gap_us

    @staticmethod
    def order(event):
        return event[:3]

    def take(self, fresh):
        self.waiting.appendList(fresh)
        self.wake_after(visits_of(fresh, self.gap_us)[0][-1][0] + self.gap_us)
        return iter(())

    def finish(self, horizon):
        visits = visits_of(sorted(self.waiting.get(), key=self.order), self.gap_us)
        closed = [visit for visit in visits if visit[-1][0] + self.gap_us < horizon]
        if closed:
            replace(self.waiting, [event for visit in visits[len(closed):] for event in visit])
        if len(closed) < len(visits):
            self.wake_after(visits[len(closed)][-1][0] + self.gap_us)
        for visit in closed:
            cart: list[str] = []
            for *_, event, items in visit:
                cart = cart + list(items) if event == ADDED else [] if event == ORDERED else cart
            if cart:
                yield visit[-1][0] + self.gap_us, ABANDONED, cart


class Visits(Keyed):
    """Base of jobs that need no more of a visit than its first and last time and its number of rows."""

    def __init__(self, gap_us: int, hold_us: int = 0):
        super().__init__(hold_us)
        self.gap_us = gap_us

    def open(self):
        self.visits = self.handle.getListState("visits", "first long, last long, n int, shown boolean")

    def take(self, fresh):
        merged: list[tuple] = []
        for first, last, n, shown in sorted([*map(tuple, self.visits.get()), *((t, t, 1, False) for t, *_ in fresh)]):
            if merged and first - merged[-1][1] <= self.gap_us:
                begin, end, count, before = merged.pop()
                first, last, n, shown = begin, max(end, last), count + n, before or shown
            merged.append((first, last, n, shown))
        self.visits.put(merged)
        self.wake_after(min(map(self.next_due, merged)))
        return self.running(merged[-1])

    def next_due(self, visit: tuple) -> int:
        return visit[1] + self.gap_us

    def running(self, newest: tuple) -> Iterator[tuple]:
        return iter(())


class Sessions(Visits):
    """A running row of a key's newest session for each batch with rows, and a final one once it has closed."""

    results = "start_us long, duration_ms long, num_events int, expired boolean"

    @staticmethod
    def row(visit: tuple, expired: bool) -> tuple:
        first, last, n, _ = visit
        return first, last // 1000 - first // 1000, n, expired

    def running(self, newest):
        yield self.row(newest, False)

    def finish(self, horizon):
        visits = sorted(map(tuple, self.visits.get()))
        closed = [v for v in visits if v[1] + self.gap_us < horizon]
        if closed:
            replace(self.visits, visits[len(closed):])
        if len(closed) < len(visits):
            self.wake_after(self.next_due(visits[len(closed)]))
        for visit in closed:
            yield self.row(visit, True)


class Presence(Visits):
    """Active once a visit's first row is final, inactive when the visit has closed."""

    results = "at_us long, active boolean"

    def next_due(self, visit):
        first, last, _, shown = visit
        return last + self.gap_us if shown else first

    def finish(self, horizon):
        visits, rest, found = sorted(map(tuple, self.visits.get())), [], []
        for first, last, n, shown in visits:
            if first < horizon and not shown:
                found.append((first, True))
            if last + self.gap_us < horizon:
                found.append((last + self.gap_us, False))
            else:
                rest.append((first, last, n, shown or first < horizon))
        if rest != visits:
            replace(self.visits, rest)
        if rest:
            self.wake_after(min(map(self.next_due, rest)))
        return iter(found)


class Readings(Keyed):
    """Base of the station jobs: folds final readings one by one into a window of at most ``size``."""

    events = "t long, pressure double, temp double"
    results = "start_us long, end_us long, pressure_avg double, temp_avg double"

    def __init__(self, size: int, gap_us: int | None, hold_us: int = 0):
        super().__init__(hold_us)
        self.size, self.gap_us = size, gap_us

    def open(self):
        super().open()
        self.window = self.handle.getListState("window", self.events)
        self.run = self.handle.getValueState("run", "n long, last long")

    def take(self, fresh):
        self.waiting.appendList(fresh)
        self.wake_after(fresh[0][0])
        return iter(())

    def finish(self, horizon):
        events = sorted(map(tuple, self.waiting.get()))
        final = [e for e in events if e[0] < horizon]
        n, last = self.run.get() if self.run.exists() else (0, 0)
        window = list(map(tuple, self.window.get())) if n else []
        for event in final:
            if self.gap_us is not None and n and event[0] - last > self.gap_us:
                n, window = 0, []
            n, last = n + 1, event[0]
            window = self.slide(window, event)
            result = self.result(n, window)
            if result:
                yield result
        if final:
            replace(self.waiting, events[len(final):])
        if self.gap_us is not None and len(final) == len(events) and last + self.gap_us < horizon:
            self.run.clear()
            self.window.clear()
        elif final:
            self.run.update((n, last))
            self.window.put(window)
        if len(final) < len(events):
            self.wake_after(events[len(final)][0])
        elif self.gap_us is not None and last + self.gap_us >= horizon:
            self.wake_after(last + self.gap_us)

    def slide(self, window: list[tuple], event: tuple) -> list[tuple]:
        """The first ``size`` readings."""
        return [*window, event] if len(window) < self.size else window

    def result(self, n: int, window: list[tuple]) -> tuple | None:
        """Means of a full window."""
        return self.means(window) if n >= self.size else None

    @staticmethod
    def means(window: list[tuple]) -> tuple:
        return window[0][0], window[-1][0], sum(e[1] for e in window) / len(window), sum(e[2] for e in window) / len(window)


class SlidingReadings(Readings):
    """Means of the latest readings of a run."""

    def slide(self, window, event):
        return [*window, event][-self.size:]


class WarmUp(Readings):
    """A row for every reading: zeros before the ``least``-th one, then means of the first ones."""

    def __init__(self, size: int, least: int, hold_us: int = 0):
        super().__init__(size, None, hold_us)
        self.least = least

    def result(self, n, window):
        return (0, 0, 0.0, 0.0) if n < self.least else self.means(window)
