"""The wall-clock cart job as a plain function over a shopper's state and new events."""

from __future__ import annotations

from eventide.operators.keyed import ABANDONED, ADDED, ORDERED


def step_carts_wall_clock(state: dict, events: list[dict], now_us: int, timed_out: bool):
    """The wall-clock cart job: fold new events in order; on timeout alert with the clock time."""
    if timed_out:
        items = state.get("items", [])
        out = [{"alert_us": now_us, "event": ABANDONED, "items": items}] if items else []
        return out, None
    items = list(state.get("items", []))
    for e in sorted(events, key=lambda e: (e["t"], e["p"], e["o"])):
        if e["event"] == ADDED:
            items.extend(e["items"])
        elif e["event"] == ORDERED:
            items = []
    return [], {"items": items}
