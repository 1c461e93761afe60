"""When a streaming query runs."""

from __future__ import annotations


def trigger_options(trigger: str | None) -> dict:
    """``None`` or ``available_now`` processes what is there and stops; else ``once`` or an interval such as ``5 seconds``."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}
