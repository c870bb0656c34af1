"""Column expressions: local time, event time, windows, durations, slots, text."""

from delaycast.functions.durations import (
    duration_minutes,
    duration_rule,
    minutes_for_rule,
    with_durations,
)
from delaycast.functions.slots import slot_of_minute
from delaycast.functions.text import with_double_text
from delaycast.functions.times import (
    epoch_millis,
    format_label,
    is_local_time,
    local_date_from_text,
    local_minute_of_day,
    local_minute_of_day_from_text,
    local_time_to_instant,
    window_start,
)

__all__ = [
    "duration_minutes",
    "duration_rule",
    "epoch_millis",
    "format_label",
    "is_local_time",
    "local_date_from_text",
    "local_minute_of_day",
    "local_minute_of_day_from_text",
    "local_time_to_instant",
    "minutes_for_rule",
    "slot_of_minute",
    "window_start",
    "with_double_text",
    "with_durations",
]
