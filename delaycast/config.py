"""Defaults shared by the jobs; every job takes these as parameters."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    # Local times in the export and the feeds are New York wall-clock times.
    zone: str = "America/New_York"
    # Report labels are printed in this zone.
    label_zone: str = "UTC"
    # Text of the time field in a header record.
    header_time: str = "Occurred_On"
    # Topics of the two input feeds.
    delay_topic: str = "input-query-1"
    reason_topic: str = "input-query-2"
    # How many causes a top-cause report lists per slot.
    top_k: int = 3


# Window lengths of the mean-delay reports, with their names and report topics.
MEAN_DELAY_HORIZONS: tuple[tuple[str, int, str], ...] = (
    ("1 day", 86_400, "output-query-1-day"),
    ("7 days", 7 * 86_400, "output-query-1-week"),
    ("30 days", 30 * 86_400, "output-query-1-month"),
)

# Window lengths of the top-cause reports, with their names and report topics.
TOP_REASON_HORIZONS: tuple[tuple[str, int, str], ...] = (
    ("1 day", 86_400, "output-query-2-day"),
    ("7 days", 7 * 86_400, "output-query-2-week"),
)

# Time-of-day slots as inclusive ranges of local minute of the day:
# Slot A 05:00-11:59, Slot B 12:00-19:00.
SLOTS: tuple[tuple[str, int, int], ...] = (
    ("Slot A", 5 * 60, 11 * 60 + 59),
    ("Slot B", 12 * 60, 19 * 60),
)

# The 21 fields of an export record, in file order.
EXPORT_FIELDS: tuple[str, ...] = (
    "school_year",
    "busbreakdown_id",
    "run_type",
    "bus_no",
    "route_number",
    "reason",
    "schools_serviced",
    "occurred_on",
    "created_on",
    "boro",
    "bus_company_name",
    "how_long_delayed",
    "number_of_students_on_the_bus",
    "has_contractor_notified_schools",
    "has_contractor_notified_parents",
    "have_you_alerted_opt",
    "informed_on",
    "incident_number",
    "last_updated_on",
    "breakdown_or_running_late",
    "school_age_or_prek",
)
