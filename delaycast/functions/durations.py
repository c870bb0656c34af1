"""Free-text delay durations to minutes.

A delay is typed by hand into the export (``20-30 MIN``, ``1hr/30min``, ``15``,
``ott-20``...). Thirteen shapes are tried in order; the first that matches the
whole, untrimmed text decides how its numbers are read. Text of no shape is
worth 0 minutes (rule 0) and still counts in means.

Shapes only recognise a text. Its numbers are the runs of digits from left to
right, so each rule needs no more than their weights: ``1hr/30min`` is
60 * 1 + 1 * 30. All of it is one ``CASE WHEN`` chain inside the JVM, where
digits and blanks are ASCII and ``.`` stops at line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

N, GAP = "[0-9]+", "\\s*"
HOURS, MINUTES = "(?i:h[ours]*)", "(?i:m[inutes]*)"
# What is left of a month where a spreadsheet took a range for a date, and its value; others are worth 0.
MONTH = "[febotnvdic]*"
MONTH_VALUES = {"feb": 2, "ott": 10, "nov": 11, "dic": 12}


@dataclass(frozen=True)
class Rule:
    """A shape, as parts that may have blanks between them, and how its numbers become minutes."""

    shape: tuple[str, ...]
    weights: tuple[int, ...]
    mean: bool = False  # the text names two durations, and half their sum counts
    unit: bool = False  # hours if the first letter says so
    few_are_hours: bool = False  # up to 3 are hours
    most: int | None = None  # a greater number isn't read
    month: bool = False  # one of the two durations is a month's number

    @property
    def pattern(self) -> str:
        return f"\\A(?:{GAP.join(self.shape)})\\z"


RULES = (
    Rule((N, "[-/]", N, "(?i:[mh][inutesor]).*"), (1, 1), mean=True, unit=True),
    Rule((N, "[-/]", N, ""), (1, 1), mean=True, few_are_hours=True),
    Rule((N, HOURS, f"/{N}", HOURS, N, "(?i:m*[inutes]*)"), (60, 60, 1), mean=True),
    Rule((N, HOURS, N, MINUTES), (60, 1)),
    Rule((N, MINUTES, "/", N, MINUTES), (1, 1), mean=True),
    Rule((N, f"{HOURS}(?:H(?i:[ours]*))*", "/", N, "(?i:m).*"), (60, 1)),
    Rule((N, MINUTES, "/", N, "(?i:h).*"), (1, 60), mean=True),
    Rule((N, "-*", "(?i:[mh]).*"), (1,), unit=True),
    Rule((N,), (1,), few_are_hours=True, most=60),
    Rule((N, "-?(?:to)?", N, "(?i:m).*"), (1, 1), mean=True),
    Rule((N, ":", f"{N}[?]?", "(?i:m).*"), (60, 1)),
    Rule((MONTH, "-", N), (1,), mean=True, month=True),
    Rule((N, "-", MONTH), (1,), mean=True, month=True),
)


def _number(text: Column, place: int) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(N), F.lit(0)), F.lit(place)).try_cast("double")


def _matches(text: Column, rule: Rule) -> Column:
    found = text.rlike(rule.pattern)
    return found if rule.most is None else found & (_number(text, 0) <= rule.most)


def _minutes(text: Column, rule: Rule) -> Column:
    """Minutes of a text that ``rule`` matches."""
    total = sum(_number(text, i) * weight for i, weight in enumerate(rule.weights))
    if rule.month:
        name = F.regexp_extract(text, "[a-z]+", 0)
        for month, value in MONTH_VALUES.items():
            total = total + F.when(name == month, value).otherwise(0)
    if rule.mean:
        total = total / 2
    if rule.unit:
        return F.when(F.lower(F.regexp_extract(text, "[A-Za-z]", 0)) == "h", total * 60).otherwise(total)
    return F.when(total <= 3, total * 60).otherwise(total) if rule.few_are_hours else total


def _text(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def duration_rule(text: Column | str) -> Column:
    """Number (1-13) of the first rule that reads the text, else 0. NULL reads as ''."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(RULES, start=1))):
        found = F.when(_matches(_text(text), rule), number).otherwise(found)
    return found.cast("int")


def minutes_for_rule(text: Column | str, rule: Column | str) -> Column:
    """Minutes of a text whose rule number is already known (see ``duration_rule``)."""
    known = F.col(rule) if isinstance(rule, str) else rule
    minutes = F.lit(0.0)
    for number, each in enumerate(RULES, start=1):
        minutes = F.when(known == number, _minutes(_text(text), each)).otherwise(minutes)
    return minutes.cast("double")


def duration_minutes(text: Column | str) -> Column:
    """Minutes read from a free-text delay; 0.0 when no rule reads it. NULL reads as ''."""
    return minutes_for_rule(text, duration_rule(text))


def with_durations(df, text_col: str, minutes_col: str = "delay_min", rule_col: str = "duration_rule"):
    """Add the rule number and the minutes of ``text_col`` to ``df``."""
    return df.withColumn(rule_col, duration_rule(text_col)).withColumn(
        minutes_col, minutes_for_rule(text_col, rule_col)
    )
