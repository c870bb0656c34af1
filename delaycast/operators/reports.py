"""Report lines, one per window and horizon, as the report topics carry them.

Lines are built after the aggregation, from at most one entry per area (or
three per slot) and window, so the per-window lists are small and bounded by
the vocabulary, not by the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.config import SLOTS, Defaults
from delaycast.functions.text import with_double_text
from delaycast.functions.times import format_label

_D = Defaults()


def delay_report(means: DataFrame, label_zone: str = _D.label_zone, key: str = "area") -> DataFrame:
    """``horizon, window_start, line`` from ``horizon, window_start, area, mean_delay``.

    ``line`` is the window start as ``yyyy-MM-ddTHH:mm:ss`` in ``label_zone``,
    then ``, AREA, mean`` for every area, ordered by area.
    """
    texts = with_double_text(means.select("horizon", "window_start", F.col(key).alias("k"), "mean_delay"), "mean_delay", "v")
    items = texts.select("horizon", "window_start", F.struct("k", "v").alias("_i"))
    grouped = items.groupBy("horizon", "window_start").agg(F.array_sort(F.collect_list("_i")).alias("_items"))
    pairs = F.flatten(F.transform("_items", lambda x: F.array(x["k"], x["v"])))
    return grouped.select(
        "horizon",
        "window_start",
        F.concat_ws(", ", format_label("window_start", label_zone), pairs).alias("line"),
    )


def _in_slot(label: str):
    def pred(x):
        return x["slot"] == label

    return pred


def reason_report(top: DataFrame, label_zone: str = _D.label_zone, slots=SLOTS) -> DataFrame:
    """``horizon, window_start, line`` from ``horizon, window_start, slot, reason, n``.

    ``line`` is the label, then each slot's label followed by its causes by
    descending count (ties by cause). Both slot labels always appear; short
    lists are not padded and counts are not printed.
    """
    items = top.select(
        "horizon", "window_start", F.struct("slot", (-F.col("n")).alias("neg_n"), "reason").alias("_i")
    )
    grouped = items.groupBy("horizon", "window_start").agg(F.array_sort(F.collect_list("_i")).alias("_items"))
    parts = [format_label("window_start", label_zone)]
    for label, _, _ in slots:
        parts.append(F.lit(label))
        parts.append(F.transform(F.filter("_items", _in_slot(label)), lambda x: x["reason"]))
    return grouped.select("horizon", "window_start", F.concat_ws(", ", *parts).alias("line"))
