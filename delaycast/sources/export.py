"""Reading ``;``-separated export files by position.

Export records are split on every ``;`` with no quote character: a double quote
is ordinary text, so a ``;`` inside quotes still splits. Nothing is trimmed or
case-folded, and a byte-order mark stays part of the first field. Fields are
numbered from 0; a field beyond the last piece of a line is NULL, an empty
field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.config import EXPORT_FIELDS
from delaycast.session import checkpoint_root

# Positions of the four fields the two feeds use.
REASON_POS = EXPORT_FIELDS.index("reason")
OCCURRED_ON_POS = EXPORT_FIELDS.index("occurred_on")
BORO_POS = EXPORT_FIELDS.index("boro")
DELAY_POS = EXPORT_FIELDS.index("how_long_delayed")


def line_pieces(line: Column) -> Column:
    # One final carriage return (a CRLF file) is not part of the record.
    return F.split(F.regexp_replace(line, r"\r\z", ""), ";", -1)


def split_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """All 21 export fields of each line, by position, plus ``n_fields``.

    ``keep`` names the columns of ``lines`` carried through (ids, file names).
    Fields past the 21st are ignored.
    """
    pieces = line_pieces(F.col(line_col))
    staged = lines.select(*keep, pieces.alias("_pieces"))
    return staged.select(
        *keep,
        F.size("_pieces").alias("n_fields"),
        *[F.get("_pieces", i).alias(name) for i, name in enumerate(EXPORT_FIELDS)],
    )


def scan_incidents(lines: DataFrame) -> DataFrame:
    """Cause, time, area and duration fields of every export line.

    One row per line, headers included: ``line_id, file_name, line_no``, as far
    as ``lines`` has them (raw files have no ``line_id``), and ``n_fields,
    reason, occurred_on, boro, delay_text``.
    """
    pieces = line_pieces(F.col("line"))
    places = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    staged = lines.select(*places, pieces.alias("_p"))
    return staged.select(
        *places,
        F.size("_p").cast("int").alias("n_fields"),
        F.get("_p", REASON_POS).alias("reason"),
        F.get("_p", OCCURRED_ON_POS).alias("occurred_on"),
        F.get("_p", BORO_POS).alias("boro"),
        F.get("_p", DELAY_POS).alias("delay_text"),
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of a folder of raw export files, where the order of lines doesn't matter.

    Nothing but a line feed ends a line; ``scan_incidents`` takes the rows as they are.
    """
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw export files as ``file_name, line_no, line`` rows.

    Files are read as text split on ``\n`` only, so a stray ``\r`` or a quote
    never changes record boundaries (``line_pieces`` drops one final ``\r``).
    The line reader drops a UTF-8 byte-order mark at the start of a file; only
    header lines carry one, and headers are recognised by their time field.
    Line numbers are exact and computed in parallel: a text split keeps its
    file's order, so each split's row count, summed over the earlier splits of
    the same file (a table of one row per split), plus the row's index inside
    its split gives the line number.
    """
    checkpoint_root(spark)
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    splits = raw.groupBy("_path", "_block", "_pid").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_block", "_pid", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(splits, ["_path", "_block", "_pid"])
    line_no = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")
