"""The landed request trace: per-file verdicts, kept lines and typed request rows.

Trace files land as CSV, one per day and cluster folder, and reach the jobs as a table with one
row per CSV line (``source_file``, ``file_header`` and the raw text columns). A file is used whole
or not at all: a file whose name carries no day, whose header lacks a required column, whose
``time`` text is not a finite number somewhere, or whose cost text is junk somewhere, is
rejected with a reason. Rejection is decided on a one-row-per-file table, so the large trace is
never shuffled by file and a file holding a third of all lines costs no more than any other.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.config import BROADCAST_ROW_LIMIT, LANDED_COLUMNS, REQUIRED_TRACE_COLUMNS
from minutewise.functions.columns import (
    clean_text,
    cold_flag,
    day_from_file_name,
    is_bad_number,
    is_finite,
    is_finite_number,
    minute_of_day,
    text_number,
)
from minutewise.session import bounded_broadcast, fresh_path, write_table

log = logging.getLogger(__name__)

# Name of the table with the verdict on each landed file, below the shared folder.
VERDICT_TABLE = "file_verdicts"

REASON_BAD_NAME = "bad_name"
REASON_MISSING_COLUMN = "missing_column"
REASON_BAD_TIME = "bad_time"
REASON_BAD_COST = "bad_cost"


class NoTraceFileKept(ValueError):
    """Raised when no landed trace file survives the per-file checks."""


def header_has(header_col: str = "file_header", names=REQUIRED_TRACE_COLUMNS):
    """True when the comma-separated header names every one of ``names`` exactly."""
    fields = F.split(F.col(header_col), ",")
    cond = F.lit(True)
    for name in names:
        cond = cond & F.array_contains(fields, name)
    return F.coalesce(cond, F.lit(False))


def line_flags() -> list:
    """The per-line checks a file verdict folds: missing required column, bad time, junk cost."""
    return [
        (~header_has()).alias("missing_col"),
        (~is_finite_number("time")).alias("bad_time"),
        is_bad_number("deployDependencyCost").alias("bad_cost"),
    ]


def typed_line_flags() -> list:
    """``line_flags`` for typed lines, whose numbers are not read from text again."""
    return [
        (~header_has()).alias("missing_col"),
        (~is_finite("time_s")).alias("bad_time"),
        (F.col("cost").isNull() & clean_text("deployDependencyCost").isNotNull()).alias("bad_cost"),
    ]


def folded_flags() -> list:
    """Line flags (or already folded flags) folded further: true when any line had the flag."""
    return [F.bool_or(c).alias(c) for c in ("missing_col", "bad_time", "bad_cost")]


def verdicts_from_flags(per_file: DataFrame) -> DataFrame:
    """File verdicts from one row per file holding ``rows`` and the folded line flags."""
    day = day_from_file_name("source_file")
    reason = (
        F.when(day.isNull(), F.lit(REASON_BAD_NAME))
        .when(F.col("missing_col"), F.lit(REASON_MISSING_COLUMN))
        .when(F.col("bad_time"), F.lit(REASON_BAD_TIME))
        .when(F.col("bad_cost"), F.lit(REASON_BAD_COST))
    )
    return per_file.select(
        "source_file",
        day.alias("day"),
        F.col("rows").cast("bigint").alias("rows"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def file_verdicts(landed: DataFrame) -> DataFrame:
    """One row per landed file: its day, line count and whether it is kept, with the reason.

    Columns: source_file, day, rows, kept, reason. The reason is the first that applies of
    bad_name, missing_column, bad_time, bad_cost; NULL for a kept file. The per-line checks are
    folded by a partial aggregation before the shuffle, so the shuffle carries one row per file
    per map task.
    """
    per_file = landed.select("source_file", *line_flags()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *folded_flags())
    return verdicts_from_flags(per_file)


def kept_files(verdicts: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
               may_be_none: bool = False) -> DataFrame:
    """The kept files as (source_file, day), counted and broadcast when small enough.

    The verdict on every file, with the reason for each rejected one, is written to a table whose
    path is logged. Raises NoTraceFileKept when no file is kept, unless there ``may_be_none``.
    """
    path = fresh_path(verdicts.sparkSession, VERDICT_TABLE)
    verdicts = write_table(verdicts, path)
    rejected = verdicts.filter(~F.col("kept")).count()
    if rejected:
        log.warning("%d trace files rejected; the reasons are in %s", rejected, path)
    kept = verdicts.filter(F.col("kept")).select("source_file", "day")
    kept = bounded_broadcast(kept, max_broadcast_rows)
    if not may_be_none and kept.isEmpty():
        raise NoTraceFileKept("no landed trace file was kept")
    return kept


def kept_lines(landed: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Lines of kept files with the day from the file name attached (all landed columns kept)."""
    if kept is None:
        kept = kept_files(file_verdicts(landed))
    return landed.join(kept, "source_file", "inner")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed request rows: numeric time, minute of day, numeric cost and the cold flag.

    Keeps every input column and adds ``time_s`` (double), ``minute``, ``cost`` and ``is_cold``.
    """
    # Columns used several times are made first, so that each text is read once.
    typed = lines.withColumns({"time_s": text_number("time"), "cost": text_number("deployDependencyCost")})
    return typed.withColumns({"minute": minute_of_day("time_s"), "is_cold": cold_flag("cost")})


def typed_trace(landed: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Typed request rows of all kept files, one per line, repeats kept as they come."""
    typed = typed_lines(kept_lines(landed, kept))
    return typed.select(
        "source_file",
        F.col("day").cast("int").alias("day"),
        F.col("time_s").alias("time"),
        "minute",
        "requestID",
        "funcName",
        "cost",
        F.col("is_cold").cast("int").alias("is_cold"),
    )


def read_trace_csv(spark: SparkSession, paths, known_columns=LANDED_COLUMNS,
                   glob: str = "day_*.csv") -> DataFrame:
    """Read headed trace CSV files into the landed-table shape, binding columns by header name.

    Spark binds a CSV schema by position, so files whose headers order the columns differently
    would silently swap values. Here every file is read without a header into generic string
    columns; a file's header line is recognised as the line that names at least two known trace
    columns, or nothing else, and each data line takes its values by the position of each name in
    its own file's header. Other columns are allowed anywhere, and quoted text may hold line breaks.
    ``source_file`` is the file's whole path and ``landed_at`` its modification time. A missing token as
    request ID becomes NULL. Raises FileNotFoundError when no file matches.
    """
    if isinstance(paths, str):
        paths = [paths]
    known = F.array(*[F.lit(c) for c in known_columns])

    def names_columns(found):
        listed = F.size(F.array_intersect(found, known))
        return (listed >= 2) | ((listed > 0) & (listed == F.size(found)))

    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    # Most lines hold no column's name anywhere and need not be split.
    named = reduce(Column.__or__, [F.col("value").contains(c) for c in known_columns])
    fields = F.split(F.regexp_replace("value", r'["\r\uFEFF]', ""), ",")
    try:
        found = lines.text(list(paths)).filter(named).select(fields.alias("f"))
        widest = found.filter(names_columns(F.col("f"))).agg(F.max(F.size("f"))).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no trace file under {paths}") from exc
    max_columns = widest or len(known_columns)
    generic = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max_columns)])
    reader = spark.read.schema(generic).option("header", False).option("mode", "PERMISSIVE")
    reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    reader = reader.option("multiLine", True).option("escape", '"')
    raw = reader.csv(list(paths)).select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    fields = F.array(*[F.col(f"c{i}") for i in range(max_columns)])
    is_header = names_columns(F.filter(fields, lambda x: x.isNotNull()))
    raw = raw.withColumns({"_fields": fields, "_is_header": is_header})
    headers = raw.filter("_is_header").groupBy("_path").agg(
        F.max(F.array_join(F.col("_fields"), ",")).alias("file_header")
    )
    places = [F.array_position(F.split("file_header", ","), c).cast("int").alias(f"_place_{c}") for c in LANDED_COLUMNS]
    # One row for each file: with it broadcast, the lines are not shuffled.
    headers = bounded_broadcast(headers.select("_path", "file_header", *places))
    data = raw.filter(~F.col("_is_header")).join(headers, "_path", "left")

    def pick(name: str):
        place = F.col(f"_place_{name}")
        return F.when(place > 0, F.try_element_at(F.col("_fields"), place))

    return data.select(
        F.col("_path").alias("source_file"),
        F.col("file_header"),
        pick("time").alias("time"),
        clean_text(pick("requestID")).alias("requestID"),
        pick("funcName").alias("funcName"),
        pick("podID").alias("podID"),
        pick("userID").try_cast("bigint").alias("userID"),
        pick("deployDependencyCost").alias("deployDependencyCost"),
        pick("runtimeMs").try_cast("double").alias("runtimeMs"),
        pick("errorMessage").alias("errorMessage"),
        F.col("_mtime").alias("landed_at"),
    )
