"""CSV feeds: read landed files, check headers, list lines that do not parse.

Files have a header line that is skipped (columns bind by position to the
declared schema), fields split on commas outside double quotes, ``""`` inside
quotes is a quote, empty and quoted-empty fields are NULL, short rows are
padded with NULL and long rows cut.  Times have one of three forms (a date, a
date and time, or both joined by ``T`` and followed by ``Z``) and are read as
UTC whatever the session time zone.  Unparseable fields read as NULL.

The same parser backs three entry points: :func:`read_typed` over files,
and :func:`parse_rejects` / :func:`header_check` over a table of raw lines
(file name, line number, text), which keeps line numbers that a file scan
does not have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import FEEDS, FeedSpec

READ_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC", "mode": "PERMISSIVE"}
LINE_OPTIONS = {"escape": '"', "timeZone": "UTC", "mode": "PERMISSIVE"}


DATE, TIME = r"\d{4}-\d{2}-\d{2}", r"\d{2}:\d{2}:\d{2}"


def utc_time(text: Column) -> Column:
    """The time that a field states in one of the three accepted forms, else NULL."""
    stated = (
        F.when(text.rlike(rf"\A{DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"\A{DATE} {TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{DATE}T{TIME}Z\z"), text)
    )
    return stated.try_cast("timestamp")


def _times_as_text(schema: T.StructType) -> T.StructType:
    """The schema for Spark's reader, which would accept more forms of times than a feed may have."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields])


def _typed(field: T.StructField, read: Column) -> Column:
    """A column read by ``_times_as_text``, with its declared type."""
    return utc_time(read) if isinstance(field.dataType, T.TimestampType) else read


def read_typed(spark: SparkSession, paths, feed: FeedSpec) -> DataFrame:
    """Read CSV files with the feed's declared schema; adds the source ``file_name``."""
    df = spark.read.schema(_times_as_text(feed.schema)).options(**READ_OPTIONS).csv(paths)
    columns = [_typed(f, F.col(f.name)).alias(f.name) for f in feed.schema.fields]
    return df.select(F.col("_metadata.file_name").alias("file_name"), *columns)


def read_inferred(spark: SparkSession, paths) -> DataFrame:
    """Read CSV files with a header, inferring column types from the data."""
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *df.columns)


def files_of_feed(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """The rows read from files whose name marks them as the feed's; other files are not opened."""
    return rows.where(feed_of_file(F.col("file_name")) == feed.name)


def feed_of_file(file_name: Column) -> Column:
    """Feed of a delivered file from its name: emp_location_* or else emp."""
    return F.when(file_name.startswith("emp_location_"), F.lit("emp_location")).otherwise(F.lit("emp"))


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: its feed, header text, and whether the header names exactly the
    feed's declared columns in order (blanks around names and case ignored)."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    feed = feed_of_file(F.col("file_name"))
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.lower(F.trim(x)))
    expected = F.when(feed == "emp_location", F.array(*[F.lit(c) for c in FEEDS["emp_location"].columns])).otherwise(
        F.array(*[F.lit(c) for c in FEEDS["emp"].columns])
    )
    return headers.select("file_name", feed.alias("feed"), "header", (names == expected).alias("matches"))


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def data_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Non-blank lines after the header of the feed's files."""
    return lines.where(
        (feed_of_file(F.col("file_name")) == feed.name) & (F.col("line_no") > 1) & (F.trim(F.col("line")) != "")
    )


def parse_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse data lines with the declared schema: file_name, line_no and typed columns."""
    parsed = data_lines(lines, feed).select(
        "file_name", "line_no", F.from_csv(F.col("line"), _ddl(_times_as_text(feed.schema)), LINE_OPTIONS).alias("_t")
    )
    return parsed.select("file_name", "line_no", *[_typed(f, F.col("_t")[f.name]).alias(f.name) for f in feed.schema.fields])


def parse_rejects(lines: DataFrame, feed: FeedSpec, with_line: bool = False) -> DataFrame:
    """(file_name, line_no, reason) for data lines that do not fit the declared schema.

    Reasons: ``short`` / ``long`` (field count), and ``bad_<column>`` when a
    non-empty field reads as NULL with its declared type.  With ``with_line``
    the line's text is kept too, for setting the lines aside.
    """
    n = len(feed.columns)
    raw_schema = T.StructType([T.StructField(c, T.StringType()) for c in feed.columns])
    rows = data_lines(lines, feed).select(
        "file_name",
        "line_no",
        "line",
        field_count(F.col("line")).alias("_n"),
        F.from_csv(F.col("line"), _ddl(_times_as_text(feed.schema)), LINE_OPTIONS).alias("_t"),
        F.from_csv(F.col("line"), _ddl(raw_schema), LINE_OPTIONS).alias("_r"),
    )
    reasons = [F.when(F.col("_n") < n, F.lit("short")), F.when(F.col("_n") > n, F.lit("long"))]
    for f in feed.schema.fields:
        if not isinstance(f.dataType, T.StringType):
            bad = F.col("_r")[f.name].isNotNull() & _typed(f, F.col("_t")[f.name]).isNull()
            reasons.append(F.when(bad, F.lit(f"bad_{f.name}")))
    extra = ["line"] if with_line else []
    return rows.select(
        "file_name", "line_no", F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"), *extra
    )
