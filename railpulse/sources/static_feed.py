"""Static timetable files: the upload manifest and typed tables.

Files arrive as rows of a recursive binary listing (``path``, ``modified_at``,
``length``, ``content``), laid out as ``static/<feed_id>/google_transit/<name>``.
Each file is decoded and split into lines inside Spark; every line is parsed
with ``from_csv`` and columns are bound by header name, so reordered or extra
columns in one operator's file never shift values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables of a static feed that are landed, by file name.
TABLE_FILES = ["agency.txt", "routes.txt", "stops.txt", "calendar.txt", "calendar_dates.txt", "trips.txt"]

# A comma separates values unless it lies inside double quotes: it is a
# separator when an even number of quotes follows it on the line.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_PATH = r"^static/([^/]+)/google_transit/(.+)$"

AGENCY_COLUMNS = ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang",
                  "agency_phone", "agency_fare_url"]


def _normalized_path() -> Column:
    return F.translate(F.col("path"), "\\", "/")


def feed_manifest(files: DataFrame, prefix: str = "static/") -> DataFrame:
    """One row per uploaded file with its destination object key.

    The key is ``prefix + feed_id + '/' + rel_path`` with forward slashes only,
    as the upload walks a folder and keys each file by its relative path.
    """
    p = _normalized_path()
    feed = F.regexp_extract(p, _PATH, 1)
    rel = F.regexp_extract(p, _PATH, 2)
    name = F.element_at(F.split(rel, "/"), -1)
    df = files.select("path", "length", "modified_at", p.alias("_p"))
    df = df.select(
        "path",
        F.when(feed != "", feed).alias("feed_id"),
        F.when(rel != "", rel).alias("rel_path"),
        F.when(rel != "", name).alias("file_name"),
        "length", "modified_at")
    return df.select(
        "path", "feed_id", "rel_path", "file_name",
        F.concat(F.lit(prefix), "feed_id", F.lit("/"), "rel_path").alias("dest_key"),
        F.when(F.col("file_name").isin(*TABLE_FILES), "table").otherwise("other").alias("kind"),
        "length", "modified_at")


def table_lines(files: DataFrame, file_name: str) -> DataFrame:
    """Data lines of one table across operators: ``feed_id``, ``line_no``, header and values.

    The BOM is dropped, lines end in CRLF or LF, blank lines are skipped and the
    first line is the header.
    """
    p = _normalized_path()
    df = files.where(p.rlike(_PATH) & (F.regexp_extract(p, _PATH, 2) == file_name))
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "^﻿", "")
    df = df.select(F.regexp_extract(p, _PATH, 1).alias("feed_id"),
                   F.split(text, "\r?\n").alias("_lines"))
    # The header is taken before the explode so that exploded rows do not carry the file.
    df = df.select("feed_id", F.col("_lines")[0].alias("_header"), "_lines")
    df = df.select("feed_id", "_header", F.posexplode(F.col("_lines")).alias("line_no", "_line"))
    df = df.where((F.col("line_no") > 0) & (F.col("_line") != ""))
    return df.select("feed_id", "line_no", _csv_values(F.col("_header")).alias("_names"),
                     _csv_values(F.col("_line")).alias("_values"))


def _csv_values(line: Column) -> Column:
    """The values of one CSV line; enclosing quotes removed, a doubled quote read as one."""
    parts = F.split(line, _SEPARATOR, -1)
    return F.transform(parts, lambda x: F.when(
        x.rlike(r'^".*"$'), F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x))


def field(name: str) -> Column:
    """The value of column ``name`` in a line from :func:`table_lines`; empty text is null."""
    idx = F.array_position(F.col("_names"), name)
    v = F.when(idx > 0, F.try_element_at(F.col("_values"), idx.cast("int")))
    return F.when(v != "", v)


def _int(name: str) -> Column:
    v = field(name)
    return F.when(F.trim(v).rlike(r"^[+-]?[0-9]+$"), F.trim(v).try_cast("int"))


def _double(name: str) -> Column:
    v = field(name).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _date(name: str) -> Column:
    v = field(name)
    return F.when(v.rlike(r"^[0-9]{8}$"), F.to_date(F.try_to_timestamp(v, F.lit("yyyyMMdd"))))


def _flag(name: str) -> Column:
    v = field(name)
    return F.when(v == "1", True).when(v == "0", False)


def agency(files: DataFrame) -> DataFrame:
    return table_lines(files, "agency.txt").select("feed_id", *[field(c).alias(c) for c in AGENCY_COLUMNS])


def routes(files: DataFrame) -> DataFrame:
    """Routes with colours as text and the line code, the second dash-separated part of route_id."""
    df = table_lines(files, "routes.txt").select(
        "feed_id",
        field("route_id").alias("route_id"),
        field("agency_id").alias("agency_id"),
        field("route_short_name").alias("route_short_name"),
        field("route_long_name").alias("route_long_name"),
        _int("route_type").alias("route_type"),
        field("route_color").alias("route_color"),
        field("route_text_color").alias("route_text_color"))
    parts = F.split(F.col("route_id"), "-")
    return df.withColumn("line", F.when(F.size(parts) >= 4, parts[1]))


def stops(files: DataFrame) -> DataFrame:
    return table_lines(files, "stops.txt").select(
        "feed_id", field("stop_id").alias("stop_id"), field("stop_name").alias("stop_name"),
        _double("stop_lat").alias("stop_lat"), _double("stop_lon").alias("stop_lon"))


def calendar(files: DataFrame) -> DataFrame:
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    return table_lines(files, "calendar.txt").select(
        "feed_id", field("service_id").alias("service_id"), *[_flag(d).alias(d) for d in days],
        _date("start_date").alias("start_date"), _date("end_date").alias("end_date"))


def calendar_dates(files: DataFrame) -> DataFrame:
    return table_lines(files, "calendar_dates.txt").select(
        "feed_id", field("service_id").alias("service_id"), _date("date").alias("date"),
        _int("exception_type").alias("exception_type"))


def trips(files: DataFrame) -> DataFrame:
    return table_lines(files, "trips.txt").select(
        "feed_id", field("route_id").alias("route_id"), field("service_id").alias("service_id"),
        field("trip_id").alias("trip_id"), field("trip_headsign").alias("trip_headsign"),
        _int("direction_id").alias("direction_id"))


TABLE_READERS = {
    "agency": agency, "routes": routes, "stops": stops, "calendar": calendar,
    "calendar_dates": calendar_dates, "trips": trips,
}


def read_table(files: DataFrame, table: str) -> DataFrame:
    return TABLE_READERS[table](files)


def read_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """List an uploaded static folder recursively in the shape the readers take."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    base = folder.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.split("/")[-1] + "/", "")
    return df.select(F.concat(F.lit("static/"), rel).alias("path"),
                     F.col("modificationTime").alias("modified_at"), "length", "content")


def land_static_tables(files: DataFrame, dest: str) -> DataFrame:
    """Write the six typed tables under ``dest/<table>``, partitioned by ``feed_id``.

    Only the partitions of the operators present in ``files`` are replaced
    (dynamic partition overwrite), so landing one operator leaves the others.
    A file with nothing but a header empties its operator's partition. A table file
    that is not valid UTF-8 fails the job. Returns the landed
    files: ``feed_id`` and ``table_name``.
    """
    spark = files.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    p = _normalized_path()
    name = F.regexp_extract(p, _PATH, 2)
    expected = files.where(p.rlike(_PATH) & name.isin(*TABLE_FILES))
    checked = expected.withColumn(
        "_ok", F.when(F.expr("is_valid_utf8(CAST(content AS STRING))"), F.lit(True))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable static file: "), F.col("path")))))
    checked = checked.where(F.col("_ok")).drop("_ok").checkpoint(eager=True)
    landed = checked.select(F.regexp_extract(p, _PATH, 1).alias("feed_id"),
                            F.regexp_replace(F.regexp_extract(p, _PATH, 2), r"\.txt$", "").alias("table_name"))
    for table in TABLE_READERS:
        rows = read_table(checked, table)
        rows.repartition("feed_id").write.mode("overwrite").partitionBy("feed_id").parquet(f"{dest}/{table}")
        # A dynamic overwrite leaves partitions without new rows as they were.
        emptied = landed.where(F.col("table_name") == table).select("feed_id").join(rows, "feed_id", "left_anti").distinct()
        for feed, in emptied.collect():
            name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(feed)
            rows.drop("feed_id").limit(0).write.mode("overwrite").parquet(f"{dest}/{table}/feed_id={name}")
    return landed


# Typed columns of each landed table; ``feed_id`` is text even when it looks numeric.
TABLE_DDL = {
    "agency": "feed_id string, " + ", ".join(f"{c} string" for c in AGENCY_COLUMNS),
    "routes": ("feed_id string, route_id string, agency_id string, route_short_name string, route_long_name string, "
               "route_type int, route_color string, route_text_color string, line string"),
    "stops": "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double",
    "calendar": ("feed_id string, service_id string, monday boolean, tuesday boolean, wednesday boolean, "
                 "thursday boolean, friday boolean, saturday boolean, sunday boolean, start_date date, end_date date"),
    "calendar_dates": "feed_id string, service_id string, date date, exception_type int",
    "trips": ("feed_id string, route_id string, service_id string, trip_id string, trip_headsign string, "
              "direction_id int"),
}


def read_landed(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """A landed table read back with its declared schema."""
    return spark.read.schema(TABLE_DDL[table]).parquet(f"{dest}/{table}")


def text_is_small(files: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether the table files together hold at most ``max_bytes``, read from the listing's lengths.

    Only the ``path`` and ``length`` columns are scanned, never the content, so
    the check is one small job that bounds every table parsed from the files.
    """
    from railpulse.functions.joins import BROADCAST_MAX_TEXT_BYTES

    limit = BROADCAST_MAX_TEXT_BYTES if max_bytes is None else max_bytes
    p = _normalized_path()
    total = (files.where(F.regexp_extract(p, _PATH, 2).isin(*TABLE_FILES))
             .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first()["n"])
    return total <= limit
