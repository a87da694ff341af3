"""Readers for the four raw inputs, each with a declared all-string schema.

Inputs arrive as headerless comma-separated exports (the job's native format)
or as Parquet tables holding the same text columns.  A location may be a file,
a folder, a glob or a list of them, on any file system Spark is configured
for; it is handed to ``DataFrameReader`` unchanged.  No schema is inferred and
no value is trimmed, case-folded or parsed: ids are opaque text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


PLAY_SCHEMA = _strings("user_id", "played_at", "song_id", "play_date")
SONG_LINE_SCHEMA = _strings("line")
NOTIFICATION_ARTIST_SCHEMA = _strings("notification_id", "artist_id")
CLICK_SCHEMA = _strings("notification_id", "user_id", "click_date")
SEND_SCHEMA = _strings("notification_id", "user_id", "sent_at")

Location = str | Sequence[str]


def _paths(location: Location) -> list[str]:
    return [location] if isinstance(location, str) else list(location)


def read_delimited(spark: SparkSession, location: Location, schema: StructType,
                   fmt: str = "csv") -> DataFrame:
    """Read a headerless CSV export or a Parquet table with a fixed schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", "false")
                .option("mode", "PERMISSIVE")
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false")
                .csv(_paths(location)))
    if fmt == "parquet":
        return reader.parquet(*_paths(location))
    raise ValueError(f"unsupported input format: {fmt!r}")


def read_play_log(spark: SparkSession, location: Location, fmt: str = "csv") -> DataFrame:
    """Every play row: ``user_id, played_at, song_id, play_date`` as text."""
    return read_delimited(spark, location, PLAY_SCHEMA, fmt)


def read_song_lines(spark: SparkSession, location: Location, fmt: str = "text") -> DataFrame:
    """Song metadata as raw lines (column ``line``); never split by the reader.

    ``fmt="text"`` reads plain text files one line per row, so a ragged line
    with any number of artists survives intact.
    """
    if fmt == "text":
        return spark.read.text(_paths(location)).select(F.col("value").alias("line"))
    if fmt == "parquet":
        return spark.read.schema(SONG_LINE_SCHEMA).parquet(*_paths(location))
    raise ValueError(f"unsupported metadata format: {fmt!r}")


def read_notification_artists(spark: SparkSession, location: Location,
                              fmt: str = "csv") -> DataFrame:
    """Every notification-to-artist row: ``notification_id, artist_id``."""
    return read_delimited(spark, location, NOTIFICATION_ARTIST_SCHEMA, fmt)


def read_clicks(spark: SparkSession, location: Location, fmt: str = "csv") -> DataFrame:
    """Every click row: ``notification_id, user_id, click_date`` as text."""
    return read_delimited(spark, location, CLICK_SCHEMA, fmt)


def read_sends(spark: SparkSession, location: Location, fmt: str = "csv") -> DataFrame:
    """Every push as logged: ``notification_id, user_id, sent_at`` as text."""
    return read_delimited(spark, location, SEND_SCHEMA, fmt)


@dataclass(frozen=True)
class CampaignInputs:
    """The four raw inputs of a campaign, exactly as read."""

    plays: DataFrame
    song_lines: DataFrame
    notification_artists: DataFrame
    clicks: DataFrame


def read_inputs(spark: SparkSession, plays: Location, song_lines: Location,
                notification_artists: Location, clicks: Location,
                fmt: str = "csv") -> CampaignInputs:
    """Read all four inputs from explicit locations.

    ``fmt="csv"`` reads the headerless exports (metadata as plain text);
    ``fmt="parquet"`` reads Parquet tables of the same columns.
    """
    line_fmt = "text" if fmt == "csv" else fmt
    return CampaignInputs(
        plays=read_play_log(spark, plays, fmt),
        song_lines=read_song_lines(spark, song_lines, line_fmt),
        notification_artists=read_notification_artists(spark, notification_artists, fmt),
        clicks=read_clicks(spark, clicks, fmt),
    )


TABLE_NAMES = ("play_log", "song_meta_lines", "notify_artists", "notify_clicks")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_inputs(spark: SparkSession, data_dir: str) -> CampaignInputs:
    """Read the four inputs from Parquet tables named ``play_log``,
    ``song_meta_lines``, ``notify_artists`` and ``notify_clicks`` in a folder."""
    return read_inputs(
        spark,
        table_path(data_dir, "play_log"),
        table_path(data_dir, "song_meta_lines"),
        table_path(data_dir, "notify_artists"),
        table_path(data_dir, "notify_clicks"),
        fmt="parquet",
    )
