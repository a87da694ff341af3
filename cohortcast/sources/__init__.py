"""Inputs and outputs: declared-schema readers and the report writers."""

from cohortcast.sources.readers import (
    CLICK_SCHEMA,
    NOTIFICATION_ARTIST_SCHEMA,
    PLAY_SCHEMA,
    SONG_LINE_SCHEMA,
    CampaignInputs,
    read_clicks,
    read_inputs,
    read_notification_artists,
    read_play_log,
    read_song_lines,
    read_table_inputs,
    table_path,
)

__all__ = [
    "CLICK_SCHEMA",
    "NOTIFICATION_ARTIST_SCHEMA",
    "PLAY_SCHEMA",
    "SONG_LINE_SCHEMA",
    "CampaignInputs",
    "read_clicks",
    "read_inputs",
    "read_notification_artists",
    "read_play_log",
    "read_song_lines",
    "read_table_inputs",
    "table_path",
]
