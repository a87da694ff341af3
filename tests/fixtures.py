"""Small hand-made inputs.  Every id, time and click here is made up for the
tests; each row exists to exercise one rule of the campaign."""

from __future__ import annotations

from cohortcast.sources.readers import (CLICK_SCHEMA, NOTIFICATION_ARTIST_SCHEMA, PLAY_SCHEMA,
                                        SONG_LINE_SCHEMA, CampaignInputs)

PLAYS = [
    ("u1", "1", "s1", "20190101"),
    ("u1", "2", "s1", "20190101"),
    ("u1", None, "s1", None),          # null time and date keep the play
    ("u2", "4", "s1", "20190101"),
    ("u2", "5", "s2", "20190101"),     # a duet
    ("u3", "6", "s1", "20190101"),
    ("u3", "7", "s1", "20190101"),
    ("u4", "8", "s3", "20190101"),
    ("u4", "9", "s3", "20190101"),
    ("u4", "10", "s2", "20190101"),
    ("u5", "11", "s9", "20190101"),    # an uncatalogued song
    ("u6", "12", "s4", "20190101"),
    ("u7", "13", "s5", "20190101"),    # a song without artists
    (None, "14", "s1", "20190101"),    # null user: dropped
    ("u8", "15", None, "20190101"),    # null song: dropped
]

SONG_LINES = ["s1,a1", "s2,a1,a2", "s3,a3,,", "s4,a5,a4", "s5"]

COHORTS = [("u1", 0), ("u2", 0), ("u5", 0), ("u3", 1), ("u4", 2), ("u6", 3), ("u7", 4)]

NOTIFICATION_ARTISTS = [
    ("n1", "a1"), ("n1", "a1"),        # repeated row
    ("n2", "a3"), ("n2", "a9"),        # partly untargeted
    ("n3", "a9"),                      # wholly untargeted
    ("n4", "a4"),                      # no clicks
    ("n5", None),                      # no artist: not a valid notification
    ("n6", "a1"), ("n6", "a3"),
]

CLICKS = [
    ("n1", "u1", "20190102"), ("n1", "u1", "20190103"),   # repeated click
    ("n1", "u2", None),                                    # null date
    ("n1", "u3", "20190102"),
    ("n1", "u4", "20190102"),                              # outside the audience
    ("n2", "u4", "20190102"), ("n2", "u4", "20190103"), ("n2", "u4", "20190104"),
    ("n5", "u1", "20190102"),                              # invalid notification
    ("n6", "u5", "20190102"),
    ("n9", "u1", "20190102"),                              # unknown notification
]


def campaign_inputs(spark) -> CampaignInputs:
    return CampaignInputs(
        plays=spark.createDataFrame(PLAYS, PLAY_SCHEMA),
        song_lines=spark.createDataFrame([(x,) for x in SONG_LINES], SONG_LINE_SCHEMA),
        notification_artists=spark.createDataFrame(NOTIFICATION_ARTISTS,
                                                   NOTIFICATION_ARTIST_SCHEMA),
        clicks=spark.createDataFrame(CLICKS, CLICK_SCHEMA),
    )


def cohorts(spark):
    return spark.createDataFrame(COHORTS, "user_id string, cohort_id int")
