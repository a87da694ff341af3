"""Every relational report against its DuckDB statement, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cohortcast.plans import reports as r
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "read_play_log": (r.read_play_log_report, r.READ_PLAY_LOG_SQL),
    "rejected_plays": (r.rejected_plays, r.REJECTED_PLAYS_SQL),
    "read_notification_artists": (r.read_notification_artists_report,
                                  r.READ_NOTIFICATION_ARTISTS_SQL),
    "read_notification_clicks": (r.read_notification_clicks, r.READ_NOTIFICATION_CLICKS_SQL),
    "valid_notification_ids": (r.valid_notification_ids, r.VALID_NOTIFICATION_IDS_SQL),
    "valid_clicks": (r.valid_clicks, r.VALID_CLICKS_SQL),
    "valid_clicks_documented": (r.valid_clicks_documented, r.VALID_CLICKS_DOCUMENTED_SQL),
    "parse_song_lines": (r.parse_song_lines, r.PARSE_SONG_LINES_SQL),
    "song_artist_pairs": (r.song_artist_pairs, r.SONG_ARTIST_PAIRS_SQL),
    "song_metadata_issues": (r.song_metadata_issues, r.SONG_METADATA_ISSUES_SQL),
    "play_counts": (r.play_counts, r.PLAY_COUNTS_SQL),
    "user_index": (r.user_index, r.USER_INDEX_SQL),
    "song_index": (r.song_index, r.SONG_INDEX_SQL),
    "rating_triples": (r.rating_triples, r.RATING_TRIPLES_SQL),
    "user_listening_profile": (r.user_listening_profile, r.USER_LISTENING_PROFILE_SQL),
    "artist_play_counts": (r.artist_play_counts, r.ARTIST_PLAY_COUNTS_SQL),
    "song_listener_counts": (r.song_listener_counts, r.SONG_LISTENER_COUNTS_SQL),
    "uncatalogued_song_plays": (r.uncatalogued_song_plays, r.UNCATALOGUED_SONG_PLAYS_SQL),
    "rule_cohorts": (r.rule_cohorts, r.RULE_COHORTS_SQL),
    "cohort_sizes": (r.cohort_sizes, r.COHORT_SIZES_SQL),
    "cohort_artist_affinity": (r.cohort_artist_affinity, r.COHORT_ARTIST_AFFINITY_SQL),
    "cohort_top_artist": (r.cohort_top_artist, r.COHORT_TOP_ARTIST_SQL),
    "cohort_targets": (r.cohort_targets, r.COHORT_TARGETS_SQL),
    "merged_artist_audiences": (r.merged_artist_audiences, r.MERGED_ARTIST_AUDIENCES_SQL),
    "membership_report": (r.membership_report, r.MEMBERSHIP_REPORT_SQL),
    "membership_report_documented": (r.membership_report_documented,
                                     r.MEMBERSHIP_REPORT_DOCUMENTED_SQL),
    "notification_routes": (r.notification_routes, r.NOTIFICATION_ROUTES_SQL),
    "notification_audience": (r.notification_audience, r.NOTIFICATION_AUDIENCE_SQL),
    "unrouted_notification_artists": (r.unrouted_notification_artists,
                                      r.UNROUTED_NOTIFICATION_ARTISTS_SQL),
    "notification_send_counts": (r.notification_send_counts, r.NOTIFICATION_SEND_COUNTS_SQL),
    "notification_click_counts": (r.notification_click_counts, r.NOTIFICATION_CLICK_COUNTS_SQL),
    "notification_ctr": (r.notification_ctr, r.NOTIFICATION_CTR_SQL),
    "notification_ctr_documented": (r.notification_ctr_documented,
                                    r.NOTIFICATION_CTR_DOCUMENTED_SQL),
    "top_notifications_by_ctr": (r.top_notifications_by_ctr, r.TOP_NOTIFICATIONS_BY_CTR_SQL),
    "top_notifications_documented": (r.top_notifications_documented,
                                     r.TOP_NOTIFICATIONS_DOCUMENTED_SQL),
    "mean_top_ctr": (r.mean_top_ctr, r.MEAN_TOP_CTR_SQL),
    "pooled_top_ctr": (r.pooled_top_ctr, r.POOLED_TOP_CTR_SQL),
    "cohort_ctr": (r.cohort_ctr, r.COHORT_CTR_SQL),
    "mean_top_ctr_compat": (r.mean_top_ctr_compat, r.MEAN_TOP_CTR_COMPAT_SQL),
    "ctr_readings_compared": (r.ctr_readings_compared, r.CTR_READINGS_COMPARED_SQL),
    "holdout_ctr": (r.holdout_ctr, r.HOLDOUT_CTR_SQL),
    "clicks_outside_audience": (r.clicks_outside_audience, r.CLICKS_OUTSIDE_AUDIENCE_SQL),
    "recipients_report": (r.recipients_report, r.RECIPIENTS_REPORT_SQL),
    "recipients_documented": (r.recipients_documented, r.RECIPIENTS_DOCUMENTED_SQL),
    "recipients_preview": (r.recipients_preview, r.RECIPIENTS_PREVIEW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    build, sql = CASES[name]
    assert_matches_sql(build(spark, data_dir(folder)), data_dir(folder), sql)
