"""One campaign's derived relations, built lazily from its inputs and cohorts.

``Campaign`` wires the operators together once, so every report of a run is
computed from the same cohort table, the same play counts and the same pairs.
Plays per user and artist (and rule cohorts) are written once as tables when first used,
since every later relation reads them; the other attributes are lazy plans
that run only when a report is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from cohortcast.operators import cohorts as coh
from cohortcast.operators import evaluation as ev
from cohortcast.operators import plays as pl
from cohortcast.operators import songs as sg
from cohortcast.operators import targeting as tg
from cohortcast.session import materialize, materialize_by
from cohortcast.sources.readers import CampaignInputs


class Campaign:
    """Derived relations of one campaign.

    ``cohorts`` is any ``(user_id, cohort_id)`` table with one row per user;
    when omitted, ``rule_cohorts`` stands in for the learned model.
    ``targets`` may supply a stored ``(cohort_id, artist_id, plays)`` targets
    table from an earlier stage instead of recomputing it,
    ``play_counts`` the stored play counts and ``listening`` the stored plays
    per user and artist.
    """

    def __init__(self, inputs: CampaignInputs, cohorts: DataFrame | None = None,
                 n_cohorts: int = coh.DEFAULT_COHORTS, top_n: int = ev.TOP_N,
                 targets: DataFrame | None = None, play_counts: DataFrame | None = None,
                 listening: DataFrame | None = None):
        self.inputs = inputs
        self._cohorts = cohorts
        self._targets = targets
        self.n_cohorts = n_cohorts
        self.top_n = top_n
        self._play_counts = play_counts
        self._listening = listening

    # -- plays and metadata
    @cached_property
    def plays(self) -> DataFrame:
        return pl.valid_plays(self.inputs.plays)

    @cached_property
    def play_counts(self) -> DataFrame:
        if self._play_counts is not None:
            return self._play_counts
        return materialize(pl.play_counts(self.inputs.plays))

    @cached_property
    def listening(self) -> DataFrame:
        """Stored once: every cohort, artist and recipient relation
        starts from it, so the log is scanned and aggregated a single time."""
        if self._listening is not None:
            return self._listening
        counts = self._play_counts
        if counts is None:
            # Dealt out by song: the plays are counted where their song's artists are joined.
            counts = pl.play_counts(self.plays.repartition("song_id"))
        return materialize_by(coh.listening(counts, self.pairs, self.compat_pairs),
                              ["user_id", "artist_id"], "listening")

    @cached_property
    def pairs(self) -> DataFrame:
        """Documented pairs: non-empty artist fields."""
        return sg.song_artist_pairs(self.inputs.song_lines)

    @cached_property
    def compat_pairs(self) -> DataFrame:
        """The job's pairs: inner empty artist ids kept."""
        return sg.compat_pairs(self.inputs.song_lines)

    # -- cohorts
    @cached_property
    def cohorts(self) -> DataFrame:
        if self._cohorts is not None:
            return self._cohorts.select("user_id", "cohort_id")
        return materialize(coh.rule_cohorts(self.listening, self.n_cohorts))

    # -- artists
    @cached_property
    def affinity(self) -> DataFrame:
        return tg.cohort_artist_affinity(self.listening, self.cohorts)

    @cached_property
    def tops(self) -> DataFrame:
        return coh.per_cohort(tg.cohort_top_artist(self.affinity))

    @cached_property
    def compat_affinity(self) -> DataFrame:
        return tg.cohort_artist_affinity(self.listening, self.cohorts, "compat_plays")

    @cached_property
    def targets(self) -> DataFrame:
        if self._targets is not None:
            targets = self._targets.select("cohort_id", "artist_id", "plays")
        else:
            targets = tg.cohort_targets(self.compat_affinity)
        return coh.per_cohort(targets)

    # -- notifications
    @cached_property
    def notification_rows(self) -> DataFrame:
        return tg.complete_notification_artists(self.inputs.notification_artists)

    @cached_property
    def routes(self) -> DataFrame:
        return tg.notification_routes(self.inputs.notification_artists, self.targets)

    @cached_property
    def reach(self) -> DataFrame:
        return tg.notification_reach(self.inputs.notification_artists, self.tops)

    @cached_property
    def valid_clicks(self) -> DataFrame:
        return ev.valid_clicks(self.inputs.clicks, self.inputs.notification_artists)

    @cached_property
    def valid_clicks_documented(self) -> DataFrame:
        return ev.valid_clicks_documented(self.inputs.clicks, self.inputs.notification_artists)

    # -- compat evaluation
    @cached_property
    def send_counts(self) -> DataFrame:
        return ev.notification_send_counts(self.routes, self.cohorts)

    @cached_property
    def click_counts(self) -> DataFrame:
        return ev.notification_click_counts(self.valid_clicks, self.routes, self.cohorts)

    @cached_property
    def ctr(self) -> DataFrame:
        return ev.notification_ctr(self.send_counts, self.click_counts)

    @cached_property
    def top(self) -> DataFrame:
        return ev.top_notifications(self.ctr, self.top_n)

    @cached_property
    def membership(self) -> DataFrame:
        return tg.membership_compat(self.targets, self.cohorts, self.listening)

    @cached_property
    def recipients(self) -> DataFrame:
        return ev.recipients_compat(self.top, self.routes, self.cohorts, self.listening)

    # -- documented evaluation
    @cached_property
    def cohort_ctr(self) -> DataFrame:
        return ev.cohort_ctr(self.reach, self.cohorts, self.valid_clicks_documented)

    @cached_property
    def ctr_documented(self) -> DataFrame:
        return ev.notification_ctr_documented(self.reach, self.cohorts,
                                              self.valid_clicks_documented)

    @cached_property
    def top_documented(self) -> DataFrame:
        return ev.top_notifications(self.ctr_documented, self.top_n)

    @cached_property
    def membership_documented(self) -> DataFrame:
        return tg.membership_documented(self.tops, self.cohorts)

    @cached_property
    def recipients_documented(self) -> DataFrame:
        return ev.recipients_documented(self.top_documented, self.reach, self.cohorts)

    # -- helpers by mode
    def report_ctr(self, mode: str) -> DataFrame:
        return self.top if mode == "compat" else self.top_documented

    def report_membership(self, mode: str) -> DataFrame:
        return self.membership if mode == "compat" else self.membership_documented

    def report_recipients(self, mode: str) -> DataFrame:
        return self.recipients if mode == "compat" else self.recipients_documented
