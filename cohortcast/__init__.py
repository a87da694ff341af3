"""Behavioural cohorts and notification targeting on Spark.

From a log of song plays, song metadata and a notification campaign, the
package learns listener cohorts, picks each cohort's artist, routes the
campaign's notifications to those cohorts and scores them by click-through
rate.  Every step is a ``DataFrame -> DataFrame`` function, so the same code
runs on a laptop and on a cluster.

Two readings of the campaign are supported wherever they differ:

* ``mode="compat"`` reproduces the legacy batch job exactly, including its
  quirks (click rows rather than users, one cohort per artist, an extra send
  for untargeted artists).
* ``mode="documented"`` follows the written specification: merged audiences per artist
  and click-through rate as distinct clicking users over users reached.
"""

from cohortcast.session import checkpoint_root, new_work_dir, local_session

__all__ = ["checkpoint_root", "new_work_dir", "local_session"]
