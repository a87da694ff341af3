"""DataFrame-to-DataFrame operators of the cohort and campaign pipeline."""
