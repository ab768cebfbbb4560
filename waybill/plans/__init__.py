"""Composed jobs: the ETL branch, the mart branch and the daily run."""
