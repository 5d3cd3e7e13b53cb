"""Operational runs: ingesting delivered report files and refreshing the daily metric tables."""
