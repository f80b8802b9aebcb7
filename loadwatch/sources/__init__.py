"""Readers and writers: named tables, the daily CSV and prediction-log
layouts, snapshots and compaction."""
