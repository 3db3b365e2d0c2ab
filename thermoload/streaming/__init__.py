"""Arriving data: the incremental climate store and report-line streams."""
