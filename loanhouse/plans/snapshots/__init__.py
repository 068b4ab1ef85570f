"""Freeze job and reports for the dated payment and promissory note snapshots."""
