"""Replication of source tables into the warehouse through JSON landing files."""
