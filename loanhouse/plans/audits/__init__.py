"""Data quality checks for rows that the jobs would otherwise drop, duplicate or fail on."""
