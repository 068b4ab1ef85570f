"""The daily close, which runs the staff and portfolio jobs in order."""
