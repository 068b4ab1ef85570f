"""Structured Streaming jobs that update warehouse tables as files arrive.

Each job takes streaming DataFrames and warehouse tables and returns a `DataStreamWriter`. Give it a
checkpoint location and any trigger, or pass it to `run_available_now`. Late data is always accepted,
so no job uses a watermark, and results do not depend on arrival order or restarts.
"""
