"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each job returns its running query. By default the query processes all available files and stops, which suits
an hourly schedule; with ``every`` it keeps running at that trigger interval. Progress is checkpointed in the
workspace, so a restart neither loses nor duplicates rows.
"""
