"""Structured Streaming jobs that keep the batch results current as rows arrive.

Each job has a ``start_*`` function that takes streaming DataFrames (any source: a
folder of files, a message bus) plus a sink folder and a checkpoint folder, and a
``read_*`` function that turns the sink into the current result. Sinks are append-only
logs of versioned rows; reading keeps the latest version per key, so a restarted job
that replays a micro-batch changes nothing.
"""
