"""Structured Streaming jobs over the raw topics.

Each job reads a topic with :func:`tickwright.sources.read_message_stream`, applies the same
transforms as the batch jobs and writes through a checkpointed sink.  Jobs run with an
``availableNow`` trigger by default (process what is there, then stop); pass another
trigger to keep them running.
"""
