"""Structured Streaming versions of the rating feed jobs.

Each job reads the feed as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes through
``foreachBatch`` sinks that are safe to replay: a batch that is run again
after a failure or restart changes nothing.
"""
