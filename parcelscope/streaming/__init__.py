"""Structured Streaming jobs over the delivery report feed.

Each job reads the feed as a file stream with the declared schema and handles every
micro-batch in ``foreachBatch``: the batch is merged into a stored table (each
delivery's latest version, or each distinct report) written as a snapshot numbered
by the batch id, and the job's results are recomputed from that table and written
the same way.  A batch replayed after a failure rewrites the same snapshots, and
the stream's checkpoint, kept with the sink, makes a restart resume where it
stopped, so nothing is lost or counted twice.
"""
