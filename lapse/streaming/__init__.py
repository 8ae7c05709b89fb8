"""Incremental jobs over order, item and customer exports arriving as files.

Spark's state store de-duplicates rows and joins the streams (either side may arrive
first, and no row is dropped for lateness, so join state is kept without a
watermark). Each micro-batch of newly joined rows is then folded into small result
tables by ``foreachBatch``; those tables are versioned by batch id, so a batch that
is replayed after a failure is applied exactly once.
"""
