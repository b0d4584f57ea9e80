"""The live job on Structured Streaming, computing the same results as the batch jobs.

* ``sources``: the message stream (a landing folder of Parquet files).
* ``batch_tables``: tables extended batch by batch, each batch counted once.
* ``late``: readings that arrive after their slice closed.
* ``averages``: sums of open slices and averages of closed ones, for all widths at once.
* ``forecasts``: insert-if-absent stores and the forecasts made from them.
* ``jobs``: the live job over a landing folder, and readers of its tables.
"""
