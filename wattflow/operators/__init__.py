"""DataFrame -> DataFrame operators of the load analytics.

Slice tables inside the operators carry the slice start as BIGINT epoch
seconds in a column named ``slice``; ``as_average_table`` and friends turn
them into the stored layout with a TIMESTAMP ``timestamp`` column.
"""
