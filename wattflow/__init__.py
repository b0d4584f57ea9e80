"""wattflow: smart-plug load analytics on Apache Spark.

Readings from smart plugs (house > household > plug) are turned into
tumbling-window averages at eight slice widths, forecasts two slices ahead,
anomaly alerts against running baselines, serving queries for dashboards and
the alert feed, and dataset preparation jobs.  Everything is expressed with
the DataFrame API so that Catalyst plans it; the only Python that runs on
executors is the stateful anomaly processor of the streaming job.

Packages
--------
sources    readers and writers for CSV lines, wire messages and stored tables
functions  column-level helpers (slices, fixed-point sums, JSON, alert text)
operators  DataFrame -> DataFrame building blocks (averages, medians, ...)
plans      end-to-end jobs over a folder of Parquet tables
streaming  Structured Streaming versions of the live pipeline
"""

from wattflow import config

__all__ = ["config"]
