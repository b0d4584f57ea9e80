"""Default parameters of the load analytics.

The values below are the fixed settings of the smart-plug data set the jobs
were built for; every job takes them as keyword arguments, so other data sets
only need different arguments.
"""

# Tumbling slice widths in minutes, smallest first.
WINDOWS = (1, 5, 10, 15, 20, 30, 60, 120)

# `property` code of a load reading (watts); 0 marks cumulative work (kWh).
LOAD_PROPERTY = 1

# First second of the data set, 2013-08-31 22:00:01 UTC.  It lies one second
# past a slice boundary on purpose and must not be rounded: the very first
# slice therefore never counts as forecast history, and the first slice of the
# second day still counts as warm-up.
DATASET_START = 1377986401

# End of the training period, DATASET_START plus three days
# (2013-09-03 22:00:01 UTC).  Raw rows before it are training rows.
TRAIN_END = 1378245601

# Last second of the prepared first day, used when extending a data set.
DAY_END = 1378072799

# Alert threshold in percent for the MAX, AVG and MIN checks.
THRESHOLD_PERCENT = 20

# Recent-alert list length kept by the alert feed.
RECENT_ALERTS = 30

# Noise amplitude and seed of synthesized history days.
NOISE_AMPLITUDE = 1.0
NOISE_SEED = 42

SECONDS_PER_DAY = 86400

# Fixed-point scale of load sums: values are summed as BIGINT multiples of
# 1 / UNIT_SCALE so that sums are exact, associative and independent of
# partitioning.  None switches to plain double sums.
UNIT_SCALE = 1_000_000_000

PLUG_KEY = ("house_id", "household_id", "plug_id")
HOUSE_KEY = ("house_id",)


def key_columns(level: str) -> tuple[str, ...]:
    """Key columns of an aggregation level, ``"plug"`` or ``"house"``."""
    if level == "plug":
        return PLUG_KEY
    if level == "house":
        return HOUSE_KEY
    raise ValueError(f"unknown level {level!r}; expected 'plug' or 'house'")


def check_windows(windows) -> tuple[int, ...]:
    """Validate slice widths: each must divide a day and two slices must fit in it."""
    out = tuple(int(w) for w in windows)
    for w in out:
        if w <= 0 or 1440 % w != 0 or 2 * w >= 1440:
            raise ValueError(f"window size {w} must divide 1440 minutes and be below 720")
    if not out:
        raise ValueError("at least one window size is needed")
    return out
