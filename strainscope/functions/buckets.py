"""Column expressions for time bucketing and hash bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

DAY_SECONDS = 24 * 60 * 60
WEEK_SECONDS = 7 * DAY_SECONDS


def epoch_period(ts_col: str, period_seconds: int) -> Column:
    """Floor-divide a timestamp by ``period_seconds``. Integer arithmetic keeps any 64-bit value exact."""
    truncated = call_function("div", col(ts_col), lit(period_seconds))
    return truncated - (col(ts_col) % period_seconds < 0).cast("long")


def epoch_day(ts_col: str = "ts") -> Column:
    """Return the number of days since the Unix epoch (UTC)."""
    return epoch_period(ts_col, DAY_SECONDS)


def epoch_week(ts_col: str = "ts") -> Column:
    """Return the number of weeks since the Unix epoch (UTC)."""
    return epoch_period(ts_col, WEEK_SECONDS)


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Return a zero-based hash bucket. It depends only on the key, so it is stable across task retries."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Explode each row into one row per bucket."""
    return explode(sequence(lit(0), (lit(n_buckets) - 1).cast("int")))
