"""Event time of a ping."""

from pyspark.sql import Column, functions as F

from pinglake.functions.util import as_col

# First instant after 9999-12-31 23:59:59 UTC, in epoch seconds.  Anything at or
# beyond it (millisecond epochs, garbage) has no calendar date and gets no time.
MAX_EPOCH_SECONDS = 253402300800


def event_time(seconds: Column | str) -> Column:
    """Fractional epoch seconds to a whole-second UTC timestamp.

    The fraction is cut off, never rounded up (``...59.999`` stays in second 59).
    Null, NaN, negative values and values of ``MAX_EPOCH_SECONDS`` or more give
    null.  The conversion is numeric, so it does not depend on the session time
    zone or on daylight-saving changes.  NaN compares above every number in
    Spark, so the upper bound also rejects it.
    """
    s = as_col(seconds)
    in_range = (s >= F.lit(0.0)) & (s < F.lit(float(MAX_EPOCH_SECONDS)))
    return F.when(in_range, F.timestamp_seconds(F.floor(s)))
