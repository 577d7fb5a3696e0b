"""Units, rounding and tolerant number parsing.

Sizes are reported in MiB with two decimals.  Dividing a byte count by 2**20
in double precision is exact below 2**53 bytes, so rounding the double gives
the same result as exact decimal arithmetic; Spark's decimal division would
first round to six decimals and could then round the last digit twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1048576.0
MIB_TYPE = "decimal(20,2)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mib(bytes_col) -> Column:
    """round(bytes / 1048576, 2) as decimal(20,2)."""
    return F.round(_c(bytes_col).cast("double") / MIB, 2).cast(MIB_TYPE)


def mib_dec(value) -> Column:
    """Cast an already-rounded MiB figure (e.g. a difference) to the MiB type."""
    return _c(value).cast(MIB_TYPE)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL for a zero or NULL divisor."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def pct0(x) -> Column:
    """A ratio shown as a whole percent: round(x, 2) * 100."""
    return F.round(F.round(_c(x), 2) * 100).cast("bigint")


def pct2(x) -> Column:
    """A ratio shown as a percent with two decimals: round(100 x, 2)."""
    return F.round(_c(x) * 100, 2)


def parse_number(text) -> Column:
    """A setting's text as a number; surrounding spaces ignored, anything else NULL."""
    return F.trim(_c(text)).try_cast("double")


def utc_instant(local_time: Column | str) -> Column:
    """A time without zone as the instant it names in UTC, whatever the session's time zone."""
    local_time = F.col(local_time) if isinstance(local_time, str) else local_time
    return F.concat(local_time.cast("string"), F.lit("Z")).cast("timestamp")
