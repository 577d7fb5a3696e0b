"""Severity bands.

A graded value is compared with a limit and a margin.  For a "high is bad"
figure (``hi``) it is OK below ``limit - margin``, ALERT above
``limit + margin`` and WARN in between, both band ends included.  ``lo`` is
the mirror image.  A NULL value (for instance a ratio with a zero divisor)
always lands in WARN, because neither strict comparison holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, WARN, ALERT, INFO, NA = "OK", "WARN", "ALERT", "INFO", "NA"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def hi(value, limit, margin) -> Column:
    value, limit, margin = _c(value), _c(limit), _c(margin)
    return (F.when(value < limit - margin, OK)
            .when(value > limit + margin, ALERT)
            .otherwise(WARN))


def lo(value, limit, margin) -> Column:
    value, limit, margin = _c(value), _c(limit), _c(margin)
    return (F.when(value > limit + margin, OK)
            .when(value < limit - margin, ALERT)
            .otherwise(WARN))


def grade(value, limit, margin, direction) -> Column:
    """Grade with a direction given as data ('hi' or 'lo'), as a rules table does."""
    direction = _c(direction)
    return F.when(F.lower(direction) == "lo", lo(value, limit, margin)).otherwise(
        hi(value, limit, margin))


def delta_severity(delta) -> Column:
    """Change since the previous audit: shrinking OK, equal INFO, growing WARN, unknown NA."""
    delta = _c(delta)
    return (F.when(delta.isNull(), NA)
            .when(delta < 0, OK)
            .when(delta == 0, INFO)
            .otherwise(WARN))
