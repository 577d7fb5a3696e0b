"""Column expressions shared by every audit: grading bands, units, owners, parsing."""

from fleetscope.functions.grading import (ALERT, INFO, NA, OK, WARN, delta_severity, grade, hi,
                                          lo)
from fleetscope.functions.owners import EXCLUDED_OWNERS, is_app_owner
from fleetscope.functions.units import mib, mib_dec, parse_number, pct0, pct2, ratio, utc_instant

__all__ = [
    "OK", "WARN", "ALERT", "INFO", "NA", "hi", "lo", "grade", "delta_severity",
    "EXCLUDED_OWNERS", "is_app_owner",
    "mib", "mib_dec", "pct0", "pct2", "ratio", "parse_number", "utc_instant",
]
