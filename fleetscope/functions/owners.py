"""Accounts that belong to the database software rather than to an application.

Segments, users and objects of these owners are left out of the application
checks.  Names compare exactly: a lower-case or padded variant is an
application owner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# System accounts, then two tool accounts, then sample and audit schemas; these
# values must stay exactly as listed to match the established exclusion list.
SYSTEM_OWNERS = (
    "SYS", "SYSTEM", "CTXSYS", "DBSNMP", "OUTLN", "ORDSYS", "ORDPLUGINS", "MDSYS", "DMSYS",
    "WMSYS", "WKSYS", "OLAPSYS", "SYSMAN", "XDB", "EXFSYS", "TSMSYS", "MGMT_VIEW",
    "ORACLE_OCM", "DIP", "SI_INFORMTN_SCHEMA", "ANONYMOUS", "APPQOSSYS", "AUDSYS",
)
TOOL_OWNERS = ("SQLTXPLAIN", "GSMADMIN_INTERNAL")
SAMPLE_OWNERS = (
    "SCOTT", "HR", "OE", "PM", "QS", "QS_ADM", "QS_CBADM", "QS_CS", "QS_ES", "QS_OS",
    "QS_WS", "SH", "PERFAUDIT",
)
EXCLUDED_OWNERS = SYSTEM_OWNERS + TOOL_OWNERS + SAMPLE_OWNERS
# The same list as a SQL literal list, for the SQL statements that cross-check the operators.
EXCLUDED_SQL = ", ".join(f"'{name}'" for name in EXCLUDED_OWNERS)


def is_app_owner(owner, excluded=EXCLUDED_OWNERS) -> Column:
    """True for a non-NULL owner outside the exclusion list (a constant ``IN``, folded by Catalyst)."""
    owner = F.col(owner) if isinstance(owner, str) else owner
    return owner.isNotNull() & ~owner.isin(list(excluded))
