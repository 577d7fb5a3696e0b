"""Small inputs built in the tests, with the declared schemas of the landed tables."""

import datetime as dt

from fleetscope.sources.schemas import SCHEMAS

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 30)
MIB = 1048576


def table(spark, entity, rows):
    """rows: dicts with some columns of the entity; the rest are NULL."""
    schema = SCHEMAS[entity]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def instance(db_id=1, snap_date=D1, **kw):
    row = dict(db_id=db_id, snap_date=snap_date, db_name=f"DB{db_id}", instance_name=f"db{db_id}",
               host=f"host{db_id}", platform="Linux x86 64-bit", major_version=19, block_size=8192,
               created=dt.datetime(2024, 1, 1), started=dt.datetime(2026, 1, 1), log_mode="ARCHIVELOG",
               role="PRIMARY", is_container=False, default_tablespace="USERS",
               default_temp_tablespace="TEMP", audit_user="AUDIT_RO", audit_trail_rows=10)
    row.update(kw)
    return row
