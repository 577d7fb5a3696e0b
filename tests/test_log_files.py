"""Numbered lines of raw log files, against a plain read of the same made-up files."""

from helpers import instance, table

from fleetscope.operators import logs
from fleetscope.sources.log_files import read_log_files


def test_lines_of_many_splits_are_numbered_as_in_a_plain_read(spark, tmp_path):
    for name, n in (("alert_DB1.log", 3000), ("alert_db1b.log", 40), ("alert_db2.log", 2), ("alert_other.log", 5), ("listener.log", 5)):
        rows = ["" if i % 7 == 0 else f"line {i} of {name} é" + "x" * (i % 90) + ("\r" if i % 5 == 0 else "") for i in range(n)]
        (tmp_path / name).write_bytes("\n".join(rows).encode() + (b"\n" if n > 2 else b""))
    inst = table(spark, "db_instances", [instance(), instance(instance_name="DB1B"), instance(db_id=2)])
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = read_log_files(spark, str(tmp_path), inst)
        got = {(r.db_id, r.line_no): r.text for r in found.collect()}
        loaded = logs.log_lines_load(found).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)

    def plain(*names):
        texts = [(tmp_path / n).read_bytes().decode() for n in names]
        return [line for t in texts for line in t.removesuffix("\n").split("\n")]

    expect = {(db, i): t for db, names in ((1, ["alert_DB1.log", "alert_db1b.log"]), (2, ["alert_db2.log"]))
              for i, t in enumerate(plain(*names), 1)}
    assert got == expect and loaded == len(got)
