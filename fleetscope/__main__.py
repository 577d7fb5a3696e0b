"""Command line: run the whole fleet audit over a landing folder.

    python -m fleetscope --root /data/landing --out /shared/audit/2026-03-30 [--master local[8]]
"""

from __future__ import annotations

import argparse

from fleetscope.plans.audit_run import fleet_audit_run
from fleetscope.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__)
    parser.add_argument("--root", required=True, help="landing folder, one <entity>.parquet per table")
    parser.add_argument("--out", required=True, help="output folder for history, findings, documents")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--prefix", default="audit", help="report document name prefix")
    args = parser.parse_args()
    spark = build_session(args.master)
    index = fleet_audit_run(spark, args.root, args.out, args.prefix)
    index.orderBy("db_id", "snap_date").show(50, truncate=False)


if __name__ == "__main__":
    main()
