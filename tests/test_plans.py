"""Plan shape of every batch job: no Python evaluation, no Cartesian product, no
nested-loop join and no window or sort over a single partition."""

import pytest

from fleetscope.plans import jobs

WRITERS = {"audit_history_build", "history_upsert", "telemetry_load"}
HELPERS = {"audit_as_of", "metric_rules", "sampled_metrics", "tablespace_days"}
NAMES = sorted(n for n, v in vars(jobs).items()
               if callable(v) and getattr(v, "__module__", "") == jobs.__name__
               and not n.startswith("_") and n not in WRITERS | HELPERS)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition")


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found
