"""Plan shape of every job: no pairwise joins and no Python outside Python models."""

import inspect
import re

import pytest

from ledgerline.plans import queries as q

JOBS = sorted(
    name for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
)

# Jobs built on a Python model, which runs as MapInPandas.
PYTHON_MODELS = {"holiday_spine"}

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_jobs_are_found():
    assert {"fct_orders", "holiday_spine", "scd2_time_in_status", "audit_all_columns"} <= set(JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_job_plan_has_no_pairwise_join_or_stray_python(spark, sf001, capsys, job):
    plan = _plan(getattr(q, job)(spark, sf001), capsys)
    assert not [p for p in PAIRWISE if p in plan], plan
    python = [p for p in PYTHON_EVAL if p in plan]
    if job in PYTHON_MODELS:
        assert python == ["MapInPandas"], plan
    else:
        assert not python, plan
