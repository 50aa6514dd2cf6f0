"""Physical plans: pruned scans, no Python in the hot path, bounded per-column groups."""

from __future__ import annotations

from loanwright.operators import rollup
from loanwright.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_is_one_aggregate_without_python(spark, sf01):
    bureau = spark.read.parquet(f"{sf01}/bureau_credits.parquet")
    plan = plan_of(rollup.rollup_features(bureau, "SK_ID_CURR", "BUREAU"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("HashAggregate") == 2
    assert "PushedFilters: [IsNotNull(SK_ID_CURR)]" in plan
    assert "CREDIT_TYPE" not in plan.split("ReadSchema:")[1]


def test_audit_reads_only_the_columns_it_needs(spark, sf01):
    plan = plan_of(catalog.bias_audit(spark, sf01))
    train_scan = [line for line in plan.splitlines() if "application_train" in line][0]
    assert "ReadSchema: struct<SK_ID_CURR:bigint,TARGET:int,CODE_GENDER:string>" in train_scan


def test_job_count_does_not_grow_with_columns(spark, sf01):
    from loanwright.operators.impute import fit_fills

    sc = spark.sparkContext
    train = spark.read.parquet(f"{sf01}/application_train.parquet")
    counts = []
    for i, names in enumerate((train.columns[:6], train.columns)):
        sc.setJobGroup(f"fit{i}", "fit")
        fit_fills(train, names)
        counts.append(len(sc.statusTracker().getJobIdsForGroup(f"fit{i}")))
    assert counts[1] <= counts[0] + 2
