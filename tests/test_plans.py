"""Plan checks: every query stays on Spark's own operators.

No Python UDF or pandas function, no window without a partition key (which would put
all rows in one task), and no cartesian product.
"""

from __future__ import annotations

import inspect
import json

import pytest

from farelens.plans import jobs

HELPERS = {"tickets", "job", "population"}
QUERIES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and name not in HELPERS
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
)


def _plan_nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _problems(nodes: list[dict]) -> list[str]:
    found = []
    for node in nodes:
        cls = node.get("class", "").rsplit(".", 1)[-1]
        if "Python" in cls or "InPandas" in cls:
            found.append(f"python: {cls}")
        if cls == "CartesianProductExec":
            found.append("cartesian product")
        if cls == "WindowExec" and not node.get("partitionSpec"):
            found.append("window without partition key")
    return found


def test_queries_are_found():
    assert len(QUERIES) >= 60


@pytest.mark.parametrize("name", QUERIES)
def test_plan_uses_spark_operators_only(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert _problems(_plan_nodes(df)) == []


def test_checker_flags_each_pattern(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("k", F.col("id") % 3)
    unpartitioned = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    python_udf = df.withColumn("u", F.udf(lambda x: x, "long")("id"))
    cartesian = df.alias("a").crossJoin(df.alias("b").hint("shuffle_replicate_nl"))
    partitioned = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert _problems(_plan_nodes(unpartitioned)) == ["window without partition key"]
    assert _problems(_plan_nodes(python_udf)) == ["python: BatchEvalPythonExec"]
    assert "cartesian product" in _problems(_plan_nodes(cartesian))
    assert _problems(_plan_nodes(partitioned)) == []
