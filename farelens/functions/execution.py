"""Execution helpers: lineage cuts, size-checked broadcasts and global row numbering."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (carrier settings, metro membership) are broadcast only when they hold
# at most this many rows; beyond it the join falls back to a shuffled join.
LOOKUP_BROADCAST_MAX_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh folder of its own; on a cluster the setting is required, since a folder on
    one machine is not reachable from the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can "
                "reach (HDFS, object store or a shared mount) before running this job"
            )
        configured = tempfile.mkdtemp(prefix="farelens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a table this run writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    checkpoint_dir(df.sparkSession)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return the reliable copy.

    Cuts the lineage, so iterative jobs keep a short plan and a lost executor only
    re-reads the checkpoint files.  With adaptive execution on, the copy does not
    report its partitioning, so a consumer that needs one repartitions explicitly.
    """
    _ensure_checkpoint_dir(df)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after checking it is small.

    The row count runs on the lookup alone (a configuration table), never on the
    large side of the join.  Beyond ``max_rows`` the plain DataFrame is returned and
    Spark plans a shuffled join, which AQE may still turn into a broadcast at runtime.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number rows 1..n in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted (a distributed sort), written to the
    checkpoint folder so that the partitions and their order are fixed, then each row
    gets its rank inside its partition plus the row count of all earlier partitions.
    Only one count per partition reaches the driver.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.withColumn("__row_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__row_id"), 33)
    local = F.col("__row_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(
        (r["__part"], r["__n"])
        for r in tagged.groupBy(part.alias("__part")).agg(F.count("*").alias("__n")).collect()
    )
    offsets: dict[int, int] = {}
    running = 0
    for p, n in counts:
        offsets[p] = running
        running += n
    if offsets:
        offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
        offset = F.element_at(offset_map, part)
    else:
        offset = F.lit(0).cast("long")
    return tagged.withColumn(name, (offset + local + 1).cast("long")).drop("__row_id")
