"""Size-checked broadcast joins.

A dimension read from files is broadcast when Spark's own estimate from the
file sizes is small, which takes no job. Joins of other frames are left to
Spark, which picks a strategy from the sizes it meets at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated size of a narrow dimension (a few columns) that is safe to ship to every executor.
DEFAULT_BROADCAST_BYTES = 32 << 20
# Rows of a derived frame that are, about 100 MB at ~50 bytes a row.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Estimated size of the rows that one task sorts or groups; in memory they take several times that.
BYTES_PER_TASK = 16 << 20
# Spark gives rows that do not come from files an endless size; from a petabyte on, an estimate means nothing.
UNKNOWN_BYTES = 1 << 50


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan.

    Joins make it far too high. Exploded rows are not counted: versions that
    are expanded to days must be bounded otherwise, as rates are.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is small; otherwise leave it as is."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def has_at_most(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows. Runs the plan of ``df``."""
    return df.limit(max_rows + 1).count() <= max_rows


def tasks_for(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Over how many tasks to spread work on the rows of ``df``, read from files, so that each stays small however many there are."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    return max(least, math.ceil(size / bytes_per_task)) if size < UNKNOWN_BYTES else least


def small_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal keys in one partition, in so many partitions that each stays small however large the input is.

    With a stated number, Spark does not merge partitions that only look small
    because they are compressed.
    """
    return df.repartition(tasks_for(df), *keys)
