"""Dense positions within a group, without putting a whole group into one task.

Spark rows carry no position. The obvious ``row_number()`` over a window partitioned by
recording sorts each recording in a single task, and one recording can hold a large share
of all samples. Here the order key is cut into fixed-width blocks instead:

1. count the rows of every (group, block) pair; this is a small, map-side combined
   aggregate;
2. take a running sum of those counts per group, which gives every block its first
   position; the table has one row per non-empty block, so it stays small;
3. number the rows inside each (group, block) pair and add the block's first position.

Step 3 shuffles on (group, block), which spreads a hot group over as many tasks as it has
blocks, and no task sorts more than ``block_size`` order-key values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch.functions.arith import floor_div

# Width, in units of the order key, of the ranges that are numbered by one task.
DEFAULT_BLOCK_SIZE = 1 << 20

BLOCK = "_block"
BLOCK_START = "_block_start"
BLOCK_ROWS = "_block_rows"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def block_of(order_col: str, block_size: int) -> Column:
    return floor_div(F.col(order_col), block_size)


def block_offsets(
    df: DataFrame, group_cols: str | Sequence[str], order_col: str, block_size: int
) -> DataFrame:
    """Per (group, block): rows in the block and the group position of its first row."""
    groups = _as_list(group_cols)
    counts = (
        df.select(*groups, block_of(order_col, block_size).alias(BLOCK))
        .groupBy(*groups, BLOCK)
        .agg(F.count(F.lit(1)).alias(BLOCK_ROWS))
    )
    before = (
        Window.partitionBy(*groups)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.withColumn(
        BLOCK_START, F.coalesce(F.sum(BLOCK_ROWS).over(before), F.lit(0)).cast("long")
    )


def with_position(
    df: DataFrame,
    group_cols: str | Sequence[str],
    order_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep_block: bool = False,
) -> DataFrame:
    """Add ``out_col``: the number of rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within a group and not null. With ``keep_block`` the
    block columns stay on the result, hash-partitioned by (group, block), for callers
    that aggregate further inside blocks without another shuffle.
    """
    groups = _as_list(group_cols)
    offsets = block_offsets(df, groups, order_col, block_size)
    blocked = df.withColumn(BLOCK, block_of(order_col, block_size)).join(
        offsets, [*groups, BLOCK]
    )
    inside = Window.partitionBy(*groups, BLOCK).orderBy(order_col)
    out = blocked.withColumn(
        out_col, F.col(BLOCK_START) + F.row_number().over(inside) - F.lit(1)
    )
    if not keep_block:
        out = out.drop(BLOCK, BLOCK_START, BLOCK_ROWS)
    return out
