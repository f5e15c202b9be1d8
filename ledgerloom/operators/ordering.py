"""Order-dependent steps: first row per key, earliest upload per key and
fill-down within a file.

Each is written so that no large key or file has to pass through one task:

* ``first_row_per_key`` keeps each key's earliest row with one aggregate
  that carries the row in a struct; partial (map-side) aggregation combines
  a hot key's rows before the shuffle.
* ``earliest_upload_per_key`` moves each row once, to the others of its key.  Its keys
  fix a shop and a day, so none has more lines than one shop's day.
* ``fill_down`` splits every file into fixed-size row buckets, fills within a
  bucket, and carries the last value of earlier buckets in through a small
  per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["uploaded_at", "upload_id", "sheet_no", "row_no"]
POSITION = ["upload_id", "sheet_no", "row_no"]

# Rows per fill-down bucket.  A bucket is one window partition, so this bounds
# the work of one task however large a single file is.
FILL_BUCKET_ROWS = 1 << 16


def first_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ARRIVAL,
    position: Sequence[str] = POSITION,
) -> DataFrame:
    """The first row in ``order`` of every ``key``, found in one aggregate.

    The winning row travels inside the aggregate as a struct led by the
    ordering columns, so the input is read once and there is no join back.
    Partial aggregation picks each task's local winner before the shuffle,
    so a hot key costs one row per task.  Rows with a NULL in ``key`` form a
    group per file position: they are all kept, and repeated copies of one
    file line (same position) collapse to one row.
    """
    key = list(key)
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    rest = [c for c in df.columns if c not in order]
    groups = [F.when(has_key, F.col(k)).alias(f"_k{i}") for i, k in enumerate(key)]
    groups.append(F.when(~has_key, F.struct(*[F.col(c) for c in position])).alias("_solo"))
    winners = df.groupBy(*groups).agg(
        F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_w")
    )
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in df.columns])


def earliest_upload_per_key(
    df: DataFrame,
    key: Sequence[str],
    upload_order: Sequence[str] = ("uploaded_at", "upload_id"),
    position: Sequence[str] = POSITION,
) -> DataFrame:
    """Rows whose upload is the earliest to hold their key.

    Every row of that upload with the key is kept (an upload never skips its
    own lines); rows of later uploads with the key are dropped.  Rows with a
    NULL in ``key`` are all kept.  Of repeated copies of one file line (same
    position) one stays.
    """
    key = list(key)
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    alone = df.withColumn("_solo", F.when(~has_key, F.struct(*position)))
    in_order = Window.partitionBy(*key, "_solo").orderBy(*upload_order, *[c for c in position if c not in upload_order])
    first_upload = F.first("upload_id").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = F.struct(*position)
    marked = alone.withColumns({"_first": first_upload, "_copy": F.coalesce(F.lag(line).over(in_order) == line, F.lit(False))})
    return marked.filter((F.col("_first") == F.col("upload_id")) & ~F.col("_copy")).select(*df.columns)


def fill_down(
    df: DataFrame,
    file_cols: Sequence[str],
    row_col: str,
    value_cols: Sequence[str],
    bucket_rows: int = FILL_BUCKET_ROWS,
) -> DataFrame:
    """Replace NULLs in ``value_cols`` by the nearest earlier non-NULL value of
    the same file (``file_cols``), in ``row_col`` order.

    Each column is filled on its own.  Rows before a file's first value keep
    NULL.  The result does not depend on how the input is partitioned.
    """
    file_cols = list(file_cols)
    bucket = F.floor(F.col(row_col) / F.lit(bucket_rows)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    part = file_cols + ["_bucket"]
    upto_here = (
        Window.partitionBy(*part)
        .orderBy(row_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged
    for c in value_cols:
        local = local.withColumn(f"_local_{c}", F.last(c, ignorenulls=True).over(upto_here))

    # Last non-NULL value of each bucket (the local fill at its last row),
    # then the value carried into each bucket from the buckets before it.
    # One row per bucket, so small; ``local`` is already clustered by bucket.
    tails = local.groupBy(*part).agg(
        *[F.max_by(F.col(f"_local_{c}"), F.col(row_col)).alias(f"_tail_{c}") for c in value_cols]
    )
    before = (
        Window.partitionBy(*file_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = tails.select(
        *part,
        *[F.last(f"_tail_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in value_cols],
    )
    out = local.join(carried, part, "left")
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_local_{c}"), F.col(f"_carry_{c}")))
    return out.drop("_bucket", *[f"_local_{c}" for c in value_cols], *[f"_carry_{c}" for c in value_cols])
