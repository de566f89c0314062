"""Per-teacher history: approvals among each teacher's earlier applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.ordered import running_totals


def prior_approvals(labelled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, teacher_id, project_submitted_datetime, prior_applications, prior_approved)`` and the
    columns named in ``keep``.

    Counts the same teacher's applications submitted strictly earlier and sums their labels, where a
    missing label adds nothing; applications at the same instant do not count each other. Rows are first collapsed to one row
    per (teacher, instant); the running totals are range-partitioned on (teacher, time), so one
    teacher with a large share of all applications is spread over many tasks.
    """
    per_instant = labelled.groupBy("teacher_id", "project_submitted_datetime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("project_is_approved").cast("long").alias("approved"))
    totals = running_totals(per_instant, ["teacher_id"], ["project_submitted_datetime"], ["n", "approved"])
    totals = totals.select(F.col("teacher_id").alias("_t"), F.col("project_submitted_datetime").alias("_ts"),
                           "cum_n", "cum_approved")
    cond = [F.col("teacher_id").eqNullSafe(F.col("_t")),
            F.col("project_submitted_datetime").eqNullSafe(F.col("_ts"))]
    return labelled.join(totals, cond, "left").select(
        "id", "teacher_id", "project_submitted_datetime",
        F.col("cum_n").cast("long").alias("prior_applications"),
        F.col("cum_approved").cast("long").alias("prior_approved"), *keep)
