"""Per-customer time analytics that stay balanced when one customer is huge.

A corporate customer can own a large share of all feedback.  Partitioning a
window by customer alone would put all of that customer's rows into one task,
so both operators here partition by (customer, time bucket) instead:

* :func:`max_in_window` counts events in ``[t, t + W]``.  With buckets of
  width ``W`` such a window only reaches the next bucket, so each row is
  copied once into the previous bucket as a look-ahead row.  The count is the
  difference of two running counts, so work grows in proportion to the rows.
* :func:`episodes` splits a customer's ordered events where the gap exceeds a
  threshold.  Gaps inside a bucket come from a bucket-local window; the gap
  before a bucket's first event comes from a per-(customer, bucket) summary
  (one row per bucket), and episode numbers are offsets summed over that
  summary.  Episode statistics are then plain partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _bucket(t_us, width_us: int):
    return F.floor(t_us / F.lit(width_us)).cast("long")


def max_before(
    rows: DataFrame,
    key: str,
    bucket: Column,
    order: list[Column],
    value: Column,
    strictly_earlier_by: str | None = None,
) -> DataFrame:
    """Return ``rows`` with ``before``: the greatest ``value`` over the key's earlier rows.

    Rows are ordered by ``order``; "earlier" means an earlier row in that
    order, or, with ``strictly_earlier_by``, a row whose value in that single
    numeric order column is smaller (ties do not see each other).  The
    greatest earlier struct of (order, payload) is the previous row, so this
    also serves as a skew-safe ``lag``.  ``bucket`` must be non-decreasing
    along ``order``: windows run per (key, bucket), and what earlier buckets
    contribute comes from a one-row-per-bucket summary.
    """
    df = rows.withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    frame = (
        w.rangeBetween(Window.unboundedPreceding, -1) if strictly_earlier_by else w.rowsBetween(Window.unboundedPreceding, -1)
    )
    local = df.withColumn("_local", F.max("_v").over(frame))
    summary = df.groupBy(key, "_b").agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, [key, "_b"])
    return joined.withColumn("before", F.greatest("_local", "_carry")).drop("_b", "_v", "_local", "_carry")


def max_in_window(events: DataFrame, key: str, ts: str, window_days: int) -> DataFrame:
    """Per key: the largest number of events in any [t, t + window] starting at an event.

    ``events`` holds one row per distinct event with columns ``key`` and ``ts``.
    Returns key, max_count, first_window_start (earliest start reaching the
    max) and total (events of the key).
    """
    width = window_days * _MICROS_PER_DAY
    times = events.select(key, ts, F.unix_micros(ts).alias("t_us")).groupBy(key, ts, "t_us").agg(F.count(F.lit(1)).alias("c"))
    ev = times.select("*", _bucket(F.col("t_us"), width).alias("b"))
    # Events up to t + width, less those before t: two readings of one running count, at t and at the
    # end of its window.
    at_start = ev.select(key, "b", ts, "t_us", F.col("t_us").alias("read_us"), F.lit(0).alias("end"), "c")
    ahead = ev.select(key, (F.col("b") - 1).alias("b"), F.lit(None).cast("timestamp").alias(ts), F.lit(None).cast("long").alias("t_us"), F.col("t_us").alias("read_us"), F.lit(0).alias("end"), "c")
    at_end = ev.select(key, "b", ts, "t_us", (F.col("t_us") + width).alias("read_us"), F.lit(1).alias("end"), F.lit(0).cast("long").alias("c"))
    w = Window.partitionBy(key, "b").orderBy("read_us", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = at_start.unionByName(ahead).unionByName(at_end).withColumn("seen", F.sum("c").over(w)).where("t_us is not null")
    counted = running.groupBy(key, ts, "t_us").agg(
        (F.max(F.when(F.col("end") == 1, F.col("seen"))) - F.max(F.when(F.col("end") == 0, F.col("seen") - F.col("c")))).alias("n"), F.sum("c").alias("c")
    )
    best = F.max(F.struct(F.col("n"), (-F.col("t_us")).alias("neg_t"), F.col(ts).alias("start")))
    per_key = counted.groupBy(key).agg(best.alias("m"), F.sum("c").alias("total"))
    return per_key.select(
        key,
        F.col("m.n").cast("bigint").alias("max_count"),
        F.col("m.start").alias("first_window_start"),
        F.col("total").cast("bigint").alias("total"),
    )


def episodes(events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_days: int = 30) -> DataFrame:
    """Split each key's events into episodes at gaps longer than ``gap_seconds``.

    Returns key, episode_no (1-based in time order), start_ts, end_ts, events.
    """
    width = bucket_days * _MICROS_PER_DAY
    gap = gap_seconds * 1_000_000
    ev = events.select(key, ts, F.unix_micros(ts).alias("t_us")).select("*", _bucket(F.col("t_us"), width).alias("b"))

    # Gap to the last event of the nearest earlier non-empty bucket of the key.
    summary = ev.groupBy(key, "b").agg(F.max("t_us").alias("last_us"))
    per_key = Window.partitionBy(key).orderBy("b")
    carried = summary.select(key, "b", F.lag("last_us").over(per_key).alias("carry_us"))

    local = Window.partitionBy(key, "b").orderBy("t_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_in_bucket = F.lag("t_us").over(Window.partitionBy(key, "b").orderBy("t_us"))
    marked = ev.join(carried, [key, "b"]).select("*", prev_in_bucket.alias("prev_us"))
    prev = F.coalesce(F.col("prev_us"), F.col("carry_us"))
    marked = marked.select("*", (prev.isNull() | (F.col("t_us") - prev > F.lit(gap))).cast("int").alias("starts"))
    numbered = marked.select("*", F.sum("starts").over(local).alias("local_no"))

    offsets = numbered.groupBy(key, "b").agg(F.sum("starts").alias("bucket_starts"))
    before = Window.partitionBy(key).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(key, "b", F.coalesce(F.sum("bucket_starts").over(before), F.lit(0)).alias("offset"))

    labelled = numbered.join(offsets, [key, "b"]).select(key, ts, (F.col("offset") + F.col("local_no")).alias("episode_no"))
    return labelled.groupBy(key, "episode_no").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"), F.count(F.lit(1)).alias("events")
    ).select(key, F.col("episode_no").cast("int").alias("episode_no"), "start_ts", "end_ts", F.col("events").cast("bigint").alias("events"))
