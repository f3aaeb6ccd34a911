"""Ordered per-key scans that stay balanced when one key is very hot.

The fraud rules look at each card's operations in time order: the previous
operation's city, the last three operations before a success, the start of a
run of falling rejects. A plain ``Window.partitionBy(card)`` sends every
operation of a card to one task, and one card can hold a large share of all
rows. ``ordered_scan`` instead windows each (key, time bucket) group on its own
and stitches the buckets together through a one-row-per-bucket summary:

* positions are the bucket's local row number plus the row count of the
  key's earlier buckets;
* the k rows before a bucket's first rows come from the last k rows of the
  preceding buckets (at most k buckets back, since none is empty);
* "last marked row at or before" falls back to the last marked row of the
  earlier buckets.

The summary has one row per non-empty bucket and is windowed per key, so its
largest group is bounded by the number of buckets a key spans in time, not by
the key's row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudmart.functions.columns import seconds_between, ts_literal

_B = "__scan_bucket"
_RN = "__scan_rn"
_SUM = "__scan_summary"


def week_bucket(ts: str | Column) -> Column:
    """Default bucket: whole weeks since 1970-01-01 (no time zone applied).

    Most keys have few rows a week, so the buckets' summary stays much smaller than the rows.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / F.lit(7))


def buckets_reached(time: str, look_back: dt.timedelta, bucket: dt.timedelta) -> tuple[Column, Column]:
    """The time bucket of a row, and the last one whose rows may look back at it."""
    seconds, size = seconds_between(ts_literal("1970-01-01"), time), int(bucket.total_seconds())
    return F.floor(seconds / size), F.floor((seconds + int(look_back.total_seconds())) / size)


def neighbour(step: Callable[..., Column], cols: Sequence[str], window: WindowSpec, offset: int = 1) -> Column:
    """A struct of `cols` of the row `offset` rows away, before (`F.lag`) or after (`F.lead`), or null without one.

    Each column is fetched by itself: a struct made first would be shuffled together with the columns it copies.
    """
    found = F.struct(*[step(c, offset).over(window).alias(c) for c in cols])
    return F.when(step(F.lit(True), offset).over(window), found)


def recent_scan(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], look_back: dt.timedelta,
                lag_cols: Sequence[str], lags: int, bucket: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Add `prev_1` .. `prev_<lags>`, as ``ordered_scan`` does, where those rows lie within `look_back`.

    An earlier row beyond that may be there or null, so compare its time. `order` starts with `time`, in whole
    seconds. Each row is in its own bucket and in those that begin within `look_back` after it; the longer
    buckets are, the fewer copies, and the shorter, the smaller a busy key's groups.
    """
    first, last = buckets_reached(time, look_back, bucket)
    rows = df.withColumn(_B, F.explode(F.sequence(first, last)))
    in_order = Window.partitionBy(*keys, _B).orderBy(*order)
    earlier = [neighbour(F.lag, lag_cols, in_order, n).alias(f"prev_{n}") for n in range(1, lags + 1)]
    return rows.select("*", *earlier).where(F.col(_B) == first).drop(_B)


def with_previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                      cols: Sequence[str]) -> DataFrame:
    """Add `previous`: a struct of `cols` of the row before, per `keys` in `order`, or null on a key's first row.

    `bucket` is as in ``ordered_scan``. Within a bucket rows find each other at once. Only the first and last row
    of each bucket are ordered again, over all of the key's buckets.
    """
    rows = df.withColumn(_B, bucket)
    inside, across = (Window.partitionBy(*by).orderBy(*order) for by in ([*keys, _B], keys))
    found = rows.select("*", neighbour(F.lag, cols, inside).alias("previous"), F.lead(F.lit(True)).over(inside).alias("__followed"))
    at_edge = F.col("previous").isNull() | F.col("__followed").isNull()
    edges = found.where(at_edge).withColumn("previous", F.coalesce("previous", neighbour(F.lag, cols, across)))
    return found.where(~at_edge).unionByName(edges).drop(_B, "__followed")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    lag_cols: Sequence[str] = (),
    lags: int = 0,
    mark: Column | None = None,
    carry_cols: Sequence[str] = (),
    position: str | None = None,
    dense_rank_of: str | None = None,
    dense_rank: str | None = None,
) -> DataFrame:
    """Add ordered-scan columns to `df`, per `keys` in `order`.

    `bucket` must be non-decreasing along `order` within a key (a time bucket of
    the leading order column). `order` must be a total order within a key.
    Every key is split into buckets, however many rows it has.

    * ``lags`` > 0: struct columns ``prev_1`` .. ``prev_<lags>`` holding `lag_cols`
      of the rows 1 .. lags before, null when there are none.
    * ``mark``: struct column ``carried`` holding `carry_cols` of the last row at or
      before this one where `mark` is true, or null.
    * ``position``: name of a 1-based row number within the key.
    * ``dense_rank_of``/``dense_rank``: dense rank of that column within the key; it
      must be constant within a bucket's equal values (true for the time column).
    """
    out_cols = list(df.columns)
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    w_all = Window.partitionBy(*keys, _B)
    b = b.withColumn(_RN, F.row_number().over(w))
    order_struct = F.struct(*[F.col(c) for c in order])

    summary_aggs = [F.count(F.lit(1)).alias("n")]
    if lags:
        lag_struct = F.struct(*[F.col(c) for c in lag_cols])
        b = b.withColumn("__scan_n", F.count(F.lit(1)).over(w_all))
        for j in range(1, lags + 1):
            b = b.withColumn(f"__scan_lag{j}", F.lag(lag_struct, j).over(w))
        tail_item = F.struct(order_struct.alias("o"), lag_struct.alias("p"))
        summary_aggs.append(
            F.collect_list(F.when(F.col("__scan_n") - F.col(_RN) < lags, tail_item)).alias("tail")
        )
    if mark is not None:
        carry_struct = F.struct(*[F.col(c) for c in carry_cols])
        b = b.withColumn("__scan_mark", mark)
        b = b.withColumn(
            "__scan_local_carry",
            F.last(F.when(F.col("__scan_mark"), carry_struct), ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        summary_aggs.append(
            F.max_by(
                F.when(F.col("__scan_mark"), carry_struct),
                F.when(F.col("__scan_mark"), order_struct),
            ).alias("last_mark")
        )
    if dense_rank_of is not None:
        b = b.withColumn("__scan_local_dense", F.dense_rank().over(
            Window.partitionBy(*keys, _B).orderBy(F.col(dense_rank_of))))
        summary_aggs.append(F.max("__scan_local_dense").alias("distinct_n"))

    summary = b.groupBy(*keys, _B).agg(*summary_aggs)
    ws = Window.partitionBy(*keys).orderBy(_B)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary_cols = [*keys, _B, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")]
    if lags:
        before_rows = F.array_sort(F.flatten(F.collect_list("tail").over(ws.rowsBetween(-lags, -1))))
        halo = F.slice(before_rows, F.greatest(F.size(before_rows) - lags + 1, F.lit(1)), F.lit(lags))
        summary_cols.append(F.when(F.size(halo) > 0, halo).alias("halo"))
    if mark is not None:
        summary_cols.append(F.last("last_mark", ignorenulls=True).over(before).alias("carry_prev"))
    if dense_rank_of is not None:
        summary_cols.append(F.coalesce(F.sum("distinct_n").over(before), F.lit(0)).alias("distinct_offset"))
    summary = summary.select(*summary_cols)
    summary = summary.select(*keys, _B, F.struct(*[c for c in summary.columns if c not in keys and c != _B]).alias(_SUM))

    j = b.join(summary, on=[*keys, _B], how="inner")
    s = F.col(_SUM)
    new_cols = []
    if lags:
        halo_len = F.coalesce(F.size(s["halo"]), F.lit(0))
        for jdx in range(1, lags + 1):
            back = F.lit(jdx) - F.col(_RN)  # rows to step back before the bucket's start
            from_halo = F.try_element_at(s["halo"], (halo_len - back).cast("int"))
            value = F.when(F.col(_RN) > jdx, F.col(f"__scan_lag{jdx}")).otherwise(
                F.when(halo_len - back >= 1, from_halo["p"])
            )
            new_cols.append(value.alias(f"prev_{jdx}"))
    if mark is not None:
        new_cols.append(F.coalesce(F.col("__scan_local_carry"), s["carry_prev"]).alias("carried"))
    if position:
        new_cols.append((s["offset"] + F.col(_RN)).cast("int").alias(position))
    if dense_rank_of is not None:
        new_cols.append((s["distinct_offset"] + F.col("__scan_local_dense")).cast("int").alias(dense_rank))
    return j.select(*[F.col(c) for c in out_cols], *new_cols)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, sums: Sequence[str],
                   greatest: Sequence[str] = ()) -> DataFrame:
    """Replace `sums` by their totals, and `greatest` by their greatest values, over the key's earlier rows in `order`.

    `keys`, `bucket` and `order` are as in ``ordered_scan``. Nulls count as nothing; totals start at 0, greatest values at null.
    """
    how = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(greatest, F.max)}
    rows = df.withColumn(_B, bucket)
    inside, across = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (
        Window.partitionBy(*keys, _B).orderBy(*order), Window.partitionBy(*keys).orderBy(_B)))
    totals = rows.groupBy(*keys, _B).agg(*[f(c).alias(c) for c, f in how.items()])
    totals = totals.select(*keys, _B, F.struct(*[f(c).over(across).alias(c) for c, f in how.items()]).alias(_SUM))
    joined = rows.select(*[how[c](c).over(inside).alias(c) if c in how else c for c in rows.columns]).join(totals, [*keys, _B])
    before = {c: F.col(_SUM)[c] for c in how}
    return joined.select(*[
        F.greatest(c, before[c]).alias(c) if c in greatest
        else (F.coalesce(c, F.lit(0)) + F.coalesce(before[c], F.lit(0))).alias(c) if c in how else c
        for c in df.columns])
