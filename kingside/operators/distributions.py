"""Distributions: category counts and shares, box statistics, kernel densities.

The chart statistics are computed from a histogram first: rows are counted by
(group, value) with map-side partial aggregation, so a group holding a third
of all rows costs no more than any other, and exact quantiles, whiskers and
densities then work on distinct values rather than rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kingside.session import broadcast_if_small

QUARTILES = (0.25, 0.5, 0.75)


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` as stored (NULL is one group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def category_share(df: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """Rows per value and its percentage of all counted rows.

    The total comes from a window over the aggregated rows (one per value),
    never over the input rows.
    """
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    counts = category_counts(src, column)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def ranked_frequency(df: DataFrame, column: str, rank: str = "rank") -> DataFrame:
    """Non-NULL values by descending share, ranked from 1 (ties by value, code-point order)."""
    shares = category_share(df, column, drop_null=True)
    order = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return shares.select(F.row_number().over(order).alias(rank), column, "n", "pct")


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-NULL rows, with counts.

    The counts are exact: a partial aggregation per task keeps one counter per
    distinct value, so the shuffle carries one row per value and task, however
    skewed the data.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_estimate"))
    total = df.agg(F.count(column)).first()[0]
    return counts.where(F.col("n_estimate") >= F.lit(min_share) * F.lit(total))


def melt(df: DataFrame, groups: Sequence[str], measures: Sequence[str], measure: str = "measure", value: str = "value") -> DataFrame:
    """Long form: one row per input row and measure, holding (groups..., measure, value)."""
    pairs = F.array(*[F.struct(F.lit(m).alias(measure), F.col(m).alias(value)) for m in measures])
    return df.select(*groups, F.inline(pairs))


def value_histogram(df: DataFrame, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """(measure, groups..., value, cnt): rows counted per distinct value, NULL values included."""
    long = melt(df, groups, measures)
    return long.groupBy("measure", *groups, "value").agg(F.count(F.lit(1)).alias("cnt"))


def _quartile_columns(hist_group: Window) -> list[Column]:
    valued = F.col("value").isNotNull()
    q = F.percentile(F.col("value"), list(QUARTILES), F.col("cnt")).over(hist_group)
    return [
        F.sum(F.when(valued, F.col("cnt")).otherwise(0)).over(hist_group).alias("n"),
        q.alias("_q"),
        F.sum(F.when(valued, F.col("value") * F.col("cnt"))).over(hist_group).alias("_sum"),
    ]


def box_summary(
    df: DataFrame,
    groups: Sequence[str],
    measures: Sequence[str],
    with_mean: bool = True,
) -> DataFrame:
    """Exact box-plot numbers per (measure, groups...).

    Quartiles by linear interpolation between order statistics, whiskers at
    the furthest value within 1.5 IQR of the box (never inside it), mean over
    all values. Every group present in ``df`` appears; with no non-NULL value
    its statistics are NULL.

    Plan: histogram (partial aggregation), then one window partitioned by the
    group over the histogram for the quartiles, then a grouped min/max that
    reuses the same partitioning.
    """
    hist = value_histogram(df, groups, measures)
    w = Window.partitionBy("measure", *groups)
    stats = hist.select("*", *_quartile_columns(w))
    stats = stats.select(
        "*",
        F.get(F.col("_q"), 0).alias("q1"),
        F.get(F.col("_q"), 1).alias("median"),
        F.get(F.col("_q"), 2).alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    agg = [
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.first("q1"), F.min(F.when(F.col("value") >= lo_fence, F.col("value")))).cast("double").alias("lower_whisker"),
        F.greatest(F.first("q3"), F.max(F.when(F.col("value") <= hi_fence, F.col("value")))).cast("double").alias("upper_whisker"),
    ]
    if with_mean:
        agg.append(F.try_divide(F.first("_sum").cast("double"), F.first("n")).alias("mean"))
    out = stats.groupBy("measure", *groups).agg(*agg)
    return out.withColumn("n", F.col("n").cast("bigint"))


def box_outliers(df: DataFrame, groups: Sequence[str], measures: Sequence[str], key: str = "id") -> DataFrame:
    """Rows whose value lies strictly beyond the 1.5 IQR fences of its (measure, group).

    The fences (one row per group) join back to the rows; they are broadcast
    only after their row count is checked.
    """
    fences = box_summary(df, groups, measures, with_mean=False).select(
        "measure",
        *groups,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    long = melt(df, [key, *groups], measures).where(F.col("value").isNotNull())
    cond = [long["measure"] == fences["measure"]] + [long[g].eqNullSafe(fences[g]) for g in groups]
    joined = long.join(broadcast_if_small(fences), on=cond, how="inner")
    out = joined.where((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")))
    return out.select(long["measure"], *[long[g] for g in groups], long[key], long["value"])


def kernel_density(
    df: DataFrame,
    groups: Sequence[str],
    measures: Sequence[str],
    points: int = 100,
) -> DataFrame:
    """Gaussian kernel density of each (measure, group) at ``points`` evenly spaced x.

    Scott's bandwidth h = s * n^(-1/5) (s the sample standard deviation); x
    runs from min - 2h to max + 2h. Groups with fewer than two values or no
    variance have no curve and are left out. The evaluation fans each
    distinct value out to the grid points, so the work is distinct values x
    points, independent of the row count.
    """
    hist = value_histogram(df, groups, measures).where(F.col("value").isNotNull())
    hist = hist.withColumn("value", F.col("value").cast("double"))
    w = Window.partitionBy("measure", *groups)
    stats = hist.select(
        "*",
        F.sum("cnt").over(w).alias("_n"),
        (F.sum(F.col("value") * F.col("cnt")).over(w) / F.sum("cnt").over(w)).alias("_mean"),
        F.min("value").over(w).alias("_min"),
        F.max("value").over(w).alias("_max"),
    )
    stats = stats.withColumn(
        "_ss", F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("_mean"), 2)).over(w)
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    stats = stats.withColumn("_h", F.sqrt(F.col("_ss") / (F.col("_n") - 1)) * F.pow(F.col("_n").cast("double"), -0.2))
    lo = F.col("_min") - 2 * F.col("_h")
    hi = F.col("_max") + 2 * F.col("_h")
    grid = stats.select(
        "measure",
        *groups,
        "value",
        "cnt",
        "_n",
        "_h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"),
        lo.alias("_lo"),
        hi.alias("_hi"),
    ).drop("_i")
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    z = (x - F.col("value")) / F.col("_h")
    kernel = F.col("cnt") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return grid.groupBy("measure", *groups, "point").agg(
        F.first(x).alias("x"),
        (F.sum(kernel) / (F.first("_n") * F.first("_h"))).alias("density"),
    ).withColumn("point", F.col("point").cast("int"))


def approx_quartiles(
    df: DataFrame,
    groups: Sequence[str],
    measures: Sequence[str],
    accuracy: int = 10_000,
    with_mean: bool = False,
) -> DataFrame:
    """Approximate quartiles per (measure, groups...), exact counts (and means).

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group with rank
    error at most n / ``accuracy``; sketches merge map-side, so memory is
    bounded whatever the group size. The quartiles are values of the group.
    """
    long = melt(df, groups, measures)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    agg = [F.count("value").alias("n"), q.alias("_q")]
    if with_mean:
        agg.append(F.avg(F.col("value").cast("double")).alias("mean"))
    out = long.groupBy("measure", *groups).agg(*agg)
    cols = [
        "measure",
        *groups,
        "n",
        F.get(F.col("_q"), 0).alias("q1"),
        F.get(F.col("_q"), 1).alias("median"),
        F.get(F.col("_q"), 2).alias("q3"),
    ]
    if with_mean:
        cols.append("mean")
    return out.select(*cols)


def monthly_distinct(
    df: DataFrame,
    time_millis: Column,
    names: Sequence[str],
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct non-NULL names per UTC month ('YYYY-MM') of an epoch-millisecond time.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge
    map-side, so no name list is ever gathered in one place.
    """
    day = F.floor(time_millis / F.lit(86_400_000)).cast("int")
    month = F.date_format(F.date_from_unix_date(day), "yyyy-MM")
    dated = df.where(time_millis.isNotNull()).select(month.alias("month"), F.array(*[F.col(n) for n in names]).alias("_names"))
    long = dated.select("month", F.explode("_names").alias("name"))
    return long.groupBy("month").agg(F.approx_count_distinct("name", rsd).cast("double").alias("players"))


# The winner values that count as a decided result, as stored.
WINNER_VALUES = ("white", "black", "draw")


def outcome_shares(df: DataFrame, group: str, winner: str = "winner", keep_null: bool = False) -> DataFrame:
    """Per value of ``group``: games, decided games (winner exactly white, black or draw) and
    the white, black and draw shares of the decided ones (NULL when none).

    One grouped aggregation with conditional counts, partial per task.
    """
    src = df if keep_null else df.where(F.col(group).isNotNull())
    w = F.col(winner)
    decided = F.count_if(w.isin(list(WINNER_VALUES)))
    counts = src.groupBy(group).agg(
        F.count(F.lit(1)).alias("games"),
        decided.alias("decided"),
        *[F.count_if(w == v).alias(f"_{v}") for v in WINNER_VALUES],
    )
    shares = [F.try_divide(F.col(f"_{v}").cast("double"), F.col("decided")).alias(f"{v}_share") for v in WINNER_VALUES]
    return counts.select(group, "games", "decided", *shares)


def player_activity(df: DataFrame, time_millis: Column) -> DataFrame:
    """Per player account and UTC month: games, wins, losses, draws and rating range.

    Each game counts once for its white and once for its black account (NULL
    accounts and games without a time are left out). A result counts only
    when winner is exactly 'white', 'black' or 'draw'. Accounts are grouped
    with map-side partial aggregation, so an account that plays a large share
    of all games (an engine account, say) costs one partial row per task.
    """
    day = F.floor(time_millis / F.lit(86_400_000)).cast("int")
    month = F.date_format(F.date_from_unix_date(day), "yyyy-MM")
    sides = F.array(
        F.struct(F.col("white_id").alias("player"), F.lit("white").alias("side"), F.col("white_rating").alias("rating")),
        F.struct(F.col("black_id").alias("player"), F.lit("black").alias("side"), F.col("black_rating").alias("rating")),
    )
    long = df.where(time_millis.isNotNull()).select(month.alias("month"), F.col("winner"), F.inline(sides))
    long = long.where(F.col("player").isNotNull())
    other = F.when(F.col("side") == "white", "black").otherwise("white")
    return long.groupBy("player", "month").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("side")).alias("wins"),
        F.count_if(F.col("winner") == other).alias("losses"),
        F.count_if(F.col("winner") == "draw").alias("draws"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
