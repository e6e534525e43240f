"""Time-series metrics: daily counters, trailing calendar windows, monthly trends, forecasts
and hierarchical roll-ups.

Design notes for scale:

* Counters are conditional aggregates in one ``groupBy``: Spark combines them map-side, so
  only one small row per (key, day) crosses the shuffle however many events a day holds.
* Distinct counts are taken by Spark's own distinct-aggregate rewrite, which first groups by
  (key, value) and so spreads a hot day or campaign over many tasks.
* Trailing windows run on the daily table (one row per series and day), never on events;
  frames are ``RANGE`` over the day number, so missing days add nothing and early frames are
  partial.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.normalize import day_number, month_number, utc_date, utc_midnight, utc_month


def count_where(cond: Column) -> Column:
    """Rows satisfying ``cond`` (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def distinct_where(cond: Column, value: Column) -> Column:
    """Distinct non-null ``value`` among rows satisfying ``cond``."""
    return F.count_distinct(F.when(cond, value))


def daily_metrics(events: DataFrame, ts: str, counters: Mapping[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """One row per UTC calendar day of ``ts`` (and ``by`` keys) with each counter evaluated."""
    return events.groupBy(*by, utc_date(ts).alias("date")).agg(
        *[expr.alias(name) for name, expr in counters.items()]
    )


def trailing_sums(
    daily: DataFrame,
    date: str,
    sums: Mapping[str, str],
    days: Iterable[int] = (7, 28, 91),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<prefix>_t<N>d`` = sum of ``sums[prefix]`` over dates in [date-N+1, date].

    Calendar frames: a ``RANGE`` frame over the day number. With ``by`` the frames are per
    series; without it the input must be small (one row per day), since an unpartitioned
    window runs in one task.
    """
    order = day_number(F.col(date))
    base = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    cols = []
    for n in days:
        frame = base.rangeBetween(1 - n, 0)
        for prefix, source in sums.items():
            cols.append(F.sum(source).over(frame).alias(f"{prefix}_t{n}d"))
    return daily.select("*", *cols)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; a zero or null divisor gives null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def rolling_metrics(
    daily: DataFrame,
    date: str,
    sums: Mapping[str, str],
    rates: Mapping[str, tuple[str, str]] | None = None,
    days: Iterable[int] = (7, 28, 91),
    by: Sequence[str] = (),
    trailing_rates: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Trailing sums, daily rates and ratios of trailing sums.

    ``rates`` maps an output name to (numerator, denominator) columns of the same day;
    ``trailing_rates`` maps a prefix to (numerator prefix, denominator prefix), giving
    ``<prefix>_t<N>d`` as a ratio of the trailing sums (never a mean of daily ratios).
    """
    days = tuple(days)
    out = trailing_sums(daily, date, sums, days, by)
    extra = [ratio(num, den).alias(name) for name, (num, den) in (rates or {}).items()]
    for prefix, (num, den) in (trailing_rates or {}).items():
        extra += [ratio(f"{num}_t{n}d", f"{den}_t{n}d").alias(f"{prefix}_t{n}d") for n in days]
    return out.select("*", *extra)


def previous_period_change(df: DataFrame, period: str, value: str, step_months: int = 1, by: Sequence[str] = ()) -> tuple[Column, Column]:
    """Change of ``value`` against the immediately preceding calendar period, as columns.

    Returns (previous value, change); both are null when the preceding period has no row.
    Meant for small per-period tables.
    """
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.when(prev_period == F.add_months(F.col(period), -step_months), F.lag(value).over(w))
    return prev_value, F.col(value) - prev_value


def monthly_window(ts: str, months: int, as_of: str) -> Column:
    """Rows of ``ts`` in the ``months`` calendar months before the month of ``as_of``.

    Written as a range on the raw timestamp so it is pushed into the Parquet scan.
    """
    end = F.trunc(F.to_date(F.lit(as_of)), "month")
    start = F.add_months(end, -months)
    return (F.col(ts) >= utc_midnight(start)) & (F.col(ts) < utc_midnight(end))


def period_trend(
    events: DataFrame,
    ts: str,
    counters: Mapping[str, Column],
    months: int,
    as_of: str,
    change_of: str,
) -> DataFrame:
    """Monthly totals over the last ``months`` complete months before ``as_of``.

    Each month is recounted from the events (distinct counts are never summed from days). The
    change of ``change_of`` is taken against the previous calendar month, which is read from
    the data even when it lies just outside the window.
    """
    in_scope = monthly_window(ts, months + 1, as_of)
    monthly = events.filter(in_scope).groupBy(utc_month(ts).alias("month")).agg(
        *[expr.alias(name) for name, expr in counters.items()]
    )
    prev, change = previous_period_change(monthly, "month", change_of)
    first = F.add_months(F.trunc(F.to_date(F.lit(as_of)), "month"), -months)
    return (
        monthly.select("*", prev.alias("_prev"), change.alias(f"{change_of}_change"))
        .filter(F.col("month") >= first)
    )


def linear_forecast(
    series: DataFrame,
    by: Sequence[str],
    time_index: Column,
    target: str,
    periods: int,
    to_time: callable,
    time_name: str,
) -> DataFrame:
    """Extend each series by ``periods`` steps along a least-squares line y = a + b*t.

    ``time_index`` turns the series' time column into a number; ``to_time`` turns a number
    back into the output time column. The fit is an aggregate per series (``regr_slope`` and
    ``regr_intercept``), so each series is summarised where it lies and only one row per
    series is shuffled. Fewer than two distinct times give a null forecast.
    """
    fit = series.withColumn("_t", time_index).groupBy(*by).agg(
        F.regr_slope(F.col(target).cast("double"), F.col("_t").cast("double")).alias("_b"),
        F.regr_intercept(F.col(target).cast("double"), F.col("_t").cast("double")).alias("_a"),
        F.count_distinct("_t").alias("_n"),
        F.max("_t").alias("_last"),
    )
    steps = fit.select(*by, "_a", "_b", "_n", F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + periods)).alias("_t"))
    return steps.select(
        *by,
        to_time(F.col("_t")).alias(time_name),
        F.when(F.col("_n") >= 2, F.col("_a") + F.col("_b") * F.col("_t")).alias("forecast"),
    )


def hierarchical_rollup(
    events: DataFrame,
    levels: Sequence[str],
    user: str,
) -> DataFrame:
    """Event counts and distinct users for every prefix of ``levels``, down to a grand total.

    Events are first reduced to one row per (levels, user) with a count, which collapses
    repeated hits before the roll-up multiplies rows by the number of levels. ``level`` is 0
    for the full key and grows by one per dropped column.
    """
    pre = events.groupBy(*levels, user).agg(F.count(F.lit(1)).alias("_events"))
    out = pre.rollup(*levels).agg(
        F.sum("_events").cast("long").alias("events"),
        F.count_distinct(user).alias("users"),
        F.grouping_id(*levels).alias("_gid"),
    )
    # grouping_id sets one bit per rolled-up column; a roll-up drops columns from the end,
    # so the level is the number of set bits.
    return out.select(*levels, F.bit_count("_gid").cast("int").alias("level"), "events", "users")
