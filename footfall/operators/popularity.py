"""Range questions over the rollups: rankings, trends and range-wide distinct counts.

Ranges are inclusive on both ends and test bucket labels, not request times.
The query layer reads daily rows when the span exceeds 7 days and hourly rows
otherwise (exactly 7 days is hourly); monthly rows are read only by the
multi-grain cover, which needs whole months. A reversed range selects nothing.

The popularity score of a company is the *sum* of its per-bucket estimates,
so a visitor seen in three buckets counts three times and the score depends
on the grain. ``range_uniques`` merges sketches instead and counts each
visitor once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.joins import bounded_broadcast
from footfall.functions import sketch
from footfall.functions.times import Alignment, TimeRange, bound_literal, day_from_hour, epoch_millis, month_from_day, plus_hours
from footfall.operators.rollups import Rollups

DAILY_AFTER = _dt.timedelta(days=7)
DEFAULT_K = 10
DEFAULT_SHORTLIST = 20


def choose_grain(rng: TimeRange, daily_after: _dt.timedelta = DAILY_AFTER) -> str:
    """``daily`` for spans strictly over ``daily_after``, else ``hourly``."""
    return "daily" if rng.span > daily_after else "hourly"


def rollup_range(rollups: Rollups, start, end, daily_after: _dt.timedelta = DAILY_AFTER) -> DataFrame:
    """Rollup rows of the grain the range picks, labels in ``[start, end]``, with a ``grain`` column."""
    rng = TimeRange.of(start, end)
    grain = choose_grain(rng, daily_after)
    rows = rollups.grain(grain).where(rng.contains(F.col("date_time")))
    return rows.select(F.lit(grain).alias("grain"), "date_time", "cik", "hll", "unique_requests")


def range_totals(rollups: Rollups, start, end, daily_after: _dt.timedelta = DAILY_AFTER) -> DataFrame:
    """Popularity score per company: the sum of its bucket estimates in the range."""
    return (
        rollup_range(rollups, start, end, daily_after)
        .groupBy("cik")
        .agg(F.sum("unique_requests").cast("long").alias("sum_unique_requests"))
    )


def attach_company_names(totals: DataFrame, directory: DataFrame) -> DataFrame:
    """Inner join with the directory: companies without a name are dropped.

    The scores are aggregated first, so the join sees one row per company.
    """
    return totals.join(directory, "cik", "inner").select("company_name", "cik", *[c for c in totals.columns if c != "cik"])


def rank_top(df: DataFrame, score: str, k: int, tie: str = "cik") -> DataFrame:
    """The ``k`` best rows by ``score`` descending, ties by ``tie`` ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k per task followed by a merge of
    ``k`` rows per task, never a global sort; the rank window then runs over
    those ``k`` rows only.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_top_per(df: DataFrame, group: str, score: str, k: int, tie: str = "cik") -> DataFrame:
    """Top ``k`` per value of ``group``; each window partition is one group's candidates."""
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_companies(rollups: Rollups, directory: DataFrame, start, end, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` named companies with the highest summed score in the range."""
    named = attach_company_names(range_totals(rollups, start, end), directory)
    return rank_top(named, "sum_unique_requests", k).select("rank", "company_name", "cik", "sum_unique_requests")


def select_companies(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows of the selected companies, as a left-semi join."""
    return rows.join(bounded_broadcast(companies.select("cik").distinct()), "cik", "left_semi")


def company_trend(rollups: Rollups, companies: DataFrame, start, end) -> DataFrame:
    """Time-ordered counts of the selected companies at the range's grain."""
    rows = select_companies(rollup_range(rollups, start, end), companies)
    return rows.select("cik", "date_time", "unique_requests").orderBy("cik", "date_time")


def peak_scaled_series(points: DataFrame, selection: DataFrame, group: list | None = None) -> DataFrame:
    """Scale points by one shared peak and gather one time-ordered series per company.

    ``points`` holds ``[*group], cik, date_time, unique_requests``;
    ``selection`` holds ``[*group], cik`` plus display columns. The peak is the
    largest count over all points of the same group (1 when there are none).
    A selected company without points gets an empty series. Points are
    gathered per company first and divided by the peak afterwards, so the
    peak never has to travel with every point through the shuffle.
    """
    group = list(group or [])
    point = F.struct(epoch_millis(F.col("date_time")).alias("epoch_ms"), F.col("unique_requests").alias("n"))
    series = points.groupBy(*group, "cik").agg(
        F.sort_array(F.collect_list(point)).alias("_points"), F.max("unique_requests").alias("_top")
    )
    if group:
        peaks = series.groupBy(*group).agg(F.max("_top").alias("_peak"))
        series = series.join(peaks, group)
        peak = F.col("_peak")
    else:
        series = series.withColumn("_peak", F.coalesce(points.select(F.max("unique_requests")).scalar(), F.lit(1)))
        peak = F.col("_peak")
    scaled = F.transform(
        "_points",
        lambda p: F.struct(
            p["epoch_ms"].alias("epoch_ms"),
            F.try_divide(p["n"].cast("double"), peak.cast("double")).alias("value"),
        ),
    )
    series = series.select(*group, "cik", scaled.alias("data"))
    empty = F.array().cast("array<struct<epoch_ms:bigint,value:double>>")
    out = selection.join(series, [*group, "cik"], "left")
    return out.withColumn("data", F.coalesce(F.col("data"), empty))


def relative_popularity(trend: DataFrame, companies: DataFrame) -> DataFrame:
    """Trends divided by one peak shared by all selected companies, one series each."""
    selection = companies.select("cik", "company_name").distinct()
    return peak_scaled_series(trend, selection).select("cik", "company_name", "data")


def popularity_page(rollups: Rollups, directory: DataFrame, start, end, k: int = DEFAULT_K) -> DataFrame:
    """The range's ranking and its chart in one table: each top company with its points over time.

    ``data`` holds ``epoch_ms, unique_requests, value`` per bucket with requests, in
    time order; ``value`` is scaled so that the largest of all returned points is 1.
    """
    top = top_companies(rollups, directory, start, end, k)
    points = select_companies(rollup_range(rollups, start, end), top).select("cik", epoch_millis(F.col("date_time")).alias("epoch_ms"), "unique_requests")
    series = points.groupBy("cik").agg(F.sort_array(F.collect_list(F.struct("epoch_ms", "unique_requests"))).alias("points"), F.max("unique_requests").alias("most"))
    # The window holds the k companies of the ranking.
    peak = F.max("most").over(Window.partitionBy())
    scaled = F.transform("points", lambda p: F.struct(p["epoch_ms"].alias("epoch_ms"), p["unique_requests"].alias("unique_requests"), (p["unique_requests"] / F.col("peak")).alias("value")))
    return top.join(series.withColumn("peak", peak), "cik").select("rank", "company_name", "cik", "sum_unique_requests", scaled.alias("data"))


def shortlist(rollups: Rollups, directory: DataFrame, start, end, n: int = DEFAULT_SHORTLIST) -> DataFrame:
    """The ``n`` named companies with the highest summed hourly score, whatever the span."""
    rng = TimeRange.of(start, end)
    totals = (
        rollups.hourly.where(rng.contains(F.col("date_time")))
        .groupBy("cik")
        .agg(F.sum("unique_requests").cast("long").alias("sum_unique_requests"))
    )
    return rank_top(attach_company_names(totals, directory), "sum_unique_requests", n)


def company_sketches(rollups: Rollups, companies: DataFrame, start, end) -> DataFrame:
    """Hourly rows of the given companies in the range, in one pass over the rollup."""
    rng = TimeRange.of(start, end)
    rows = rollups.hourly.where(rng.contains(F.col("date_time")))
    return select_companies(rows, companies)


def range_uniques(rollups: Rollups, start, end) -> DataFrame:
    """Distinct visitors per company over the whole range, by merging hourly sketches."""
    rng = TimeRange.of(start, end)
    rows = rollups.hourly.where(rng.contains(F.col("date_time")))
    return _merged(rows)


def _merged(rows: DataFrame, extra: tuple = ()) -> DataFrame:
    agg = rows.groupBy("cik").agg(sketch.union_agg("hll").alias("hll"))
    return agg.select("cik", sketch.estimate("hll").alias("unique_requests"), *(["hll"] if "hll" in extra else []))


def multigrain_cover(rollups: Rollups, start, end) -> DataFrame:
    """Disjoint rollup rows covering exactly the hour labels in ``[start, end]``.

    Whole months come from monthly rows, whole days outside those months from
    daily rows, and the remaining hours from hourly rows. A bucket counts as
    whole when all of its hour labels lie in the range; with the nearest
    alignment day ``D`` holds hour labels ``D-12h`` .. ``D+11h`` and month
    ``M`` holds ``M-12h`` .. ``M'-13h`` where ``M'`` is the next month.
    """
    rng = TimeRange.of(start, end)
    s, e = bound_literal(rng.start), bound_literal(rng.end)
    offset = 12 if rollups.align is Alignment.NEAREST else 0

    def hours(col: Column, n: int) -> Column:
        return plus_hours(col, n)

    def month_whole(m: Column) -> Column:
        next_month = F.add_months(m.cast("date"), 1).cast("timestamp_ntz")
        return (hours(m, -offset) >= s) & (hours(next_month, -offset - 1) <= e)

    def day_whole(d: Column) -> Column:
        return (hours(d, -offset) >= s) & (hours(d, 23 - offset) <= e)

    month_lo = month_from_day(day_from_hour(s, rollups.align))
    month_hi = month_from_day(day_from_hour(e, rollups.align))
    months = rollups.monthly.where(F.col("date_time").between(month_lo, month_hi) & month_whole(F.col("date_time")))

    daily = rollups.daily.where(
        F.col("date_time").between(day_from_hour(s, rollups.align), day_from_hour(e, rollups.align))
    )
    days = daily.where(day_whole(F.col("date_time")) & ~month_whole(month_from_day(F.col("date_time"))))

    hourly = rollups.hourly.where(rng.contains(F.col("date_time")))
    leftover = hourly.where(~day_whole(day_from_hour(F.col("date_time"), rollups.align)))

    cols = ["date_time", "cik", "hll"]
    return (
        months.select(F.lit("monthly").alias("grain"), *cols)
        .unionByName(days.select(F.lit("daily").alias("grain"), *cols))
        .unionByName(leftover.select(F.lit("hourly").alias("grain"), *cols))
    )


def range_uniques_multigrain(rollups: Rollups, start, end) -> DataFrame:
    """``range_uniques`` answered from the fewest rollup rows (months, days, then hours)."""
    return _merged(multigrain_cover(rollups, start, end))


def top_companies_reranked(
    rollups: Rollups, directory: DataFrame, start, end, n: int = DEFAULT_SHORTLIST, k: int = DEFAULT_K
) -> DataFrame:
    """Shortlist by summed hourly score, then rank the shortlist by merged distinct visitors."""
    short = shortlist(rollups, directory, start, end, n).select("cik")
    merged = _merged(company_sketches(rollups, short, start, end))
    return rank_top(merged, "unique_requests", k).select("rank", "cik", "unique_requests")


def top_companies_true_uniques(rollups: Rollups, directory: DataFrame, start, end, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` named companies with the most distinct visitors over the range, no shortlist."""
    named = attach_company_names(range_uniques(rollups, start, end), directory)
    return rank_top(named, "unique_requests", k).select("rank", "company_name", "cik", "unique_requests")


def top_per_period(rows: DataFrame, directory: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every bucket label, the ``k`` named companies with the highest estimate."""
    named = rows.select("date_time", "cik", "unique_requests").join(directory, "cik", "inner")
    ranked = rank_top_per(named, "date_time", "unique_requests", k)
    return ranked.select("date_time", "rank", "company_name", "cik", "unique_requests")


def company_peak_hour(hourly: DataFrame) -> DataFrame:
    """Per company, the hour with the largest estimate (earliest on ties) and its active hours."""
    best = F.min_by(F.col("date_time"), F.struct((-F.col("unique_requests")).alias("u"), F.col("date_time").alias("t")))
    return hourly.groupBy("cik").agg(
        best.alias("peak_hour"),
        F.max("unique_requests").alias("peak_unique_requests"),
        F.count(F.lit(1)).alias("active_hours"),
    )


def audience_overlap(rollups: Rollups, companies: DataFrame, start, end) -> DataFrame:
    """Estimated visitors shared by each pair of the given companies over the range.

    Each company's hourly sketches in the range are merged once; the pairs are
    then formed over that one-row-per-company table, whose size is the
    selection's, and each pair's union is one sketch merge.
    """
    merged = _merged(company_sketches(rollups, companies, start, end), extra=("hll",))
    a = merged.select(F.col("cik").alias("cik_a"), F.col("unique_requests").alias("unique_a"), F.col("hll").alias("hll_a"))
    b = merged.select(F.col("cik").alias("cik_b"), F.col("unique_requests").alias("unique_b"), F.col("hll").alias("hll_b"))
    pairs = a.join(F.broadcast(b), F.col("cik_a") < F.col("cik_b"))
    union = F.hll_sketch_estimate(F.hll_union("hll_a", "hll_b"))
    return pairs.select(
        "cik_a", "cik_b", "unique_a", "unique_b", union.alias("unique_union")
    ).withColumn("shared", F.col("unique_a") + F.col("unique_b") - F.col("unique_union"))
