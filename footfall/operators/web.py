"""Answers to the web form: ranges typed by users, ticked companies, rankings and charts.

Each submitted request carries a range ``YYYY-MM-DD HH:MM - YYYY-MM-DD HH:MM``
(both ends inclusive) and the companies ticked on the page. Malformed or
reversed ranges are marked invalid and answered with nothing, without failing
the batch.

Trend charts join requests and rollup rows on blocks of time: each request's
range is split into months for the daily grain and days for the hourly grain,
an equi-join on ``(grain, block, cik)``.

Rankings need the score of every company in every range, far more rows than
either table has. They are never written: running totals per company turn each
score into one subtraction inside a task, and only the best of a range leave it.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.joins import bounded_broadcast
from footfall.functions.keys import strip_ws
from footfall.functions.times import SECONDS_PER_DAY, epoch_seconds, midnight, month_from_day, plus_days, plus_hours
from footfall.operators.popularity import DAILY_AFTER, DEFAULT_K, peak_scaled_series, rank_top_per
from footfall.operators.rollups import Rollups

RANGE_TEXT = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}) - (\d{4}-\d{2}-\d{2} \d{2}:\d{2})$"
# A ticked company as a tuple printer writes it: ('0001234567', 3, 'NAME'),
# the name in double quotes when it holds an apostrophe.
CHECK_ENTRY = r"""^\(\s*'(\d{10})'\s*,\s*(\d+)\s*,\s*(['"])(.*)\3\s*\)$"""

# Seconds between the labels of a grain, and how many companies one task scores at once.
LABEL_SECONDS = {"hourly": 3600, "daily": SECONDS_PER_DAY}
COMPANIES_AT_ONCE = {"hourly": 32_768, "daily": 4_096}
# Running totals count rows in their low bits, which tells a score of 0 from no rows at all.
ROW_BITS = 20


def parse_ui_requests(requests: DataFrame, daily_after=DAILY_AFTER) -> DataFrame:
    """Range bounds, validity and grain of every submitted request."""
    text = strip_ws(F.col("date_time_range"))
    well_formed = F.coalesce(text.rlike(RANGE_TEXT), F.lit(False))
    start = F.regexp_extract(text, RANGE_TEXT, 1).try_cast("timestamp_ntz")
    end = F.regexp_extract(text, RANGE_TEXT, 2).try_cast("timestamp_ntz")
    parsed = requests.select(
        "request_id",
        F.when(well_formed, start).alias("_s"),
        F.when(well_formed, end).alias("_e"),
        F.size("check").cast("int").alias("n_checked"),
    )
    both = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    span = epoch_seconds(F.col("_e")) - epoch_seconds(F.col("_s"))
    valid = both & (F.col("_e") >= F.col("_s"))
    return parsed.select(
        "request_id",
        F.when(both, F.col("_s")).alias("range_start"),
        F.when(both, F.col("_e")).alias("range_end"),
        valid.alias("valid"),
        F.when(valid, F.when(span > int(daily_after.total_seconds()), "daily").otherwise("hourly")).alias("grain"),
        "n_checked",
    )


def checked_companies(requests: DataFrame) -> DataFrame:
    """One row per ticked company: ``request_id, position, cik, company_name``."""
    entries = requests.select("request_id", F.explode("check").alias("entry"))
    e = strip_ws(F.col("entry"))
    return entries.where(e.rlike(CHECK_ENTRY)).select(
        "request_id",
        F.regexp_extract(e, CHECK_ENTRY, 2).cast("int").alias("position"),
        F.regexp_extract(e, CHECK_ENTRY, 1).alias("cik"),
        F.regexp_extract(e, CHECK_ENTRY, 4).alias("company_name"),
    )


def _block_of(grain: Column, label: Column) -> Column:
    """Block holding a label: its month for daily rows, its calendar day for hourly rows."""
    return F.when(grain == "daily", month_from_day(label)).otherwise(midnight(label))


def _block_last(grain: Column, block: Column) -> Column:
    """Last possible label of a block."""
    next_month = F.add_months(block.cast("date"), 1).cast("timestamp_ntz")
    return F.when(grain == "daily", plus_days(next_month, -1)).otherwise(plus_hours(block, 23))


def _stacked_rows(rollups: Rollups, grains=("hourly", "daily")) -> DataFrame:
    parts = [rollups.grain(g).select(F.lit(g).alias("grain"), "date_time", "cik", "unique_requests") for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("block", _block_of(F.col("grain"), F.col("date_time")))


def request_blocks(parsed: DataFrame) -> DataFrame:
    """Blocks spanned by each valid request, each marked whole or edge."""
    valid = parsed.where(F.col("valid"))
    g = F.col("grain")
    first = _block_of(g, F.col("range_start")).cast("date")
    last = _block_of(g, F.col("range_end")).cast("date")
    months = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    count = F.when(g == "daily", months).otherwise(F.datediff(last, first))
    blocks = valid.select(
        "request_id", "grain", "range_start", "range_end", first.alias("_first"),
        F.explode(F.sequence(F.lit(0), count)).alias("_i"),
    )
    block = F.when(g == "daily", F.add_months("_first", F.col("_i"))).otherwise(F.date_add("_first", F.col("_i")))
    blocks = blocks.withColumn("block", block.cast("timestamp_ntz"))
    whole = (F.col("block") >= F.col("range_start")) & (_block_last(g, F.col("block")) <= F.col("range_end"))
    return blocks.select("request_id", "grain", "range_start", "range_end", "block", whole.alias("whole"))


def scored_ranges(ranges: pa.Table, rows: pa.Table, k: int | None = None) -> pa.Table:
    """Summed scores ``(range, cik, sum_unique_requests)`` of the companies in ``rows``, or the ``k`` best of each range.

    Companies are taken in the order of their keys, so a later one only
    displaces another with a higher score.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    ciks = rows["cik"].combine_chunks().dictionary_encode()
    if isinstance(ciks, pa.ChunkedArray):
        ciks = ciks.combine_chunks()
    names = ciks.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(names)
    if len(ranges) and len(rows):
        label = rows["label"].to_numpy()
        start = label.min()
        totals = np.zeros((label.max() - start + 2, len(names)), np.int64)
        np.add.at(totals, (label - start + 1, np.argsort(order)[ciks.indices.to_numpy()]), (rows["unique_requests"].to_numpy() << ROW_BITS) + 1)
        np.cumsum(totals, axis=0, out=totals)
        bounds = ranges["range"].combine_chunks()
        before, upto = (np.clip(bounds.field(name).to_numpy() - start + more, 0, len(totals) - 1) for name, more in (("first", 0), ("last", 1)))
        for at in range(0, len(ranges), 256):
            found.append(_best_columns(totals, before[at:at + 256], upto[at:at + 256], k))
            found[-1][0][:] += at
    row, column, score = (np.concatenate(part) for part in zip(*found))
    return pa.table({
        "range": ranges["range"].take(pa.array(row)), "cik": pa.array(names[order[column]], pa.string()), "sum_unique_requests": pa.array(score),
    })


def _best_columns(totals: np.ndarray, before: np.ndarray, upto: np.ndarray, k: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Range, column and score of what the totals gained from ``before`` to ``upto``, for the ``k`` best columns of each range."""
    row = column = score = np.zeros(0, np.int64)
    need = np.ones(len(before), np.int64)
    done, width = 0, 64
    while done < totals.shape[1]:
        gained = totals[upto, done:done + width] - totals[before, done:done + width]
        new_row, new_column = np.nonzero(gained >= need[:, None])
        row, column, score = np.concatenate([row, new_row]), np.concatenate([column, new_column + done]), np.concatenate([score, gained[new_row, new_column] >> ROW_BITS])
        if k is not None:
            order = np.lexsort((column, -score, row))
            row, column, score = row[order], column[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            last = rank == k - 1
            need[row[last]] = (score[last] + 1) << ROW_BITS
            row, column, score = row[rank < k], column[rank < k], score[rank < k]
        done, width = done + width, min(2 * width, 4096)
    return row, column, score


def range_scores(rollups: Rollups, parsed: DataFrame, k: int | None = None, daily_after=DAILY_AFTER) -> DataFrame:
    """Summed score per (valid request, company) at each request's own grain; with ``k``, of its ``k`` best companies.

    Requests for the same labels are scored once. Hourly ranges are at most
    ``daily_after`` long, so the rows of two such periods hold all that start
    in the first; daily ranges see the rows of the whole log. A large number of
    companies is dealt over several tasks.
    """
    companies = rollups.hourly.select("cik").union(rollups.daily.select("cik")).distinct().count()
    period = -(-int(daily_after.total_seconds()) // LABEL_SECONDS["hourly"])
    of_grain = lambda values: F.when(F.col("grain") == "daily", values["daily"]).otherwise(values["hourly"])
    slices = of_grain({grain: -(-companies // most) or 1 for grain, most in COMPANIES_AT_ONCE.items()})
    seconds = of_grain(LABEL_SECONDS)
    window = lambda label: F.when(F.col("grain") == "daily", 0).otherwise(F.floor(label / period))

    first, last = F.ceil(epoch_seconds(F.col("range_start")) / seconds), F.floor(epoch_seconds(F.col("range_end")) / seconds)
    wanted = parsed.where("valid").select("request_id", F.struct("grain", first.alias("first"), last.alias("last")).alias("range"))
    ranges = wanted.select("range", "range.grain").distinct().select(
        "range", "grain", window(F.col("range.first")).alias("window"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")
    )
    rows = _stacked_rows(rollups).withColumn("label", F.floor(epoch_seconds(F.col("date_time")) / seconds))
    here = window(F.col("label"))
    rows = rows.select(
        "grain", "cik", "label", "unique_requests", F.pmod(F.hash("cik"), slices).alias("slice"),
        F.explode(F.when(F.col("grain") == "daily", F.array(here)).otherwise(F.array(here - 1, here))).alias("window"),
    )
    keys = ["grain", "window", "slice"]
    scores = ranges.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda some, of: scored_ranges(some, of, k),
        "range STRUCT<grain: STRING, first: BIGINT, last: BIGINT>, cik STRING, sum_unique_requests BIGINT",
    )
    if k is not None:
        scores = rank_top_per(scores, "range", "sum_unique_requests", k)
    return wanted.join(scores, "range").select("request_id", "cik", "sum_unique_requests")


def web_top_companies(rollups: Rollups, ui_requests: DataFrame, directory: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most popular named companies of every valid request's range."""
    named = bounded_broadcast(rollups.hourly.select("cik").distinct().join(directory, "cik").select("cik", "company_name"))
    of_named = replace(rollups, **{grain: rollups.grain(grain).join(named, "cik", "left_semi") for grain in LABEL_SECONDS})
    scores = range_scores(of_named, parse_ui_requests(ui_requests), k).join(named, "cik")
    ranked = rank_top_per(scores, "request_id", "sum_unique_requests", k)
    return ranked.select("request_id", "rank", "company_name", "cik", "sum_unique_requests")


def web_trend_series(rollups: Rollups, ui_requests: DataFrame) -> DataFrame:
    """Each ticked company's series over its request's range, scaled by the request's peak."""
    parsed = parse_ui_requests(ui_requests)
    ticked = checked_companies(ui_requests).join(parsed.where("valid"), "request_id").select(
        "request_id", "cik", "company_name", "grain", "range_start", "range_end"
    )
    blocks = request_blocks(parsed).select("request_id", "grain", "block")
    wanted = ticked.select("request_id", "cik", "grain", "range_start", "range_end").distinct().join(
        blocks, ["request_id", "grain"]
    )
    rows = _stacked_rows(rollups)
    points = (
        wanted.join(rows, ["grain", "block", "cik"])
        .where(F.col("date_time").between(F.col("range_start"), F.col("range_end")))
        .select("request_id", "cik", "date_time", "unique_requests")
    )
    selection = ticked.select("request_id", "cik", "company_name").dropDuplicates(["request_id", "cik"])
    return peak_scaled_series(points, selection, group=["request_id"]).select(
        "request_id", "cik", "company_name", "data"
    )
