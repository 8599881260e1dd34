"""How visitors read: in which sessions, which companies side by side, and when interest rises.

All counts are exact. No step holds one visitor's or one company's requests in one
place: visitors are cut into hours first, and equal visitor-days are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.joins import bounded_broadcast
from footfall.functions.times import bucket_labels, epoch_seconds, plus_days
from footfall.operators.popularity import DEFAULT_K, rank_top_per

SESSION_GAP = 1800
WEEKS_BACK = 4


def without_crawlers(requests: DataFrame) -> DataFrame:
    """Requests whose ``crawler`` field does not read as the number 1."""
    return requests.where(~F.coalesce(F.col("crawler").try_cast("double") == 1, F.lit(False)))


def session_starts(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``ip, hour, starts, earlier``: the sessions that begin in each hour of each visitor, and the one running before.

    A session is a longest run of one visitor's requests with at most ``gap`` seconds
    between neighbours. Only distinct seconds matter, so an hour of the busiest visitor
    is 3,600 numbers at most. The seams between hours need one row per hour.
    """
    at = requests.select("ip", epoch_seconds(F.col("ts")).alias("at"))
    hours = at.groupBy("ip", F.floor(F.col("at") / 3600).alias("hour")).agg(F.sort_array(F.collect_set("at")).alias("times"))
    visitor = Window.partitionBy("ip").orderBy("hour")
    hours = hours.withColumn("before", F.lag(F.element_at("times", -1)).over(visitor))
    previous = lambda i: F.when(i == 0, F.col("before")).otherwise(F.get("times", i - 1))
    starts = F.filter("times", lambda t, i: F.coalesce(t - previous(i) > gap, F.lit(True)))
    hours = hours.select("ip", "hour", starts.alias("starts"))
    earlier = F.last(F.try_element_at("starts", F.lit(-1)), ignorenulls=True).over(visitor.rowsBetween(Window.unboundedPreceding, -1))
    return hours.withColumn("earlier", earlier)


def reading_sessions(requests: DataFrame, watchlist: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Per watched company: its sessions, how deep they go, its visitors, and how many of them came back.

    ``requests(ip, ts, company, accession)`` has those of every company, since any
    request keeps a session going.
    """
    keys = bounded_broadcast(watchlist.select("cik").distinct())
    at = epoch_seconds(F.col("ts"))
    read = requests.join(keys, requests["company"] == keys["cik"]).select("ip", "cik", "accession", at.alias("at"), F.floor(at / 3600).alias("hour")).distinct()
    begun = F.array_max(F.filter("starts", lambda s: s <= F.col("at")))
    documents = read.join(session_starts(requests, gap), ["ip", "hour"]).select("ip", "cik", "accession", F.coalesce(begun, "earlier").alias("session")).distinct()
    sessions = documents.groupBy("ip", "cik", "session").agg(F.count("*").alias("documents"))
    visitors = sessions.groupBy("ip", "cik").agg(F.count("*").alias("sessions"), F.count_if(F.col("documents") == 1).alias("single"), F.sum("documents").alias("documents"))
    return visitors.groupBy("cik").agg(
        F.sum("sessions").alias("sessions"), F.sum("single").alias("single_document_sessions"), (F.sum("documents") / F.sum("sessions")).alias("documents_per_session"),
        F.count("*").alias("visitors"), F.count_if(F.col("sessions") > 1).alias("returning_visitors"),
    )


def search_peers(watched: DataFrame, directory: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each company, the ``k`` others that most visitors read on the same day as it.

    The counts are a product of the sparse matrix of visitor-days and companies with
    itself. Visitor-days with the same companies are merged first, and each merged row
    is taken apart by company before the product, so one visitor who reads everything
    is spread over all tasks.
    """
    day = bucket_labels(F.col("ts"))["day"]
    read = watched.select("ip", day.alias("day"), F.col("company").alias("cik")).groupBy("ip", "day").agg(F.sort_array(F.collect_set("cik")).alias("companies"))
    alike = read.groupBy("companies").agg(F.count("*").alias("n"))
    apart = alike.select("n", F.posexplode("companies").alias("at", "cik"), "companies")
    days = apart.groupBy("cik").agg(F.sum("n").alias("days"))
    # A company is paired with those behind it, which halves the work.
    behind = apart.select("n", "cik", F.slice("companies", F.col("at") + 2, F.size("companies")).alias("behind")).where(F.size("behind") > 0)
    pairs = behind.repartition("cik", "behind").select("n", "cik", F.explode("behind").alias("peer_cik")).groupBy("cik", "peer_cik").agg(F.sum("n").alias("shared_days"))
    both = pairs.select("shared_days", F.inline(F.array(F.struct("cik", "peer_cik"), F.struct(F.col("peer_cik").alias("cik"), F.col("cik").alias("peer_cik")))))
    ranked = rank_top_per(both, "cik", "shared_days", k, tie="peer_cik")
    names = directory.select(F.col("cik").alias("peer_cik"), F.col("company_name").alias("peer_name"))
    named = ranked.join(days, "cik").join(names, "peer_cik", "left")
    return named.select("cik", "rank", "peer_cik", "peer_name", "shared_days", (F.col("shared_days") / F.col("days")).alias("share"))


def interest_surges(requests: DataFrame, watched: DataFrame, directory: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every day, the ``k`` named companies whose distinct visitors rose most above their usual level.

    The usual level is the mean of the same weekday's levels in the four weeks before,
    days without requests counting as 0. Each day's level is sent on to the days that
    compare with it, so quiet days need no rows. ``requests`` tell when the log begins;
    days without four weeks before them are left out.
    """
    day = bucket_labels(F.col("ts"))["day"]
    levels = watched.groupBy(day.alias("date_time"), F.col("company").alias("cik")).agg(F.count_distinct("ip").alias("unique_requests"))
    later = F.explode(F.array(*(plus_days(F.col("date_time"), 7 * week) for week in range(1, WEEKS_BACK + 1))))
    usual = levels.select(later.alias("date_time"), "cik", "unique_requests").groupBy("date_time", "cik").agg((F.sum("unique_requests") / WEEKS_BACK).alias("baseline"))
    first = requests.select(F.min(day).alias("first_day"))
    compared = levels.join(usual, ["date_time", "cik"], "left").withColumn("baseline", F.coalesce("baseline", F.lit(0.0)))
    compared = compared.join(F.broadcast(first), F.col("date_time") >= plus_days(F.col("first_day"), 7 * WEEKS_BACK))
    scored = compared.withColumn("score", (F.col("unique_requests") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)).where("score > 0")
    ranked = rank_top_per(scored.join(directory, "cik"), "date_time", "score", k)
    return ranked.select("date_time", "rank", "company_name", "cik", "unique_requests", "baseline", "score")
