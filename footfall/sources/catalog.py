"""A folder of landed archive tables.

Reports read four Parquet tables from one folder:

- ``access_log``: the daily log lines, 15 string fields plus ``file_name``;
- ``watchlist``: the watched-companies file as ``(line_no, line)``;
- ``cik_lookup``: the name lookup file as ``(line_no, line BINARY)``;
- ``ui_requests``: query requests submitted through the web form.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.access_log import read_log_table


@dataclass(frozen=True)
class ArchiveTables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def access_log(self) -> DataFrame:
        return read_log_table(self.spark, self.path("access_log"))

    @property
    def watchlist_lines(self) -> DataFrame:
        return self.table("watchlist")

    @property
    def lookup_lines(self) -> DataFrame:
        return self.table("cik_lookup")

    @property
    def ui_requests(self) -> DataFrame:
        return self.table("ui_requests")
