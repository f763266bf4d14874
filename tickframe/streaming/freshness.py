"""How fresh each ticker's features are after every delivered file, kept up to date as files stream in.

A ticker's state is the sorted list of row dates it has been quoted for, four
bytes a session, so nothing delivered earlier is read again. Each file of a
micro-batch then tells which dates it added or replaced, and how many earlier
rows' features that changes: a feature looks at FEATURE_ROWS rows.

Spark stores the states with the stream's checkpoint and hands each batch's
output over exactly once, so a stream may stop and restart between any two
files. Files must arrive in order of their dates, as far as they come in
different batches; within a batch they are put in order here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickframe.functions import file_date, row_date
from tickframe.operators.returns import ROLLING
from tickframe.session import ship_package

# The longest window of returns, and the row before it whose close the first return needs.
FEATURE_ROWS = max(rows for _, rows in ROLLING.values()) + 1
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_SCHEMA = "source_file string, ticker string, latest_day int, revised_rows bigint"


def add_dates(known: np.ndarray, delivered: np.ndarray) -> tuple[np.ndarray, int]:
    """(all dates, revised): `known` with `delivered`, and how many known rows have a delivered one among their last FEATURE_ROWS.

    Both are sorted day numbers without repeats.
    """
    dates = np.union1d(known, delivered)
    at = np.searchsorted(dates, delivered)
    edges = np.zeros(len(dates) + 1, np.int64)
    edges[at] += 1
    np.add.at(edges, np.minimum(at + FEATURE_ROWS, len(dates)), -1)
    reached = dates[np.cumsum(edges[:-1]) > 0]
    return dates, len(np.intersect1d(reached, known, assume_unique=True))


def add_files(known: np.ndarray, days: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all dates, latest date after each file, rows it revised): `add_dates` for files one after the other.

    File i delivers days[starts[i] : starts[i + 1]], sorted without repeats. Files that only go on after
    all known dates revise nothing and are appended together; of the others, only the rows that their
    dates can reach are looked at. So the work follows what was delivered, not the length of the history.
    """
    ends = np.append(starts[1:], len(days))
    latest = np.maximum.accumulate(np.concatenate([known[-1:], days[ends - 1]]))[-len(starts) :]
    before = np.concatenate([known[-1:] if len(known) else days[:1] - 1, latest[:-1]])
    revised = np.zeros(len(starts), np.int64)
    dates, size, taken = np.concatenate([known, np.zeros_like(days)]), len(known), 0
    for i in [*np.flatnonzero(days[starts] <= before), len(starts)]:
        upto = starts[i] if i < len(starts) else len(days)
        dates[size : size + upto - taken] = days[taken:upto]
        size += upto - taken
        if i < len(starts):
            taken = ends[i]
            delivered = days[upto:taken]
            low = np.searchsorted(dates[:size], delivered[0])
            high = min(size, np.searchsorted(dates[:size], delivered[-1], "right") + FEATURE_ROWS)
            part, revised[i] = add_dates(dates[low:high], delivered)
            grown = low + len(part) + size - high
            dates[low + len(part) : grown] = dates[high:size].copy()
            dates[low : low + len(part)] = part
            size = grown
    return dates[:size], latest, revised


class DeliveredDates(StatefulProcessor):
    """One ticker's delivered row dates; gives a row for each file of a batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "days binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = ["file_day", "source_file", "day"]
        found = pd.concat([frame[columns].drop_duplicates() for frame in rows]).drop_duplicates().sort_values(columns, ignore_index=True)
        starts = np.flatnonzero(~found.duplicated(["file_day", "source_file"]))
        known = np.frombuffer(self.days.get()[0], np.int32) if self.days.exists() else np.zeros(0, np.int32)
        known, latest, revised = add_files(known, found["day"].to_numpy(np.int32), starts)
        self.days.update((known.tobytes(),))
        files = found["source_file"].to_numpy()[starts]
        yield pd.DataFrame({"source_file": files, "ticker": key[0], "latest_day": latest, "revised_rows": revised})

    def close(self) -> None:
        pass


def feature_freshness(quotes: DataFrame) -> DataFrame:
    """(source_file, ticker, latest_date, revised_rows) for every file and ticker of the stream `quotes`.

    latest_date is the ticker's greatest row date so far; revised_rows counts
    its earlier row dates whose features the file changed, 0 when it only adds
    later ones. Rows without a ticker or a readable row date don't count, nor
    do files without a date in their name. A ticker gets no row for files that
    lack it. All rows of a file must come in one batch.
    """
    rows = quotes.select(
        "ticker",
        "source_file",
        F.unix_date(file_date("source_file")).alias("file_day"),
        F.unix_date(row_date("date")).alias("day"),
    ).dropna()
    fresh = rows.groupBy("ticker").transformWithStateInPandas(DeliveredDates(), _SCHEMA, "Append", "None")
    latest = F.date_from_unix_date("latest_day").alias("latest_date")
    return fresh.select("source_file", "ticker", latest, "revised_rows")


def start_freshness_stream(quotes: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Starts writing `feature_freshness` of the stream `quotes` as Parquet under `root`.

    With `available_now` the query processes the files present and stops.
    Restarting it with the same `root` goes on where it stopped.
    """
    spark = quotes.sparkSession
    ship_package(spark)
    # The default store cannot hold this kind of state; a running query keeps the store it started with.
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    try:
        writer = feature_freshness(quotes).writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoints/freshness")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(f"{root}/freshness")
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def read_freshness(spark: SparkSession, root: str) -> DataFrame:
    """What the stream has written under `root` so far."""
    return spark.read.parquet(f"{root}/freshness")
