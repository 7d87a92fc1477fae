"""Drop redelivered reviews from a review stream, remembering each review for 30 days.

A row is passed on unless a row with the same key (user_id, parent_asin,
timestamp; NULL equal to NULL) was passed on less than 30 days of arrival time
before it. Among rows of one key that arrive at the same instant, the one
with the higher rating, then the greater text (NULL lowest), is the one
considered first.

The stream is grouped by a hash bucket of the key, and a bucket's state is the
list of its keys with the arrival times at which they were passed on. One Python
call handles a whole bucket, as a call for every key takes over ten times as
long; ``buckets`` should grow with the number of reviews in 30 days, so that a
bucket holds some thousand keys.

Arrival times travel as epoch microseconds, so no time zone
changes them. A row that lands late, after newer ones, is judged like any other:
it is passed on if its key was not passed on within 30 days before or after it.
An entry is forgotten when the stream has run for 30 days since, which bounds the
state. Spark keeps the state in its checkpointed state store, so a
restart loses and repeats nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewforge.functions.shipping import ship_with_tasks
from reviewforge.sources.tables import REVIEW_RECORDS_SCHEMA

HORIZON_US = 30 * 86_400_000_000
KEY = ["user_id", "parent_asin", "timestamp"]
STATE_SCHEMA = "keys array<string>, passed_us array<bigint>, read_ms array<bigint>"


def _order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows by key and arrival; same arrival: higher rating, then greater text, NULL lowest.

    Rows still tied are ordered by the greater title, asin, verified_purchase
    and helpful_vote (NULL lowest), so the row passed on never depends on
    arrival order inside a batch.
    """
    ranked = pdf.assign(
        _has_text=pdf["text"].notna(),
        _text=pdf["text"].fillna(""),
        _has_title=pdf["title"].notna(),
        _title=pdf["title"].fillna(""),
        _has_asin=pdf["asin"].notna(),
        _asin=pdf["asin"].fillna(""),
        _vp=pdf["verified_purchase"].map({True: 2, False: 1}).fillna(0),
        _hv=pdf["helpful_vote"].fillna(-(2**40)),
    )
    columns = ["_key", "received_at", "rating", "_has_text", "_text", "_has_title", "_title", "_has_asin", "_asin", "_vp", "_hv"]
    return ranked.sort_values(
        columns, ascending=[True, True] + [False] * (len(columns) - 2), na_position="last", kind="stable"
    )


def first_deliveries(passed: dict[str, list[int]], pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows to pass on given the earlier pass times of each key; ``passed`` is updated in place."""
    ordered = _order(pdf)
    keep = []
    for idx, key, arrival in zip(ordered.index, ordered["_key"], ordered["received_at"]):
        times = passed.setdefault(key, [])
        if all(abs(arrival - t) >= HORIZON_US for t in times):
            keep.append(idx)
            times.append(int(arrival))
    return pdf.loc[keep]


def _step(bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    now, horizon_ms = state.getCurrentProcessingTimeMs(), HORIZON_US // 1000
    entries = [e for e in zip(*state.get) if e[2] + horizon_ms > now] if state.exists else []
    if not state.hasTimedOut:
        passed: dict[str, list[int]] = {}
        for key, time, _ in entries:
            passed.setdefault(key, []).append(time)
        # A key's first delivery can be in any of the pieces in which a large bucket arrives.
        rows = first_deliveries(passed, pd.concat(list(batches), ignore_index=True))
        entries += [(key, int(time), now) for key, time in zip(rows["_key"], rows["received_at"])]
        yield rows.drop(columns=["_key", "_bucket", "_read_at"])
    if entries:
        state.update(tuple(list(column) for column in zip(*entries)))
        state.setTimeoutTimestamp(min(e[2] for e in entries) + horizon_ms)
    else:
        state.remove()


def dedup_redeliveries(records: DataFrame, buckets: int = 256) -> DataFrame:
    """Apply the 30-day redelivery filter to a streaming review DataFrame.

    The watermark follows the time at which rows are read, not when they
    landed, so it lets keys expire but makes no row late.
    """
    passed = (
        records.withColumn("_key", F.to_json(F.struct(*KEY)))
        .withColumns(
            {
                "_bucket": F.pmod(F.xxhash64("_key"), F.lit(buckets)).cast("int"),
                "received_at": F.unix_micros("received_at"),
                "_read_at": F.current_timestamp(),
            }
        )
        .withWatermark("_read_at", "1 hour")
        .groupBy("_bucket")
        .applyInPandasWithState(
            _step,
            outputStructType=REVIEW_RECORDS_SCHEMA.replace("received_at timestamp", "received_at bigint"),
            stateStructType=STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return passed.withColumn("received_at", F.timestamp_micros("received_at"))


def run_stream_dedup(
    spark: SparkSession,
    source: str,
    work_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = 256,
) -> str:
    """Pass the review files in ``source`` through the filter into ``work_dir/reviews``; returns that path."""
    from reviewforge.streaming.pipelines import review_records_stream, start_query

    out = os.path.join(work_dir, "reviews")
    stream = dedup_redeliveries(review_records_stream(spark, source, max_files_per_trigger), buckets)
    query = start_query(
        stream.writeStream.format("parquet").option("path", out).outputMode("append"),
        os.path.join(work_dir, "checkpoint"),
        once,
    )
    if once:
        query.awaitTermination()
    return out


ship_with_tasks(__name__)
