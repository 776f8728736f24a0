"""Maintain each user's recent click history for use in their next scoring request."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickrank.functions.text import log_time
from clickrank.operators.impressions import explode_impressions
from clickrank.plans import batches
from clickrank.shape import HIST_SLOTS
from clickrank.sources import folders
from clickrank.streaming.job import StreamJob, make_batch_sink

USER_BUCKETS = 256

# A click's columns, in sort key order.
_CLICK_COLUMNS = ("micros", "line_no", "pos", "item_id")
_RECENT_CLICKS_SCHEMA = (
    "user_id string, micros long, line_no long, pos int, item_id string, clicks long"
)
# A bucket's recent clicks as one serialised Arrow batch.
_STATE_SCHEMA = "contenders binary"
_HISTORY_SCHEMA = "user_id string, recent_ids array<string>, click_count bigint, last_click_at timestamp_ntz"
_CLICKS_PER_CHUNK = 2**20


class UpsertClickHistories(StreamJob):
    """Tracks each user's recent clicks in keyed state and upserts users with new clicks.

    Clicks are sorted by event time, so late data is ordered correctly. Users are hashed into
    ``buckets``, and a micro-batch updates each affected bucket in one step. State is capped at
    ``slots`` rows per user. Allow one bucket per few thousand users; the bucket count cannot
    change once the stream has started.
    """

    source_table = "behaviors"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        slots: int = HIST_SLOTS,
        buckets: int = USER_BUCKETS,
    ) -> None:
        if min(slots, buckets) < 1:
            raise ValueError(
                f"slots and buckets must be positive, got {slots} and {buckets}"
            )
        super().__init__(spark, output_dir)
        self.slots, self.buckets = slots, buckets
        self._users = self._upsert_table("histories", _HISTORY_SCHEMA, ["user_id"])

    def result(self) -> DataFrame:
        return self._users.read().drop("increment")

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        self._settle_buckets()
        lines = stream.withColumn("clicked_at", log_time(col("shown_at")))
        impressions = explode_impressions(lines, "user_id", "clicked_at", "line_no")
        clicks = impressions.where(col("label") == 1).dropna(
            subset=["user_id", "clicked_at"]
        )
        recent_clicks = clicks.mapInArrow(
            partial(_preaggregate_clicks, slots=self.slots), _RECENT_CLICKS_SCHEMA
        )
        bucket = pmod(xxhash64("user_id"), lit(self.buckets))
        by_bucket = recent_clicks.withColumn("bucket", bucket).groupBy("bucket")
        update_state = partial(
            _update_history_state, self.slots, to_arrow_schema(recent_clicks.schema)
        )
        histories = by_bucket.applyInPandasWithState(
            update_state,
            _HISTORY_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return histories.writeStream.outputMode("update").foreachBatch(
            make_batch_sink(self._users)
        )

    def _settle_buckets(self) -> None:
        """Record the bucket count and reject changes, which would orphan users' existing state."""
        path = self._path("buckets.json")
        folders.create_record(self.spark, path, {"buckets": self.buckets})
        if (
            stored_buckets := folders.read_json_record(self.spark, path)["buckets"]
        ) != self.buckets:
            raise ValueError(
                f"{self.output_dir} has {stored_buckets} buckets, not {self.buckets}"
            )


def _preaggregate_clicks(
    stream: Iterator[pa.RecordBatch], slots: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate clicks before the shuffle to reduce skew from very active users."""
    for batch in batches.rebatch(stream, _CLICKS_PER_CHUNK):
        batch = batch.append_column("micros", batch["clicked_at"].cast(pa.int64()))
        clicks = batch.select(["user_id", *_CLICK_COLUMNS])
        yield _select_recent_clicks(
            clicks.append_column("clicks", pa.repeat(1, len(batch))), slots
        )


def _select_recent_clicks(clicks: pa.RecordBatch, slots: int) -> pa.RecordBatch:
    """Return each user's last ``slots`` clicks, oldest first, with the total count on the latest."""
    clicks = clicks.sort_by(
        [(name, "ascending") for name in ("user_id", *_CLICK_COLUMNS)]
    )
    group_sizes = clicks["user_id"].value_counts().field("counts").to_numpy()
    recency_rank = np.repeat(group_sizes - 1, group_sizes) - batches.element_positions(
        group_sizes
    )
    totals = np.add.reduceat(
        clicks["clicks"].to_numpy(), np.cumsum(group_sizes) - group_sizes
    )
    counts = pa.array(np.repeat(totals, group_sizes) * (recency_rank == 0))
    return (
        clicks.drop_columns("clicks")
        .append_column("clicks", counts)
        .filter(recency_rank < slots)
    )


def _update_history_state(
    slots: int,
    schema: pa.Schema,
    _: tuple,
    arrived: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    recent_clicks = pa.RecordBatch.from_pylist([], schema)
    updated_users = pa.array([], pa.string())
    if state.exists:
        recent_clicks = pa.ipc.read_record_batch(bytes(state.get[0]), schema)
    for pdf in arrived:
        new_clicks = pa.record_batch(
            [pdf[name] for name in schema.names], schema=schema
        )
        recent_clicks = _select_recent_clicks(
            pa.concat_batches([recent_clicks, new_clicks]), slots
        )
        updated_users = pa.concat_arrays(
            [updated_users, new_clicks["user_id"]]
        ).unique()
    state.update((recent_clicks.serialize().to_pybytes(),))
    updated_clicks = recent_clicks.filter(
        pc.is_in(recent_clicks["user_id"], updated_users)
    )
    latest_indices = np.flatnonzero(updated_clicks["clicks"].to_numpy())
    latest_clicks = updated_clicks.take(latest_indices)
    yield pa.record_batch(
        {
            "user_id": latest_clicks["user_id"],
            "recent_ids": batches.nest(
                updated_clicks["item_id"], np.diff(latest_indices, prepend=-1)
            ),
            "click_count": latest_clicks["clicks"],
            "last_click_at": latest_clicks["micros"].cast(pa.timestamp("us")),
        }
    ).to_pandas()
