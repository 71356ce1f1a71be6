"""Exactly-once micro-batch sinks and helpers for running streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termsieve.plans.scratch import materialize
from termsieve.sources.outputs import TransactionalTableStore

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every id.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    # Streaming dropDuplicates has no map-side combine, so a retry storm would otherwise land on a single task.
    return events.mapInArrow(deduplicate_arrow_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def deduplicate_events_by_aggregation(events: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_events` without a Python UDF, for narrow rows and an update-mode sink.

    Partial aggregation merges duplicates before the shuffle. An event is new if it appears in only one micro-batch.
    """
    timestamped_df = events.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*events.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. Readers see only committed micro-batches."""
    return _checkpointed_writer(df, path).format("parquet").option("path", path)


def for_each_batch(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, TransactionalTableStore, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` for each micro-batch, unless the store's ``batch_id`` note marks it as committed."""
    version = 0

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal version
        store = TransactionalTableStore(batch_df.sparkSession, path, since=version)
        if batch_id > store.notes.get("batch_id", -1):
            process_batch(batch_df, store, batch_id)
        else:
            # Consume the replayed batch anyway: Spark saves streaming state only for rows that are read.
            batch_df.write.format("noop").mode("append").save()
        version = store.version

    return _checkpointed_writer(df, path).foreachBatch(process_batch_once)


def maintain_running_totals(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    views: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataStreamWriter:
    """Add each micro-batch's counts to the ``totals`` table and refresh the tables derived from it."""

    def update_totals(
        batch_df: DataFrame, store: TransactionalTableStore, batch_id: int
    ) -> None:
        totals = aggregate_batch(batch_df)
        if "totals" in store:
            sum_exprs = [
                F.sum(name).alias(name) for name in totals.columns if name not in keys
            ]
            totals = (
                totals.unionByName(store.read("totals")).groupBy(*keys).agg(*sum_exprs)
            )
        totals = materialize(totals)
        derived_tables = {
            name: build_view(totals) for name, build_view in (views or {}).items()
        }
        store.commit(
            replace={"totals": totals, **derived_tables}, notes={"batch_id": batch_id}
        )

    return for_each_batch(df, path, update_totals)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, keeping state off-heap in RocksDB unless the session configures a provider."""
    if spark.conf.get(_STATE_STORE_PROVIDER_CONF, None) is not None:
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_CONF)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def _checkpointed_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{path}/_progress")
