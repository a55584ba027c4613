"""Shared streaming infrastructure: a landing folder source and an exactly-once warehouse sink.

A *delivery* is a data folder directly inside the landing folder, such as ``landing/0042/order_records.parquet``.
It must be staged elsewhere and moved in atomically.

Streams do not use Spark's state store. State is kept in warehouse tables, and each micro-batch reads only the
folders that may contain its keys.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.schemas import SCHEMAS
from orderloom.scratch import materialize, scratch_scope
from orderloom.sources.files import Folder, table_path
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Deliveries:
    """A stream of deliveries from ``landing`` into ``warehouse``.

    By default, the stream processes all available data and stops. Set ``every`` to a trigger interval such as
    ``"5 minutes"`` to keep it running. In both modes it resumes from its checkpoint.
    """

    landing: str
    warehouse: Warehouse
    every: str | None = None

    def read(self, *tables: str) -> list[DataFrame]:
        """Return a streaming DataFrame for each of ``tables``, with its declared schema.

        All share one file source. Separate sources would list the folder at different times, and could put
        a delivery's pages in one micro-batch and its records in the next.
        """
        fields = {field.name: field for table in tables for field in SCHEMAS[table]}
        reader = self.warehouse.spark.readStream.schema(
            StructType(list(fields.values()))
        )
        stream_df = reader.parquet(
            table_path(f"{self.landing}/*", "{" + ",".join(tables) + "}")
        )
        if len(tables) == 1:
            return [stream_df]
        stream_df = stream_df.withColumn("_file", F.col("_metadata.file_path"))
        return [
            stream_df.filter(F.col("_file").contains(f"/{table}.parquet")).select(
                SCHEMAS[table].names
            )
            for table in tables
        ]

    def publish(
        self, name: str, process_batch: Callable[..., object], *feeds: DataFrame
    ) -> StreamingQuery:
        """Start the stream ``name``, calling ``process_batch`` in one transaction per micro-batch.

        ``process_batch`` receives the transaction, followed by a DataFrame of new rows for each feed.

        The batch ID and query ID are committed atomically with the tables, so a batch that Spark replays after a
        restart is detected and skipped. A query that has lost its checkpoint fails, because its batch IDs restart
        from zero.
        """
        feed_tags = [f"feed_{index}" for index in range(len(feeds))]
        tagged_feeds = [
            feed.select(F.lit(tag).alias("slot"), F.struct("*").alias(tag))
            for tag, feed in zip(feed_tags, feeds)
        ]
        checkpoint_folder = Folder(
            self.warehouse.spark, f"{self.warehouse.root}/_streams/{name}"
        )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress = self.warehouse.current().progress
            query_id = json.loads(checkpoint_folder.read_text("metadata"))["id"]
            if batch_id < progress.get(name, -1) or query_id != progress.get(
                f"{name}/query", query_id
            ):
                raise RuntimeError(
                    f"The stream {name} has lost its saved progress and would skip new deliveries."
                )
            if batch_id == progress.get(name):
                return
            with scratch_scope(), self.warehouse.publication() as txn:
                materialized_df = materialize(batch_df, self.warehouse.spark)
                process_batch(
                    txn,
                    *(
                        materialized_df.filter(F.col("slot") == tag).select(f"{tag}.*")
                        for tag in feed_tags
                    ),
                )
                txn.progress |= {name: batch_id, f"{name}/query": query_id}

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_folder.location)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
