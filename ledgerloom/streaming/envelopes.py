"""Stream blocks and publish each one exactly once as a complete JSON message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.ingest import documents
from ledgerloom.ingest.forms import encode_json_lines, write_json_lines
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import bucket_by_number
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.feed import (
    arrivals,
    read_blocks_from_files,
    get_file_height_ranges,
)
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import BLOCK_FEED, empty_dataframe
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)

_HEIGHT_SCHEMA = "height BIGINT"


class EnvelopePublisher:
    """Writes JSON Lines to `folder`: one line per block in `batch-N/envelopes`, bridge messages in `batch-N/messages`.

    Each micro-batch is written to a staging directory, validated by decoding it, and committed with a single rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chain_id: int = 0,
        namespace: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._chain_id = chain_id
        self._namespace = namespace
        self._files = FileSystemClient(spark)
        self._published = KeyedTable(
            spark,
            f"{self._folder}/_heights",
            _HEIGHT_SCHEMA,
            ("height",),
            bucket_by_number("height"),
        )

    def follow(
        self, source: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start publishing blocks from `source`, tolerating out-of-order arrival, gaps and duplicates."""
        writer = arrivals(
            BLOCK_FEED.stream(self._spark, source, trigger.limits)
        ).writeStream.foreachBatch(self._update)
        return start(self._spark, writer, checkpoint_path(self._folder), trigger)

    def read(self, dataset: str = "envelopes") -> DataFrame:
        """Return the `payload` of every published record in `dataset`, either `envelopes` or `messages`."""
        if not self._files.names(self._folder, "batch-*"):
            return empty_dataframe(self._spark, "payload STRING")
        return self._spark.read.text(f"{self._folder}/batch-*/{dataset}").toDF(
            "payload"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch's new blocks. On replay, if its directory already exists, only upsert its heights."""
        if not (files := get_file_height_ranges(batch_df)):
            return
        batch_dir = f"{self._folder}/batch-{batch_id:010d}"
        if not self._files.exists(batch_dir):
            blocks = read_blocks_from_files(self._spark, files)
            published_heights = measure(
                self._published.matching(measure(blocks.select("height")))
            )
            self._publish(
                lookup_join(blocks, published_heights, ["height"], "left_anti"),
                batch_dir,
            )
        self._published.upsert(
            self._spark.read.schema(_HEIGHT_SCHEMA).parquet(f"{batch_dir}/heights")
        )

    def _publish(self, blocks: DataFrame, batch_dir: str) -> None:
        datasets = {
            "envelopes": (
                documents.envelopes(blocks, self._chain_id, self._namespace),
                documents.ENVELOPE_CODEC,
            ),
            "messages": (documents.messages(blocks), documents.MESSAGE_CODEC),
        }
        with self._files.temporary_folder(self._folder, "_staging") as staging_dir:

            def write_dataset(dataset: str) -> None:
                df, codec = datasets[dataset]
                write_json_lines(
                    checkpoint(encode_json_lines(df, codec)),
                    codec,
                    f"{staging_dir}/batch/{dataset}",
                )

            run_in_parallel(self._spark, write_dataset, datasets)
            blocks.select("height").write.parquet(f"{staging_dir}/batch/heights")
            self._files.move_folder(f"{staging_dir}/batch", batch_dir)
