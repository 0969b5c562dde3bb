"""State for iterative jobs, written to storage after each iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.functions.columns import alias_columns
from ledgerloom.plans.broadcast import SizedDataFrame, size_metrics
from ledgerloom.plans.lineage import get_checkpoint_dir
from ledgerloom.sources.files import FileSystemClient, TemporaryFolder


class IterationTable:
    """A Parquet table in the checkpoint directory that is replaced on each iteration.

    A checkpoint would carry its plan's size estimate into the next iteration, where a self-join squares it,
    until planning takes longer than execution. Reading back from Parquet resets the estimate to the actual size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._current: TemporaryFolder | None = None

    def replace(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, object]]:
        """Write `rows` and compute aggregate metrics over them, then delete the previous call's data."""
        observation = Observation()
        temp_dir = self._files.temporary_folder(get_checkpoint_dir(self._spark), "pass")
        rows.observe(observation, *alias_columns(**measures)).write.parquet(
            temp_dir.path, mode="append"
        )
        if self._current is not None:
            self._current.remove()
        self._current = temp_dir
        return (
            self._spark.read.schema(rows.schema).parquet(temp_dir.path),
            observation.get,
        )

    def replace_measured(self, rows: DataFrame) -> SizedDataFrame:
        """Call `replace` and return the result with the size metrics used for broadcast decisions."""
        written_df, metrics = self.replace(rows, **size_metrics(rows))
        return SizedDataFrame(written_df, **metrics)
