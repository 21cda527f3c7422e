"""Micro-batches that several outputs share.

A stream is read once.  Each micro-batch is written to shared storage, and
every output works on that copy with the DataFrame operators of the batch
reports.  What an output must remember of earlier batches it keeps as a *carry
table*: the last few reports of each vehicle, say, or the sessions still open.

Every output has a checkpoint folder of its own, with its carry tables and a
record of the batches it has finished.  An output that fails doesn't hold up the
others.  After a restart Spark hands over the unfinished batch again; the
outputs that hold it already pass, and the others write it anew from the same
rows and the same carry table, so every batch counts once everywhere.

Folders under a checkpoint: ``source`` (Spark's own), ``batches`` (the copies)
and one for each output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch import runtime


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, without the end-of-feed marker."""

    rows: DataFrame
    number: int
    # The latest arrival among the rows (microseconds since 1970), and whether the feed ends with them.
    latest_us: int | None
    ended: bool
    output_folder: str
    progress: dict[str, Progress]

    def written(self, output: str) -> DataFrame | None:
        """What an output before this one has written for the same batch, if anything."""
        if self.progress[output].last < self.number:
            raise RuntimeError(f"{output} has not finished batch {self.number}")
        spark, folder = self.rows.sparkSession, batch_folder(f"{self.output_folder}/{output}", self.number)
        return spark.read.parquet(folder) if runtime.path_exists(spark, folder) else None


    def written_before(self, output: str, schema: T.StructType) -> DataFrame | None:
        """Everything an output has written for earlier batches, if anything."""
        spark, folder = self.rows.sparkSession, f"{self.output_folder}/{output}"
        if self.number == 0 or not runtime.path_exists(spark, folder):
            return None
        return spark.read.schema(schema).parquet(folder).where(F.col("batch_id") < self.number).select(*schema.fieldNames())


@dataclass(frozen=True)
class Step:
    """What an output makes of a batch.

    ``rows`` are appended to the output (None: it has no rows of its own).
    ``carry`` replaces what was carried so far, or joins it if ``adds``; None
    leaves it as it is.
    """

    rows: DataFrame | None = None
    carry: DataFrame | None = None
    adds: bool = False


# From a batch and the rows carried so far (None at first) to the next step.
Output = Callable[[MicroBatch, DataFrame | None], Step]


def batch_folder(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(number)}"


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything an output holds, from all of its batches."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


@dataclass
class Progress:
    """The finished batches of one output and the carry tables that still count.

    The record is a folder of empty files, one for each finished batch, named
    ``<batch>-<first batch whose carry table counts>``.
    """

    spark: SparkSession
    folder: str
    last: int = -1
    since: int = 0
    made: list[int] = field(default_factory=list)

    def __post_init__(self):
        names = runtime.file_names(self.spark, f"{self.folder}/finished")
        if names:
            self.last, self.since = max(tuple(map(int, name.split("-"))) for name in names)

    def carried(self) -> DataFrame | None:
        tables = [batch_folder(f"{self.folder}/carry", number) for number in range(self.since, self.last + 1)]
        tables = [table for table in tables if runtime.path_exists(self.spark, table)]
        return self.spark.read.parquet(*tables) if tables else None

    def finish(self, number: int, step: Step) -> None:
        """Write the step's carry table, then the record that ends the batch."""
        before = self.since
        if step.carry is not None:
            step.carry.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/carry", number))
            self.made.append(number)
            if not step.adds:
                self.since = number
        runtime.touch(self.spark, f"{self.folder}/finished/{number}-{self.since}")
        self.last = number
        if self.since != before:
            for old in [made for made in self.made if made < self.since]:
                runtime.remove_own_folder(self.spark, batch_folder(f"{self.folder}/carry", old))
                self.made.remove(old)


def run_outputs(
    stream: DataFrame,
    outputs: dict[str, Output],
    output_folder: str,
    checkpoint: str,
    arrival: str,
    marker: Column,
    check: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Run a stream over everything available now into several outputs.

    ``arrival`` names the column with the arrival time and ``marker`` tells the
    end-of-feed row.  An output may read what those before it wrote for the same
    batch.  ``check`` sees a batch before any output and may refuse it.
    """
    spark = stream.sparkSession
    output_folder, checkpoint = output_folder.rstrip("/"), checkpoint.rstrip("/")
    progress = {name: Progress(spark, f"{checkpoint}/{name}") for name in outputs}

    def handle(arrived: DataFrame, number: int) -> None:
        copy = batch_folder(f"{checkpoint}/batches", number)
        arrived.write.mode("overwrite").parquet(copy)
        rows = spark.read.schema(arrived.schema).parquet(copy)
        of_batch = rows.agg(F.max(F.when(~marker, F.unix_micros(arrival))), F.coalesce(F.bool_or(marker), F.lit(False))).first()
        batch = MicroBatch(rows.where(~marker), number, *of_batch, output_folder, progress)
        if check:
            check(batch.rows)
        failures = []
        for name, output in outputs.items():
            if progress[name].last >= number:
                continue
            try:
                step = output(batch, progress[name].carried())
                if step.rows is not None:
                    step.rows.write.mode("overwrite").parquet(batch_folder(f"{output_folder}/{name}", number))
                progress[name].finish(number, step)
            except Exception as error:
                failures.append(error)
        if failures:
            raise failures[0]
        runtime.remove_own_folder(spark, copy)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/source")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_rows(spark: SparkSession, checkpoint: str, output: str) -> DataFrame | None:
    """The carry table of an output as of its last finished batch, also while the stream runs."""
    return Progress(spark, f"{checkpoint.rstrip('/')}/{output}").carried()
