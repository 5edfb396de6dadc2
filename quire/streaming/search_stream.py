"""Answering search requests as they arrive on a stream.

The notes are fixed for the run: their index is built and written once
below the output folder, and every micro-batch ranks its requests against
the stored postings (only the buckets of its terms are read) with the batch
search of :mod:`quire.operators.search`. A redelivered request is
dropped by ``dropDuplicates('query_id')`` (its key stays in the
checkpointed state), and each batch writes its answers to its own
``batch_id=N`` folder in overwrite mode, so a replayed batch rewrites the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quire.operators.index import build_index, load_index
from quire.operators.search import parse_requests, ranked_pages
from quire.sources.tables import SEARCH_LOG

ANSWER_SCHEMA = "query_id long, place int, path string, title string, rank double, batch_id long"


def read_request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEARCH_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


class SearchResponder:
    """Ranks each streamed 'search' request once against a fixed notes snapshot."""

    def __init__(self, spark: SparkSession, notes: DataFrame, out_dir: str, checkpoint: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.checkpoint = checkpoint
        notes.select("path", "shelf", "title", "content").write.mode("overwrite").parquet(f"{self.out_dir}/notes")
        self.notes = spark.read.parquet(f"{self.out_dir}/notes")
        build_index(self.notes).write(f"{self.out_dir}/index")
        self.index = load_index(spark, f"{self.out_dir}/index")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        req = parse_requests(batch, ("search",))
        pages = ranked_pages(req, self.index)
        out = pages.join(self.notes.select("path", "title"), "path").select(
            "query_id", "place", "path", "title", "rank"
        )
        out.write.mode("overwrite").parquet(f"{self.out_dir}/answers/batch_id={batch_id}")

    def start(self, requests: DataFrame) -> StreamingQuery:
        return (
            requests.dropDuplicates(["query_id"])
            .writeStream.outputMode("append")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply)
            .trigger(availableNow=True)
            .start()
        )

    def answers(self) -> DataFrame:
        path = f"{self.out_dir}/answers"
        return self.spark.read.schema(ANSWER_SCHEMA).parquet(path).drop("batch_id")
