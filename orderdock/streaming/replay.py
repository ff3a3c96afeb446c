"""Read file streams and replay a recorded table through a consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderdock.operators.skew import is_underpartitioned
from orderdock.sources.files import Folder
from orderdock.sources.scratch import scratch_folder
from orderdock.streaming.consumer import Consumer

REPLAY_BATCHES = 3

# Default limit on a micro-batch's input size, per shuffle partition of the session.
BATCH_BYTES_PER_PARTITION = 128 * 2**20


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` as they arrive."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_bytes = max_batch_bytes or num_partitions * BATCH_BYTES_PER_PARTITION
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def replay(
    consumer: Consumer,
    df: DataFrame,
    num_batches: int = REPLAY_BATCHES,
    in_order_of: str | None = None,
    seed: int = 1,
) -> None:
    """Stream every row of ``df`` through a new consumer, restarting it between batches.

    Rows are assigned to batches at random, the worst case for a consumer, unless
    ``in_order_of`` gives a numeric expression to range-partition them by in ascending order.
    """
    spark = df.sparkSession
    batch_expr = f"int(rand({seed:d}) * {num_batches:d})"
    if in_order_of:
        probabilities = [n / num_batches for n in range(1, num_batches)]
        bounds = df.selectExpr(f"{in_order_of} AS place").approxQuantile(
            "place", probabilities, 0.01
        )
        batch_expr = " + ".join(
            ["0", *(f"int({in_order_of} > {bound}D)" for bound in bounds)]
        )

    folder = Folder(spark, scratch_folder(spark, "replay"))
    batched = df.selectExpr("*", f"{batch_expr} AS delivery")
    batched.write.partitionBy("delivery").parquet(
        folder.path("waiting"), compression="zstd"
    )
    folder.make("inbox")
    stream = read_file_stream(spark, folder.path("inbox/*"), df.schema)
    # State is discarded after the replay, so one partition per core is enough for a small table.
    num_partitions = (
        spark.sparkContext.defaultParallelism if is_underpartitioned(df) else None
    )
    for batch_no in range(num_batches):
        if folder.exists(f"waiting/delivery={batch_no}"):
            folder.rename(f"waiting/delivery={batch_no}", f"inbox/{batch_no}")
        consumer.start(stream, num_partitions, availableNow=True).awaitTermination()
