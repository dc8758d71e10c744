"""Spark session configuration, reliable checkpoints and concurrent job submission."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # Split a skewed join key across tasks even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prediction logs compress to two bytes per row, so even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Larger partitions of these files would hold more rows than a task can shuffle without spilling.
    "spark.sql.files.maxPartitionBytes": "16777216",
    # For the same reason, only coalesce shuffle partitions that are very small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "131072",
    # Both the JVM and Python hold several copies of an Arrow batch, and 10,000 documents take tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304",
    # The plan description is resent to listeners after every stage, and the verbose format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries that keep state for every prediction must store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's state changes, and skip the lookup before each key is written.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MAX_CONCURRENT_JOBS = 8

_checkpoint_setup_lock = threading.Lock()


def build_session(
    app_name: str = "foldwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI; master and resources come from ``spark-submit``."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default SQL settings that jobs rely on, without overriding any already set."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        SQL_DEFAULTS | (local_defaults if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may leave the setting unset.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not _is_local(spark):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="foldwise-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchTable:
    """One loop iteration's ``rows``, materialized as Parquet in a new subdirectory of the shared directory.

    A checkpoint would retain the optimizer's size estimate, which each join in a loop multiplies until
    query planning stalls. A written table gets fresh statistics and can be deleted after use.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._own_folder = new_scratch_path(self._spark, "work")
        # A row can hold megabytes of distinct numbers: check the page size after each row and disable dictionary encoding.
        df.write.options(
            **{"parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": False}
        ).parquet(self._own_folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._own_folder)

    def discard(self) -> None:
        """Delete this table's directory."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._own_folder)
        file_system.delete(hadoop_path, True)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a ``ScratchTable`` and read it back. The files last as long as the shared directory."""
    return ScratchTable(df).rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
