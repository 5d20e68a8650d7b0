"""Session settings and the shared working folder.

Jobs that publish tables, cut lineage or keep streaming checkpoints need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and only sets
one itself for local sessions (tests and single-machine runs) where none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock and adaptive execution with
# skew splitting, so a hot key does not pin one task.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Chained joins on one key are split too, at the price of another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with a repeated key is still one JSON text; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Whole page bodies cross to Python in the content-digest helper; a small
    # record count and few bytes per Arrow batch keep a task's memory low,
    # however many pages it reads.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marquee",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (used by tests and local runs)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or ``spark.checkpoint.dir``. A local session
    without one gets a fresh folder; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/marquee/{name}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used where one expensive intermediate feeds several branches of a plan.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


# Target bytes of input per shuffle partition when sizing a job from its input.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, paths) -> int:
    """Total stored bytes under the given paths (through the Hadoop FileSystem API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in ([paths] if isinstance(paths, str) else paths):
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def size_shuffles(spark: SparkSession, paths, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Raise ``spark.sql.shuffle.partitions`` so a job over ``paths`` starts with
    about ``target_bytes`` of input per shuffle partition; adaptive execution
    then coalesces small ones. Never lowers a configured value."""
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-input_bytes(spark, paths) // target_bytes)
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current
