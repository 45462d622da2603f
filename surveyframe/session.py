"""Session settings and shared working folders.

Jobs that must cut lineage or write intermediate tables use the cluster's
shared checkpoint folder, read from the session (``spark.checkpoint.dir`` or
the folder set on the SparkContext).  On a cluster nothing here picks a
machine-local temporary folder: a job that needs one and finds none fails
with a clear message.  Only a local-mode session, whose tasks all run on one
machine, falls back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every analysis session should carry: adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion), ANSI
# arithmetic, a fixed time zone for delivery timestamps, and streaming state
# kept in RocksDB (on local disk, checkpointed) rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "surveyframe",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` first, then the folder set on the
    SparkContext, and makes sure ``DataFrame.checkpoint`` uses it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so a local folder is
        # shared by every task; a cluster session must name its own.
        root = tempfile.mkdtemp(prefix="surveyframe-checkpoints-")
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/surveyframe/{purpose}-{uuid.uuid4().hex[:12]}"
