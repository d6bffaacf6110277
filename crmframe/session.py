"""Session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamps parsed from ISO text,
# adaptive execution for runtime join choice, partition coalescing and
# skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crmframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster must name a shared folder, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="crmframe-work-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Version of the on-disk layout of job state; state written under another
# layout is never resumed.
STATE_LAYOUT = "v4"

# Session setting that separates job state of different deployments or test
# runs under the same shared folder.
NAMESPACE_CONF = "crmframe.namespace"


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one input, under the shared root.

    The same job over the same inputs (in the same namespace, see
    ``NAMESPACE_CONF``) maps to the same folder, so a rerun resumes from
    its saved state instead of starting over.
    """
    key = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return f"{checkpoint_root(spark)}/crmframe/{STATE_LAYOUT}/{namespace}/{job}/{key}"


def new_run_id() -> str:
    """Sortable, unique id for one run of a writing job."""
    import time
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
