"""Session defaults and the shared working folder.

Jobs that cut lineage or keep state (checkpoints, stream progress, staged
tables) write under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that is a shared file system; the library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "ledger-audit", **conf: str) -> SparkSession:
    """A session with the settings the audit jobs assume (UTC, adaptive plans)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory. When neither is set and
    the session runs in local mode, a fresh folder under the system temporary
    folder is taken for this session; on a cluster ``RuntimeError`` is raised,
    because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; audit jobs stage data there"
            )
        root = tempfile.mkdtemp(prefix="ledger-audit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared working folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))
