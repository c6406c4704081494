"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app: str = "offerkit", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session tuned for small inputs (tests and single-machine runs)."""
    b = SparkSession.builder
    if checkpoint_dir:
        b = b.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        b.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder. Only a local-mode session without the
    setting gets a fresh temporary folder; on a cluster a missing setting is
    an error, never a machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="offerkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def ship_python_code() -> None:
    """Send this package's task functions to Python workers by value.

    Arrow-batch tasks (page parsing, CSV splitting) then run on executors
    that do not have the package installed or on their import path.
    """
    from pyspark import cloudpickle

    import offerkit

    cloudpickle.register_pickle_by_value(offerkit)
