"""Session settings the library expects, and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of event times, adaptive query
# execution (runtime broadcast of small sides, skew-join splitting, partition
# coalescing) and Arrow for the pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_settings(input_bytes: int, executor_cores: int = 4, executors: int = 1000) -> dict[str, str]:
    """Settings sized for a large input: shuffle partitions of about 256 MB of
    input each (at least two waves of tasks), input splits of 256 MB, and
    adaptive execution left to coalesce small partitions and split skewed
    ones at run time."""
    target = 256 * 1024 * 1024
    partitions = max(2 * executor_cores * executors, -(-input_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target),
        **RECOMMENDED_CONF,
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ripplekit") -> SparkSession:
    """A local session for tests and single-machine runs, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as it is. Only
    when it is unset (local runs, tests) is a fresh local folder chosen.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="ripplekit-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a job's own outputs, in whatever file system that is."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED_ATTR = "_ripplekit_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python in tasks (pandas functions) call this; it adds a
    zip of the package to the context like ``--py-files`` would. Clusters that
    install the package on every executor do not need it, and it is harmless.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ripplekit-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "ripplekit"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
