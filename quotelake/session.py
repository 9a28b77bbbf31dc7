"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (all day arithmetic is
# explicit), adaptive execution for runtime re-planning of joins, partition
# sizes and skewed shuffles, and Arrow for the few Pandas-backed stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # State of windowed streams in RocksDB with changelog checkpoints: state
    # larger than memory, incremental checkpoint uploads.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quotelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and lineage cuts.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor
    can reach. Only when the setting is missing (a local session) is a fresh
    local folder made and registered, so that later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, label: str = "stage"):
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used where a plan would otherwise recompute an expensive input several
    times (a multi-pass scan, several jobs over the same decoded ticks).
    The rows are computed once; later passes, and tasks retried after a
    lost executor, read the stored table. Reads prune to the columns used.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Stages that run Pandas functions unpickle them by module name, so the
    package is zipped once per application into the work folder and added
    with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="quotelake-pkg-"), "quotelake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
