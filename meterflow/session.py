"""Session settings and the shared work folder.

``RECOMMENDED_CONF`` lists the settings the jobs are designed for: adaptive
execution (runtime partition coalescing, skew-join splitting, broadcast
conversion by measured size), UTC session time, Arrow transfer for the few
Python steps and a RocksDB state store for the streams. ``work_dir`` resolves
where jobs write tables: the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming de-duplication keeps every key seen. RocksDB holds that state on local disk, not in the heap, in bounded
# memory, and a micro-batch stores only what it changed.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    **STATE_CONF,
}


def build_session(master: str | None = None, app_name: str = "meterflow", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the length of a block; the earlier ones return after it."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Grouped Arrow steps run on executors, which may not have the package
    installed; pickling its functions by value ships the code with each task
    instead of relying on ``--py-files``.
    """
    import meterflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(meterflow)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder ``<checkpoint dir>/meterflow/<name>``; with ``fresh`` a new unique sub-folder."""
    base = f"{checkpoint_dir(spark)}/meterflow/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
