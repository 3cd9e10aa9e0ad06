"""SparkSession configuration for the CLI and tests. Jobs also run on any session provided by the caller."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming score state grows with the number of restaurants, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # By default, malloc releases NumPy's temporary arrays to the OS immediately, so tasks stall on reallocation.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets avoid TCP's delayed ACK, which adds about 40 ms to every short Python task. Container working
# directories on a cluster exceed the socket path length limit, so only local sessions enable them by default.
SOCKET_DIR = "/tmp"
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": SOCKET_DIR,
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    use_unix_sockets = (
        (master or "").partition("[")[0] == "local"
        and os.name == "posix"
        and os.access(SOCKET_DIR, os.W_OK)
    )
    conf = {
        **SETTINGS,
        **(LOCAL_SETTINGS if use_unix_sockets else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
