"""SparkSession setup with tuned defaults, plus helpers for concurrency and code serialization."""

import pickle
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every profile partition is this small, to avoid sorting facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state has one entry per user, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("sheetmart")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently in the caller's job group."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(module)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose module is pickled by value. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    """Wrapper that unpickles to its value. Spark would otherwise pickle the class by reference."""

    def __init__(self, value: object) -> None:
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)
