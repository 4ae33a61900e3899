"""Temporary session configuration for settings that have no per-operation option or hint in Spark."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession


class TemporaryDefaults:
    """Config defaults scoped to a ``with`` block. Values already set on the session take precedence."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = settings
        self._lock = threading.Lock()
        self._blocks = 0
        self._undo = ExitStack()

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the defaults for the duration of the block.

        Overlapping blocks are reference-counted. The defaults are unset only when the last block exits, so they never
        change while one is still running.
        """
        try:
            with self._lock:
                self._blocks += 1
                for key, value in self._settings.items():
                    if spark.conf.get(key, None) is None:
                        spark.conf.set(key, value)
                        self._undo.callback(spark.conf.unset, key)
            yield
        finally:
            with self._lock:
                self._blocks -= 1
                if not self._blocks:
                    self._undo.close()
