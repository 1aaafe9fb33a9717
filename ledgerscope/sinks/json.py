"""JSON results in run folders.

Each result is written as JSON Lines with named columns. Exact integers
(DECIMAL(38,0)) are written as JSON numbers with every digit, and are read back
without loss when the reader declares the schema, which ``read_json_result``
does.

A run folder groups the results of one run under ``<root>/<run_id>``. Each
attempt writes its results to a fresh ``<root>/_staging/<run_id>-<attempt>``
(Hadoop and Spark skip folders whose names start with an underscore), and the
whole folder is renamed into place only when every result is complete. On an
object store a rename copies file by file and can stop halfway. The marker
therefore lists all files with their lengths, and a folder counts as published
only if they are all there. A restart over a partial folder publishes next to
it, as ``<run_id>-<attempt>``. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerscope.sinks import storage

STAGING = "_staging"


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines at ``path``, which must not exist yet.

    ``single_file`` coalesces to one part file, for small report results only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON result back with its declared schema, so decimals keep every digit."""
    return spark.read.schema(schema).json(path)


class RunFolder:
    """A set of named results published together under ``<root>/<run_id>``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or storage.new_run_id()
        if "/" in self.run_id or ":" in self.run_id:
            raise ValueError("run ids may not contain '/' or ':'")
        self.attempt = uuid.uuid4().hex[:8]

    @property
    def path(self) -> str:
        """The published folder, or the one where this attempt will publish."""
        names = [n for n in storage.list_names(self.spark, self.root) if re.fullmatch(f"{re.escape(self.run_id)}(-[0-9a-f]{{8}})?", n)]
        for name in names:
            if self._complete(f"{self.root}/{name}"):
                return f"{self.root}/{name}"
        return f"{self.root}/{self.run_id}" + (f"-{self.attempt}" if names else "")

    def _complete(self, folder: str) -> bool:
        marker = f"{folder}/{storage.COMPLETE_MARKER}"
        if not storage.exists(self.spark, marker):
            return False
        try:
            wanted = json.loads(storage.read_text(self.spark, marker))
        except ValueError:  # the marker itself was cut short
            return False
        found = storage.file_sizes(self.spark, folder)
        return all(found.get(name) == size for name, size in wanted.items())

    @property
    def staging(self) -> str:
        return f"{self.root}/{STAGING}/{self.run_id}-{self.attempt}"

    def is_published(self) -> bool:
        return self._complete(self.path)

    def write(self, name: str, df: DataFrame, single_file: bool = False) -> None:
        """Stage result ``name``; ``single_file`` only for results of bounded size."""
        write_json(df, f"{self.staging}/{name}", single_file)

    def publish(self) -> str:
        """Mark the staged run complete and move it into place; returns the run folder."""
        path = self.path
        files = json.dumps(storage.file_sizes(self.spark, self.staging))
        storage.write_text(self.spark, f"{self.staging}/{storage.COMPLETE_MARKER}", files)
        storage.rename(self.spark, self.staging, path)
        return path

    def results(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, self.path) if not n.startswith("_")]


def publish_results(
    spark: SparkSession,
    results: Iterable[tuple[str, DataFrame]],
    root: str,
    run_id: str | None = None,
    single_file: bool = False,
) -> RunFolder:
    """Write each (name, DataFrame) as a JSON result and publish them as one run folder.

    ``single_file`` writes each result as one file; use it only when every
    result has a small, bounded size (top-k lists, monthly series).
    """
    run = RunFolder(spark, root, run_id)
    if run.is_published():
        return run
    # The results are independent jobs; submitting them together lets the
    # scheduler run their small stages side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        for done in [pool.submit(run.write, name, df, single_file) for name, df in results]:
            done.result()
    run.publish()
    return run
