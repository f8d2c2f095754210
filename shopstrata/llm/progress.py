"""Checkpoint the stage outputs of a long-running job so it can resume after an interruption."""

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.files import Folder, TemporaryFolder

_INPUT_TABLES = ("documents", "labels")
_MARKER_FILE = "_CORPUS"


def _corpus_fingerprint(spark: SparkSession, corpus_dir: str) -> str:
    """Return a SHA-256 hash of the corpus file paths and sizes."""
    tables = (Folder(spark, f"{corpus_dir}/{name}.parquet") for name in _INPUT_TABLES)
    manifest = json.dumps(
        {table.uri: table.file_sizes() for table in tables}, sort_keys=True
    )
    return hashlib.sha256(manifest.encode()).hexdigest()


class CheckpointStore:
    """A directory of completed stage outputs for one corpus.

    The directory must be new, empty, or initialized for input files with the same paths and sizes.
    Anything else is rejected to avoid reusing checkpoints from a different corpus. Changes to a
    stage's code or configuration are not detected and require a new directory.
    """

    def __init__(self, spark: SparkSession, work_dir: str, corpus_dir: str):
        self._spark = spark
        self._folder = Folder(spark, work_dir)
        fingerprint = _corpus_fingerprint(spark, corpus_dir)
        if self._folder.exists(_MARKER_FILE):
            if self._folder.read_text(_MARKER_FILE) != fingerprint:
                raise FileExistsError(f"{work_dir} was begun for other input files")
        elif self._folder.file_sizes():
            raise FileExistsError(
                f"{work_dir} holds files that are no results of this job"
            )
        else:
            self._folder.publish(_MARKER_FILE, fingerprint.encode())

    def completed(
        self, stage_name: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load a stage's checkpoint, building it if missing. Output is renamed into place once fully written."""
        if not self._folder.exists(stage_name):
            with TemporaryFolder(self._spark, self._folder.path) as staging_dir:
                build_fn().write.parquet(staging_dir.path)
                self._folder.rename(staging_dir.name, stage_name)
        return self._spark.read.parquet(f"{self._folder.path}/{stage_name}")
