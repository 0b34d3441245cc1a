"""Atomic writes on non-transactional storage.

Each write goes to a new numbered folder, which becomes visible only once its commit marker exists.
Readers therefore never see a failed write, nothing is overwritten, and running queries keep reading
the files they started with. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from threadloom.storage.files import Folder, NewFolder

MARKER_FILE = "_COMMITTED"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-([a-z]+)(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """A version folder, named v<number>-<kind> or v<number>-<kind>-<label>."""

    number: int
    kind: str
    label: str | None
    path: str


class VersionedFolder:
    """A folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._committed: set[str] = set()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [version for version in self._begun() if self._is_committed(version)]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(self._is_committed, reversed(self._begun())), None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def _begin(self, kind: str, label: str | None = None) -> tuple[int, NewFolder]:
        """Return the next version number and its folder. Numbers from failed writes are not reused."""
        version_number = (
            max((version.number for version in self._begun()), default=0) + 1
        )
        folder_name = f"v{version_number:06d}-{kind}" + (f"-{label}" if label else "")
        return version_number, NewFolder(
            self.spark, f"{self.folder.path}/{folder_name}"
        )

    def _commit(self, folder: NewFolder) -> None:
        folder.write_text(MARKER_FILE)
        self._committed.add(folder.path)

    def _begun(self) -> list[Version]:
        matches = filter(None, map(VERSION_NAME_PATTERN.fullmatch, self.folder.names()))
        versions = [
            Version(int(match[1]), match[2], match[3], f"{self.folder.path}/{match[0]}")
            for match in matches
        ]
        return sorted(versions, key=lambda version: version.number)

    def _is_committed(self, version: Version) -> bool:
        if (
            version.path not in self._committed
            and Folder(self.spark, f"{version.path}/{MARKER_FILE}").exists()
        ):
            self._committed.add(version.path)
        return version.path in self._committed


class VersionedJson(VersionedFolder):
    """A small JSON document that gets a new version whenever its content changes."""

    def save(self, content: dict) -> None:
        """Save `content` as a new version if it differs from the current one."""
        if content != self.load():
            _, folder = self._begin("note")
            folder.write_text("note.json", json.dumps(content, indent=2))
            self._commit(folder)

    def load(self) -> dict | None:
        """Return the current content, or None if nothing has been saved."""
        latest = self.latest()
        return latest and json.loads(
            Folder(self.spark, latest.path).read_text("note.json")
        )


class SavedModel(VersionedFolder):
    """A trained Spark ML pipeline. Retraining adds a version; predictions use the latest."""

    def save(self, model: PipelineModel) -> None:
        """Save the model as a new version."""
        _, folder = self._begin("model")
        model.save(folder.path)
        self._commit(folder)

    def load(self) -> PipelineModel:
        """Load the latest saved model."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no model has been saved to {self.folder.path}")
        return PipelineModel.load(latest.path)
