"""Persist a small model's parameters as a JSON file on shared storage."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillstream.storage import StoragePath


@dataclass(frozen=True)
class SavedModel:
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file. Existing files are never overwritten, as a running job may be using them."""
        file = StoragePath(spark, path)
        if file.exists():
            raise FileExistsError(path)
        file.write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(StoragePath(spark, path).read_text()))
