"""Folder layout of one warehouse output root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lifeflow.session import new_output_dir


@dataclass(frozen=True)
class Layout:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Layout":
        """A new, empty output root under the session's shared work folder."""
        return cls(new_output_dir(spark, label))

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}.parquet"

    @property
    def raw_dir(self) -> str:
        return f"{self.root}/raw"

    def cleansed(self, entity: str) -> str:
        return f"{self.root}/cleansed/{entity}"

    def validated(self, entity: str) -> str:
        return f"{self.root}/validated/{entity}"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"

    def deduped(self, entity: str) -> str:
        return f"{self.root}/deduped/{entity}"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"
