"""Atomic full-table replacement, so that readers never see a partial write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmere.storage import files
from starmere.storage.tables import write_table

_SLOTS = ("blue", "green")


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table backed by two Parquet directories: one is active while the next version is written to the other.

    A directory's generation marker is written only after its data is committed, and the highest generation is
    active. A failed or interrupted write therefore never affects readers.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return any(self._generations().values())

    def current_folder(self) -> str:
        generations = self._generations()
        if not any(generations.values()):
            raise FileNotFoundError(f"The table has not been written: {self.path}")
        return max(generations, key=generations.get)

    def replace(self, rows: DataFrame) -> int:
        """Write `rows` as the next version and return the row count. `rows` may read from the active directory."""
        generations = self._generations()
        inactive_dir = min(generations, key=generations.get)
        row_count = write_table(rows, inactive_dir)["rows"]
        files.write_marker(
            self.spark,
            f"{inactive_dir}/_generation",
            f"{max(generations.values()) + 1}\n",
        )
        return row_count

    def _generations(self) -> dict[str, int]:
        """Return each directory's generation number, or 0 if its marker is missing or partially written."""
        folders = [f"{self.path}/{slot}" for slot in _SLOTS]
        markers = {
            folder: files.read_marker(self.spark, f"{folder}/_generation")
            for folder in folders
        }
        return {
            folder: int(text) if text.endswith("\n") else 0
            for folder, text in markers.items()
        }
