"""Library settings read from the Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """A size threshold at which an operator switches physical strategy. Thresholds never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@dataclass(frozen=True)
class Secret:
    """A setting whose key contains 'secret', so that Spark redacts it wherever it logs settings."""

    key: str

    def get(self, spark: SparkSession, default: str | None = None) -> str:
        value = spark.conf.get(self.key, default)
        if not value:
            raise ValueError(f"Set {self.key} in the Spark configuration")
        return value


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SALT = Secret("spark.starmere.secret.salt")
NEXT_SALT = Secret("spark.starmere.secret.nextSalt")

# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Threshold("spark.starmere.broadcastBytes", 32 << 20)
# Keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = Threshold("spark.starmere.hotKeyRows", 25_000)
# Approximate number of rows on each side of a tile in pairwise comparisons within a group.
TILE_ROWS = Threshold("spark.starmere.tileRows", 500)
# Overlap joins use an entity's event combinations of the required size as join keys if it has at most this many.
MAX_EVENT_SETS = Threshold("spark.starmere.eventSets", 256)
# CSV files up to this size are parsed by a single task; larger ones are split into chunks.
WHOLE_FILE_BYTES = Threshold("spark.starmere.csv.wholeFileBytes", 32 << 20)
# If a CSV file stored in a single table row exceeds this size, its records are repartitioned across all tasks.
WHOLE_TEXT_BYTES = Threshold("spark.starmere.csv.wholeTextBytes", 4 << 20)
# Number of lines per chunk of a large CSV file.
CHUNK_LINES = Threshold("spark.starmere.csv.passageLines", 4096)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def override_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
