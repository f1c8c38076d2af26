"""Read a snapshot: a directory that stores each data lake table as `<name>.parquet`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmere import settings
from starmere.schema import FEED_SCHEMA, PROCESSED_SCHEMA, REVIEWS

log = logging.getLogger(__name__)

# The pseudonymisation salt of the sample snapshots, and the next salt for rotation. Salts configured
# on the session override both.
SAMPLE_SALT = "pepper"
SAMPLE_NEXT_SALT = "paprika"


class Snapshot:
    """Read access to the tables of a snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table by name. Passing `schema` avoids a Spark job for schema inference."""
        return self.spark.read.load(self.path(name), format="parquet", schema=schema)

    @property
    def raw(self) -> DataFrame:
        """A typed export of reviews that has not been validated."""
        return self.table("reviews_raw", REVIEWS.schema)

    @property
    def processed(self) -> DataFrame:
        """The processed zone: one pseudonymised row per review."""
        return self.table("reviews_processed", PROCESSED_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """Incremental batches of new, resent and edited raw reviews."""
        return self.table("review_feed", FEED_SCHEMA)

    @property
    def landing_archive(self) -> DataFrame:
        """Source CSV files, one per row: `file_path`, `modified_at` and `file_text`."""
        return self.table(
            "landing_files",
            "file_path string, modified_at timestamp_ntz, file_text string",
        )

    @property
    def json_lines(self) -> DataFrame:
        """A JSON Lines export, one line per row: `line_id` and `json_line`."""
        return self.table("review_json", "line_id bigint, json_line string")

    @property
    def erasure_requests(self) -> DataFrame:
        """Account erasure requests, with plaintext user IDs."""
        return self.table(
            "erasure_requests",
            "request_id bigint, user_id string, requested_at timestamp_ntz",
        )

    @property
    def salt(self) -> str:
        return self._secret(settings.SALT, SAMPLE_SALT)

    @property
    def next_salt(self) -> str:
        return self._secret(settings.NEXT_SALT, SAMPLE_NEXT_SALT)

    def _secret(self, setting: settings.Secret, default: str) -> str:
        if not self.spark.conf.get(setting.key, None):
            log.warning(
                "%s is not set: using the salt of the sample snapshots, which protects nobody",
                setting.key,
            )
        return setting.get(self.spark, default)
