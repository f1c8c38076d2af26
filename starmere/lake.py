"""Directory layout of a data lake."""

import hashlib
import re
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starmere.storage import files
from starmere.storage.audit import AuditLog
from starmere.storage.switched import DoubleBufferedTable
from starmere.storage.zone import ProcessedZone


def new_run_id() -> str:
    """Generate a run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    """The paths and tables of a data lake, scoped to one run.

    `root` is any location that Spark can write to, and `database` is where the curated tables are
    registered. Passing the `run_id` of an interrupted run resumes that run.
    """

    spark: SparkSession
    root: str
    database: str = "reviews"
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"A database name takes letters, digits and '_': {self.database!r}"
            )
        if not re.fullmatch(r"[\w-]+", self.run_id, re.ASCII):
            raise ValueError(
                f"A run id takes letters, digits, '_' and '-': {self.run_id!r}"
            )

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> ProcessedZone:
        return ProcessedZone(self.spark, f"{self.root}/processed")

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, f"{self.root}/audit", self.run_id)

    @property
    def report_database(self) -> str:
        """The database of views that expose the curated tables with reporting column names."""
        return f"{self.database}_reports"

    def curated(self, table: str) -> DoubleBufferedTable:
        return DoubleBufferedTable(self.spark, f"{self.root}/curated/{table}")

    def quarantine(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def confirm_salt(self, salt: str) -> str:
        """Validate `salt` against the fingerprint recorded on first use, and return it.

        With the wrong salt, a load would give every reviewer a second pseudonym and an erasure would match no rows.
        Only a deliberately slow scrypt fingerprint is stored, to resist brute-force attacks on the salt.
        """
        path = f"{self.root}/_salt_fingerprint"
        fingerprint = hashlib.scrypt(
            salt.encode(), salt=b"starmere", n=1 << 14, r=8, p=1
        ).hex()
        stored_fingerprint = files.read_marker(self.spark, path)
        if not stored_fingerprint:
            files.write_marker(self.spark, path, fingerprint)
        elif stored_fingerprint != fingerprint:
            raise ValueError(
                f"The lake at {self.root} holds pseudonyms made with another salt"
            )
        return salt
