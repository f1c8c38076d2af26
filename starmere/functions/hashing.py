"""Hash expressions for pseudonymisation and content digests."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def pseudonymise_account(account: Column, salt: str) -> Column:
    """Return the lowercase hex SHA-256 of the account followed by the salt, preserving nulls.

    The salt is passed as a scalar subquery over a one-row DataFrame. A literal would expose it in
    query plans, error messages and the event log.
    """
    if not salt:
        raise ValueError("Pseudonyms need a salt that is not empty")
    salt_subquery = (
        SparkSession.active().createDataFrame(pa.table({"salt": [salt]})).scalar()
    )
    return F.sha2(F.concat(account, salt_subquery), 256)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the full text truncated to 128 bits, preserving nulls.

    Jobs that only compare texts for equality shuffle this digest instead of the text. Across a trillion
    distinct texts, the probability of any collision is below 1 in 10^14.
    """
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))
