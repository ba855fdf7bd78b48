"""A copy of all accepted data for outside analysts that names no customer."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.contract import DATASETS
from dropwise.operators.gate import accepted_rows, judged
from dropwise.operators.typed import typed
from dropwise.plans.ingest import concurrently
from dropwise.sources.tables import Tables

CUSTOMER_COLUMNS = ("customer_id", "sender", "receiver")
# Free text that can name a person.
LEFT_OUT = ("name", "loan_reason")
BLOCK_BYTES = 64
# Half of the digest, the least that HMAC's standard advises: a billion customers share
# no token but with a chance of one in 10^20. Tokens are most of the extract's bytes.
TOKEN_BYTES = 16
# Each token comes many times in a file. Dictionaries of this size hold those of a million
# customers once per row group; with Parquet's default of 1 MB, they hold tens of thousands.
# The writer keeps a dictionary only if tokens repeat in the first page, so pages are large.
LAYOUT = {"parquet.dictionary.page.size": 32 << 20, "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 400_000, "compression": "zstd"}


def customer_token(customer: Column, secret: str) -> Column:
    """HMAC-SHA256 of a customer ID under the secret, cut to TOKEN_BYTES, in base 64.

    Equal IDs get equal tokens. Without the secret, trying all IDs finds none.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        # Long keys are hashed first, as the standard asks.
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, customer.cast("binary")), 256))
    token = F.unhex(F.left(F.sha2(F.concat(outer, digest), 256), F.lit(2 * TOKEN_BYTES)))
    return F.rtrim(F.base64(token), F.lit("="))


def write_extract(tables: Tables, folder: str, secret: str) -> DataFrame:
    """Write ``<folder>/<dataset>`` for each dataset; the tokens of each row.

    The tables are typed accepted rows whose customer columns hold tokens.
    Spark's own event log shows query plans, and with them a key that is as good
    as the secret: don't hand it out with the extract.
    """
    gate = judged(tables)

    def write(dataset: str) -> DataFrame:
        rows = typed(accepted_rows(tables, dataset, gate), dataset).drop(*LEFT_OUT)
        tokens = {c: customer_token(F.col(c), secret) for c in CUSTOMER_COLUMNS if c in rows.columns}
        rows = rows.withColumns(tokens)
        path = os.path.join(folder, dataset)
        rows.write.options(**LAYOUT).parquet(path)
        receiver = F.col("receiver") if "receiver" in tokens else F.lit(None).cast("string")
        return tables.spark.read.schema(rows.schema).parquet(path).select(
            "source_file", "line_no", F.lit(dataset).alias("dataset"), F.col(next(iter(tokens))).alias("token"), receiver.alias("receiver_token")
        )

    return reduce(DataFrame.unionByName, concurrently([lambda d=d: write(d) for d in DATASETS]))
