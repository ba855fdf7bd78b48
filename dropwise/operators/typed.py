"""Raw rows read with their contract types.

Every value is converted by the strict rules of ``dropwise.functions.parse``:
unparsable values become null and no row is dropped. Each row also gets the
drop (feed, ingest_date, ingest_hour) its file came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.contract import CONTRACTS
from dropwise.functions import paths
from dropwise.functions.cache import session_cached
from dropwise.functions.parse import parse_as

DROP_COLUMNS = ("feed", "ingest_date", "ingest_hour")


@session_cached
def typed_columns(dataset: str) -> tuple:
    """Contract columns converted to their types, text columns unchanged.

    The billing month stays text (its typed form is the bill's due_date).
    """
    out = []
    for col in CONTRACTS[dataset].columns:
        kind = "str" if col.type == "month" else col.type
        out.append(parse_as(kind, F.col(col.name)).alias(col.name))
    return tuple(out)


def typed(raw: DataFrame, dataset: str, with_drop: bool = True) -> DataFrame:
    """Typed rows of one dataset, drop columns parsed from source_file.

    When ``raw`` already carries the drop columns (rows joined to their
    files), those are kept instead of parsing the path again.
    """
    cols = [F.col("source_file"), F.col("line_no"), *typed_columns(dataset)]
    if with_drop:
        if all(c in raw.columns for c in DROP_COLUMNS):
            cols += [F.col(c) for c in DROP_COLUMNS]
        else:
            cols += list(_drop_of_source())
    return raw.select(*cols)


@session_cached
def _drop_of_source() -> tuple:
    return (
        paths.drop_feed("source_file").alias("feed"),
        paths.drop_date("source_file").alias("ingest_date"),
        paths.drop_hour("source_file").alias("ingest_hour"),
    )
