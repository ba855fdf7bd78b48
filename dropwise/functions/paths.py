"""Column expressions over landed file paths.

Files land as ``<root>/<feed>/<yyyy-MM-dd>/<HH>/<dataset>.<ext>``. The dataset
comes from the file's stem, and the drop (feed, date, hour) from its parent
folders; nothing here touches the file system.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropwise.functions.cache import session_cached

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(_col(c), _UPPER, _LOWER)


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str) -> Column:
    """The path without its last '/' and file name."""
    p = _col(path)
    return F.when(p.contains("/"), F.left(p, F.length(p) - F.length(file_name(p)) - 1)).otherwise(F.lit(""))


def _raw_extension(name: Column) -> Column:
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def stem(path: Column | str) -> Column:
    """Lower-cased file name without its last extension.

    Plain substring arithmetic, no regular expression: Catalyst may repeat
    this test on every row joined to a file, so it has to be cheap.
    """
    name = file_name(path)
    ext = _raw_extension(name)
    return ascii_lower(F.when(ext.isNull(), name).otherwise(F.left(name, F.length(name) - F.length(ext) - 1)))


def extension(path: Column | str) -> Column:
    """Lower-cased text after the file name's last dot, '' if none."""
    return ascii_lower(F.coalesce(_raw_extension(file_name(path)), F.lit("")))


def _parent(path: Column | str, level: int) -> Column:
    """Name of the level-th folder above the file (1 = its own folder)."""
    parts = F.split(_col(path), "/")
    return F.try_element_at(parts, F.lit(-(level + 1)))


def drop_folders(path: Column | str) -> tuple[Column, Column]:
    """Names of the feed's and the date's folder as they are; null if there is none."""
    return F.nullif(_parent(path, 3), F.lit("")), F.nullif(_parent(path, 2), F.lit(""))


def drop_feed(path: Column | str) -> Column:
    return _parent(path, 3)


def drop_date(path: Column | str) -> Column:
    """The date folder read as a real yyyy-MM-dd calendar date, else null."""
    d = _parent(path, 2)
    return F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~d.startswith("0000"), d.try_cast("date"))


def drop_hour(path: Column | str) -> Column:
    """The hour folder as an integer 0..23 when it is one or two ASCII digits."""
    h = _parent(path, 1)
    hour = F.when(h.rlike(r"^[0-9]{1,2}\z"), h.cast("int"))
    return F.when(hour.between(0, 23), hour)


@session_cached
def drop_columns(path: str) -> tuple[Column, ...]:
    """folder, feed, ingest_date and ingest_hour of a landed file."""
    return (
        folder(path).alias("folder"),
        drop_feed(path).alias("feed"),
        drop_date(path).alias("ingest_date"),
        drop_hour(path).alias("ingest_hour"),
    )


@session_cached
def dataset_and_extension(path: str) -> tuple[Column, Column]:
    """(lower-cased stem, lower-cased extension) of the named path column."""
    return stem(F.col(path)), extension(F.col(path))
