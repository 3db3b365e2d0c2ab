"""Calendar predicates and labels used by the load model and its views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels by month, as the load charts colour their points.  Winter is
# months 6, 8 and 9, so July falls in the "Outono/Primavera" rest group.
DEFAULT_SEASONS: Mapping[str, tuple[int, ...]] = {
    "Verão": (1, 2, 3),
    "Inverno": (6, 8, 9),
}
OTHER_SEASON = "Outono/Primavera"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_season(
    date: Column | str,
    seasons: Mapping[str, tuple[int, ...]] = DEFAULT_SEASONS,
    other: str = OTHER_SEASON,
) -> Column:
    """Season label of a date by its month; months not listed get ``other``."""
    month = F.month(_col(date))
    expr = None
    for label, months in seasons.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def is_weekday(date: Column | str) -> Column:
    """Monday to Friday (Spark numbers Sunday as 1 and Saturday as 7)."""
    return F.dayofweek(_col(date)).between(2, 6)


def year_between(date: Column | str, first: int | None = None, last: int | None = None) -> Column:
    """Inclusive year range written as a date range, so Parquet can prune it.

    Either bound may be None for no bound; a NULL date never qualifies.
    """
    d = _col(date)
    cond = d.isNotNull()
    if first is not None:
        cond = cond & (d >= F.lit(f"{first:04d}-01-01").cast("date"))
    if last is not None:
        cond = cond & (d <= F.lit(f"{last:04d}-12-31").cast("date"))
    return cond
