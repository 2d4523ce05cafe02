"""Calendar keys: month of a date and the export month named in a file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export month inside a file name such as resident_census_2025_03.csv.
EXPORT_MONTH_PATTERN = r"_(\d{4}_\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(col: Column | str) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(_col(col), "month")


def export_month(source_file: Column | str) -> Column:
    """'YYYY_MM' of the first _YYYY_MM in the file name, NULL when absent."""
    m = F.regexp_extract(_col(source_file), EXPORT_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def export_month_strict(source_file: Column | str) -> Column:
    """As ``export_month`` but a file name without a month fails the job."""
    sf = _col(source_file)
    m = F.regexp_extract(sf, EXPORT_MONTH_PATTERN, 1)
    return F.when(
        m == "",
        F.raise_error(F.concat(F.lit("export file name has no _YYYY_MM month: "), sf)),
    ).otherwise(m)


def export_month_date(month_text: Column | str) -> Column:
    """First day of a 'YYYY_MM' month."""
    return F.to_date(_col(month_text), "yyyy_MM")
