"""Column expressions over delivery paths: base name, extension, path date, lateness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A yyyy/MM/dd or yyyy-MM-dd date between slashes (or at the start) of a path.
PATH_DATE_PATTERN = r"(^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})/"


def base_name(path: Column) -> Column:
    """The text after the last slash."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the base name; NULL without a dot."""
    base = base_name(path)
    return F.when(F.instr(base, ".") > 0, F.lower(F.substring_index(base, ".", -1)))


def path_date(path: Column) -> Column:
    """The first date in the path written as yyyy/MM/dd or yyyy-MM-dd between slashes."""
    found = F.regexp_extract(path, PATH_DATE_PATTERN, 2)
    return F.when(found != F.lit(""), F.try_to_date(F.translate(found, "/", "-"), "yyyy-MM-dd"))


def days_late(path: Column, arrived_at: Column) -> Column:
    """Days from the path date to the arrival date; negative if earlier."""
    return F.datediff(F.to_date(arrived_at), path_date(path))
