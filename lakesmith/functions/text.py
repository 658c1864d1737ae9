"""Text standardisation expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Trim spaces, capitalise each space-separated word, lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def fold_case(c, upper: bool = True) -> Column:
    """Trim spaces, then upper- or lower-case."""
    t = F.trim(_col(c))
    return F.upper(t) if upper else F.lower(t)


def yn_to_bool(c) -> Column:
    """True only for 'Y' (any case, spaces trimmed); NULL and anything else false."""
    return F.upper(F.trim(_col(c))).eqNullSafe("Y")


def flag_equals(c, value) -> Column:
    """Never-NULL equality flag."""
    return _col(c).eqNullSafe(F.lit(value))


def fill_when(c, cond: Column, if_null, otherwise) -> Column:
    """Where ``cond`` holds keep the value (NULL becomes ``if_null``); elsewhere ``otherwise``."""
    return F.when(cond, F.coalesce(_col(c), F.lit(if_null))).otherwise(F.lit(otherwise))


def map_values(c, mapping: Mapping[str, str], default: str) -> Column:
    """Recode into a closed vocabulary; NULL and unmapped values take ``default``.

    The mapping is compiled into the expression as a literal map, so no join
    or shuffle is needed.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def resolve_codes(c, mapping: Mapping[str, str]) -> Column:
    """Recode known values and pass every other value through unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), _col(c))


def file_extension(file_name) -> Column:
    """Text after the last '.', case kept; 'unknown' when there is no dot."""
    name = _col(file_name)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit("unknown"))
