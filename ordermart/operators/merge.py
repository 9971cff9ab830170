"""Key-based upsert and schema comparison, composed from joins and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.sources.store import type_name, widens


class DuplicateKeys(ValueError):
    """The merge source holds a key more than once."""


def matching(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> Column:
    """Whether a row of each side have the same key."""
    pairs = [(target[k].eqNullSafe(source[k]) if null_safe else target[k] == source[k])
             for k in keys]
    return reduce(lambda a, b: a & b, pairs)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           null_safe: bool = True, held: DataFrame | None = None) -> DataFrame:
    """Target rows whose key the source lacks, plus every source row.

    Matched rows take every source column, NULLs included; nothing is
    deleted.  With ``null_safe=False`` keys compare with plain equality, so
    a NULL key part never matches and such source rows are always added.
    Only the source's key columns meet the target in the anti-join, so a
    small source is broadcast and the target is never shuffled.  For a large
    one, ``held`` can name those of its keys that the target holds, usually
    far fewer.
    """
    source_keys = (source if held is None else held).select(*keys)
    kept = target.join(source_keys, matching(target, source_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys present more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeys` if any key occurs twice."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"merge source repeats key {dup[0].asDict()}")


def schema_diff(stored: StructType, incoming: StructType, lossless_ok: bool = True) -> list[tuple]:
    """Differences by column name: (column, change, old_type, new_type).

    ``change`` is 'added', 'missing' or 'type'.  With ``lossless_ok`` an
    incoming type that widens to the stored one is no difference.
    Nullability and column order are ignored.
    """
    old = {f.name: type_name(f.dataType) for f in stored.fields}
    new = {f.name: type_name(f.dataType) for f in incoming.fields}
    out = []
    for name, t in new.items():
        if name not in old:
            out.append((name, "added", None, t))
        elif t != old[name] and not (lossless_ok and widens(t, old[name])):
            out.append((name, "type", old[name], t))
    for name, t in old.items():
        if name not in new:
            out.append((name, "missing", t, None))
    return out
