"""One keyed merge behind every table change.

A change set holds at most one row per key. Each table row whose key has a change is
rewritten by ``update`` expressions; each change whose key has no table row becomes a new
row through ``insert`` expressions; every other row passes through unchanged.

Two physical shapes, chosen by the size of the change set (counted by the caller, which
needs the count anyway):

- small change set: the table is joined to the *broadcast* changes (no shuffle of the
  table), and the inserts are the changes anti-joined with the broadcast set of matched
  keys, found by a key-only, column-pruned scan of the table;
- large change set: one full outer join, which shuffles both sides by key. On a table
  bucketed by the key only the changes move.

Change columns must not share names with table columns other than the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Change sets up to this many rows are broadcast. At ~100 bytes a row this stays well
# under the default broadcast memory budget; larger sets take the shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Change sets whose rows carry arrays are also measured; above this many bytes of JSON
# text they take the shuffle join whatever their row count.
DEFAULT_BROADCAST_BYTES = 256 << 20

_IN_TABLE = "__in_table"
_IN_CHANGE = "__in_change"


def _null_of(df: DataFrame, name: str) -> Column:
    return F.lit(None).cast(df.schema[name].dataType)


def change_set_size(changes: DataFrame) -> tuple[int, int]:
    """Rows of a change set and its size as JSON text in bytes, from one aggregation."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in changes.columns])))
    row = changes.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return int(row[0]), int(row[1])


def merge_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    update: Mapping[str, Column],
    insert: Mapping[str, Column] | None,
    change_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    change_bytes: int | None = None,
) -> DataFrame:
    """Apply ``changes`` (one row per ``key``) to ``table``; see the module docstring.

    ``update`` maps table columns to their new value on matched rows and may use change
    columns; ``insert`` maps table columns to their value on inserted rows and may use only
    change columns (absent columns are null). ``insert=None`` inserts nothing.
    ``change_bytes``, when given (see :func:`change_set_size`), must also be within
    ``DEFAULT_BROADCAST_BYTES`` for the broadcast shape.
    """
    out_cols = table.columns
    small = (
        change_rows is not None and change_rows <= broadcast_rows
        and (change_bytes is None or change_bytes <= DEFAULT_BROADCAST_BYTES)
    )
    if small:
        return _merge_broadcast(table, changes, key, update, insert, out_cols)
    return _merge_full_outer(table, changes, key, update, insert, out_cols)


def _insert_row(table: DataFrame, changes: DataFrame, key: str, insert: Mapping[str, Column],
                out_cols: list[str]) -> DataFrame:
    cols = []
    for c in out_cols:
        if c == key:
            cols.append(F.col(key).cast(table.schema[key].dataType).alias(key))
        elif c in insert:
            cols.append(insert[c].cast(table.schema[c].dataType).alias(c))
        else:
            cols.append(_null_of(table, c).alias(c))
    return changes.select(*cols)


def _merge_broadcast(table, changes, key, update, insert, out_cols):
    flagged = changes.withColumn(_IN_CHANGE, F.lit(True))
    joined = table.join(F.broadcast(flagged), key, "left")
    hit = F.coalesce(F.col(_IN_CHANGE), F.lit(False))
    updated = joined.select(
        *[
            (F.when(hit, update[c]).otherwise(F.col(c)) if c in update else F.col(c))
            .cast(table.schema[c].dataType)
            .alias(c)
            for c in out_cols
        ]
    )
    if insert is None:
        return updated
    matched = table.select(key).join(F.broadcast(changes.select(key)), key, "left_semi")
    fresh = changes.join(F.broadcast(matched), key, "left_anti")
    return updated.unionByName(_insert_row(table, fresh, key, insert, out_cols))


def _merge_full_outer(table, changes, key, update, insert, out_cols):
    t = table.withColumn(_IN_TABLE, F.lit(True))
    c = changes.withColumn(_IN_CHANGE, F.lit(True))
    how = "full_outer" if insert is not None else "left"
    j = t.join(c, key, how)
    in_t = F.coalesce(F.col(_IN_TABLE), F.lit(False))
    in_c = F.coalesce(F.col(_IN_CHANGE), F.lit(False))
    cols = []
    for name in out_cols:
        dtype = table.schema[name].dataType
        if name == key:
            cols.append(F.col(key).cast(dtype).alias(key))
            continue
        old = F.col(name)
        new_upd = update.get(name, old)
        new_ins = insert.get(name, F.lit(None)) if insert is not None else F.lit(None)
        cols.append(
            F.when(in_t & in_c, new_upd).when(in_t, old).otherwise(new_ins).cast(dtype).alias(name)
        )
    return j.select(*cols)
