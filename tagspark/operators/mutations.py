"""Table changes: insert, replace, update, upsert and delete, each returning the new table.

A table is a DataFrame with a unique, non-null key column (``_id``). "First match" is the
matching row with the lowest key, so every change is deterministic. A change does not
write the new table; the jobs in :mod:`tagspark.plans` write the state they return.

Matching is decided once, on the old values, before any field changes. A predicate that
is unknown (null) counts as no match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tagspark.operators.actions import Action, new_values
from tagspark.operators.merge import DEFAULT_BROADCAST_ROWS, merge_changes
from tagspark.sources.state import write_state

_HIT = "__hit"
_FIRST = "__first"
_KEY = "__key"


def _typed(value: Column, dtype: DataType | None) -> Column:
    return value if dtype is None else value.cast(dtype)


def _apply(df: DataFrame, hit: Column, actions: Sequence[Action]) -> DataFrame:
    """Every row; rows where ``hit`` is true get the actions' values, all in one projection."""
    changes = new_values({c: F.col(c) for c in df.columns}, actions)
    flagged = df.withColumn(_HIT, F.coalesce(hit, F.lit(False)))
    cols = []
    for c in df.columns:
        if c in changes:
            cols.append(_typed(F.when(F.col(_HIT), changes[c]).otherwise(F.col(c)), df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    for c, v in changes.items():
        if c not in df.columns:
            cols.append(F.when(F.col(_HIT), v).alias(c))
    return flagged.select(*cols)


def update_many(df: DataFrame, where: Column, actions: Sequence[Action]) -> DataFrame:
    """Apply the actions to every row where ``where`` is true."""
    return _apply(df, where, actions)


def _first_match(df: DataFrame, where: Column, key: str) -> DataFrame:
    # A global min: each task keeps one candidate, so one row reaches the final step.
    return df.where(where).agg(F.min(key).alias(_FIRST))


def update_one(df: DataFrame, where: Column, actions: Sequence[Action], key: str = "_id") -> DataFrame:
    """Apply the actions to the first matching row only; never inserts.

    The first match is one row, so it is broadcast and the table is not shuffled.
    """
    first = _first_match(df, where, key)
    joined = df.join(F.broadcast(first), F.col(key) == F.col(_FIRST), "left")
    return _apply(joined, F.col(_FIRST).isNotNull(), actions).drop(_FIRST)


def delete_many(df: DataFrame, where: Column | None) -> DataFrame:
    """Rows where ``where`` is not true (null survives). ``None`` deletes every row."""
    if where is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(where, F.lit(False)))


def delete_one(df: DataFrame, where: Column, key: str = "_id") -> DataFrame:
    """Every row except the first match."""
    first = _first_match(df, where, key)
    return df.join(F.broadcast(first), F.col(key) == F.col(_FIRST), "left_anti")


def object_id_of(value: Column) -> Column:
    """A 24-hex-digit key derived from a value: the first 24 of its MD5 (lower case)."""
    return F.substring(F.md5(value.cast("string")), 1, 24)


def upsert_by_key(
    df: DataFrame,
    changes: DataFrame,
    field: str,
    actions: Sequence[Action],
    key: str = "_id",
    change_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """For each row of ``changes``, apply the actions to the first row whose ``field`` has the
    change's value, or insert a new row.

    An inserted row has ``key = object_id_of(value)``, ``field = value`` and the actions'
    values on null old values (``set_on_insert`` actions only here); its other fields are
    null. Actions may use other columns of ``changes``; they must not share names with
    table columns.

    A value may have several changes if ``order`` names columns that put them in order: the
    result is as if they were applied one after the other (see :func:`fold_changes`). Without
    ``order`` a value that ``changes`` holds twice is refused.

    The first row per value is found by one aggregation (min key per value, combined
    before the shuffle, so a value held by millions of rows is cheap) over the rows whose
    value is in the change set; then one keyed merge applies updates and inserts.
    """
    extra = [c for c in changes.columns if c != field]
    ch = changes.select(F.col(field).alias(_KEY), *extra)
    old = {c: F.col(c) for c in df.columns}
    nothing = {f.name: F.lit(None).cast(f.dataType) for f in df.schema}
    if order is None:
        repeated = ch.groupBy(_KEY).count().where("count > 1").select(_KEY).take(1)
        if repeated:
            raise ValueError(f"two changes for {field} = {repeated[0][0]!r}")
        update, insert = new_values(old, actions), new_values(nothing, actions, inserting=True)
    elif can_fold(actions):
        ch, actions = fold_changes(ch, _KEY, actions, order)
        # It is read several times below.
        ch = write_state(ch, "folded-changes")
        update, insert = new_values(old, actions), new_values(nothing, actions, inserting=True)
    else:
        ch, update, insert = _replay(df, ch, actions, order)
    candidates = df.select(key, F.col(field).alias(_KEY)).where(F.col(_KEY).isNotNull())
    small = change_rows is not None and change_rows <= broadcast_rows
    semi_side = F.broadcast(ch.select(_KEY)) if small else ch.select(_KEY)
    firsts = candidates.join(semi_side, _KEY, "left_semi").groupBy(_KEY).agg(F.min(key).alias(key))
    matched = ch.join(firsts, _KEY, "inner")
    fresh = ch.join(firsts.select(_KEY), _KEY, "left_anti").withColumn(key, object_id_of(F.col(_KEY)))
    keyed = matched.unionByName(fresh)

    insert[field] = F.col(_KEY)
    missing = [c for c in {**update, **insert} if c not in df.columns]
    table = df
    for c in missing:
        dtype = keyed.limit(0).select(insert.get(c, update.get(c)).alias("v")).schema["v"].dataType
        table = table.withColumn(c, F.lit(None).cast(dtype))
    return merge_changes(
        table, keyed, key, update=update, insert=insert,
        change_rows=change_rows, broadcast_rows=broadcast_rows,
    )


def can_fold(actions: Sequence[Action]) -> bool:
    """Whether several changes have the effect of one: each field has one action, which folds."""
    fields = [f for a in actions for f in (a.field, a.rename_to) if f]
    return len(set(fields)) == len(fields) and all(a.fold for a in actions)


def fold_changes(changes: DataFrame, key: str, actions: Sequence[Action], order: Sequence[str]) -> tuple[DataFrame, list[Action]]:
    """One change per ``key`` with the effect of all its changes in ``order``, and the actions
    that apply it.

    Changes are cut into ranges of (key, order), and folded within a range before the results
    of a key's ranges are folded. So a key that fills a third of the changes is spread over many
    tasks, and no task holds more of it than a range and what the ranges leave. Changes of a key
    that are equal in ``order`` apply in any order.
    """
    values = [F.lit(None) if a.value is None else a.value if isinstance(a.value, Column) else F.lit(a.value) for a in actions]
    rows = changes.repartitionByRange(key, *order).withColumn("__range", F.spark_partition_id())
    names = [f"__value_{k}" for k in range(len(actions))]
    rows = rows.select(key, "__range", F.struct(*order).alias("__at"), *[v.alias(n) for v, n in zip(values, names)])
    for by, at in (([key, "__range"], "__at"), ([key], "__range")):
        rows = rows.groupBy(*by).agg(*[a.fold(F.col(n), F.col(at)).alias(n) for a, n in zip(actions, names)])
    return rows, [replace(a, value=F.col(n)) for a, n in zip(actions, names)]


def _replay(df: DataFrame, changes: DataFrame, actions: Sequence[Action], order: Sequence[str]):
    """Changes as an ordered list per key, and expressions that apply the list one by one."""
    fields = list(dict.fromkeys(f for a in actions for f in (a.field, a.rename_to) if f))
    named = [replace(a, value=a.value if a.value is None or isinstance(a.value, Column) else F.lit(a.value)) for a in actions]
    values = {f"v{k}": F.lit(None) if a.value is None else a.value for k, a in enumerate(named)}
    listed = changes.groupBy(_KEY).agg(F.sort_array(F.collect_list(F.struct(
        F.struct(*order).alias("at"), *[v.alias(n) for n, v in values.items()]))).alias("__changes"))
    made = new_values({}, named, inserting=True)
    types = changes.limit(0).select(*[made.get(f, F.lit(None)).alias(f) for f in fields]).schema
    types = {f: (df.schema if f in df.columns else types)[f].dataType for f in fields}

    def step(now: dict[str, Column], change: Column, inserting: bool = False) -> Column:
        bound = [replace(a, value=change[f"v{k}"]) for k, a in enumerate(named)]
        new = now | new_values(now, bound, inserting)
        return F.struct(*[new[f].cast(types[f]).alias(f) for f in fields])

    every = F.col("__changes")
    replay = lambda start, rest: F.aggregate(rest, start, lambda now, c: step({f: now[f] for f in fields}, c))
    nothing = {f: F.lit(None).cast(types[f]) for f in fields}
    stored = F.struct(*[(F.col(f) if f in df.columns else F.lit(None)).cast(types[f]).alias(f) for f in fields])
    updated = replay(stored, every)
    inserted = replay(step(nothing, every[0], inserting=True), F.slice(every, 2, F.size(every)))
    return listed, {f: updated[f] for f in fields}, {f: inserted[f] for f in fields}


def insert_many(df: DataFrame, batch: DataFrame, key: str = "_id") -> DataFrame:
    """The table with the batch appended; new fields of either side are null on the other.

    Call :func:`tagspark.operators.profiles.assert_new_keys` first to refuse a batch
    with a null, repeated or existing key.
    """
    return df.unionByName(batch, allowMissingColumns=True)


def save_replace(df: DataFrame, docs: DataFrame, key: str = "_id", id_from: str | None = None) -> DataFrame:
    """Save whole documents: one with a known key replaces the stored one, others are inserted.

    Fields that a document lacks become null, and new ones are null elsewhere. With ``id_from``, a
    document without a key gets one made from that field, so saving it again replaces it. Keys
    must not repeat within ``docs``.
    """
    if id_from is not None:
        docs = docs.withColumn(key, F.coalesce(key, object_id_of(F.col(id_from))))
    kept = df.join(docs.select(key), key, "left_anti")
    return kept.unionByName(docs, allowMissingColumns=True)
