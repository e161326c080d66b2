"""Update actions: what a matched row's fields become.

An :class:`Action` turns a field's old value into its new one, as a Column expression.
The table changes in :mod:`tagspark.operators.mutations` evaluate whether a row matches
once, on the old values, and then apply every action under that flag in one projection.
On an inserted row (an upsert with no match) each action sees a null old value, so
``inc`` gives its amount, ``push`` gives the pushed values, and so on.

Values may be Python literals or Columns; a Column may name a column of a change set, so
one action can carry a different value for every key.

Most actions can also say how the values of successive changes make one value that has the
same effect (``fold``): amounts add up, the last ``set`` stands, pushed values join in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = object  # a Python literal or a Column


def _v(x: Value) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _values(xs: Sequence[Value] | Column) -> Column:
    if isinstance(xs, Column):
        return xs
    return F.array(*[_v(x) for x in xs]) if xs else F.array()


def _a0(a: Column) -> Column:
    return F.coalesce(a, F.array())


# Folds: an aggregate of values, given what orders them.

def _last(value: Column, at: Column) -> Column:
    return F.max_by(value, at)


def _first(value: Column, at: Column) -> Column:
    return F.min_by(value, at)


def _joined(value: Column, at: Column) -> Column:
    in_order = F.sort_array(F.collect_list(F.struct(at.alias("at"), value.alias("v"))))
    return F.flatten(F.transform(in_order, lambda s: _a0(s["v"])))


def _joined_once(value: Column, at: Column) -> Column:
    return F.array_distinct(_joined(value, at))


@dataclass(frozen=True)
class Action:
    """Set ``field`` to ``apply(old value, value)`` on matched rows.

    ``fold`` makes one value of those of successive changes; without it, they have to be applied
    one by one. ``on_insert_only`` actions touch only rows an upsert inserts. ``rename_to`` moves
    the field's value to another field (and clears the field).
    """

    field: str
    apply: Callable[[Column, Column], Column]
    value: Value = None
    fold: Callable[[Column, Column], Column] | None = _last
    on_insert_only: bool = False
    rename_to: str | None = None


def current_date(field: str, now: dt.datetime | Column | None = None) -> Action:
    """Set a timestamp field to ``now`` (the job's current time when not given)."""
    return set_(field, F.current_timestamp() if now is None else now)


def inc(field: str, amount: Value) -> Action:
    """Add ``amount``; a missing value counts as 0, a null amount changes nothing."""
    return Action(field, lambda old, n: F.when(n.isNull(), old).otherwise(F.coalesce(old, F.lit(0)) + n), amount,
                  lambda n, at: F.sum(n))


def min_(field: str, bound: Value) -> Action:
    """Keep the smaller of the value and ``bound``; a missing value becomes ``bound``."""
    return Action(field, F.least, bound, lambda v, at: F.min(v))


def max_(field: str, bound: Value) -> Action:
    """Keep the larger of the value and ``bound``; a missing value becomes ``bound``."""
    return Action(field, F.greatest, bound, lambda v, at: F.max(v))


def mul(field: str, factor: Value) -> Action:
    """Multiply by ``factor``; a missing value becomes 0, a null factor changes nothing.

    The factors of successive changes are multiplied as doubles, exact up to 2**53."""
    return Action(field, lambda old, n: F.when(n.isNull(), old).otherwise(F.coalesce(old, F.lit(0)) * n), factor,
                  lambda n, at: F.product(n))


def rename(field: str, new_name: str) -> Action:
    """Move the value of ``field`` to ``new_name``; ``field`` becomes null."""
    return Action(field, lambda old, _: F.lit(None), rename_to=new_name)


def set_(field: str, value: Value) -> Action:
    """Set the field to ``value``, creating the field if the table lacks it."""
    return Action(field, lambda old, v: v, value)


def set_on_insert(field: str, value: Value) -> Action:
    """Set the field only on rows that an upsert inserts."""
    return Action(field, lambda old, v: v, value, _first, on_insert_only=True)


def unset(field: str) -> Action:
    """Remove the field's value (absent and null are the same)."""
    return set_(field, None)


def add_to_set(field: str, values: Sequence[Value] | Column) -> Action:
    """Append each value the array does not hold yet, in order; stored order and repeats
    are kept and a repeat inside ``values`` is added once. Null counts as ``[]``."""
    return Action(field, lambda old, vs: F.concat(_a0(old), F.array_except(_a0(vs), _a0(old))), _values(values), _joined_once)


def pop(field: str, side: int = 1) -> Action:
    """Drop the last element (``side=1``) or the first (``side=-1``); ``[]`` stays ``[]``
    and null stays null."""
    if side not in (1, -1):
        raise ValueError("pop side is 1 (last) or -1 (first)")

    def apply(old: Column, times: Column) -> Column:
        n = F.least(times, F.size(old)).cast("int")
        return F.slice(old, F.lit(1) if side == 1 else n + 1, F.size(old) - n)

    return Action(field, lambda old, n: F.when(old.isNotNull(), apply(old, n)), 1, lambda n, at: F.sum(n))


def pull(field: str, value: Value | Callable[[Column], Column]) -> Action:
    """Drop every element equal to ``value`` or, given a function, every element for which
    it is true; other elements (nulls included) keep their order. Null stays null."""
    drop = lambda old, cond: F.filter(old, lambda x: ~F.coalesce(cond(x), F.lit(False)))
    if callable(value) and not isinstance(value, Column):
        return Action(field, lambda old, _: drop(old, value))
    return Action(field, lambda old, vs: drop(old, lambda x: F.exists(vs, lambda v: v == x)), F.array(_v(value)), _joined_once)


def pull_all(field: str, values: Sequence[Value] | Column) -> Action:
    """Drop every occurrence of each listed value (nulls compare equal); order kept."""
    return Action(field, lambda old, vs: F.filter(old, lambda x: ~F.exists(_a0(vs), lambda v: v.eqNullSafe(x))),
                  _values(values), _joined_once)


def push(field: str, values: Sequence[Value] | Column, position: int | None = None,
         sort: int | None = None, slice_: int | None = None) -> Action:
    """Append the values (repeats kept), with the optional modifiers applied in this order:

    - ``position``: insert before this 0-based index; negative counts from the end;
      clamped to the array;
    - ``sort``: 1 ascending, -1 descending, by the element's natural order;
    - ``slice_``: keep the first ``n``, or the last ``-n``; 0 keeps nothing.

    Null counts as ``[]``.
    """

    def apply(old: Column, vs: Column) -> Column:
        a0, vs = _a0(old), _a0(vs)
        if position is None:
            arr = F.concat(a0, vs)
        else:
            n = F.size(a0)
            p = F.lit(position)
            i = F.least(F.greatest(p if position >= 0 else n + p, F.lit(0)), n)
            arr = F.concat(F.slice(a0, 1, i), vs, F.slice(a0, i + 1, n - i))
        if sort is not None:
            arr = F.sort_array(arr, asc=sort >= 0)
        if slice_ is not None:
            if slice_ >= 0:
                arr = F.slice(arr, 1, slice_)
            else:
                k = -slice_
                arr = F.slice(arr, F.greatest(F.size(arr) - F.lit(k), F.lit(0)) + 1, k)
        return arr

    # Where values go depends on how long the array is by then.
    return Action(field, apply, _values(values), _joined if position is None else None)


def new_values(old: Mapping[str, Column], actions: Sequence[Action], inserting: bool = False) -> dict[str, Column]:
    """Field -> new value for a row the actions apply to, or that an upsert inserts.

    ``old`` has the fields there are, with their values: typed nulls when ``inserting``. Later
    actions on a field see earlier results. Fields that ``old`` lacks are created."""
    out: dict[str, Column] = {}
    for a in actions:
        if a.on_insert_only and not inserting:
            continue
        before = out.get(a.field, old.get(a.field, F.lit(None)))
        if a.rename_to is not None:
            # A missing field leaves the target as it is.
            target = out.get(a.rename_to, old.get(a.rename_to))
            out[a.rename_to] = before if target is None else F.coalesce(before, target)
        out[a.field] = a.apply(before, _v(a.value))
    return out
