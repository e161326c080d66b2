"""Tag strings and the provider view.

A tag is ``<provider>_<label>``. Tags arrive as comma-separated strings and are stored as
ordered arrays that may hold repeats and empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagspark.functions._util import as_col

# The eight provider keys of the provider view, in the order they are reported, each with
# the tag prefixes filed under it: labels of prefix "mh" are reported under "md", and the
# other seven keys take their own prefix. Tags with any other prefix are left out.
DEFAULT_PROVIDERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("md", ("mh",)),
    ("td", ("td",)),
    ("up", ("up",)),
    ("am", ("am",)),
    ("qx", ("qx",)),
    ("kd", ("kd",)),
    ("sz", ("sz",)),
    ("ap", ("ap",)),
)


def split_tags_keep_empty(c: Column | str) -> Column:
    """Split on every comma, keeping empty pieces: ``'a,b,'`` gives ``['a','b','']``.

    ``''`` gives ``['']`` and null stays null. Nothing is trimmed.
    """
    return F.split(as_col(c), ",", -1)


def split_tags_drop_trailing(c: Column | str) -> Column:
    """Split on commas and drop trailing empty pieces: ``'a,b,'`` gives ``['a','b']``.

    Inner empty pieces stay (``'a,,b'`` gives ``['a','','b']``); ``''`` and ``',,'`` give
    ``[]``; null stays null. Nothing is trimmed.
    """
    v = F.rtrim(as_col(c), F.lit(","))
    return F.when(v == "", F.array().cast("array<string>")).otherwise(F.split(v, ",", -1))


def join_tags(c: Column | str) -> Column:
    """Join a tag array with commas in stored order; ``[]`` gives ``''`` and null stays null."""
    return F.array_join(as_col(c), ",")


def _stripped(t: Column) -> Column:
    return F.rtrim(t, F.lit("_"))


def tag_prefix(t: Column | str) -> Column:
    """Text before the first ``_`` after trailing ``_`` are stripped (the whole tag if none)."""
    return F.substring_index(_stripped(as_col(t)), "_", 1)


def tag_label(t: Column | str) -> Column:
    """Text between the first and second ``_`` (or to the end) after trailing ``_`` are
    stripped; null when no ``_`` remains. ``'td_a_b'`` gives ``'a'``, ``'td__x'`` gives ``''``.
    """
    s = _stripped(as_col(t))
    return F.when(s.contains("_"), F.substring_index(F.substring_index(s, "_", 2), "_", -1))


def provider_key(t: Column | str, providers=DEFAULT_PROVIDERS) -> Column:
    """The provider key a tag is filed under, or null when its prefix has none or it has no
    label. Plain string functions only, so it stays cheap per element."""
    s = _stripped(as_col(t))
    prefix = F.substring_index(s, "_", 1)
    key = None
    for k, prefixes in providers:
        cond = prefix.isin(*[F.lit(p) for p in prefixes])
        key = F.when(cond, F.lit(k)) if key is None else key.when(cond, F.lit(k))
    return F.when(s.contains("_"), key)


def provider_entries(tags: Column | str, providers=DEFAULT_PROVIDERS) -> Column:
    """Each tag, in order, as ``struct(key, label)``: its provider key (null if none) and
    label. Null tags give ``[]``. Parse once, then pick labels per key with
    :func:`labels_under`."""
    arr = F.coalesce(as_col(tags), F.array().cast("array<string>"))
    return F.transform(arr, lambda t: F.struct(provider_key(t, providers).alias("key"), tag_label(t).alias("label")))


def labels_under(entries: Column | str, key: str) -> Column:
    """Labels of the entries filed under ``key``, in tag order with repeats."""
    kept = F.filter(as_col(entries), lambda e: F.coalesce(e["key"] == F.lit(key), F.lit(False)))
    return F.transform(kept, lambda e: e["label"])


def provider_labels(tags: Column | str, prefixes: tuple[str, ...]) -> Column:
    """Labels of the tags whose prefix is one of ``prefixes``, in tag order with repeats.

    Tags with no ``_`` left after stripping trailing ``_`` carry no label and are skipped.
    Null tags give ``[]``.
    """
    return labels_under(provider_entries(tags, (("__k", tuple(prefixes)),)), "__k")


def tags_by_provider(tags: Column | str, providers=DEFAULT_PROVIDERS) -> Column:
    """Provider view of a tag array: a map holding every provider key with its labels.

    The map always has all keys of ``providers``; null tags give empty lists everywhere.
    Runs as a per-row expression, so it needs no shuffle.
    """
    entries = provider_entries(tags, providers)
    keys = F.array(*[F.lit(k) for k, _ in providers])
    values = F.array(*[labels_under(entries, k) for k, _ in providers])
    return F.map_from_arrays(keys, values)
