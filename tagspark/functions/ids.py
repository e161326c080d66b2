"""Device id rules.

Device keys come in two kinds: ``<UPPER-CASE UUID>:ifa`` for advertising ids and
``<32 characters>:didmd5`` for hashed device ids. Raw ids reach us from several kinds of
files, each with its own rule; the three rules below are deliberately kept apart because
they disagree on case, odd lengths and suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagspark.functions._util import as_col

# Suffixes that mark the kind of a device key.
IFA_SUFFIX = ":ifa"
MD5_SUFFIX = ":didmd5"


def normalize_device_id(c: Column | str) -> Column:
    """Suffix a raw id by its kind, leaving anything else as it is.

    A 36-character id with a dash becomes ``upper(id) + ':ifa'``; a 32-character id without
    a dash becomes ``id + ':didmd5'`` with its case kept; every other value (already
    suffixed, padded, truncated, empty) passes through unchanged, and null stays null.
    The rule is idempotent. Lengths count characters.
    """
    v = as_col(c)
    n = F.char_length(v)
    dashed = v.contains("-")
    return (
        F.when(dashed & (n == 36), F.concat(F.upper(v), F.lit(IFA_SUFFIX)))
        .when(~dashed & (n == 32), F.concat(v, F.lit(MD5_SUFFIX)))
        .otherwise(v)
    )


def has_device_id_shape(c: Column | str) -> Column:
    """True for values of exactly 32 or 36 characters, the only lengths a bare id can have."""
    return F.char_length(as_col(c)).isin(32, 36)


def canonical_device_id(c: Column | str) -> Column:
    """Canonical key of an id of 32 or 36 characters, null for any other length.

    With a dash: ``upper(id) + ':ifa'``; without: ``lower(id) + ':didmd5'``. Either length is
    accepted for either kind and hex digits are not checked.
    """
    v = as_col(c)
    return F.when(
        has_device_id_shape(v),
        F.when(v.contains("-"), F.concat(F.upper(v), F.lit(IFA_SUFFIX))).otherwise(
            F.concat(F.lower(v), F.lit(MD5_SUFFIX))
        ),
    )


def fold_lookup_key(c: Column | str) -> Column:
    """Lookup key of a raw line: lower-cased, then upper-cased if it contains a dash.

    No suffix is added and nothing is trimmed. Callers drop lines of three characters or
    fewer before folding (see :func:`is_lookup_line`).
    """
    v = F.lower(as_col(c))
    return F.when(v.contains("-"), F.upper(v)).otherwise(v)


def is_lookup_line(c: Column | str) -> Column:
    """Lines longer than three characters are kept as lookup keys."""
    return F.char_length(as_col(c)) > 3


def unify_device_key(c: Column | str) -> Column:
    """One spelling for keys that differ only in case or in a missing suffix.

    A known suffix is taken off first. 36 characters with a dash give ``upper + ':ifa'``, 32
    without one ``lower + ':didmd5'``; any other key stays as it is.
    """
    v = as_col(c)
    bare = F.regexp_replace(v, rf"({MD5_SUFFIX}|{IFA_SUFFIX})\z", "")
    n, dashed = F.char_length(bare), bare.contains("-")
    return (
        F.when(dashed & (n == 36), F.concat(F.upper(bare), F.lit(IFA_SUFFIX)))
        .when(~dashed & (n == 32), F.concat(F.lower(bare), F.lit(MD5_SUFFIX)))
        .otherwise(v)
    )
