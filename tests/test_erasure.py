"""Erasing devices from a table."""

from pyspark.sql import functions as F

from tagspark.operators.erasure import split_erased
from tests.conftest import rows_of_spark


def test_erasing_shuffles_ids_not_rows(spark):
    """Rows stay or go where they are read, also when the filter lets ids pass that nobody named."""
    ids = [f"{n:032x}" for n in range(6)]
    table = spark.createDataFrame([(i, "payload") for i in ids + ids[:1]] + [(None, "payload"), ("odd", "payload")], "did string, text string")
    devices = spark.createDataFrame([(f"{i}:didmd5",) for i in ids[:2]], "device string")
    kept, gone = split_erased(table, "did", devices, F.col("device") != f"{ids[5]}:didmd5")
    assert rows_of_spark(kept) == sorted([(i, "payload") for i in ids[2:]] + [(None, "payload"), ("odd", "payload")], key=repr)
    assert rows_of_spark(gone) == [(f"{ids[0]}:didmd5", 2), (f"{ids[1]}:didmd5", 1)]
