"""Id ranges of growing tables, and exact id bitmaps for reference checks."""

import random
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from starmart.operators.id_ranges import reserve_ids
from starmart.operators.keys import id_bitmaps, orphans


def test_each_batch_starts_after_the_last(spark):
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    assert reserve_ids(spark, log, 5, last_before=lambda: 10) == 11
    unasked = lambda: 1 / 0  # the log answers; earlier rows aren't read
    assert reserve_ids(spark, log, 0, last_before=unasked) == 16
    assert reserve_ids(spark, log, 3, last_before=unasked) == 16
    assert reserve_ids(spark, log, 1, last_before=unasked) == 19


def test_a_repeated_batch_gets_its_first_id_again(spark):
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    assert reserve_ids(spark, log, 4, batch=0) == 1
    assert reserve_ids(spark, log, 6, batch=1) == 5
    assert reserve_ids(spark, log, 7, batch=1) == 5
    assert reserve_ids(spark, log, 1, batch=2) == 12


def test_orphans_equal_a_set_difference_without_broadcasts(spark):
    draw = random.Random(3)
    # Ids around the edges of bitmaps, negative and far apart ones, repeated ids and a null.
    edges = [0, 1, -1, 32767, 32768, 32769, 65536, 65537, -32768, 2**40, 2**40 + 1]
    ids = [i for i in edges if draw.random() < 0.5] + [draw.randint(1, 100_000) for _ in range(3000)] + [7, 7, None]
    keys = edges * 2 + [draw.randint(1, 100_000) for _ in range(3000)] + [None]
    other = [1, 2, 3]
    fact = spark.createDataFrame([(k, draw.randint(1, 5)) for k in keys], "ID_A long, ID_B int")
    dims = {
        "DIM_A": spark.createDataFrame([(i,) for i in ids], "id long"),
        "DIM_B": spark.createDataFrame([(i,) for i in other], "id int"),
    }
    want = fact.toPandas()
    a = want["ID_A"].dropna().astype("int64")
    b = want["ID_B"]
    counts = [("DIM_A", k, n) for k, n in a[~a.isin([i for i in ids if i is not None])].value_counts().items()]
    counts += [("DIM_B", k, n) for k, n in b[~b.isin(other)].value_counts().items()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = rows_of(orphans(fact, dims, {"DIM_A": "ID_A", "DIM_B": "ID_B"}))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == sorted(((d, int(k), int(n)) for d, k, n in counts), key=repr)


def test_dense_ids_take_a_bit_each(spark):
    bitmaps = id_bitmaps(spark.range(1, 200_001).withColumn("dimension", F.lit("DIM_A")), ["dimension"])
    assert bitmaps.count() == 7
    assert bitmaps.select(F.sum(F.bitmap_count("bits"))).first()[0] == 200_000
