"""Results do not depend on the shuffle partition count, on row order, or on other stations being present."""

from brinescope.operators.labels import classify
from brinescope.operators.resample import resample_hourly
from brinescope import profiles as P
from brinescope.plans import buoys


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_labels_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(buoys.label_pier_hours(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(buoys.label_pier_hours(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a


def test_one_station_alone_gives_its_own_rows(spark, small_dir):
    clean = buoys.cleaned(spark, small_dir, ("pier",), P.PIER_COLUMNS).drop("profile")
    ids = sorted(r[0] for r in clean.select("station_id").distinct().collect())
    together = rows_of(classify(buoys.hourly(clean, P.PIER_COLUMNS), P.PIER_RULES).where(f"station_id = {ids[0]}"))
    alone_input = clean.where(f"station_id = {ids[0]}")
    alone = rows_of(classify(buoys.hourly(alone_input, P.PIER_COLUMNS), P.PIER_RULES))
    assert together == alone and together


def test_resample_ignores_row_order(spark, small_dir):
    clean = buoys.cleaned(spark, small_dir, ("pier",), P.PIER_COLUMNS).drop("profile")
    shuffled = clean.repartition(5).orderBy("water_temp")
    a = rows_of(resample_hourly(clean, ["station_id"], P.PIER_COLUMNS))
    b = rows_of(resample_hourly(shuffled, ["station_id"], P.PIER_COLUMNS))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for u, v in zip(x[2:], y[2:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-9 * max(1.0, abs(u))
