"""The study covers every kind of buoy and array station, and its reports agree with each other."""

from pyspark.sql import functions as F

from brinescope.plans import study
from brinescope.plans.study import core_points, regimes_of, without_unmeasured


def test_study_reports_on_every_profile(spark, small_dir, tmp_path):
    metrics = study.multi_site_study(spark, small_dir, str(tmp_path))
    stations = spark.read.parquet(f"{small_dir}/stations.parquet").select("station_id", "profile")
    compared = {r.profile: r.n for r in metrics.join(stations, "station_id").groupBy("profile").agg(F.count_distinct("model").alias("n")).collect()}
    assert compared == {"pier": 3, "upwelling": 3, "array": 3}
    for profile in compared:
        tables = {n: spark.read.parquet(str(tmp_path / profile / n)) for n in ("core_points", "regimes", "cluster_profile", "pca_projection")}
        points = tables["core_points"].count()
        assert points > 0 and tables["regimes"].count() == tables["pca_projection"].count() == points
        assert tables["cluster_profile"].agg(F.sum("size")).first()[0] == points


def test_parameters_a_station_never_measures_do_not_hide_its_hours(spark):
    hours = spark.range(60).select(F.lit(1).cast("long").alias("station_id"), F.timestamp_seconds(F.col("id") * 3600).alias("hour"),
                                   (F.col("id") % 2 * 10.0 + F.rand(1)).alias("a"), F.lit(None).cast("double").alias("b"))
    assert core_points(hours, ["a", "b"]).count() == 0
    found = regimes_of(core_points(without_unmeasured(hours, ["a", "b"]), ["a", "b"]), k=2, starts=3).join(hours, ["station_id", "hour"])
    assert found.count() == 60 and found.where(F.col("cluster") != (F.col("a") > 5).cast("int")).count() == 0
