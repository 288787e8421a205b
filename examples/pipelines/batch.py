"""Batch pipeline that declares all three tables from the sensors and readings exports."""

from pyspark.sql import SparkSession

from frostline.plans.declarative import declare_batch_tables

spark = SparkSession.active()
declare_batch_tables(
    spark, spark.conf.get("frostline.sensors"), spark.conf.get("frostline.readings")
)
