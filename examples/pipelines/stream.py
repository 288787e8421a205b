"""Streaming pipeline that declares all three tables, appending readings from the Kafka topic."""

from pyspark.sql import SparkSession

from frostline.plans.declarative import declare_stream_tables
from frostline.sources.topics import KafkaTopic

spark = SparkSession.active()
topic = KafkaTopic(spark.conf.get("frostline.brokers"))
declare_stream_tables(spark, spark.conf.get("frostline.sensors"), topic)
