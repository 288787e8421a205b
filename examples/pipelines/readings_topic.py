"""Stream readings from Kafka for a pipeline whose other tables are declared in SQL."""

from pyspark.sql import SparkSession

from frostline.plans.declarative import declare_streamed_readings
from frostline.sources.topics import KafkaTopic

spark = SparkSession.active()
declare_streamed_readings(spark, KafkaTopic(spark.conf.get("frostline.brokers")))
