"""Cleaning jobs: device status lines, hail reports and XML activation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import utc_timestamp
from ..operators import etl, storms, visits
from ..session import fresh_path
from ..sources import sinks
from .common import table, write_lines, written_rows

def device_status_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    return etl.device_status_etl(table(spark, base_dir, "device_lines"))


def write_device_status(spark: SparkSession, base_dir: str) -> str:
    """Write cleaned device records as unquoted comma lines; returns the folder."""
    path = fresh_path(spark, "device_status")
    sinks.sink_delimited_text(device_status_etl(spark, base_dir), path, ",")
    return path


def read_device_status(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned device lines back; lines that do not hold exactly six fields are skipped."""
    f = F.split(F.col("value"), ",")
    return (spark.read.text(path).where(F.size(f) == 6)
                 .select(F.get(f, 0).try_cast("double").alias("lat"),
                         F.get(f, 1).try_cast("double").alias("lon"),
                         F.get(f, 2).alias("date"), F.get(f, 3).alias("manufacturer"),
                         F.get(f, 4).alias("model"), F.get(f, 5).alias("device_id")))


def device_status_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device records cleaned into lat, lon, date, maker, model and device id, also written as comma text.

    The fields may hold commas, which unquoted text can't tell from separators, so
    the result is the rows themselves."""
    rows = written_rows(spark, device_status_etl(spark, base_dir), "device_status")
    sinks.sink_delimited_text(rows, fresh_path(spark, "device_status"), ",")
    return rows


def hail_severe_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of severe hail detections."""
    return etl.hail_severe_points(table(spark, base_dir, "hail_lines"))


def parse_activations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation records of every XML file, flattened and typed."""
    return etl.activation_records(table(spark, base_dir, "activation_xml"))


def account_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``account-number:model`` per activation, written as text lines."""
    lines = etl.account_models(parse_activations(spark, base_dir))
    return write_lines(spark, lines, "account_models", "account_model")


def hail_storms_job(spark: SparkSession, base_dir: str, max_km: float = 50.0, max_minutes: int = 60) -> DataFrame:
    """Severe hail detections joined into storms, with duration, centre and largest hail size."""
    found = etl.hail_detections(table(spark, base_dir, "hail_lines"))
    return storms.storms(found.select(utc_timestamp(F.col("time")).alias("ts"), "lat", "lon", "size"), max_km, max_minutes)


def device_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each device was seen, how often it reported and how far it moved."""
    written = F.col("date")
    digits = F.when(written.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.regexp_replace(written, "[-:]", ""))
    return visits.tracks(device_status_etl(spark, base_dir).select("device_id", utc_timestamp(digits).alias("ts"), "lat", "lon"))
