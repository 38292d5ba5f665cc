"""Record cleaning: device status lines, hail reports and XML activations.

All steps are narrow (no shuffle): per-row splits, casts and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import INTEGER_TEXT, strict_decimal
from .relational import filter_field_count

ACTIVATION_SCHEMA = ("_timestamp string, _type string, `account-number` string, "
                     "`device-id` string, model string, `phone-number` string")


# A comment; character data, where the same signs are text, is matched first and kept.
XML_COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"


def split_sniffed_delimiter(lines: DataFrame, offset: int = 19, line_col: str = "line",
                            out: str = "fields") -> DataFrame:
    """Split each line on its own character at the 0-based ``offset``, literally.

    Lines too short to hold that character are dropped."""
    line = F.col(line_col)
    delim = F.substring(line, offset + 1, 1)
    pattern = F.concat(F.lit("\\Q"), delim, F.lit("\\E"))
    return lines.where(F.length(line) > offset).withColumn(out, F.split(line, pattern))


def device_status_etl(lines: DataFrame, device_id_field: int = 2, line_col: str = "line") -> DataFrame:
    """``lat, lon, date, manufacturer, model, device_id`` from 14-field device lines.

    Lines whose coordinates do not parse or are exactly 0 are dropped. Field 1
    splits on single spaces into manufacturer and model."""
    split = split_sniffed_delimiter(lines, line_col=line_col)
    f = F.col("fields")
    name = F.split(F.get(f, 1), " ")
    rows = split.where(F.size(f) == 14).select(
        strict_decimal(F.get(f, 12)).alias("lat"),
        strict_decimal(F.get(f, 13)).alias("lon"),
        F.get(f, 0).alias("date"),
        F.get(name, 0).alias("manufacturer"),
        F.coalesce(F.get(name, 1), F.lit("")).alias("model"),
        F.get(f, device_id_field).alias("device_id"))
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                      & (F.col("lat") != 0) & (F.col("lon") != 0))


def hail_detections(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``time, lat, lon, size`` of 10-field hail lines whose severe probability is exactly ``100``.

    Drops the ``#ZTIME`` header and rows with ``-999`` in fields 7 to 9. ``time`` is the
    text ``yyyyMMddHHmmss`` as written, ``size`` null when it is no number."""
    f = F.col("fields")
    kept = filter_field_count(lines, line_col, ",", 10).where(
        (F.get(f, 0) != "#ZTIME")
        & (F.get(f, 7) != "-999") & (F.get(f, 8) != "-999") & (F.get(f, 9) != "-999")
        & (F.get(f, 7) == "100"))
    found = kept.select(F.get(f, 0).alias("time"), strict_decimal(F.get(f, 2)).alias("lat"),
                        strict_decimal(F.get(f, 1)).alias("lon"), strict_decimal(F.get(f, 9)).alias("size"))
    return found.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def hail_severe_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lat, lon`` of the severe detections that ``hail_detections`` keeps."""
    return hail_detections(lines, line_col).select("lat", "lon")


def activation_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per ``activation`` element at any depth of each XML document.

    Comments are no content and go first. Elements are cut out of the document, then each is parsed by Spark's XML
    reader, which decodes entities; surrounding white space is kept."""
    visible = F.regexp_replace(F.col(content_col), XML_COMMENT, "$1")
    elements = files.select(
        "file",
        F.explode(F.regexp_extract_all(
            visible,
            F.lit(r"(?s)<activation(?:\s[^>]*?)?(?:/>|>.*?</activation\s*>)"), 0)).alias("element"))
    parsed = elements.select("file", F.from_xml("element", ACTIVATION_SCHEMA,
                                                {"ignoreSurroundingSpaces": "false",
                                                 "rowTag": "activation"}).alias("a"))
    return parsed.select(
        "file",
        F.when(F.col("a._timestamp").rlike(INTEGER_TEXT),
               F.timestamp_seconds(F.col("a._timestamp").try_cast("bigint"))).alias("activated_at"),
        F.col("a._type").alias("type"),
        F.col("a.`account-number`").alias("account_number"),
        F.col("a.`device-id`").alias("device_id"),
        F.col("a.model").alias("model"),
        F.col("a.`phone-number`").alias("phone_number"))


def account_models(activations: DataFrame) -> DataFrame:
    """``account_model = account-number:model`` for activations holding both children."""
    return (activations.where(F.col("account_number").isNotNull() & F.col("model").isNotNull())
                       .select(F.concat("account_number", F.lit(":"), "model").alias("account_model")))
