"""Read and parse metadata files: one JSON document per match delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trackspark.functions.strict_json import decode_object, is_json_value
from trackspark.operators.ordered import with_row_number
from trackspark.schemas import (
    MATCH_DOCUMENT_SCHEMA,
    MATCH_METADATA,
    METADATA_FILES,
    STRING,
    TableSpec,
    extend_schema,
)
from trackspark.sources.filesystem import Location
from trackspark.sources.tables import read_table, get_table_path

FILE_SUFFIX = "_metadata.json"

QUARANTINED_DOCUMENTS = TableSpec(
    "quarantined_documents", extend_schema(METADATA_FILES.schema, fault=STRING)
)


def read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents (``delivery_id``, ``file_name``, ``body``) in ``data_dir``.

    The directory contains either the ``metadata_files`` table or raw files. Raw files are assigned
    a ``delivery_id`` in order of modification time, then file name.
    """
    if Location(spark, get_table_path(data_dir, METADATA_FILES)).exists():
        return read_table(spark, data_dir, METADATA_FILES)
    text_df = spark.read.text(
        str(data_dir), wholetext=True, pathGlobFilter=f"*{FILE_SUFFIX}"
    )
    files = text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_modification_time AS modified",
        "value AS body",
    )
    return with_row_number(files, ["modified", "file_name"], "delivery_id").drop(
        "modified"
    )


def parse_metadata_files(files: DataFrame) -> DataFrame:
    """Parse each body into a match document, recording a fault if it is invalid.

    The result contains ``delivery_id``, ``file_name`` and the document's fields. ``fault`` and
    ``body`` are populated only for invalid documents.
    """
    body, value = col("body"), col("value")
    fault = (
        when(value.isNull() & ~is_json_value(body), "undecodable")
        .when(value.isNull(), "wrong_type")
        .when(value["id"].isNull(), "missing_id")
    )
    parsed_documents = files.select(
        "*", decode_object(body, MATCH_DOCUMENT_SCHEMA).alias("value")
    )
    return parsed_documents.withColumn("fault", fault).select(
        "delivery_id",
        "file_name",
        "value.*",
        "fault",
        when(col("fault").isNotNull(), body).alias("body"),
    )


def get_valid_documents(parsed_documents: DataFrame) -> DataFrame:
    """Return the valid documents with the ``match_metadata`` schema."""
    return parsed_documents.filter("fault IS NULL").select(*MATCH_METADATA.columns)


def get_invalid_documents(parsed_documents: DataFrame) -> DataFrame:
    """Return the documents to quarantine, with their raw body and fault."""
    return parsed_documents.filter("fault IS NOT NULL").select(
        *QUARANTINED_DOCUMENTS.columns
    )
