"""S3-compatible object-store access configured from the environment.

Store settings travel as per-read Hadoop options (``fs.s3a.*``), which Spark's
file sources merge into the Hadoop configuration of that read only, so the
session is never modified.  Secrets are never logged: the configuration's
``repr`` masks them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ridelens.session import scratch_path
from ridelens.sources.csv_files import read_csv_text, type_by_name
from ridelens.sources.schemas import TRIP_SCHEMA, ZONE_SCHEMA
from ridelens.sources.tables import TRIPS, ZONES, table_path

# Environment variables naming the store.
ENV_ENDPOINT = "S3_ENDPOINT_URL"
ENV_PORT = "S3_PORT"
ENV_ACCESS_KEY = "AWS_ACCESS_KEY_ID"
ENV_SECRET_KEY = "AWS_SECRET_ACCESS_KEY"
ENV_DATA_BUCKET = "TRIP_DATA_BUCKET"
ENV_OUTPUT_BUCKET = "REPORT_BUCKET"
ENV_SSL = "S3_SSL_ENABLED"


@dataclass(frozen=True)
class ObjectStoreConfig:
    endpoint: str
    bucket: str
    access_key: str = field(default="", repr=False)
    secret_key: str = field(default="", repr=False)
    output_bucket: str | None = None
    ssl: bool = True
    scheme: str = "s3a"

    def __repr__(self) -> str:
        return (
            f"ObjectStoreConfig(endpoint={self.endpoint!r}, bucket={self.bucket!r}, "
            f"access_key={'***' if self.access_key else ''!r}, secret_key='***', ssl={self.ssl})"
        )

    def uri(self, key: str, bucket: str | None = None) -> str:
        """URI of an object key in the data bucket (or ``bucket``)."""
        b = bucket or self.bucket
        if self.scheme == "file":
            return f"file://{b.rstrip('/')}/{key.lstrip('/')}"
        return f"{self.scheme}://{b}/{key.lstrip('/')}"

    def reader_options(self) -> dict[str, str]:
        """Per-read Hadoop options for the S3A connector (path-style access)."""
        if self.scheme != "s3a":
            return {}
        return {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": "true",
            "fs.s3a.connection.ssl.enabled": "true" if self.ssl else "false",
        }


def config_from_env(environ: Mapping[str, str] | None = None, scheme: str = "s3a") -> ObjectStoreConfig:
    """Build the store configuration from environment variables.

    The endpoint is ``S3_ENDPOINT_URL`` joined with ``S3_PORT`` when one is
    given; TLS stays on unless ``S3_SSL_ENABLED`` is ``false``.
    """
    env = os.environ if environ is None else environ
    endpoint = env.get(ENV_ENDPOINT, "")
    port = env.get(ENV_PORT, "")
    if endpoint and port:
        endpoint = f"{endpoint}:{port}"
    return ObjectStoreConfig(
        endpoint=endpoint,
        bucket=env[ENV_DATA_BUCKET],
        access_key=env.get(ENV_ACCESS_KEY, ""),
        secret_key=env.get(ENV_SECRET_KEY, ""),
        output_bucket=env.get(ENV_OUTPUT_BUCKET),
        ssl=env.get(ENV_SSL, "true").lower() != "false",
        scheme=scheme,
    )


def object_store_scan(spark: SparkSession, config: ObjectStoreConfig, key: str, schema=TRIP_SCHEMA) -> DataFrame:
    """Headered CSV objects under ``key``, typed by column name."""
    text = read_csv_text(spark, config.uri(key), config.reader_options())
    return type_by_name(text, schema)


def load_trips_and_zones(
    spark: SparkSession, config: ObjectStoreConfig, trips_key: str, zones_key: str
) -> tuple[DataFrame, DataFrame]:
    """Trips and zones read the same way from the same store."""
    return (
        object_store_scan(spark, config, trips_key, TRIP_SCHEMA),
        object_store_scan(spark, config, zones_key, ZONE_SCHEMA),
    )


def load_tables(spark: SparkSession, config: ObjectStoreConfig, trips_key: str, zones_key: str) -> str:
    """Load trips and zones from CSV objects into a new folder of input tables.

    Any job can then run on the returned folder.  The CSV text is parsed once,
    however many reports read the tables.
    """
    folder = scratch_path(spark, "store-tables")
    trips, zones = load_trips_and_zones(spark, config, trips_key, zones_key)
    trips.write.parquet(table_path(folder, TRIPS))
    zones.write.parquet(table_path(folder, ZONES))
    return folder
