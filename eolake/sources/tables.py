"""Readers for the hub's Parquet tables, each with a declared schema.

Declaring the schema keeps every reader independent of file footers (no schema inference pass over
thousands of files) and makes a delivery with a drifting schema fail at the scan instead of later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "grid_values": (
        "valid_time timestamp_ntz, lat double, lon double, variable string, level_type string, level int, "
        "step_h int, base_time timestamp_ntz, value double, units string, ingested_at timestamp_ntz, "
        "source_file string"
    ),
    "swath_pixels": (
        "pix_id bigint, satellite string, pass_id string, scan_line int, pixel int, scan_time timestamp_ntz, "
        "lon double, lat double, bt_ch4 double, refl_ch2 double"
    ),
    "scene_pixels": (
        "scene_id string, band string, row int, col int, dn int, epsg int, ulx double, uly double, "
        "pixel_m double, acquired timestamp_ntz"
    ),
    "point_series": (
        "coverage_id string, location string, lat double, lon double, parameter string, variable string, "
        "unit string, t_values array<string>, values array<double>, requested_at timestamp_ntz"
    ),
    "collections": (
        "collection_id string, title string, description string, license string, short_description string, "
        "keywords array<string>, providers array<struct<name:string,roles:array<string>,url:string>>, "
        "extent struct<spatial:struct<bbox:array<array<double>>>,temporal:struct<interval:array<array<string>>>>, "
        "item_folder_level string, item_config_optional boolean, thumbnail_regex string, overview_regex string, "
        "additional_property_keys array<string>, item_asset_ignore_list array<string>, "
        "item_date_override string, created timestamp_ntz"
    ),
    "catalog_items": (
        "item_id string, collection string, datetime timestamp_ntz, start_datetime timestamp_ntz, "
        "end_datetime timestamp_ntz, bbox array<double>, "
        "geometry struct<type:string,coordinates:array<array<array<double>>>>, cloud_cover double, "
        "platform string, instrument string, title string, storage_tier string, order_status string, "
        "federation_backends array<string>, properties_json string, "
        "links array<struct<rel:string,href:string,type:string,title:string>>, "
        "assets array<struct<key:string,href:string,type:string,title:string,roles:array<string>>>, "
        "updated timestamp_ntz"
    ),
    "object_listing": (
        "key string, bucket string, size bigint, last_modified timestamp_ntz, etag string, content string"
    ),
    "notifications": (
        "msg_id bigint, received_at timestamp_ntz, class string, expver string, stream string, type string, "
        "levtype string, param string, date string, time string, step string"
    ),
    "order_events": (
        "event_id bigint, order_id string, product_id string, status string, event_time timestamp_ntz, "
        "storage_tier string, backend string, message string"
    ),
    "training_samples": (
        "sample_id bigint, grp int, features array<float>, class_label int, binary_label int"
    ),
    "eval_scores": (
        "eval_id bigint, model string, sample_id bigint, label int, predicted int, score double"
    ),
    "training_log": (
        "run_id string, epoch int, batch int, batch_size int, loss double, phase string, "
        "logged_at timestamp_ntz"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the hub from folder `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream, whether it is a single Parquet file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches the table alone: streams take no path of a single file, but list what a pattern finds.
    return reader.parquet(table_path(root, f"[{name[0]}]{name[1:]}"))
