"""Readers for the trip inputs kept together in one folder.

A data folder holds ``raw_trips`` (the raw table after earlier loads),
``landed_trips`` and ``legacy_trips`` (the landing area's monthly files, with a
``source_file`` column naming each file) and ``landed_files`` (a listing of the
landing folder), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trips")


def landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_trips")


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_trips")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def landed_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The landing area's trip tables, modern layout first."""
    return [landed_trips(spark, data_dir), legacy_trips(spark, data_dir)]
