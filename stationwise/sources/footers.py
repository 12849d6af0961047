"""Read Parquet footer metadata without triggering a Spark job."""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def read_file_schema(spark: SparkSession, file_uri: str) -> StructType:
    """Return the schema stored in the file's footer."""
    class_name = "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
    converter = _get_java_class(spark._jvm, class_name)(
        spark._jsparkSession.sessionState().conf()
    )
    schema = converter.convert(
        _read_footer(spark, file_uri).getFileMetaData().getSchema()
    )
    return StructType.fromJson(json.loads(schema.json()))


def read_decoded_size(spark: SparkSession, file_uri: str) -> int | None:
    """Estimate the decoded size as eight bytes per value plus all unencoded BINARY data.

    Returns None if the writer did not record the unencoded size of a BINARY column.
    """
    total_bytes = 0
    for row_group in _to_python_list(_read_footer(spark, file_uri).getBlocks()):
        for column_chunk in _to_python_list(row_group.getColumns()):
            total_bytes += 8 * column_chunk.getValueCount()
            if column_chunk.getType().name() == "BINARY":
                stats = column_chunk.getSizeStatistics()
                binary_bytes = stats and stats.getUnencodedByteArrayDataBytes().orElse(
                    None
                )
                if binary_bytes is None:
                    return None
                total_bytes += binary_bytes
    return total_bytes


def _read_footer(spark: SparkSession, file_uri: str):
    uri_cls, path_cls, input_file_cls, reader_cls, options_cls = (
        _get_java_class(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.parquet.HadoopReadOptions",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = input_file_cls.fromPath(path_cls(uri_cls(file_uri)), hadoop_conf)
    reader = reader_cls.open(input_file, options_cls.builder(hadoop_conf).build())
    try:
        return reader.getFooter()
    finally:
        reader.close()


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)


def _to_python_list(java_list) -> list:
    return [java_list.get(index) for index in range(java_list.size())]
