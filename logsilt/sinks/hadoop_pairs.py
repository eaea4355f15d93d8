"""Read and write Hadoop SequenceFiles as DataFrames with a key and a binary value.

Spark's ``sequenceFile`` and ``saveAsSequenceFile`` are called directly on the JVM, because their Python
equivalents pickle every record and cannot write small integers as 64-bit keys.
"""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def write_pairs(pairs_df: DataFrame, output_dir: str, codec_class: str | None) -> None:
    """Write partition n to ``part-n`` in a new directory, using block compression if a codec is given."""
    jvm = pairs_df.sparkSession._jvm
    long_keys = pairs_df.dtypes[0][1] == "bigint"
    factories = jvm.org.apache.spark.WritableFactory
    class_tag = jvm.scala.reflect.ClassTag.Any()
    key_factory = (
        factories.longWritableFactory()
        if long_keys
        else factories.bytesWritableFactory()
    )
    rdd = getattr(pairs_df._jdf, "as")(_build_pair_encoder(jvm, long_keys)).rdd()
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    codec = jvm.scala.Option.apply(
        loader.loadClass(codec_class) if codec_class else None
    )
    as_writable = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions
    as_writable(
        rdd, class_tag, class_tag, key_factory, factories.bytesWritableFactory()
    ).saveAsSequenceFile(output_dir, codec)


def read_pairs(
    spark: SparkSession, uris: Sequence[str], long_keys: bool, n_tasks: int
) -> DataFrame:
    """Read SequenceFiles into ``key`` and ``payload`` columns, using the codec named in each file's header."""
    jvm = spark._jvm
    converters = jvm.org.apache.spark.WritableConverter
    class_tag = jvm.scala.reflect.ClassTag.Any()
    key_converter = (
        converters.longWritableConverterFn()
        if long_keys
        else converters.bytesWritableConverterFn()
    )
    # Hadoop expects comma-separated glob patterns, so escape special characters in the URIs.
    patterns = ",".join(
        re.sub(r"[][{}*?\\,]", lambda match: rf"[\x{ord(match[0]):02x}]", uri)
        for uri in uris
    )
    rdd = spark._jsc.sc().sequenceFile(
        patterns,
        1,
        class_tag,
        class_tag,
        key_converter,
        converters.bytesWritableConverterFn(),
    )
    # Coalesce to avoid quadratic overhead: Hadoop creates one task per file, and every task loads all file names.
    rdd = rdd.toJavaRDD().coalesce(n_tasks).rdd()
    return DataFrame(
        spark._jsparkSession.createDataset(rdd, _build_pair_encoder(jvm, long_keys)),
        spark,
    ).toDF("key", "payload")


def _build_pair_encoder(jvm: JavaObject, long_keys: bool) -> JavaObject:
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(
        encoders.LONG() if long_keys else encoders.BINARY(), encoders.BINARY()
    )
