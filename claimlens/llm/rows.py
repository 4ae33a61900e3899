"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

# Bits of precision in a double's significand.
_FRACTION_BITS = 53


def nest_columns(df: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace any columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1). The result is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def pinned(df: DataFrame) -> DataFrame:
    """Freeze the partitioning so that each row stays in the same partition across jobs. Nothing is persisted."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two DataFrames row by row without a shuffle. Partition counts and per-partition row counts must match.

    This calls Spark's Java API, since the same zip in Python takes three worker processes per task.
    """
    spark = left.sparkSession
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd, encoder).toDF(), spark
    ).select("_1.*", "_2.*")
