"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.arrays import CHUNK_BYTES, chunk_slices
from tillbook.operators.dedup import first_per_key, nulls_last
from tillbook.operators.joins import fits_broadcast

BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, a plain column may be recomputed per element."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in [0, count). An unguarded `sequence` would count down for an empty range."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def split_non_empty(text: Column, pattern: str) -> Column:
    """Split text on a regular expression and drop empty tokens."""
    return array_remove(split(text, pattern), "")


def attach(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def _limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to `BATCH_BYTES`, unless the session already sets a limit.

    A task holds several off-heap copies of its batch, and Spark's default is suited to short rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _with_memory_release(batches: Iterator) -> Iterator:
    """Release unused Arrow memory after each batch, so reused Python workers do not retain their peak allocation."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in chunks of bounded size."""

    @arrow_udf(from_arrow_type(return_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_memory_release(batches):
            yield pa.concat_arrays(
                [func(batch[chunk]).cast(return_type) for chunk in chunk_slices(batch)]
            )

    _limit_batch_size(SparkSession.active())
    return process_batches(texts)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map `func` over size-bounded chunks of rows with a `text` column. `func` returns the columns of `schema`."""
    column_names = [field.split()[0] for field in schema.split(", ")]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_release(batches):
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield pa.record_batch(list(func(batch[chunk])), column_names)

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size fits. Otherwise its join is shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def exclude_ids(docs: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Anti-join documents against the materialized, single-column `ids_df`. Documents with a null id are kept."""
    excluded_df = broadcast_if_small(ids_df.toDF("gone"))
    return docs.join(excluded_df, docs[id_col] == excluded_df["gone"], "left_anti")


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts first. All rows with a null id are kept.

    Ids are counted first so that texts are shuffled only if duplicates exist.
    """
    has_id = col(id_col).isNotNull()
    if (
        docs.where(has_id)
        .groupBy(col(id_col).alias("id"))
        .count()
        .where("count > 1")
        .count()
        == 0
    ):
        return docs
    keyed_df = docs.where(has_id).select(
        col(id_col).alias("id"), struct("*").alias("row")
    )
    deduplicated_df = first_per_key(
        keyed_df, ["id"], nulls_last([col("row")[text_col], col("row").cast("string")])
    )
    return deduplicated_df.select("row.*").union(docs.where(~has_id))
