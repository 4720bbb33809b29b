import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat

from tests.support import configured, collect_tuples
from tillbook.llm.arrays import CHUNK_BYTES
from tillbook.llm.frames import map_texts


def test_map_texts_bounds_chunk_size_and_preserves_session_batch_limit(spark):
    texts = spark.range(0, 100, numPartitions=1).select(
        repeat(lit("x"), CHUNK_BYTES // 10).alias("text")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100000000"}):
        chunk_size_col = map_texts(
            col("text"),
            lambda chunk: pa.array(np.full(len(chunk), len(chunk))),
            pa.int64(),
        )
        sizes = collect_tuples(texts.select(chunk_size_col))
        assert (
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "100000000"
        )
    assert len(sizes) == 100 and max(sizes) <= (11,)
