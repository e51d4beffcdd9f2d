import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # columns that the operators also return or use must not disturb them
    T.StructField("score", T.StringType()), T.StructField("kept", T.StringType()), T.StructField("size", T.StringType()),
    T.StructField("_id", T.StringType()), T.StructField("_text", T.StringType())])


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text[, source]) rows."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, None, "x", "x", "x", "x", "x")
                                      for r in rows], DOCUMENTS).repartition(3)

    return make
