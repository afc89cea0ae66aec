"""The session of the other tests serves these too."""

import zlib

import pytest
from pyspark.sql import types as T

ODD_TEXTS = [None, "", "  \n\t ", "one", "word " * 30_000, "é ß 漢字 \U0001f600 \x85", "same text of six words here", "same text of six words here"]


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""

    def build(texts, **more):
        rows = [(k, t, *(v[k] for v in more.values())) for k, t in enumerate(texts)]
        fields = [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
        return spark.createDataFrame(rows, T.StructType(fields + [T.StructField(c, T.StringType()) for c in more]))

    return build


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n
