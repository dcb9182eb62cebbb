"""Passing documents through Python in batches without changing their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_as_text(docs: DataFrame) -> DataFrame:
    """``docs`` with doc_id as text. Beside a null, pandas holds whole numbers as floats, which
    lose digits above 2^53; text stays as it is."""
    return docs.withColumn("doc_id", F.col("doc_id").cast("string"))


def id_as_number(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("doc_id").cast("long"))


def map_documents(docs: DataFrame, function, schema: str) -> DataFrame:
    """``docs.mapInPandas(function, schema)``, where ``function`` sees doc_id as text and passes it on."""
    return id_as_number(id_as_text(docs).mapInPandas(function, schema.replace("doc_id long", "doc_id string")))
