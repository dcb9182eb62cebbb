"""Taxonomy and category-rule inputs.

The taxonomy maps a category to its path (``[top,mid,leaf]``); the rules map up to three
``key=value`` clauses to a category. Both come from headerless CSV files (the delimiter is a
parameter) or from tables with the same two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln.functions.tags import strip_space


def read_taxonomy_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return spark.read.csv(path, schema="category string, path string", sep=sep, header=False, quote='"')


def read_rules_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return spark.read.csv(path, schema="category string, tag_expr string", sep=sep, header=False, quote='"')


def read_taxonomy(paths: DataFrame) -> DataFrame:
    """Trimmed category and its hierarchy list (elements are not trimmed)."""
    cleaned = F.translate(strip_space(F.col("path")), "[]", "")
    return paths.select(
        strip_space(F.col("category")).alias("category"),
        F.split(cleaned, ",", -1).alias("hierarchy"),
    )


def _clause(expr, i: int):
    return F.split_part(expr, F.lit(","), F.lit(i))


def read_category_rules(rules: DataFrame) -> DataFrame:
    """Trimmed rules with the key and value of each of up to three clauses."""
    expr = strip_space(F.col("tag_expr"))
    cols = [strip_space(F.col("category")).alias("category"), expr.alias("tag_expr")]
    for i in (1, 2, 3):
        clause = _clause(expr, i)
        cols.append(F.split_part(clause, F.lit("="), F.lit(1)).alias(f"key_{i}"))
        cols.append(F.split_part(clause, F.lit("="), F.lit(2)).alias(f"value_{i}"))
    cols.append(F.length(_clause(expr, 2)).cast("int").alias("sub_len"))
    return rules.select(*cols)


# The taxonomy rows as ``read_taxonomy`` returns them, in DuckDB SQL over ``category_paths``.
TAXONOMY_ROWS_SQL = """
SELECT trim(category) AS category,
       string_split(replace(replace(trim(path), '[', ''), ']', ''), ',') AS hierarchy
FROM category_paths
"""

# The rules with their clauses split as ``read_category_rules`` returns them, in DuckDB SQL
# over ``category_rules``.
RULE_CLAUSES_SQL = """
WITH trimmed AS (
    SELECT trim(category) AS category, trim(tag_expr) AS tag_expr FROM category_rules
), clauses AS (
    SELECT *,
           split_part(tag_expr, ',', 1) AS c1,
           split_part(tag_expr, ',', 2) AS c2,
           split_part(tag_expr, ',', 3) AS c3
    FROM trimmed
)
SELECT category, tag_expr,
       split_part(c1, '=', 1) AS key_1, split_part(c1, '=', 2) AS value_1,
       split_part(c2, '=', 1) AS key_2, split_part(c2, '=', 2) AS value_2,
       split_part(c3, '=', 1) AS key_3, split_part(c3, '=', 2) AS value_3,
       CAST(length(c2) AS INTEGER) AS sub_len
FROM clauses
"""
