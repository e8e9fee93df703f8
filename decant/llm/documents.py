"""Input checks and preparation for the operators that compare rows with each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from decant.llm.tasks import text_bytes


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any non-null key occurs more than once."""
    return (
        not df.filter(isnotnull(key))
        .groupBy(col(key).alias("key"))
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def deduplicate_by_id(df: DataFrame, id_col: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each id. All rows with a null id are kept.

    The duplicate check reads only the id column, so a table with unique ids avoids a shuffle of full rows.
    """
    if not has_duplicate_keys(df, id_col):
        return df
    packed = df.select(
        col(id_col).alias("id"),
        struct(*order_by).alias("rank"),
        struct("*").alias("row"),
    )
    deduplicated = (
        packed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(max_by("row", "rank").alias("row"))
    )
    return deduplicated.select("row.*").union(df.filter(isnull(id_col)))


def select_texts_with_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and the text as bytes, dropping rows with a null id."""
    return documents.filter(isnotnull(id_col)).select(
        col(id_col).cast("long").alias("doc_id"), text_bytes(text_col)
    )
