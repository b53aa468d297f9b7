"""Helpers for keying documents and isolating input columns from the operators' internal columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

DOC_KEY = ["doc", "tag"]
ALL_COLUMNS = ("*",)

_MISSING_ID = 2**63 - 1


def with_doc_key(
    docs: DataFrame, passthrough_cols: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Return each row's `DOC_KEY` and non-null `text`. The key is never null and defines the document sort order.

    `passthrough_cols` are nested in the `row` struct to avoid name collisions with internal columns.
    """
    text = coalesce(col("text"), lit(""))
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MISSING_ID)).alias("doc"),
        xxhash64(text).alias("tag"),
        text.alias("text"),
        struct(*passthrough_cols).alias("row"),
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` and `text` of each document, deduplicated by key."""
    return with_doc_key(docs).drop("row").dropDuplicates(DOC_KEY)


def to_doc_id(doc: Column) -> Column:
    """Convert the `doc` key column back to a document id, mapping the missing-id sentinel to null."""
    return nullif(doc, lit(_MISSING_ID))


def unwrap_row(df: DataFrame, *col_names: str, **computed_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append the named and computed columns, which replace fields of the same name."""
    result_cols = {name: col(name) for name in col_names} | computed_cols
    input_cols = {
        name: col("row")[name]
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    }
    return df.select(
        *(column.alias(name) for name, column in (input_cols | result_cols).items())
    )
