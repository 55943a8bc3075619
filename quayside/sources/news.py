"""Delivered news rows: declared schema, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import yyyymmdd_to_date
from quayside.operators.merge import null_safe_key
from quayside.sources.tables import typed_columns

NEWS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("pub_date", T.IntegerType()),
        T.StructField("numarts", T.IntegerType()),
        T.StructField("counts", T.StringType()),
        T.StructField("themes", T.StringType()),
        T.StructField("locations", T.StringType()),
        T.StructField("persons", T.StringType()),
        T.StructField("organizations", T.StringType()),
        T.StructField("tone", T.StringType()),
        T.StructField("cameoeventids", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("sourceurls", T.StringType()),
        T.StructField("extraction_date", T.DateType()),
    ]
)

# The ten columns that identify an article: every source column except the counts.
ARTICLE_KEY = [
    "pub_date",
    "numarts",
    "themes",
    "locations",
    "persons",
    "organizations",
    "tone",
    "cameoeventids",
    "sources",
    "sourceurls",
]

STRING_COLUMNS = [f.name for f in NEWS_FEED_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

RAW_NEWS_COLUMNS = ["news_date", "numarts", "counts"] + ARTICLE_KEY[2:] + ["extraction_date"]


def conform_news(df: DataFrame) -> DataFrame:
    """Enforce the declared column order and types; 'nan' text becomes NULL. ``cast_error`` tells
    which value does not fit its type."""
    return typed_columns(df, NEWS_FEED_SCHEMA).withColumns(
        {c: F.when(F.col(c) != F.lit("nan"), F.col(c)) for c in STRING_COLUMNS}
    )


def validate_news(df: DataFrame) -> DataFrame:
    """For rows of ``conform_news``: adds ``news_date``, ``article_id`` and ``reject_reason`` (NULL for valid rows)."""
    news_date = yyyymmdd_to_date("pub_date")
    return df.withColumns(
        {
            "news_date": news_date,
            "article_id": null_safe_key(ARTICLE_KEY),
            "reject_reason": F.when(F.col("cast_error").isNotNull(), F.col("cast_error"))
            .when(F.col("pub_date").isNull(), F.lit("missing pub_date"))
            .when(news_date.isNull(), F.lit("pub_date is not a yyyyMMdd day"))
            .when(F.col("extraction_date").isNull(), F.lit("missing extraction_date")),
        }
    ).drop("cast_error")
