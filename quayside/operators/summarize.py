"""Article summaries with a caller-supplied model, run on executors in Arrow batches.

The model is any callable from a list of texts to a list of summaries; it is built once per
task by ``model_factory`` so that a large pretrained model loads once, not once per row.
The default is an extractive stand-in that keeps the leading sentences, since no pretrained
summariser ships with the library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The summarised slice: characters 200 to 3,500 of the article text.
SLICE_START, SLICE_END = 200, 3500

_SENTENCE = re.compile(r"[^.!?]+[.!?]+|[^.!?]+$")


def lead_sentences(max_sentences: int = 3, min_words: int = 30) -> Callable[[list[str]], list[str]]:
    """Extractive stand-in: the first sentences, extended until ``min_words`` are covered."""

    def summarise(texts: list[str]) -> list[str]:
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            sentences = [s.strip() for s in _SENTENCE.findall(text) if s.strip()]
            picked, words = [], 0
            for s in sentences:
                if len(picked) >= max_sentences and words >= min_words:
                    break
                picked.append(s)
                words += len(s.split())
            out.append(" ".join(picked))
        return out

    return summarise


def summarize_articles(
    df: DataFrame,
    text_col: str,
    model_factory: Callable[[], Callable[[list[str]], list[str]]] = lead_sentences,
    key_cols: list[str] | None = None,
) -> DataFrame:
    """Adds ``summary`` for the characters 200-3500 of ``text_col`` (1-based 201, 3300 long)."""
    keys = key_cols or [c for c in df.columns if c != text_col]
    sliced = df.select(*keys, F.substring(F.col(text_col), SLICE_START + 1, SLICE_END - SLICE_START).alias("_slice"))
    out_schema = T.StructType([f for f in sliced.schema.fields if f.name != "_slice"] + [T.StructField("summary", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            texts = pdf["_slice"].tolist()
            pdf = pdf.drop(columns=["_slice"])
            pdf["summary"] = model([t if isinstance(t, str) else None for t in texts])
            yield pdf

    return sliced.mapInPandas(run, out_schema)
