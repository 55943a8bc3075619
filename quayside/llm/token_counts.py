"""Token counts of whole texts by a compiled byte-pair vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, unpacked
from quayside.llm.transducer import Tables, count_tokens
from quayside.sources.tables import read_table

#: Characters that one step of a task works on at once; bounds its memory, not the texts.
CHUNK_CHARS = 400_000
CONTEXT_TOKENS = 4096


def load_tables(model_file: str) -> Tables:
    """Compiles the ordinary pieces of a SentencePiece byte-pair model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
    return Tables({model.id_to_piece(i): model.get_score(i) for i in ids})


def chunks(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """The texts as strings, in lists of at least one text and little more than ``most`` characters."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= most:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def with_token_counts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_tokens``: what the model's own tokenizer gives for the whole
    text, without begin and end tokens. Null and empty texts have none. An input column called
    n_tokens is replaced. ``model_file`` is read on the Spark driver; the tables, some MB
    whatever the corpus, are broadcast."""
    tables = docs.sparkSession.sparkContext.broadcast(load_tables(model_file))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([n for chunk in chunks(batch, CHUNK_CHARS) for n in count_tokens(tables.value, chunk)], pa.int64())

    rows = packed(docs, n_tokens=count(column(text_col).cast("string")))
    return rows.select(*unpacked(rows, docs.columns, "n_tokens"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    docs = read_table(spark, tables_dir, "documents")
    counted = with_token_counts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
