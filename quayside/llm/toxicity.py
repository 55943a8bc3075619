"""How likely a text is toxic, learnt from labels by its subwords."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, unpacked
from quayside.llm.quality import held_out
from quayside.llm.subwords import SubwordModel
from quayside.sources.tables import read_table

#: About how many labelled rows the model learns from, and how long their texts may be. Both only
#: bound what the Spark driver holds; every text is scored in full.
FIT_ROWS = 4000
FIT_CHARS = 20_000
TOXIC = 0.7


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, fit_rows: int) -> SubwordModel:
    """The model of ``labels`` (id, toxic), learnt outside the held-out third from about ``fit_rows``
    rows, chosen by a hash of their id. Labels other than 0 and 1 and rows with a null id are not
    learnt from; an id that occurs more than once counts once, as toxic if any of its labels is."""
    row_id = column(id_col).alias("row_id")
    known = labels.where("toxic IN (0, 1)").groupBy(row_id).agg(F.max("toxic").alias("toxic"))
    known = known.where(F.col("row_id").isNotNull() & ~held_out(F.col("row_id")))
    share = min(1.0, fit_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("row_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(row_id, column(text_col).cast("string").alias("text")).where(F.length("text") <= FIT_CHARS)
    learnt = texts.join(chosen, "row_id").groupBy("row_id").agg(F.max("text").alias("text"), F.first("toxic").alias("toxic"))
    rows = learnt.orderBy("row_id").select("text", "toxic").toArrow()
    return SubwordModel().fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(float))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """The rows of ``docs`` with ``held_out`` and ``score``, the chance that the text is toxic.

    Only the text enters its score, in full; ``fit_toxicity`` says what is learnt. Null and empty
    texts get the score of a text without subwords; without labels every score is a half. Repeated
    rows score alike. Input columns of the two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, id_col, text_col, fit_rows))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.value.scores(batch), pa.float64())

    rows = packed(docs, held_out=F.coalesce(held_out(column(id_col)), F.lit(False)), score=score(column(text_col).cast("string")))
    return rows.select(*unpacked(rows, docs.columns, "held_out", "score"))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and the decision at 0.7."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
