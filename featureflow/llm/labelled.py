"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.linking import only_wanted


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learned: Column, rows: int) -> DataFrame:
    """(doc_id, text in bytes, label) of up to ``rows`` documents with a label.

    Of the rows of ``labels`` (doc_id and the column ``label``, 0 or 1) for which ``learned``
    holds, those with the smallest hash of doc_id are taken: a random sample that stays the
    same from run to run.
    """
    chosen = (
        labels.where(learned & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .checkpoint()
    )
    texts = only_wanted(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id", chosen.select("doc_id"))
    return texts.join(chosen, "doc_id").select("doc_id", "text", "label")
