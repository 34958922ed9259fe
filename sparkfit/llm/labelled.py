"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, text, label)`` of about ``most`` labelled documents, or of all if there are fewer.

    A hash of the id draws them from the labels alone, so only this bounded list of ids is sent to the documents
    and no text is moved. Rows whose id is null or whose label is not 0 or 1 are passed over; of an id with
    several labels the largest counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    count = known.count()
    if count > most:
        known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) < (most << 32) // count)
    drawn = known.groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    return docs.select(id_col, "text").join(F.broadcast(drawn), id_col)
