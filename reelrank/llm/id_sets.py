"""Filtering of documents by a large set of IDs without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import numeric_rows_fit_broadcast
from reelrank.workspace import materialize_with_metrics, stored


class IdSet:
    """The set of non-null ``doc_id`` values in a DataFrame, which should be cheap to scan.

    IDs are packed into a bitmap of 64-bit words, so a broadcast can hold up to 64 times as many
    when they are dense. The words are counted up front. If they exceed the broadcast limit,
    filtering falls back to a sort-merge join on ``doc_id``, with the same result.
    """

    def __init__(self, rows: DataFrame):
        self._ids = rows.select("doc_id").dropna()
        word_index, bit_mask = _bit_position(self._ids["doc_id"])
        bitmap = self._ids.groupBy(word_index.alias("word_no")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        self._words, metrics = materialize_with_metrics(
            bitmap, stored, n_words=F.count("*")
        )
        self._is_small = numeric_rows_fit_broadcast(bitmap, metrics.n_words)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set, unchanged (left semi join)."""
        return self._filtered(docs, "left_semi")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the set, unchanged (left anti join)."""
        return self._filtered(docs, "left_anti")

    def _filtered(self, docs: DataFrame, how: str) -> DataFrame:
        if not self._is_small:
            return docs.join(self._ids.hint("merge"), "doc_id", how).select(docs["*"])
        word_index, bit_mask = _bit_position(docs["doc_id"])
        bitmap = F.broadcast(self._words)
        is_member = (bitmap["word_no"] == word_index) & (
            bitmap["bits"].bitwiseAND(bit_mask) != 0
        )
        return docs.join(bitmap, is_member, how)


def _bit_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask that locate an ID in the bitmap."""
    doc_id = doc_id.cast("long")
    bit_index = doc_id.bitwiseAND(63).cast("int")
    return F.shiftright(doc_id, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index
    )
