"""Keep the term ranking up to date as reviews are inserted and updated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from termsieve.functions.text import Tokenizer
from termsieve.operators.ranking import TOP_TERMS, TermRanking
from termsieve.operators.updates import TermCountTable
from termsieve.plans.scratch import cached
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.streaming.sinks import for_each_batch


def track_top_terms(
    feed: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    k: int = TOP_TERMS,
    stored: DataFrame | None = None,
) -> DataStreamWriter:
    """Maintain the ``top_terms`` table using the latest version of each review in ``stored`` or ``feed``.

    Each micro-batch tokenizes only the versions it adds and replaces. Any new review changes
    every score, so the ranking is fully recomputed from the term counts.
    """

    def update_top_terms(
        batch_df: DataFrame, store: TransactionalTableStore, batch_id: int
    ) -> None:
        table = TermCountTable(store.spark, f"{path}/term_counts", tokenizer, stored)
        table.merge(batch_df)
        with cached(table.read()) as counts:
            store.commit(
                replace={"top_terms": TermRanking(counts).top_terms(k)},
                notes={"batch_id": batch_id},
            )

    return for_each_batch(feed, path, update_top_terms)
