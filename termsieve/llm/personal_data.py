"""Detect and redact email addresses, IP addresses, card numbers and phone numbers using only Spark SQL.

Spans matching a strict format are always included. High-recall patterns generate additional, overlapping
candidates, which boosted trees score by format and context before a calibrated per-type threshold is applied.
All processing is row-local, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.binding import let
from termsieve.llm.boosting import BoostedTrees
from termsieve.llm.calibration import Isotonic
from termsieve.llm.columns import prefix_scan, text_or_empty
from termsieve.llm.span_candidates import (
    PII_TYPES,
    bare_span,
    candidate_spans,
    pii_type_index,
    span_features,
    strict_spans,
)
from termsieve.plans.joins import unique_column_name

# One in this many texts is held out from tree training for score calibration.
_CALIBRATION_ONE_IN = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, with a redaction threshold for each of ``PII_TYPES``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_probability: float = 0.6,
        max_rows: int = 100_000,
        n_trees: int = 60,
        depth: int = 4,
        rate: float = 0.3,
    ) -> "SpanModel":
        """Train on at most ``max_rows`` rows of ``text`` and ground-truth ``spans``, sampled by text hash.

        A candidate is positive if it exactly matches a ground-truth span. Each PII type's threshold is the score
        at which held-out candidates are positive with ``min_probability``. Types with no held-out candidates
        produce only strict spans.
        """
        text_hash = F.xxhash64("text")
        sample = annotated.select("text", "spans").orderBy(text_hash).limit(max_rows)
        sample = sample.repartition(
            annotated.sparkSession.sparkContext.defaultParallelism
        )
        candidates = sample.withColumn(
            "span", F.explode(F.array_distinct(candidate_spans(text_or_empty())))
        )
        is_held_out = F.pmod(text_hash, F.lit(_CALIBRATION_ONE_IN)) == 0
        is_positive = F.array_contains("spans", bare_span(F.col("span")))
        features_df = candidates.withColumn("features", span_features(F.col("span")))
        grouped_counts = sorted(
            features_df.groupBy("features", is_held_out)
            .agg(F.count("*"), F.count_if(is_positive))
            .collect()
        )
        if not grouped_counts:
            return cls(BoostedTrees(()), (np.inf,) * len(PII_TYPES))

        features, held_out, n_rows, n_positive = map(np.array, zip(*grouped_counts))
        trees = BoostedTrees.fit(
            features[~held_out],
            n_rows[~held_out],
            n_positive[~held_out],
            n_trees,
            depth,
            rate,
        )
        bins = np.column_stack([trees.margins(features), n_rows, n_positive])
        bins_by_type = (
            bins[held_out & (features[:, 0] == type_idx)].tolist()
            for type_idx in range(len(PII_TYPES))
        )
        return cls(
            trees,
            tuple(
                (
                    Isotonic.fit(type_bins).threshold(min_probability)
                    if type_bins
                    else np.inf
                )
                for type_bins in bins_by_type
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``strict_spans`` and ``spans`` (all detected spans), replacing existing columns with those names.

        Both are arrays of ``(kind, start, end)`` with code point offsets, sorted by PII type and then start.
        Selected candidates contained in another span are dropped. Ties prefer a strict span, then the earlier
        PII type. Null and empty texts have no spans, and long texts are not truncated. Only ``text``
        is read, so duplicate rows get identical results. Empty input produces empty output.
        """

        def build_spans_struct(strict: Column) -> Column:
            return F.struct(
                strict.alias("strict_spans"),
                self._all_spans(text_or_empty(), strict).alias("spans"),
            )

        # A generator evaluates the struct once, whereas a projection would re-evaluate it for each field.
        span_cols = F.inline(
            F.array(let(strict_spans(text_or_empty()), build_spans_struct))
        )
        return docs.drop("strict_spans", "spans").select("*", span_cols)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

        Texts without spans (including nulls) and all other columns are unchanged.
        """
        text = text_or_empty()
        temp_col = unique_column_name(docs, "redacted")
        all_spans = let(
            strict_spans(text), lambda strict: self._all_spans(text, strict)
        )
        redacted = let(
            all_spans,
            lambda spans: F.when(
                F.size(spans) > 0, _redact_spans(text, spans)
            ).otherwise(F.col("text")),
        )
        return (
            docs.withColumn(temp_col, F.explode(F.array(redacted)))
            .withColumn("text", F.col(temp_col))
            .drop(temp_col)
        )

    def _all_spans(self, text: Column, strict: Column) -> Column:
        def meets_threshold(span: Column) -> Column:
            return (
                self.trees.margin(span_features(span))
                >= F.lit(np.array(self.thresholds))[pii_type_index(span)]
            )

        def drop_nested_candidates(sorted_spans: Column, max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: ~span["added"]
                | (span["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
            )

        selected = F.filter(candidate_spans(text), meets_threshold)
        deduplicated = _sweep_spans(
            F.concat(
                _to_sortable_spans(strict, added=False),
                _to_sortable_spans(selected, added=True),
            ),
            drop_nested_candidates,
        )
        keyed_by_type = F.transform(
            deduplicated,
            lambda span: F.struct(span["number"], bare_span(span).alias("span")),
        )
        return F.sort_array(keyed_by_type)["span"]


def _to_sortable_spans(spans: Column, added: bool) -> Column:
    """Convert spans to structs that sort by start offset, then longest first, then strict before candidate."""

    def to_sortable(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "shortness": -span["end"],
            "added": F.lit(added),
            "number": pii_type_index(span),
            "kind": span["kind"],
            "end": span["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(spans, to_sortable)


def _sweep_spans(
    sortable_spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the sorted spans and the running maximum of their end offsets."""
    return let(
        F.sort_array(sortable_spans),
        lambda spans: let(prefix_scan(spans["end"], F.greatest), partial(func, spans)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(
                F.concat(
                    F.lit(b"\0\0\xfe\xff"),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.lit([f"[{pii_type.upper()}]" for pii_type in PII_TYPES])[
                span["number"]
            ]
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    # UTF-32 is fixed-width, so slicing by code point avoids rescanning the text for each span.
    sortable_spans = _to_sortable_spans(spans, added=False)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: _sweep_spans(sortable_spans, partial(build_redacted_text, utf32)),
    )
