"""Weakly supervised PII detection using only Spark SQL expressions.

Regexes extract candidate spans and labeling functions vote on each one. EM estimates each labeler's
accuracy over the whole corpus, and a span classifier is trained on the resulting soft labels.
Detection and redaction are projections: no text is shuffled and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from salescurve.llm.arrays import (
    substring_from_blocks,
    let,
    exclusive_scan,
    split_text_blocks,
)
from salescurve.llm.labelers import (
    ENTITY_TYPES,
    LABELERS,
    EntityType,
    lookup_by_entity_type,
)
from salescurve.llm.tables import text_or_empty
from salescurve.llm.weak_supervision import fit_label_model, fit_soft_logistic
from salescurve.sources.scratch import materialize

# Characters of context passed to the labelers on each side of a span.
_CONTEXT_CHARS = 32

# The classifier has one weight per entity type, per labeler vote value, and per hashed feature.
_SPAN_FEATURE_OFFSET = len(ENTITY_TYPES) + 3 * len(LABELERS)
_NUM_SPAN_FEATURES = 4096


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated accuracy of each labeler, and the final classifier's weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_span_classifier(docs: DataFrame, max_examples: int = 20_000) -> SpanClassifier:
    """Fit a classifier on the candidate spans in `docs`, without ground-truth labels.

    Labeler accuracies are estimated from all spans, aggregated by vote pattern (at most
    `3 ** len(LABELERS)` per entity type). The classifier also uses each span's shape and
    neighbouring words, and is fitted on at most `max_examples` distinct examples. These are sampled
    round-robin across vote patterns, each capped at 5% of the limit, so that common entity types
    cannot crowd out rare ones. If `docs` has no candidates, the classifier rejects every span.
    """
    spans = docs.select(inline(_extract_candidate_spans(text_or_empty())))
    patterns = materialize(spans.groupBy("kind", "votes", "features").count())

    vote_counts = patterns.groupBy("kind", "votes").agg(F.sum("count")).collect()
    type_ids, votes, counts = _rows_to_arrays(vote_counts, 3)
    label_model = fit_label_model(
        type_ids, votes.reshape(-1, len(LABELERS)), counts, len(ENTITY_TYPES)
    )

    pattern_window = Window.partitionBy("kind", "votes").orderBy(xxhash64("features"))
    ranked = patterns.withColumn("turn", row_number().over(pattern_window))
    ranked = ranked.where(col("turn") <= -(-max_examples // 20)).orderBy(
        "turn", "features"
    )
    examples = ranked.limit(max_examples).collect()
    type_ids, votes, features, counts = _rows_to_arrays(examples, 4)
    targets = label_model.posterior(type_ids, votes.reshape(-1, len(LABELERS)))
    weights = fit_soft_logistic(
        features, targets, np.sqrt(counts), _SPAN_FEATURE_OFFSET + _NUM_SPAN_FEATURES
    )
    return SpanClassifier(dict(zip(LABELERS, label_model.accuracies.tolist())), weights)


def detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return the PII spans in `text` as structs of `kind`, `start`, `end` and `base`.

    Offsets are zero-based code point positions and `end` is exclusive. Spans are sorted by start,
    then in `ENTITY_TYPES` order. Base spans (valid email addresses, IP addresses, card numbers and
    international phone numbers) are always kept. The classifier adds spans of the other types,
    unless they end within an earlier span. Null or empty text has no spans.
    """
    weights = expr(
        f"array({', '.join(f'{weight:.6f}D' for weight in classifier.weights)})"
    )
    type_names = lit([entity_type.name for entity_type in ENTITY_TYPES])

    def is_accepted(span: Column) -> Column:
        log_odds = aggregate(span.features, lit(0.0), lambda acc, i: acc + weights[i])
        return coalesce(span.valid, log_odds > 0)

    def to_output_struct(span: Column) -> Column:
        fields = {"kind": type_names[span.kind], "start": span.start, "end": span.end}
        return _named_struct(**fields, base=span.valid.isNotNull())

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span.valid.isNotNull() | (span.end > max_ends[i])
        )

    accepted_spans = array_sort(
        F.filter(_extract_candidate_spans(coalesce(text, lit(""))), is_accepted)
    )
    return transform(
        _with_running_max_end(accepted_spans, drop_nested_spans), to_output_struct
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, including rows with null or duplicate ids.

    If no `classifier` is given, one is fitted on `docs`.
    """
    spans = detect_pii_spans(text_or_empty(), classifier or fit_span_classifier(docs))
    # Emit the spans from a generator so that downstream expressions do not recompute them.
    return docs.select("doc_id", explode(array(spans)).alias("spans"))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its entity type, such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder with the first span's type. All rows are
    kept, and text that is null or has no spans is unchanged.
    """
    text = col("text")

    def redact_text(spans: Column, max_ends: Column) -> Column:
        def redact_blocks(blocks: Column) -> Column:
            def redact_span(span: Column, i: Column) -> Column:
                placeholder = format_string("<%s>", upper(span.kind))
                prefix = substring_from_blocks(blocks, max_ends[i], span.start)
                return when(span.start >= max_ends[i], concat(prefix, placeholder))

            suffix = text.substr(array_max(spans.end) + 1, length(text))
            return concat(array_join(transform(spans, redact_span), ""), suffix)

        return when(
            size(spans) > 0, let(split_text_blocks(text), redact_blocks)
        ).otherwise(text)

    spans = detect_pii_spans(text, classifier or fit_span_classifier(docs))
    return docs.withColumn("text", _with_running_max_end(spans, redact_text))


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func` with the sorted `spans` and, for each, the maximum end of the preceding spans."""

    def apply_to_spans(bound_spans: Column) -> Column:
        running_max = let(bound_spans.end, lambda ends: exclusive_scan(ends, greatest))
        return let(running_max, lambda max_ends: func(bound_spans, max_ends))

    return let(spans, apply_to_spans)


def _extract_candidate_spans(text: Column) -> Column:
    """Return the spans matching any entity type's regex, with their `votes` and `features`."""
    hints = sorted({entity_type.hint for entity_type in ENTITY_TYPES})

    def extract_all_matches(hint_flags: Column) -> Column:
        def extract_matches(entity_type: EntityType) -> Column:
            matches = regexp_extract_all(text, lit(entity_type.pattern), 0)
            return when(hint_flags[hints.index(entity_type.hint)], matches)

        return array(*map(extract_matches, ENTITY_TYPES))

    def build_spans(matches: Column, type_id: Column) -> Column:
        gaps = lookup_by_entity_type(
            type_id, lambda entity_type: split(text, entity_type.pattern)
        )
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: _locate_matches(type_id, matches, bound_gaps)),
        )

    spans_by_type = transform(
        let(array(*(text.rlike(hint) for hint in hints)), extract_all_matches),
        build_spans,
    )
    return transform(flatten(array_compact(spans_by_type)), _featurize_span)


def _locate_matches(type_id: Column, matches: Column, gaps: Column) -> Column:
    """Build spans with offsets summed from gap and match lengths, as Spark returns no positions."""

    def build_span(text: Column, i: Column, gap_offsets: Column) -> Column:
        return _named_struct(
            kind=type_id,
            text=text,
            start=gap_offsets[i] + length(gaps[i]),
            before=substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS),
            after=substring(gaps[i + 1], 1, _CONTEXT_CHARS),
            passes=lookup_by_entity_type(
                type_id,
                lambda entity_type: entity_type.check and entity_type.check(text),
            ),
        )

    segment_lengths = transform(matches, lambda text, i: length(gaps[i]) + length(text))
    return let(
        let(segment_lengths, lambda lengths: exclusive_scan(lengths, add)),
        lambda gap_offsets: transform(
            matches, lambda text, i: build_span(text, i, gap_offsets)
        ),
    )


def _featurize_span(span: Column) -> Column:
    raw_features = {
        "shape": regexp_replace(
            regexp_replace(span.text, r"\p{L}++", "a"), r"\d++", "0"
        ),
        "length": floor(2 * log2(length(span.text))),
        "word before": lower(regexp_extract(span.before, r"(\p{L}++)\P{L}*+\z", 1)),
        "sign after": substring(span.after, 1, 1),
    }
    hashed_features = [
        pmod(F.hash(span.kind, lit(name), feature), lit(_NUM_SPAN_FEATURES))
        + _SPAN_FEATURE_OFFSET
        for name, feature in raw_features.items()
    ]
    is_base = span.kind.isin(
        [i for i, entity_type in enumerate(ENTITY_TYPES) if entity_type.base]
    )

    def build_candidate(votes: Column) -> Column:
        vote_features = transform(
            votes, lambda vote, i: len(ENTITY_TYPES) + 3 * i + vote + 1
        )
        return _named_struct(
            start=span.start,
            kind=span.kind,
            end=span.start + length(span.text),
            valid=when(~span.passes, False).when(is_base, True),
            votes=votes,
            features=concat(array(span.kind), vote_features, array(*hashed_features)),
        )

    return let(
        array(*(labeler(span) for labeler in LABELERS.values())), build_candidate
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _rows_to_arrays(rows: list[tuple], num_columns: int) -> list[np.ndarray]:
    sorted_rows = sorted(rows)
    return [
        np.array([row[i] for row in sorted_rows], np.int64) for i in range(num_columns)
    ]
