"""PII detection and redaction using weak supervision.

Patterns find candidate spans, and regex, gazetteer and context labeling functions vote on them. One
scan fits the label model and a span classifier; a second applies it. Texts are never shuffled.

Null and empty texts have no spans, and long texts are not truncated. Rows are scored independently,
so duplicate rows and null ids need no special handling. Empty input produces empty output.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import fill_null, named_struct
from perilworks.llm.corpus import let, text_or_empty
from perilworks.llm.pii.candidates import find_candidate_spans, prefix_scan
from perilworks.llm.pii.classifier import SpanClassifier, train_span_classifier
from perilworks.llm.pii.kinds import PII_TYPES


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add or replace ``spans``: structs of ``kind``, ``start``, ``end`` and ``base``.

    Spans are sorted by start, then by PII type. Offsets are zero-based code point offsets; ``end``
    is exclusive. Base spans (valid email addresses, IP addresses, card numbers and phone numbers)
    are always retained. Other spans must be accepted by the classifier and not be nested in another
    span. If no classifier is provided, one is trained on ``docs``.
    """
    classifier = classifier or train_span_classifier(docs)
    return docs.withColumn("spans", _detect_pii_spans(text_or_empty(), classifier))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a type placeholder such as [EMAIL].

    Nested spans get no separate placeholder. Null texts and other columns are unchanged.
    """
    spans = _detect_pii_spans(
        text_or_empty(), classifier or train_span_classifier(docs)
    )
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda detected: F.when(
                F.size(detected) > 0, _redact(text, detected)
            ).otherwise(text),
        ),
    )


def _detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    accepted = F.transform(
        F.filter(
            find_candidate_spans(text),
            lambda span: span["certain"] | classifier.accepts(span),
        ),
        lambda span: named_struct(
            start=span["start"],
            kind=span["kind"],
            end=span["end"],
            base=span["certain"],
        ),
    )
    type_names = F.lit([pii_type.name for pii_type in PII_TYPES])
    return F.transform(
        F.sort_array(_drop_nested_spans(accepted, keep_base=True)),
        lambda span: span.withField("kind", type_names[span["kind"]]),
    )


def _drop_nested_spans(spans: Column, keep_base: bool) -> Column:
    """Sort spans by start offset and drop nested ones, retaining base spans if ``keep_base``."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span["end"] > fill_null(F.get(max_ends, i - 1), 0)) | (
                span["base"] & keep_base
            )

        return F.filter(sorted_spans, should_keep)

    keyed_spans = F.transform(
        spans,
        lambda span: named_struct(
            start=span["start"], size=-span["end"], added=~span["base"], span=span
        ),
    )
    return let(
        F.sort_array(keyed_spans)["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: filter_spans(ordered, ends),
        ),
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. UTF-32 avoids the rescan that each UTF-8 slice would need."""

    def build_redacted_text(utf32_bytes: Column, outer_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(outer_spans, i + 1)["start"], F.length(text))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.concat(placeholder, slice_text(span["end"], next_start))

        prefix = slice_text(F.lit(0), outer_spans[0]["start"])
        return F.concat(
            prefix, F.array_join(F.transform(outer_spans, render_segment), "")
        )

    bindings = named_struct(
        wide=F.encode(text, "UTF-32"), outer=_drop_nested_spans(spans, keep_base=False)
    )
    return let(
        bindings, lambda bound: build_redacted_text(bound["wide"], bound["outer"])
    )
