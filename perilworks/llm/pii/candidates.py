"""Extract candidate PII spans from text, with labeling function votes and classifier features."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import any_of, fill_null, named_struct
from perilworks.llm.corpus import let
from perilworks.llm.label_model import vote
from perilworks.llm.pii.kinds import PII_TYPES, PiiType

LABELERS = (
    "regex_format",
    "regex_filler",
    "gazetteer_start",
    "gazetteer_end",
    "gazetteer_impersonal",
    "context_cue",
    "context_counter_cue",
    "context_boundary",
)
FEATURE_BUCKETS = 512

# Context words indicating that the following number or code is a non-personal identifier.
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|serial|isbn|sku|commit|checksum|sha[0-9]*|md5"
)
_CONTEXT_CHARS = 40


def find_candidate_spans(text: Column) -> Column:
    """Return an array of structs: ``kind`` (index into PII_TYPES), ``start``, ``end``, ``certain``,
    ``votes`` and ``features``. Offsets are zero-based code point offsets; ``end`` is exclusive.
    """

    def find_all_candidates(has_digit: Column) -> Column:
        candidates = []
        for type_index, pii_type in enumerate(PII_TYPES):
            may_match = has_digit if pii_type.needs_digit else F.lit(True)
            if pii_type.needs_text:
                may_match &= any_of(
                    text.contains(substring) for substring in pii_type.needs_text
                )
            candidates.append(
                F.when(
                    may_match, _find_candidates_for_type(text, pii_type, type_index)
                ).otherwise(F.array())
            )
        return F.concat(*candidates)

    return let(text.rlike("[0-9]"), find_all_candidates)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in O(log n) passes.

    ``combine`` must be associative and have 0 as its identity.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda value, i: combine(value, fill_null(F.get(acc, i - stride), 0))
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, initial, scan_step)

    return let(values, scan)


def _find_candidates_for_type(
    text: Column, pii_type: PiiType, type_index: int
) -> Column:
    """Find candidates of one PII type, deriving offsets from cumulative gap and match lengths."""

    def build_candidate(
        value: Column, before: Column, after: Column, end: Column
    ) -> Column:
        is_certain = pii_type.certain(value) if pii_type.certain else F.lit(False)
        return let(
            named_struct(
                before=F.right(before, F.lit(_CONTEXT_CHARS)), certain=is_certain
            ),
            lambda bound: named_struct(
                kind=F.lit(type_index),
                start=end - F.length(value),
                end=end,
                certain=bound["certain"],
                votes=_apply_labelers(
                    pii_type, value, bound["certain"], bound["before"], after
                ),
                features=_extract_features(value, bound["before"]),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda left, right: left + right)
        return F.transform(
            ends, lambda end, i: build_candidate(matches[i], gaps[i], gaps[i + 1], end)
        )

    def build_candidates(matches: Column) -> Column:
        candidates = let(
            F.split(text, pii_type.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pii_type.pattern), 0), build_candidates)


def _apply_labelers(
    pii_type: PiiType, value: Column, is_certain: Column, before: Column, after: Column
) -> Column:
    def matches(text: Column, template: str, pattern: str | None) -> Column | None:
        return text.rlike(template.replace("{}", f"(?:{pattern})")) if pattern else None

    # A cue may be followed by one short word, as in "born on" or "card is".
    cue_template = r"(?iu)(?<!\p{L}){}(?:\W+(?:is|on|at|no|number|am|le|el))?\W*$"
    is_partial_token = before.rlike(r"(?:\p{L}|[0-9][.,]?)\z") | F.substring(
        after, 1, 1
    ).rlike(r"\p{L}")
    votes = {
        "regex_format": (
            vote(is_certain, ~is_certain)
            if pii_type.certain
            else vote(matches(value, "^{}$", pii_type.shape))
        ),
        "regex_filler": vote(no=value.rlike(r"^\W*+([0-9])(?:\W*+\1)*+$")),
        "gazetteer_start": vote(matches(value, "^{}", pii_type.starts)),
        "gazetteer_end": vote(matches(value, "{}$", pii_type.ends)),
        "gazetteer_impersonal": vote(no=matches(value, "^{}", pii_type.impersonal)),
        "context_cue": vote(matches(before, cue_template, pii_type.cues)),
        "context_counter_cue": vote(no=matches(before, cue_template, _NEGATIVE_CUES)),
        "context_boundary": vote(no=is_partial_token),
    }
    return F.array(*[votes[name] for name in LABELERS])


def _extract_features(value: Column, before: Column) -> Column:
    """Hash the preceding word and the span's word shape (e.g. 9-9-9) into feature buckets."""
    previous_word = F.lower(F.regexp_extract(before, r"(\p{L}++)\P{L}*+$", 1))
    word_shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    hashes = [
        F.hash(F.lit(i), feature)
        for i, feature in enumerate([previous_word, word_shape])
    ]
    return F.array(
        *[F.pmod(feature_hash, F.lit(FEATURE_BUCKETS)) for feature_hash in hashes]
    )
