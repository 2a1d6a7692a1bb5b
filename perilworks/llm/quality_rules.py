"""Quality filtering that treats heuristic rules as labeling functions rather than hard filters.

Each rule labels a text as high or low quality, or abstains. The label model estimates each rule's
accuracy from the whole corpus, and a text is retained if it is more likely high quality than low.
All text processing uses built-in functions in a single scan, without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import named_struct
from perilworks.llm.corpus import WORD, let, text_or_empty, row_as_struct
from perilworks.llm.label_model import fit_label_model, vote
from perilworks.llm.workspace import Workspace

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with was as on be have "
    "de la le les et des un une du en que est pour dans "
    "der die das und den von zu mit ist nicht ein "
    "el los las y del con por para se una"
).split()


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. ``text`` must not be null.

    ``n_repeat_words`` counts words covered by 5-grams that occur more than once.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\x20\x09-\x0D\p{L}\p{M}]"),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_sentence_lines": _count_lines_ending_with(
                lines, r"""[.!?。]["'”’»)]?\s*$"""
            ),
            "n_ellipsis_lines": _count_lines_ending_with(lines, r"(\.\.\.|…)\s*$"),
        }
        return named_struct(
            **{name: value.cast("bigint") for name, value in counts.items()}
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(named_struct(words=words, lines=lines), build_signals)


def default_rules() -> dict[str, Column]:
    """Return the default vote expressions over the fields of ``compute_text_signals``.

    A rule that checks for a specific defect abstains when it is absent, because most low-quality
    texts have some other defect. Only the prose indicator rules also cast positive votes.
    """

    def vote_on_prose_ratio(ratio: Column, upper: float, lower: float) -> Column:
        return vote(yes=ratio >= upper, no=(ratio < lower) & (F.col("n_words") >= 30))

    mean_word_length = F.try_divide("word_chars", "n_words")
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return {
        "symbols": vote(no=F.try_divide("n_symbols", "n_words") > 0.1),
        "exclamations": vote(no=F.try_divide("n_exclamations", "n_words") > 0.25),
        "capitals": vote(no=F.try_divide("n_capitals", "word_chars") > 0.5),
        "duplicate_lines": vote(no=F.try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_words": vote(no=F.try_divide("n_repeat_words", "n_words") > 0.15),
        "ellipses": vote(no=F.try_divide("n_ellipsis_lines", "n_lines") > 0.3),
        "vocabulary": vote(no=lexical_diversity < 0.6),
        "word_length": vote(no=~mean_word_length.between(3, 10)),
        "letters": vote_on_prose_ratio(
            1 - F.try_divide("n_non_letters", "word_chars"), 0.9, 0.7
        ),
        "stop_words": vote_on_prose_ratio(
            F.try_divide("n_stop_words", "n_words"), 0.1, 0.03
        ),
        "sentence_ends": vote_on_prose_ratio(
            F.try_divide("n_sentence_lines", "n_lines"), 0.6, 0.1
        ),
    }


def evaluate_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text signals, ``base_failed``, ``quality`` and ``kept`` for each row.

    ``quality`` is the posterior probability of high quality, and ``objections`` lists the rules
    that cast negative votes. A text is kept if its quality is at least ``threshold``, unless it has
    fewer than 10 words or more than 20% of them are in repeated 5-grams (``base_failed``).

    Null and empty texts have no words and fail. Long texts are not truncated. Duplicate rows each
    count and get the same result. Null ids are passed through, and other columns are ignored.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules, threshold)


def drop_low_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return (
        _apply_quality_rules(docs, row_as_struct(), rules, threshold)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Mapping[str, Column] | None,
    threshold: float,
) -> DataFrame:
    rules = rules or default_rules()
    signals_df = docs.select(
        passthrough_col, F.inline(F.array(compute_text_signals(text_or_empty())))
    )
    materialized_df = Workspace(docs.sparkSession).write(signals_df)
    votes_df = materialized_df.withColumn("votes", F.array(*rules.values()))
    votes = F.col("votes")
    rule_names = F.lit(list(rules))
    quality = fit_label_model(votes_df, votes, list(rules)).probability(votes)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= threshold),
        "quality": quality,
        "objections": F.array_join(
            F.filter(rule_names, lambda _, i: votes[i] < 0), ","
        ),
    }
    return votes_df.withColumns(result_cols).drop("votes")


def _count_lines_ending_with(lines: Column, pattern: str) -> Column:
    return F.size(F.filter(lines, lambda line: F.substring(line, -8, 8).rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a distinct check skips the sort."""

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, start: named_struct(window=ngram, start=start)
        )
        starts = let(F.sort_array(indexed_ngrams), _find_repeat_starts)
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        let(ngrams, count_repeats)
    )


def _find_repeat_starts(in_order: Column) -> Column:
    def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = F.get(in_order, i - 1)
        next_entry = F.get(in_order, i + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(in_order, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(covered_counts, F.lit(0), lambda acc, count: acc + count)
