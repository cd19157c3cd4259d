"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule votes for a document, votes against it or abstains. There are no ground-truth labels, so
expectation-maximization estimates rule accuracies from their agreement across the whole corpus
(Dawid and Skene, 1979; Ratner et al., 2016). Documents are filtered on their posterior probability
of being good, so one noisy rule cannot reject a document as it would in an all-must-pass filter.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from veleta.llm.frames import PassthroughColumns, sanitize_text, with_struct_fields
from veleta.sources.scratch import materialize

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows reach the driver.
MAX_RULES = 12


class Rule(NamedTuple):
    """A labeling rule: a SQL expression over the `measure` columns, and its voting predicates."""

    name: str
    signal: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, or 0 if no predicate matches or the signal is null."""
        is_good, is_bad = (
            expr(f"({self.signal}) {cond}") for cond in (self.good, self.bad)
        )
        return when(is_bad, -1).when(is_good, 1).otherwise(0)


# Most thresholds for a bad vote follow Rae et al., 2021. None depends on a language's vocabulary.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", "< 0.02", "> 0.1"),
    Rule("letters", "try_divide(n_letters, word_chars)", "> 0.9", "< 0.7"),
    Rule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", "< 0.05", "> 0.2"
    ),
    Rule(
        "irregular_words", "try_divide(n_irregular_words, n_words)", "< 0.15", "> 0.35"
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "< 0.15", "> 0.5"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 4 AND 7",
        "NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "sentences",
        "try_divide(n_sentences, n_words)",
        "BETWEEN 0.02 AND 0.25",
        "NOT BETWEEN 0.005 AND 0.5",
    ),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", "= 0", "> 0.4"),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", "< 0.1", "> 0.3"),
    Rule("doubled_words", "try_divide(n_doubled_words, n_words)", "< 0.05", "> 0.25"),
    # Vocabulary grows as a power of a text's length (Herdan's law); this is the exponent.
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        "> 0.85",
        "< 0.72",
    ),
)


class LabelModel(NamedTuple):
    """The prior probability of a good document, and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and the positive and negative vote weights.

        A rule that performs worse than chance gets zero weight instead of being inverted.
        """
        pos_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        neg_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.maximum(pos_weights, 0), np.minimum(neg_weights, 0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the count columns used by the rules. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace. `word_chars` counts code points in words, `n_symbols`
    the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words in 8-word windows that occur more than once in the text.
    A word is irregular unless it consists of letters followed by at most one punctuation mark.
    """
    return with_struct_fields(docs, _let(sanitize_text(text), _compute_text_counts))


def score_quality(
    metrics: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit the label model on the output of `measure` and add `base_failed`, `quality` and `kept`.

    `quality` is the posterior probability that a document is good. A document is kept if this is
    at least `threshold`, unless it fails the base check: under 20 words, or over 30% repeated.
    The input is materialized once, so drop the text column first if it is not needed downstream.
    """
    materialized = materialize(metrics)
    return with_struct_fields(
        materialized, _build_quality_struct(fit(materialized, rules), rules, threshold)
    )


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` keeps, unchanged.

    Duplicate rows are either all kept or all dropped.
    """
    passthrough = PassthroughColumns(docs)
    scored = score_quality(
        measure(passthrough.rows, passthrough[text]), rules, threshold
    )
    return passthrough.restore(scored.filter("kept"))


def fit(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from vote pattern counts, computed in a single aggregation."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"The label model takes 1 to {MAX_RULES} rules")
    votes = array(*[rule.vote() for rule in rules]).alias("votes")
    pattern_counts = sorted(metrics.groupBy(votes).count().collect())
    vote_matrix = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(rules)
    )
    return _fit_label_model(
        vote_matrix, np.array([count for _, count in pattern_counts], float)
    )


def _fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    is_pos = votes > 0
    is_neg = votes < 0
    has_vote = votes != 0
    # A rule rarely rejects a good document, but detects only one kind of defect. This prior both
    # initializes and regularizes EM, so that a clean corpus is not forced into two classes.
    prior_model = LabelModel(
        0.8, np.full(votes.shape[1], 0.98), np.full(votes.shape[1], 0.45)
    )
    prior_weight = 20 + 0.02 * doc_counts.sum()

    def smooth_rate(successes, total, prior_rate):
        return (successes + prior_weight * prior_rate) / (total + prior_weight)

    model = prior_model
    for _ in range(max_iter):
        prior, pos_weights, neg_weights = model.log_odds()
        n_good = doc_counts / (
            1 + np.exp(-(prior + is_pos @ pos_weights + is_neg @ neg_weights))
        )
        n_bad = doc_counts - n_good
        previous_model = model
        model = LabelModel(
            smooth_rate(n_good.sum(), doc_counts.sum(), prior_model.good_share),
            smooth_rate(
                n_good @ is_pos, n_good @ has_vote, prior_model.accuracy_on_good
            ),
            smooth_rate(n_bad @ is_neg, n_bad @ has_vote, prior_model.accuracy_on_bad),
        )
        if np.abs(np.hstack(model) - np.hstack(previous_model)).max() < 1e-9:
            break
    return model


def _build_quality_struct(
    model: LabelModel, rules: Sequence[Rule], threshold: float
) -> Column:
    prior, pos_weights, neg_weights = model.log_odds()
    evidence = [
        array(lit(neg_weight), lit(0.0), lit(pos_weight))[rule.vote() + 1]
        for rule, pos_weight, neg_weight in zip(
            rules, pos_weights.tolist(), neg_weights.tolist()
        )
    ]
    quality = 1 / (1 + exp(-sum(evidence, lit(prior))))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    is_kept = ~failed & (quality >= threshold)
    return struct(
        failed.alias("base_failed"), is_kept.alias("kept"), quality.alias("quality")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element inside a higher-order function.
    """
    return transform(array(value), lambda x: body(x))[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _compute_text_counts(text: Column) -> Column:
    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        irregular = parts["irregular"]
        non_letters = parts["non_letters"]
        word_chars = length(concat_ws("", words))
        doubled_words = F.filter(words, lambda word, i: word == get(words, i - 1))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(non_letters, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_doubled_words": size(doubled_words),
            "n_irregular_words": size(irregular),
            "n_letterless_words": size(
                F.filter(irregular, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_letters": word_chars - length(non_letters),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_sentences": regexp_count(text, lit(r"[.!?](?!\S)")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    # In Java regexes, \s matches exactly the ASCII whitespace characters.
    regular_pattern = r"[\p{L}\p{M}]++\p{P}?+(?!\S)"
    irregular_pattern = rf"\s(?!{regular_pattern})\S+"
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = struct(
        _extract_matches(text, r"\S+").alias("words"),
        lines.alias("lines"),
        _extract_matches(concat(lit(" "), text), irregular_pattern).alias("irregular"),
        concat_ws("", _extract_matches(text, r"[^\p{L}\s\p{M}]+")).alias("non_letters"),
    )
    return _let(parts, build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Only windows with matching hashes are compared by text, which keeps the count exact.
    """

    def build_window(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash and start index (low 32 bits) into a long, which sorts faster than a struct.
        packed = transform(
            hashes, lambda hash_value, start: shiftleft(hash_value, 32) + start
        )
        candidates = _find_duplicates_by_key(packed, lambda x: shiftright(x, 32))
        windows = transform(
            candidates, lambda x: build_window(x.bitwiseAND(2**31 - 1).cast("int"))
        )
        starts = sort_array(
            _find_duplicates_by_key(windows, lambda window: window["text"])["start"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(_let(starts, _count_covered_words))

    return when(
        size(words) > REPEAT_WINDOW, _let(_hash_windows(words), count_from_hashes)
    ).otherwise(0)


def _hash_windows(words: Column) -> Column:
    """Hash each full-length window by combining the hashes of its word pairs."""

    def combine_pair_hashes(hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            return xxhash64(
                *[get(hashes, start + i) for i in range(0, REPEAT_WINDOW - 1, 2)]
            )

        return transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_window)

    pair_hashes = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
    return _let(pair_hashes, combine_pair_hashes)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate `key`. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, i: Column) -> Column:
        return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_non_overlapping), lit(0), lambda acc, x: acc + x
    )
