"""Language identification for multilingual documents (Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximisation (EM) estimates each document's language proportions. Languages are then
selected in descending order of share while the log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from veleta.llm import arrays
from veleta.llm.arrays import GOLDEN_RATIO_64, SLICE_BYTES, Ragged
from veleta.llm.frames import (
    PassthroughColumns,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into a fixed-size table: 1 MB per language, regardless of corpus size.
TABLE_BITS = 18
MAX_LANGUAGES = 256
# Lower bound on a word's relative likelihood, since any word may be a name or a loanword.
LIKELIHOOD_FLOOR = 1e-4
EM_STEPS = 8

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Language labels and the per-language log probabilities of hashed n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Train an n-gram model on labelled texts, ignoring rows with a null or `und` label."""
    labelled = docs.select(sanitize_text(text_col), col(label_col).cast("string")).toDF(
        "text", "lang"
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, ngram long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << TABLE_BITS), np.float32)
    if not languages:
        return LanguageModel(languages, counts)
    lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, totals["ngram"].to_numpy()] = totals["count"].to_numpy()
    # Smooth towards the cross-language mean so that unseen n-grams favor no language.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9
    return LanguageModel(languages, np.log(smoothed))


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 10.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` columns based only on each document's full text.

    `languages` lists the selected languages in descending order of their `share` of the words, with
    ties broken by label order. `lang_pred` is the top language. `score` is its share multiplied by
    the probability that it is correct rather than an unselected language. Each additional language
    must improve the log likelihood by `penalty` plus the Bayesian information criterion (BIC)
    penalty. Texts that are null or contain no letters get `und` with score 0, as do all texts if
    the model has no languages.
    """
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)
    kernel = partial(_identify_batches, model=model, penalty=penalty)
    return with_struct_fields(
        docs, apply_text_kernel(text_col, kernel, _RESULT_SCHEMA, slice_bytes)
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.65,
    min_share: float = 0.0,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose top language has a probability above `min_confidence`.

    Rows are returned unchanged. Documents that mix known languages are kept unless the top share is
    below `min_share`. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    passthrough = PassthroughColumns(docs)
    predictions = identify(passthrough.rows, model, passthrough[text_col])
    top_share = get("languages", 0)["share"]
    is_confident = (col("score") > min_confidence * top_share) & (
        top_share >= min_share
    )
    return passthrough.restore(predictions.filter(is_confident))


class _Vocabulary:
    """The words (lowercased runs of letters) in a batch and the n-grams of each distinct word."""

    def __init__(self, texts: pa.Array):
        code_points = arrays.to_code_points(pc.utf8_lower(texts))
        alphabet = np.arange(code_points.values.max(initial=0) + 1, dtype="<u4")
        words = arrays.split_words_by_mask(
            code_points, np.char.isalpha(alphabet.view("<U1"))[code_points.values]
        )
        encoded = words.spellings.to_binary().dictionary_encode()
        self.words_per_text = np.diff(words.edges)
        self.spelling = encoded.indices.to_numpy()

        # Concatenate the distinct words with surrounding spaces. An n-gram belongs to the word it
        # starts in or just before. N-grams that extend past the trailing space map to bucket 0.
        distinct_words = Ragged.of(encoded.dictionary, "<u4")
        padded = np.insert(distinct_words.values, distinct_words.edges, ord(" "))
        padded = np.pad(padded, (0, MAX_NGRAM_LENGTH))
        self._spans = distinct_words.lengths + 1
        max_lengths = np.repeat(self._spans + 1, self._spans) - arrays.places(
            self._spans
        )
        hashes = np.zeros(len(max_lengths), np.uint64)
        self._ngrams = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + padded[offset : offset + len(max_lengths)]
            ) * GOLDEN_RATIO_64
            self._ngrams.append(
                (hashes >> 64 - TABLE_BITS).view(np.int64) * (max_lengths > offset)
            )

    def ngram_counts(self) -> np.ndarray:
        weights = np.repeat(np.bincount(self.spelling), self._spans)
        counts = sum(
            np.bincount(ngrams, weights, 1 << TABLE_BITS) for ngrams in self._ngrams
        )
        counts[0] = 0
        return counts

    def likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return likelihoods by (language, word), relative to each word's most likely language."""
        word_starts = arrays.lengths_to_offsets(self._spans)[:-1]
        log_likelihoods = [
            np.add.reduceat(
                sum(table[ngrams] for ngrams in self._ngrams), word_starts, dtype=float
            )
            for table in model.log_probabilities
        ]
        # Average over the n-gram lengths, since each length covers the same characters.
        relative = np.exp(
            (log_likelihoods - np.max(log_likelihoods, axis=0)) / MAX_NGRAM_LENGTH
        )
        return (
            (relative + LIKELIHOOD_FLOOR).astype(np.float32).take(self.spelling, axis=1)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << TABLE_BITS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in arrays.iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts[language] += _Vocabulary(texts).ngram_counts()
    for language, table in counts.items():
        buckets = np.flatnonzero(table)
        languages = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": languages, "ngram": buckets, "count": table[buckets]}
        )


def _identify_batches(
    batches: Iterator[pa.Array], model: LanguageModel, penalty: float
) -> Iterator[pa.Array]:
    # Put `und` first so that it is predicted when all shares are zero.
    labels = pa.array([UNDETERMINED, *model.languages])
    for texts in batches:
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        vocabulary = _Vocabulary(texts)
        has_words = vocabulary.words_per_text > 0
        if model.languages and has_words.any():
            word_counts = vocabulary.words_per_text[has_words]
            selected, scores[has_words] = _select_languages(
                vocabulary.likelihoods(model), word_counts, penalty
            )
            shares[has_words, 1:] = selected.T

        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        is_present = sorted_shares > 0
        mixture_fields = [labels.take(ranking[is_present]), sorted_shares[is_present]]
        mixtures = pa.ListArray.from_arrays(
            pa.array(arrays.lengths_to_offsets(is_present.sum(axis=1)), pa.int32()),
            pa.StructArray.from_arrays(mixture_fields, ["lang", "share"]),
        )
        fields = [labels.take(ranking[:, 0]), scores, mixtures]
        yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "languages"])


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's best language set and return shares by (language, text) and scores."""
    num_languages = len(likelihoods)
    text_indices = np.arange(len(word_counts))
    mono_loglik = np.add.reduceat(
        np.log(likelihoods),
        arrays.lengths_to_offsets(word_counts)[:-1],
        axis=1,
        dtype=float,
    )
    full_shares, full_loglik = _estimate_shares(
        likelihoods, word_counts, np.ones_like(mono_loglik)
    )
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    lang_penalty = penalty + 0.5 * np.log(word_counts)
    shares = np.eye(num_languages)[:, mono_loglik.argmax(axis=0)]
    best_loglik = mono_loglik.max(axis=0)
    for num_extra in range(1, num_languages):
        # The all-language mixture bounds the likelihood of any subset, pruning most texts early.
        can_improve = full_loglik - num_extra * lang_penalty > best_loglik
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        initial_shares = (full_shares * (rank <= num_extra))[:, can_improve]
        mixture, loglik = _estimate_shares(
            active_likelihoods, word_counts[can_improve], initial_shares
        )
        penalised = loglik - num_extra * lang_penalty[can_improve]
        is_better = penalised > best_loglik[can_improve]
        improved = text_indices[can_improve][is_better]
        shares[:, improved], best_loglik[improved] = (
            mixture[:, is_better],
            penalised[is_better],
        )

    top_lang = shares.argmax(axis=0)
    log_odds_against = np.logaddexp.reduce(
        np.where(
            shares > 0, -np.inf, mono_loglik - mono_loglik[top_lang, text_indices]
        ),
        axis=0,
    )
    return shares, shares[top_lang, text_indices] * np.exp(
        -np.logaddexp(0, log_odds_against)
    )


def _estimate_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their language shares and log likelihoods."""
    text_starts = arrays.lengths_to_offsets(word_counts)[:-1]
    shares = initial_shares / initial_shares.sum(axis=0)
    for _ in range(EM_STEPS):
        posterior = np.repeat(shares.astype(np.float32), word_counts, axis=1)
        posterior *= likelihoods
        marginal = posterior.sum(axis=0)
        posterior /= marginal
        expected_counts = np.add.reduceat(posterior, text_starts, axis=1).astype(float)
        shares = expected_counts / expected_counts.sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), text_starts, dtype=float)
