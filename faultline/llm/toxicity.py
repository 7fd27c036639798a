"""Toxicity scoring with a weighted lexicon and fuzzy matching for misspelled terms.

Every word of a text is matched against the lexicon (see ``lexicon``). Each hit is weighted by its context: lower
inside quotation marks or after "he said", higher when it is aimed at "you". A logistic regression model combines
the hits of all terms into a score. Terms and weights are learned from labelled texts, in any language.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.blocks import build_block_column
from faultline.llm.columns import bind, sanitize_text, with_struct_fields
from faultline.llm.lexicon import STEM_MARK, LexiconMatcher, Match
from faultline.llm.sampling import bounded_sample
from faultline.operators.scaling import Stages

# Letters and digits, including embedded symbols that are used to mask a letter.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:[*@$!][\p{L}\p{M}\p{N}]+)*"

# Cues for reported speech or word mentions, and for direct address, in English, French, German and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote writes called quoted quote word words term slur insult "
    "dit écrit traité mot insulte sagte schrieb nannte wort beleidigung dijo escribió llamó palabra insulto".split()
)
ADDRESSING_CUES = frozenset(
    "you your yourself tu toi vous dich dir dein deine bist eres usted ustedes".split()
)

_OPENING_QUOTE = regex.compile(r"""^[(\[]?["'“„«‘]""")
_CLOSING_QUOTE = regex.compile(r"""["'”“»’][.,;:!?)\]]*$""")
_WORD_REGEX = regex.compile(WORD_PATTERN)

_STEM_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio: a term's counts must be about 1000x likelier if it is associated with toxic texts.
_MIN_SIGNIFICANCE = 7.0


@dataclass(frozen=True)
class ContextWeights:
    """Weights for a hit, based on the context within ``quote_window`` or ``cue_window`` words of it."""

    quote_window: int = 12
    cue_window: int = 4
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 2.0

    def weight(self, before: Sequence[str], token: str, after: Sequence[str]) -> float:
        """Return the weight of a hit in ``token``, given the whitespace-separated tokens before and after it."""
        preceding_words = set(_WORD_REGEX.findall(" ".join(before[-self.cue_window :])))
        reported_factor = self.reported if preceding_words & REPORTING_CUES else 1.0
        if _is_quoted(before, token, after):
            return self.quoted * reported_factor
        if (
            preceding_words
            | set(_WORD_REGEX.findall(" ".join([token, *after[: self.cue_window]])))
        ) & ADDRESSING_CUES:
            return self.addressed * reported_factor
        return reported_factor


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log-odds ``bias - length_weight * log(1 + words / 200) + sum(weight * log(1 + hits))``.

    Misspelled hits are scaled by the term's ``misspelling_trust``. ``ordinary`` is an allowlist of words and stems:
    words that match it are never treated as misspellings, even if they are similar to a term.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    misspelling_trust: tuple[float, ...]
    ordinary: frozenset[str] = frozenset()
    bias: float = -3.0
    length_weight: float = 0.0
    context: ContextWeights = ContextWeights()

    def is_ordinary(self, word: str) -> bool:
        return word in self.ordinary or any(
            word[:length] + STEM_MARK in self.ordinary for length in _STEM_LENGTHS
        )

    def score(self, hits: Hits) -> float:
        counts = defaultdict(float, hits.exact)
        for term, count in hits.misspelled.items():
            counts[term] += count * self.misspelling_trust[term]
        weighted_sum = sum(
            self.weights[term] * math.log1p(count)
            for term, count in sorted(counts.items())
        )
        return float(
            _sigmoid(
                self.bias
                + self.length_weight * _length_penalty(hits.n_words)
                + weighted_sum
            )
        )


@dataclass(frozen=True)
class Hits:
    """Context-weighted hit counts for one text, keyed by term index."""

    n_words: int
    exact: Counter
    misspelled: Counter


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Append ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the ``terms`` in the full text.

    A null or empty text gets the score of a text without hits. Every row is scored, including duplicates, and the
    new columns overwrite existing columns with the same names.
    """

    def score_blocks(blocks: Iterator[pa.StructArray]) -> Iterator[dict[str, pa.Array]]:
        for block_hits in _iter_block_hits(blocks, model):
            scores = np.array([model.score(hits) for hits in block_hits])
            terms = [
                sorted(model.terms[term] for term in hits.exact | hits.misspelled)
                for hits in block_hits
            ]
            yield {
                "score": pa.array(scores),
                "predicted": pa.array((scores >= 0.5).astype(np.int32)),
                "terms": pa.array(terms, pa.list_(pa.string())),
            }

    schema = "score double, predicted int, terms array<string>"
    return with_struct_fields(
        documents, build_block_column(score_blocks, schema, text=sanitize_text(text))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Filter out rows that are predicted toxic, leaving all columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_toxicity(packed, model).filter(F.col("predicted") == 0).select("row.*")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and their labels (doc_id, toxic).

    Training uses at most ``max_examples`` labelled documents, sampled by hash, with near-duplicates removed. The
    vocabulary is not capped: all words and stems associated with toxic examples are candidate terms, and those that
    recur in clean examples are never treated as misspellings. Null labels are ignored, and a document with
    conflicting labels counts as toxic. Without toxic examples, every text gets the same low score.
    """
    with Stages() as intermediates:
        examples = intermediates.materialize(
            _sample_examples(documents, labels, max_examples)
        )
        # The sample can exceed the limit because different texts may share one labelled id.
        if examples.count() > max_examples:
            examples = intermediates.materialize(
                bounded_sample(examples, max_examples), replacing=examples
            )
        toxic_chars, total_chars = examples.agg(
            F.sum(F.length("text") * F.col("toxic")), F.sum(F.length("text"))
        ).first()
        term_stats = intermediates.materialize(_compute_term_stats(examples))
        terms = _select_toxic_terms(
            term_stats, toxic_share=((toxic_chars or 0) + 1) / ((total_chars or 0) + 2)
        )
        initial_model = ToxicityModel(
            terms, (), (), _find_benign_neighbours(term_stats, terms)
        )
        return _fit_weights(
            initial_model, *_collect_example_hits(examples, initial_model)
        )


def _iter_block_hits(
    blocks: Iterator[pa.StructArray], model: ToxicityModel
) -> Iterator[list[Hits]]:
    matcher = LexiconMatcher(model.terms)
    window_size = model.context.quote_window

    def match_token(token: str) -> list[Match]:
        """Return each word's exact matches, or else its closest fuzzy match, separately for whole terms and stems."""
        token_matches = []
        for word in (token,) if token.isalnum() else _WORD_REGEX.findall(token):
            if word_matches := matcher.matches(word):
                for is_stem in (False, True):
                    candidates = [
                        match
                        for match in word_matches
                        if model.terms[match[0]].endswith(STEM_MARK) == is_stem
                    ]
                    token_matches += [
                        match for match in candidates if match[1] == 0
                    ] or ([] if model.is_ordinary(word) else candidates[:1])
        return token_matches

    for block in blocks:
        token_lists = pc.utf8_split_whitespace(pc.utf8_lower(block.field("text")))
        offsets, encoded = (
            token_lists.offsets.to_numpy(),
            token_lists.values.dictionary_encode(),
        )
        tokens, token_ids = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
        matches = {
            token_id: token_matches
            for token_id, token_matches in enumerate(map(match_token, tokens))
            if token_matches
        }
        hits = [
            Hits(n_words, Counter(), Counter()) for n_words in np.diff(offsets).tolist()
        ]
        positions = (
            np.flatnonzero(np.isin(token_ids, list(matches), kind="table"))
            if matches
            else np.arange(0)
        )
        for pos, row in zip(
            positions.tolist(),
            (np.searchsorted(offsets, positions, "right") - 1).tolist(),
        ):
            before = [
                tokens[i]
                for i in token_ids[max(pos - window_size, offsets[row]) : pos].tolist()
            ]
            token, *after = (
                tokens[i]
                for i in token_ids[
                    pos : min(pos + window_size + 1, offsets[row + 1])
                ].tolist()
            )
            weight = model.context.weight(before, token, after)
            for term, edits in matches[token_ids[pos]]:
                (hits[row].misspelled if edits else hits[row].exact)[term] += weight
        yield hits


def _is_quoted(before: Sequence[str], token: str, after: Sequence[str]) -> bool:
    """Return whether the nearest quotation mark before the token is an opening quote and a closing quote follows."""
    if not any(map(_CLOSING_QUOTE.search, (token, *after))):
        return False
    if _OPENING_QUOTE.search(token):
        return True
    for prev_token in reversed(before):
        opening = _OPENING_QUOTE.search(prev_token)
        closing = _CLOSING_QUOTE.search(prev_token)
        if opening or closing:
            return bool(opening) and not (closing and closing.start() >= opening.end())
    return False


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (toxic, text) examples, deduplicated per label by the MinHash of their five-word shingles."""

    def min_shingle_hash(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
        )

    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_labels = F.broadcast(bounded_sample(doc_labels, max_examples))
    texts = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    duplicate_groups = texts.withColumn(
        "family", bind(F.split("text", r"\s+"), min_shingle_hash)
    ).groupBy("family", "toxic")
    examples = duplicate_groups.agg(F.min("text").alias("text")).drop("family")
    return examples.repartition(documents.sparkSession.sparkContext.defaultParallelism)


def _compute_term_stats(examples: DataFrame) -> DataFrame:
    """Compute frequencies for each word and stem that occurs in more than one example.

    ``all`` is the document frequency, and ``all_words`` sums the distinct matching words of each example.
    ``toxic`` and ``toxic_words`` are the same counts over the toxic examples only.
    """

    def with_previous(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.struct(
                word.alias("word"), F.get(words, i - 1).alias("previous")
            ),
        )

    sorted_words = F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0))
    )
    words = examples.select("toxic", F.inline(bind(sorted_words, with_previous)))
    # Length 0 is a sentinel for the whole word.
    length = F.col("length")
    stem = F.left("word", "length")
    terms = words.withColumn("length", F.explode(F.lit([0, *_STEM_LENGTHS]))).filter(
        F.length("word") >= length
    )
    is_first = (length == 0) | ~stem.eqNullSafe(F.left("previous", "length"))
    term = F.when(length == 0, F.col("word")).otherwise(
        F.concat(stem, F.lit(STEM_MARK))
    )
    term_stats = terms.groupBy(term.alias("term")).agg(
        F.count_if(is_first & (F.col("toxic") == 1)).alias("toxic"),
        F.count_if(is_first).alias("all"),
        F.sum("toxic").alias("toxic_words"),
        F.count("*").alias("all_words"),
    )
    return term_stats.filter(F.col("all") > 1)


def _select_toxic_terms(term_stats: DataFrame, toxic_share: float) -> tuple[str, ...]:
    """Select terms significantly associated with toxic texts, dropping stems that add little over a longer term."""

    def log_likelihood_ratio(toxic: Column, total: Column) -> Column:
        """Return the log-likelihood ratio of a term's toxic share against the baseline, or 0 if it is no higher."""
        share = toxic / total
        clean_llr = F.coalesce(
            (total - toxic) * F.log((1 - share) / (1 - toxic_share)), F.lit(0)
        )
        return F.when(
            share > toxic_share, toxic * F.log(share / toxic_share) + clean_llr
        ).otherwise(0)

    word_llr = log_likelihood_ratio(F.col("toxic_words"), F.col("all_words"))
    doc_llr = log_likelihood_ratio(F.col("toxic"), F.col("all"))
    is_mostly_toxic = F.col("toxic_words") / F.col("all_words") >= (1 + toxic_share) / 2
    candidates = term_stats.filter(
        is_mostly_toxic
        & (word_llr >= _MIN_SIGNIFICANCE)
        & (doc_llr >= _MIN_SIGNIFICANCE / 3)
    )
    counts = dict(candidates.select("term", "toxic_words").collect())
    max_count_by_stem = Counter()
    for term, count in counts.items():
        for stem in {
            term.removesuffix(STEM_MARK)[:length] + STEM_MARK
            for length in _STEM_LENGTHS
        } - {term}:
            max_count_by_stem[stem] = max(max_count_by_stem[stem], count)
    return tuple(
        sorted(
            term
            for term, count in counts.items()
            if count >= 1.5 * max_count_by_stem[term]
        )
    )


def _find_benign_neighbours(
    term_stats: DataFrame, terms: Sequence[str]
) -> frozenset[str]:
    """Return the mostly clean words that fuzzy-match a term and the mostly clean stems that fuzzy-match a stem."""

    def filter_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_matcher = LexiconMatcher(terms)
        stem_matcher = LexiconMatcher(
            [term for term in terms if term.endswith(STEM_MARK)]
        )

        def is_neighbour(term: str) -> bool:
            return bool(
                stem_matcher.matches(term[:-1])
                if term.endswith(STEM_MARK)
                else term_matcher.matches(term)
            )

        for batch in batches:
            yield batch.filter(
                pa.array(map(is_neighbour, batch["term"].to_pylist()), pa.bool_())
            )

    clean_terms = term_stats.filter(F.col("all") > 2 * F.col("toxic")).select("term")
    return frozenset(
        clean_terms.mapInArrow(filter_neighbours, "term string")
        .toArrow()["term"]
        .to_pylist()
    )


def _collect_example_hits(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, list[Hits]]:
    def compute_hits(blocks: Iterator[pa.StructArray]) -> Iterator[dict[str, pa.Array]]:
        counts_type = pa.map_(pa.int32(), pa.float64())
        for block_hits in _iter_block_hits(blocks, model):
            yield {
                "n_words": pa.array([hits.n_words for hits in block_hits], pa.int64()),
                "exact": pa.array([hits.exact for hits in block_hits], counts_type),
                "misspelled": pa.array(
                    [hits.misspelled for hits in block_hits], counts_type
                ),
            }

    hits_col = build_block_column(
        compute_hits,
        "n_words long, exact map<int, double>, misspelled map<int, double>",
        text=F.col("text"),
    )
    # Sort deterministically so that floating-point sums do not depend on the file layout.
    rows = sorted(
        examples.select(F.xxhash64("text"), "toxic", hits_col).collect(),
        key=lambda row: row[:2],
    )
    example_hits = [
        Hits(n_words, Counter(exact), Counter(misspelled))
        for _, _, (n_words, exact, misspelled) in rows
    ]
    return np.array([row.toxic for row in rows], float), example_hits


def _fit_weights(
    model: ToxicityModel, labels: np.ndarray, example_hits: Sequence[Hits]
) -> ToxicityModel:
    """Fit the weights on exact hits, and discount each term's misspellings by how many clean examples contain them."""
    exact_rows = [[] for _ in model.terms]
    misspelled_rows = [[] for _ in model.terms]
    for row, hits in enumerate(example_hits):
        for term in hits.exact:
            exact_rows[term].append(row)
        for term in hits.misspelled:
            misspelled_rows[term].append(row)
    features = [
        (np.array(rows, int), np.log1p([example_hits[row].exact[term] for row in rows]))
        for term, rows in enumerate(exact_rows)
    ]
    features.append(
        (
            np.arange(len(example_hits)),
            np.array([_length_penalty(hits.n_words) for hits in example_hits]),
        )
    )
    bias, (*weights, length_weight) = _fit_logistic(features, labels, model.bias)

    def estimate_trust(term: int) -> float:
        toxic_count = 1 + labels[exact_rows[term] + misspelled_rows[term]].sum()
        return float(
            toxic_count / (toxic_count + (1 - labels[misspelled_rows[term]]).sum())
        )

    selected_terms = [term for term, weight in enumerate(weights) if weight > 0.05]
    return replace(
        model,
        terms=tuple(model.terms[term] for term in selected_terms),
        weights=tuple(weights[term] for term in selected_terms),
        misspelling_trust=tuple(map(estimate_trust, selected_terms)),
        bias=bias,
        length_weight=length_weight,
    )


def _fit_logistic(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    prior_bias: float,
    ridge: float = 0.03,
    lasso: float = 0.02,
    tolerance: float = 1e-4,
) -> tuple[float, list[float]]:
    """Fit a bias and non-negative weights to sparse features (rows, values) by damped Newton coordinate descent.

    Stops when all steps are below ``tolerance``. Steps that would not lower the loss are halved to ensure termination.
    """
    bias = prior_bias
    weights = [0.0] * len(features)
    logits = np.full(len(labels), prior_bias)

    def newton_step(
        rows: np.ndarray,
        values: np.ndarray,
        penalty_grad: float,
        penalty_hess: float,
        lower_bound: float,
    ) -> float:
        row_logits, targets = logits[rows], labels[rows]
        probs = _sigmoid(row_logits)
        grad = values @ (probs - targets) + penalty_grad
        hess = values**2 @ (probs * (1 - probs)) + penalty_hess

        def loss(step: float) -> float:
            new_logits = row_logits + step * values
            return (np.logaddexp(0, new_logits) - targets * new_logits).sum() + step * (
                penalty_grad + penalty_hess * step / 2
            )

        step = float(np.clip(-grad / hess, max(lower_bound, -0.5), 0.5))
        while abs(step) >= tolerance and loss(step) >= loss(0.0):
            step /= 2
        logits[rows] += step * values
        return step

    all_rows = np.arange(len(labels))
    ones = np.ones(len(labels))
    max_change = math.inf
    while max_change >= tolerance:
        step = newton_step(all_rows, ones, bias - prior_bias, 1.0, -math.inf)
        bias, max_change = bias + step, abs(step)
        for i, (rows, values) in enumerate(features):
            step = newton_step(
                rows, values, ridge * weights[i] + lasso, ridge, -weights[i]
            )
            weights[i], max_change = weights[i] + step, max(max_change, abs(step))
    return bias, weights


def _length_penalty(n_words: int) -> float:
    return -math.log1p(n_words / 200)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
