"""Detect and redact credentials in text using only built-in Spark functions.

Regex rules match well-known secret formats. In addition, each long run of key characters is scored under two
character-level Markov models, one for random strings and one for ordinary identifiers, and reported if the
log-likelihood ratio clearly favours the random model.
"""

from __future__ import annotations

import logging
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.columns import bind, prefix_scan, sanitize_text, with_struct_fields
from faultline.llm.sampling import bounded_sample
from faultline.operators.scaling import Stages

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule. ``group`` captures the secret and must end the match; secrets under ``min_length`` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Well-known formats: a value assigned to a sensitive name, a cloud access key, and a long hexadecimal string.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Matches the candidate strings that the Markov models score.
CANDIDATE_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{16,}={0,2}")

KINDS = tuple(rule.kind for rule in (*RULES, CANDIDATE_RULE))

PLACEHOLDER = "[SECRET]"

# Common words in source code identifiers. They keep the ordinary-string model reliable on a prose-only corpus.
_CODE_WORDS = """
    abstract account action adapter address application array async attribute backup base batch block buffer build
    byte cache callback change check class client column command config connection content context controller
    count create current customer data default delete device display document download element engine error event
    exception export factory field file filter find format function get global group handler header helper http
    image index input instance invalid item job json key label length level limit link list load local log manager
    map max memory message method model module name network next number object offset option order output package
    page parse path payment pool process project property provider public query queue read record remove request
    resource response result review schema search server service session set size source start state status
    storage stream string support system table target task test text thread time type update url user util value
    version view window worker write
""".strip()

# Ordinary strings other than identifiers: timestamps, formatted numbers, and filler (separators, borders, blanks).
_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH-mm-ss'Z'",
    "yyyyMMdd'T'HHmmss'Z'",
    "yyyy/MM/dd/HHmmss",
    "dd-MMM-yyyy_HH-mm",
)
_NUMBER_FORMATS = ("978-%d-%d-%d", "%d-%d/%d", "+%d-%d-%d", "%d%d%d", "%d_%d_%d")
_FILLER_PATTERNS = (
    "-",
    "_",
    "+-------",
    "-+",
    "+",
    "/",
    "-_",
    "x",
    "X",
    "XXXX-",
    "0",
    "A",
)

# Number of permutations of the code words used to generate identifiers.
_CODE_WORD_PERMUTATIONS = 200

# Characters allowed in candidates. Symbol 0 represents the start of a string and any other character.
_ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-="
_NUM_SYMBOLS = len(_ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each bigram transition, in millibits.

    A candidate is classified as random if it scores at least ``min_bits`` in total and ``min_bits_per_char`` on average.
    """

    millibits: tuple[int, ...]
    min_bits: float = 12.0
    min_bits_per_char: float = 0.5

    def log_likelihood_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio in bits; positive values indicate a random string."""
        # One string that Catalyst folds into a constant array is far cheaper to plan than thousands of literals.
        lookup = F.split(F.lit(",".join(map(str, self.millibits))), ",").cast(
            "array<int>"
        )
        bigrams = _encode_bigrams(candidate)
        zero = F.lit(0).cast("long")
        return (
            bind(
                lookup,
                lambda ratios: F.aggregate(
                    bigrams, zero, lambda acc, bigram: acc + ratios[bigram]
                ),
            )
            / 1000
        )

    def is_random(self, candidate: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_bits), F.length(candidate) * self.min_bits_per_char
        )
        return self.log_likelihood_ratio(candidate) >= threshold


def fit_randomness(
    samples: DataFrame, false_positive_rate: float = 0.001
) -> RandomnessModel:
    """Train both Markov models on rows (sample string, is_random boolean); rows with a null are left out.

    A fifth of the strings is held out, and ``min_bits`` is raised until only the share ``false_alarms`` of the ordinary
    ones among them pass. Repeated rows each count, and only the counts of symbol pairs leave the executors. Without
    samples of both kinds a warning is logged, and nothing is found random.
    """
    is_holdout = F.pmod(F.xxhash64("sample"), 5) == 0
    counts = {True: Counter(), False: Counter()}
    with Stages() as intermediates:
        samples = intermediates.materialize(
            samples.select("sample", "is_random").dropna().hint("rebalance")
        )
        bigrams = samples.filter(~is_holdout).select(
            "is_random", F.explode(_encode_bigrams(F.col("sample")))
        )
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "col").count().collect()
        ):
            counts[is_random][bigram] = count
        if not all(counts.values()):
            logger.warning(
                "without both random and ordinary samples, only the fixed patterns find secrets"
            )
            return RandomnessModel((0,) * _NUM_SYMBOLS**2)
        random_logp = _compute_log_probabilities(counts[True])
        ordinary_logp = _compute_log_probabilities(counts[False])
        model = RandomnessModel(
            tuple(round(1000 * (r - o)) for r, o in zip(random_logp, ordinary_logp))
        )
        quantile = F.percentile_approx(
            model.log_likelihood_ratio(F.col("sample")),
            1 - false_positive_rate,
            100_000,
        )
        threshold = (
            samples.filter(is_holdout & ~F.col("is_random")).agg(quantile).first()[0]
        )
    return replace(model, min_bits=max(model.min_bits, threshold or 0.0))


def build_labelled_samples(
    documents: DataFrame, text: str = "text", max_documents: int = 200
) -> DataFrame:
    """Generate synthetic (sample, is_random) training rows for an unlabelled corpus.

    Ordinary samples join code words and words from up to ``max_documents`` distinct, hash-sampled texts in common
    identifier styles. They also include timestamps, numbers, separators and table borders. Random samples are
    cryptographic digests of the same words in common key encodings. Even an empty corpus yields both classes.
    """
    sampled = bounded_sample(
        documents.select(sanitize_text(text).alias("text")), max_documents
    )
    prose_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,40}"), 0)
    )
    hashed_words = F.transform(
        F.split(F.lit(_CODE_WORDS), r"\s+"),
        lambda word: F.struct(F.xxhash64(word, "id"), word.alias("word")),
    )
    code_words = documents.sparkSession.range(_CODE_WORD_PERMUTATIONS).select(
        F.sort_array(hashed_words)["word"]
    )
    word_lists = sampled.select(prose_words.alias("words")).union(code_words)
    triples = F.transform(
        F.sequence(F.lit(1), F.size("words"), F.lit(3)),
        lambda start: F.slice("words", start, 3),
    )
    name_parts = word_lists.filter(F.size("words") > 0).select(
        F.explode(triples).alias("parts")
    )
    name_parts = name_parts.select(
        "parts", F.pmod(F.xxhash64("parts"), 2**20).alias("lot")
    )

    def choose_by_hash(*options: Column) -> Column:
        return F.elt((F.col("lot") % len(options) + 1).cast("int"), *options)

    phrase = F.array_join("parts", " ")
    base64 = F.base64(F.unhex(F.md5(F.array_join("parts", " "))))
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    snake_case = F.array_join("parts", "_")
    identifier = choose_by_hash(
        *(F.array_join("parts", separator) for separator in ("", "_", "-", "/")),
        F.upper(snake_case),
        pascal_case,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.concat(snake_case, F.lit("_"), F.col("lot") % 2099),
        F.concat(pascal_case, F.col("lot") % 97),
    )
    alphanumeric = F.translate(base64, "+/=", "")
    key = choose_by_hash(
        F.md5(phrase),
        F.upper(F.md5(phrase)),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    numbers = [
        F.pmod(F.xxhash64("parts", F.lit(digits)), 10**digits) for digits in (2, 4, 6)
    ]
    time = F.timestamp_add(
        "SECOND",
        F.pmod(F.hash("parts"), 2**31),
        F.expr("TIMESTAMP_NTZ '1980-01-01 00:00:00'"),
    )
    filler = F.rpad(F.lit(""), 16, choose_by_hash(*map(F.lit, _FILLER_PATTERNS)))
    bucket = F.pmod(F.hash("parts", "lot"), 20)
    ordinary = (
        F.when(
            bucket < 2,
            choose_by_hash(*(F.date_format(time, fmt) for fmt in _TIME_FORMATS)),
        )
        .when(
            bucket < 4,
            choose_by_hash(
                *(F.format_string(fmt, *numbers) for fmt in _NUMBER_FORMATS)
            ),
        )
        .when(bucket < 5, filler)
        .otherwise(identifier)
    )
    return name_parts.select(
        F.stack(F.lit(2), ordinary, F.lit(False), key, F.lit(True)).alias(
            "sample", "is_random"
        )
    )


def find_secret_spans(
    text: Column | str, model: RandomnessModel | None = None
) -> Column:
    """Return all secrets in a text as an array of (start, end, kind), with end-exclusive code point offsets.

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. Spans are sorted by start,
    then in ``KINDS`` order. A ``model`` adds spans of kind "random", except where a rule matched the same string.
    """

    def find_spans(sanitized: Column) -> Column:
        rule_spans = [_find_rule_spans(sanitized, rule) for rule in RULES]
        if model:
            rule_spans.append(
                _find_rule_spans(sanitized, CANDIDATE_RULE, model.is_random)
            )
        return bind(F.sort_array(F.concat(*rule_spans)), deduplicate_and_label)

    def deduplicate_and_label(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_covered = (F.get(spans, i - 1)["start"] == span["start"]) & (
                F.get(spans, i - 1)["end"] >= span["end"]
            )
            return (span["rule"] < len(RULES)) | (i == 0) | ~is_covered

        kinds = F.array(*map(F.lit, KINDS))
        return F.transform(
            F.filter(spans, should_keep),
            lambda span: F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                kinds[span["rule"]].alias("kind"),
            ),
        )

    return bind(sanitize_text(text), find_spans)


def scan(
    documents: DataFrame, model: RandomnessModel | None = None, text: str = "text"
) -> DataFrame:
    """Add or replace the ``secrets`` column with the result of ``find_secret_spans`` on each full text.

    Null or empty texts have no spans. Every row is scanned, including duplicates.
    """
    return documents.withColumn("secrets", find_secret_spans(text, model))


def redact(
    documents: DataFrame, model: RandomnessModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``PLACEHOLDER`` and append the count as ``n_redacted``.

    Overlapping or adjacent secrets become one placeholder. Null texts and texts without secrets are unchanged.
    All rows, including duplicates, and all other columns are preserved.
    """

    def build_redacted_fields(spans: Column) -> Column:
        redacted = F.when(
            F.size(spans) > 0, _redact_spans(F.col(text), spans)
        ).otherwise(F.col(text))
        return F.struct(
            redacted.alias(text), F.size(spans).cast("long").alias("n_redacted")
        )

    result = with_struct_fields(
        documents,
        bind(merge_spans(find_secret_spans(text, model)), build_redacted_fields),
    )
    column_names = [
        *(name for name in documents.columns if name.lower() != "n_redacted"),
        "n_redacted",
    ]
    return result.select(*(f"`{name.replace('`', '``')}`" for name in column_names))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into (start, end) intervals. The input must be sorted by start."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        last_index = F.size(ordered) - 1
        starts = F.filter(
            ordered["start"],
            lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == last_index) | (end < F.get(ordered, i + 1)["start"]),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        spans,
        lambda ordered: bind(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def _find_rule_spans(
    text: Column, rule: SecretRule, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return one rule's (start, rule, end) spans. Offsets are cumulative lengths of matches and preceding gaps."""
    pattern = F.lit(rule.pattern)

    def locate_secrets(matches: Column) -> Column:
        secrets = (
            F.transform(
                matches, lambda match: F.regexp_extract(match, rule.pattern, rule.group)
            )
            if rule.group
            else matches
        )
        is_secret = (
            (lambda value: predicate(value))
            if predicate
            else (lambda value: F.length(value) >= rule.min_length)
        )
        lengths = F.transform(
            secrets, lambda secret: F.when(is_secret(secret), F.length(secret))
        )
        return bind(
            lengths,
            lambda sizes: F.when(
                F.exists(sizes, F.isnotnull), build_spans(matches, sizes)
            ).otherwise(F.array()),
        )

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        rule_index = F.lit(KINDS.index(rule.kind))
        spans = F.zip_with(
            ends,
            lengths,
            lambda end, length: F.struct(
                (end - length).alias("start"),
                rule_index.alias("rule"),
                end.alias("end"),
            ),
        )
        return F.filter(spans, lambda span: span["start"].isNotNull())

    return bind(F.regexp_extract_all(text, pattern, 0), locate_secrets)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder. The text is sliced as fixed-width UTF-32 to avoid scanning for offsets."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # Prepend a byte order mark so the decoder does not consume one at the start of the slice.
        return F.decode(
            F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def join_slices(utf32: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(utf32))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: decode_slice(utf32, start, end)
            ),
            PLACEHOLDER,
        )

    return bind(F.encode(F.make_valid_utf8(text), "UTF-32"), join_slices)


def _encode_bigrams(sample: Column) -> Column:
    """Encode each character of a string and its predecessor as an integer bigram ID."""
    symbols = F.transform(
        F.split(sample, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )
    return bind(
        symbols,
        lambda ids: F.transform(
            ids,
            lambda symbol, i: F.coalesce(F.get(ids, i - 1), F.lit(0)) * _NUM_SYMBOLS
            + symbol,
        ),
    )


def _compute_log_probabilities(counts: Counter, backoff: float = 0.05) -> list[float]:
    """Return log2 P(next | previous) for every bigram, interpolated with unigram probabilities at weight ``backoff``."""
    prev_counts = [0] * _NUM_SYMBOLS
    next_counts = [1] * _NUM_SYMBOLS
    for bigram, count in counts.items():
        prev_counts[bigram // _NUM_SYMBOLS] += count
        next_counts[bigram % _NUM_SYMBOLS] += count
    unigram = [count / sum(next_counts) for count in next_counts]
    return [
        math.log2(
            (1 - backoff)
            * (counts[a * _NUM_SYMBOLS + b] + unigram[b])
            / (prev_counts[a] + 1)
            + backoff * unigram[b]
        )
        for a in range(_NUM_SYMBOLS)
        for b in range(_NUM_SYMBOLS)
    ]
