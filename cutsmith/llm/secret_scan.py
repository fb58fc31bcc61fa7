"""Detect credentials in text using only DataFrame functions.

Regex patterns match well-known formats. Other keys are detected with two first-order character Markov models, one for
random strings and one for ordinary identifiers: a token is a secret if it is much more likely under the first.
"""

import json
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    base64,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    from_json,
    get,
    initcap,
    instr,
    left,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cutsmith.llm.frames import let, named_struct, training_sample

# Characters used in keys and identifiers. The models add state 0 for the start of a token and for any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Common words in source code identifiers, paths and URLs.
IDENTIFIER_WORDS = """
    abstract access account adapter add api application array async auth base buffer build cache callback check class
    client column com config connection content context controller count create current data date default delete
    description docs document download element enable error event exception factory field file filter find format
    function get group handler header html http image index info init input instance interface item java json key
    length library list listener load local manager map max message method model module name network node number object
    option output package page parameter parse path position process project property provider public query read
    request resource response result return search security server service session set settings size source src start
    state static status stream string system table test text time type update url user util value version view window
    write
""".split()


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: the secret is capture ``group`` of ``regex`` and has at least ``min_length`` characters.

    The group must be at the end of the match. The reported span covers the group or, if ``whole_match`` is set, the
    full match, such as a name together with its value.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition in random strings versus ordinary identifiers."""

    log_ratios: Sequence[float]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio: positive if it looks random, negative if it looks like a name."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_ids(token),
            lit(0.0),
            lambda acc, index: acc + get(log_ratios, index),
        )


def train_randomness(samples: DataFrame, smoothing: float = 0.2) -> RandomnessModel:
    """Fit both Markov models to ``text`` labelled by ``is_random``. Rows with a null in either column are ignored.

    Transitions are counted in Spark, so the data collected to the driver is bounded by the alphabet size. Each model
    reserves a ``smoothing`` fraction of its probability mass for unseen transitions.
    """
    transitions = samples.dropna(subset=["text", "is_random"]).select(
        "is_random", explode(_transition_ids(col("text")))
    )
    counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
    for label, transition_id, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[bool(label)][transition_id] = count

    def to_probs(observed: list[int]) -> list[float]:
        totals = [
            sum(observed[state * _NUM_STATES : (state + 1) * _NUM_STATES])
            for state in range(_NUM_STATES)
        ]
        probs = (
            (count + 1 / _NUM_STATES) / (totals[i // _NUM_STATES] + 1)
            for i, count in enumerate(observed)
        )
        return [(1 - smoothing) * prob + smoothing / _NUM_STATES for prob in probs]

    return RandomnessModel(
        [
            round(math.log(a / b), 4)
            for a, b in zip(to_probs(counts[True]), to_probs(counts[False]))
        ]
    )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 200, per_class: int = 8000
) -> DataFrame:
    """Generate labelled strings for ``train_randomness`` when no training data is available.

    Random samples are digests in common encodings. Non-random samples are ``IDENTIFIER_WORDS`` joined in common naming
    styles, plus up to ``per_class`` long words from at most ``sample_documents`` documents, so that the model learns
    the languages of the corpus.
    """
    row_id = col("id")
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")

    def pick(choices: Column, seed: int) -> Column:
        return get(choices, pmod(F.hash(row_id, lit(seed)), size(choices)))

    digest = sha2(row_id.cast("string"), 256)
    b64 = base64(unhex(digest))
    alphanumeric = translate(b64, "+/=", "")
    url_safe = translate(b64, "+/=", "-_")
    keys = array(
        digest,
        upper(digest),
        b64,
        url_safe,
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )

    parts = array(*(pick(vocabulary, seed) for seed in range(4)))
    pascal_case = array_join(transform(parts, lambda part: initcap(part)), "")
    identifiers = array(
        *(array_join(parts, separator) for separator in "_-/"),
        upper(array_join(parts, "_")),
        pascal_case,
        concat(pick(vocabulary, 4), pascal_case),
        concat(pick(vocabulary, 4), pascal_case, (row_id % 100).cast("string")),
        concat_ws("-", parts, (1990 + row_id % 50).cast("string")),
    )

    ids_df = docs.sparkSession.range(per_class)
    long_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{5,23}(?![\w+/-])"), 0
    )
    sample = training_sample(docs.select("doc_id", "text"), "doc_id", sample_documents)
    words = (
        sample.select(explode(long_words).alias("text"))
        .distinct()
        .orderBy(xxhash64("text"))
        .limit(per_class)
    )
    words = words.select(explode(array("text", upper("text"))))
    negatives = (
        ids_df.select(pick(identifiers, 5).alias("text"))
        .union(words)
        .withColumn("is_random", lit(False))
    )
    return negatives.union(ids_df.select(left(pick(keys, 6), lit(32)), lit(True)))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_length: int = 16,
    min_log_ratio: float = 6.0,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``), with zero-based, end-exclusive code point offsets.

    Each pattern contributes its leftmost non-overlapping matches. A run of at least ``min_length`` ``ALPHABET``
    characters is reported as "random" if it contains a letter and scores at least ``min_log_ratio``, unless a pattern
    matched exactly the same secret. Spans are sorted by start, then by pattern order. No shuffle is required.

    Rows are processed independently, including duplicates and rows without an id. Null or empty text yields an empty
    array. Text is never truncated, and empty input produces empty output. Any ``secrets`` column is overwritten.
    """
    text = coalesce(col("text"), lit(""))

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= min_log_ratio)

    def match_pattern(pattern: SecretPattern) -> Column:
        return _find_secret_spans(
            text, pattern, lambda secret: F.length(secret) >= pattern.min_length
        )

    def append_random_spans(spans: Column) -> Column:
        random_spans = _find_secret_spans(
            text,
            SecretPattern("random", f"[{ALPHABET}]{{{min_length},}}"),
            looks_random,
        )
        known_spans = transform(
            flatten(spans), lambda span: span.withField("lead", lit(0))
        )
        return array_append(spans, array_except(random_spans, known_spans))

    def with_rank(spans: Column, rank: Column) -> Column:
        return transform(
            spans,
            lambda span: named_struct(
                start=span.start - span.lead, rank=rank, end=span.end
            ),
        )

    matches = array(*map(match_pattern, patterns)).cast(
        "array<array<struct<start: long, end: long, lead: int>>>"
    )
    ranked = transform(let(matches, append_random_spans), with_rank)
    kinds = lit([*(pattern.kind for pattern in patterns), "random"])
    ordered = sort_array(flatten(ranked))
    secrets = transform(
        ordered,
        lambda span: named_struct(
            kind=get(kinds, span.rank), start=span.start, end=span.end
        ),
    )
    return docs.withColumn("secrets", secrets)


def _find_secret_spans(
    text: Column, pattern: SecretPattern, predicate: Callable[[Column], Column]
) -> Column:
    """Return the offsets of each secret that satisfies ``predicate``, and the match prefix length to include, ``lead``.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """
    regex, group = pattern.regex, pattern.group

    def locate_spans(matches: Column) -> Column:
        def build_span(pair: Column, end: Column) -> Column:
            length = F.length(pair.secret)
            prefix_length = (
                F.length(pair.match) - length if pattern.whole_match else lit(0)
            )
            return when(
                predicate(pair.secret),
                named_struct(start=end - length, end=end, lead=prefix_length),
            )

        end_deltas = zip_with(
            split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        secrets = regexp_extract_all(text, lit(regex), group) if group else matches
        pairs = zip_with(
            matches,
            secrets,
            lambda match, secret: named_struct(match=match, secret=secret),
        )
        spans = zip_with(
            pairs,
            _prefix_sums(end_deltas.cast("array<long>"), size(matches)),
            build_span,
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), locate_spans)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute the first ``count`` prefix sums by stride doubling; appending one sum at a time would be quadratic."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(count)).cast("int")), values, add_shifted
    )


def _transition_ids(token: Column) -> Column:
    """Return, for each character, the id of the transition from the previous state."""
    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return let(
        states,
        lambda path: transform(
            path,
            lambda state, i: coalesce(get(path, i - 1), lit(0)) * _NUM_STATES + state,
        ),
    )
