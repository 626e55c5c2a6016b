"""PII detection: match fixed formats, then discover other identifiers by bootstrapping (Brin, 1998; Riloff, 1999).

Email addresses, IP addresses, card numbers and phone numbers are matched by format and serve as seeds, as do identifiers
that follow a *cue* keyword such as "passport no". A mention's *patterns* are its context words, and its *instance* is
the matched text. Patterns and instances form a bipartite graph that is scored iteratively: a pattern by the confidence
of its distinct instances, an instance by its highest-confidence pattern. Pattern precision is measured over all
occurrences, so a pattern that mostly precedes ordinary words is never trusted. A candidate identifier is reported where
it follows a cue or matches a trusted pattern, and everywhere once it has done so in two independent contexts.

Implemented entirely with DataFrame operations. Only mentions and pattern counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    forall,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from plumecast.llm.frames import (
    bind_once,
    broadcast_if_small,
    releasing_tables,
    materialize,
    text_or_empty,
    unique_column_name,
)

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Keywords that precede a credential or personal ID. Each ID prefix is combined with "number", "no" and "id".
_CREDENTIAL_KEYWORDS = (
    "password",
    "passwd",
    "passcode",
    "secret",
    "token",
    "apikey",
    "api key",
    "access key",
    "secret key",
)
_ID_KEYWORD_PREFIXES = (
    "account",
    "customer",
    "insurance",
    "passport",
    "patient",
    "security",
    "tax",
)
CONTEXT_KEYWORDS = (
    *_CREDENTIAL_KEYWORDS,
    "iban",
    "ssn",
    *(
        f"{prefix} {suffix}"
        for prefix in _ID_KEYWORD_PREFIXES
        for suffix in ("number", "no", "id")
    ),
)

_WORD = r"[\p{L}\p{N}]++"
_BETWEEN_WORDS = r"[^\p{L}\p{N}\n]*+"
# Matches line breaks and whitespace-delimited tokens that could contain a mention (a digit, "@" or identifier mark).
_CONTEXT_BOUNDARY_PATTERN = r"\n|(?<!\S)[^\s0-9@{marks}]*+[0-9@{marks}]\S*+"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for identifier bootstrapping. A pattern is trusted once its confidence reaches ``min_confidence``.

    Pattern confidence is the mean confidence of its instances times its precision, the fraction of its occurrences that
    precede a mention rather than an ordinary word. The mean is smoothed with ``prior_misses`` pseudo-instances of
    confidence 0, so a pattern needs the support of several instances. For a one-word pattern, instances that follow the
    same two words count only once towards that support.

    Fixed-format seeds have confidence 1, and seeds that follow one of the ``cues`` (one or two words each) have
    ``cue_confidence``. Discovered instances score lower than the instances they derive from, which prevents semantic
    drift across ``iterations``. An identifier has at least ``min_identifier_chars`` characters, including one from the
    regex character class ``identifier_marks``.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    prior_misses: int = 2
    cues: Sequence[str] = CONTEXT_KEYWORDS
    cue_confidence: float = 0.9
    min_identifier_chars: int = 6
    identifier_marks: str = "0-9"


class _PiiFormat(NamedTuple):
    """A PII regex, a required character class used to prefilter texts, and a validator for each match."""

    regex: str
    needs: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers don't change the matches. They avoid quadratic time and stack overflow on long runs.
_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": _PiiFormat(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ip),
    "card": _PiiFormat(r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card),
    "phone": _PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


def _build_formats(bootstrap: BootstrapSettings) -> dict[str, _PiiFormat]:
    """Return the seed formats plus the generic identifier format.

    An identifier consists of alphanumeric parts joined by a single separator character, or by a space between digits.
    """
    required_chars = bootstrap.identifier_marks
    identifier_char = r"[\p{L}\p{N}_./@-]"
    regex = rf"(?<!{identifier_char})(?={identifier_char}*?[{required_chars}]){_WORD}(?:(?:[_./@-]|(?<=[0-9]) (?=[0-9])){_WORD})*+"
    identifier_format = _PiiFormat(
        regex,
        required_chars,
        lambda value: length(value) >= bootstrap.min_identifier_chars,
    )
    return _FORMATS | {DISCOVERED_KIND: identifier_format}


@releasing_tables
def with_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapSettings = BootstrapSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of PII locations: an array of ``kind``, ``start`` and ``end``, ordered by kind and start.

    Offsets are zero-based code point positions with an exclusive end. Within a seed kind, matches are leftmost and
    non-overlapping, and a match that fails validation is dropped without a retry. Discovered spans never overlap a seed.
    Null or empty texts have no spans, and long texts are not truncated. Identical texts get identical spans regardless
    of id. An existing ``spans`` column is replaced, and empty input produces empty output.
    """
    mentions = find_mentions(docs, bootstrap, text_column=text_column)
    patterns, _ = score_graph(
        mentions,
        compute_pattern_weights(docs, mentions, bootstrap, text_column=text_column),
        bootstrap,
    )
    seeds = mentions.where(col("kind") != DISCOVERED_KIND)
    pii_mentions = seeds.unionByName(
        _select_discovered_mentions(
            mentions.where(col("kind") == DISCOVERED_KIND), patterns, bootstrap
        )
    )

    digest_column = unique_column_name(docs, "digest")
    spans_column = unique_column_name(docs, "spans")
    kind_rank = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct(kind_rank, struct("kind", "start", "end").alias("span")))
    )["span"]
    spans_by_digest = materialize(
        pii_mentions.groupBy(col("digest").alias(digest_column)).agg(
            sorted_spans.alias(spans_column)
        ),
        like=mentions,
    )
    joined = docs.withColumn(
        digest_column, _text_digest(text_or_empty(text_column))
    ).join(spans_by_digest, digest_column, "left")
    return joined.withColumn("spans", coalesce(spans_column, array())).drop(
        digest_column, spans_column
    )


def find_mentions(
    docs: DataFrame,
    bootstrap: BootstrapSettings = BootstrapSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the seed and candidate mentions of each distinct text, with their ``instance`` and ``patterns``.

    Texts are deduplicated by ``digest``, and ``n_copies`` is the number of rows that share the text.
    """
    text = col("text")
    formats = _build_formats(bootstrap)
    matches = (
        docs.select(text_or_empty(text_column).alias("text"))
        .where(text.rlike(f"[0-9@{bootstrap.identifier_marks}]"))
        .select(_text_digest(text).alias("digest"), "text")
        .select(
            "digest",
            inline(
                concat(
                    *(
                        _extract_matches(text, *kind_and_format)
                        for kind_and_format in formats.items()
                    )
                )
            ),
        )
    )
    matches = matches.groupBy(matches.columns).agg(count("*").alias("n_copies"))
    is_valid = coalesce(
        *(
            when(col("kind") == kind, pii_format.is_valid(col("instance")))
            for kind, pii_format in formats.items()
        )
    )
    end_offset = F.sum(col("gap") + length("instance")).over(
        Window.partitionBy("digest", "kind").orderBy("number")
    )
    valid_matches = (
        matches.withColumn("end", end_offset)
        .withColumn("start", col("end") - length("instance"))
        .where(is_valid)
    )

    is_seed = col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy("digest")
    overlaps_previous_seed = F.max(when(is_seed, col("end"))).over(
        text_window.orderBy("start")
    ) > col("start")
    overlaps_next_seed = F.min(when(is_seed, col("start"))).over(
        text_window.orderBy(desc("start"))
    ) < col("end")
    return materialize(
        valid_matches.withColumn(
            "overlaps_seed",
            coalesce(overlaps_previous_seed | overlaps_next_seed, lit(False)),
        )
        .where(is_seed | ~col("overlaps_seed"))
        .withColumn(
            "patterns",
            _build_context_patterns(
                get("before", 1), get("before", 0), get("after", 0)
            ),
        )
        .select("digest", "n_copies", "kind", "start", "end", "instance", "patterns")
    )


def compute_pattern_weights(
    docs: DataFrame,
    mentions: DataFrame,
    bootstrap: BootstrapSettings = BootstrapSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the ``weight`` of each pattern that could reach ``min_confidence``.

    The weight is the confidence the pattern would have if all its instances had confidence 1.
    """
    occurrences = mentions.select(
        "*", posexplode("patterns").alias("form", "pattern")
    ).where(col("pattern").isNotNull())
    support_key = coalesce(when(col("form") == 0, col("patterns")[1]), "instance")
    support = least(count_distinct("instance"), count_distinct(support_key))
    aggregations = (support / (support + bootstrap.prior_misses)).alias(
        "weight"
    ), F.sum("n_copies").alias("n_hits")
    meets_threshold = col("weight") >= bootstrap.min_confidence
    candidate_patterns = materialize(
        occurrences.groupBy("pattern", _preceding_word())
        .agg(*aggregations)
        .where(meets_threshold),
        like=mentions,
    )

    words, position = col("words"), col("at")
    segments = split(
        text_column, _CONTEXT_BOUNDARY_PATTERN.format(marks=bootstrap.identifier_marks)
    )
    miss_counts = (
        docs.select(explode(segments).alias("stretch"))
        .select(
            explode_outer(
                array(regexp_extract_all(lower("stretch"), lit(_WORD), 0))
            ).alias("words")
        )
        .select(words, posexplode_outer(words).alias("at", "anchor"))
        .where(position + 1 < size(words))
        .join(
            broadcast_if_small(candidate_patterns.select("anchor").distinct()),
            "anchor",
            "left_semi",
        )
        .select(
            explode(
                _build_context_patterns(
                    get(words, position - 1), col("anchor"), get(words, position + 2)
                )
            ).alias("pattern")
        )
        .join(
            broadcast_if_small(candidate_patterns.select("pattern")),
            "pattern",
            "left_semi",
        )
        .groupBy("pattern")
        .count()
    )
    weight = col("weight") * col("n_hits") / (col("n_hits") + coalesce("count", lit(0)))
    weighted_patterns = candidate_patterns.join(miss_counts, "pattern", "left").select(
        "pattern", weight.alias("weight")
    )
    return materialize(
        weighted_patterns.where(meets_threshold), like=candidate_patterns
    )


def score_graph(
    mentions: DataFrame,
    weights: DataFrame,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the trusted instances (including seeds), each with its ``confidence``."""
    edges = (
        mentions.select("instance", explode("patterns").alias("pattern"))
        .join(weights, "pattern")
        .distinct()
    )
    edges, instances = (
        materialize(df, like=mentions)
        for df in (
            edges,
            _max_confidence_per_instance(_get_seed_instances(mentions, bootstrap)),
        )
    )
    patterns = instances.toDF("pattern", "confidence").limit(0)
    for _ in range(bootstrap.iterations):
        patterns = materialize(
            edges.join(instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                (F.sum(col("weight") * col("confidence")) / count("*")).alias(
                    "confidence"
                )
            )
            .where(col("confidence") >= bootstrap.min_confidence),
            like=edges,
        )
        if patterns.isEmpty():
            break
        matched_instances = edges.join(patterns, "pattern").select(
            "instance", "confidence"
        )
        instances = materialize(
            _max_confidence_per_instance(instances.union(matched_instances)), like=edges
        )
    return patterns, instances


def _select_discovered_mentions(
    candidates: DataFrame, patterns: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return the candidates that follow a cue or match a trusted pattern.

    If an instance is matched after at least two distinct preceding words, all of its mentions are returned.
    """
    pattern_matches = candidates.withColumn("pattern", explode("patterns")).join(
        patterns, "pattern", "left_semi"
    )
    matched_mentions = materialize(
        pattern_matches.drop("pattern").unionByName(
            candidates.where(_follows_keyword(bootstrap))
        ),
        like=candidates,
    )
    confirmed_instances = (
        matched_mentions.groupBy("instance")
        .agg(count_distinct(_preceding_word()).alias("n_words"))
        .where("n_words > 1")
    )
    return matched_mentions.unionByName(
        candidates.join(confirmed_instances, "instance", "left_semi")
    ).distinct()


def _preceding_word() -> Column:
    """Return the word immediately before a mention."""
    return substring_index(col("patterns")[0], " ", 1).alias("anchor")


def _follows_keyword(bootstrap: BootstrapSettings) -> Column:
    return arrays_overlap(
        "patterns",
        lit([f"{cue.lower()} _" for cue in bootstrap.cues]).cast("array<string>"),
    )


def _get_seed_instances(mentions: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    confidence = when(col("kind") != DISCOVERED_KIND, 1.0).when(
        _follows_keyword(bootstrap), bootstrap.cue_confidence
    )
    return mentions.select("instance", confidence.alias("confidence")).where(
        col("confidence").isNotNull()
    )


def _max_confidence_per_instance(instances: DataFrame) -> DataFrame:
    return instances.groupBy("instance").agg(F.max("confidence").alias("confidence"))


def _text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _extract_matches(text: Column, kind: str, pii_format: _PiiFormat) -> Column:
    """Extract every match of a format, with the length of the preceding ``gap`` and context words from the same line."""
    regex, required_chars, _ = pii_format

    def extract_leading_words(context: Column, max_words: int) -> Column:
        return regexp_extract(
            context, rf"\A(?:{_BETWEEN_WORDS}{_WORD}){{0,{max_words}}}", 0
        )

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(_WORD), 0)

    def build_matches(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(regex), 0),
            lambda instance, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                instance.alias("instance"),
                length(gaps[index]).alias("gap"),
                reverse(
                    tokenize(reverse(extract_leading_words(reverse(gaps[index]), 2)))
                ).alias("before"),
                tokenize(extract_leading_words(gaps[index + 1], 1)).alias("after"),
            ),
        )

    return when(
        text.rlike(f"[{required_chars}]"), bind_once(split(text, regex), build_matches)
    ).otherwise(array())


def _build_context_patterns(
    second_previous_word: Column, previous_word: Column, next_word: Column
) -> Column:
    """Build three patterns around the placeholder ``_``: one word before, two words before, and one on each side.

    A pattern is null if any of its words is missing.
    """
    base_pattern = concat(previous_word, lit(" _"))
    return array(
        base_pattern,
        concat(second_previous_word, lit(" "), base_pattern),
        concat(base_pattern, lit(" "), next_word),
    )
