"""Personal data (PII) detection using regexes and bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and international phone numbers are matched by regex.
The matches seed a bootstrap following Agichtein and Gravano, "Snowball: Extracting Relations from
Large Plain-Text Collections" (2000). The words around known instances become patterns such as
``call me at _``. A pattern is trusted if its instances agree on a kind. Trusted patterns label
other identifiers, which in turn support further patterns.

Uses only built-in expressions, joins and aggregates. The texts are scanned once, and the iteration
runs on the graph of distinct patterns and instances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from trackspark.llm.documents import (
    DOCUMENT_KEYS,
    annotate,
    select_with_key,
    text_or_empty,
)
from trackspark.llm.expressions import (
    mask_spans,
    sort_spans,
    let,
    matches,
    redact_spans,
)
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

# Regexes for the seed kinds. Look-behinds and possessive quantifiers do not affect the matches;
# they prevent quadratic time and stack overflows on long runs of letters or digits.
PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidate identifiers: an obfuscated e-mail address, groups of digits, or a token of six or more
# characters with a digit, an @, an underscore or an inner dot. Over 40 consecutive punctuation marks
# end a token; otherwise a long separator line would be rescanned to its end from every character.
IDENTIFIER_REGEX = (
    r"(?<![\w@.+/-])(?:"
    r"[\w.-]{1,64}+ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){5,30}+(?![\w@]|[.:/-]\w)"
    r"|(?=[A-Za-z:/+-]{0,40}+(?:[0-9@_]|\.\w))(?![A-Za-z]{5,40}+:)"
    r"[\w@][\w@.:/+-]{4}(?:[_@.:/+-]{0,40}+[A-Za-z0-9]++)++)"
)
# A text that does not match this cannot contain a seed or an identifier.
PREFILTER_REGEX = r"[0-9@_\[(]|\.\w"
CONTEXT_CHARACTERS = 60


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting patterns and instances during bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind,
    divided by (known instances + ``unknown_weight`` * unknown instances + ``doubt``), where
    ``doubt`` is a smoothing term. A pattern is trusted if it has at least ``min_support`` instances
    of that kind and reaches ``min_confidence``.
    """

    max_passes: int = 5
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.2
    doubt: float = 1.5


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start``, ``end``, ``by_form``, ``confidence``.

    Offsets are in code points. Spans are sorted by start, then by kind in ``PII_REGEXES`` order.
    Regex matches (``by_form``) may overlap; learned spans never overlap another span. ``seeds`` may
    supply extra known instances as ``kind`` and ``value``, including new kinds such as customer
    numbers.

    Null and empty texts have no spans. An instance counts once per pattern, so duplicates add no
    support. Ties between kinds are broken by name, in ascending order.
    """
    spans = coalesce("finding.spans", array())
    return annotate(
        documents, _detect_spans(documents, seeds, settings), personal_data=spans
    )


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace ``find_personal_data`` spans in ``text`` with placeholders, preserving nulls."""
    text = redact_spans(col("document.text"), col("finding.spans"))
    return annotate(documents, _detect_spans(documents, seeds, settings), text=text)


def bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the ``seeds`` and inferred instances, one ``kind`` and ``confidence`` per ``value``.

    ``graph`` holds distinct pairs of ``pattern`` and ``value``. Each pass scores all patterns
    against the instances known so far, then accepts unknown instances that have a trusted pattern.
    Their confidence is the probability that at least one of those patterns is correct. Iteration
    stops early when a pass accepts no new instances.
    """
    known = materialize(
        _select_most_likely_kind(seeds.withColumn("confidence", lit(1.0)))
    )
    for _ in range(settings.max_passes):
        trusted = materialize(select_trusted_patterns(graph, known, settings))
        if trusted.isEmpty():
            break
        candidates = null_safe_join(
            null_safe_join(graph, trusted, ["pattern"], "inner"),
            known,
            ["value"],
            "anti",
        )
        confidence = F.round(1 - product(1 - col("confidence")), 9).alias("confidence")
        new_instances = materialize(
            _select_most_likely_kind(
                candidates.groupBy("value", "kind").agg(confidence)
            )
        )
        if new_instances.isEmpty():
            break
        known = known.unionByName(new_instances)
    return known


def select_trusted_patterns(
    graph: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return each trusted ``pattern`` with its ``kind`` and ``confidence``."""
    by_kind = null_safe_join(graph, known, ["value"]).groupBy("pattern", "kind")
    kind_stats = by_kind.agg(
        count("*").alias("support"), F.sum("confidence").alias("evidence")
    )
    weight = when(col("kind").isNull(), settings.unknown_weight).otherwise(1.0)
    patterns = kind_stats.groupBy("pattern").agg(
        (F.sum(weight * col("support")) + settings.doubt).alias("trials"),
        collect_list(struct("kind", "support", "evidence")).alias("kinds"),
    )
    scored = patterns.select("pattern", "trials", inline("kinds"))
    confidence = F.round(try_divide("evidence", "trials"), 9)
    is_trusted = (col("support") >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    return scored.filter(is_trusted).select(
        "pattern", "kind", confidence.alias("confidence")
    )


def _detect_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return the PII ``spans`` for each document key with at least one detection."""
    prefiltered = documents.filter(text_or_empty().rlike(PREFILTER_REGEX))
    texts = select_with_key(prefiltered, text_or_empty().alias("text"))
    mentions = materialize(
        texts.select(*DOCUMENT_KEYS, inline(_extract_mentions(col("text"))))
    )
    graph = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    labelled = mentions.filter("kind IS NOT NULL")
    unlabelled = mentions.filter("kind IS NULL")
    known = labelled.select("kind", "value")
    if seeds is not None:
        known = known.union(seeds.select("kind", "value").dropna())
    known = bootstrap(materialize(graph), known, settings)

    regex_spans = labelled.withColumns({"confidence": lit(1.0), "by_form": lit(True)})
    learned_spans = null_safe_join(unlabelled.drop("kind"), known, ["value"], "inner")
    detections = regex_spans.unionByName(
        learned_spans.withColumn("by_form", lit(False))
    )
    spans = collect_set(struct("kind", "start", "end", "by_form", "confidence"))
    return materialize(
        detections.groupBy(*DOCUMENT_KEYS).agg(
            sort_spans(spans, PII_REGEXES).alias("spans")
        )
    )


def _select_most_likely_kind(instances: DataFrame) -> DataFrame:
    kind = min_by("kind", struct(-col("confidence"), "kind")).alias("kind")
    return instances.groupBy("value").agg(kind, F.max("confidence").alias("confidence"))


def _extract_mentions(text: Column) -> Column:
    """Extract valid ``PII_REGEXES`` matches, then the remaining identifiers with a null kind."""

    def to_mentions(regex_matches: Column, kind: str | None) -> Column:
        def build_mention(match: Column) -> Column:
            return struct(
                *(match[field].alias(field) for field in ("start", "end", "value")),
                lit(kind).cast("string").alias("kind"),
                _context_patterns(match.before, match.after).alias("patterns"),
            )

        return transform(regex_matches, build_mention)

    def match_kind(kind: str) -> Column:
        valid_matches = F.filter(
            matches(text, PII_REGEXES[kind]), lambda match: _is_valid(kind, match.value)
        )
        return to_mentions(valid_matches, kind)

    def append_identifiers(mentions: Column) -> Column:
        return concat(
            mentions,
            to_mentions(matches(mask_spans(text, mentions), IDENTIFIER_REGEX), None),
        )

    return let(sort_array(concat(*map(match_kind, PII_REGEXES))), append_identifiers)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one or two neighbouring words, with ``_`` in place of the mention."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"[\p{L}\p{N}]+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        last, second_last = (try_element_at(left, lit(-offset)) for offset in (1, 2))
        first, second = get(right, 0), get(right, 1)
        return array(
            concat(last, lit(" _")),
            concat(second_last, lit(" "), last, lit(" _")),
            concat(last, lit(" _ "), first),
            concat(lit("_ "), first, lit(" "), second),
        )

    context_size = lit(CONTEXT_CHARACTERS)
    context_words = array(
        tokenize(F.right(before, context_size)), tokenize(F.left(after, context_size))
    )
    return array_compact(
        let(context_words, lambda pair: build_patterns(get(pair, 0), get(pair, 1)))
    )


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        octets = split(value, r"\.")
        return forall(
            octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
        )
    if kind == "card":
        return when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return length(digits).between(10, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), checksum_term
    )
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0
