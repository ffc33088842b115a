"""Secret scanning that links related credential parts by proximity.

Strong matches are reported unconditionally: a long value assigned to ``password``, an access key
id, or a long hexadecimal string. Short passwords, random-looking strings, user names and hosts are
too common to report alone. These weak candidates are reported only if a complementary part occurs
nearby in the same scope (a paragraph or a section of a configuration file).

Uses only built-in expressions and one interval join over the extracted parts, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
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
    running,
)
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

MAX_LINK_DISTANCE = 300
ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
VALUE_CHAR_PATTERN = r"""[^\s"',;<>]"""
# Reported without a complement. An assignment must also match LONG_VALUE_PATTERN.
STRONG_PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
LONG_VALUE_PATTERN = r"""\A[^:=]*+[:=]\x20*+["']?+.{12}"""
# Reported only near a complement. If several match at the same position, the first takes priority.
WEAK_PATTERNS = {
    "password": (
        r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
        rf"{ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{4,}}"
    ),
    "account": (
        r"(?i:user(?:name)?|login|uid|account|(?:user|client|app|account|key)[_-]?(?:s?id|name))"
        rf"{ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{2,}}"
    ),
    "endpoint": (
        rf"(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{3,}}"
        r"|[a-z][a-z0-9+]{1,20}+://(?:[^\s/@]{1,200}+@)?[\w.-]++(?::[0-9]++)?"
    ),
    "random": (
        r"(?=[\w+/-]{0,63}[0-9])(?=[\w+/-]{0,63}[a-z])(?=[\w+/-]{0,63}[A-Z])[\w+/-]{24,}+={0,2}"
    ),
}
# The user:password part of a URL. It overlaps the endpoint match, so it is matched separately.
LOGIN_PATTERN = r"(?<=://)[^\s/@:]{1,100}+:[^\s/@]{1,99}+(?=@)"
# A scope ends before a blank line, a [section] header or a --- line.
SCOPE_END_PATTERN = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}+\]|---)"
# Named secrets pair with an identifier or an endpoint; bare strings pair only with an identifier.
COMPLEMENTARY_KINDS = (
    (("assign", "password", "login"), ("access", "account", "endpoint")),
    (("hex", "random"), ("access", "account")),
)


def find_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start``, ``end`` and ``linked_to``.

    Offsets are in code points. Spans may overlap and are sorted by start, then by kind in
    ``STRONG_PATTERNS`` order. A weak candidate is reported if it is within ``reach`` characters of
    a complement in the same scope. ``linked_to`` lists the kinds of those complements and is empty
    for strong spans. Null and empty texts have no spans, and parts are never linked across rows.
    """
    spans = coalesce("finding.spans", array())
    return annotate(documents, _find_secret_spans(documents, reach), secrets=spans)


def redact_secrets(
    documents: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with placeholders.

    Null texts stay null. For redacted rows, ``length_column`` is set to the new character count.
    """
    spans = col("finding.spans")
    updates = {"text": redact_spans(col("document.text"), spans)}
    if length_column:
        length = when(spans.isNotNull(), F.length(updates["text"]))
        updates[length_column] = length.otherwise(col(f"document.{length_column}"))
    return annotate(documents, _find_secret_spans(documents, reach), **updates)


def link_parts(parts: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return the weak ``parts`` that have a complement within ``reach``, adding ``linked_to``.

    This is an interval join on bins of ``reach`` characters. Parts of the same kind in a bin are
    first merged into one bounding interval, which avoids a pairwise join in dense scopes. Merging
    does not change the links, because a candidate's search range is too wide to fit between two
    parts in the same bin.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(sequence(floor(lower / reach), floor(upper / reach)))

    start = col("start")
    end = col("end")
    join_keys = [*DOCUMENT_KEYS, "scope", "bin"]
    bounds = (
        parts.withColumn("bin", explode_bins(start, end))
        .groupBy(*join_keys, col("kind").alias("complement"))
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    complement_kinds = (
        when(col("kind").isin(*kinds), lit(list(complements))).otherwise(array())
        for pair in COMPLEMENTARY_KINDS
        for kinds, complements in (pair, pair[::-1])
    )
    candidates = (
        parts.filter(~col("kind").isin(*STRONG_PATTERNS))
        .withColumn("bin", explode_bins(start - reach, end + reach))
        .withColumn("wanted", concat(*complement_kinds))
    )
    in_range = (col("first") <= end + reach) & (col("last") >= start - reach)
    is_complement = array_contains("wanted", col("complement"))
    linked = null_safe_join(candidates, bounds, join_keys, "inner").filter(
        in_range & is_complement
    )
    linked_to = sort_array(collect_set("complement")).alias("linked_to")
    return linked.groupBy(*DOCUMENT_KEYS, "kind", "start", "end").agg(linked_to)


def _find_secret_spans(documents: DataFrame, reach: int) -> DataFrame:
    """Return the sorted ``spans`` for each document key that has at least one secret."""
    texts = select_with_key(documents, text_or_empty().alias("text"))
    parts = materialize(
        texts.select(*DOCUMENT_KEYS, inline(_parts(col("text")))).distinct()
    )
    strong_parts = parts.filter(col("kind").isin(*STRONG_PATTERNS)).drop("scope")
    secrets = link_parts(parts, reach).unionByName(
        strong_parts.withColumn("linked_to", array())
    )
    spans = collect_list(struct("kind", "start", "end", "linked_to"))
    return materialize(
        secrets.groupBy(*DOCUMENT_KEYS).agg(
            sort_spans(spans, STRONG_PATTERNS).alias("spans")
        )
    )


def _parts(text: Column) -> Column:
    """Extract all strong and weak credential parts from a text, each with its ``scope`` index."""
    assignments = F.filter(
        matches(text, STRONG_PATTERNS["assign"]),
        lambda match: match.value.rlike(LONG_VALUE_PATTERN),
    )
    other_strong_parts = (
        _classify_matches(matches(text, STRONG_PATTERNS[kind]), kind)
        for kind in ("access", "hex")
    )

    def add_weak_parts(strong_parts: Column) -> Column:
        weak_pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(WEAK_PATTERNS.values())})"
        all_parts = concat(
            strong_parts,
            _classify_matches(matches(mask_spans(text, strong_parts), weak_pattern)),
            _classify_matches(matches(text, LOGIN_PATTERN), "login"),
            _classify_matches(matches(text, SCOPE_END_PATTERN), "scope_end"),
        )
        # Every link involves an access key id, an assignment or a URL.
        may_link = text.contains("AKIA") | text.contains(":") | text.contains("=")
        return when(may_link, sort_array(all_parts)).otherwise(strong_parts)

    parts = let(
        sort_array(
            concat(_classify_matches(assignments, "assign"), *other_strong_parts)
        ),
        add_weak_parts,
    )
    return let(parts, _with_scopes)


def _classify_matches(regex_matches: Column, kind: str | None = None) -> Column:
    """Convert matches to parts of the given ``kind``, defaulting to the first matching weak kind."""

    def to_part(match: Column) -> Column:
        weak_kinds = (
            when(match.value.rlike(rf"\A(?:{pattern})"), name)
            for name, pattern in WEAK_PATTERNS.items()
        )
        part_kind = lit(kind) if kind else coalesce(*weak_kinds)
        return struct(
            match.start.alias("start"), match.end.alias("end"), part_kind.alias("kind")
        )

    return transform(regex_matches, to_part)


def _with_scopes(parts: Column) -> Column:
    scopes = running(
        transform(parts, lambda part: (part.kind == "scope_end").cast("int"))
    )
    scoped_parts = zip_with(
        parts, scopes, lambda part, scope: part.withField("scope", scope)
    )
    return F.filter(scoped_parts, lambda part: part.kind != "scope_end")
