"""Temperature-based source mixing and document sampling.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural
proportions and 0 gives uniform weights. Each source is hash-partitioned into blocks, and every
epoch reads the blocks in a new seeded permutation until the source's token budget is exhausted.

Uses only built-in expressions over token counts. Each window partition is limited to one block, or
to one slice of a source's blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from trackspark.llm.documents import (
    DOCUMENT_KEYS,
    WORD_PATTERN,
    annotate,
    distinct_documents,
    select_with_key,
    text_or_empty,
)
from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import with_running_aggregates
from trackspark.sources.scratch import materialize

# Each pass over the sources evaluates every exponent that the next five bisection steps could need.
BISECTIONS_PER_PASS = 5
BISECTION_PASSES = 4
TOLERANCE = 1e-12
SLICE_BITS = 10


@dataclass(frozen=True)
class MixSettings:
    """Constraints and sampling settings for the mixture.

    ``target_entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy.
    No source is read more than ``max_epochs`` times; this limit overrides the entropy target.
    ``token_budget`` defaults to the number of tokens in the corpus.
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 32_768
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents to match the mixture weights, returning one row per draw.

    A document may be drawn zero or more times. Adds ``n_tokens`` (``tokens``, by default the word
    count), the ``weight`` of the ``source``, the zero-based ``epoch``, the ``block`` and its
    ``position``. Sorting by position interleaves the blocks so that any long run approximates the
    target weights. A source never exceeds its budget, and falls short by less than one document.

    Documents without tokens, including null and empty texts, are never sampled. A null source is
    treated as its own source. Rows are deduplicated by id, text and source. The result depends on
    the seed, not on row order or partitioning.
    """
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    token_counts = select_with_key(
        documents, "source", tokens.cast("long").alias("n_tokens")
    )
    token_counts = token_counts.groupBy(*DOCUMENT_KEYS, "source").agg(
        F.max("n_tokens").alias("n_tokens")
    )
    token_counts = materialize(token_counts).filter("n_tokens > 0")
    sources = materialize(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    draws = _compute_draw_counts(
        token_counts, materialize(plan_mixture(sources, settings)), settings
    )

    # The epoch column temporarily holds the exploded draw struct, which is flattened below.
    exploded_draw = explode("finding.draws")
    mixed = annotate(
        distinct_documents(documents, ["source"]),
        draws,
        ["source"],
        epoch=exploded_draw,
    )
    fields = mixed.schema["epoch"].dataType.names
    return mixed.withColumns({name: col("epoch")[name] for name in fields})


def plan_mixture(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to materialized ``source_tokens`` rows."""
    num_sources, total_tokens = sources.agg(
        count("*"), zeroifnull(F.sum("source_tokens"))
    ).first()
    budget = total_tokens if settings.token_budget is None else settings.token_budget
    if num_sources and budget > settings.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens need more than {settings.max_epochs} epochs of {total_tokens}"
        )
    exponent = (
        _bisect_exponent(sources, num_sources, budget, settings)
        if num_sources > 1
        else 1.0
    )
    raw_weight = F.pow("source_tokens", lit(exponent))
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    source_budget = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def _bisect_exponent(
    sources: DataFrame, num_sources: int, budget: int, settings: MixSettings
) -> float:
    """Find the highest exponent meeting the entropy target, or the lowest within ``max_epochs``.

    Lowering the exponent raises both the entropy and the epoch count of the smallest source.
    """
    entropies: dict[float, float] = {}
    epochs: dict[float, float] = {}

    def exceeds_max_epochs(exponent: float) -> bool:
        return epochs[exponent] > settings.max_epochs + TOLERANCE

    def is_lower_bound(exponent: float) -> bool:
        meets_target = (
            entropies[exponent]
            >= settings.target_entropy * math.log(num_sources) - TOLERANCE
        )
        return meets_target or exceeds_max_epochs(exponent)

    low, high, steps = 0.0, 1.0, 1 << BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        candidates = [low + (high - low) * step / steps for step in range(steps + 1)]
        for exponent, entropy, peak_epochs in _evaluate_exponents(
            sources, candidates, budget
        ).collect():
            entropies[exponent], epochs[exponent] = entropy, peak_epochs
        if is_lower_bound(1.0):
            return 1.0
        for _ in range(BISECTIONS_PER_PASS):
            middle = (low + high) / 2
            low, high = (middle, high) if is_lower_bound(middle) else (low, middle)
    return high if exceeds_max_epochs(low) else low


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], budget: int
) -> DataFrame:
    """Compute the weight entropy and the maximum epoch count of any source for each exponent."""
    candidates = sources.withColumn("exponent", explode(lit(exponents)))
    raw_weight = F.pow("source_tokens", "exponent")
    return candidates.groupBy("exponent").agg(
        log(F.sum(raw_weight))
        - F.sum(raw_weight * log(raw_weight)) / F.sum(raw_weight),
        F.max(raw_weight / col("source_tokens")) * budget / F.sum(raw_weight),
    )


def _compute_draw_counts(
    token_counts: DataFrame, plan: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the ``draws`` array for each document key and source sampled at least once."""
    seed = lit(settings.seed)
    source_tokens = col("source_tokens")
    doc_hash = xxhash64(seed, *DOCUMENT_KEYS)
    num_blocks = ceil(source_tokens / settings.block_tokens)
    bucketed = null_safe_join(token_counts, plan, ["source"]).withColumns(
        {
            "block": pmod(doc_hash, num_blocks),
            "full_epochs": expr("budget div source_tokens"),
        }
    )

    def block_sort_key(epoch: Column) -> Column:
        """Return the sort key that permutes a source's blocks for the given epoch."""
        return xxhash64(seed, "source", epoch, "block")

    block_sizes = bucketed.groupBy(
        "source", "block", block_sort_key(col("full_epochs")).alias("turn")
    ).agg(
        F.sum("n_tokens").alias("size"),
        F.max(col("budget") % source_tokens).alias("rest"),
    )
    running_totals = with_running_aggregates(
        materialize(block_sizes).withColumn("queue", struct("source")),
        keys=["queue"],
        order=["turn", "block"],
        slice_of=shiftright("turn", 64 - SLICE_BITS),
        spent=("sum", col("size")),
    )
    # Token budget remaining at the start of each block in the final, partial epoch.
    remaining_budgets = materialize(
        running_totals.selectExpr("source", "block", "rest - spent AS room")
    )
    running_tokens = F.sum("n_tokens").over(
        Window.partitionBy("source", "block").orderBy(doc_hash, *DOCUMENT_KEYS)
    )
    draw_count = col("full_epochs") + (running_tokens <= col("room")).cast("long")

    def build_draw(epoch: Column) -> Column:
        progress = (
            (epoch + block_sort_key(epoch) / 2.0**64 + 0.5)
            * source_tokens
            / col("budget")
        )
        position_fields = epoch.alias("epoch"), "block", progress.alias("position")
        return struct("n_tokens", "weight", *position_fields)

    with_counts = null_safe_join(
        bucketed, remaining_budgets, ["source", "block"]
    ).withColumn("times", draw_count)
    draws = transform(sequence(lit(0), col("times") - 1), build_draw)
    return with_counts.filter("times > 0").select(
        *DOCUMENT_KEYS, "source", draws.alias("draws")
    )
