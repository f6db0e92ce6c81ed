"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document has a deterministic random draw, a hash of its id and text. If a source's target is 2.4 times its size,
each document is sampled twice, and a third time if its draw is below the source's threshold. The threshold comes
from a histogram of word counts by source and leading bits of the draw. Only the bucket in which the target is reached
is refined, until it contains a single document. Documents are then filtered within their partitions, without a sort.

Each source's word count is within half a document of its target. All budgets use the same draws, so their mixes are
nested: the sample for a smaller budget is a subset of the sample for a larger one.

A null source is treated like any other source. A null text has no words, and a source with no words or no positive
weight contributes no rows. Rows with the same id and text, including nulls, share a draw and are sampled equally
often, unless the target is reached among them: then only as many as needed get an extra copy. Empty input produces
an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.llm.rows import column, salted_join, text_or_empty
from clipledger.llm.scratch import materialize
from clipledger.operators.ordering import with_running_totals, with_row_numbers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DRAW_BITS, BUCKET_BITS = 60, 10

# Per-source tables are broadcast up to this size. Row size is estimated as the source name plus a fixed overhead.
MAX_BROADCAST_BYTES = 16 * 2**20
ROW_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class Mixer:
    """Plans source mixes that sample each document at most ``max_epochs`` times."""

    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    max_epochs: int = 3
    seed: int = 0

    def plan(
        self, docs: DataFrame, weights: DataFrame, budgets: Sequence[float] = (1.0,)
    ) -> "MixPlan":
        """Compute sampling thresholds for all ``budgets``, each a multiple of the total word count of ``docs``.

        ``weights`` has the columns ``source`` and ``weight``; multiple weights for a source are summed. Each budget is
        allocated by weight. Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.
        """
        if not budgets or min(budgets) < 0:
            raise ValueError("give at least one budget, and no negative one")
        budgets = sorted(set(map(float, budgets)))
        word_count = F.regexp_count(
            text_or_empty(self.text_column), F.lit(WORD_PATTERN)
        ).cast("long")
        sizes = materialize(
            docs.select(
                column(self.id_column).alias("id"),
                word_count.alias("size"),
                *self.keys(),
            ),
            "sizes",
        )
        sources = _compute_weighted_sources(sizes, weights)
        row_bytes = (
            F.coalesce(F.octet_length("source.name"), F.lit(0)) + ROW_OVERHEAD_BYTES
        )
        total_words, source_bytes = sources.agg(
            F.sum("source_size"), F.sum(row_bytes)
        ).first()
        use_broadcast = (source_bytes or 0) * len(budgets) <= MAX_BROADCAST_BYTES
        targets = _compute_targets(sources, total_words or 0, budgets, self.max_epochs)
        return MixPlan(
            self,
            docs,
            sizes,
            _compute_thresholds(sizes, targets, use_broadcast),
            budgets,
            use_broadcast,
        )

    def keys(self) -> tuple[Column, Column]:
        """Return the ``source`` key, wrapped in a struct for null-safe joins, and the ``draw`` column."""
        hashed = F.xxhash64(
            F.lit(self.seed), column(self.id_column), text_or_empty(self.text_column)
        )
        return _source_key(column(self.source_column)), F.shiftrightunsigned(
            hashed, 64 - DRAW_BITS
        ).alias("draw")


@dataclass(frozen=True)
class MixPlan:
    """A corpus and its sampling ``thresholds``, which have one row per source and budget."""

    mixer: Mixer
    docs: DataFrame
    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    few_sources: bool

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """Return the id, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row."""
        return self._with_copies(self.sizes, budget).select(
            F.col("id").alias(self.mixer.id_column),
            F.col("source.name").alias("source"),
            "size",
            F.coalesce("source_size", F.lit(0)).alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            "copies",
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with each row repeated as often as it is sampled and its columns unchanged."""
        packed = self.docs.select(*self.mixer.keys(), F.struct("*").alias("values"))
        exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return (
            self._with_copies(packed, budget)
            .select("values", exploded_copies)
            .select("values.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the plan has the budgets {self.budgets}, not {budget}")
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        joined = _join_sources(df, thresholds, "left", self.few_sources)
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        with_copies = joined.withColumn(
            "copies", F.coalesce(copies.cast("int"), F.lit(0))
        )
        return (
            with_copies
            if thresholds.filter(F.col("ties_taken") > 0).isEmpty()
            else _break_ties(with_copies)
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code-point order with nulls last."""
    sources = docs.select(
        column(source_column).cast("string").alias("source")
    ).distinct()
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return with_row_numbers(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def _source_key(name: Column) -> Column:
    return F.struct(name.cast("string").alias("name")).alias("source")


def _join_sources(
    df: DataFrame, per_source: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return df.join(F.broadcast(per_source), "source", how)
    return salted_join(df, per_source, "source", how, spread_by="draw")


def _break_ties(df: DataFrame) -> DataFrame:
    """Add an extra copy for ``ties_taken`` of each source's ``ties``, the rows whose draw equals the threshold.

    Tied rows may make up a third of the corpus, so they are numbered in parallel. Only fully identical rows can swap
    row numbers between runs.
    """
    is_tied = F.col("draw").eqNullSafe(F.col("threshold")) & (F.col("ties_taken") > 0)
    sort_key = F.struct(
        "source",
        F.xxhash64(F.struct("*").cast("string")),
        F.monotonically_increasing_id(),
    )
    tied = with_row_numbers(
        materialize(df.filter(is_tied).withColumn("turn", sort_key), "ties"),
        [F.col("turn")],
    )
    extra_copy = (F.col("place") % F.col("ties") < F.col("ties_taken")).cast("int")
    return df.filter(~is_tied).unionByName(
        tied.withColumn("copies", F.col("copies") + extra_copy).select(df.columns)
    )


def _compute_weighted_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .filter(F.col("source_size") > 0)
    )
    source_weights = weights.groupBy(_source_key(F.col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return materialize(
        totals.join(source_weights, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0))
        ),
        "sources",
    )


def _compute_targets(
    sources: DataFrame, total_words: int, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` per ``budget`` by water-filling: ``min(cap, weight * scale)``.

    All sources share one scale, and reach their caps in order of cap-to-weight ratio. Capping any prefix of that order
    and allocating the rest by weight gives a lower bound on the true scale, which is the maximum of these bounds.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    cap_ratio_desc = [(cap / weight).desc(), F.col("source")]
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        cap_ratio_desc,
        {"open_weight": weight, "open_cap": cap},
    )
    capped_words = F.col("open_cap_total") - F.col("open_cap")
    scales = running_totals.agg(
        *(
            F.max((budget * total_words - capped_words) / F.col("open_weight"))
            for budget in budgets
        )
    ).first()
    budget_targets = (
        F.struct(
            F.lit(budget).alias("budget"),
            F.least(cap, weight * (scale or 0.0)).alias("target"),
        )
        for budget, scale in zip(budgets, scales, strict=True)
    )
    return sources.select("source", "source_size", F.inline(F.array(*budget_targets)))


def _compute_thresholds(
    sizes: DataFrame, targets: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Split each target into full ``epochs`` and a draw ``threshold`` that samples the remaining words."""
    remainder = F.col("target") % F.col("source_size")
    boundaries = targets.withColumns({"bucket": F.lit(0), "wanted": remainder})
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _refine_boundaries(sizes, boundaries, shift, use_broadcast), "boundaries"
        )
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    n_selected = F.floor(F.col("wanted") / (F.col("words") / F.col("ties")) + 0.5)
    includes_boundary = (n_selected == F.col("ties")).cast("int")
    return boundaries.select(
        *targets.columns,
        F.round((F.col("target") - remainder) / F.col("source_size"))
        .cast("int")
        .alias("epochs"),
        F.when(remainder > 0, F.col("lowest") + includes_boundary)
        .otherwise(0)
        .alias("threshold"),
        "ties",
        (n_selected % F.col("ties")).alias("ties_taken"),
    )


def _refine_boundaries(
    sizes: DataFrame, boundaries: DataFrame, shift: int, use_broadcast: bool
) -> DataFrame:
    """Split each boundary bucket by the next draw bits and keep the sub-bucket where ``wanted`` words are reached."""
    in_boundary = F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket")
    draw_bounds = F.min("draw").alias("lowest"), F.max("draw").alias("highest")
    histogram = (
        _join_sources(
            sizes.filter(F.col("size") > 0), boundaries, "inner", use_broadcast
        )
        .filter(in_boundary)
        .groupBy(
            "source",
            "source_size",
            "budget",
            "target",
            "wanted",
            F.shiftright("draw", shift).alias("bucket"),
        )
        .agg(F.sum("size").alias("words"), F.count("*").alias("ties"), *draw_bounds)
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("words")
    remaining = histogram.withColumn("wanted", F.col("wanted") - preceding_words)
    return remaining.filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
