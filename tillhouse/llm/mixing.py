"""Mix sources to target weights using full epochs followed by a quality-weighted sample.

Each source's remaining fractional epoch is sampled without replacement as in Efraimidis and
Spirakis, "Weighted random sampling with a reservoir" (2006). Each document gets an exponential key
divided by its quality weight, and documents are selected in key order until the budget is met.

Keys are derived from hashes, so the sample is defined by one cutoff key per source. Finding it never
shuffles the texts, and sorting and summing are distributed across tasks however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import WHITESPACE_SPLITTER
from tillhouse.operators.joins import lookup_join, skew_lookup_join
from tillhouse.operators.ranking import running_totals
from tillhouse.storage.scratch import Scratch, materialize


def lexical_variety(words: Column) -> Column:
    """Compute Herdan's lexical diversity, from near 0 for one repeated word to 1 for all-distinct words."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
    )


@dataclass(frozen=True)
class MixConfig:
    """Source weights and limits for a data mix. Sizes are word counts, split on ASCII whitespace.

    `weights` maps source names to weights; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in name order, nulls last. The total size is `budget` times
    the corpus size, with each source capped at `max_epochs` times its own size.

    `quality` computes a document's sampling weight from its array of words; it may also read the
    document's other columns. Documents with a null or non-positive weight are sampled last.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    quality: Callable[[Column], Column] = lexical_variety
    seed: int = 0

    def weight_of(self, source: Column, rank: Column) -> Column:
        """Return the weight of a source, given its 1-based `rank` in name order."""
        if isinstance(self.weights, Mapping):
            weight_map = F.create_map(
                *map(F.lit, chain.from_iterable(self.weights.items()))
            )
            return F.coalesce(F.try_element_at(weight_map, source), F.lit(0)).cast(
                "double"
            )
        index = (rank - 1) % len(self.weights)
        return F.lit([float(weight) for weight in self.weights])[index.cast("int")]


def _with_sampling_keys(
    documents: DataFrame, config: MixConfig, passthrough_col: Column | str
) -> DataFrame:
    """Select `passthrough_col` along with each document's `source`, `size` and sampling `key`."""
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    exponential = -F.log((F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52)

    def compute_size_and_key(words: Column) -> Column:
        weight = F.greatest(
            F.nanvl(config.quality(words).cast("double"), F.lit(0.0)), F.lit(1e-100)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("size"),
            (exponential / weight).alias("key"),
        )

    # Binding the words to a lambda argument splits the text once, without an intermediate column.
    size_and_key = F.transform(
        F.array(WHITESPACE_SPLITTER.as_written("text")), compute_size_and_key
    )
    return documents.select(passthrough_col, "source", F.inline(size_and_key))


def _compute_source_targets(
    keyed_docs: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's `target` size and the total size of the preceding sources (`before`).

    Uses water-filling: redistributing the excess until no source exceeds its cap converges to
    min(cap, level * weight) for a single level. Ordered by cap / weight, each source yields a candidate
    level that assumes only the preceding sources are capped. The maximum candidate is the solution.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = scratch.materialize(sources)
    ranked = running_totals(
        sources, [F.asc_nulls_last("source")], place=F.lit(1), size=size
    )
    weighted = ranked.select(
        *sources.columns,
        config.weight_of(F.col("source"), F.col("running_place")).alias("weight"),
        (F.col("running_size") - size).alias("before"),
        (F.col("grand_size") * config.budget).alias("budget"),
    )
    weighted = scratch.materialize(weighted)
    cap = size * config.max_epochs
    cumulative = running_totals(
        weighted.filter(weight > 0), [cap / weight, "source"], cap=cap, weight=weight
    )
    remaining_budget = F.col("budget") - (F.col("running_cap") - cap)
    level = cumulative.agg(
        F.max(
            remaining_budget
            / (F.col("grand_weight") - F.col("running_weight") + weight)
        )
    ).first()[0]
    return weighted.withColumn("target", F.least(cap, weight * (level or 0.0))).drop(
        "budget"
    )


def _build_sampling_plan(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, full `epochs` and inclusive cutoff `last_key` for the partial epoch."""
    with Scratch(keyed_docs.sparkSession) as scratch:
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        sources = scratch.materialize(
            _compute_source_targets(keyed_docs, config, scratch).withColumn(
                "epochs", epochs
            )
        )
        sizes_by_key = keyed_docs.groupBy("source", "key").agg(
            F.sum("size").alias("size")
        )
        cumulative = running_totals(
            sizes_by_key, [F.asc_nulls_last("source"), "key"], size=F.col("size")
        )
        # Select a document if its midpoint is within the budget, which minimizes the error.
        midpoint = F.col("running_size") - F.col("before") - F.col("size") / 2
        remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
        sampled = skew_lookup_join(
            cumulative, sources, "source", uses="documents"
        ).filter(midpoint < remaining_budget)
        cutoffs = sampled.groupBy("source").agg(F.max("key").alias("last_key"))
        return materialize(lookup_join(sources, cutoffs, "source"))


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return skew_lookup_join(keyed_docs, plan, "source", uses="documents").withColumn(
        "copies", copies
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and words `taken`.

    Documents are never truncated, so a source misses its target by at most half the size of the
    document at its cutoff. Rows with the same id, source and text are sampled as a single document.

    Null is treated as its own source. A null or empty text has size 0 and no copies. Rows with a null
    id are included. Other columns are ignored, and empty input produces empty output. Results are
    deterministic regardless of partitioning.
    """
    keyed_docs = materialize(_with_sampling_keys(documents, config, "doc_id"))
    return _with_copy_counts(
        keyed_docs, _build_sampling_plan(keyed_docs, config)
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        F.expr("copies * size AS taken"),
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, according to `copies` in `plan_mix`."""
    with Scratch(documents.sparkSession) as scratch:
        plan = _build_sampling_plan(
            scratch.materialize(
                _with_sampling_keys(documents, config, "doc_id").drop("doc_id")
            ),
            config,
        )
    with_copies = _with_copy_counts(
        _with_sampling_keys(documents, config, F.struct("*").alias("row")), plan
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )
