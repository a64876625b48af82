"""Mix sources into a single training order using time-varying weights.

A source's schedule is a list of weights at evenly spaced points in training, linearly interpolated.
Its integral over the whole run sets the source's share of the word budget, and its integral up to a
given point is the cumulative demand for that source. A document is scheduled at the point where
this demand reaches its midpoint. Inverting the demand gives each document's training progress, and
a range sort produces the final order.

Only built-in DataFrame operations are used. Running sums are computed in slices, so neither a hot
source nor a large number of sources is processed by a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    get,
    least,
    lit,
    raise_error,
    regexp_count,
    size,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.columns import nested_literal, sql_double
from evenkeel.llm.documents import doc_id
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ordering import (
    Running,
    WindowFrame,
    running_aggregates_by_slice,
)
from evenkeel.operators.slices import Slices
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.sizing import task_count
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """A source mixing plan. ``draws`` has one row per document occurrence, in training order.

    In ``draws``, ``progress`` ranges from 0 to 1 and ``position`` is the number of preceding words.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size and sampled word count, with its source's size and target.

        ``first_position`` is the document's first position in training, or null if never sampled.
        """
        usage_df = self.draws.groupBy("row").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        targets_df = self.sources.select("origin", "source_size", "target")
        return (
            lookup_join(self.sizes, targets_df, ["origin"])
            .join(usage_df, "row", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "origin.source",
                "first_position",
            )
        )

    def ordered_documents(self) -> DataFrame:
        """Return the full document for each sample, range-partitioned and sorted by position."""
        keyed_df = self.documents.select(
            struct("*").alias("document"),
            struct(doc_id(), _content_hash()).alias("identity"),
        )
        distinct_df = bottom_k_per_key(keyed_df, ["identity"], ["identity"], 1).drop(
            "place"
        )
        # Each row is sampled at most once per epoch, which bounds the collected list.
        positions_df = self.draws.groupBy(
            "row", struct("doc_id", "content").alias("identity")
        ).agg(collect_list("position").alias("positions"))
        # Hint a sort-merge join so that Spark does not build a hash table of document text.
        joined_df = lookup_join(positions_df, distinct_df.hint("merge"), ["identity"])
        # Materialize the join so that only one shuffle of the text is on disk at a time.
        materialized_df = materialize(
            joined_df.select("document", "positions"), "drawn-documents", "zstd"
        )
        samples_df = materialized_df.select(
            "document", explode("positions").alias("position")
        )
        slices = Slices.fit(self.draws, [], ["position"], task_count(self.documents))
        partitioned_df = slices.assign(samples_df).repartitionById(
            slices.count, "_slice"
        )
        return partitioned_df.sortWithinPartitions("position").select("document.*")


def assign_schedules_round_robin(schedules: Sequence[Sequence[float]]) -> Column:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = nested_literal(
        [list(map(float, weights)) for weights in schedules], "array<array<double>>"
    )
    return get(schedule_array, (col("source_rank") % len(schedules)).cast("int"))


def plan_curriculum(
    documents: DataFrame,
    schedule: Column,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Curriculum:
    """Plan a training run of ``budget`` times the word count of ``documents``.

    ``documents`` must have a ``source`` column. ``schedule`` computes at least two weights from
    ``source`` and the zero-based ``source_rank``. Each target is capped at ``max_epochs`` times the
    source's size, and any shortfall is redistributed to the other sources by weight. Each epoch of
    a source has its own seeded shuffle. Documents are never split, so each source ends within half
    a document of its target.

    A null source is treated like any other. Documents with no words and zero-weight sources are
    never sampled. Duplicate rows are separate documents. The plan is independent of partitioning.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            f"need budget >= 0 and max_epochs >= 1, got {budget} and {max_epochs}"
        )
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = struct(col("source").alias("source")).alias("origin")
    sizes_df = with_row_ids(
        documents.select(
            doc_id(), _content_hash(), source_key, word_count.alias("size")
        ),
        "row",
    )
    sources_df = _with_targets(
        _compute_source_weights(sizes_df, schedule), budget, max_epochs
    )
    samples_df = materialize(
        _select_draws_within_target(sizes_df, sources_df, seed), "curriculum-draws"
    )
    sort_cols = ["progress", "origin", "words_before"]
    cumulative_df = running_aggregates_by_slice(
        samples_df, [], sort_cols, {"words_through": Running("sum", "size")}
    )
    draws_df = cumulative_df.selectExpr(
        "* EXCEPT (words_before, words_through)", "words_through - size AS position"
    )
    return Curriculum(
        documents, sizes_df, sources_df, materialize(draws_df, "curriculum-order")
    )


def _content_hash() -> Column:
    return xxhash64("text", "source", struct("*").cast("string")).alias("content")


def _compute_source_weights(sizes_df: DataFrame, schedule: Column) -> DataFrame:
    """Compute each source's schedule, its cumulative integral at each point and its total."""
    totals_df = materialize(
        sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources_df = totals_df.selectExpr(
        "*", "origin.source", "origin.source IS NULL AS is_unnamed"
    )
    ranked_df = running_aggregates_by_slice(
        sources_df, [], ["is_unnamed", "source"], {"place": Running.count()}
    )
    weights = schedule.cast("array<double>")
    is_valid = (size(weights) >= 2) & forall(
        weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    validation_error = raise_error(
        "a schedule needs two or more finite weights that are not negative"
    )
    schedules_df = ranked_df.withColumn("source_rank", col("place") - 1).select(
        "origin",
        "source_size",
        when(is_valid, weights).otherwise(validation_error).alias("weights"),
    )
    integrals_df = schedules_df.selectExpr(
        "*",
        """aggregate(sequence(1, size(weights) - 1), array(0D), (areas, i) -> array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)
        )) AS areas""",
    )
    return materialize(
        integrals_df.selectExpr("*", "element_at(areas, -1) AS weight"), "schedules"
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, capped at ``supply``.

    Sources reach their cap in ascending order of supply per unit weight. Assuming that a prefix of
    this order is capped gives a candidate factor: the remaining budget divided by the remaining
    weight. The actual scale factor is the largest candidate.
    """
    supply_df = sources_df.selectExpr("*", f"source_size * {max_epochs:d} AS supply")
    aggregates = {
        "supplied_before": Running("sum", "supply", WindowFrame.BEFORE),
        "weight_onward": Running("sum", "weight", WindowFrame.ONWARD),
        "all_words": Running("sum", "source_size", WindowFrame.WHOLE),
    }
    ratios_df = supply_df.selectExpr(
        "*", "coalesce(try_divide(supply, weight), double('inf')) AS lasts"
    )
    cumulative_df = running_aggregates_by_slice(
        ratios_df, [], ["lasts", "origin"], aggregates
    ).filter("weight > 0")
    remaining_budget = (
        f"{sql_double(budget)} * all_words - coalesce(supplied_before, 0)"
    )
    scale_factor = cumulative_df.selectExpr(
        f"coalesce(max(({remaining_budget}) / weight_onward), 0D)"
    ).first()[0]
    return supply_df.withColumn("target", least(col("weight") * scale_factor, "supply"))


def _select_draws_within_target(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Select the samples whose midpoint is within their source's target and add ``progress``."""
    active_sources_df = sources_df.filter("target > 0")
    epochs_df = active_sources_df.selectExpr(
        "origin", "int(ceil(target / source_size)) AS epochs"
    )
    candidates_df = lookup_join(
        sizes_df.filter("size > 0"), epochs_df, ["origin"]
    ).selectExpr("* EXCEPT (epochs)", "explode(sequence(0, epochs - 1)) AS epoch")
    hashed_df = candidates_df.withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    cumulative_df = running_aggregates_by_slice(
        materialize(hashed_df, "curriculum-offers"),
        ["origin"],
        ["epoch", "lot", "doc_id", "content", "row"],
        {"words_through": Running("sum", "size")},
    ).selectExpr(
        "* EXCEPT (lot, words_through)", "words_through - size AS words_before"
    )
    targets_df = active_sources_df.select(
        "origin", "target", "weight", "weights", "areas"
    )
    selected_df = lookup_join(cumulative_df, targets_df, ["origin"]).filter(
        "words_before + size / 2 <= target"
    )
    # The weight is linear within a segment, so cumulative demand is quadratic in elapsed time.
    progress_df = selected_df.selectExpr(
        "*",
        "weight * (words_before + size / 2) / target AS area",
        "least(size(filter(areas, reached -> reached < area)), size(areas) - 1) - 1 AS segment",
        "(area - areas[segment]) * (size(weights) - 1) AS rest",
        "weights[segment] AS opening",
        "sqrt(greatest(opening * opening + 2 * (weights[segment + 1] - opening) * rest, 0)) AS now",
        "least((segment + 2 * rest / (opening + now)) / (size(weights) - 1), 1) AS progress",
    )
    return progress_df.select(*cumulative_df.columns, "progress")
