"""Mix sources to target weights with pivotal sampling (dependent rounding), using only Spark SQL functions.

At a sampling rate of 2.4, each document in a source gets two copies and a 40% chance of a third.
Independent sampling would miss the target by about the square root of the source size. Pivotal
sampling instead processes documents in pairs, transferring mass (expected word count) between them
at random and without bias until one is rounded to a whole copy or to zero. The undecided document
is then paired with the next. These steps run as a tree reduction with documents assigned to nodes
by hash, so each task handles only a small fraction of a source.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    struct_of,
    text,
)
from zonecast.llm.ordering import running_totals
from zonecast.llm.staging import (
    StagingArea,
    with_row_key,
    checkpoint_table,
    lookup,
    staging,
)
from zonecast.storage.scratch import materialize

WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0))"
_MIX_KEY = struct_of("doc_id", content="xxhash64(source, text IS NULL, text)")
# Expected word counts use fixed-point integers so that pivotal steps lose no mass to rounding.
_WORD_COUNT_SCALE = 1 << 16


def weights_by_name(weights: Mapping[str, float], default_weight: float = 0.0) -> str:
    """Build a SQL expression that looks up weights by source name. Null and unlisted sources get ``default_weight``."""
    entries = ", ".join(
        f"{text(source)}, {float(weight)}D" for source, weight in weights.items()
    )
    return f"coalesce(try_element_at(cast(map({entries}) AS map<string, double>), source), {float(default_weight)}D)"


def cyclic_weights(weights: Sequence[float]) -> str:
    """Build a SQL expression that assigns weights round-robin to sources in code point order, nulls last."""
    return f"{array_of(f'{float(weight)}D' for weight in weights)}[int((source_rank - 1) % {len(weights)})]"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weight`` is a SQL expression, such as ``sqrt(source_size)``, over ``source``, ``source_size`` and
    ``source_rank`` (1-based, ordered by name, nulls last). Null and negative weights are treated as 0.
    The total word budget is ``share`` times the corpus word count. Each target is capped at ``max_copies``
    times the source size, and any excess is redistributed to the other sources. ``fan_in`` is the
    expected number of children per node in the reduction tree.
    """

    weight: str
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 0 or self.fan_in < 2:
            raise ValueError(
                "share and max_copies must not be negative, and fan_in must be at least 2"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with doc_id, source, size (word count), source_size, target, copies
    and taken (size times copies). Other input columns are ignored, and empty input gives empty output.

    Each source's sampled word count is within half a document of its target. The result depends only
    on the rows and the seed, not on row order or partitioning. A null source forms its own group, and
    null ids are allowed. Texts may be of any length, but those with no words are never sampled. Rows with
    the same id, source and text are rounded as one document and get the same number of copies.
    """
    with staging(documents.sparkSession) as stage:
        return materialize(_build_mix_plan(documents, config, stage).drop("row_key"))


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``documents`` by its copy count from :func:`plan_mix`, preserving all columns."""
    with staging(documents.sparkSession) as stage:
        selected = (
            _build_mix_plan(documents, config, stage)
            .where("copies > 0")
            .select("row_key", "copies")
            .distinct()
        )
        copy_counts = checkpoint_table(selected)
    sampled = lookup(with_row_key(documents, _MIX_KEY), copy_counts, "row_key")
    return sampled.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a table of any size with one ``source`` and ``source_size`` per row."""
    with staging(sources.sparkSession) as stage:
        return materialize(_with_targets(sources, config, stage))


def _with_targets(
    sources: DataFrame, config: MixConfig, stage: StagingArea
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Sources reach their caps in order of cap / weight. If all preceding sources are capped, a source and
    those after it get (budget - preceding caps) / (remaining weight) words per unit of weight. The water
    level is the maximum of this ratio over all sources.
    """
    ranked = running_totals(
        stage(sources), ["source IS NULL", "source"], stage, source_rank="1"
    )
    weighted = stage(
        derive(
            ranked,
            weight=f"greatest(double({config.weight}), 0D)",
            cap=f"{config.max_copies} * source_size",
        ),
        words="coalesce(sum(source_size), 0)",
        heaviest="coalesce(max(weight), 0)",
    )
    total_words = weighted.figures["words"]
    weight_scale = 2.0 ** math.frexp(weighted.figures["heaviest"])[1]
    # Sum as decimals so the result does not depend on range partition boundaries.
    sum_exprs = {
        "later_caps": "cap",
        "later_weight": f"cast(weight / {weight_scale!r}D AS decimal(28, 27))",
    }
    suffix_sums = running_totals(
        weighted, ["-try_divide(cap, weight)", "source_rank"], stage, **sum_exprs
    )
    remaining_budget = f"{float(config.share * total_words)!r}D - ({config.max_copies * total_words} - later_caps)"
    (water_level,) = aggregate(
        suffix_sums,
        [],
        level=f"coalesce(max(try_divide({remaining_budget}, double(later_weight))), 0)",
    ).first()
    return project(
        weighted.rows,
        *sources.columns,
        target=f"least(double(cap), weight * {water_level / weight_scale!r}D)",
    )


def _build_mix_plan(
    documents: DataFrame, config: MixConfig, stage: StagingArea
) -> DataFrame:
    doc_sizes = stage(
        project(
            documents,
            row_key=_MIX_KEY,
            origin=struct_of("source"),
            size=WORD_COUNT_EXPR,
        )
    )
    sources = aggregate(
        doc_sizes.rows, ["origin"], source_size="sum(size)", members="count(1)"
    )
    targets = _with_targets(derive(sources, source="origin.source"), config, stage)
    rates = stage(
        derive(targets, rate="coalesce(try_divide(target, source_size), 0)"),
        largest="max(members)",
    )
    with_rates = lookup(doc_sizes.rows, rates, "origin")

    undecided = with_rates.where("size > 0 AND rate > floor(rate)")
    units = aggregate(
        undecided,
        ["origin", "members", "rate", "row_key"],
        weight=f"sum(size) * {_WORD_COUNT_SCALE}",
    )
    entry_expr = struct_of(
        "weight",
        draw=f"xxhash64({config.seed}, row_key)",
        mass="bigint(round(weight * (rate % 1)))",
        row_key="row_key",
    )
    selected_keys = _tree_pivotal_sample(
        project(units, "origin", "members", held=entry_expr),
        rates.figures["largest"] or 0,
        config,
        stage,
    )

    flagged = lookup(
        with_rates,
        stage(derive(selected_keys, won="1"), at_most=doc_sizes.count),
        "row_key",
        "left",
    )
    with_copies = derive(
        flagged, copies="if(size = 0, 0, int(floor(rate)) + coalesce(won, 0))"
    )
    columns = (
        "row_key",
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )
    return project(with_copies, *columns, taken="size * copies")


def _tree_pivotal_sample(
    entries: DataFrame, max_source_rows: int, config: MixConfig, stage: StagingArea
) -> DataFrame:
    """Return the keys of documents selected for an extra copy. Each node passes one undecided entry to its parent."""
    selected_dfs, max_rows = [], None
    for level in itertools.count(1):
        subtree_size = config.fan_in**level
        bucketed = derive(
            entries,
            node=f"pmod(xxhash64(held.draw, {level}), ceil(members / {subtree_size}))",
        )
        # Pair long documents first so that the one left undecided tends to be short.
        nodes = aggregate(
            bucketed,
            ["origin", "members", "node"],
            entries="sort_array(collect_list(held), false)",
        )
        initial_state = F.expr(
            struct_of(held="entries[0]", won="slice(entries.row_key, 1, 0)")
        )
        final_state = F.aggregate(
            F.expr("slice(entries, 2, size(entries))"), initial_state, _pivotal_step
        )
        reduced = stage(
            nodes.select("origin", "members", F.inline(F.array(final_state))),
            at_most=max_rows,
        )
        entries, max_rows = reduced.rows, reduced.count
        selected_dfs.append(project(entries, row_key="explode(won)"))
        if subtree_size >= max_source_rows:
            break
    selected_dfs.append(
        entries.where("2 * held.mass >= held.weight").select("held.row_key")
    )
    return reduce(DataFrame.unionByName, selected_dfs)


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer as much mass as possible between two entries, randomizing the direction to preserve both expectations."""
    pivot = state["held"]
    total_mass = pivot["mass"] + challenger["mass"]
    max_mass = F.least(pivot["weight"], total_mass)
    min_mass = F.greatest(F.lit(0), total_mass - challenger["weight"])
    uniform = F.shiftrightunsigned(
        F.xxhash64(pivot["draw"], challenger["draw"]), 11
    ) / float(1 << 53)
    new_mass = F.when(
        uniform * (max_mass - min_mass) < pivot["mass"] - min_mass, max_mass
    ).otherwise(min_mass)

    def build_state(decided: Column, decided_mass: Column, undecided: Column) -> Column:
        selected_keys = F.when(
            decided_mass > 0, F.array_append(state["won"], decided["row_key"])
        ).otherwise(state["won"])
        return F.struct(
            undecided.withField("mass", total_mass - decided_mass).alias("held"),
            selected_keys.alias("won"),
        )

    pivot_is_decided = (new_mass == 0) | (new_mass == pivot["weight"])
    return F.when(pivot_is_decided, build_state(pivot, new_mass, challenger)).otherwise(
        build_state(challenger, total_mass - new_mass, pivot)
    )
