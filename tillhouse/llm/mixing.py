"""Mix sources to target weights using balanced sampling.

See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (2004). A source sampled for 1.3 epochs
contributes each document once, plus an extra copy with probability 0.3. Independent draws would miss the target by about
the square root of the source's size. Instead, the inclusion probabilities take a random walk in the null space of two
constraints, the source's token and document counts, until all but two have reached 0 or 1. Those two are rounded.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.jobs import deduplicate_by_key, stored
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize

_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


@stored
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in the mix. Returns ``doc_id, size, source_size, target, taken, copies, source``.

    A total of ``budget`` times the corpus size is allocated to the sources in proportion to ``weights``, a table of
    ``source, weight``. Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed to the
    others. Sizes are word counts unless ``size`` is given. Each source's sampled size is within half a document of its
    target. The result depends on the rows and the seed, not on row order or partitioning.

    A null source is treated like any other, and a source without a weight is not sampled. Zero-size documents, such as
    null and blank texts, are never sampled. Rows with a null ``doc_id`` are dropped, duplicate IDs keep the greatest
    text, other columns are ignored, and empty input gives an empty result.
    """
    if budget < 0 or max_epochs < 0 or block_size < 4 * _NUM_CONSTRAINTS:
        raise ValueError(
            f"need budget >= 0, max_epochs >= 0 and block_size >= {4 * _NUM_CONSTRAINTS}"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    documents = deduplicate_by_key(documents, "doc_id", "text")
    doc_sizes = materialize(
        documents.select(F.col("doc_id").cast("long"), "source", size.alias("size"))
    ).frame
    source_targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    with_epochs = join_skewed(doc_sizes, source_targets, ["source"]).withColumn(
        "epochs", epochs
    )

    probabilities = with_epochs.select(
        "doc_id", "source", "size", "units", (F.col("epochs") % 1).alias("chance")
    )
    sampled = _draw_balanced_sample(
        probabilities.filter("chance > 0"), block_size, seed
    ).withColumn("extra", F.lit(1))
    copies = F.floor("epochs") + F.coalesce("extra", F.lit(0))
    sampled_size = (copies * F.col("size")).alias("taken")
    plan = with_epochs.join(sampled, "doc_id", "left")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        copies.alias("copies"),
        "source",
    )


def mix_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the documents with all their columns, each repeated as many times as ``plan_mix`` specifies."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    copy_counts = (
        plan_mix(documents, weights, **options)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    sampled = documents.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts.hint("shuffle_hash"), "doc_id"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


@stored
def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``source, weight``, assigning the ``cycle`` weights round-robin to sources in code point order, nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    sorted_sources = materialize(
        sorted_sources.withColumn("part", F.spark_partition_id())
    ).frame
    # This global window holds only one row per partition, regardless of the number of sources.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        sorted_sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    source_index = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (source_index % len(cycle)).cast("int")
    ]
    return sorted_sources.join(offsets, "part").select("source", weight.alias("weight"))


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their sum, size-weighted sum and expected values.

    Each step trades the first fractional probability off against all the others, so with sizes in descending order the
    large documents are decided first and small ones remain for the landing phase.
    """
    probabilities = probabilities.copy()
    sizes = sizes.astype(np.float64)
    while (
        len(
            undecided := np.flatnonzero(
                np.minimum(probabilities, 1 - probabilities) > _TOLERANCE
            )
        )
        > _NUM_CONSTRAINTS
    ):
        current = probabilities[undecided]
        direction = _find_null_space_direction(current, sizes[undecided])
        forward_step = 1 / max(
            (direction / (1 - current)).max(), (-direction / current).max()
        )
        backward_step = 1 / max(
            (-direction / (1 - current)).max(), (direction / current).max()
        )
        step = (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probabilities[undecided] = current + step * direction
    return np.where(
        np.minimum(probabilities, 1 - probabilities) > _TOLERANCE,
        probabilities,
        np.rint(probabilities),
    )


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing the error in total size, then in document count."""
    undecided = np.flatnonzero(probabilities % 1)

    def compute_rounding_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probabilities[undecided]
        return abs((delta * sizes[undecided]).sum()), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_rounding_error
    )
    return rounded


def _find_null_space_direction(
    probabilities: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    direction = np.zeros(len(sizes))
    other_sizes = sizes[1:]
    if other_sizes.min() == other_sizes.max():
        direction[1:3] = 1, -1
        return direction
    variance_weights = probabilities[1:] * (1 - probabilities[1:])
    variance_weights /= variance_weights.sum()
    centered_sizes = sizes - (variance_weights * other_sizes).sum()
    direction[0] = 1
    direction[1:] = -variance_weights * (
        1
        + centered_sizes[0]
        * centered_sizes[1:]
        / (variance_weights * centered_sizes[1:] ** 2).sum()
    )
    return direction


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until the budget is spent or all sources are capped."""
    num_documents = F.count_if(F.col("size") > 0).alias("units")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_documents
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(join_skewed(totals, weights, ["source"], "left")).frame
    weight = F.greatest("weight", F.lit(0.0))
    max_size = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_size <= size_per_weight * weight)
        remaining_budget = (
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)) * max_epochs
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, weight.cast("decimal(28, 12)"))
        ).cast("double")
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.select(
                "source",
                "source_size",
                "units",
                F.least(max_size, size_per_weight * weight).alias("target"),
            )
        size_per_weight = next_size_per_weight


def _draw_balanced_sample(
    undecided: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the sampled document IDs.

    Runs the flight phase on each block of a source, then repeats on the undecided documents until they fit in a single
    block, which also goes through the landing phase.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = block["size"].to_numpy()
        rng = np.random.default_rng(
            [seed, block["doc_id"][0].as_py() % 2**64, block["blocks"][0].as_py()]
        )
        probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        probabilities = (
            run_landing_phase(probabilities, sizes)
            if block["blocks"][0].as_py() == 1
            else probabilities
        )
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    samples = []
    for depth in count():
        assigned = undecided.withColumn("blocks", F.ceil(F.col("units") / block_size))
        assigned = assigned.withColumn(
            "block",
            F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(depth)), F.col("blocks")),
        )
        block_results = materialize(
            assigned.groupBy("source", "block").applyInArrow(
                sample_block, assigned.schema.toNullable()
            )
        ).frame
        samples.append(block_results.filter("chance = 1").select("doc_id"))
        undecided = block_results.filter("chance > 0 AND chance < 1").withColumn(
            "units", F.col("blocks") * _NUM_CONSTRAINTS
        )
        if undecided.isEmpty():
            return reduce(DataFrame.union, samples)
