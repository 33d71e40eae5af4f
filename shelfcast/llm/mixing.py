"""Mix sources to target weights by pivotal dependent rounding, using native Spark expressions.

Every document in a source has the same, usually fractional, expected number of copies. Rounding independently
would let the source's total drift. The pivotal method (Deville and Tillé, 1998) randomly moves fractional mass
between two documents at a time until one count is an integer, which preserves the total and every expectation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.support.corpus import deduplicate_by_id, count_partitions, texts
from shelfcast.operators.partitioning import salted_left_join, hint_merge_join
from shelfcast.operators.running import (
    RunningAggregate,
    running_row_number,
    with_running_aggregates,
)
from shelfcast.storage.workspace import scratch_folder, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CANDIDATE_TYPE = "struct<doc_id: bigint, size: bigint, mass: double>"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], place=running_row_number()
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``volume`` times the corpus word count.

    The word budget is allocated by ``weights(source, weight)``. Each source is capped at ``max_copies`` times
    its own word count, and the excess is redistributed to the others. A null source is treated like any other;
    a source without a positive weight gets no allocation.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's word budget),
    ``copies`` and ``taken`` (``copies`` times ``size``). A source misses its target by at most half the size
    of one of its documents. Documents without words get no copies. Rows are deduplicated by id, keeping the
    one with the most words. The plan is deterministic for a given ``seed``.
    """
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "volume must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    copies = (floor("rate") + col("is_up").isNotNull().cast("int")).cast("int")
    with scratch_folder(docs.sparkSession, "mix") as scratch:
        raw_sizes = texts(docs, "source").select(
            "doc_id", word_count.alias("size"), _source_key()
        )
        sizes = deduplicate_by_id(stored(raw_sizes, scratch))
        targets = stored(
            _allocate_source_targets(sizes, weights, volume, max_copies, scratch),
            scratch,
        )
        rates = stored(
            salted_left_join(sizes, targets, "source_key", "doc_id").withColumn(
                "rate", rate
            ),
            scratch,
        )
        rounded_up = _round_fractional_copies(
            rates, targets.agg(F.max("n_docs")).first()[0], seed, fan_in, scratch
        )
        plan = rates.join(
            hint_merge_join(rounded_up.withColumn("is_up", lit(True))), "doc_id", "left"
        )
        plan = plan.withColumns({"copies": copies, "taken": copies * col("size")})
        return stored(
            plan.select(
                "doc_id",
                "source_key.source",
                "size",
                "source_size",
                "target",
                "copies",
                "taken",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Deduplicate the documents by id and replicate each one by its number of copies in ``plan``."""
    copies = plan.select(explode(array_repeat("doc_id", col("copies"))).alias("doc_id"))
    return (
        deduplicate_by_id(docs)
        .join(hint_merge_join(copies), "doc_id")
        .select(docs.columns)
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int, folder: str
) -> DataFrame:
    """Allocate the word budget with the water-filling algorithm: ``target = min(cap, weight * level)``.

    Sources reach their caps in order of ``cap / weight``. For each source, assuming that all earlier ones
    are capped gives a lower bound on the level. The level is the maximum of these bounds.
    """
    sources = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    max_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = sources.join(max_weights, "source_key", "left").fillna({"weight": 0.0})
    sources = stored(sources.withColumn("cap", col("source_size") * max_copies), folder)
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        [],
        [col("cap") / col("weight"), "source_key"],
        caps_before=RunningAggregate(F.sum, col("cap"), include_current=False),
        weight_before=RunningAggregate(F.sum, col("weight"), include_current=False),
    ).fillna(0)
    bound = try_divide(
        volume * (n_words or 0) - col("caps_before"),
        (total_weight or 0) - col("weight_before"),
    )
    level = running_totals.agg(F.max(bound)).first()[0] or 0.0
    target = least(col("cap").cast("double"), col("weight") * level)
    return sources.select("source_key", "source_size", "n_docs", target.alias("target"))


def _round_fractional_copies(
    rates: DataFrame, max_docs: int | None, seed: int, fan_in: int, folder: str
) -> DataFrame:
    """Return the ``doc_id`` of the documents whose fractional copy count is rounded up.

    Uses a tree aggregation so that a large source never lands in a single task. Documents are hashed to leaves,
    and each node rounds about ``fan_in`` of them and passes the one unresolved document to its parent. Larger
    documents go first, which tends to leave a small one. The last is rounded to the nearest integer.
    """
    mass = (col("rate") - floor("rate")) * col("size")
    pending = rates.filter(mass > 0).select(
        "source_key",
        pmod(xxhash64("doc_id", lit(seed)), ceil(col("n_docs") / fan_in)).alias("node"),
        struct("doc_id", "size", mass.alias("mass")).alias("holder"),
    )
    initial_state = struct(
        expr(f"CAST(struct(NULL, 0, 0) AS {_CANDIDATE_TYPE})").alias("holder"),
        array().cast("array<bigint>").alias("rounded_up"),
    )
    level_widths = [count_partitions(max_docs, fan_in)]
    rounded_up = []
    while level_widths[-1] > 1:
        level_widths.append(count_partitions(level_widths[-1], fan_in))
    for level in range(len(level_widths)):
        rand = (
            shiftrightunsigned(xxhash64("holder.doc_id", lit(seed), lit(level)), 11)
            / 2.0**53
        )
        entry = struct(
            col("holder.size").alias("size"),
            col("holder").alias("challenger"),
            rand.alias("luck"),
        )
        nodes = pending.groupBy("source_key", "node").agg(
            sort_array(collect_list(entry), False).alias("entries")
        )
        outcomes = nodes.withColumn(
            "outcome", aggregate("entries", initial_state, _pivotal_sampling_step)
        )
        level_results = stored(
            outcomes.selectExpr(
                "source_key", f"node DIV {fan_in} AS node", "outcome.*"
            ),
            folder,
        )
        rounded_up.append(level_results.select(explode("rounded_up").alias("doc_id")))
        pending = level_results.drop("rounded_up")
    rounded_up.append(
        pending.filter("2 * holder.mass >= holder.size").select("holder.doc_id")
    )
    return reduce(DataFrame.union, rounded_up)


def _pivotal_sampling_step(state: Column, entry: Column) -> Column:
    """Assign the combined mass (expected words) of two documents to one of them at random, up to its size.

    The selection probability preserves both expectations. Either the receiver is rounded up or the donor down.
    """
    current = state["holder"]
    incoming = entry["challenger"]
    total_mass = current["mass"] + incoming["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = greatest(total_mass - incoming["size"], lit(0.0))

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_rounded_up = struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("holder"),
            array_append(state["rounded_up"], receiver["doc_id"]).alias("rounded_up"),
        )
        donor_rounded_down = state.withField(
            "holder", receiver.withField("mass", total_mass)
        )
        return when(total_mass >= receiver["size"], receiver_rounded_up).otherwise(
            donor_rounded_down
        )

    current_receives = (
        entry["luck"] * (max_mass - min_mass) < current["mass"] - min_mass
    )
    return when(current_receives, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
