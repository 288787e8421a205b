"""Mixes sources to target weights, producing shards that each resemble a random sample of the mix.

Uses only built-in Spark functions and shuffles the texts once.

1. Each source gets a target word count. Its documents are ranked by hash and bucketed into blocks.
   The mix includes every block once per full epoch, then documents in rank order until the target
   is reached. This gives each source an exact block quota.
2. A binary tree allocates the quotas to shards. Each node assigns a multivariate hypergeometric
   sample of its blocks to the left half of its shards and the remainder to the right half. The
   leaves are distributed as if all blocks had been shuffled, but only counts are moved. Sources
   share a tree in groups of bounded size, so millions of them can be allocated in parallel.
3. The leaf counts map to disjoint ranges in a permutation of each source's blocks. Documents are
   partitioned by their block's shard and randomly ordered within it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.corpus import read_table, word_count
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import preceding_frame, running_frame
from frostline.sources.scratch import materialize, get_shuffle_partitions

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = 2_147_483_647
_RANK_SPACE_SIZE = 1 << 52
# Finding a source's cutoff document requires sorting only one of these rank ranges.
_NUM_RANK_RANGES = 1 << 12
_LEVELS_PER_SHUFFLE = 5
_SOURCES_PER_TREE = 128
# monotonically_increasing_id stores the row number within its partition in the low 33 bits.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The word budget is ``total_share`` times the corpus word count, with each source capped at
    ``max_epochs`` times its own size. Unless a weights table is provided, ``weights`` is cycled
    over the sources in code point order, nulls last. ``block_words`` and ``shard_blocks`` are
    nominal sizes; shards grow larger if their number would otherwise exceed ``max_shards``.
    """

    weights: Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_epochs: float = 2
    block_words: int = 1 << 16
    shard_blocks: int = 64
    seed: int = 0
    max_shards: int = 1 << 16


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``sources`` contains the ``source_size``, ``target`` and block ``quota`` of each ``source``.

    ``draws`` contains one row for each time a document is sampled, in random order with one
    partition per shard: the input ``row`` as a struct, its ``epoch``, its ``shard``, and ``share``,
    the fraction of the document needed. That is 1 except for the cutoff document, at which a source
    reaches its target.
    """

    sources: DataFrame
    draws: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The mix as whole documents. A cutoff document is kept if at least half is needed."""
        return self.draws.filter("share >= 0.5").select("row.*")


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig = MixConfig(),
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    weights: DataFrame | None = None,
) -> Mix:
    """Mix ``docs`` by ``source``. ``size`` defaults to the word count of ``text``.

    Sampling depends only on ``recipe`` and the ``identity`` columns, so it is deterministic, and
    rows with the same identity are sampled together. ``weights`` optionally maps each ``source`` to
    a ``weight``; unlisted sources get 0. A null source is treated as a separate source and a null
    size as 0. Sources with no words are never sampled. Other columns pass through inside ``row``,
    regardless of name. Very long texts are only counted and moved. Empty input gives an empty mix.
    """
    size = word_count(F.col("text")) if size is None else size
    ranked = docs.select(
        # Wrap the source in a struct so that the join key is null-safe.
        F.struct("source").alias("key"),
        F.pmod(
            F.xxhash64(F.lit(recipe.seed), *identity), F.lit(_RANK_SPACE_SIZE)
        ).alias("rank"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(ranked.drop("row"), "sizes")
    range_sizes = doc_sizes.groupBy("key", _rank_range()).agg(
        F.sum("size").alias("size")
    )
    range_sizes = materialize(range_sizes, "ranges")
    sources = materialize(
        _compute_quotas(
            _compute_targets(range_sizes, recipe, weights),
            range_sizes,
            doc_sizes,
            recipe,
        ),
        "plan",
    )
    total_words = sources.agg(F.sum(F.round("target").cast("long"))).first()[0] or 0
    num_shards = min(
        total_words // (recipe.block_words * recipe.shard_blocks) + 1, recipe.max_shards
    )
    shard_ranges = split_quotas(sources.select("key", "quota"), num_shards, recipe.seed)

    position = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    block_shards = materialize(
        shard_ranges.select("key", "shard", position.alias("position")), "dealt"
    )
    sampling_plan = sources.filter("quota > 0").select(
        "key", "epochs", "blocks", "quota", "edge", "edge_share"
    )
    in_last_epoch = F.col("epoch") == F.col("epochs")
    block_index = F.col("epoch") * F.col("blocks") + _rank_to_block(F.col("rank"))
    source_offset = F.pmod(F.xxhash64(F.lit(recipe.seed), "key"), F.col("quota"))
    sampled = (
        join_lookup(ranked.drop("size"), sampling_plan, ["key"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs"))))
        .filter(~in_last_epoch | (F.col("rank") <= F.col("edge")))
        .select(
            "key",
            ((block_index * _PRIME + source_offset) % F.col("quota")).alias("position"),
            "rank",
            "row",
            "epoch",
            F.when(
                in_last_epoch & (F.col("rank") == F.col("edge")), F.col("edge_share")
            )
            .otherwise(1.0)
            .alias("share"),
        )
    )
    draws = (
        join_lookup(sampled, block_shards, ["key", "position"])
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("rank", "epoch"))
        .select("row", "epoch", "shard", "share")
    )
    return Mix(sources.select("key.source", "source_size", "target", "quota"), draws)


def _rank_range() -> Column:
    return F.shiftright(
        "rank", (_RANK_SPACE_SIZE // _NUM_RANK_RANGES).bit_length() - 1
    ).alias("range")


def _rank_to_block(rank: Column) -> Column:
    return F.least(
        F.floor(rank / _RANK_SPACE_SIZE * F.col("blocks")), F.col("blocks") - 1
    )


def _compute_targets(
    range_sizes: DataFrame, recipe: MixConfig, weights: DataFrame | None
) -> DataFrame:
    """Compute targets by water-filling: a common scale times each source's weight, up to its cap.

    Each iteration redistributes the budget left by capped sources among the others. The scale can
    only increase, so it has converged once an iteration caps no additional source.
    """
    sources = range_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weight_cycle = F.array(*(F.lit(float(weight)) for weight in recipe.weights))
        sources = _with_source_index(sources).withColumn(
            "weight", weight_cycle[F.col("turn") % len(recipe.weights)]
        )
    else:
        source_weights = weights.groupBy(F.struct("source").alias("key"))
        source_weights = source_weights.agg(F.sum("weight").alias("weight"))
        sources = sources.join(source_weights, "key", "left").fillna({"weight": 0})
    sources = materialize(sources, "weights")
    cap = F.col("source_size") * float(recipe.max_epochs)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        remaining_budget = recipe.total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        scale_expr = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        num_capped, next_scale = sources.agg(F.count_if(is_capped), scale_expr).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return sources.select(
                "key", "source_size", F.least(cap, scale * weight).alias("target")
            )
        scale, prev_num_capped = next_scale, num_capped


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based index ``turn`` in code point order, nulls last, using a distributed sort."""
    sort_order = F.asc_nulls_last("key.source")
    row_id = F.col("place")
    sorted_sources = sources.repartitionByRange(sort_order).sortWithinPartitions(
        sort_order
    )
    sorted_sources = materialize(
        sorted_sources.withColumn("place", F.monotonically_increasing_id()), "sources"
    )
    sorted_sources = sorted_sources.withColumn(
        "part", F.shiftright(row_id, _ROW_NUMBER_BITS)
    )
    preceding_rows = F.coalesce(
        F.sum("count").over(preceding_frame(Window.orderBy("part"))), F.lit(0)
    )
    partition_offsets = (
        sorted_sources.groupBy("part")
        .count()
        .select("part", preceding_rows.alias("before"))
    )
    source_index = F.col("before") + row_id % (1 << _ROW_NUMBER_BITS)
    return sorted_sources.join(partition_offsets, "part").select(
        *sources.columns, source_index.alias("turn")
    )


def _compute_quotas(
    targets: DataFrame, range_sizes: DataFrame, doc_sizes: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add each source's number of ``blocks`` and full ``epochs``, the cutoff rank of its partial
    epoch (``edge``, -1 if there is none), the fraction of the cutoff document needed
    (``edge_share``), and its block ``quota``."""
    target_words = F.round("target").cast("long")
    size = F.col("source_size")
    targets = targets.withColumns(
        {
            "blocks": F.ceil(size / recipe.block_words),
            "epochs": F.coalesce(F.floor(F.try_divide(target_words, size)), F.lit(0)),
        }
    ).withColumn("wanted", target_words - F.col("epochs") * size)
    cutoff_ranges = _find_cutoff_parts(
        range_sizes.join(targets.select("key", "wanted"), "key"), "range"
    )
    cutoff_ranges = materialize(cutoff_ranges.drop("size"), "edges")
    candidates = join_lookup(
        doc_sizes.withColumn("range", _rank_range()), cutoff_ranges, ["key", "range"]
    )
    rank_sizes = candidates.groupBy("key", "wanted", "rank").agg(
        F.sum("size").alias("size")
    )
    cutoffs = _find_cutoff_parts(rank_sizes, "rank").select(
        "key",
        F.col("rank").alias("edge"),
        (F.col("wanted") / F.col("size")).alias("edge_share"),
    )
    partial_epoch_blocks = F.when(
        F.col("edge") >= 0, _rank_to_block(F.col("edge")) + 1
    ).otherwise(0)
    return (
        targets.join(cutoffs, "key", "left")
        .fillna({"edge": -1})
        .withColumn("quota", F.col("epochs") * F.col("blocks") + partial_epoch_blocks)
    )


def _find_cutoff_parts(parts: DataFrame, order_col: str) -> DataFrame:
    """Return the row at which each source's cumulative size reaches ``wanted``, with ``wanted``
    reduced to the number of words needed from that row."""
    cumulative_size = F.sum("size").over(
        running_frame(Window.partitionBy("key").orderBy(order_col))
    )
    parts = parts.withColumn(
        "wanted", F.col("wanted") - cumulative_size + F.col("size")
    )
    return parts.filter(F.col("wanted").between(1, F.col("size")))


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``key`` across shards, balanced to within one block per tree.

    Returns a range of ``count`` blocks starting at ``first`` for each ``shard`` and ``key``.
    """
    quotas, max_partitions = quotas.filter("quota > 0"), get_shuffle_partitions(
        quotas.sparkSession
    )
    num_trees = quotas.count() // _SOURCES_PER_TREE + 1
    block_range = F.struct(
        "key", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    nodes = (
        quotas.withColumn(
            "tree", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(num_trees))
        )
        # Nodes are small but compute-heavy, so their partitions must not be coalesced by size.
        .repartition(min(num_trees, max_partitions), "tree")
        .groupBy("tree")
        .agg(F.array_sort(F.collect_list(block_range)).alias("held"))
        .withColumns({"shard": F.lit(0), "width": F.lit(num_shards)})
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(num_trees << level, max_partitions), "tree", "shard"
            )
    # Offset each tree's shards so that remainder blocks do not all land in the same shards.
    shard_offset = F.pmod(F.xxhash64(F.lit(seed), "tree"), F.lit(num_shards))
    shard = ((F.col("shard") + shard_offset) % num_shards).cast("int")
    return nodes.select(shard.alias("shard"), F.inline("held"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Expand the tree by one level. Each node covers ``width`` shards starting at ``shard``."""
    zero = F.lit(0).cast("long")
    nodes = nodes.withColumns(
        {
            "half": F.shiftright("width", 1),
            "total": F.aggregate(
                "held", zero, lambda acc, block_range: acc + block_range["count"]
            ),
        }
    )

    # Build the multivariate sample from one draw per source, conditioned on the previous draws.
    def sample_source(state: Column, block_range: Column) -> Column:
        sample_seed = F.xxhash64(
            F.lit(seed), "tree", "shard", "width", F.size(state["drawn"])
        )
        sample = F.array(
            sample_hypergeometric(
                state["pool"], block_range["count"], state["wanted"], sample_seed
            )
        )
        return F.transform(
            sample,
            lambda count: F.struct(
                (state["pool"] - block_range["count"]).alias("pool"),
                (state["wanted"] - count).alias("wanted"),
                F.array_append(state["drawn"], count).alias("drawn"),
            ),
        )[0]

    initial_state = F.struct(
        F.col("total").alias("pool"),
        F.expr("total * half div width").alias("wanted"),
        F.array().cast("array<long>").alias("drawn"),
    )
    nodes = nodes.withColumn(
        "drawn", F.aggregate("held", initial_state, sample_source)["drawn"]
    )

    def build_child(shard: Column, width: Column, is_left: bool) -> Column:
        def split_range(block_range: Column, left_count: Column) -> Column:
            first = (
                block_range["first"] if is_left else block_range["first"] + left_count
            )
            count = left_count if is_left else block_range["count"] - left_count
            return F.struct(
                block_range["key"].alias("key"),
                first.alias("first"),
                count.alias("count"),
            )

        child_ranges = F.filter(
            F.zip_with("held", "drawn", split_range),
            lambda block_range: block_range["count"] > 0,
        )
        return F.struct(
            shard.alias("shard"), width.alias("width"), child_ranges.alias("held")
        )

    shard, left_width = F.col("shard"), F.col("half")
    children = F.array(
        build_child(shard, left_width, True),
        build_child(shard + left_width, F.col("width") - left_width, False),
    )
    return nodes.select("tree", F.inline(children)).filter("width > 0")


def sample_hypergeometric(
    population: Column, successes: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``num_draws`` draws without replacement from ``population``
    items, of which ``successes`` count as a success.

    Iterates over the outcomes, updating the log probability by the ratio of consecutive
    probabilities, and selects one with the Gumbel-max trick, seeded by ``seed``. Tail outcomes with
    a combined probability below 1e-20, by Hoeffding's bound, are skipped.
    """
    mean = num_draws / population * successes
    margin = 5 * F.sqrt(F.least(num_draws, successes)) + 1
    low = F.greatest(
        num_draws + successes - population, F.floor(mean - margin), F.lit(0)
    )
    high = F.least(num_draws, successes, F.ceil(mean + margin))

    def update_argmax(state: Column, outcome: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64(seed, outcome), F.lit(_RANK_SPACE_SIZE)) + 0.5
        ) / _RANK_SPACE_SIZE
        gumbel = -F.log(-F.log(uniform))
        candidate = F.struct(
            (state["log_p"] + gumbel).alias("key"), outcome.alias("at")
        )
        numerator = (successes - outcome) / (outcome + 1) * (num_draws - outcome)
        log_p = state["log_p"] + F.log(
            numerator / (population - successes - num_draws + outcome + 1)
        )
        return F.struct(
            log_p.alias("log_p"), F.greatest(state["best"], candidate).alias("best")
        )

    initial_best = F.struct(F.lit(float("-inf")).alias("key"), low.alias("at"))
    initial_state = F.struct(F.lit(0.0).alias("log_p"), initial_best.alias("best"))
    return F.aggregate(F.sequence(low, high), initial_state, update_argmax)["best"][
        "at"
    ]


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target, sampled word count and assigned shards."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("line"),
    )
    doc_sizes = materialize(doc_sizes, "sized")
    mix = mix_sources(doc_sizes, size=F.col("size"), identity=("doc_id", "text_hash"))
    sample_stats = mix.draws.groupBy("row.line").agg(
        F.sum(F.round(F.col("share") * F.col("row.size")).cast("long")).alias("taken"),
        F.array_sort(F.collect_list("shard")).alias("shards"),
    )
    targets = mix.sources.select(
        F.struct("source").alias("key"), "source_size", "target"
    )
    doc_stats = doc_sizes.join(sample_stats, "line", "left").withColumn(
        "key", F.struct("source")
    )
    return join_lookup(doc_stats, targets, ["key"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )
