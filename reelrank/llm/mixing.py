"""Mixing sources to target weights by pivotal rounding, with built-in functions only.

A source's target fixes how many copies of each of its documents are due, say 1.3. Every document
gets the whole copies. The fractions then meet in pairs, and mass moves at random from one to the
other until one of them is 0 or 1 (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998). A move keeps both the expected copies of each and
their sum of words, so the source meets its target far more closely than with independent draws.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import WORD_PATTERN, id_column, sanitize_text
from reelrank.operators.ordered import with_row_number, running_sum, scan_groups
from reelrank.operators.skew import Lookup
from reelrank.workspace import materialize_with_metrics, stored

# About how many fractions meet in one node of the reduction tree.
_FAN_IN = 64
_EMPTY_STATE_SQL = (
    "struct(struct(0L AS size, 0L AS unit, 0D AS mass) AS held, "
    "CAST(array() AS ARRAY<BIGINT>) AS rounded_up)"
)


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold. Sizes are in words.

    Attributes:
        weights: By source name, where a source that is not named gets nothing. Or a sequence that
            is dealt, over and over, to the sources in the order of their code points, null last.
        volume: The size of the mix as a multiple of the size of all documents.
        max_copies: How often a document may be taken. What a source cannot supply within this
            limit is shared among the others by their weights.
        seed: Chooses among the possible mixes.
    """

    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Decide how many ``copies`` of each row the mix takes.

    Returns doc_id, source, size, source_size, target and copies for every row, and a hash of the
    row as ``unit``. Each source's words miss its target by at most half of one unit. The result
    depends only on the rows and the recipe, not on their order or partitions.

    Null is a source like any other. Rows without words are not taken. Rows that are equal in id,
    source and text are one unit, and all get the same number of copies.
    """
    rows = stored(
        docs.select(
            id_column(),
            F.col("source").cast("string"),
            F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _row_hash(docs, recipe).alias("unit"),
        )
    ).withColumn("stratum", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
    sources, totals = materialize_with_metrics(
        rows.groupBy("stratum", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        ),
        n_words=F.sum("source_size"),
        most_rows=F.max("n_rows"),
    )
    targets = Lookup(
        _allocate_targets(sources, recipe, recipe.volume * (totals.n_words or 0))
    )
    due = F.col("target") / F.col("source_size")

    units = (
        rows.filter("size > 0")
        .groupBy("stratum", "unit")
        .agg(F.sum("size").alias("size"))
    )
    fractions = targets.join(units, ["stratum"]).select(
        "stratum",
        F.pmod("unit", F.ceil(F.col("n_rows") / _FAN_IN)).alias("node"),
        "unit",
        "size",
        (due % 1 * F.col("size")).alias("mass"),
    )
    extra = _select_rounded_up(
        fractions.filter(F.col("mass") > 0), totals.most_rows or 0
    )
    decided = rows.join(
        extra.withColumn("extra", F.lit(1)), ["stratum", "unit"], "left"
    )
    copies = F.when(F.col("size") > 0, F.floor(due) + F.zeroifnull("extra")).otherwise(
        0
    )
    return targets.join(decided, ["stratum"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "unit",
    )


def build_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """The mix itself: each row, with all its columns, as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, recipe).filter(F.col("copies") > 0)
    taken = stored(plan.select("doc_id", "unit", "copies").distinct())
    same_row = docs["doc_id"].eqNullSafe(taken["doc_id"]) & (
        _row_hash(docs, recipe) == taken["unit"]
    )
    repeats = F.array_repeat(F.struct(docs["*"]), taken["copies"].cast("int"))
    return docs.join(taken, same_row).select(F.inline(repeats))


def _row_hash(docs: DataFrame, recipe: MixConfig) -> Column:
    return F.xxhash64(F.lit(recipe.seed), docs["doc_id"], docs["source"], docs["text"])


def _allocate_targets(
    sources: DataFrame, recipe: MixConfig, budget: float
) -> DataFrame:
    """Give each source ``min(limit, level * weight)``, at the level that uses up the budget.

    Sources reach their limits in the order of limit per weight. If those before some source are
    full, the level is the budget left per weight left. Wrong guesses of that source all give too
    low a level, so the true level is the highest.
    """
    weight = F.col("weight")
    limit = (F.col("source_size") * recipe.max_copies).cast("double")
    weighted, total = materialize_with_metrics(
        _assign_weights(sources, recipe.weights), weight=F.sum(weight)
    )
    filling = scan_groups(
        weighted.filter(weight > 0).withColumn("all", F.lit(True)),
        ["all"],
        [limit / weight, "stratum"],
        limits=running_sum(limit),
        weights=running_sum(weight),
    )
    budget_left = budget - (F.col("limits") - limit)
    weight_left = F.greatest((total.weight or 0) - (F.col("weights") - weight), weight)
    level = filling.agg(F.max(budget_left / weight_left)).first()[0] or 0.0
    target = F.least(limit, weight * level).alias("target")
    return weighted.select("stratum", "source_size", "n_rows", target)


def _assign_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = F.map_from_arrays(
            F.lit(list(weights)), F.lit([*map(float, weights.values())])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(by_name, "source"))
        )
    turn = ((F.col("row_no") - 1) % len(weights)).cast("int")
    return with_row_number(sources, ["stratum"]).withColumn(
        "weight", F.lit([*map(float, weights)])[turn]
    )


def _select_rounded_up(
    fractions: DataFrame, most_rows: int, level: int = 1
) -> DataFrame:
    """The stratum and unit of the fractions that end as 1.

    Each node settles all its fractions but one, which moves up to the node's parent. The largest
    go first, so that what is left is likely to be small. The root's last is rounded to the nearest.
    """
    members = F.sort_array(F.collect_list(F.struct("size", "unit", "mass")), asc=False)
    outcome = F.aggregate(
        members, F.expr(_EMPTY_STATE_SQL), lambda a, b: _pivotal_step(a, b, level)
    )
    nodes = fractions.groupBy("stratum", "node").agg(outcome.alias("outcome"))
    nodes = stored(nodes.select("stratum", "node", "outcome.*"))
    settled = nodes.select("stratum", F.explode("rounded_up").alias("unit"))
    left = nodes.select("stratum", F.expr(f"node div {_FAN_IN} AS node"), "held.*")
    if _FAN_IN**level < most_rows:
        return settled.union(_select_rounded_up(left, most_rows, level + 1))
    return settled.union(
        left.filter(2 * F.col("mass") >= F.col("size")).select("stratum", "unit")
    )


def _pivotal_step(state: Column, other: Column, level: int) -> Column:
    """Move words between the fraction held and another until one is all or none of its unit."""
    held = state["held"]
    gain = F.least(held["size"] - held["mass"], other["mass"])
    loss = F.least(other["size"] - other["mass"], held["mass"])
    draw = F.shiftrightunsigned(F.xxhash64(other["unit"], F.lit(level)), 11) / float(
        2**53
    )
    mass = held["mass"] + other["mass"]

    def move(giver: Column, taker: Column) -> Column:
        rounded_up = state["rounded_up"]
        filled = _make_state(
            giver, mass - taker["size"], F.array_append(rounded_up, taker["unit"])
        )
        return F.when(mass >= taker["size"], filled).otherwise(
            _make_state(taker, mass, rounded_up)
        )

    return F.when(draw * (gain + loss) < loss, move(other, held)).otherwise(
        move(held, other)
    )


def _make_state(fraction: Column, mass: Column, rounded_up: Column) -> Column:
    return F.struct(
        fraction.withField("mass", mass).alias("held"), rounded_up.alias("rounded_up")
    )
