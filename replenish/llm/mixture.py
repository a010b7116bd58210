"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never more than a
set number of passes over it; what such a source can't take is shared out among the others
by weight until no target is above its limit. A source is then repeated whole as often as
its target allows, and a seeded selection of its documents once more for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.names import unused
from replenish.operators.ranking import global_positions
from replenish.sources.scratch import stage

#: Documents of a source fall into so many cells by their hash; the fraction is filled with whole cells.
CELLS = 1 << 16
#: Where filling from the first cell misses by more than a thousandth, so many starts are tried.
STARTS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_weights(sources: DataFrame, weights: int = 3) -> DataFrame:
    """Weigh the sources 1, 2, ... ``weights``, repeating, in order of code points with null last."""
    ordered = global_positions(sources, [F.asc_nulls_last("source")], "position")
    return ordered.withColumn("weight", ((F.col("position") - 1) % weights + 1).cast("double")).drop("position")


def water_fill(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    Targets add up to the sum of all sizes. One number, the level, fixes them all: a target is
    the weight times the level, or ``epochs`` times the size if that is less. The level rises
    until no further source is at its limit. Null and negative weights count as 0."""
    limit, weight = F.col("source_size") * F.lit(float(epochs)), F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = weight * F.lit(level) >= limit
        state = sources.where(weight > 0).agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, weight))
        ).first()
        if state[0] == full or not state[2]:
            break
        full, level = state[0], (total - (state[1] or 0.0)) / state[2]
    rising = F.when(weight > 0, limit) if total and not state[2] else weight * F.lit(level)
    return sources.withColumn("target", F.coalesce(F.least(limit, rising), F.lit(0.0)))


def _cell(key: str, text: str, seed: int) -> Column:
    """The cell of a document by its key, or by its text if it has none."""
    return F.pmod(F.when(F.col(key).isNull(), F.xxhash64(F.lit(-seed - 1), F.col(text))).otherwise(F.xxhash64(F.lit(seed), F.col(key))), F.lit(CELLS)).cast("int")


def _fill(cells: Column, wanted: Column, source_size: Column) -> Column:
    """Go through the ``cells`` of a source in order and take each that fits into what is left of ``wanted``.

    ``turns`` are the cells at which taking stops, starts again and so on. Less is left in the
    end than any cell passed over has; ``extra`` is the least of these if it comes nearer to
    ``wanted``. Cells without words always fit, so their hash alone decides."""
    start = F.struct(
        wanted.cast("double").alias("left"), F.lit(True).alias("taking"), F.array().cast("array<int>").alias("turns"),
        F.lit(None).cast("struct<size:bigint,cell:int>").alias("passed"),
    )

    def step(state: Column, one: Column) -> Column:
        size, cell = one["size"], one["cell"]
        fits = F.when(size > 0, size <= state["left"]).otherwise(cell * source_size.cast("double") < wanted * CELLS)
        return F.struct(
            F.when(fits, state["left"] - size).otherwise(state["left"]).alias("left"),
            fits.alias("taking"),
            F.when(fits == state["taking"], state["turns"]).otherwise(F.concat(state["turns"], F.array(cell))).alias("turns"),
            F.when(fits | (size == 0), state["passed"]).otherwise(F.least(state["passed"], F.struct(size.alias("size"), cell.alias("cell")))).alias("passed"),
        )

    def finish(state: Column) -> Column:
        size, left = state["passed"]["size"], state["left"]
        nearer = F.coalesce(size < 2 * left, F.lit(False))
        return F.struct(
            F.when(nearer, F.abs(size - left)).otherwise(left).alias("missed"),
            state["turns"].alias("turns"),
            F.when(nearer, state["passed"]["cell"]).otherwise(F.lit(-1)).alias("extra"),
        )

    return F.aggregate(cells, start, step, finish)


def _fill_from(shift: Column, cells: Column, wanted: Column, source_size: Column) -> Column:
    """Fill with the cells renumbered in a circle, so that another one comes first."""
    turned = F.transform(cells, lambda one: F.struct(F.pmod(one["cell"] + shift, F.lit(CELLS)).cast("int").alias("cell"), one["size"].alias("size")))
    filled = _fill(F.sort_array(turned), wanted, source_size)
    return F.struct(filled["missed"].alias("missed"), shift.alias("shift"), filled["turns"].alias("turns"), filled["extra"].alias("extra"))


def _best_fill(cells: Column, wanted: Column, source_size: Column) -> Column:
    """The start that comes nearest to ``wanted``; with few documents, each is tried as the first."""
    step = F.greatest(F.size(cells) / F.lit(STARTS), F.lit(1.0))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(cells), F.lit(STARTS)) - 1), lambda at: F.lit(CELLS) - F.get(cells, (at * step).cast("int"))["cell"])
    return F.array_min(F.transform(starts, lambda shift: _fill_from(shift, cells, wanted, source_size)))


def plan_mixture(
    docs: DataFrame, epochs: float = 3.0, seed: int = 11, text: str = "text", source: str = "source", key: str = "doc_id", weights: int = 3
) -> tuple[DataFrame, DataFrame]:
    """The measured documents and, for each source, how often to repeat them.

    The first table has ``key``, ``source``, ``size`` and ``cell`` for each document, the
    second ``source``, ``source_size``, ``target``, ``whole``, ``shift``, ``turns``
    and ``extra``:
    each document appears ``whole`` times, and once more if its cell is among those that fill
    the fraction. Both are small beside the texts and stored, so that later steps need not count words again."""
    sizes = stage(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _cell(key, text, seed).alias("cell")),
        "mix-sizes",
    )
    cells = stage(sizes.groupBy("source", "cell").agg(F.sum("size").alias("size")), "mix-cells")
    sources = stage(repeating_weights(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-sources")
    targets = stage(water_fill(sources, epochs), "mix-targets").withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    listed = cells.groupBy(F.col("source").alias("own")).agg(F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("cells"))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    plan = targets.join(listed, F.col("source").eqNullSafe(F.col("own")))
    inputs = F.col("cells"), wanted, F.col("source_size")
    plan = stage(plan.withColumn("fill", _fill_from(F.lit(0), *inputs)), "mix-first-fill")
    close = F.col("fill.missed") * 1000 <= wanted
    fill = F.when(close, F.col("fill")).otherwise(_best_fill(*inputs))
    return sizes, stage(plan.withColumn("fill", fill).select(*targets.columns, "fill.*"), "mix-plan")


def copies(cell: Column, of: str = "") -> Column:
    """How often a document of ``cell`` appears by its source's plan, a struct or row ``of`` it."""
    turned = F.pmod(cell + F.col(f"{of}shift"), F.lit(CELLS))
    taking = F.size(F.filter(f"{of}turns", lambda turn: turn <= turned)) % 2 == 0
    return F.col(f"{of}whole") + (taking | (turned == F.col(f"{of}extra"))).cast("int")


def mixture_report(docs: DataFrame, epochs: float = 3.0, seed: int = 11, **columns: str) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes.

    A null source is a source of its own, a null text has size 0, and a source without words
    has target 0. Rows with equal keys in one source are taken equally often, as are rows
    without a key that have equal texts. An empty table gives an empty result."""
    sizes, plan = plan_mixture(docs, epochs, seed, **columns)
    joined = sizes.join(plan.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
    return joined.select(
        "key", "source", "size", "source_size", "target", (F.col("size") * copies(F.col("cell"))).cast("bigint").alias("taken")
    )


def mix(docs: DataFrame, epochs: float = 3.0, seed: int = 11, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mixed documents: every row as often as its source's plan says, all columns kept."""
    _, plan = plan_mixture(docs, epochs, seed, text, source, key)
    own = unused("_mix", docs.columns)
    times = plan.select(F.struct("source", "whole", "shift", "turns", "extra").alias(own))
    repeated = docs.join(times, F.col(source).eqNullSafe(F.col(f"{own}.source"))).withColumn(own, copies(_cell(key, text, seed), f"{own}."))
    return repeated.withColumn(own, F.explode(F.array_repeat(F.lit(True), F.col(own)))).drop(own)
