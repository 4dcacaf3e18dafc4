"""Temperature mixing of sources, realised as block permutations within a token budget.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), and normalised. The exponent is
bisected to the flattest mix that meets the target: no source repeated more
than ``repeat_limit`` times, or an entropy of at most ``entropy`` of the
sources' largest possible one.

The weights are realised in epochs. In each epoch a source's documents fall
into hashed blocks that are drawn in order; the last epoch stops at the block
where the source's budget ends. Only sums per block are ordered, never the
documents of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.storage import written

STEPS = 30


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, repeat_limit: float | None = 2.0, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that meets the targets, over ``sources`` (share > 0 of each)."""
    lowest, largest, n = sources.agg(F.min("share"), F.max("share"), F.count("*")).first()
    if not n:
        return 1.0

    def meets(exponent: float) -> bool:
        # The largest source is used once, a source of share p (largest / p) ** (1 - exponent) times.
        if repeat_limit is not None and (largest / lowest) ** (1 - exponent) > repeat_limit:
            return False
        if entropy is None or n == 1:
            return True
        power = F.pow("share", F.lit(exponent))
        total, weighted = sources.agg(F.sum(power), F.sum(power * F.ln(power))).first()
        return math.log(total) - weighted / total <= entropy * math.log(n)

    low, high = 0.0, 1.0
    if meets(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def source_weights(sizes: DataFrame, repeat_limit: float | None = 2.0, entropy: float | None = None,
                   budget_tokens: int | None = None) -> DataFrame:
    """Per source: source_key, tokens, weight, epochs (how often its tokens are drawn).

    ``sizes`` holds source_key and tokens. Without a budget it is the least
    that uses every document once. Sources without a token weigh nothing and
    are drawn once.
    """
    everything = sizes.agg(F.sum("tokens")).first()[0] or 1
    filled = written(sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(everything))),
                     "source-shares")
    power = F.pow("share", F.lit(mixing_exponent(filled, repeat_limit, entropy)))
    total, least = filled.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    budget = budget_tokens if budget_tokens is not None else (least or 0) * (total or 0)
    weight = F.coalesce(power / F.lit(total or 1.0), F.lit(0.0))
    epochs = F.when(F.col("tokens") > 0, F.round(weight * F.lit(float(budget)) / F.col("tokens"), 9)).otherwise(1.0)
    return sizes.join(filled.select("source_key", "share"), "source_key", "left").select(
        "source_key", "tokens", weight.alias("weight"), epochs.alias("epochs"))


def mix_sources(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", repeat_limit: float | None = 2.0, entropy: float | None = None,
                budget_tokens: int | None = None, blocks: int = 1024) -> DataFrame:
    """The mixed corpus: the ``keep`` columns, epoch (from 0), n_tokens, weight, position (0 to 1).

    One row per draw of a document. Reading by ``position`` gives every
    stretch of the corpus the target weights. A null source is a source of its
    own, a null text has no tokens, and repeated rows are drawn each. A
    source's last epoch ends within one block, 1 / ``blocks`` of its documents, of its budget.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("kept"), key.alias("source_key"),
                       F.xxhash64(id_col, source_col).alias("dice"), token_count(F.col(text_col)).alias("n_tokens"))
    # Fixed blocks of documents; every epoch draws them in an order of its own.
    rows = rows.withColumn("block", F.pmod("dice", F.lit(blocks)).cast("int"))
    sizes = written(rows.groupBy("source_key", "block").agg(F.sum("n_tokens").alias("tokens")), "source-blocks")
    weights = source_weights(sizes.groupBy("source_key").agg(F.sum("tokens").alias("tokens")),
                             repeat_limit, entropy, budget_tokens)
    epoch = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("epochs").cast("int") - 1)))
    drawn = sizes.withColumnRenamed("tokens", "block_tokens").join(weights, "source_key").where("epochs > 0").select(
        "*", epoch.alias("epoch"))
    # At most ``blocks`` rows a source and epoch are ordered here. Whole epochs keep blocks without a token at their end.
    before = F.expr("sum(block_tokens) OVER (PARTITION BY source_key, epoch ORDER BY xxhash64(block, epoch), block) "
                    "- block_tokens")
    start = F.col("epoch") + F.coalesce(F.try_divide("before", "tokens"), F.lit(0.0))
    plan = drawn.withColumn("before", before).select(
        "source_key", "block", "weight", "epoch", start.alias("start"), "epochs",
        (F.col("block_tokens") / F.greatest("tokens", F.lit(1))).alias("span")).where(
        "start < epochs OR epoch + 1 <= epochs")
    draws = plan.groupBy("source_key", "block").agg(F.collect_list(F.struct(
        "epoch", "weight", "start", "span", "epochs")).alias("draws"))
    within = F.pmod(F.xxhash64("dice", "draw.epoch"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = (F.col("draw.start") + F.col("draw.span") * within) / F.greatest("draw.epochs", F.lit(1e-9))
    return rows.join(draws, ["source_key", "block"]).select(
        "kept", "dice", "n_tokens", F.explode("draws").alias("draw")).select(
        "kept.*", "draw.epoch", "n_tokens", "draw.weight", F.least(place, F.lit(1.0)).alias("position"))
