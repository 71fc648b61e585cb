"""Sources mixed to target weights by temperature, as whole passes plus part of a permutation.

Each source's share of all tokens is raised to an exponent between 0 (all alike) and 1 (as
they are) and normalised.  The exponent is the largest that meets a target: at least some
entropy, or at most some number of passes over the smallest source.  The token budget is
the least that holds every source in full, so mixing repeats documents and drops none.

A source's quota is met by whole passes and the beginning of one more permutation.  The
order of a permutation is that of a hash of doc_id, so where it ends is one number a
source: found in blocks of the hash first, then among the documents of one block.

The mixture is dealt into blocks of a token budget.  Every source runs through its copies at
an even pace from the first block to the last, so each block holds the sources in their
weights, and is a permutation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, stored

#: Halvings of the exponent's range settled by one pass over the sources, and passes.
HALVINGS, PASSES = 5, 6
BLOCK_BITS = 16
#: White-space separated words in one block of the mixture.
BLOCK_TOKENS = 1 << 20


def _order() -> Column:
    return F.xxhash64(F.lit("mixing"), "doc_id")


def token_count() -> Column:
    """White-space separated words of a text; none in a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")


def mixing_exponent(shares: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> float:
    """The largest exponent in [0, 1] at which the weights of ``shares`` (share) meet the target.

    ``entropy`` is in nats.  A target that even equal weights miss gives 0.
    """
    low, high = 0.0, 1.0

    def met(exponent: float) -> Column:
        power, log = F.pow("share", F.lit(exponent)), F.ln("share")
        if max_passes is not None:
            return F.pow(F.max("share") / F.min("share"), F.lit(1 - exponent)) <= max_passes
        return F.ln(F.sum(power)) - exponent * F.sum(power * log) / F.sum(power) >= entropy

    def settled(found: list[bool]) -> int:
        """How many steps up from ``low`` the boundary lies."""
        return next((i for i, x in enumerate(found) if x == (max_passes is not None)), len(found))

    steps = 1 << HALVINGS
    for _ in range(PASSES):
        grid = [low + (high - low) * i / steps for i in range(1, steps + 1)]
        row = shares.agg(*(F.coalesce(met(x), F.lit(True)).alias(f"at{i}") for i, x in enumerate(grid))).first()
        below = settled(list(row))
        if below == len(grid):
            return high
        low, high = low + (high - low) * below / steps, grid[below]
    return high if max_passes is not None else low


def mixing_plan(docs: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> DataFrame:
    """(source, n_tokens, weight, passes, last, turns): what each source contributes.

    Its documents are taken ``passes`` times, and once more those whose place in the
    permutation is at most ``last`` (null: none): ``turns`` passes in all.  A null source counts as a source; one
    without tokens is taken once and has weight 0.
    """
    rows = stored(docs.select("source", _order().alias("place"), token_count().alias("n_tokens")), "mixing-tokens")
    totals = stored(rows.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens")), "mixing-totals")
    everything = totals.agg(F.sum("n_tokens")).first()[0] or 1
    shares = totals.where("n_tokens > 0").select((F.col("n_tokens") / everything).alias("share"))
    exponent = mixing_exponent(shares, entropy, max_passes)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    share = F.col("n_tokens") / everything
    quota = F.round(F.pow(F.lit(largest) / share, F.lit(1 - exponent)) * F.col("n_tokens")).cast("bigint")
    filled = F.col("n_tokens") > 0
    plan = totals.select(
        "source", "n_tokens", F.when(filled, F.pow(share, F.lit(exponent)) / norm).otherwise(0.0).alias("weight"),
        F.when(filled, F.floor(quota / F.col("n_tokens"))).otherwise(1).cast("int").alias("passes"),
        F.when(filled, quota % F.col("n_tokens")).otherwise(0).alias("rest"))
    plan = stored(plan, "mixing-quotas")

    def reached(part: DataFrame, order: str) -> DataFrame:
        """Running totals of each source in the permutation's order."""
        so_far = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return part.groupBy("source", order).agg(F.sum("n_tokens").alias("own")).withColumn("total", F.sum("own").over(so_far))

    block = F.shiftright("place", 64 - BLOCK_BITS).alias("block")
    rest = plan.select(F.col("source").alias("s"), "rest")
    blocks = reached(rows.select("source", block, "n_tokens"), "block").join(rest, F.col("source").eqNullSafe(F.col("s")))
    cut = blocks.where("total > rest AND total - own <= rest").groupBy("s", "rest").agg(
        F.min_by("block", "total").alias("cut"), F.min(F.col("total") - F.col("own")).alias("before"))
    inside = rows.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", 64 - BLOCK_BITS) == F.col("cut")))
    whole = cut.select("s", F.try_subtract(F.shiftleft(F.col("cut"), 64 - BLOCK_BITS), F.lit(1)).alias("end"))
    partly = reached(inside.select("source", "place", "n_tokens"), "place").join(
        cut, F.col("source").eqNullSafe(F.col("s"))).where("before + total <= rest").groupBy("s").agg(F.max("place").alias("end"))
    ends = whole.unionByName(partly).groupBy("s").agg(F.max("end").alias("last"))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "n_tokens", "weight", "passes", F.when(F.col("rest") > 0, F.col("last")).alias("last"),
        (F.col("passes") + F.coalesce(F.try_divide("rest", "n_tokens"), F.lit(0.0))).alias("turns"))


def _copies(docs: DataFrame, entropy: float | None, max_passes: float | None, block_tokens: int) -> DataFrame:
    """(document, pass, block, place), with all columns of ``docs`` in ``document``."""
    plan = stored(mixing_plan(docs, entropy, max_passes), "mixing-plan")
    tokens = plan.agg(F.sum(F.col("turns") * F.col("n_tokens"))).first()[0] or 0
    blocks = max(1, round(tokens / block_tokens))
    copies = plan["passes"] + F.coalesce((_order() <= plan["last"]).cast("int"), F.lit(0))
    dealt = docs.join(plan, docs["source"].eqNullSafe(plan["source"])).select(
        F.struct(*(docs[c] for c in docs.columns)).alias("document"), plan["turns"],
        (_order() / 2.0**64 + 0.5).alias("along"), F.explode(F.sequence(F.lit(1), copies)).alias("pass"))
    reached = (F.col("pass") - 1 + F.col("along")) / F.col("turns")
    return dealt.select("document", "pass", F.least(F.floor(reached * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
                        F.xxhash64("pass", "document.doc_id").alias("place"))


def mixed(docs: DataFrame, entropy: float | None = None, max_passes: float | None = None,
          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` with each row as often as its source's quota asks, and where each copy goes.

    ``pass`` counts a document's copies.  ``block`` is the part of the mixture, of about
    ``block_tokens``, that the copy belongs to, and ``place`` sorts a block's copies into its
    permutation.  Documents are placed by doc_id: rows that share one (or have none) go
    together.  Columns of ``docs`` with these three names are replaced.
    """
    copies = _copies(docs, entropy, max_passes, block_tokens)
    own = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("pass", "block", "place")]
    return copies.select(*own, "pass", "block", "place")


def repeated(docs: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> DataFrame:
    """``docs`` with each row as often as its source's quota asks, and no other column."""
    return _copies(docs, entropy, max_passes, BLOCK_TOKENS).select("document.*")


def document_mixture(spark: SparkSession, folder: str, max_passes: float = 2.0) -> DataFrame:
    """Every document as often as the mixture takes it, no source more than twice: doc_id, source, pass, block, place."""
    return mixed(documents(spark, folder).select("doc_id", "source", "text"), max_passes=max_passes).drop("text")
