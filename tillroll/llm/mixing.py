"""Mixing document sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times.  The mean is
its source's repetition rate: the source's target share of the corpus over its
present share.  The draw inverts the distribution at a hash of the document,
so a lost task repeats exactly the same choice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """Cumulative Poisson probabilities as (first count, values).

    Counts further than 12 standard deviations from the mean have less than
    double precision's weight and are left out."""
    spread = 12 * math.sqrt(rate) + 20
    first = max(0, math.floor(rate - spread))
    total, steps = 0.0, []
    for k in range(first, math.ceil(rate + spread)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
        steps.append(total)
    return first, steps


def poisson_count(rate: float, uniform: Column) -> Column:
    """The Poisson quantile of a uniform number between 0 and 1."""
    first, steps = poisson_steps(rate)
    passed = F.filter(F.array(*map(F.lit, steps)), lambda step: step <= uniform)
    return F.lit(first) + F.size(passed)


def repetition_rates(documents: DataFrame, weights: dict[str, float], rest: float, growth: float) -> dict[str | None, float]:
    """Mean number of copies for each weighted source, and for all others under None.

    Sizes are characters of text.  Weights of sources that have no text are
    shared out among those that have."""
    listed = F.when(F.col("source").isin(*weights), F.col("source")) if weights else F.lit(None).cast("string")
    sizes = {
        r["listed"]: r["size"]
        for r in documents.groupBy(listed.alias("listed")).agg(F.sum(F.length("text")).alias("size")).collect()
        if r["size"]
    }
    targets = {s: w for s, w in {**weights, None: rest}.items() if sizes.get(s) and w > 0}
    whole = growth * sum(sizes.values())
    return {s: w / sum(targets.values()) * whole / sizes[s] for s, w in targets.items()}


def mix_sources(
    documents: DataFrame, weights: dict[str, float], rest: float = 0.0, growth: float = 1.0, seed: int = 0
) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights.

    ``weights`` gives a weight per source, ``rest`` the weight that all other
    sources and rows without a source share in their present proportions.
    ``growth`` is the size of the result over that of the input.  The result
    has the input's columns, in a globally random order that depends only on
    ``seed``.  Rows without text follow their source's rate."""
    if any(w < 0 for w in (*weights.values(), rest)):
        raise ValueError("weights can't be negative")
    rates = repetition_rates(documents, weights, rest, growth)
    # 53 random bits, moved to the middle of their step so that 0 and 1 don't occur.
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    copies = poisson_count(rates.get(None, 0.0), uniform)
    for source in weights:
        copies = F.when(F.col("source") == source, poisson_count(rates.get(source, 0.0), uniform)).otherwise(copies)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    repeated = documents.select(row.alias("row"), F.explode(F.sequence(F.lit(0), copies)).alias("copy")).where("copy > 0")
    order = F.xxhash64("row.doc_id", "row.text", "copy", F.lit(seed + 1))
    return repeated.withColumn("place", order).repartition("place").sortWithinPartitions("place").select("row.*")
