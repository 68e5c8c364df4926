"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share of the text over
its present share. A document's number of copies is drawn from the Poisson
distribution with that mean by inverting it at a number hashed from the
document's id, so the same input always gives the same mixture. Copies are
then dealt out and ordered by hash, which shuffles them globally.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatlake.sources.storage import cut_lineage

SEED = 17
# Without given weights, a source's target weight is its size to this power: 1 keeps sizes, 0 makes them equal.
FLATTENING = 0.5
# Rates of sources are sent to every task up to this size; beyond it, documents are shuffled to them.
BROADCAST_BYTES = 16 << 20


def poisson_inverse(rate: float, uniform: np.ndarray) -> np.ndarray:
    """Smallest counts whose cumulative Poisson probability reaches ``uniform``."""
    if rate <= 0:
        return np.zeros(len(uniform), dtype=np.int64)
    spread = 12 * math.sqrt(rate) + 30
    counts = np.arange(max(0, int(rate - spread)), int(rate + spread) + 1)
    log_factorial = math.lgamma(counts[0] + 1) + np.r_[0.0, np.cumsum(np.log(counts[1:]))]
    reached = np.cumsum(np.exp(counts * math.log(rate) - rate - log_factorial))
    return counts[np.minimum(np.searchsorted(reached, uniform), len(counts) - 1)]


@F.arrow_udf(LongType())
def _copies(rate: pa.Array, uniform: pa.Array) -> pa.Array:
    rates, numbers = rate.to_numpy(zero_copy_only=False), uniform.to_numpy(zero_copy_only=False)
    drawn = np.zeros(len(rates), dtype=np.int64)
    for value in np.unique(rates):
        drawn[rates == value] = poisson_inverse(float(value), numbers[rates == value])
    return pa.array(drawn)


# Spark may copy a deterministic function into the filters that use its result, which would draw everything twice.
_copies = _copies.asNondeterministic()


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", flattening: float = FLATTENING, seed: int = SEED,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target share of the text.

    ``weights`` gives the target weight of sources by name (others: 0);
    without it, the weight is the source's size to the power ``flattening``.
    The expected size of the mixture is that of the input. Returns
    ``document`` (the input row as a struct), ``rate``, ``copy`` (from 1) and
    ``shuffle_key``, dealt out at random and ordered by that key within each
    partition. Rows without id are drawn by their text. A null source is a source of its own (never in ``weights``),
    null or empty texts count as one byte, and rows that repeat an id get
    equally many copies. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("document"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("text_hash"),
        F.greatest(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1)).alias("size"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        sizes = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, "source"), F.lit(0.0)))
    sizes = cut_lineage(sizes)
    total = sizes.agg(F.sum("size"), F.sum("weight"), F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 32)).first()
    per_weight = (total[0] or 0.0) / total[1] if total[1] else 0.0
    rates = sizes.select(F.col("source").alias("rated"), (F.col("weight") * per_weight / F.col("size")).alias("rate"))
    rates = rates.hint("broadcast" if (total[2] or 0) <= BROADCAST_BYTES else "merge")

    uniform = (F.shiftrightunsigned(F.xxhash64("id", "text_hash", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    counted = rows.join(rates, F.col("source").eqNullSafe(F.col("rated"))).withColumn("copies", _copies("rate", uniform))
    copies = counted.where("copies > 0").select(
        "document", "id", "text_hash", "rate", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    )
    return (
        copies.select("document", "rate", "copy", F.xxhash64("id", "text_hash", "copy", F.lit(seed + 1)).alias("shuffle_key"))
        .repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    )
