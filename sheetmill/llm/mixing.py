"""Mix sources to target weights by Poisson resampling.

A source of size s with target share w in a mixture of size T is sampled at rate w * T / s. Each document's
copy count is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash
of the document. Draws do not depend on partitioning or on each other, so task retries produce the same
rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.columns import nest_row, let, prefix_sums, text_or_empty, unnest_row
from sheetmill.operators.relational import broadcast_if_small, alias_columns
from sheetmill.scratch import stage

# Counts more than cutoff * (standard deviation + 1) from the mean have probability below 2**-53.
_POISSON_TAIL_CUTOFF = 12
_COPIES_PER_CHUNK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, and shuffle the documents globally.

    See :func:`repetition_rates` for the targets. Preserves the input columns and adds ``copy`` (zero-based) and
    ``shuffle_key``, overwriting existing columns with those names. The output is sorted by ``shuffle_key``.

    A null source is treated as a separate source. Documents with a null id or null or empty text are sampled
    normally. Rows with the same id and text get the same number of copies. Empty input returns no rows.
    """
    rates = repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    cdf_lookup = broadcast_if_small(
        stage(_with_poisson_cdf(rates)),
        8 * F.size("cumulative") + F.length("source_key"),
    )

    hashed_docs = nest_row(
        docs, source_key=_source_key(), draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    chunks = _explode_copy_chunks(
        hashed_docs.join(cdf_lookup, "source_key").withColumn("copies", n_copies)
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_CHUNK, F.col("copies")) - 1
    )
    sampled = chunks.withColumn("copy", F.explode(copy_indices)).withColumn(
        "shuffle_key", F.xxhash64("draw", "copy")
    )
    return unnest_row(
        sampled.orderBy("shuffle_key"),
        copy=F.col("copy"),
        shuffle_key=F.col("shuffle_key"),
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``size``, target ``share`` and ``rate`` (mean copies per document).

    Document size defaults to text length in characters; pass ``size`` to override it. The mixture is ``epochs``
    times the corpus size. Shares are proportional to ``weights`` (0 for unlisted sources), or to
    size ** (1 / temperature) if no weights are given. A source of size 0 gets a share of 0 and is
    sampled at rate ``epochs`` unless its weight is 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    doc_size = F.greatest(F.length(text_or_empty()) if size is None else size, F.lit(0))
    sizes = stage(
        docs.select("source", doc_size.alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )

    source_size = F.col("size")
    target_weight = (
        F.pow(source_size, 1 / temperature)
        if weights is None
        else _source_weight(weights)
    )
    weight = F.when(source_size > 0, target_weight).otherwise(0.0)
    total_size, total_weight = sizes.agg(F.sum(source_size), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    zero_size_rate = (
        F.lit(float(epochs)) if weights is None else F.signum(target_weight) * epochs
    )
    rate = F.when(
        source_size > 0, share * (epochs * float(total_size or 0)) / source_size
    ).otherwise(zero_size_rate)
    return sizes.select("source", "size", *alias_columns(share=share, rate=rate))


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    keys = ["" if source is None else f":{source}" for source in weights]
    weight_map = F.map_from_arrays(
        F.lit(keys).cast("array<string>"), F.lit([*map(float, weights.values())])
    )
    return F.coalesce(F.try_element_at(weight_map, _source_key()), F.lit(0.0))


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF, starting at the minimum copy count ``fewest``.

    Probabilities are computed relative to that of ``fewest`` and then normalized, since exp(-rate) can underflow.
    """
    rate = F.col("rate")
    half_width = _POISSON_TAIL_CUTOFF * (F.sqrt(rate) + 1)
    min_copies = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_copies + 1, F.ceil(rate + half_width)), lambda k: F.log(rate / k)
    )
    relative_pmf = F.transform(
        prefix_sums(F.array_prepend(log_ratios, 0.0)), lambda log_prob: F.exp(log_prob)
    )
    cdf = let(
        prefix_sums(relative_pmf),
        lambda sums: F.transform(sums, lambda s: s / F.element_at(sums, -1)),
    )
    return rates.filter(rate > 0).select(
        *alias_columns(source_key=_source_key(), fewest=min_copies, cumulative=cdf)
    )


def _explode_copy_chunks(docs_with_counts: DataFrame) -> DataFrame:
    """Explode each document into one row per chunk of copies, with the starting copy index in ``first``.

    A few documents from a tiny source can dominate the mixture, so their chunks are repartitioned to avoid skew.
    """
    chunk_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK)),
    )
    chunks = docs_with_counts.select(
        "row", "draw", "copies", "fewest", F.explode(chunk_starts).alias("first")
    )
    is_skewed = F.col("fewest") > _COPIES_PER_CHUNK
    n_partitions = docs_with_counts.sparkSession.sparkContext.defaultParallelism
    return chunks.filter(~is_skewed).unionByName(
        chunks.filter(is_skewed).repartition(n_partitions, "draw", "first")
    )
