"""Weighted mixing of data sources using Poisson resampling.

A source's *rate* is the expected number of copies per document needed to reach its target share. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document.
The same rule downsamples large sources and upsamples small ones, with no coordination between rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column, is_finite, let
from tablelens.llm.arrays import count_at_most, running_sums
from tablelens.llm.documents import (
    unused_column_names,
    stored_size_bytes,
    disambiguate_duplicates,
    deterministic_uniform,
)
from tablelens.operators.joins import with_join_hint
from tablelens.sources.tables import create_local_table
from tablelens.workspace import PARTITIONS_SETTING, materialize

# Copies are generated in batches of this size. If documents need several batches, those are repartitioned first.
COPIES_PER_BATCH = 1024

Weights = Mapping[object, float] | DataFrame


def temperature_weights(
    documents: DataFrame,
    temperature: float,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return ``(source, weight)``, with weight ``size ** (1 / temperature)``. Values above 1 upweight small sources."""
    return _source_sizes(documents, source, size).select(
        "source", F.pow("size", 1 / temperature).alias("weight")
    )


def repetition_rates(
    documents: DataFrame,
    weights: Weights,
    budget: float | None = None,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return ``(source, size, share, rate)`` for each source included in the mix.

    ``weights`` is a mapping or a ``(source, weight)`` DataFrame. Weights need not be normalized, and are summed for
    duplicate sources. Sources with no weight or no documents are excluded, and the others share ``budget``, which
    defaults to the input size. ``size`` gives the size of a row, in bytes by default. A null source is treated as a
    regular source.
    """
    sizes = materialize(_source_sizes(documents, source, size))
    if isinstance(weights, Mapping):
        schema = (
            f"source {sizes.schema['source'].dataType.simpleString()}, weight double"
        )
        weights = create_local_table(documents.sparkSession, weights.items(), schema)
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
        )
    )
    weight = F.col("weight")
    is_included = (F.col("weight") > 0) & (F.col("size") > 0)
    total_size, total_weight, has_invalid_weight = sources.agg(
        F.sum("size"),
        F.sum(F.when(is_included, weight)),
        F.bool_or((weight < 0) | ~is_finite(weight)),
    ).first()
    if has_invalid_weight or (budget is not None and not 0 < budget < float("inf")):
        raise ValueError(
            "weights must be finite and not negative, and a budget finite and positive"
        )
    share = weight / F.lit(total_weight).cast("double")
    rate = share * float(budget or total_size or 0) / F.col("size")
    return sources.filter(is_included).select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float | None = None,
    source: str = "source",
    size: Column | None = None,
    seed: int = 42,
    shuffle: bool = True,
) -> DataFrame:
    """Resample rows to the target weights, adding a zero-based ``copy`` index and the output sort key ``shuffle_key``.

    See ``repetition_rates`` for the arguments. Target shares are met in expectation. Sampling and ordering are
    determined by ``seed``, ``doc_id`` and the text, including nulls. Duplicate rows are numbered and sampled
    independently. The result is unaffected by input partitioning or task retries, and documents are never partitioned
    by source. Texts are never truncated, and empty input returns no rows. Set ``shuffle=False`` to skip the ordering
    if the next step shuffles anyway.
    """
    rates = materialize(
        _with_copy_count_cdf(repetition_rates(documents, weights, budget, source, size))
    )
    num_partitions = int(documents.sparkSession.conf.get(PARTITIONS_SETTING))
    dist_col, hash_col, count_col, batch_col, copy_col = unused_column_names(
        documents, 5
    )
    num_copies = F.col(dist_col)["fewest"] + let(
        deterministic_uniform(hash_col),
        lambda u: count_at_most(F.col(dist_col)["cdf"], u),
    )
    distributions = with_join_hint(rates).select(F.struct("*").alias(dist_col))
    hashed = documents.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
    duplicate_hashes = materialize(
        hashed.groupBy(hash_col).count().filter(F.col("count") > 1).select(hash_col)
    )
    batches = (
        disambiguate_duplicates(hashed, hash_col, duplicate_hashes)
        .join(distributions, column(source).eqNullSafe(F.col(dist_col)["source"]))
        .withColumn(count_col, num_copies)
        .filter(F.col(count_col) > 0)
        .withColumn(
            batch_col,
            F.explode(
                F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_BATCH))
            ),
        )
        .drop(dist_col)
    )
    if not rates.filter(F.col("rate") > COPIES_PER_BATCH).isEmpty():
        batches = batches.repartition(num_partitions, hash_col, batch_col)
    copy_indices = F.sequence(
        batch_col, F.least(F.col(batch_col) + COPIES_PER_BATCH, F.col(count_col)) - 1
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 32) * num_partitions, 31
    ).cast("int")
    mixed = (
        batches.withColumn(copy_col, F.explode(copy_indices))
        .withColumns(
            {
                "copy": F.col(copy_col),
                "shuffle_key": F.shiftrightunsigned(F.xxhash64(hash_col, copy_col), 1),
            }
        )
        .drop(hash_col, count_col, batch_col, copy_col)
    )
    return (
        mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            "shuffle_key"
        )
        if shuffle
        else mixed
    )


def _source_sizes(documents: DataFrame, source: str, size: Column | None) -> DataFrame:
    row_sizes = documents.select(
        column(source).alias("source"),
        (stored_size_bytes() if size is None else size).alias("size"),
    )
    return row_sizes.groupBy("source").agg(F.sum("size").alias("size"))


def _with_copy_count_cdf(rates: DataFrame) -> DataFrame:
    """Add the minimum copy count ``fewest`` and ``cdf``, the Poisson CDF at ``fewest``, ``fewest`` + 1, and so on.

    The truncated tails are less probable than a 53-bit uniform draw can resolve. Probabilities are accumulated from
    the logarithms of successive ratios, because exp(-rate) underflows to 0 for rates above 745.
    """
    rate, min_count = F.col("rate"), F.col("fewest")
    half_width = 9 * F.sqrt(rate) + 15
    counts = F.sequence(min_count, F.ceil(rate + half_width))
    log_ratios = F.transform(
        counts,
        lambda count: F.when(count > min_count, F.log(rate / count)).otherwise(0.0),
    )
    unnormalized_pmf = F.transform(
        let(log_ratios, running_sums), lambda log_prob: F.exp(log_prob)
    )
    cdf = let(
        let(unnormalized_pmf, running_sums),
        lambda sums: F.transform(sums, lambda x: x / F.element_at(sums, -1)),
    )
    return rates.withColumn(
        "fewest", F.greatest(F.floor(rate - half_width), F.lit(0))
    ).withColumn("cdf", cdf)
