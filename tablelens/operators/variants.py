"""Canonicalize variant spellings using an ordered rule table ``(rule_order, column_name, target, variant)``.

Rules apply sequentially, so they chain: a-to-b followed by b-to-c maps a to c. Instead of one
pass over the data per rule, the chains are flattened once and the data is joined to the result.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import column, string_columns
from tablelens.operators.joins import with_join_hint, fits_broadcast
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently, ship_package

RULE_SCHEMA = "rule_order long, column_name string, target string, variant string"
RULES_PER_BLOCK = 200_000

_MAPPING_SCHEMA = (
    "block long, column_name string, variant string, final_value string, changes long"
)


def variant_rules(
    spark: SparkSession, spellings: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Build a rule table from a ``{column: {target: [variant, ...]}}`` mapping, preserving its order."""
    rules = [
        (name, target, variant)
        for name, targets in spellings.items()
        for target, variants in targets.items()
        for variant in variants
    ]
    return create_local_table(
        spark, [(order, *rule) for order, rule in enumerate(rules)], RULE_SCHEMA
    )


def resolve_variant_rules(
    rules: DataFrame, rules_per_block: int = RULES_PER_BLOCK
) -> DataFrame:
    """Return the ``final_value`` and number of ``changes`` for each column and variant after applying all rules.

    Each task flattens one block of consecutive rules. Adjacent blocks are then composed pairwise by joins,
    halving the block count each round, so there is no limit on the number of rules or the chain length.
    """
    ship_package(rules.sparkSession)
    rules = rules.filter(F.isnotnull("variant"))
    num_blocks = rules.count() // rules_per_block + 1
    mappings = (
        rules.repartitionByRange(num_blocks, "rule_order")
        .sortWithinPartitions(F.desc("rule_order"))
        .select(
            F.spark_partition_id().alias("block"), "column_name", "variant", "target"
        )
        .mapInArrow(_flatten_block, _MAPPING_SCHEMA)
    )
    for _ in range((num_blocks - 1).bit_length()):
        mappings = _compose_adjacent_blocks(materialize(mappings))
    return mappings.select(
        "column_name", "variant", "final_value", F.col("changes").cast("int")
    )


def _flatten_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flatten one block's rule chains. Rules arrive in reverse order, so each rule's target is already resolved."""
    resolved = {}
    for batch in batches:
        for block, name, variant, target in zip(*batch.to_pydict().values()):
            final_value, changes = resolved.get((block, name, target), (target, 0))
            resolved[block, name, variant] = final_value, changes + (variant != target)
    if resolved:
        columns = [
            pa.array(values)
            for values in zip(*(key + result for key, result in resolved.items()))
        ]
        yield pa.record_batch(
            columns, ["block", "column_name", "variant", "final_value", "changes"]
        )


def _compose_adjacent_blocks(mappings: DataFrame) -> DataFrame:
    """Compose the mapping of each even-numbered block with that of the following odd-numbered block."""
    earlier, later = (
        mappings.filter(F.col("block") % 2 == parity).withColumn(
            "block", F.shiftright("block", 1)
        )
        for parity in (0, 1)
    )
    later_lookup = later.toDF(
        "block", "column_name", "final_value", "onward_value", "onward_changes"
    )
    composed = earlier.join(
        later_lookup, ["block", "column_name", "final_value"], "left"
    ).select(
        *("block", "column_name", "variant"),
        F.coalesce("onward_value", "final_value").alias("final_value"),
        (F.col("changes") + F.zeroifnull("onward_changes")).alias("changes"),
    )
    return composed.union(
        later.join(earlier, ["block", "column_name", "variant"], "left_anti")
    )


@dataclass(frozen=True)
class VariantMapping:
    """Resolved variant rules, materialized and checked for broadcast size once for reuse across tables."""

    mapping: DataFrame
    columns: frozenset[str]
    small: bool

    @classmethod
    def resolve(cls, rules: DataFrame, column_names: Sequence[str]) -> Self:
        """Flatten the rules for the given columns; rules for other columns are ignored."""
        resolved = resolve_variant_rules(
            rules.filter(F.col("column_name").isin(list(column_names)))
        )
        mapping = materialize(
            resolved.filter(F.col("variant") != F.col("final_value")).drop("changes")
        )
        actions = [
            mapping.agg(F.collect_set("column_name")).first,
            lambda: fits_broadcast(mapping),
        ]
        [columns], is_broadcastable = run_concurrently(rules.sparkSession, actions)
        return cls(mapping, frozenset(columns), is_broadcastable)

    def apply(self, table: DataFrame) -> DataFrame:
        """Replace values that exactly match a variant. Supports streaming DataFrames."""
        for name in (name for name in string_columns(table) if name in self.columns):
            lookup = self.mapping.filter(F.col("column_name") == name).select(
                F.col("variant").alias("_variant"),
                F.col("final_value").alias("_final_value"),
            )
            table = (
                table.join(
                    with_join_hint(lookup, self.small),
                    column(name) == F.col("_variant"),
                    "left",
                )
                .withColumn(name, F.coalesce("_final_value", column(name)))
                .drop("_variant", "_final_value")
            )
        return table


def canonicalize_values(table: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the variant rules to the string columns that they reference."""
    return VariantMapping.resolve(rules, string_columns(table)).apply(table)
