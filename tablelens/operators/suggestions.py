"""Suggest cleaning rules from a table's values, for manual review.

Spellings are never compared pairwise. Each generates a few *signatures* (blocking keys), such as its
single-character deletions, and is linked only to the most frequent spelling that shares one.
"""

import json
import unicodedata

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelens.functions.columns import column, let, string_columns
from tablelens.functions.formats import FORMATS
from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.ordering import top_row_per_group, top_n_per_group
from tablelens.operators.profile import unpivot
from tablelens.operators.routing import extract_arguments
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize

# A column is assigned a format if at least this fraction of its non-blank cells match it.
MIN_FORMAT_MATCH_RATIO = 0.6
# A name is treated as a variant of another only if the other is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 3
# Shorter names are treated as codes, where a one-letter difference is not a typo.
MIN_NAME_LENGTH = 4
ABBREVIATION_LENGTHS = (3, 4, 5)
# Legal suffixes, ignored when matching because they don't distinguish companies.
LEGAL_FORMS = (
    "ag",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
)

SUGGESTION_SCHEMA = (
    "kind string, column_name string, format_label string, target string, variant string, "
    "evidence string, affected_rows long"
)
SYNONYM_INSTRUCTIONS = """\
Each message is a JSON object with a table's "column_name" and one "value" from that column. If the thing it names \
has a more usual name, reply with a JSON object of the "column_name" and that name as "target"; else with {}."""
# Number of most frequent values included in the prompt when a model infers a column's format.
MAX_PROMPT_VALUES = 20
FORMAT_INSTRUCTIONS = f"""\
Each message is a JSON object with a table's "column_name" and the most frequent "values" in that column. If they \
should be rewritten in one of {json.dumps(list(FORMATS))}, reply with a JSON object with that as "format_label"; \
else with {{}}."""

_ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
]


def suggest_rules(
    table: DataFrame,
    model: Loader[ChatModel] | None = None,
    format_model: Loader[ChatModel] | None = None,
) -> DataFrame:
    """Return one row per suggested rule, of ``kind`` "format" or "variant", with the number of affected rows.

    Columns already in their standard format get no rule. No target is itself a variant, so any
    subset of the suggestions can be applied in any order.

    If given, ``model`` is prompted for synonyms that spelling alone can't detect, once per value that is not
    already a variant. ``format_model`` is prompted once per column in which too few cells match any format, and
    its choice is validated against all cells. Invalid suggestions are returned with ``kind`` "refused" and the
    reason in ``evidence``.
    """
    value_counts = materialize(
        unpivot(table, {name: column(name) for name in string_columns(table)})
        .filter(F.trim("value") != "")
        .groupBy("column_name", F.col("value").cast("string").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    format_stats = _evaluate_formats(value_counts).collect()
    formats = {}
    for stats in sorted(format_stats, key=lambda stats: (-stats.share, stats.label)):
        if stats.share >= MIN_FORMAT_MATCH_RATIO:
            formats.setdefault(stats.column_name, stats)
    rejected = []
    if format_model:
        accepted, rejected = _suggest_formats_with_model(
            value_counts.filter(~F.col("column_name").isin(*formats)),
            format_stats,
            format_model,
        )
        formats |= accepted
    format_rules = rejected + [
        (
            "format",
            name,
            stats.label,
            None,
            None,
            f"{stats.share:.0%} of the cells fit",
            stats.changed,
        )
        for name, stats in formats.items()
        if stats.changed
    ]
    names = value_counts.filter(~F.col("column_name").isin(*formats))
    format_suggestions = create_local_table(
        table.sparkSession, format_rules, SUGGESTION_SCHEMA
    )
    variants = (
        _with_synonyms(materialize(_suggest_variants(names)), names, model)
        if model
        else _suggest_variants(names)
    )
    return format_suggestions.unionByName(variants, allowMissingColumns=True)


def as_rule_tables(suggestions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert accepted suggestions into the format and variant rule tables used for cleaning."""
    formats = suggestions.filter(F.col("kind") == "format").select(
        "column_name", "format_label"
    )
    hash_order = F.xxhash64("column_name", "variant").alias("rule_order")
    return formats, suggestions.filter(F.col("kind") == "variant").select(
        hash_order, "column_name", "target", "variant"
    )


def _evaluate_formats(value_counts: DataFrame) -> DataFrame:
    """Compute the match ratio (``share``) and number of cells to rewrite (``changed``) per column and format."""
    value, row_count = F.col("value"), F.col("rows")
    stack_args = []
    for label, format_spec in FORMATS.items():
        stack_args += [
            F.lit(label),
            F.when(format_spec.fits(value), value != format_spec.standardize(value)),
        ]
    return (
        value_counts.select(
            "column_name",
            "rows",
            F.stack(F.lit(len(FORMATS)), *stack_args).alias("label", "changes"),
        )
        .groupBy("column_name", "label")
        .agg(
            (
                F.sum(F.when(F.isnotnull("changes"), row_count).otherwise(0))
                / F.sum(row_count)
            ).alias("share"),
            F.sum(F.when(F.col("changes"), row_count)).alias("changed"),
        )
    )


def _suggest_formats_with_model(
    value_counts: DataFrame, format_stats: list[Row], model: Loader[ChatModel]
) -> tuple[dict[str, Row], list[tuple]]:
    """Return the stats of the model's chosen formats, keyed by column, and a "refused" row per invalid choice."""
    top_values = top_n_per_group(
        value_counts,
        ["column_name"],
        [F.desc("rows"), "value"],
        MAX_PROMPT_VALUES,
        "place",
    )
    prompt_values = F.sort_array(F.collect_list(F.struct("place", "value")))[
        "value"
    ].alias("values")
    prompts = top_values.groupBy("column_name").agg(
        F.to_json(F.struct("column_name", prompt_values)).alias("prompt")
    )
    error_expr = F.when(~F.col("format_label").isin(*FORMATS), "unknown format")
    replies = extract_arguments(
        prompts,
        len(format_stats),
        FORMAT_INSTRUCTIONS,
        model,
        "format_label string",
        error_expr,
    )

    stats_by_key = {(stats.column_name, stats.label): stats for stats in format_stats}
    accepted = {}
    rejected = []
    for name, label, error in replies.dropna(
        "all", subset=["format_label", "error"]
    ).collect():
        if error or not stats_by_key[name, label].share:
            rejected.append(
                ("refused", name, label, None, None, error or "no cell fits", None)
            )
        else:
            accepted[name] = stats_by_key[name, label]
    return accepted, rejected


def _suggest_variants(value_counts: DataFrame) -> DataFrame:
    name_key = ["column_name", "name"]
    spellings = value_counts.withColumn("name", _normalize_name(F.col("value"))).filter(
        F.col("name") != ""
    )
    # Break frequency ties in favour of short, mixed-case spellings, which are most likely to be canonical.
    is_single_case = (F.col("value") == F.upper("value")) | (
        F.col("value") == F.lower("value")
    )
    canonical = F.min(
        F.struct(-F.col("rows"), is_single_case, F.length("value"), "value")
    )["value"]
    names = materialize(
        spellings.groupBy(name_key).agg(
            F.sum("rows").alias("weight"), canonical.alias("usual")
        )
    )
    return (
        spellings.join(names, name_key)
        .join(_link_to_canonical_names(names), name_key, "left")
        .select(
            F.lit("variant").alias("kind"),
            "column_name",
            F.coalesce("parent", "usual").alias("target"),
            F.col("value").alias("variant"),
            F.coalesce("evidence", F.lit("case, punctuation or legal form")).alias(
                "evidence"
            ),
            F.col("rows").alias("affected_rows"),
        )
        .filter(F.col("target") != F.col("variant"))
    )


def _with_synonyms(
    variants: DataFrame, value_counts: DataFrame, model: Loader[ChatModel]
) -> DataFrame:
    variant_key = ["column_name", "variant"]
    canonical_values = value_counts.toDF(*variant_key, "affected_rows").join(
        variants, variant_key, "left_anti"
    )
    prompt = F.to_json(F.struct("column_name", F.col("variant").alias("value")))
    prompts = canonical_values.withColumn("prompt", prompt).withColumnRenamed(
        "column_name", "asked_about"
    )
    is_wrong_column = F.isnotnull("target") & ~F.col("column_name").eqNullSafe(
        F.col("asked_about")
    )
    error_expr = F.when(is_wrong_column, "the proposal is for another column")
    schema = "column_name string, target string"
    replies = extract_arguments(
        prompts, value_counts.count(), SYNONYM_INSTRUCTIONS, model, schema, error_expr
    )

    candidates = replies.filter(
        F.isnotnull("error") | (F.col("target") != F.col("variant"))
    )
    all_variants = variants.select(variant_key).union(
        candidates.filter(F.isnull("error")).select(variant_key)
    )
    invalid_targets = all_variants.toDF("column_name", "target").withColumn(
        "chain", F.lit("the target is a variant itself")
    )
    error = F.coalesce("error", "chain")
    synonyms = candidates.join(
        invalid_targets, ["column_name", "target"], "left"
    ).withColumns(
        {
            "kind": F.nvl2(error, F.lit("refused"), F.lit("variant")),
            "evidence": F.nvl(error, F.lit("synonym")),
        }
    )
    synonyms = materialize(synonyms.select(variants.columns))
    target_mapping = (
        synonyms.filter(F.col("kind") == "variant")
        .select(*variant_key, "target")
        .toDF("column_name", "target", "new")
    )
    remapped = variants.join(
        target_mapping, ["column_name", "target"], "left"
    ).withColumn("target", F.coalesce("new", "target"))
    return synonyms.unionByName(remapped.drop("new"))


def _normalize_name(value: Column) -> Column:
    """Lowercase a name and strip accents, punctuation and legal suffixes. Values with digits keep their punctuation."""
    unaccented = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    folded = F.regexp_replace(
        F.lower(F.translate(value, "".join(_ACCENTED_LETTERS), unaccented)),
        r"[\x{300}-\x{36F}]",
        "",
    )
    separators = F.when(value.rlike(r"\p{N}"), r"(?U)\s+").otherwise(
        r"""(?U)(?:[\s.,;:'"()_/]|(?<=\w)-(?=\w))+"""
    )
    words = F.trim(F.regexp_replace(folded, separators, F.lit(" ")))
    return F.regexp_replace(words, rf"(?: (?:{'|'.join(LEGAL_FORMS)}))+\z", "")


def _link_to_canonical_names(names: DataFrame) -> DataFrame:
    """For each name that seems to stand for a much more frequent one: that ``parent``, and the ``evidence``."""
    name = F.col("name")
    length = F.length("name")
    words = F.split("name", " ")
    positions = F.sequence(F.lit(1), length + 1)
    deletions = F.transform(
        positions, lambda pos: _hash_signature(F.overlay(name, F.lit(""), pos, 1))
    )
    typos = F.when(length >= MIN_NAME_LENGTH, deletions)
    suffixes = F.transform(
        words,
        lambda _, i: _hash_signature(
            F.array_join(F.slice(words, i + 2, F.size(words)), " ")
        ),
    )
    initials = F.when(
        F.size(words) > 1, F.regexp_replace(name, r"(?:of|and|the|&) |(\S)\S* ?", "$1")
    )
    prefixes = [
        F.when(length > size + 1, F.left(name, F.lit(size)))
        for size in ABBREVIATION_LENGTHS
    ]
    is_abbreviated = F.col("usual").rlike(r"\A(?:\p{Lu}+|\p{L}+\.)\z")

    # Exclude names containing digits: a one-digit difference is a different number, not a typo.
    names = names.filter(~name.rlike(r"\p{N}")).withColumn(
        "name_id", F.xxhash64("column_name", "name")
    )
    full_name = F.array(_hash_signature(name))
    abbreviations = F.array(*map(_hash_signature, [initials, *prefixes]))
    index_keys = _generate_signatures(
        names, typos, whole_names=full_name, abbreviations=abbreviations
    )
    probe_keys = _generate_signatures(
        names,
        typos,
        whole_names=suffixes,
        abbreviations=F.when(is_abbreviated, full_name),
    )

    join_keys = ["evidence", "signature"]
    parents = index_keys.groupBy(join_keys).agg(
        F.max(F.struct("weight", "name_id")).alias("parent")
    )
    links = probe_keys.join(parents, join_keys).filter(
        F.col("parent.weight") >= MIN_FREQUENCY_RATIO * F.col("weight")
    )
    best_links = top_row_per_group(links, ["name_id"], [F.desc("parent"), "evidence"])
    links = materialize(
        best_links.select(
            "name_id", F.col("parent.name_id").alias("parent_id"), "evidence"
        )
    )
    return (
        links.join(
            links.select(F.col("name_id").alias("parent_id")), "parent_id", "left_anti"
        )
        .join(names.select("name_id", "column_name", "name"), "name_id")
        .join(
            names.select(
                F.col("name_id").alias("parent_id"), F.col("usual").alias("parent")
            ),
            "parent_id",
        )
        .select("column_name", "name", "parent", "evidence")
    )


def _hash_signature(text: Column) -> Column:
    """Hash a signature so that the total size of a name's signatures is linear in its length, not quadratic."""
    return let(
        text, lambda value: F.when(value != "", F.xxhash64("column_name", value))
    )


def _generate_signatures(
    names: DataFrame, typos: Column, whole_names: Column, abbreviations: Column
) -> DataFrame:
    """Return one row per name and signature, labelled with the match type in ``evidence``."""
    by_evidence = {
        "one letter": typos,
        "leading words": whole_names,
        "abbreviation": abbreviations,
    }
    stack_args = [
        arg
        for evidence, signatures in by_evidence.items()
        for arg in (F.lit(evidence), signatures)
    ]
    return (
        names.select(
            "name_id",
            "weight",
            F.stack(F.lit(len(by_evidence)), *stack_args).alias(
                "evidence", "signature"
            ),
        )
        .withColumn("signature", F.explode(F.array_distinct("signature")))
        .dropna(subset="signature")
    )
