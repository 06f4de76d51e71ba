"""DuckDB reference SQL for the cleaning queries."""

from collections.abc import Sequence

from tablelens.queries.lender_sql import (
    APPLICANT_TYPES,
    CONTACT_STRING_COLUMNS,
    present,
    union,
)


def _standardize_phone_sql(value: str) -> str:
    parts = f"regexp_split_to_array({value}, '(?i),|ext')"
    number, extension = (
        rf"regexp_replace({parts}[{index}], '\P{{Nd}}', '', 'g')" for index in (1, 2)
    )
    return f"'+' || {number} || coalesce(' Ext ' || nullif({extension}, ''), '')"


def _standardize_email_sql(value: str) -> str:
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    address = f"regexp_replace({value}, '{whitespace}[Aa][Tt]{whitespace}', '@', 'g')"
    return f"{address} || if(regexp_full_match(split_part({address}, '@', 2), '[^.]+'), '.com', '')"


def _standardize_date_sql(value: str) -> str:
    time_pattern = r"([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(Z|[+-]\d\d:\d\d)?)?"
    formats_by_pattern = {
        rf"(\d{{4}}-\d\d?-\d\d?){time_pattern}": ["%Y-%m-%d"],
        r"(\d{4}/\d\d?/\d\d?)": ["%Y/%m/%d"],
        r"(\d\d?/\d\d?/\d{4})": ["%m/%d/%Y", "%d/%m/%Y"],
        r"(\d\d?-\d\d?-\d\d)": ["%m-%d-%y", "%d-%m-%y"],
        r"([A-Za-z]+ \d\d?, \d{4})": ["%B %d, %Y", "%b %d, %Y"],
        r"(\d\d? [A-Za-z]+ \d{4})": ["%d %B %Y", "%d %b %Y"],
        r"(\d{8})": ["%Y%m%d"],
    }
    parse_exprs = (
        f"try_strptime(nullif(regexp_extract({value}, '^ *{pattern} *$', 1), ''), {formats})"
        for pattern, formats in formats_by_pattern.items()
    )
    return f"strftime(coalesce({', '.join(parse_exprs)}), '%Y-%m-%d')"


def _format_predicates(value: str) -> dict[str, str]:
    digit = r"\p{Nd}"
    phone_pattern = (
        rf"{digit}[-. ]?\(?{digit}{{1,3}}\)?[-. ]?{digit}{{1,4}}[-. ]?{digit}"
    )
    email_pattern = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"
    return {
        "phone number format": f"regexp_matches({value}, '{phone_pattern}')",
        "email format": f"regexp_matches({value}, '{email_pattern}')",
        "date format": f"{_standardize_date_sql(value)} IS NOT NULL",
    }


def _apply_format_rules_sql(table: str, string_columns: Sequence[str]) -> str:
    standardizers = {
        "phone number format": _standardize_phone_sql,
        "email format": _standardize_email_sql,
        "date format": _standardize_date_sql,
    }

    def build_case_expr(name: str) -> str:
        when_clauses = (
            f"""WHEN EXISTS (FROM format_rules WHERE column_name = '{name}' AND format_label = '{label}')
                AND (SELECT bool_or({predicate}) FROM {table}) THEN {standardizers[label](name)}"""
            for label, predicate in _format_predicates(name).items()
        )
        return f"CASE {' '.join(when_clauses)} ELSE {name} END AS {name}"

    return f"SELECT * REPLACE ({', '.join(map(build_case_expr, string_columns))}) FROM {table}"


RESOLVE_VARIANT_RULES = """
WITH RECURSIVE walk AS (
    SELECT DISTINCT column_name, variant, variant AS value, NULL::BIGINT AS applied, 0 AS changes
    FROM variant_rules WHERE variant IS NOT NULL
    UNION ALL
    SELECT walk.column_name, walk.variant, target, rule_order, changes + (target <> value)::INT
    FROM walk JOIN variant_rules AS rules ON rules.column_name = walk.column_name AND rules.variant = value
    WHERE applied IS NULL OR rule_order > applied
    QUALIFY row_number() OVER (PARTITION BY walk.column_name, walk.variant ORDER BY rule_order) = 1
)
SELECT column_name, variant, arg_max(value, applied) AS final_value, max(changes) AS changes
FROM walk GROUP BY ALL
"""


def apply_variant_rules_sql(source_query: str, string_columns: Sequence[str]) -> str:
    """Build SQL that applies the variant rules to the given columns of ``source_query``."""
    replace_exprs = (
        f"coalesce({name}_rule.final_value, source.{name}) AS {name}"
        for name in string_columns
    )
    joins = (
        f"LEFT JOIN mapping {name}_rule ON {name}_rule.column_name = '{name}' AND {name}_rule.variant = source.{name}"
        for name in string_columns
    )
    return f"""
    WITH mapping AS MATERIALIZED ({RESOLVE_VARIANT_RULES})
    SELECT source.* REPLACE ({", ".join(replace_exprs)}) FROM ({source_query}) AS source {" ".join(joins)}
    """


def cleaned(source_query: str, string_columns: Sequence[str]) -> str:
    """Build SQL that deduplicates ``source_query``, then applies the format and variant rules."""
    formatted_query = f"WITH kept AS MATERIALIZED (SELECT DISTINCT * FROM ({source_query})) {_apply_format_rules_sql('kept', string_columns)}"
    return apply_variant_rules_sql(formatted_query, string_columns)


STANDARDIZED_CONTACT_COLUMNS = f"{_standardize_phone_sql('phone')} AS phone, {_standardize_email_sql('email')} AS email, {_standardize_date_sql('birth_date')} AS birth_date"

_FILL_DEFAULTS = {"bigint": "0", "double": "0", "string": "'0'", "boolean": "false"}
_DEDUPLICATE_CLAUSE = f"""
QUALIFY row_id = min(row_id) OVER (PARTITION BY {", ".join(map(present, list(APPLICANT_TYPES)[1:]))})
"""

FILL_MISSING = f"""
SELECT {", ".join(f"coalesce({present(name)}, {_FILL_DEFAULTS[data_type]}) AS {name}" for name, data_type in APPLICANT_TYPES.items())}
FROM applicants
"""
DROP_DUPLICATES = f"SELECT * FROM applicants {_DEDUPLICATE_CLAUSE}"
CLEAN_TABLE = f"SELECT * FROM ({FILL_MISSING}) {_DEDUPLICATE_CLAUSE}"

STANDARDIZE_PHONE = f"SELECT applicant_id, phone, {_standardize_phone_sql('phone')} AS standardized FROM contacts"
STANDARDIZE_EMAIL = f"SELECT applicant_id, email, {_standardize_email_sql('email')} AS standardized FROM contacts"
STANDARDIZE_DATE = f"SELECT applicant_id, birth_date, {_standardize_date_sql('birth_date')} AS standardized FROM contacts"
STANDARDIZE_COLUMNS = _apply_format_rules_sql("contacts", CONTACT_STRING_COLUMNS)

DETECT_FORMATS = union(
    f"SELECT '{name}' AS column_name, "
    + ", ".join(
        f"coalesce(bool_or({predicate}), false) AS looks_{label.split()[0]}"
        for label, predicate in _format_predicates(name).items()
    )
    + " FROM contacts"
    for name in CONTACT_STRING_COLUMNS
)

CANONICALIZE_VALUES = apply_variant_rules_sql(
    "SELECT row_id, company, occupation, owns_house FROM applicants",
    ["company", "occupation", "owns_house"],
)

CLEANING_JOB = cleaned("FROM contacts", CONTACT_STRING_COLUMNS)

_COLUMN_EFFECTS = union(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (raw.{name} IS DISTINCT FROM {name}) AS changed,
        count(*) FILTER (raw.{name} IS NOT NULL AND {name} IS NULL) AS lost,
        count(DISTINCT raw.{name}) AS distinct_before, count(DISTINCT {name}) AS distinct_after
    FROM compared
    """ for name in CONTACT_STRING_COLUMNS)
CLEANING_EFFECT_REPORT = f"""
WITH compared AS MATERIALIZED ({cleaned("SELECT *, contacts AS raw FROM contacts", CONTACT_STRING_COLUMNS)})
{_COLUMN_EFFECTS}
"""

CONTACTS_UPSERT = f"""
SELECT applicant_id, {STANDARDIZED_CONTACT_COLUMNS}, company, country, updated_at
FROM (
    FROM contacts QUALIFY row_number() OVER (
        PARTITION BY applicant_id
        ORDER BY updated_at DESC, phone DESC, email DESC, birth_date DESC, company DESC, country DESC
    ) = 1
)
"""
