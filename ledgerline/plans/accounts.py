"""Mapping jobs over account-holder records.

Each job reads ``account_holders`` and applies rules with :mod:`ledgerline.operators.mapping`, which
renders the whole rule set as one projection: a narrow, shuffle-free stage that scales linearly with
the table.  The ``*_SQL`` constants state each job's result in DuckDB SQL over the same tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.mapping import MappingProcessor, apply_mappings, run_processors
from ledgerline.session import fresh_output_dir, use_utc
from ledgerline.sources.tables import read_table


def holders(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "account_holders")


def _single(spark: SparkSession, root: str, rule: dict, sources: list[str]) -> DataFrame:
    return apply_mappings(holders(spark, root), [rule]).select("holder_id", *sources, "result")


# ---------------------------------------------------------------- single transforms


def fn_lower(spark: SparkSession, root: str) -> DataFrame:
    """E-mail lower-cased."""
    return _single(spark, root, {"from": "email", "transform": "toLowerCase", "to": "result"}, ["email"])


FN_LOWER_SQL = "SELECT holder_id, email, lower(email) AS result FROM account_holders"


def fn_upper(spark: SparkSession, root: str) -> DataFrame:
    """Last name upper-cased."""
    return _single(spark, root, {"from": "lastName", "transform": "toUpperCase", "to": "result"}, ["lastName"])


FN_UPPER_SQL = "SELECT holder_id, lastName, upper(lastName) AS result FROM account_holders"


def fn_trim(spark: SparkSession, root: str) -> DataFrame:
    """First name without leading and trailing ASCII white space."""
    return _single(spark, root, {"from": "firstName", "transform": "trim", "to": "result"}, ["firstName"])


FN_TRIM_SQL = (
    "SELECT holder_id, firstName, trim(firstName, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    " AS result FROM account_holders"
)


def fn_remove_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Phone with every ASCII white-space character removed."""
    return _single(spark, root, {"from": "phone", "transform": "removeSpaces", "to": "result"}, ["phone"])


FN_REMOVE_SPACES_SQL = (
    "SELECT holder_id, phone, regexp_replace(phone, '[ \\t\\n\\r\\f\\v]', '', 'g') AS result FROM account_holders"
)


def fn_substring(spark: SparkSession, root: str) -> DataFrame:
    """First five characters of the last name (0-based start 0, length 5)."""
    return _single(spark, root, {"from": "lastName", "transform": "substring:0:5", "to": "result"}, ["lastName"])


FN_SUBSTRING_SQL = "SELECT holder_id, lastName, substring(lastName, 1, 5) AS result FROM account_holders"


def fn_replace(spark: SparkSession, root: str) -> DataFrame:
    """Every space in the description replaced by an underscore, literally."""
    return _single(spark, root, {"from": "description", "transform": "replace: :_", "to": "result"}, ["description"])


FN_REPLACE_SQL = "SELECT holder_id, description, replace(description, ' ', '_') AS result FROM account_holders"


def fn_concat(spark: SparkSession, root: str) -> DataFrame:
    """First and last name joined by one space, nulls skipped, never null."""
    rule = {"transform": "concat:firstName:lastName: ", "to": "result"}
    return apply_mappings(holders(spark, root), [rule]).select("holder_id", "firstName", "lastName", "result")


FN_CONCAT_SQL = "SELECT holder_id, firstName, lastName, concat_ws(' ', firstName, lastName) AS result FROM account_holders"


def fn_multiply(spark: SparkSession, root: str) -> DataFrame:
    """Price times 1.13 as a double."""
    return _single(spark, root, {"from": "price", "transform": "multiply:1.13", "to": "result"}, ["price"])


FN_MULTIPLY_SQL = "SELECT holder_id, price, price * 1.13::DOUBLE AS result FROM account_holders"


def fn_divide(spark: SparkSession, root: str) -> DataFrame:
    """Balance divided by 2.0."""
    return _single(spark, root, {"from": "balance", "transform": "divide:2", "to": "result"}, ["balance"])


FN_DIVIDE_SQL = "SELECT holder_id, balance, balance / 2.0::DOUBLE AS result FROM account_holders"


def fn_add(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment plus 10.0, an int source becoming double."""
    return _single(spark, root, {"from": "adjustment", "transform": "add:10", "to": "result"}, ["adjustment"])


FN_ADD_SQL = "SELECT holder_id, adjustment, adjustment::DOUBLE + 10.0::DOUBLE AS result FROM account_holders"


def fn_subtract(spark: SparkSession, root: str) -> DataFrame:
    """Price minus 5.0."""
    return _single(spark, root, {"from": "price", "transform": "subtract:5", "to": "result"}, ["price"])


FN_SUBTRACT_SQL = "SELECT holder_id, price, price - 5.0::DOUBLE AS result FROM account_holders"


def fn_round(spark: SparkSession, root: str) -> DataFrame:
    """Balance rounded half away from zero to two places, on its printed decimal value."""
    return _single(spark, root, {"from": "balance", "transform": "round:2", "to": "result"}, ["balance"])


FN_ROUND_SQL = (
    "SELECT holder_id, balance, round(balance::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS result FROM account_holders"
)


def fn_abs(spark: SparkSession, root: str) -> DataFrame:
    """Absolute adjustment, still int."""
    return _single(spark, root, {"from": "adjustment", "transform": "abs", "to": "result"}, ["adjustment"])


FN_ABS_SQL = "SELECT holder_id, adjustment, abs(adjustment) AS result FROM account_holders"


def fn_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """First non-null of mobile, home and work, else NO_PHONE."""
    rule = {"from": "mobile", "transform": "coalesce:home:work:NO_PHONE", "to": "result"}
    return _single(spark, root, rule, ["mobile", "home", "work"])


FN_COALESCE_SQL = "SELECT holder_id, mobile, home, work, coalesce(mobile, home, work, 'NO_PHONE') AS result FROM account_holders"


def fn_when_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls replaced by a default of the column's own type."""
    rules = [
        {"from": "preferredName", "transform": "whenNull:DEFAULT", "to": "result_name"},
        {"from": "price", "transform": "whenNull:0", "to": "result_price"},
    ]
    return apply_mappings(holders(spark, root), rules).select(
        "holder_id", "preferredName", "price", "result_name", "result_price"
    )


FN_WHEN_NULL_SQL = (
    "SELECT holder_id, preferredName, price, coalesce(preferredName, 'DEFAULT') AS result_name,"
    " coalesce(price, 0.0::DOUBLE) AS result_price FROM account_holders"
)


def fn_date_format(spark: SparkSession, root: str) -> DataFrame:
    """Order date and event time formatted with documented patterns (English names, UTC)."""
    rules = [
        {"from": "orderDate", "transform": "dateFormat:MM/dd/yyyy", "to": "result_date"},
        {"from": "orderDate", "transform": "dateFormat:EEEE, MMMM dd, yyyy", "to": "result_long"},
        {"from": "eventTime", "transform": "dateFormat:HH:mm:ss", "to": "result_time"},
    ]
    return apply_mappings(holders(spark, root), rules).select(
        "holder_id", "orderDate", "eventTime", "result_date", "result_long", "result_time"
    )


FN_DATE_FORMAT_SQL = (
    "SELECT holder_id, orderDate, eventTime, strftime(orderDate, '%m/%d/%Y') AS result_date,"
    " strftime(orderDate, '%A, %B %d, %Y') AS result_long, strftime(eventTime, '%H:%M:%S') AS result_time"
    " FROM account_holders"
)


def parse_dates(texts: DataFrame) -> DataFrame:
    """Parse ``d_text`` (dd/MM/yyyy) into ``result_date`` and ``t_text`` (UTC) into ``result_ts``."""
    rules = [
        {"from": "d_text", "transform": "toDate:dd/MM/yyyy", "to": "result_date"},
        {"from": "t_text", "transform": "toTimestamp:yyyy-MM-dd HH:mm:ss", "to": "result_ts"},
    ]
    return apply_mappings(texts, rules)


# ---------------------------------------------------------------- rule-set behaviour


def map_direct(spark: SparkSession, root: str) -> DataFrame:
    """firstName copied to name, type and nulls kept."""
    out = apply_mappings(holders(spark, root), [{"from": "firstName", "to": "name"}])
    return out.select("holder_id", "firstName", "name")


MAP_DIRECT_SQL = "SELECT holder_id, firstName, firstName AS name FROM account_holders"


def map_constant(spark: SparkSession, root: str) -> DataFrame:
    """Six typed constants on every row."""
    rules = [
        {"value": "ACTIVE", "to": "status"},
        {"value": "2025", "type": "INT", "to": "year"},
        {"value": "99.99", "type": "double", "to": "score"},
        {"value": "true", "type": "Boolean", "to": "verified"},
        {"value": "1234567890", "type": "long", "to": "serial"},
        {"value": "0.5", "type": "float", "to": "ratio"},
    ]
    out = apply_mappings(holders(spark, root), rules)
    return out.select("holder_id", "status", "year", "score", "verified", "serial", "ratio")


MAP_CONSTANT_SQL = (
    "SELECT holder_id, 'ACTIVE' AS status, 2025::INTEGER AS year, 99.99::DOUBLE AS score, true AS verified,"
    " 1234567890::BIGINT AS serial, 0.5::FLOAT AS ratio FROM account_holders"
)


def map_transform(spark: SparkSession, root: str) -> DataFrame:
    """Four named transforms, names in any case."""
    rules = [
        {"from": "email", "transform": "TOLOWERCASE", "to": "email_lc"},
        {"from": "lastName", "transform": "toUpperCase", "to": "last_uc"},
        {"from": "balance", "transform": "round:2", "to": "balance_2"},
        {"from": "adjustment", "transform": "ABS", "to": "adjustment_abs"},
    ]
    out = apply_mappings(holders(spark, root), rules)
    return out.select("holder_id", "email_lc", "last_uc", "balance_2", "adjustment_abs")


MAP_TRANSFORM_SQL = (
    "SELECT holder_id, lower(email) AS email_lc, upper(lastName) AS last_uc,"
    " round(balance::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS balance_2, abs(adjustment) AS adjustment_abs"
    " FROM account_holders"
)


def map_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One source to a flat and two nested targets."""
    rule = {"from": "firstName", "to": ["displayName", "profile.name", "profile.names.given"]}
    return apply_mappings(holders(spark, root), [rule]).select("holder_id", "displayName", "profile")


MAP_FANOUT_SQL = (
    "SELECT holder_id, firstName AS displayName,"
    " struct_pack(name := firstName, names := struct_pack(given := firstName)) AS profile FROM account_holders"
)


def map_nested_build(spark: SparkSession, root: str) -> DataFrame:
    """email written to contact.primary.address, creating the struct chain."""
    rule = {"from": "email", "to": "contact.primary.address"}
    return apply_mappings(holders(spark, root), [rule]).select("holder_id", "contact")


MAP_NESTED_BUILD_SQL = (
    "SELECT holder_id, struct_pack(\"primary\" := struct_pack(address := email)) AS contact FROM account_holders"
)


def map_nested_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A leaf added to and a leaf replaced inside the existing ``user`` struct."""
    rules = [{"from": "firstName", "to": "user.name"}, {"from": "preferredName", "to": "user.tier"}]
    return apply_mappings(holders(spark, root), rules).select("holder_id", "user")


MAP_NESTED_UPSERT_SQL = (
    "SELECT holder_id, struct_pack(age := \"user\".age, tier := preferredName, name := firstName) AS \"user\""
    " FROM account_holders"
)


def map_nested_wins(spark: SparkSession, root: str) -> DataFrame:
    """A nested target beats a scalar write to its prefix."""
    rules = [
        {"from": "lastName", "to": "who.name"},
        {"from": "firstName", "to": "who"},
        {"from": "email", "to": "who.mail.addr"},
    ]
    return apply_mappings(holders(spark, root), rules).select("holder_id", "who")


MAP_NESTED_WINS_SQL = (
    "SELECT holder_id, struct_pack(name := lastName, mail := struct_pack(addr := email)) AS who FROM account_holders"
)


def map_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """The last write to a repeated target wins."""
    rules = [
        {"from": "firstName", "to": "label"},
        {"from": "lastName", "to": "label"},
        {"from": "email", "to": "contact.id"},
        {"from": "phone", "to": "contact.id"},
    ]
    return apply_mappings(holders(spark, root), rules).select("holder_id", "label", "contact")


MAP_LAST_WINS_SQL = "SELECT holder_id, lastName AS label, struct_pack(id := phone) AS contact FROM account_holders"


def map_skip_missing(spark: SparkSession, root: str) -> DataFrame:
    """Lenient mode: rules with a missing source or bad keys are skipped with one warning."""
    rules = [
        {"from": "nickName", "to": "alias"},
        {"from": "firstName", "value": "X", "to": "both"},
        {"from": "firstName", "to": "name"},
        {"from": "middleName", "to": "name2"},
    ]
    return apply_mappings(holders(spark, root), rules).select("holder_id", "name")


MAP_SKIP_MISSING_SQL = "SELECT holder_id, firstName AS name FROM account_holders"


def map_strict_chain(spark: SparkSession, root: str) -> DataFrame:
    """Strict mode: each rule may read what an earlier one made."""
    rules = [
        {"from": "email", "transform": "toLowerCase", "to": "email_norm"},
        {"from": "email_norm", "transform": "trim", "to": "email_key"},
        {"from": "price", "transform": "multiply:2", "to": "price2"},
        {"from": "price2", "transform": "add:1", "to": "price3"},
    ]
    return apply_mappings(holders(spark, root), rules, strict=True).select("holder_id", "email_key", "price3")


MAP_STRICT_CHAIN_SQL = (
    "SELECT holder_id, trim(lower(email), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS email_key,"
    " price * 2.0 + 1.0 AS price3 FROM account_holders"
)

CONTACT_CLEANER = {
    "type": "mapping",
    "id": "contact-cleaner",
    "mappings": [
        {"from": "email", "transform": "toLowerCase", "to": "email"},
        {"from": "phone", "transform": "removeSpaces", "to": "phone"},
    ],
}

CONTACT_BUILDER = {
    "type": "mapping",
    "mappings": [
        {"transform": "concat:firstName:lastName: ", "to": "fullName"},
        {"from": "email", "to": "contact.email"},
    ],
}


def processor_chain(spark: SparkSession, root: str) -> DataFrame:
    """Two named stages in sequence; the second sees the first's output."""
    stages = [MappingProcessor(CONTACT_CLEANER), MappingProcessor(CONTACT_BUILDER)]
    out = run_processors(holders(spark, root), stages)
    return out.select("holder_id", "email", "phone", "fullName", "contact")


PROCESSOR_CHAIN_SQL = (
    "SELECT holder_id, lower(email) AS email, regexp_replace(phone, '[ \\t\\n\\r\\f\\v]', '', 'g') AS phone,"
    " concat_ws(' ', firstName, lastName) AS fullName, struct_pack(email := lower(email)) AS contact"
    " FROM account_holders"
)

# The customer rule set: names into a struct, three constants, cleaned contact details, two price
# figures, a full name and a short summary.
CUSTOMER_RULES = [
    {"from": "firstName", "to": "name.first"},
    {"from": "lastName", "to": "name.last"},
    {"value": "ACTIVE", "type": "string", "to": "status"},
    {"value": "2025", "type": "int", "to": "year"},
    {"value": "true", "type": "boolean", "to": "verified"},
    {"from": "email", "transform": "toLowerCase", "to": "contact.email"},
    {"from": "phone", "transform": "removeSpaces", "to": "contact.phone"},
    {"from": "price", "transform": "multiply:1.13", "to": "priceWithTax"},
    {"from": "price", "transform": "round:2", "to": "priceRounded"},
    {"transform": "concat:firstName:lastName: ", "to": "fullName"},
    {"from": "description", "transform": "substring:0:100", "to": "summary"},
]

HOLDER_RECORD_COLUMNS = [
    "holder_id", "name", "status", "year", "verified", "contact",
    "priceWithTax", "priceRounded", "fullName", "summary",
]


def map_holder_records(df: DataFrame) -> DataFrame:
    """Apply the customer rule set; one projection, no shuffle."""
    return apply_mappings(df, CUSTOMER_RULES).select(*HOLDER_RECORD_COLUMNS)


def holder_record_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Write a nested customer record for every account holder as Parquet and read the records back."""
    out = fresh_output_dir(spark, "holder_records")
    map_holder_records(holders(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


HOLDER_RECORD_MAPPING_SQL = (
    "SELECT holder_id, struct_pack(first := firstName, last := lastName) AS name, 'ACTIVE' AS status,"
    " 2025::INTEGER AS year, true AS verified,"
    " struct_pack(email := lower(email), phone := regexp_replace(phone, '[ \\t\\n\\r\\f\\v]', '', 'g')) AS contact,"
    " price * 1.13::DOUBLE AS priceWithTax, round(price::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS priceRounded,"
    " concat_ws(' ', firstName, lastName) AS fullName, substring(description, 1, 100) AS summary"
    " FROM account_holders"
)
