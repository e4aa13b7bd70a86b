"""The eleven product features and the expressions that read them from JSON or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .jsonx import one_value


# The features, in table order, with whether each is a list of strings.
FEATURES = (
    ("issuing_company", True),
    ("minimum_premium", False),
    ("withdrawal_options", True),
    ("interest_crediting", False),
    ("surrender_charge_schedule", False),
    ("surrender_charge_percentage", False),
    ("death_benefit", False),
    ("available_riders", True),
    ("issue_ages", False),
    ("guarantee_period", False),
    ("guaranteed_minimum_interest_rate", False),
)
FEATURE_NAMES = tuple(name for name, _ in FEATURES)
LIST_FEATURES = tuple(name for name, is_list in FEATURES if is_list)

# Brochure line labels that carry each feature, in table order.
FEATURE_LABELS = {
    "issuing_company": "Issuing company",
    "minimum_premium": "Minimum premium",
    "withdrawal_options": "Withdrawal options",
    "interest_crediting": "Interest crediting",
    "surrender_charge_schedule": "Surrender charge schedule",
    "surrender_charge_percentage": "Surrender charge percentage",
    "death_benefit": "Death benefit",
    "available_riders": "Available riders",
    "issue_ages": "Issue ages",
    "guarantee_period": "Guarantee period",
    "guaranteed_minimum_interest_rate": "Guaranteed minimum interest rate",
}

# Separator of list items inside one brochure line.
LIST_ITEM_SEPARATOR = ";"


# All eleven keys read as text in one parse: strings as is, other values as the
# answer's own compact JSON text (numbers as written after parsing, keys in order).
ANSWER_SCHEMA = "struct<" + ", ".join(f"`{name}`: string" for name in FEATURE_NAMES) + ">"


def answer_fields(response: Column) -> Column:
    """The answer's top-level feature keys as a struct of strings (one parse per answer)."""
    return F.from_json(response, ANSWER_SCHEMA)


def feature_from_answer(answer: Column, fields: Column, is_obj: Column, name: str, is_list: bool) -> Column:
    """Feature ``name`` from the parsed answer; NULL unless the answer is one JSON object.

    A list feature takes a JSON array whose items are all strings or null, or a JSON string that holds
    one; anything else gives NULL. Numbers are compact JSON text (``1.50`` gives ``1.5``, ``2000.0`` stays), long
    ones with all their digits.
    """
    text = fields[name]
    if is_list:
        value = F.when(F.schema_of_variant(one_value(text)).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.from_json(text, "array<string>"))
    else:
        exact = F.try_variant_get(answer, f"$.{name}", "variant")
        digits = exact.cast("string")
        same = F.coalesce(text.try_cast("decimal(38,18)") == digits.try_cast("decimal(38,18)"), F.lit(False))
        value = F.when(F.schema_of_variant(exact).startswith("DECIMAL") & ~same, digits).otherwise(text)
    return F.when(is_obj, value)


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def labelled_value(lines: Column, label: str) -> Column:
    """Trimmed rest of the first line starting with ``label:`` (any letter case); NULL if empty or absent."""
    pattern = "(?i)^" + label.replace(" ", r"\ ") + ":"
    hit = F.try_element_at(F.filter(lines, lambda line: line.rlike(pattern)), F.lit(1))
    value = strip_ws(F.regexp_replace(hit, pattern, ""))
    return F.when(value != "", value)


def split_items(value: Column) -> Column:
    """List items of a labelled value: split at ';', trimmed, empty items dropped."""
    items = F.transform(F.split(value, LIST_ITEM_SEPARATOR, -1), strip_ws)
    return F.when(value.isNotNull(), F.filter(items, lambda i: i != ""))
