"""Product features: extraction from model answers, the offline rule extractor and reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.features import (
    FEATURE_LABELS,
    FEATURE_NAMES,
    FEATURES,
    LIST_FEATURES,
    answer_fields,
    feature_from_answer,
    labelled_value,
    split_items,
)
from ..functions.jsonx import is_object, is_string, with_json
from ..functions.text import ascii_lower, holds_phrase

NO_DATA = "No data available"
NO_DOCUMENTS = "Upload docs"
# Features the preview table shows, in order; the minimum rate is left out.
PREVIEW_FEATURES = FEATURE_NAMES[:10]


def feature_table(responses: DataFrame) -> DataFrame:
    """The features table: one row per successful response, its answer parsed once.

    Each feature is read from the top-level key of the same name when the answer is one
    JSON object, otherwise all are NULL; the raw answer is kept as ``features``. The
    VARIANT parse decides validity; the values come from an all-string ``from_json``,
    which keeps numbers and nested objects as the answer wrote them.
    """
    ok = with_json(responses.where(F.col("error").isNull()), "response", "v").withColumn(
        "_fields", answer_fields(F.col("response"))
    )
    obj = is_object(F.col("v"))
    cols = [feature_from_answer(F.col("v"), F.col("_fields"), obj, name, is_list).alias(name) for name, is_list in FEATURES]
    return ok.select("path", "input", F.col("error").cast("string").alias("error"), *cols, F.col("response").alias("features"))


def rule_features(parsed: DataFrame) -> DataFrame:
    """Offline stand-in for the model: features read from labelled lines of each text.

    ``result`` is the JSON object of all eleven keys, NULL values written as null, the
    shape the hosted model returns.
    """
    lines = F.transform(F.split(F.col("text"), "\n", -1), lambda line: F.regexp_replace(line, r"(?U)^\s+|\s+$", ""))
    staged = parsed.select("path", lines.alias("lines"))
    cols = []
    for name, is_list in FEATURES:
        value = labelled_value(F.col("lines"), FEATURE_LABELS[name])
        cols.append((split_items(value) if is_list else value).alias(name))
    out = staged.select("path", *cols)
    return out.withColumn(
        "result", F.to_json(F.struct(*[F.col(n) for n in FEATURE_NAMES]), {"ignoreNullFields": "false"})
    )


def display_list(items: Column) -> Column:
    """Non-NULL, non-empty items joined with ', '; a NULL list shows the no-data text."""
    return F.when(items.isNull(), F.lit(NO_DATA)).otherwise(
        F.array_join(F.filter(items, lambda i: i.isNotNull() & (i != "")), ", ")
    )


def preview_rows(features: DataFrame) -> DataFrame:
    """Display strings for the preview: lists joined with ', ', NULL shown as ''."""
    list_names = set(LIST_FEATURES)
    cols = []
    for name in PREVIEW_FEATURES:
        c = F.col(name)
        text = F.array_join(c, ", ") if name in list_names else c
        cols.append(F.coalesce(text, F.lit("")).alias(name))
    return features.select("path", *cols)


def stage_preview(parsed: DataFrame, responses: DataFrame, features: DataFrame) -> DataFrame:
    """The first rows of each stage table by path (two, one and ten), as one row per field: ``stage, path, field, value``."""
    shown = [
        ("parsed", parsed.select("path", "text"), 2),
        ("responses", responses.select("path", "input", "response", "error"), 1),
        ("features", preview_rows(features), 10),
    ]
    stages = []
    for stage, rows, first in shown:
        fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in rows.columns[1:]))
        stages.append(rows.orderBy("path").limit(first).select(F.lit(stage).alias("stage"), "path", F.inline(fields)))
    return reduce(DataFrame.union, stages)


# A number in worded terms, such as 25,000 or 3.5 or 1.0E7.
NUMBER = r"[0-9]+(?:,[0-9]{3}(?![0-9]))*(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
TERM_TYPE = "decimal(18,4)"
# Pricing terms: the feature each is worded in, and which of its numbers it is.
TERMS = {
    "minimum_premium": ("minimum_premium", 1),
    "surrender_years": ("surrender_charge_schedule", 1),
    "surrender_charge": ("surrender_charge_percentage", 1),
    "guarantee_years": ("guarantee_period", 1),
    "minimum_rate": ("guaranteed_minimum_interest_rate", 1),
    "youngest_age": ("issue_ages", 1),
    "oldest_age": ("issue_ages", 2),
}


# An exponent that no term needs, with which a cast would write out the number digit by digit.
FAR_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{3,}$"


def as_number(found: Column) -> Column:
    """Text matched by ``NUMBER`` as a decimal; NULL when it is too large.

    A number with an exponent of over three digits is zero if the exponent is negative or all other digits are zero, else NULL.
    """
    nothing = found.rlike(r"^[0,.]*[eE]|[eE]-")
    plain = F.when(found.rlike(FAR_EXPONENT), F.when(nothing, "0")).otherwise(F.replace(found, F.lit(","), F.lit("")))
    return plain.try_cast(TERM_TYPE)


def pricing_terms(features: DataFrame) -> DataFrame:
    """Each product's worded terms as numbers with four decimals; NULL where a term has no number or too large a one.

    A surrender charge schedule of "None" is zero years.
    """

    def number(feature: str, position: int) -> Column:
        return as_number(F.try_element_at(F.regexp_extract_all(feature, F.lit(NUMBER), F.lit(0)), F.lit(position)))

    terms = {name: number(*where) for name, where in TERMS.items()}
    no_charge = F.lower("surrender_charge_schedule") == "none"
    terms["surrender_years"] = F.when(no_charge, F.lit(0).cast(TERM_TYPE)).otherwise(terms["surrender_years"])
    return features.select("path", *(value.alias(name) for name, value in terms.items()))


def source_checks(features: DataFrame) -> DataFrame:
    """Per product and feature: extracted items, and those of them that the brochure's text holds.

    Letter case of A-Z and the amount of white space don't matter, and equal items count once. An item
    that is a number is also found as an equal number written otherwise (``25000.0`` in ``$25,000``).
    A value that isn't found may have been made up by the model. Each text is compared where it is read,
    so nothing is shuffled.
    """

    def plain(c: Column) -> Column:
        return F.trim(F.regexp_replace(ascii_lower(c), r"[ \t\n\r]+", " "))

    def found(item: Column) -> Column:
        value = F.when(item.rlike(rf"^{NUMBER}\z"), as_number(item))
        return holds_phrase(F.col("text"), item) | F.coalesce(F.array_contains("numbers", value), F.lit(False))

    def items_of(name: str, is_list: bool) -> Column:
        items = F.transform(F.col(name) if is_list else F.array(name), plain)
        return F.struct(F.lit(name).alias("feature"), F.array_distinct(F.filter(items, lambda i: i != "")).alias("items"))

    texts = features.select("path", plain(F.col("input")).alias("text"), F.array(*(items_of(*f) for f in FEATURES)).alias("lists"))
    numbers = F.transform(F.regexp_extract_all("text", F.lit(NUMBER), F.lit(0)), as_number)
    held = texts.withColumn("numbers", numbers).select("path", "text", "numbers", F.inline("lists")).where(F.size("items") > 0)
    return held.select(
        "path", "feature", F.size("items").cast("long").alias("items"), F.size(F.filter("items", found)).cast("long").alias("found")
    )


def answer_outcomes(responses: DataFrame) -> DataFrame:
    """How the model step ended for each parsed document: ``path, outcome``.

    ``outcome`` is model_failed, no_answer, no_features or extracted.
    """
    failed = responses.where(F.col("error").isNotNull()).select("path", F.lit("model_failed").alias("outcome"))
    filled = reduce(or_, (F.col(n).isNotNull() for n in FEATURE_NAMES))
    outcome = F.when(F.col("features").isNull(), "no_answer").when(filled, "extracted").otherwise("no_features")
    return failed.union(feature_table(responses).select("path", outcome))


def option_lists(features: DataFrame) -> DataFrame:
    """The product card's option lists as display text."""
    return features.select(
        "path",
        display_list(F.col("withdrawal_options")).alias("withdrawal_display"),
        display_list(F.col("available_riders")).alias("riders_display"),
        display_list(F.col("issuing_company")).alias("issuers_display"),
    )


def spec_card(features: DataFrame) -> DataFrame:
    """The product card: one row from the product whose text sorts last.

    Ties go to the smallest path. The top-1 is a bounded ordered take; the global
    aggregate around it always yields exactly one row, so an empty table gives the
    'Upload docs' card.
    """
    cols = ["surrender_charge_schedule", "guarantee_period", "guaranteed_minimum_interest_rate"]
    top = features.orderBy(F.col("input").desc(), F.col("path").asc()).limit(1).select(*cols)
    one = top.agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in cols])

    def show(c: str) -> Column:
        return F.when(F.col("n") == 0, F.lit(NO_DOCUMENTS)).otherwise(F.coalesce(F.col(c), F.lit(NO_DATA)))

    def has(c: str) -> Column:
        return (F.col("n") > 0) & F.col(c).isNotNull()

    return one.select(
        show(cols[0]).alias("surrender_charge_period"),
        show(cols[1]).alias("initial_guarantee_period"),
        show(cols[2]).alias("guaranteed_minimum_interest_rate"),
        has(cols[0]).alias("surrender_has_data"),
        has(cols[1]).alias("guarantee_has_data"),
        has(cols[2]).alias("rate_has_data"),
    )


def coverage(features: DataFrame) -> DataFrame:
    """Per feature: rows, rows where it was extracted, and the share."""
    counts = features.agg(F.count(F.lit(1)).alias("rows"), *[F.count(n).alias(n) for n in FEATURE_NAMES])
    pairs = ", ".join(f"'{n}', `{n}`" for n in FEATURE_NAMES)
    long = counts.selectExpr("rows", f"stack({len(FEATURE_NAMES)}, {pairs}) as (feature, filled)")
    return long.select(
        "feature", "rows", F.col("filled").cast("long").alias("filled"),
        F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).otherwise(F.lit(0.0)).alias("share"),
    )


def list_value_counts(features: DataFrame) -> DataFrame:
    """Products per value of each list feature; a value repeated in one list counts once.

    Paths are unique in the features table, so after de-duplicating each list a row
    count equals the number of distinct products; map-side partial counts keep a very
    common value from gathering its rows in one task.
    """
    lists = F.array(*[F.struct(F.lit(name).alias("feature"), F.array_distinct(F.col(name)).alias("items")) for name in LIST_FEATURES])
    held = features.select(F.explode(lists).alias("list"))
    items = held.select("list.feature", F.explode("list.items").alias("value"))
    return (
        items.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def json_anomalies(responses: DataFrame) -> DataFrame:
    """Per successful response: JSON validity, code fence, missing, extra and text-list keys."""
    ok = with_json(responses.where(F.col("error").isNull()), "response", "v")
    v = F.col("v")
    valid = is_object(v)
    missing = sum(
        F.when(F.try_variant_get(v, f"$.{n}", "variant").isNull() | F.is_variant_null(F.try_variant_get(v, f"$.{n}", "variant")), 1).otherwise(0)
        for n in FEATURE_NAMES
    )
    keys = F.array_distinct(F.json_object_keys(F.col("response")))
    extra = F.size(F.filter(keys, lambda k: ~k.isin(*FEATURE_NAMES)))
    as_text = sum(F.when(is_string(F.try_variant_get(v, f"$.{n}", "variant")), 1).otherwise(0) for n in LIST_FEATURES)
    return ok.select(
        "path",
        valid.alias("valid_json"),
        F.coalesce(F.ltrim(F.regexp_replace(F.col("response"), r"(?U)^\s+", "")).startswith("```"), F.lit(False)).alias("fenced"),
        F.when(valid, missing).otherwise(F.lit(11)).cast("int").alias("missing_keys"),
        F.when(valid, extra).otherwise(F.lit(0)).cast("int").alias("extra_keys"),
        F.when(valid, as_text).otherwise(F.lit(0)).cast("int").alias("lists_as_text"),
    )


def duplicate_texts(parsed: DataFrame) -> DataFrame:
    """Documents whose parsed text another document has too: one row per path, with the text's SHA-256.

    Only the digest is shuffled, never the text, and a text shared by any number of documents is
    never one row. A document whose text repeats costs a second model call for the same answer.
    """
    keyed = parsed.select("path", F.sha2(F.col("text"), 256).alias("text_sha256"), F.length("text").alias("chars"))
    groups = keyed.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= 2)
    return keyed.join(groups, "text_sha256").select("text_sha256", "path", "documents", "chars")


def fill_by_endpoint_week(features: DataFrame, model_calls: DataFrame) -> DataFrame:
    """Per model endpoint, ISO week (UTC, Monday start) of the answering call and feature:
    documents, documents with the feature extracted, and the share.

    The answering call of a path is its latest document call, the one the features came from.
    """
    from ..functions.timex import utc_date

    latest = (
        model_calls.where((F.col("call_kind") == "document") & F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.max(F.struct("called_at", "call_id", "endpoint")).alias("c"))
        .select("path", F.col("c.endpoint").alias("endpoint"), utc_date(F.col("c.called_at")).alias("day"))
    )
    monday = F.date_sub(F.col("day"), (F.dayofweek(F.col("day")) + 5) % 7)
    rows = features.join(latest, "path").withColumn("week_start", monday)
    pairs = ", ".join(f"'{n}', `{n}` IS NOT NULL" for n in FEATURE_NAMES)
    long = rows.selectExpr("endpoint", "week_start", f"stack({len(FEATURE_NAMES)}, {pairs}) AS (feature, filled)")
    return long.groupBy("endpoint", "week_start", "feature").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("filled").alias("filled")
    ).withColumn("share", F.col("filled") / F.col("documents"))
