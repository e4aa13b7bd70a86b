"""Scenarios and products side by side: where a scenario stands on the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import TERM_TYPE

#: The terms that scenarios and products share: the scenario's column, the product's, and whether buyers want more of it.
SHARED_TERMS = {
    "shorter_surrender": ("surrender_period", "surrender_years", False),
    "longer_guarantee": ("guarantee_period", "guarantee_years", True),
    "higher_rate": ("min_interest_rate", "minimum_rate", True),
}


def comparable_products(terms: DataFrame) -> DataFrame:
    """The products whose surrender years, guarantee years and minimum rate are all known."""
    return terms.dropna(subset=[product for _, product, _ in SHARED_TERMS.values()])


def market_position(scenarios: DataFrame, terms: DataFrame) -> DataFrame:
    """How many products (``terms``) are better for buyers than each scenario.

    Returns ``owner_id, scenario_num, products``, per shared term the products that are better in it, and
    ``better_products``, those that are equal or better in all terms and better in one. No scenario meets products one
    by one: products are counted per distinct terms, and the counts are summed up along the values that scenarios have.
    The two terms in years have few values, so sums are kept for each pair of them; along the rate they are a running sum.
    """
    names = list(SHARED_TERMS)
    counts = comparable_products(terms).groupBy(*(F.col(p).alias(n) for n, (_, p, _) in SHARED_TERMS.items())).agg(F.count("*").alias("held"))
    asked = scenarios.select("owner_id", "scenario_num", *(F.col(s).cast(TERM_TYPE).alias(n) for n, (s, _, _) in SHARED_TERMS.items()))
    points = asked.select(names).distinct()

    def spread(rows: DataFrame, name: str, equal: bool) -> DataFrame:
        """Each count once per value of scenarios than which its own is better, or equal; summed up."""
        more, others = SHARED_TERMS[name][2], [c for c in rows.columns if c not in (name, "held")]
        beaten = F.filter("values", lambda v: (F.col(name) > v if more else F.col(name) < v) | (F.lit(equal) & (F.col(name) == v)))
        valued = rows.withColumn("values", points.agg(F.collect_set(name)).scalar())
        return valued.select(*others, F.explode(beaten).alias(name), "held").groupBy(*others, name).agg(F.sum("held").alias("held"))

    found = asked
    for name in names:
        one = counts.groupBy(name).agg(F.sum("held").alias("held"))
        found = found.join(spread(one, name, False).withColumnRenamed("held", f"{name}_count"), name, "left")

    summed = counts
    *years, rate = names
    for name in years:
        summed = spread(summed, name, True)
    line = Window.partitionBy(years).orderBy(F.desc(rate)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = summed.withColumn("asked", F.lit(False)).unionByName(points.withColumn("held", F.lit(0).cast("bigint")).withColumn("asked", F.lit(True)))
    as_good = steps.withColumn("as_good", F.sum("held").over(line)).where("asked").select(*names, "as_good")
    found = found.join(as_good, names, "left").join(counts.withColumnRenamed("held", "equal"), names, "left")

    none = F.lit(0).cast("bigint")
    products = F.coalesce(counts.agg(F.sum("held")).scalar(), none)
    return found.select(
        "owner_id", "scenario_num", products.alias("products"), *(F.coalesce(f"{n}_count", none).alias(n) for n in names),
        (F.coalesce("as_good", none) - F.coalesce("equal", none)).alias("better_products"),
    )
