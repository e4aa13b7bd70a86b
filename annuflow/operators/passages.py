"""Brochure passages that answer a question best, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..llm.membership import split_by_key

#: How soon repeats of a word stop counting, and how much longer passages are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """A text's words in lower case: the longest runs of letters and decimal digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def best_passages(asked: DataFrame, passages: DataFrame, places: int = 3) -> DataFrame:
    """The passages of a product's brochure that match a question about it best.

    ``asked`` has ``conv_id, turn, product, path, text``, ``passages`` has ``path, idx, content`` for all brochures, as rare words
    are those that few passages of any brochure hold. Returns ``conv_id, turn, product, place, path, idx, score, passage``;
    scores equal to six decimals go by ``idx``. Passages without a word of the question are left out.

    Questions with the same words about the same brochure are ranked once, by ids and scores alone: passages are fetched for the
    few rows that remain. Most words of the brochures are in no question about them, and those are left out before words are
    shuffled to be counted. Repeated texts take little room in files and much in memory, and so do texts that are split into
    words. Spark sees only the former, so the joins that hold them are merge joins, which broadcast nothing.
    """
    wording = F.array_sort(F.array_distinct(words_of(F.col("text"))))
    worded = asked.withColumn("words", wording).withColumn("wording", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    wanted = worded.select("wording", "path", "words").dropDuplicates(["wording", "path"]).select("wording", "path", F.explode("words").alias("word"))

    read = passages.select("path", "idx", words_of(F.col("content")).alias("words")).where(F.size("words") > 0)
    count = read.agg(F.count("*")).scalar()
    usual = read.agg(F.avg(F.size("words"))).scalar()
    each = read.select("path", "idx", F.size("words").alias("length"), F.explode("words").alias("word"))
    pair = F.xxhash64("path", "word")
    likely, _ = split_by_key(each.withColumn("pair", pair), "pair", wanted.select(pair))
    terms = likely.groupBy("path", "idx", "length", "word").agg(F.count("*").alias("times"))
    distinct = read.select(F.explode(F.array_distinct("words")).alias("word"))
    holding = distinct.groupBy("word").agg(F.count("*").alias("holding"))

    rarity = F.log(1 + (count - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / usual)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    matches = wanted.hint("merge").join(terms, ["path", "word"]).join(holding, "word")
    scores = matches.groupBy("wording", "path", "idx").agg(F.sum(weight).alias("score"))
    order = Window.partitionBy("wording", "path").orderBy(F.desc(F.round("score", 6)), "idx")
    best = scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    found = best.join(passages.withColumnRenamed("content", "passage").hint("merge"), ["path", "idx"])
    return worded.select("conv_id", "turn", "product", "path", "wording").hint("merge").join(found, ["path", "wording"]).select(
        "conv_id", "turn", "product", "place", "path", "idx", "score", "passage"
    )
