"""The assistant's chat log: retained histories, question routing, answers and reports.

Histories are the last twenty messages of a conversation after its latest reset. The
top-20 is a ranking window filtered by rank, which Spark evaluates with a partial
per-group limit before the shuffle, so a conversation with millions of messages sends
at most twenty rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordered import running_max
from ..functions.features import labelled_value, strip_ws
from ..functions.text import ascii_lower, display_name, fallback_reply, holds_phrase, prompt, topic
from ..functions.timex import utc_date
from ..llm.membership import split_by_key

HISTORY_LIMIT = 20
SUMMARY_TOPICS = 3
EMPTY_SUMMARY = "No conversation history available."
SUMMARY_PREFIX = "Conversation has {n} user messages covering topics like: "


def distinct_messages(chat_messages: DataFrame) -> DataFrame:
    """Messages with logged copies removed; ``(conv_id, turn)`` identifies a message."""
    return chat_messages.dropDuplicates(["conv_id", "turn"])


def is_question() -> Column:
    """A submitted user message: an empty text was never sent (a blank one was)."""
    return (F.col("role") == "user") & (F.col("text") != "")


def submitted(messages: DataFrame) -> DataFrame:
    """The history: every message except user messages that were never submitted."""
    return messages.where(~((F.col("role") == "user") & (F.col("text") == "")))


def last_n(messages: DataFrame, n: int = HISTORY_LIMIT) -> DataFrame:
    """The ``n`` highest turns of each conversation."""
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    return messages.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def latest_resets(chat_resets: DataFrame) -> DataFrame:
    """Per conversation, the highest turn any reset cleared."""
    return chat_resets.groupBy("conv_id").agg(F.max("through_turn").alias("through_turn"))


def after_resets(messages: DataFrame, chat_resets: DataFrame) -> DataFrame:
    """Messages above their conversation's latest clear-history point."""
    cut = latest_resets(chat_resets)
    return (
        messages.join(cut, "conv_id", "left")
        .where(F.col("through_turn").isNull() | (F.col("turn") > F.col("through_turn")))
        .drop("through_turn")
    )


def retained_history(chat_messages: DataFrame, chat_resets: DataFrame, n: int = HISTORY_LIMIT) -> DataFrame:
    """What the assistant remembers: submitted messages after the latest reset, last ``n``."""
    return last_n(after_resets(submitted(distinct_messages(chat_messages)), chat_resets), n)


def summaries(chat_messages: DataFrame, retained: DataFrame) -> DataFrame:
    """One line per conversation: user messages retained and the first three of them."""
    convs = chat_messages.select("conv_id").distinct()
    per = retained.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("role") == "user").alias("user_messages"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "user", F.struct("turn", "text")))).alias("users"),
    )
    first = F.slice(F.transform("users", lambda u: u["text"]), 1, SUMMARY_TOPICS)
    line = F.concat(
        F.lit("Conversation has "), F.col("user_messages").cast("string"),
        F.lit(" user messages covering topics like: "), F.array_join(first, ", "),
    )
    return convs.join(per, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.col("user_messages"), F.lit(0)).cast("long").alias("user_messages"),
        F.when(F.coalesce(F.col("kept"), F.lit(0)) == 0, F.lit(EMPTY_SUMMARY)).otherwise(line).alias("summary"),
    )


def questions(messages: DataFrame) -> DataFrame:
    """Distinct submitted user messages."""
    return messages.where(is_question())


def routed(messages: DataFrame) -> DataFrame:
    """Every question with its fallback topic."""
    return questions(messages).withColumn("topic", topic(F.col("text")))


def prompts(messages: DataFrame) -> DataFrame:
    """The model prompt of every question."""
    return questions(messages).select("conv_id", "turn", prompt(F.col("text"), F.col("context")).alias("prompt"))


def question_answers(messages: DataFrame) -> DataFrame:
    """Each question with the first assistant message before the next question.

    Every message learns the turn of the latest question at or before it (a running
    maximum, computed as a blocked scan); an assistant message then belongs to that
    question, and the earliest one is its answer.
    """
    marked = messages.withColumn("_q", F.when(is_question(), F.col("turn")))
    scanned = running_max(marked, "conv_id", "turn", "_q", "question_turn")
    answers = (
        scanned.where((F.col("role") == "assistant") & F.col("question_turn").isNotNull())
        .groupBy("conv_id", "question_turn")
        .agg(F.min(F.struct("turn", "text")).alias("a"))
        .select("conv_id", F.col("question_turn").alias("turn"), F.col("a.text").alias("answer"))
    )
    qs = routed(messages)
    answered = F.col("answer").isNotNull() & (F.col("answer") != "")
    return qs.join(answers, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", F.col("text").alias("question"), "answer",
        answered.alias("answered"), F.when(~answered, F.col("topic")).alias("fallback_topic"), "topic",
    )


def answer_rates(pairs: DataFrame) -> DataFrame:
    """Per topic: questions, questions with a real answer, and the share."""
    return pairs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("answered").alias("answered")
    ).withColumn("share", F.col("answered") / F.col("questions"))


def topic_counts(messages: DataFrame) -> DataFrame:
    """Questions and distinct askers per UTC day and topic."""
    return routed(messages).groupBy(utc_date(F.col("sent_at")).alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("user_id").alias("askers")
    )


def conversation_stats(messages: DataFrame) -> DataFrame:
    """Per conversation: messages by role, empty answers, askers and time span."""
    role = F.col("role")
    return messages.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(role == "user").alias("user_messages"),
        F.count_if(role == "assistant").alias("assistant_messages"),
        F.count_if(role == "system").alias("system_messages"),
        F.count_if((role == "assistant") & (F.col("text") == "")).alias("empty_answers"),
        F.count_distinct("user_id").alias("askers"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )


def length_quantiles(messages: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate message-length quantiles (code points) per role, from mergeable sketches."""
    qs = list(quantiles)
    per_role = messages.groupBy("role").agg(F.percentile_approx(F.length("text").cast("long"), qs, accuracy).alias("chars"))
    return per_role.select("role", F.posexplode("chars").alias("i", "chars")).select(
        "role",
        F.try_element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("chars").cast("long").alias("chars"),
    )


def daily_distinct_askers(chat_messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct askers per UTC day (relative error about ``rsd``)."""
    asks = chat_messages.where((F.col("role") == "user") & F.col("user_id").isNotNull())
    return asks.groupBy(utc_date(F.col("sent_at")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("askers_estimate")
    )


def display_names(app_users: DataFrame) -> DataFrame:
    return app_users.select("user_id", display_name(F.col("login")).alias("display_name"))


def answers(pairs: DataFrame, model: Callable[[Column], Column] | None = None, prompts_df: DataFrame | None = None) -> DataFrame:
    """Answer every question: the model's reply, or the topic reply when it fails or says nothing.

    ``model`` maps a prompt column to a ``struct<result, errorMessage>`` column (see
    ``inference.model_udf``). Without one, the logged answer stands for the model's reply.
    """
    if model is not None and prompts_df is not None:
        called = pairs.join(prompts_df, ["conv_id", "turn"]).withColumn("_r", model(F.col("prompt")))
        reply = F.when(F.col("_r.errorMessage").isNull(), F.col("_r.result"))
        base = called
    else:
        reply = F.col("answer")
        base = pairs
    usable = reply.isNotNull() & (reply != "")
    return base.select(
        "conv_id", "turn", "question", "topic",
        F.when(usable, reply).otherwise(fallback_reply(F.col("topic"), F.col("question"))).alias("answer"),
        F.when(usable, F.lit("model")).otherwise(F.lit("fallback")).alias("source"),
    )


def append_exchanges(messages: DataFrame, answered: DataFrame) -> DataFrame:
    """Append each new question and its answer to the log, numbered after the conversation's last turn.

    ``answered`` holds ``conv_id, seq, question, answer`` (``seq`` orders the questions of
    one conversation). Empty questions are ignored; repeated questions are kept. Turns
    continue from the conversation's highest turn (0 for a new one): question, then answer.
    """
    last = messages.groupBy("conv_id").agg(F.max("turn").alias("_last"))
    rank = Window.partitionBy("conv_id").orderBy("seq")
    new = (
        answered.where(F.col("question") != "")
        .join(last, "conv_id", "left")
        .withColumn("_n", F.row_number().over(rank))
        .withColumn("_base", F.coalesce(F.col("_last") + 1, F.lit(0)) + (F.col("_n") - 1) * 2)
    )
    rows = new.select(
        "conv_id",
        F.explode(
            F.array(
                F.struct(F.col("_base").alias("turn"), F.lit("user").alias("role"), F.col("question").alias("text")),
                F.struct((F.col("_base") + 1).alias("turn"), F.lit("assistant").alias("role"), F.col("answer").alias("text")),
            )
        ).alias("m"),
    ).select("conv_id", F.col("m.turn").cast("long").alias("turn"), "m.role", "m.text")
    return messages.select("conv_id", "turn", "role", "text").unionByName(rows)


# A brochure line with this label names the product.
PRODUCT_LABEL = "Product"
# Words and marks of a lower-cased text, and how many of them a product is looked up by.
WORD_OR_MARK = r"[a-z0-9]+|[^a-z0-9\s]"
LOOKUP_WORDS = 4


def product_brochures(parsed: DataFrame, parse_results: DataFrame) -> DataFrame:
    """Each product named by a brochure, in lower case, with the path of its newest brochure."""
    lines = F.transform(F.split("text", "\n", -1), strip_ws)
    named = parsed.select("path", lines.alias("lines")).select("path", ascii_lower(labelled_value(F.col("lines"), PRODUCT_LABEL)).alias("product"))
    runs = parse_results.select("path", "parsed_at").distinct()
    newest = named.where("product IS NOT NULL").join(runs, "path").groupBy("product").agg(F.max(F.struct("parsed_at", "path")).alias("b"))
    return newest.select("product", "b.path")


def named_products(asked: DataFrame, products: DataFrame) -> DataFrame:
    """Products that each question names: ``conv_id, turn, product, path``.

    A name's first words must follow each other in the question, so both are joined on runs of up to
    ``LOOKUP_WORDS`` words; the whole name is then looked for in the questions that remain. Texts are not
    shuffled once per word, and neither are runs that begin no name. The runs and texts may take many times the
    room that Spark expects from the files, so their joins are merge joins: they must not be broadcast.
    ``products`` is read more than once.
    """
    texts = asked.select("conv_id", "turn", ascii_lower(F.col("text")).alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD_OR_MARK), F.lit(0))

    def runs(length: int) -> Column:
        return F.transform("words", lambda _, i: F.array_join(F.slice("words", i + 1, length), " "))

    lookups = F.array_distinct(F.concat(*(runs(n) for n in range(1, LOOKUP_WORDS + 1))))
    keyed = texts.select("conv_id", "turn", words.alias("words")).select("conv_id", "turn", F.explode(lookups).alias("lookup"))
    first = F.slice(F.regexp_extract_all("product", F.lit(WORD_OR_MARK), F.lit(0)), 1, LOOKUP_WORDS)
    names = products.withColumn("lookup", F.array_join(first, " "))
    run = F.xxhash64("lookup")
    possible, _ = split_by_key(keyed.withColumn("run", run), "run", names.select(run))
    likely = possible.hint("merge").join(names, "lookup").drop("lookup", "run")
    return likely.hint("merge").join(texts, ["conv_id", "turn"]).where(holds_phrase(F.col("text"), F.col("product"))).drop("text")
