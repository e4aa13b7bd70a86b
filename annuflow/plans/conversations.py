"""Jobs over the chat log, the resets and the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conversations as cv
from ..operators import documents as docs
from ..operators import uploads as up
from ..operators.passages import best_passages
from ..session import new_run_dir, prepare
from ..sources.tables import read_table, replace_table
from .documents import EXPLODE_PARSE_ELEMENTS_SQL, PARSED_ENVELOPES_SQL


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.distinct_messages(read_table(spark, base_dir, "chat_messages"))


def trim_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.last_n(cv.submitted(_messages(spark, base_dir))).select("conv_id", "turn", "role", "text")


def reset_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.after_resets(_messages(spark, base_dir), read_table(spark, base_dir, "chat_resets")).select(
        "conv_id", "turn", "role", "text"
    )


def conversation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    chat = read_table(spark, base_dir, "chat_messages")
    retained = cv.retained_history(chat, read_table(spark, base_dir, "chat_resets"))
    return cv.summaries(chat, retained)


def route_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.routed(_messages(spark, base_dir)).select("conv_id", "turn", "topic")


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.prompts(_messages(spark, base_dir))


def pair_questions_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.question_answers(_messages(spark, base_dir)).drop("topic")


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every question, replaying the logged answers as the model's replies."""
    return cv.answers(cv.question_answers(_messages(spark, base_dir)))


def find_question_brochures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest brochure of each product that a question names, to answer from uploaded documents."""
    prepare(spark)
    parse_results = read_table(spark, base_dir, "parse_results")
    products = cv.product_brochures(docs.parsed_documents(parse_results), parse_results)
    products = replace_table(products, f"{new_run_dir(spark, 'products')}/products")
    return cv.named_products(cv.questions(_messages(spark, base_dir)), products)


def retrieve_question_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brochure passages that best match each question about a named product, for the assistant to answer from."""
    prepare(spark)
    items = docs.document_items(read_table(spark, base_dir, "parse_results"))
    passages = replace_table(items, f"{new_run_dir(spark, 'passages')}/passages")
    texts = cv.questions(_messages(spark, base_dir)).select("conv_id", "turn", "text")
    asked = find_question_brochures(spark, base_dir).hint("merge").join(texts, ["conv_id", "turn"])
    return best_passages(replace_table(asked, f"{new_run_dir(spark, 'asked')}/asked"), passages)


def chat_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.topic_counts(_messages(spark, base_dir))


def answer_rate_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.answer_rates(cv.question_answers(_messages(spark, base_dir)))


def conversation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.conversation_stats(_messages(spark, base_dir))


def append_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation's log after its newest question and the answer to it were appended.

    The distinct messages are written once, as each use of them would otherwise shuffle all texts to find copies.
    """
    messages = _messages(spark, base_dir).select("conv_id", "turn", "role", "text")
    messages = replace_table(messages, f"{new_run_dir(spark, 'messages')}/messages")
    newest = cv.questions(messages).groupBy("conv_id").agg(F.max("turn").alias("newest"))
    log = cv.submitted(messages).join(newest, "conv_id", "left").where("newest IS NULL OR turn < newest")
    asked = cv.answers(cv.question_answers(messages)).join(newest, "conv_id").where("turn = newest")
    return cv.append_exchanges(log, asked.select("conv_id", F.lit(0).alias("seq"), "question", "answer"))


def approx_message_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.length_quantiles(_messages(spark, base_dir))


def approx_daily_distinct_askers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.daily_distinct_askers(read_table(spark, base_dir, "chat_messages"))


def normalize_user_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return cv.display_names(read_table(spark, base_dir, "app_users"))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account: upload entries and batches, scenario edits and questions asked."""
    users = read_table(spark, base_dir, "app_users").select("user_id")
    uploads = (
        up.upload_entries(read_table(spark, base_dir, "uploads"))
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("upload_files"), F.count_distinct("batch_id").alias("upload_batches"))
    )
    edits = (
        read_table(spark, base_dir, "scenario_events")
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(F.count_distinct("event_id").alias("scenario_events"))
    )
    asked = (
        cv.questions(_messages(spark, base_dir))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    out = users.join(uploads, "user_id", "left").join(edits, "user_id", "left").join(asked, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("upload_files", "upload_batches", "scenario_events", "questions")],
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests to check these jobs.
_MESSAGES = "WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages)\n"
_HISTORY = _MESSAGES + ", h AS (SELECT * FROM m WHERE NOT (role = 'user' AND text = ''))\n"
_TOPIC = """CASE
    WHEN contains(lower(text), 'actuary') OR contains(lower(text), 'actuaries') OR contains(lower(text), 'actuarial') THEN 'actuarial'
    WHEN contains(lower(text), 'pricing') OR contains(lower(text), 'price') OR contains(lower(text), 'premium') OR contains(lower(text), 'rate') THEN 'pricing'
    WHEN contains(lower(text), 'risk') OR contains(lower(text), 'assessment') OR contains(lower(text), 'underwriting') THEN 'risk'
    WHEN contains(lower(text), 'hello') OR contains(lower(text), 'hi') OR contains(lower(text), 'help') OR contains(lower(text), 'assist') THEN 'greeting'
    ELSE 'general' END"""

TRIM_HISTORY_SQL = _HISTORY + """
SELECT conv_id, turn, role, text FROM h
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) <= 20
"""

RESET_CONVERSATIONS_SQL = _MESSAGES + """
, r AS (SELECT conv_id, max(through_turn) AS t FROM chat_resets GROUP BY conv_id)
SELECT m.conv_id, m.turn, m.role, m.text FROM m LEFT JOIN r USING (conv_id) WHERE r.t IS NULL OR m.turn > r.t
"""

RETAINED_SQL = _HISTORY + """
, r AS (SELECT conv_id, max(through_turn) AS t FROM chat_resets GROUP BY conv_id)
, kept AS (
  SELECT h.* FROM h LEFT JOIN r USING (conv_id) WHERE r.t IS NULL OR h.turn > r.t
  QUALIFY row_number() OVER (PARTITION BY h.conv_id ORDER BY h.turn DESC) <= 20
)
"""

HISTORY_STREAM_SQL = RETAINED_SQL + "SELECT conv_id, turn, role, text FROM kept"

CONVERSATION_SUMMARY_SQL = RETAINED_SQL + """
, per AS (
  SELECT conv_id, count(*) AS kept_n, count(*) FILTER (WHERE role = 'user') AS users,
    list(text ORDER BY turn) FILTER (WHERE role = 'user') AS texts
  FROM kept GROUP BY conv_id
)
SELECT c.conv_id, coalesce(per.users, 0) AS user_messages,
  CASE WHEN coalesce(per.kept_n, 0) = 0 THEN 'No conversation history available.'
       ELSE 'Conversation has ' || per.users || ' user messages covering topics like: '
            || coalesce(array_to_string(per.texts[1:3], ', '), '') END AS summary
FROM (SELECT DISTINCT conv_id FROM chat_messages) c LEFT JOIN per USING (conv_id)
"""

ROUTE_TOPICS_SQL = _MESSAGES + f"SELECT conv_id, turn, {_TOPIC} AS topic FROM m WHERE role = 'user' AND text <> ''"

BUILD_PROMPTS_SQL = _MESSAGES + r"""
SELECT conv_id, turn,
  'You are an assistant for annuity pricing analysts.' || chr(10) || chr(10) || 'User question: ' || text ||
  CASE WHEN context IS NOT NULL AND cardinality(context) > 0 THEN
    chr(10) || chr(10) || 'Current context:' || chr(10) ||
    CASE WHEN map_contains(context, 'uploaded_files') THEN 'Uploaded files: ' || coalesce(context['uploaded_files'], '') || chr(10) ELSE '' END ||
    CASE WHEN map_contains(context, 'analysis_results') THEN 'Analysis results available: ' || coalesce(context['analysis_results'], '') || chr(10) ELSE '' END ||
    CASE WHEN map_contains(context, 'current_step') THEN 'Current analysis step: ' || coalesce(context['current_step'], '') || chr(10) ELSE '' END
  ELSE '' END AS prompt
FROM m WHERE role = 'user' AND text <> ''
"""

PAIRS_SQL = _MESSAGES + f"""
, q AS (
  SELECT conv_id, turn, text, {_TOPIC} AS topic,
    lead(turn) OVER (PARTITION BY conv_id ORDER BY turn) AS next_turn
  FROM m WHERE role = 'user' AND text <> ''
), a AS (
  SELECT q.conv_id, q.turn, arg_min(m.text, m.turn) AS answer
  FROM q JOIN m ON m.conv_id = q.conv_id AND m.role = 'assistant' AND m.turn > q.turn
    AND (q.next_turn IS NULL OR m.turn < q.next_turn)
  GROUP BY q.conv_id, q.turn
), p AS (
  SELECT q.conv_id, q.turn, q.text AS question, a.answer,
    coalesce(a.answer <> '', false) AS answered, q.topic
  FROM q LEFT JOIN a USING (conv_id, turn)
)
"""

PAIR_QUESTIONS_ANSWERS_SQL = PAIRS_SQL + """
SELECT conv_id, turn, question, answer, answered, CASE WHEN NOT answered THEN topic END AS fallback_topic FROM p
"""

ANSWER_RATE_BY_TOPIC_SQL = PAIRS_SQL + """
SELECT topic, count(*) AS questions, count(*) FILTER (WHERE answered) AS answered,
  count(*) FILTER (WHERE answered) / count(*) AS share
FROM p GROUP BY topic
"""

CHAT_TOPIC_COUNTS_SQL = _MESSAGES + f"""
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, {_TOPIC} AS topic, count(*) AS questions,
  count(DISTINCT user_id) AS askers
FROM m WHERE role = 'user' AND text <> '' GROUP BY 1, 2
"""

TOPIC_COUNTS_STREAM_SQL = _MESSAGES + f"""
SELECT date_trunc('hour', timezone('UTC', sent_at)) AS window_start, {_TOPIC} AS topic, count(*) AS questions
FROM m WHERE role = 'user' AND text <> '' GROUP BY 1, 2
"""

CONVERSATION_STATS_SQL = _MESSAGES + """
SELECT conv_id, count(*) AS messages, count(*) FILTER (WHERE role = 'user') AS user_messages,
  count(*) FILTER (WHERE role = 'assistant') AS assistant_messages,
  count(*) FILTER (WHERE role = 'system') AS system_messages,
  count(*) FILTER (WHERE role = 'assistant' AND text = '') AS empty_answers,
  count(DISTINCT user_id) AS askers, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM m GROUP BY conv_id
"""

USER_ACTIVITY_SUMMARY_SQL = _MESSAGES + """
, u AS (SELECT owner_id AS user_id, count(*) AS files, count(DISTINCT batch_id) AS batches
        FROM (SELECT DISTINCT ON (batch_id, seq) * FROM uploads) GROUP BY owner_id)
, s AS (SELECT owner_id AS user_id, count(DISTINCT event_id) AS n FROM scenario_events GROUP BY owner_id)
, q AS (SELECT user_id, count(*) AS n FROM m WHERE role = 'user' AND text <> '' AND user_id IS NOT NULL GROUP BY user_id)
SELECT a.user_id, coalesce(u.files, 0) AS upload_files, coalesce(u.batches, 0) AS upload_batches,
  coalesce(s.n, 0) AS scenario_events, coalesce(q.n, 0) AS questions
FROM app_users a LEFT JOIN u USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN q USING (user_id)
"""

FIND_QUESTION_BROCHURES_SQL = PARSED_ENVELOPES_SQL + r"""
, lines AS (
  SELECT path, regexp_replace(unnest(string_split(string_agg(content, chr(10) || chr(10) ORDER BY idx), chr(10))), '^\s+|\s+$', '', 'g') AS line,
    unnest(range(len(string_split(string_agg(content, chr(10) || chr(10) ORDER BY idx), chr(10))))) AS n
  FROM exploded WHERE content IS NOT NULL GROUP BY path
), named AS (
  SELECT path, lower(regexp_replace(arg_min(line, n)[9:], '^\s+', '')) AS product
  FROM lines WHERE regexp_matches(line, '(?i)^product:') GROUP BY path
), brochures AS (
  SELECT product, arg_max(path, (parsed_at, path)) AS path
  FROM named JOIN (SELECT DISTINCT path, parsed_at FROM parse_results) USING (path) WHERE product <> '' GROUP BY product
), asked AS (SELECT DISTINCT conv_id, turn, lower(text) AS text FROM chat_messages WHERE role = 'user' AND text <> '')
SELECT conv_id, turn, product, path FROM asked JOIN brochures
ON regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(product) || '($|[^a-z0-9])')
"""

RETRIEVE_QUESTION_PASSAGES_SQL = rf"""
WITH found AS ({FIND_QUESTION_BROCHURES_SQL}), items AS ({EXPLODE_PARSE_ELEMENTS_SQL})
, passages AS (
  SELECT path, idx, content, list_transform(regexp_extract_all(content, '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w)) AS words
  FROM items WHERE regexp_matches(content, '[\p{{L}}\p{{Nd}}]')
), totals AS (SELECT count(*) AS passages, avg(len(words)) AS usual FROM passages
), terms AS (
  SELECT path, idx, length, word, count(*) AS times
  FROM (SELECT path, idx, len(words) AS length, unnest(words) AS word FROM passages) GROUP BY ALL
), held AS (SELECT word, count(*) AS holding FROM terms GROUP BY word
), asked AS (
  SELECT DISTINCT conv_id, turn, lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{Nd}}]+'))) AS word
  FROM chat_messages WHERE role = 'user'
), scored AS (
  SELECT conv_id, turn, product, path, idx,
    sum(ln(1 + (passages - holding + 0.5) / (holding + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / usual)) AS score
  FROM found JOIN asked USING (conv_id, turn) JOIN terms USING (path, word) JOIN held USING (word), totals GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id, turn, product ORDER BY round(score, 6) DESC, idx)::INTEGER AS place FROM scored
)
SELECT conv_id, turn, product, place, path, idx, score, content AS passage
FROM placed JOIN passages USING (path, idx) WHERE place <= 3
"""
