"""Question screening, table selection, context digests and data-only answers.

Retrieval ignores the question's words: every question that names the same
tables receives the same digests. So the five digests are computed once per
run (each at most k rows), turned into a small context keyed by table name,
and every question's answer is assembled from it with row-local expressions;
no per-question query and no join with the question table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, FloatType

from finlake.functions import sqltext
from finlake.functions.text import WS
from finlake.operators.digests import DIGEST_ORDER, DIGESTS
from finlake.schemas import DEFAULT_QUESTION_TABLES, FINANCE_TABLES

MIN_QUESTION_CHARS = 3
MAX_QUESTION_CHARS = 500
MAX_TABLES = 10

# Text that could smuggle SQL into a prompt: a comment opener, or a statement
# separator followed by DROP, DELETE or UPDATE and white space (any case).
DISALLOWED_PATTERN = rf"(?i)--|/\*|;{WS}*(drop|delete|update){WS}"

ANSWER_HEADING = "**Analysis for:** "
NO_MODEL_NOTICE = "*No LLM API key configured. Showing raw data context.*"
NO_DATA = "No data available."
DATA_SUMMARY_SOURCE = "Data Summary (no LLM key)"
DEFAULT_STORE_LABEL = "PostgreSQL Database"
# What a model must know to read the data it gets with a question.
SYSTEM_PROMPT = (
    "The user's question is followed by one JSON object. Its keys are finance tables, its values "
    "summary rows written as text.\n"
    "1. A list may stop at its top rows, so its sum is not a company total.\n"
    "2. Amounts were added up across currencies without conversion.\n"
    "3. Name the table and the row each statement rests on.\n"
    "4. Where the rows do not settle the question, say which table or period is missing and stop.")
CONTEXT_HEADING = "Relevant financial data:"
SAMPLE_ROWS = 5
SAMPLE_WHEN_AT_MOST = 10
AUDIT_SUMMARY_CHARS = 500


def text_reject_sql(text: str = "query_text") -> str:
    """SQL for the first failed text check, or NULL when the text passes."""
    return (f"CASE WHEN {text} IS NULL OR char_length({text}) < {MIN_QUESTION_CHARS} THEN 'too_short' "
            f"WHEN char_length({text}) > {MAX_QUESTION_CHARS} THEN 'too_long' "
            f"WHEN {text} RLIKE {sqltext.string_literal(DISALLOWED_PATTERN)} THEN 'disallowed_pattern' END")


ALLOWED_SQL = "array(" + ", ".join(f"'{t}'" for t in FINANCE_TABLES) + ")"
RESOLVED_SQL = "coalesce(tables, array(" + ", ".join(f"'{t}'" for t in DEFAULT_QUESTION_TABLES) + "))"


def table_reject_sql(tables: str = RESOLVED_SQL) -> str:
    """SQL for the table-selection failure, or NULL when the selection is valid."""
    return (f"CASE WHEN size({tables}) > {MAX_TABLES} THEN 'too_many_tables' "
            f"WHEN size(array_except({tables}, {ALLOWED_SQL})) > 0 THEN 'invalid_tables' END")


def screen_questions(questions: DataFrame) -> DataFrame:
    """Accept or reject each question's text; strip the accepted text.

    Checks run on the text as given, in order: fewer than 3 characters
    ('too_short', also for NULL), more than 500 ('too_long'), then the
    disallowed patterns ('disallowed_pattern'). INSERT and other words pass.
    """
    checked = questions.selectExpr("question_id", "query_text", f"{text_reject_sql()} AS reject_reason")
    return checked.selectExpr(
        "question_id", "reject_reason IS NULL AS accepted", "reject_reason",
        f"CASE WHEN reject_reason IS NULL THEN {sqltext.strip_ws('query_text')} END AS query_text")


def check_table_selection(questions: DataFrame) -> DataFrame:
    """Resolve each question's tables and check them against the five finance tables."""
    resolved = questions.selectExpr("question_id", f"{RESOLVED_SQL} AS tables")
    checked = resolved.selectExpr(
        "question_id", "tables", f"array_sort(array_except(tables, {ALLOWED_SQL})) AS invalid_tables",
        f"{table_reject_sql('tables')} AS reject_reason")
    return checked.selectExpr("question_id", "tables", "invalid_tables", "reject_reason IS NULL AS is_valid",
                              "reject_reason")


def screen_and_resolve(questions: DataFrame) -> DataFrame:
    """Both checks on one pass: ``accepted``, the first ``reject_reason``, stripped text, tables."""
    reasons = questions.selectExpr(
        "*", f"coalesce({text_reject_sql()}, {table_reject_sql()}) AS _reason")
    return reasons.selectExpr(
        *[c for c in questions.columns if c != "tables"],
        "_reason IS NULL AS accepted", "_reason AS reject_reason",
        f"CASE WHEN _reason IS NULL THEN {sqltext.strip_ws('query_text')} END AS clean_text",
        f"{RESOLVED_SQL} AS tables")


# Digest columns held as doubles whose text keeps a fixed scale: the budget
# variance percentage is rounded to two places.
TEXT_SCALES = {"variance_pct": 2}


def _as_text(df: DataFrame) -> list[Column]:
    """Each column as text: integers base 10, decimals plain with their scale, dates ISO."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = c.cast(DecimalType(38, TEXT_SCALES.get(f.name, 10)))
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(F.lit(f.name))
        cols.append(c.cast("string"))
    return cols


def digest_context(name: str, digest: DataFrame) -> DataFrame:
    """One context row for a digest: its rows, in digest order, as maps of text.

    A digest ends in a top-k of at most k rows; numbering those rows in the
    digest's own order and gathering them into one list touches only the k
    rows.
    """
    ranked = digest.select(F.expr(f"row_number() OVER (ORDER BY {DIGEST_ORDER[name]})").alias("_pos"),
                           F.create_map(*_as_text(digest)).alias("row"))
    by_position = F.array_sort(
        F.collect_list(F.struct("_pos", "row")),
        lambda a, b: F.when(a["_pos"] < b["_pos"], -1).when(a["_pos"] > b["_pos"], 1).otherwise(0))
    gathered = ranked.agg(by_position.alias("items"))
    rows = F.coalesce(F.transform("items", lambda s: s["row"]), F.array().cast("array<map<string,string>>"))
    return gathered.select(F.lit(name).alias("table_name"), F.size(rows).cast("int").alias("record_count"),
                           rows.alias("rows"), F.lit(None).cast("string").alias("error"))


def build_context(spark: SparkSession, tables: dict[str, DataFrame], names=FINANCE_TABLES) -> DataFrame:
    """``table_name, record_count, rows, error`` for each distinct requested name.

    A finance table gets its digest's rows; any other name gets no rows. A
    digest that cannot be planned (a missing column, say) gets an error marker
    while the other names still succeed.
    """
    parts = []
    for name in dict.fromkeys(names):
        if name in DIGESTS and name in tables:
            try:
                part = digest_context(name, DIGESTS[name](tables[name]))
                part.schema
            except Exception as exc:
                part = _context_row(spark, name, error=f"Failed to fetch data: {type(exc).__name__}")
        else:
            part = _context_row(spark, name)
        parts.append(part)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _context_row(spark: SparkSession, name: str, error: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(name, 0, [], error)],
        "table_name string, record_count int, rows array<map<string,string>>, error string")


def context_blocks(context: DataFrame) -> DataFrame:
    """Each table's summary block: '**name**: N records', then up to five sample rows
    as compact JSON when the digest holds one to ten rows."""
    heading = "concat('**', table_name, '**: ', CAST(record_count AS STRING), ' records')"
    samples = f"transform(slice(rows, 1, {SAMPLE_ROWS}), r -> concat('  - ', to_json(r)))"
    return context.selectExpr("table_name", f"""array_join(
        CASE WHEN record_count BETWEEN 1 AND {SAMPLE_WHEN_AT_MOST} THEN concat(array({heading}), {samples})
             ELSE array({heading}) END, {sqltext.string_literal(chr(10))}) AS block""")


def fallback_answers(questions: DataFrame, context: DataFrame) -> DataFrame:
    """The data-only answer for each question row with ``clean_text`` and ``tables``.

    The context (one short text block per table) becomes a map evaluated once
    as a scalar subquery; each question then looks up its distinct tables in
    request order.
    """
    lookup = context_blocks(context).agg(
        F.expr("map_from_entries(collect_list(struct(table_name, block)))")).scalar()
    newline, gap = sqltext.string_literal("\n"), sqltext.string_literal("\n\n")
    summary = (f"CASE WHEN size(tables) = 0 THEN {sqltext.string_literal(NO_DATA)} "
               f"ELSE array_join(transform(array_distinct(tables), t -> try_element_at(_ctx, t)), {newline}) END")
    answer = (f"concat({sqltext.string_literal(ANSWER_HEADING)}, clean_text, {gap}, "
              f"{sqltext.string_literal(NO_MODEL_NOTICE)}, {gap}, {summary}) AS answer")
    return questions.withColumn("_ctx", lookup).selectExpr("*", answer).drop("_ctx")


def fallback_summary(questions: DataFrame, context: DataFrame) -> DataFrame:
    """``question_id, answer`` for every accepted question row (repeats kept)."""
    accepted = screen_and_resolve(questions).filter("accepted")
    return fallback_answers(accepted, context).select("question_id", "answer")


def answer_questions(questions: DataFrame, context: DataFrame,
                     store_label: str = DEFAULT_STORE_LABEL) -> DataFrame:
    """One answer row per distinct question_id, answered from the data summaries.

    Repeated rows of a question are copies and collapse to one. Rejected
    questions keep their reason and get no answer or sources.
    """
    checked = screen_and_resolve(questions.dropDuplicates(["question_id"]))
    sources = f"array({sqltext.string_literal(store_label)}, {sqltext.string_literal(DATA_SUMMARY_SOURCE)})"
    return fallback_answers(checked, context).selectExpr(
        "question_id", "user_id", "accepted", "reject_reason", "tables",
        "CASE WHEN accepted THEN answer END AS answer",
        f"CASE WHEN accepted THEN {sources} END AS sources", "clean_text", "asked_at")


def audit_rows(answers: DataFrame) -> DataFrame:
    """Audit rows for answered questions of signed-in users (user_id > 0)."""
    return answers.filter("accepted AND user_id > 0").selectExpr(
        "question_id", "user_id", "clean_text AS query_text", "tables AS tables_accessed",
        f"substring(answer, 1, {AUDIT_SUMMARY_CHARS}) AS response_summary", "current_timestamp() AS created_at")


def activity_by_user_day(questions: DataFrame) -> DataFrame:
    """Per user and UTC day: questions asked, accepted, rejected, and finance tables used.

    Counting and table sets are two aggregates over the deduplicated
    questions; the table set of a (user, day) holds at most the five finance
    table names, so it stays small however many questions a user asks.
    """
    from finlake.functions.text import utc_date

    checked = screen_and_resolve(questions.dropDuplicates(["question_id"])) \
        .withColumn("day", utc_date("asked_at"))
    counts = checked.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    used = (checked.filter("accepted")
            .select("user_id", "day", F.explode("tables").alias("t"))
            .filter(F.col("t").isin(*FINANCE_TABLES))
            .groupBy("user_id", "day").agg(F.array_sort(F.collect_set("t")).alias("tables_used")))
    joined = counts.join(used, ["user_id", "day"], "left")
    return joined.select("user_id", "day", "asked", "accepted", "rejected",
                         F.coalesce("tables_used", F.array().cast("array<string>")).alias("tables_used"))


def build_prompts(questions: DataFrame, context: DataFrame, system: str = SYSTEM_PROMPT) -> DataFrame:
    """Add ``messages``: a system message and a user message with the question and its data.

    ``questions`` carries ``clean_text`` and resolved ``tables``. The user
    message holds the question, then the JSON of the question's tables (in
    request order, repeats collapsed) mapped to their digest rows. Each table's
    rows become JSON once, in a scalar subquery; a question only joins texts.
    """
    json_by_table = context.agg(F.map_from_entries(F.collect_list(F.struct("table_name", F.to_json("rows"))))).scalar()
    parts = F.transform(F.array_distinct("tables"), lambda t: F.concat(
        F.lit('"'), t, F.lit('":'), F.coalesce(F.try_element_at(F.col("_json"), t), F.lit("null"))))
    user = F.concat(F.col("clean_text"), F.lit("\n\n" + CONTEXT_HEADING + "\n{"), F.array_join(parts, ","), F.lit("}"))
    messages = F.array(F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
                       F.struct(F.lit("user").alias("role"), user.alias("content")))
    return questions.withColumn("_json", json_by_table).withColumn("messages", messages).drop("_json")


def prompt_messages(question: str, tables: list[str], data: dict[str, str], system: str = SYSTEM_PROMPT) -> list[dict[str, str]]:
    """The messages of :func:`build_prompts` for one question; ``data`` maps a table to the JSON of its digest rows."""
    parts = ",".join(f'"{name}":{data.get(name) or "null"}' for name in dict.fromkeys(tables))
    return [{"role": "system", "content": system},
            {"role": "user", "content": f"{question}\n\n{CONTEXT_HEADING}\n{{{parts}}}"}]


# DuckDB statement stating what check_table_selection returns.

CHECK_TABLE_SELECTION_SQL = """
WITH r AS (SELECT question_id, coalesce(tables, ['budget_forecast', 'general_ledger', 'expense_claims']) AS tables
           FROM questions),
i AS (SELECT question_id, tables,
             list_sort(list_distinct(list_filter(tables, lambda t: t IS NULL OR NOT list_contains(
               ['general_ledger', 'accounts_payable', 'accounts_receivable', 'budget_forecast', 'expense_claims'], t))))
               AS invalid_tables
      FROM r)
SELECT question_id, tables, invalid_tables,
       len(tables) <= 10 AND len(invalid_tables) = 0 AS is_valid,
       CASE WHEN len(tables) > 10 THEN 'too_many_tables' WHEN len(invalid_tables) > 0 THEN 'invalid_tables' END
         AS reject_reason
FROM i
"""

# White space in DuckDB's regular expressions, listed: the Unicode White_Space
# characters plus U+001C..U+001F.
DUCKDB_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

SCREEN_QUESTIONS_SQL = f"""
SELECT question_id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN regexp_replace(query_text, '^{DUCKDB_WS}+|{DUCKDB_WS}+$', '', 'g') END
         AS query_text
FROM (SELECT question_id, query_text,
             CASE WHEN query_text IS NULL OR length(query_text) < 3 THEN 'too_short'
                  WHEN length(query_text) > 500 THEN 'too_long'
                  WHEN regexp_matches(query_text, '(?i)--|/\\*|;{DUCKDB_WS}*(drop|delete|update){DUCKDB_WS}')
                    THEN 'disallowed_pattern' END AS reason
      FROM questions)
"""

QUESTION_ACTIVITY_BY_USER_DAY_SQL = f"""
WITH q AS (SELECT DISTINCT ON (question_id) * FROM questions ORDER BY question_id),
r AS (
  SELECT user_id, CAST(timezone('UTC', asked_at) AS DATE) AS day,
         coalesce(tables, ['budget_forecast', 'general_ledger', 'expense_claims']) AS tables,
         query_text IS NOT NULL AND length(query_text) BETWEEN 3 AND 500
           AND NOT regexp_matches(query_text, '(?i)--|/\\\\*|;{DUCKDB_WS}*(drop|delete|update){DUCKDB_WS}')
           AND len(coalesce(tables, ['budget_forecast', 'general_ledger', 'expense_claims'])) <= 10
           AND len(list_filter(coalesce(tables, ['budget_forecast', 'general_ledger', 'expense_claims']),
                               lambda t: t IS NULL OR NOT list_contains(
                                 ['general_ledger', 'accounts_payable', 'accounts_receivable', 'budget_forecast',
                                  'expense_claims'], t))) = 0 AS accepted
  FROM q)
SELECT user_id, day, count(*) AS asked, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       list_sort(list_distinct(flatten(list(CASE WHEN accepted THEN tables ELSE [] END)))) AS tables_used
FROM r GROUP BY user_id, day
"""
