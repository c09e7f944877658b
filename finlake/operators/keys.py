"""Model-provider keys: validation, the stored key table, masked listings, emails.

Users set or remove a key per provider through a settings form. A change is
validated like the form does, encrypted before anything is written, and
applied per (user, provider) in ``changed_at`` order (ties by ``change_id``):
a put inserts or replaces the key and model preference (a NULL preference
overwrites) and a delete removes the row.

The final state is computed with aggregates rather than a sequential replay:
the last change per key decides whether a row exists and what it holds, and
the first put after the last delete fixes ``created_at``. Aggregates combine
inside each task, so a user with many changes does not become one long task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions import sqltext
from finlake.functions.secrets import decrypt_column, encrypt_column, mask_column
from finlake.functions.text import strip_ws

# Providers the settings form accepts, and the key prefixes it accepts for
# any of them.
ALLOWED_PROVIDERS = ("openrouter", "perplexity")
KEY_PREFIXES = ("sk-", "pplx-")
ACTIONS = ("put", "delete")
MAX_PROVIDER_CHARS = 50
MAX_KEY_CHARS = 500
MAX_MODEL_CHARS = 100
INVALID_KEY_MARK = "****invalid****"


def provider_norm(provider) -> Column:
    return F.lower(strip_ws(provider))


PROVIDER_NORM_SQL = f"lower({sqltext.strip_ws('provider')})"


def key_reject_sql() -> str:
    """SQL for the first failed check of a key change, or NULL when it passes."""
    providers = ", ".join(f"'{p}'" for p in ALLOWED_PROVIDERS)
    actions = ", ".join(f"'{a}'" for a in ACTIONS)
    stripped = sqltext.strip_ws("api_key")
    prefixed = " OR ".join(f"startswith({stripped}, '{p}')" for p in KEY_PREFIXES)
    return (f"CASE WHEN provider IS NULL OR char_length(provider) NOT BETWEEN 1 AND {MAX_PROVIDER_CHARS} "
            f"THEN 'provider_length' "
            f"WHEN NOT {PROVIDER_NORM_SQL} IN ({providers}) THEN 'invalid_provider' "
            f"WHEN action IS NULL OR NOT action IN ({actions}) THEN 'invalid_action' "
            f"WHEN action = 'put' AND (api_key IS NULL OR char_length(api_key) NOT BETWEEN 1 AND {MAX_KEY_CHARS}) "
            f"THEN 'key_length' "
            f"WHEN action = 'put' AND NOT ({prefixed}) THEN 'key_prefix' "
            f"WHEN action = 'put' AND char_length(model_preference) > {MAX_MODEL_CHARS} THEN 'model_length' END")


def validate_key_records(changes: DataFrame) -> DataFrame:
    """Every change with its normalized provider and first reject reason (NULL when valid)."""
    return changes.selectExpr("change_id", "user_id", f"{PROVIDER_NORM_SQL} AS provider_norm", "action",
                              f"{key_reject_sql()} AS reject_reason")


def checked_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct changes with ``reject_reason`` set for invalid ones and unknown users."""
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    joined = changes.dropDuplicates(["change_id"]).join(known, "user_id", "left")
    return joined.selectExpr(
        *[c for c in changes.columns],
        f"coalesce({key_reject_sql()}, CASE WHEN _known IS NULL THEN 'unknown_user' END) AS reject_reason")


def encrypted_log(checked: DataFrame, secret: str) -> DataFrame:
    """Valid changes ready to keep: provider normalized, key encrypted and masked.

    The plain key never leaves this projection: only its ciphertext and its
    mask are written.
    """
    key = strip_ws("api_key")
    is_put = F.col("action") == "put"
    return checked.filter("reject_reason IS NULL").select(
        "change_id", "user_id", F.expr(PROVIDER_NORM_SQL).alias("provider"), "action",
        F.when(is_put, encrypt_column(key, secret)).alias("encrypted_key"),
        F.when(is_put, mask_column(key)).alias("masked_key"),
        "model_preference", "changed_at")


def applied_changes(checked: DataFrame) -> DataFrame:
    """The valid changes with their normalized provider, without key material."""
    return checked.filter("reject_reason IS NULL").selectExpr(
        "change_id", "user_id", f"{PROVIDER_NORM_SQL} AS provider", "action", "changed_at")


def key_state(log: DataFrame) -> DataFrame:
    """The key table after applying an encrypted change log in order.

    Per (user, provider): the last change wins; if it is a delete the row is
    gone. ``created_at`` is the time of the first put after the last delete,
    ``updated_at`` that of the last put.
    """
    keys = ["user_id", "provider"]
    seq = F.struct("changed_at", "change_id")
    payload = F.struct("action", "encrypted_key", "masked_key", "model_preference", "changed_at")
    last = log.groupBy(*keys).agg(
        F.max_by(payload, seq).alias("last"),
        F.max(F.when(F.col("action") == "delete", seq)).alias("last_delete"))
    present = last.filter(F.col("last.action") == "put")
    puts = log.filter(F.col("action") == "put").select(*keys, seq.alias("seq"))
    after = puts.join(present.select(*keys, "last_delete"), keys, "inner") \
        .filter(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete")))
    created = after.groupBy(*keys).agg(F.min("seq").alias("first_put"))
    return present.join(created, keys, "inner").select(
        "user_id", "provider", F.col("last.encrypted_key").alias("encrypted_key"),
        F.col("last.masked_key").alias("masked_key"),
        F.col("last.model_preference").alias("model_preference"),
        F.col("first_put.changed_at").alias("created_at"),
        F.col("last.changed_at").alias("updated_at"))


def key_listing(state: DataFrame, secret: str) -> DataFrame:
    """Stored keys masked, or an invalid marker where the secret does not decrypt them."""
    plain = decrypt_column("encrypted_key", secret)
    return state.select("user_id", "provider",
                        F.when(plain.isNotNull(), mask_column(plain))
                        .otherwise(F.lit(INVALID_KEY_MARK)).alias("masked_key"),
                        "model_preference", F.lit(True).alias("has_key"))


def last_changes_when_asked(questions: DataFrame, changes: DataFrame, fields: tuple[str, ...] = ("action",)) -> DataFrame:
    """For each signed-in user's question, that user's last change per provider when it was asked.

    Returns ``question_id``, ``user_id`` and one struct of ``fields`` per
    provider, NULL before the first change. An as-of lookup done as a
    distributed scan, so no window ever holds more than one user's activity on
    one (UTC) day:

    1. the last change per (user, provider, day) - an aggregate;
    2. the state carried into each day a user asks questions, from a window over
       those per-day rows (one row per user, provider and active day);
    3. within each (user, day), changes and questions in time order (changes
       first on equal times, ties by ``change_id``); the last change at or
       before a question wins, else the carried-in state.

    ``changes`` are valid changes with their normalized provider; the allowed
    providers are fixed, so each question carries one value per provider.
    """
    day = "date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000) AS INT))"
    asked = questions.filter("user_id > 0").dropDuplicates(["question_id"]) \
        .selectExpr("question_id", "user_id", "asked_at AS ts").selectExpr("*", f"{day} AS day")
    moves = changes.selectExpr("user_id", "provider", f"struct({', '.join(fields)}) AS entry", "changed_at AS ts", "change_id") \
        .selectExpr("*", f"{day} AS day")

    daily = moves.groupBy("user_id", "provider", "day") \
        .agg(F.expr("max_by(entry, struct(ts, change_id)) AS entry"), F.expr("1 AS kind"))
    provider_list = ", ".join(f"'{p}'" for p in ALLOWED_PROVIDERS)
    asking_days = asked.select("user_id", "day").distinct().selectExpr(
        "user_id", f"explode(array({provider_list})) AS provider", "day", "0 AS kind")
    carried = daily.unionByName(asking_days, allowMissingColumns=True).selectExpr(
        "*", "last(entry, true) OVER (PARTITION BY user_id, provider ORDER BY day, kind "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried").filter("kind = 0")
    carry_in = carried.groupBy("user_id", "day").agg(
        *[F.expr(f"any_value(carried) FILTER (WHERE provider = '{p}') AS carry_{p}") for p in ALLOWED_PROVIDERS])

    timeline = asked.withColumn("kind", F.lit(1)).unionByName(moves.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    upto = "OVER (PARTITION BY user_id, day ORDER BY ts, kind, change_id " \
           "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    same_day = timeline.selectExpr(
        "question_id", "user_id", "day", "kind",
        *[f"last(CASE WHEN provider = '{p}' THEN entry END, true) {upto} AS today_{p}" for p in ALLOWED_PROVIDERS]
    ).filter("kind = 1")
    return same_day.join(carry_in, ["user_id", "day"], "left").selectExpr(
        "question_id", "user_id", *[f"coalesce(today_{p}, carry_{p}) AS {p}" for p in ALLOWED_PROVIDERS])


def question_user_keys(questions: DataFrame, changes: DataFrame) -> DataFrame:
    """For each signed-in user's question, the providers holding a key when it was asked."""
    held = ", ".join(f"CASE WHEN {p}.action = 'put' THEN '{p}' END" for p in ALLOWED_PROVIDERS)
    return last_changes_when_asked(questions, changes).selectExpr(
        "question_id", "user_id", f"array_compact(array({held})) AS providers")


def keys_when_asked(questions: DataFrame, log: DataFrame, secret: str) -> DataFrame:
    """For each signed-in user's question, the key and model held per provider when it was asked.

    ``log`` is the encrypted change log of :func:`encrypted_log`. A key that does
    not decrypt under ``secret`` counts as absent.
    """
    last = last_changes_when_asked(questions, log, ("action", "encrypted_key", "model_preference"))
    held = [column for p in ALLOWED_PROVIDERS for column in (
        F.when(F.col(f"{p}.action") == "put", decrypt_column(F.col(f"{p}.encrypted_key"), secret)).alias(f"{p}_key"),
        F.when(F.col(f"{p}.action") == "put", F.col(f"{p}.model_preference")).alias(f"{p}_model"))]
    return last.select("question_id", *held)


def normalize_emails(users: DataFrame) -> DataFrame:
    """Login-form email check, and the stripped lower-case email when valid."""
    email = F.col("email")
    n = F.length(email)
    valid = (F.coalesce(n.between(5, 254), F.lit(False)) & email.contains("@")
             & F.substring_index(email, "@", -1).contains("."))
    valid = F.coalesce(valid, F.lit(False))
    return users.select("user_id", F.when(valid, F.lower(strip_ws(email))).alias("email_norm"),
                        valid.alias("is_valid"))


def account_login_check(users: DataFrame) -> DataFrame:
    """Whether each account's owner can log in with the email stored for it, and why not.

    The login form strips and lower-cases what is typed, then looks for an
    account stored exactly so; of several the smallest ``user_id`` answers.
    """
    stored = users.groupBy(F.col("email").alias("email_norm")).agg(
        F.min(F.struct("user_id", "is_active")).alias("match"))
    typed = normalize_emails(users).join(stored, "email_norm", "left")
    outcome = (F.when(F.col("email_norm").isNull(), "invalid_email").when(F.col("match").isNull(), "no_account")
               .when(F.coalesce("match.is_active", F.lit(False)), "ok").otherwise("disabled"))
    return typed.select("user_id", "email_norm", F.col("match.user_id").alias("matched_user_id"), outcome.alias("outcome"))


# DuckDB statements stating what the checks above return; white space is
# listed explicitly (Unicode White_Space plus U+001C..U+001F).
_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


VALIDATE_KEY_RECORDS_SQL = f"""
SELECT change_id, user_id, lower({_strip_sql('provider')}) AS provider_norm, action,
       CASE WHEN length(provider) NOT BETWEEN 1 AND 50 THEN 'provider_length'
            WHEN lower({_strip_sql('provider')}) NOT IN ('openrouter', 'perplexity') THEN 'invalid_provider'
            WHEN action NOT IN ('put', 'delete') THEN 'invalid_action'
            WHEN action = 'put' AND (api_key IS NULL OR length(api_key) NOT BETWEEN 1 AND 500) THEN 'key_length'
            WHEN action = 'put' AND NOT (starts_with({_strip_sql('api_key')}, 'sk-')
                                         OR starts_with({_strip_sql('api_key')}, 'pplx-')) THEN 'key_prefix'
            WHEN action = 'put' AND length(model_preference) > 100 THEN 'model_length' END AS reject_reason
FROM api_key_changes
"""

NORMALIZE_EMAILS_SQL = f"""
SELECT user_id, CASE WHEN ok THEN lower({_strip_sql('email')}) END AS email_norm, ok AS is_valid
FROM (SELECT user_id, email,
             coalesce(length(email) BETWEEN 5 AND 254 AND contains(email, '@')
                      AND contains(split_part(email, '@', -1), '.'), false) AS ok
      FROM app_users)
"""
