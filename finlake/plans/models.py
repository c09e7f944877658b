"""Answering questions through hosted language models, with a data-summary fallback.

A responder is a caller-supplied function that takes a :class:`Request` and
returns an answer or nothing; this module never opens a connection itself. For
each question the candidates are tried in priority order - the asker's own
keys (OpenRouter, then Perplexity), then the server's - and the first
non-empty answer wins. A responder that raises :class:`RetryableError`
(server errors, timeouts, failed connections) is retried twice, after 1 s and
2 s; any other error moves on to the next candidate. With no answer the
data summary is used.

Responders are called inside the tasks, batch by batch. Only the questions
cross into Python: the data they are answered from is the same few digests for
all of them, so it is sent along once and each message is put together where
it is used. Task retries repeat calls, so answers are written once and the
audit rows are derived from what was written.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.operators.keys import ALLOWED_PROVIDERS
from finlake.operators.questions import DATA_SUMMARY_SOURCE, prompt_messages

SOURCE_NAMES = {"openrouter": "OpenRouter", "perplexity": "Perplexity Sonar"}
RETRY_DELAYS = (1.0, 2.0)


class Request(NamedTuple):
    """One call of a responder; ``attempt`` counts from 0 and grows with retries."""

    question_id: int
    question: str
    messages: list[dict[str, str]]
    provider: str
    key: str
    model: str | None
    attempt: int = 0


Responder = Callable[[Request], str | None]


class RetryableError(Exception):
    """A responder failure worth retrying: server error, timeout or lost connection."""


def call_with_retries(responder: Responder, request: Request, delays: tuple[float, ...] = RETRY_DELAYS,
                      sleep=time.sleep) -> tuple[str | None, int]:
    """The answer, if any, and how many calls it took."""
    for attempt in range(len(delays) + 1):
        try:
            return responder(request._replace(attempt=attempt)), attempt + 1
        except RetryableError:
            if attempt < len(delays):
                sleep(delays[attempt])
        except Exception:
            return None, attempt + 1
    return None, len(delays) + 1


def _candidates(row: dict, server_keys: dict) -> Iterator[tuple[str, str, str | None, str]]:
    """(provider, key, model, source) in the order they are tried."""
    for provider in ALLOWED_PROVIDERS:
        if row[f"{provider}_key"]:
            yield provider, row[f"{provider}_key"], row[f"{provider}_model"], f"{SOURCE_NAMES[provider]} (BYOK)"
    for provider in ALLOWED_PROVIDERS:
        if provider in server_keys:
            yield provider, *server_keys[provider], SOURCE_NAMES[provider]


def answer_with_models(questions: DataFrame, context: DataFrame, responders: dict[str, Responder] | None = None,
                       server_keys: dict[str, tuple[str, str | None]] | None = None,
                       retry_delays: tuple[float, ...] = RETRY_DELAYS) -> DataFrame:
    """``questions`` with ``answer`` replaced by the first non-empty model answer, its ``source`` and the ``calls`` made.

    ``questions`` carries ``question_id``, ``clean_text``, resolved ``tables``,
    the data summary ``answer`` and ``<provider>_key`` and ``<provider>_model``
    columns, which are dropped. ``responders`` maps a provider name to its
    function; ``server_keys`` maps a provider to the server's (key, model).
    """
    responders = dict(responders or {})
    server_keys = {p: own for p, own in (server_keys or {}).items() if p in responders}
    key_columns = [f"{p}_{part}" for p in ALLOWED_PROVIDERS for part in ("key", "model")]
    if not responders:
        return questions.drop(*key_columns).withColumns({"source": F.lit(DATA_SUMMARY_SOURCE), "calls": F.lit(0)})
    data = {row.table_name: row.rows for row in context.select("table_name", F.to_json("rows").alias("rows")).collect()}   # a row per finance table

    def answer(row: dict) -> tuple[str, str, int]:
        calls = 0
        messages = prompt_messages(row["clean_text"], row["tables"], data)
        for provider, key, model, source in _candidates(row, server_keys):
            if provider in responders:
                request = Request(row["question_id"], row["clean_text"], messages, provider, key, model)
                got, made = call_with_retries(responders[provider], request, retry_delays)
                calls += made
                if got:
                    return got, source, calls
        return row["answer"], DATA_SUMMARY_SOURCE, calls

    kept = [c for c in questions.columns if c not in ("answer", *key_columns)]

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = list(map(answer, batch.to_pylist()))
            columns = [pa.array([a[n] for a in answers], kind) for n, kind in enumerate((pa.string(), pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "answer", "source", "calls"])

    schema = questions.select(*kept, F.lit("").alias("answer"), F.lit("").alias("source"), F.lit(0).alias("calls")).schema
    return questions.mapInArrow(answer_batches, schema)
