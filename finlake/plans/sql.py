"""Read-only SQL over the finance tables.

A caller's statement runs only when Spark's own parser accepts it as a single
query, which refuses DROP, INSERT, SET, ``WITH ... INSERT``, ``EXECUTE
IMMEDIATE`` and several statements. The parsed plan is then searched, however
the text was written: every relation must be one of the given tables or a
common table expression in scope there, and it may not call functions that
reach the JVM (``reflect``, ``java_method``), run scripts (``TRANSFORM ...
USING``) or build names at run time (``IDENTIFIER``). The result is a lazy
DataFrame; there is no row limit or timeout.

This guards against mistakes; it is not a security boundary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

REFUSED_FUNCTIONS = {"reflect", "java_method", "try_reflect"}
REFUSED_NODES = ("ScriptTransformation", "WithUnresolvedIdentifier", "UnresolvedIdentifier")


# Quoted text, then what may follow a statement without changing it (white
# space, semicolons and comments), then any other character.
_PIECES = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<ending>\s+|;|--[^\n]*)|(?P<comment>/\*)|.""", re.DOTALL)
_COMMENT_MARKS = re.compile(r"/\*|\*/")


class ReadOnlyViolation(ValueError):
    """The statement is not a single read-only query over the registered tables."""


def _comment_end(text: str, at: int) -> int:
    """Where the comment opened at ``at`` ends; comments nest."""
    depth = 0
    for mark in _COMMENT_MARKS.finditer(text, at):
        depth += 1 if mark[0] == "/*" else -1
        if not depth:
            return mark.end()
    return len(text)


def _without_ending(text: str) -> str:
    """``text`` up to its last piece that is part of a statement."""
    at = last = 0
    while piece := _PIECES.match(text, at):
        at = _comment_end(text, at) if piece["comment"] else piece.end()
        if not (piece["comment"] or piece["ending"]):
            last = at
    return text[:last]


def _parsed(spark: SparkSession, text: str) -> list:
    """The statement's parsed plan: nodes in a list, each followed by its children."""
    try:
        return json.loads(spark._jsparkSession.sessionState().sqlParser().parseQuery(text).toJSON())
    except Exception as exc:
        raise ReadOnlyViolation(f"not a single read-only query: {str(exc).splitlines()[0]}") from None


def _end(tree: list, at: int) -> int:
    """Where the node at ``at`` and all below it end."""
    open_nodes = 1
    while open_nodes:
        open_nodes += int(tree[at]["num-children"]) - 1
        at += 1
    return at


def _nodes(plan: list) -> Iterator[tuple[dict, frozenset[str]]]:
    """Every node, those of subqueries and expressions too, with the names that WITH gives it.

    Such a name holds in the query below its WITH and in later entries of it; in
    its own entry only if the WITH is recursive.
    """
    waiting: list[tuple] = [(plan, frozenset())]
    while waiting:
        part, names = waiting.pop()
        if isinstance(part, dict):
            waiting.extend((value, names) for value in part.values())
        elif isinstance(part, list) and part and isinstance(part[0], dict) and "num-children" in part[0]:
            scopes = [(len(part), names)]
            for at, node in enumerate(part):
                scopes = [scope for scope in scopes if at < scope[0]]
                seen = scopes[-1][1]
                if node["class"].endswith(".UnresolvedWith"):
                    recursive = str(node.get("allowRecursion")).lower() == "true"
                    for entry in node["cteRelations"]:
                        name = {str(entry["_1"]).lower()}
                        waiting.append((entry["_2"], seen | name if recursive else seen))
                        seen = seen | name
                    scopes.append((_end(part, at), seen))
                yield node, seen
                waiting.extend((value, seen) for field, value in node.items() if field != "cteRelations")
        elif isinstance(part, list):
            waiting.extend((value, names) for value in part)


def _names(parts) -> list[str]:
    """Name parts, which the plan gives as a list or as '[a, b]'."""
    parts = parts if isinstance(parts, list) else str(parts).strip("[]").split(", ")
    return [str(part).lower() for part in parts]


def _check(plan: list, tables: set[str]) -> None:
    for node, own in _nodes(plan):
        kind = str(node.get("class", "")).rsplit(".", 1)[-1]
        if any(name in kind for name in REFUSED_NODES):
            raise ReadOnlyViolation("the statement runs a script or builds names at run time")
        if kind == "UnresolvedFunction" and _names(node.get("nameParts"))[-1] in REFUSED_FUNCTIONS:
            raise ReadOnlyViolation("the statement calls a function that is not allowed")
        if kind == "UnresolvedRelation":
            name = _names(node["multipartIdentifier"])
            if len(name) > 1 or name[0] not in tables | own:
                raise ReadOnlyViolation(f"the statement reads outside the registered tables: {'.'.join(name)}")


@contextmanager
def _registered(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """``tables`` as temporary views; the caller's own views of those names are put back afterwards."""
    catalog = spark.catalog
    own = {name: spark.table(name) for name in tables if catalog.tableExists(name) and catalog.getTable(name).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            catalog.dropTempView(name)
            if name in own:
                own[name].createTempView(name)


def read_only_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                  args: dict | None = None) -> DataFrame:
    """Run ``sql`` over ``tables``, named as given, or refuse it."""
    text = _without_ending(sql)
    _check(_parsed(spark, text), {name.lower() for name in tables})
    with _registered(spark, tables):
        return spark.sql(text, args or None)


def sql_batch(spark: SparkSession, statements: dict[str, str], tables: dict[str, DataFrame]) -> DataFrame:
    """(name, accepted, row_count) for each named statement, run read-only one after the other.

    A statement that is refused, or names a column that does not exist, runs no
    part of itself and does not stop the others. One that fails while it runs
    is accepted but has no row count.
    """
    outcomes = []
    for name, text in statements.items():
        accepted, rows = False, None
        try:
            result = read_only_sql(spark, text, tables)
            accepted = True
            rows = result.count()
        except (ReadOnlyViolation, PySparkException):
            pass
        outcomes.append((name, accepted, rows))
    return spark.createDataFrame(outcomes, "name string, accepted boolean, row_count long")
