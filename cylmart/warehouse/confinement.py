"""Validation of a query's data sources against an allowlist, using Spark's unresolved logical plan."""

from collections.abc import Collection, Iterator
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Built-in table-valued functions that generate rows from their arguments alone.
_GENERATORS = {"range", "stack", "json_tuple"} | {
    name + suffix
    for name in ("explode", "posexplode", "inline")
    for suffix in ("", "_outer")
}
_DYNAMIC_IDENTIFIER = "IDENTIFIER(...)"


def _iter_java(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _has_identifier_clause(spark: SparkSession, query: str) -> bool:
    """Detect an IDENTIFIER clause from the lexer tokens, since the parser inlines it when its argument is constant."""
    if "IDENTIFIER" not in query.upper():
        return False
    char_stream = spark._jvm.org.antlr.v4.runtime.CharStreams.fromString(query.upper())
    tokens = spark._jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer(
        char_stream
    ).getAllTokens()
    return ("IDENTIFIER", "(") in pairwise(
        token.getText() for token in tokens if token.getChannel() == 0
    )


def find_disallowed_sources(
    spark: SparkSession, query: str, allowed_names: Collection[str]
) -> Iterator[str]:
    """Yield the sources a query reads other than `allowed_names` and its own CTEs. Non-query statements fail to parse."""
    stack = [
        (
            spark._jsparkSession.sessionState().sqlParser().parseQuery(query),
            frozenset(allowed_names),
        )
    ]
    if _has_identifier_clause(spark, query):
        yield _DYNAMIC_IDENTIFIER
    iterable_class, product_class = map(
        spark._jvm.Class.forName, ("scala.collection.Iterable", "scala.Product")
    )
    normalize_case = (
        str
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    while stack:
        node, scope = stack.pop()
        if not isinstance(node, JavaObject):
            continue
        if iterable_class.isInstance(node):
            stack += [(item, scope) for item in _iter_java(node.iterator())]
            continue
        node_type = node.productPrefix() if product_class.isInstance(node) else None
        if node_type == "UnresolvedWith":
            for cte in _iter_java(node.cteRelations().iterator()):
                previous_scope, scope = scope, scope | {normalize_case(cte._1())}
                stack.append(
                    (cte._2(), scope if node.allowRecursion() else previous_scope)
                )
            stack.append((node.child(), scope))
        elif node_type == "UnresolvedRelation":
            name_parts = node.multipartIdentifier()
            if name_parts.size() > 1 or normalize_case(name_parts.head()) not in scope:
                yield name_parts.mkString(".")
        elif (
            node_type == "UnresolvedTableValuedFunction"
            and node.name().mkString(".").lower() not in _GENERATORS
        ):
            yield node.name().mkString(".")
        elif node_type:
            stack += [(field, scope) for field in _iter_java(node.productIterator())]
