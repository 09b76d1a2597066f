"""Resolve chains of any length to their terminal nodes without collecting them to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from policymart.operators.aggregates import union_all
from policymart.sources.scratch import Scratch


def resolve_terminal_nodes(
    edges: DataFrame, by: Sequence[str], node: str, successor: str
) -> DataFrame:
    """Replace each edge's successor with the terminal node of its chain.

    Within each ``by`` group, the graph must be acyclic with at most one outgoing edge per node.
    Uses pointer jumping: each iteration advances every unresolved edge to its successor's
    successor, so a chain of n edges takes about log2(n) iterations. Each iteration is
    materialized, and resolved edges are not rewritten.
    """
    scratch = Scratch(edges.sparkSession)
    unresolved = scratch.materialize(edges.select(*by, node, successor))
    resolved = []
    while not unresolved.isEmpty():
        next_hops = union_all([unresolved, *resolved]).select(
            *by, col(node).alias(successor), col(successor).alias("_onward")
        )
        joined = scratch.materialize(
            unresolved.join(next_hops, [*by, successor], "left")
        )
        resolved.append(joined.filter(isnull("_onward")).select(*by, node, successor))
        unresolved = joined.filter(isnotnull("_onward")).select(
            *by, node, col("_onward").alias(successor)
        )
    return union_all([unresolved, *resolved])
