"""Compile formula trees into Spark ``Column`` expressions.

Everything stays JVM-side: a tree becomes ordinary arithmetic and
trigonometric expressions inside whole-stage codegen, with no Python UDF.

Two details matter for exactness and plan size:

* Division must be IEEE 754 (``x/0`` is a signed infinity, ``0/0`` NaN), but
  Spark's ``/`` raises under ANSI mode and returns null otherwise.
  :func:`ieee_div` keeps Spark's quotient for non-zero divisors and uses
  ``a * pow(b, -1)`` only when ``b`` is zero, which gives the IEEE result.
* That form names its operands more than once, and derivative trees repeat
  subtrees, so nested divisions would grow exponentially if inlined.
  :func:`with_trees` assigns each distinct non-leaf subtree its own column,
  one ``select`` per tree level, so every subtree is written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ieee_div(a: Column, b: Column) -> Column:
    """``a / b`` with IEEE semantics for a zero divisor; null if either is null."""
    return F.when(b == F.lit(0.0), a * F.pow(b, F.lit(-1.0))).otherwise(F.try_divide(a, b))


def is_finite(c: Column) -> Column:
    """True for numbers that are neither NaN nor infinite; null stays null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def var_column(index: int) -> str:
    return f"var_{index}"


def _leaf(node: tuple) -> Column:
    if node[0] == "var":
        return F.col(var_column(node[1]))
    return F.lit(float(node[1]))


def _apply(kind: str, args: list[Column]) -> Column:
    if kind == "plus":
        out = F.lit(0.0)
        for a in args:
            out = out + a
        return out
    if kind == "minus":
        out = args[0]
        for a in args[1:]:
            out = out - a
        return out
    if kind == "mul":
        out = args[0]
        for a in args[1:]:
            out = out * a
        return out
    if kind == "div":
        out = args[0]
        for a in args[1:]:
            out = ieee_div(out, a)
        return out
    if kind == "sin":
        return F.sin(args[0])
    if kind == "cos":
        return F.cos(args[0])
    if kind == "tan":
        return F.tan(args[0])
    if kind == "exp":
        return F.exp(args[0])
    raise ValueError(f"unknown node {kind}")


def tree_column(node: tuple) -> Column:
    """One inlined expression for a tree; fine for small trees without nesting."""
    if node[0] in ("var", "const"):
        return _leaf(node)
    return _apply(node[0], [tree_column(c) for c in node[1]])


def with_trees(df: DataFrame, outputs: dict[str, tuple], prefix: str = "_t") -> DataFrame:
    """Add one column per named tree, sharing every repeated subtree.

    Each distinct non-leaf subtree across all ``outputs`` gets a temporary
    column; levels are added bottom-up with one ``select`` each, then the
    temporaries are dropped. Catalyst collapses the projections wherever an
    expression is cheap or used once.
    """
    names: dict[tuple, str] = {}
    height: dict[tuple, int] = {}

    def visit(node: tuple) -> int:
        if node[0] in ("var", "const"):
            return 0
        if node in height:
            return height[node]
        h = 1 + max(visit(c) for c in node[1])
        height[node] = h
        names[node] = f"{prefix}{len(names)}"
        return h

    for tree in outputs.values():
        visit(tree)

    def ref(node: tuple) -> Column:
        if node[0] in ("var", "const"):
            return _leaf(node)
        return F.col(names[node])

    levels: dict[int, list[tuple]] = {}
    for node, h in height.items():
        levels.setdefault(h, []).append(node)
    out = df
    for h in sorted(levels):
        new_cols = [_apply(node[0], [ref(c) for c in node[1]]).alias(names[node]) for node in levels[h]]
        out = out.select("*", *new_cols)
    final = [ref(tree).alias(name) for name, tree in outputs.items()]
    keep = [c for c in df.columns if c not in outputs]
    return out.select(*keep, *final)
