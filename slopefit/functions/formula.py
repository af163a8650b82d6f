"""Formula trees: validation, canonical JSON, exact derivatives and evaluation.

A formula arrives as JSON text or an already decoded object of the form
``{"function": NAME, "operands": [...]}``. This module turns it into an
immutable tree of tuples, which is small driver-side or per-row data:

* ``("var", n)`` -- column ``var_n``; a name written otherwise, such as ``var_01``, follows as a third part
* ``("const", value, text)`` -- a constant; ``text`` is its canonical JSON
* ``(op, (child, ...))`` -- one of the operators below

Trees are compiled to Spark ``Column`` expressions by
:mod:`slopefit.functions.columns`; :func:`evaluate_numpy` evaluates the same
tree on NumPy arrays, which is what the many-formula scorer runs inside
Arrow-batched tasks.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np

# Operators that take one or more operands, and those that take exactly one.
NARY_OPS = ("plus", "minus", "mul", "div")
UNARY_OPS = ("sin", "cos", "tan", "exp")
VOCABULARY = NARY_OPS + UNARY_OPS

# A plain decimal number: sign, digits, optional point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_DECIMAL_RE = re.compile(PLAIN_DECIMAL)
_VARIABLE_RE = re.compile(r"^var_([0-9]+)$")

# Highest variable index a series carries (var_0 is time, var_1..var_3 values).
MAX_SERIES_VAR = 3

FLOOR_SCORE = -1.7976931348623157e308


class FormulaError(ValueError):
    """A formula tree that does not follow the vocabulary."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


class _RawNumber(str):
    """A JSON number kept as the exact text it was written with."""


def _reject_constant(text: str) -> Any:
    raise ValueError(f"not a JSON number: {text}")


def decode_json(text: str) -> Any:
    """Decode JSON text, keeping numbers as their source text."""
    return json.loads(
        text,
        parse_float=_RawNumber,
        parse_int=_RawNumber,
        parse_constant=_reject_constant,
    )


def _check_shape(obj: Any) -> None:
    """Every node must be an object whose operands, if any, form a list of objects."""
    stack = [obj]
    while stack:
        node = stack.pop()
        if not isinstance(node, dict):
            raise FormulaError("bad_json", "a node is not a JSON object")
        if "operands" in node:
            ops = node["operands"]
            if not isinstance(ops, list):
                raise FormulaError("bad_json", "operands is not a list")
            for child in ops:
                if not isinstance(child, dict):
                    raise FormulaError("bad_json", "an operand is not a JSON object")
            stack.extend(ops)


def _constant_node(text: str) -> tuple:
    return ("const", float(text), text)


def _checked_node(node: dict, max_var: int | None) -> tuple | str:
    """The finished node of a leaf, or the name of an operator with a fitting number of operands."""
    if "function" not in node or node["function"] is None:
        raise FormulaError("no_function", "a node has no function")
    name = node["function"]
    operands = node.get("operands") or []
    if isinstance(name, _RawNumber):
        if operands:
            raise FormulaError("bad_arity", f"constant {name} has operands")
        return _constant_node(str(name))
    if not isinstance(name, str):
        raise FormulaError("unknown_name", f"function name {name!r} is not a string")
    if name in NARY_OPS or name in UNARY_OPS:
        if name in UNARY_OPS and len(operands) != 1:
            raise FormulaError("bad_arity", f"{name} takes one operand, got {len(operands)}")
        if not operands:
            raise FormulaError("bad_arity", f"{name} needs at least one operand")
        return name
    match = _VARIABLE_RE.match(name)
    if match:
        index = int(match.group(1))
        if max_var is not None and index > max_var:
            raise FormulaError("unknown_name", f"{name} is beyond var_{max_var}")
        if operands:
            raise FormulaError("bad_arity", f"variable {name} has operands")
        return ("var", index) if name == f"var_{index}" else ("var", index, name)
    if _PLAIN_DECIMAL_RE.match(name):
        if operands:
            raise FormulaError("bad_arity", f"constant {name} has operands")
        return ("const", float(name), json.dumps(name, ensure_ascii=False))
    raise FormulaError("unknown_name", f"unknown function {name!r}")


def build_formula(obj: Any, max_var: int | None = MAX_SERIES_VAR) -> tuple:
    """The tree of a formula decoded by :func:`decode_json`; nodes are checked before their operands, left to right."""
    _check_shape(obj)
    waiting: list[tuple[dict, str | None]] = [(obj, None)]
    built: list[tuple] = []
    while waiting:
        node, operator = waiting.pop()
        if operator is not None:
            n = len(node["operands"])
            built[-n:] = [(operator, tuple(built[-n:]))]
            continue
        found = _checked_node(node, max_var)
        if isinstance(found, tuple):
            built.append(found)
        else:
            waiting.append((node, found))
            waiting.extend((child, None) for child in reversed(node["operands"]))
    return built[0]


def parse_formula(tree: Any, max_var: int | None = MAX_SERIES_VAR) -> tuple:
    """Validate a formula given as JSON text or a decoded object; return its tree.

    ``max_var`` caps variable indices (``None`` for no cap). Raises
    :class:`FormulaError` with a reason code: ``null_tree``, ``bad_json``,
    ``no_function``, ``unknown_name`` or ``bad_arity``. Text nested deeper than
    Python's JSON decoder goes, several thousand operators, is ``bad_json``.
    """
    if tree is None:
        raise FormulaError("null_tree", "the formula is null")
    if isinstance(tree, str):
        try:
            obj = decode_json(tree)
        except (ValueError, RecursionError) as exc:
            raise FormulaError("bad_json", str(exc)) from None
    else:
        obj = _from_python(tree)
    return build_formula(obj, max_var)


def _from_python(obj: Any) -> Any:
    """Map an already decoded object onto the decoder's number convention."""
    if isinstance(obj, bool) or obj is None:
        return obj
    if isinstance(obj, (int, float)):
        return _RawNumber(json.dumps(obj))
    if isinstance(obj, dict):
        return {k: _from_python(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_from_python(v) for v in obj]
    return obj


# ---------------------------------------------------------------- tree facts


def fold(node: tuple, leaf: Callable[[tuple], Any], join: Callable[[tuple, list], Any]) -> Any:
    """Work a tree out from its leaves up: ``leaf(node)``, then ``join(node, results of its operands)``.

    It doesn't recurse, so trees may be deeper than Python's call stack.
    """
    waiting, results = [(node, False)], []
    while waiting:
        current, ready = waiting.pop()
        if current[0] in ("var", "const"):
            results.append(leaf(current))
        elif ready:
            n = len(current[1])
            results[-n:] = [join(current, results[-n:])]
        else:
            waiting.append((current, True))
            waiting.extend((child, False) for child in reversed(current[1]))
    return results[0]


def canonical_json(node: tuple) -> str:
    """Compact JSON with a fixed key order; constants keep their source text."""
    parts: list[str] = []
    waiting: list[tuple | str] = [node]
    while waiting:
        current = waiting.pop()
        if isinstance(current, str):
            parts.append(current)
        elif current[0] == "var":
            parts.append('{"function":"%s"}' % (current[2] if len(current) > 2 else f"var_{current[1]}"))
        elif current[0] == "const":
            parts.append('{"function":%s}' % current[2])
        else:
            parts.append('{"function":"%s","operands":[' % current[0])
            waiting.append("]}")
            for i, child in enumerate(reversed(current[1])):
                waiting += [",", child] if i else [child]
    return "".join(parts)


def formula_key(node: tuple, method: str) -> str:
    """A short name for results that belong to one formula and slope method."""
    return hashlib.sha1(f"{canonical_json(node)} {method}".encode()).hexdigest()[:12]


def variables(node: tuple) -> set[int]:
    return fold(node, lambda leaf: {leaf[1]} if leaf[0] == "var" else set(), lambda _, found: set().union(*found))


def max_variable(node: tuple) -> int | None:
    found = variables(node)
    return max(found) if found else None


def node_count(node: tuple) -> int:
    return fold(node, lambda _: 1, lambda _, counts: 1 + sum(counts))


def depth(node: tuple) -> int:
    return fold(node, lambda _: 1, lambda _, depths: 1 + max(depths))


def terms(node: tuple) -> list[str]:
    """Vocabulary term of every node: operator name, ``var_N`` or ``constant``."""
    out = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if cur[0] == "var":
            out.append(f"var_{cur[1]}")
        elif cur[0] == "const":
            out.append("constant")
        else:
            out.append(cur[0])
            stack.extend(cur[1])
    return out


def substitute_constant(tree: Any, placeholder: str, value: float) -> Any:
    """Copy of a decoded JSON tree with the leaf named ``placeholder`` set to ``value``."""
    if isinstance(tree, dict):
        out = dict(tree)
        if out.get("function") == placeholder and not out.get("operands"):
            out["function"] = repr(float(value))
        elif "operands" in out and isinstance(out["operands"], list):
            out["operands"] = [substitute_constant(c, placeholder, value) for c in out["operands"]]
        return out
    return tree


# ---------------------------------------------------------------- derivatives

ZERO = ("const", 0.0, '"0.0"')
ONE = ("const", 1.0, '"1.0"')
MINUS_ONE = ("const", -1.0, '"-1.0"')


def derivative(node: tuple, by: int) -> tuple:
    """Exact partial derivative by ``var_by`` as a new tree, without simplification.

    Rules: sums and differences term by term; the n-ary product rule with each
    operand differentiated in its own position; quotients as a left fold of
    ``(b*a' - a*b') / (b*b)``; the chain rule for sin, cos, tan and exp.
    """
    return fold(node, lambda leaf: ONE if leaf[:2] == ("var", by) else ZERO, _operator_derivative)


def _operator_derivative(node: tuple, slopes: list[tuple]) -> tuple:
    """Derivative of an operator, given those of its operands."""
    kind, ops = node
    if kind in ("plus", "minus"):
        return (kind, tuple(slopes))
    if kind == "mul":
        if len(ops) == 1:
            return ("mul", (slopes[0],))
        return ("plus", tuple(("mul", ops[:i] + (slope,) + ops[i + 1:]) for i, slope in enumerate(slopes)))
    if kind == "div":
        acc, acc_d = ops[0], slopes[0]
        for b, b_d in zip(ops[1:], slopes[1:]):
            numerator = ("minus", (("mul", (b, acc_d)), ("mul", (acc, b_d))))
            acc_d = ("div", (numerator, ("mul", (b, b))))
            acc = ("div", (acc, b))
        return acc_d
    u, u_d = ops[0], slopes[0]
    if kind == "sin":
        return ("mul", (("cos", (u,)), u_d))
    if kind == "cos":
        return ("mul", (MINUS_ONE, ("sin", (u,)), u_d))
    if kind == "tan":
        return ("div", (u_d, ("mul", (("cos", (u,)), ("cos", (u,))))))
    if kind == "exp":
        return ("mul", (node, u_d))
    raise ValueError(f"unknown node {kind}")


# ---------------------------------------------------------------- NumPy evaluation


def apply_numpy(kind: str, vals: list[np.ndarray], n: int) -> np.ndarray:
    """One operator on the values of its operands."""
    if kind == "plus":
        return sum(vals, np.zeros(n, dtype=np.float64))
    if kind in ("minus", "mul", "div"):
        step = {"minus": np.subtract, "mul": np.multiply, "div": np.divide}[kind]
        return functools.reduce(step, vals)
    return {"sin": np.sin, "cos": np.cos, "tan": np.tan, "exp": np.exp}[kind](vals[0])


def evaluate_numpy(node: tuple, columns: dict[int, np.ndarray], n: int) -> np.ndarray:
    """Evaluate a tree over float64 arrays with IEEE semantics; ``columns`` maps a variable index to its array."""

    def leaf(found: tuple) -> np.ndarray:
        return columns[found[1]] if found[0] == "var" else np.full(n, found[1], dtype=np.float64)

    with np.errstate(all="ignore"):
        return fold(node, leaf, lambda operator, values: apply_numpy(operator[0], values, n))


def evaluate_scalar(node: tuple, row: dict[int, float]) -> float:
    """Evaluate a tree at one point (used by tests and small checks)."""
    cols = {k: np.array([v], dtype=np.float64) for k, v in row.items()}
    return float(evaluate_numpy(node, cols, 1)[0])


@dataclass(frozen=True)
class FormulaFacts:
    """What validation reports about one submitted tree."""

    valid: bool
    reason: str | None
    canonical: str | None
    max_var: int | None
    n_nodes: int | None
    depth: int | None


def inspect_formula(tree: Any, max_var: int | None = None) -> FormulaFacts:
    """Validate a tree without raising and summarise it."""
    try:
        node = parse_formula(tree, max_var=max_var)
    except FormulaError as exc:
        return FormulaFacts(False, exc.reason, None, None, None, None)
    return FormulaFacts(True, None, canonical_json(node), max_variable(node), node_count(node), depth(node))


def is_finite(x: float | None) -> bool:
    return x is not None and math.isfinite(x)
