"""Formula trees: values, exact derivatives, validation and canonical form."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from slopefit.functions import formula as fm


def f(name, *ops):
    node = {"function": name}
    if ops:
        node["operands"] = list(ops)
    return node


V0, V1 = f("var_0"), f("var_1")


def value(tree, row=(0.0,)):
    return fm.evaluate_scalar(fm.parse_formula(tree), dict(enumerate(row)))


def deriv(tree, row, by=0):
    node = fm.parse_formula(tree)
    return fm.evaluate_scalar(fm.derivative(node, by), dict(enumerate(row)))


# Formulas beside the same expression in Python, to be compared at several points.
PAIRED = [
    (f("plus", V0, f("mul", V1, V1), f("0.25")), lambda x, y: x + y * y + 0.25),
    (f("minus", f("exp", f("minus", V0, V1)), V1, f("4")), lambda x, y: math.exp(x - y) - y - 4),
    (f("div", f("cos", V1), f("plus", f("3.5"), f("mul", V0, V0))), lambda x, y: math.cos(y) / (3.5 + x * x)),
    (f("mul", f("sin", f("mul", V0, V1)), f("tan", f("div", V0, f("7")))), lambda x, y: math.sin(x * y) * math.tan(x / 7)),
    (f("div", V1, f("exp", V0), f("1.25")), lambda x, y: y / math.exp(x) / 1.25),
]
POINTS = [(0.4, 1.1), (-1.3, 0.7), (2.2, -0.6)]


@pytest.mark.parametrize("tree,plain", PAIRED)
def test_values_equal_the_plain_expression(tree, plain):
    for x, y in POINTS:
        assert value(tree, (x, y)) == pytest.approx(plain(x, y), rel=1e-12)


@pytest.mark.parametrize("tree,plain", PAIRED)
def test_derivatives_equal_the_limit_of_differences(tree, plain):
    h = 1e-6
    for x, y in POINTS:
        assert deriv(tree, (x, y), by=0) == pytest.approx((plain(x + h, y) - plain(x - h, y)) / (2 * h), rel=1e-6, abs=1e-8)
        assert deriv(tree, (x, y), by=1) == pytest.approx((plain(x, y + h) - plain(x, y - h)) / (2 * h), rel=1e-6, abs=1e-8)


def test_derivative_by_absent_variable_is_zero():
    assert deriv(f("sin", V0), (1,), by=999) == 0.0


def test_tan_and_multi_operand_div_have_derivatives():
    assert abs(deriv(f("tan", V0), (0.3,)) - 1 / math.cos(0.3) ** 2) < 1e-12
    # d/dx (x / 2 / x) = 0 everywhere away from 0.
    assert abs(deriv(f("div", V0, f("2.0"), V0), (1.7,))) < 1e-12


def test_zero_times_infinity_stays_nan():
    # d/dx of exp(x) * 0 at a point where exp overflows: inf * 0 is NaN, not folded away.
    assert math.isnan(deriv(f("mul", f("exp", V0), f("0.0")), (1000.0,)))


def test_single_operand_minus_and_div_return_the_operand():
    assert value(f("minus", f("4.0"))) == 4.0
    assert value(f("div", f("4.0"))) == 4.0


@pytest.mark.parametrize(
    "text,reason",
    [
        (None, "null_tree"),
        ('{"function": "plus", "operands": [', "bad_json"),
        ("[1, 2]", "bad_json"),
        ('{"function": "sin", "operands": {"function": "var_0"}}', "bad_json"),
        ('{"operands": []}', "no_function"),
        ('{"function": null}', "no_function"),
        ('{"function": "Sin", "operands": [{"function": "var_0"}]}', "unknown_name"),
        ('{"function": "pow", "operands": [{"function": "var_0"}]}', "unknown_name"),
        ('{"function": "var_x"}', "unknown_name"),
        ('{"function": "var_-1"}', "unknown_name"),
        ('{"function": "sin", "operands": [{"function": "var_0"}, {"function": "var_1"}]}', "bad_arity"),
        ('{"function": "plus"}', "bad_arity"),
        ('{"function": "var_0", "operands": [{"function": "var_1"}]}', "bad_arity"),
        ('{"function": "2.0", "operands": [{"function": "var_1"}]}', "bad_arity"),
    ],
)
def test_invalid_trees(text, reason):
    facts = fm.inspect_formula(text)
    assert not facts.valid and facts.reason == reason


def test_first_offending_node_in_depth_first_order():
    text = '{"function": "plus", "operands": [{"function": "pow"}, {"function": "sin"}]}'
    assert fm.inspect_formula(text).reason == "unknown_name"


def test_canonical_ignores_spacing_and_key_order_but_keeps_names():
    a = '{"operands": [ {"function":"var_01"}, {"function": 2.50} ], "function": "mul"}'
    b = '{"function":"mul","operands":[{"function":"var_01"},{"function":2.50}]}'
    ca, cb = fm.inspect_formula(a).canonical, fm.inspect_formula(b).canonical
    assert ca == cb == '{"function":"mul","operands":[{"function":"var_01"},{"function":2.50}]}'
    assert fm.inspect_formula('{"function": "2"}').canonical != fm.inspect_formula('{"function": "2.0"}').canonical
    assert fm.inspect_formula('{"function": "plus", "operands": []}').reason == "bad_arity"


def test_shape_facts():
    facts = fm.inspect_formula(json.dumps(f("plus", f("sin", f("var_17")), f("1.0"))))
    assert (facts.max_var, facts.n_nodes, facts.depth) == (17, 4, 3)
    assert fm.parse_formula(json.dumps(f("var_17")), max_var=None) == ("var", 17)
    with pytest.raises(fm.FormulaError):
        fm.parse_formula(json.dumps(f("var_17")))


def _random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.25:
        return f(rng.choice(["var_0", "var_1", "0.5", "2.0"]))
    op = rng.choice(fm.VOCABULARY)
    if op in fm.UNARY_OPS:
        return f(op, _random_tree(rng, depth - 1))
    return f(op, *[_random_tree(rng, depth - 1) for _ in range(rng.randint(1, 3))])


def test_derivatives_agree_with_finite_differences():
    rng = random.Random(3)
    checked = 0
    for _ in range(300):
        node = fm.parse_formula(_random_tree(rng, 3))
        x, y, h = rng.uniform(0.5, 1.5), rng.uniform(0.5, 1.5), 1e-6
        for by in (0, 1):
            at = lambda dx: fm.evaluate_scalar(node, {0: x + (dx if by == 0 else 0), 1: y + (dx if by == 1 else 0)})
            exact = fm.evaluate_scalar(fm.derivative(node, by), {0: x, 1: y})
            numeric = (at(h) - at(-h)) / (2 * h)
            if not (np.isfinite(exact) and np.isfinite(numeric)) or abs(exact) > 1e4:
                continue
            assert abs(exact - numeric) <= 1e-4 * max(1.0, abs(exact)), (fm.canonical_json(node), by)
            checked += 1
    assert checked > 100
