"""Model slopes of many formulas: only what can change them is worked out, and they equal those of the plain rules."""

from __future__ import annotations

import numpy as np
import pytest

from slopefit.functions import formula as fm
from slopefit.operators import batch_scoring as bs


def tree(name: str, *operands: str) -> str:
    return '{"function":"%s","operands":[%s]}' % (name, ",".join(operands)) if operands else '{"function":"%s"}' % name


X, Y, Z = tree("var_0"), tree("var_1"), tree("var_2")
FORMULAS = [
    tree("mul", X, Y), tree("mul", X, Y, Z), tree("div", X, Y, Z, X), tree("minus", tree("exp", X), Y), tree("plus", X), tree("plus", X, tree("mul", tree("3"), Y)),
    tree("sin", tree("mul", X, Y)), tree("cos", tree("plus", X, tree("sin", Y))), tree("tan", tree("div", Y, X)), tree("exp", tree("mul", X, tree("0"))), tree("minus", X, X, Y),
    tree("div", X, tree("cos", Y), tree("cos", Y), X), tree("mul", tree("div", tree("1"), tree("-0.0")), X, Y), tree("sin", X), tree("exp", Y), tree("mul", Z, tree("2")),
]


def plain_slopes(text: str, columns: dict[int, np.ndarray]) -> np.ndarray:
    node = fm.parse_formula(text, max_var=None)
    by_0, by_1 = (fm.evaluate_numpy(fm.derivative(node, j), columns, len(columns[0])) for j in (0, 1))
    with np.errstate(all="ignore"):
        return by_1 / by_0


def columns_of(kind: str) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(4)
    if kind == "odd":
        return {j: rng.choice([0.0, -0.0, 1, -2.5, np.inf, -np.inf, np.nan, 1e200, 1e-200, 710], 3000) for j in range(4)}
    return {0: 1.86e12 + np.arange(3000.0) * 977, **{j: 1 + rng.random(3000) for j in (1, 2, 3)}}


@pytest.mark.parametrize("kind", ["ticks", "odd"])
def test_slopes_equal_the_plain_rules(kind):
    columns = columns_of(kind)
    with np.errstate(all="ignore"):
        slopes = bs.Program().slopes(columns)
        for text in FORMULAS:
            found, expected = slopes(text), plain_slopes(text, columns)
            finite = np.isfinite(expected)
            assert (np.isfinite(found) == finite).all() and (found[finite] == expected[finite]).all(), text


@pytest.mark.parametrize("kind", ["ticks", "odd"])
def test_sums_of_errors_equal_the_plain_rules(kind, monkeypatch):
    monkeypatch.setattr(bs, "SLICE_ROWS", 1024)
    monkeypatch.setattr(bs, "MOST_VALUES", 5)
    columns, observed = columns_of(kind), np.random.default_rng(1).normal(size=3000) * 1e6
    with np.errstate(all="ignore"):
        found = bs._errors(bs.Program(), list(enumerate(FORMULAS)), list(columns.values()), observed)
        for i, text in enumerate(FORMULAS):
            errors = np.log(np.abs(observed - plain_slopes(text, columns)) + 1)
            errors = errors[np.isfinite(errors)]
            assert found[i][0] == len(errors) and found[i][1] == pytest.approx(errors.sum(), rel=1e-12), text


def test_only_what_changes_a_slope_is_worked_out():
    program, columns = bs.Program(), columns_of("ticks")
    assert program.slope(tree("exp", tree("sin", Y))) is None  # without var_0 no slope is finite
    rows = bs.Slice(program, columns)
    rows.value(program.slope(tree("mul", X, Y)))
    assert len(rows.made) == 1  # of the slope var_0 / var_1, only the division
