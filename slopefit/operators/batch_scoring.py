"""Scoring many formulas, given as data, against many series at once.

When formulas come from a table (the submitted library, request bodies) they
cannot become Column expressions, so evaluation runs in Arrow-batched
``mapInArrow`` tasks with NumPy, while Spark does the partitioning, joins and
aggregation:

1. The series is cut into blocks of at most ``block_rows`` consecutive rows
   per file; each block becomes one row holding its columns as arrays. Rows
   without a finite observed slope are only counted.
2. The tasks (file, method, formula) of a file are hashed into chunks of
   about ``chunk_tasks``; each chunk becomes one row holding its formulas.
3. Each chunk is paired with every block of its file through an equi-join on
   ``(file_id, block)``, so a file with many blocks spreads over many tasks.
4. A task evaluates its chunk's formulas and exact derivatives on its block
   and emits partial sums; Spark adds them up per formula task.

Only slopes of the pair (0, 1) are scored here, which is what requests and
library scoring use.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.functions.columns import is_finite
from slopefit.operators.slopes import METHODS, observed_slope
from slopefit.session import shared_dir
from slopefit.shipping import ship_package

TASK_KEYS = ["file_id", "method", "tree"]
PARTIAL_SCHEMA = "task long, n_rows long, n_finite long, sum_finite double"
PARTIAL_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
NAN = float("nan")
FUNCTIONS = {"plus": np.add, "minus": np.subtract, "mul": np.multiply, "div": np.divide, "sin": np.sin, "cos": np.cos, "tan": np.tan, "exp": np.exp}
BLOCK_ROWS = 32768
#: Formulas that meet a block of rows at once; the block is copied for every further chunk of them.
CHUNK_TASKS = 4096
#: Rows a task evaluates at a time.
SLICE_ROWS = 16384
#: Values of sub-expressions held for a slice of rows before they are dropped.
MOST_VALUES = 100
#: Rows on which formulas are tried for whether the last digit of a sine matters.
TRIED_ROWS = 200
#: Operations of compiled formulas that a task keeps for its next blocks.
MOST_OPERATIONS = 100_000


def series_blocks(series: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per ``(file_id, block)`` with the block's columns as arrays."""
    row = F.struct(
        "row_idx",
        *[F.coalesce(F.col(f"var_{j}"), F.lit(NAN)).alias(f"v{j}") for j in range(4)],
        F.coalesce(observed_slope("backward", 0, 1), F.lit(NAN)).alias("ob"),
        (F.col("has_prev") & observed_slope("backward", 0, 1).isNotNull()).alias("hb"),
        F.coalesce(observed_slope("central", 0, 1), F.lit(NAN)).alias("oc"),
        (F.col("has_prev") & F.col("has_next") & observed_slope("central", 0, 1).isNotNull()).alias("hc"),
    )
    blocks = series.select("file_id", F.floor(F.col("row_idx") / block_rows).cast("long").alias("block"), row.alias("r"))
    grouped = blocks.groupBy("file_id", "block").agg(F.collect_list("r").alias("rows"))
    fields = ["v0", "v1", "v2", "v3", "ob", "hb", "oc", "hc"]
    return grouped.select("file_id", "block", *[F.transform("rows", _field(f)).alias(f) for f in fields])


def error_blocks(series: DataFrame, methods: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per ``(file_id, block)`` with arrays of the rows that can have a finite error: those with a finite observed slope by any of ``methods``.

    ``n_<method>`` counts all rows that have an observed slope.
    """
    observed = {m: observed_slope(m, 0, 1) for m in methods}
    values = {f"v{j}": F.coalesce(F.col(f"var_{j}"), F.lit(NAN)) for j in range(4)}
    row = F.struct(*[c.alias(name) for name, c in (values | {m: F.coalesce(o, F.lit(NAN)) for m, o in observed.items()}).items()])
    usable = functools.reduce(lambda a, b: a | b, [F.coalesce(is_finite(o), F.lit(False)) for o in observed.values()], F.lit(False))
    block = F.floor(F.col("row_idx") / block_rows).cast("long").alias("block")
    rows = series.select("file_id", block, F.when(usable, row).alias("r"), *[o.isNotNull().alias(f"has_{m}") for m, o in observed.items()])
    grouped = rows.groupBy("file_id", "block").agg(F.collect_list("r").alias("rows"), *[F.count_if(f"has_{m}").alias(f"n_{m}") for m in methods])
    return grouped.select("file_id", "block", *[f"n_{m}" for m in methods], *[F.transform("rows", _field(f)).alias(f) for f in [*values, *methods]])


def _field(name: str):
    return lambda r: r[name]


class Program:
    """Formulas of one task compiled into a shared list of operations.

    Every distinct subtree (by operator and operand ids) becomes one
    operation, so subtrees shared between a formula, its derivatives and
    other formulas are evaluated once per slice of rows.

    A derivative is mostly made of zeros and ones. Terms that are zero on every row are left out of sums, which takes nothing away
    from the exact rules: a product with zero is zero only if the other factor is finite on all rows of the slice, which is looked up.
    """

    def __init__(self) -> None:
        self.index: dict[tuple, int] = {}
        self.ops: list[tuple] = []
        self.turns: list[bool] = []  # whether a sine or cosine has a part in it
        self.compiled: dict[str, int] = {}

    def _operation(self, kind: str, arg) -> int:
        # constants are told apart by their text, as 0.0 equals -0.0
        op = self.index.setdefault((kind, repr(arg) if kind == "const" else arg), len(self.ops))
        if op == len(self.ops):
            self.ops.append((kind, arg))
            self.turns.append(kind in ("sin", "cos") or kind in FUNCTIONS and any(self.turns[a] for a in arg))
        return op

    def _join(self, kind: str, *args: int) -> int:
        """The operation ``kind`` on one or two others, worked out now if these are constants."""
        given = [self.ops[a] for a in args]
        if all(k == "const" for k, _ in given):
            with np.errstate(all="ignore"):
                return self._operation("const", float(fm.apply_numpy(kind, [np.array([v]) for _, v in given], 1)[0]))
        if kind == "mul" and ("const", 1.0) in given:
            return args[1 - given.index(("const", 1.0))]
        if kind in ("plus", "minus") and given[1][0] == "zero":
            return args[0]
        return self._operation(kind, args)

    def add(self, node: tuple) -> int:
        """The operation that computes ``node``; its subtrees are added before it."""
        seen: dict[int, int] = {}
        waiting = [node]
        while waiting:
            current = waiting[-1]
            kind = current[0]
            leaf = kind in ("var", "const")
            missing = [] if leaf else [c for c in current[1] if id(c) not in seen]
            if missing:
                waiting += missing
                continue
            waiting.pop()
            if leaf:
                op = self._operation("zero", None) if current is fm.ZERO else self._operation(kind, current[1])
            elif len(current[1]) == 1:
                op = seen[id(current[1][0])]
                op = self._join(kind, op) if kind in fm.UNARY_OPS else op
            else:
                op = functools.reduce(lambda a, b: self._join(kind, a, b), [seen[id(c)] for c in current[1]])
            seen[id(current)] = op
        return seen[id(node)]

    def slope(self, tree: str) -> int | None:
        """The operation for a formula's model slope of the pair (0, 1); None if it is finite on no row.

        Without ``var_0`` the derivative by it is zero or not a number on every row, whatever the values, and so is a divisor of no finite slope.
        """
        if tree not in self.compiled:
            node = fm.parse_formula(tree, max_var=None)
            by = [self.add(fm.derivative(node, j)) for j in (1, 0)] if 0 in fm.variables(node) else None
            self.compiled[tree] = by and self._operation("div", tuple(by))
        return self.compiled[tree]

    def slopes(self, cols: dict[int, np.ndarray]) -> Callable[[str], np.ndarray]:
        """A function from a formula's text to its model slopes of the pair (0, 1) on one slice of rows."""
        rows = Slice(self, cols)

        def slope(tree: str) -> np.ndarray:
            op = self.slope(tree)
            if len(rows.values) > MOST_VALUES:
                rows.values, rows.finite, rows.made = {}, {}, []
            found = NAN if op is None else rows.value(op)
            return found if isinstance(found, np.ndarray) else np.full(len(cols[0]), 0.0 if found is None else found)

        return slope


class Slice:
    """Values of a program's operations on some rows: an array, one number for all rows, or None for a term that is zero on all of them.

    With ``fast``, sines and cosines come from the tangent of half the angle. NumPy finds it several times faster for angles as large as
    epoch times, but their last digit may differ.
    """

    def __init__(self, program: Program, cols: dict[int, np.ndarray], fast: bool = False, spare: list[np.ndarray] | None = None) -> None:
        self.ops = program.ops
        self.cols = cols
        self.fast = fast
        self.values: dict[int, np.ndarray | float | None] = {}
        self.finite: dict[int, bool] = {}
        self.made: list[np.ndarray] = []
        self.spare = [] if spare is None else spare

    def forget(self) -> None:
        """Drop all values; their arrays are written anew, which is faster than asking for memory again."""
        self.spare += self.made
        self.values, self.finite, self.made = {}, {}, []

    def value(self, op: int) -> np.ndarray | float | None:
        values, waiting = self.values, [op]
        while waiting:
            current = waiting[-1]
            if current in values:
                waiting.pop()
                continue
            kind, arg = self.ops[current]
            if kind in ("var", "const", "zero"):
                values[current] = self.cols[arg] if kind == "var" else arg
                continue
            missing = [c for c in arg if c not in values]
            if missing:
                waiting += missing
            else:
                values[current] = self._apply(kind, arg)
        return values[op]

    def _all_finite(self, op: int) -> bool:
        if op not in self.finite:
            found = self.values[op]
            # a finite sum has only finite terms, and is found faster
            self.finite[op] = bool(np.isfinite(np.sum(found)) or np.isfinite(found).all())
        return self.finite[op]

    def _room(self) -> np.ndarray:
        self.made.append(self.spare.pop() if self.spare else np.empty(len(self.cols[0])))
        return self.made[-1]

    def _apply(self, kind: str, arg: tuple) -> np.ndarray | float | None:
        a, b = self.values[arg[0]], self.values[arg[-1]]
        if kind in ("sin", "cos") and self.fast:
            return self._from_half_angle(kind, arg[0])
        if kind in fm.UNARY_OPS:
            return FUNCTIONS[kind](a, out=self._room())
        if kind == "plus" and (a is None or b is None):
            return b if a is None else a
        if kind == "minus" and (a is None or b is None):
            return a if b is None else np.negative(b, out=self._room())
        if kind == "mul" and (a is None or b is None):
            other = arg[0] if b is None else arg[1]
            return None if self.values[other] is None or self._all_finite(other) else self.values[other] * 0.0
        if kind == "div" and b is None:
            return NAN  # what is divided by zero is finite on no row
        if kind == "div" and a is None:
            return None if self._all_finite(arg[1]) and np.all(b) else np.divide(0.0, b)
        return FUNCTIONS[kind](a, b, out=self._room())

    def _from_half_angle(self, kind: str, angle: int) -> np.ndarray:
        half = self.values.get(~angle)
        if half is None:
            half = np.multiply(self.values[angle], 0.5, out=self._room())
            self.values[~angle] = np.tan(half, out=half)
        found = np.multiply(half, half, out=self._room())
        if kind == "sin":  # 2 t / (1 + t t)
            found += 1.0
            np.divide(half, found, out=found)
            found *= 2.0
            return found
        found += 1.0  # (1 - t t) / (1 + t t)
        np.divide(2.0, found, out=found)
        found -= 1.0
        # digits are lost near the zeros
        small = np.flatnonzero(np.abs(found) < 0.01)
        if len(small):
            found[small] = np.cos(np.broadcast_to(self.values[angle], found.shape)[small])
        return found


def _steady(program: Program, ops: list[int], cols: dict[int, np.ndarray]) -> dict[int, bool]:
    """Whether each slope stays the same if sines differ in their last digit.

    It doesn't where equal terms cancel out: what is left then is rounding, or nothing, and decides whether the slope is finite.
    """
    fast, exact = (Slice(program, cols, f) for f in (True, False))
    found = {}
    for op in ops:
        if not program.turns[op]:
            found[op] = True
            continue
        if len(fast.values) > MOST_VALUES:
            fast.forget()
            exact.forget()
        a, b = (np.asarray(0.0 if v is None else v) for v in (fast.value(op), exact.value(op)))
        found[op] = np.allclose(a, b, rtol=1e-9, atol=0, equal_nan=True)
    return found


def _errors(program: Program, tasks: list[tuple[int, str]], cols: list[np.ndarray], observed: np.ndarray) -> dict[int, tuple[int, float]]:
    """Number and sum of the finite errors of each formula against finite observed slopes."""
    asked = [(task, program.slope(tree)) for task, tree in tasks]
    sums = {op: [0, 0.0] for _, op in asked}
    steady = _steady(program, [op for op in sums if op is not None], {j: v[:: len(v) // TRIED_ROWS + 1] for j, v in enumerate(cols)})
    spare: list[np.ndarray] = []
    for lo in range(0, len(observed), SLICE_ROWS):
        seen = observed[lo : lo + SLICE_ROWS]
        part = {j: v[lo : lo + SLICE_ROWS] for j, v in enumerate(cols)}
        spare = [a for a in spare if len(a) == len(seen)]
        rows = {fast: Slice(program, part, fast, spare) for fast in (True, False)}
        error = np.empty(len(seen))
        for op, fast in steady.items():
            total = sums[op]
            if len(rows[fast].values) > MOST_VALUES:
                rows[fast].forget()
            slope = rows[fast].value(op)
            if slope is None:
                slope = 0.0
            if not isinstance(slope, np.ndarray) and not np.isfinite(slope):
                continue
            np.subtract(seen, slope, out=error)
            np.abs(error, out=error)
            np.add(error, 1.0, out=error)
            np.log(error, out=error)
            n, added = len(error), error.sum()
            if not np.isfinite(added):
                finite = error[np.isfinite(error)]
                n, added = len(finite), finite.sum()
            total[0] += n
            total[1] += float(added)
        for part_rows in rows.values():
            part_rows.forget()
    return {task: tuple(sums[op]) for task, op in asked}


def _evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    program = Program()
    for batch in batches:
        # one block at a time: as Python objects, the formulas of a whole batch would take hundreds of megabytes
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            tasks = row["tasks"].as_py()
            if len(program.ops) > MOST_OPERATIONS:
                program = Program()
            values = [row[f"v{j}"].values.to_numpy(zero_copy_only=False) for j in range(4)]
            out = []
            for method in METHODS:
                own = [(t["task"], t["tree"]) for t in tasks if t["method"] == method]
                if own:
                    observed = row[method].values.to_numpy(zero_copy_only=False)
                    usable, n_rows = np.isfinite(observed), row[f"n_{method}"].as_py()
                    with np.errstate(all="ignore"):
                        found = _errors(program, own, [v[usable] for v in values], observed[usable])
                    out += [(task, n_rows, n, total) for task, (n, total) in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PARTIAL_TYPES)], ["task", "n_rows", "n_finite", "sum_finite"])


def tasks_by_block(blocks: DataFrame, tasks: DataFrame, fields: list[str], chunk_tasks: int = CHUNK_TASKS) -> DataFrame:
    """Each block of a file beside its tasks, in chunks: the block's arrays and ``tasks``, an array of ``fields``."""
    file_blocks = blocks.groupBy("file_id").agg(F.max("block").alias("_last_block"))
    per_file = tasks.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.pmod(F.xxhash64(*fields), F.ceil(F.col("_n") / chunk_tasks).cast("long"))
    chunks = tasks.join(per_file, "file_id").groupBy("file_id", chunk.alias("chunk")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("tasks"))
    spread = chunks.join(file_blocks, "file_id").select(
        "file_id", "tasks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last_block"))).alias("block")
    )
    return spread.join(blocks, ["file_id", "block"]).drop("block")


def score_tasks(series: DataFrame, tasks: DataFrame, block_rows: int = BLOCK_ROWS, chunk_tasks: int = CHUNK_TASKS) -> DataFrame:
    """Scores of distinct ``(file_id, method, tree)`` tasks on ``series``.

    ``series`` needs ``file_id``, ``row_idx``, ``var_0..var_3`` and the neighbour
    columns; ``tree`` holds canonical formula JSON whose variables exist in
    the task's file. Tasks whose file has no rows get ``n_rows`` 0.
    """
    # The task list feeds three branches; writing it once keeps the formula
    # decoding upstream of it from running three times, and the numbers as they are.
    shared_dir(series.sparkSession)
    tasks = tasks.select(*TASK_KEYS).distinct().withColumn("task", F.monotonically_increasing_id()).checkpoint(eager=True)
    methods = sorted(r["method"] for r in tasks.select("method").distinct().collect())
    blocks = error_blocks(series, methods, block_rows).checkpoint()
    work = tasks_by_block(blocks, tasks, ["method", "tree", "task"], chunk_tasks)
    ship_package(series.sparkSession)
    partial = work.mapInArrow(_evaluate, PARTIAL_SCHEMA)
    sums = partial.groupBy("task").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_finite", "sum_finite")])
    out = tasks.join(sums, "task", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_finite = F.coalesce(F.col("n_finite"), F.lit(0)).cast("long")
    finite_score = F.when(n_finite > 0, -F.try_divide(F.col("sum_finite"), n_finite.cast("double")))
    score = F.when(n_rows > 0, F.when(n_finite == n_rows, finite_score).otherwise(F.lit(fm.FLOOR_SCORE)))
    return out.select(*TASK_KEYS, n_rows.alias("n_rows"), n_finite.alias("n_finite"), score.alias("score"), finite_score.alias("finite_score"))
