"""Arrow-batched helpers for JSON that Spark cannot type: formula trees and request bodies.

Formula trees nest to any depth, so no fixed schema can read them. These
Pandas UDFs decode one batch of strings at a time with :mod:`json` and the
validation rules of :mod:`slopefit.functions.formula`; they return flat
structs, and all grouping, joining and counting stays in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopefit.functions import formula as fm

FORMULA_FACTS = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("max_var", T.IntegerType()),
        T.StructField("n_nodes", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ]
)


def _formula_facts(text) -> dict:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return {"valid": False, "reason": "null_tree", "canonical": None, "max_var": None, "n_nodes": None, "depth": None, "terms": None}
    try:
        node = fm.parse_formula(text, max_var=None)
    except fm.FormulaError as exc:
        return {"valid": False, "reason": exc.reason, "canonical": None, "max_var": None, "n_nodes": None, "depth": None, "terms": None}
    return {
        "valid": True,
        "reason": None,
        "canonical": fm.canonical_json(node),
        "max_var": fm.max_variable(node),
        "n_nodes": fm.node_count(node),
        "depth": fm.depth(node),
        "terms": fm.terms(node),
    }


@F.pandas_udf(FORMULA_FACTS)
def formula_facts(trees: pd.Series) -> pd.DataFrame:
    """Validity, reason, canonical JSON and shape of each formula tree text."""
    return pd.DataFrame([_formula_facts(t) for t in trees], columns=FORMULA_FACTS.fieldNames())


REQUEST_FACTS = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("input_file", T.StringType()),
        T.StructField("has_function", T.BooleanType()),
        T.StructField("numdiff_present", T.BooleanType()),
        T.StructField("numdiff_raw", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("function_json", T.StringType()),
        T.StructField("function_max_var", T.IntegerType()),
        T.StructField("extra_keys", T.ArrayType(T.StringType())),
    ]
)

_REQUEST_KEYS = {"inputFile", "function", "numdiff"}


def _request_facts(body) -> dict:
    out = {
        "is_object": False,
        "input_file": None,
        "has_function": False,
        "numdiff_present": False,
        "numdiff_raw": None,
        "method": None,
        "function_json": None,
        "function_max_var": None,
        "extra_keys": [],
    }
    if body is None or (isinstance(body, float) and pd.isna(body)):
        return out
    try:
        obj = fm.decode_json(body)
    except (ValueError, RecursionError):
        return out
    if not isinstance(obj, dict):
        return out
    out["is_object"] = True
    path = obj.get("inputFile")
    out["input_file"] = path if isinstance(path, str) and not isinstance(path, fm._RawNumber) else None
    out["has_function"] = "function" in obj
    out["numdiff_present"] = "numdiff" in obj
    raw = obj.get("numdiff")
    out["numdiff_raw"] = raw if isinstance(raw, str) and not isinstance(raw, fm._RawNumber) else None
    if not out["numdiff_present"]:
        out["method"] = "backward"
    elif out["numdiff_raw"] in ("backward", "central"):
        out["method"] = out["numdiff_raw"]
    if isinstance(obj.get("function"), dict):
        try:
            node = fm.build_formula(obj["function"], max_var=None)
            out["function_json"] = fm.canonical_json(node)
            out["function_max_var"] = fm.max_variable(node)
        except fm.FormulaError:
            pass
    out["extra_keys"] = sorted(k for k in obj if k not in _REQUEST_KEYS)
    return out


@F.pandas_udf(REQUEST_FACTS)
def request_facts(bodies: pd.Series) -> pd.DataFrame:
    """Typed fields of each request body (route-independent)."""
    return pd.DataFrame([_request_facts(b) for b in bodies], columns=REQUEST_FACTS.fieldNames())
