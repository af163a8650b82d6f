"""Request bodies, the checks that need no tick data, and merging evaluate scores into the results table."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import REQUESTS_SCHEMA, TICK_FILES_SCHEMA, tick_file, write_tables
from slopefit.functions.udfs import _request_facts
from slopefit.plans import request_jobs

TREE = {"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]}


def test_body_fields():
    facts = _request_facts(json.dumps({"zeta": 1, "inputFile": "a.csv", "function": TREE, "alpha": 2}))
    assert facts["is_object"] and facts["input_file"] == "a.csv" and facts["method"] == "backward"
    assert facts["function_json"] == '{"function":"mul","operands":[{"function":"var_0"},{"function":"var_1"}]}'
    assert facts["extra_keys"] == ["alpha", "zeta"]
    assert _request_facts(json.dumps({"inputFile": "a.csv", "function": TREE, "numdiff": " Central"}))["method"] is None
    assert _request_facts(json.dumps({"inputFile": 3, "function": TREE}))["input_file"] is None
    assert not _request_facts('{"inputFile": "a.csv", "function": ')["is_object"]
    assert not _request_facts(None)["is_object"]
    for invalid in ({"function": "var_x"}, json.dumps(TREE)):
        bad = _request_facts(json.dumps({"inputFile": "a.csv", "function": invalid}))
        assert bad["has_function"] and bad["function_json"] is None
    # a valid tree, though no series has that variable
    wide = _request_facts(json.dumps({"inputFile": "a.csv", "function": {"function": "var_17"}}))
    assert (wide["function_json"], wide["function_max_var"]) == ('{"function":"var_17"}', 17)


def test_rejection_reasons(spark, tmp_path):
    t = dt.datetime(2029, 1, 1)
    bodies = {
        1: ("/evaluate", None),
        2: ("/evaluate", json.dumps({"inputFile": "a.csv"})),
        3: ("/evaluate", json.dumps({"inputFile": "A.csv", "function": TREE})),
        4: ("/evaluate", json.dumps({"inputFile": "a.csv", "function": TREE, "numdiff": "forward"})),
        5: ("/evaluate", json.dumps({"inputFile": "a.csv", "function": {"function": "pow"}})),
        6: ("/evaluate", json.dumps({"inputFile": "a.csv", "function": TREE, "numdiff": "central"})),
        7: ("/register", json.dumps({"inputFile": "a.csv"})),
        8: ("/status", None),
        9: ("/evaluate", json.dumps({"inputFile": "a.csv", "function": {"function": "var_4"}})),
    }
    # Request 6 is logged twice, as the log sometimes does.
    rows = [(i, t, route, body, "c1") for i, (route, body) in bodies.items()] + [(6, t, "/evaluate", bodies[6][1], "c1")]
    folder = write_tables(
        spark, tmp_path, api_requests=(rows, REQUESTS_SCHEMA), tick_files=([tick_file(1, "a.csv")], TICK_FILES_SCHEMA)
    )
    got = {r.request_id: r.reason for r in request_jobs.quarantine_bad_requests(spark, folder, out_dir=str(tmp_path / "q")).collect()}
    assert got == {1: "bad_body", 2: "bad_body", 3: "no_file", 4: "bad_method", 5: "bad_formula", 9: "bad_formula"}
    near = {r.request_id: r.near_file_id for r in request_jobs.unknown_path_requests(spark, folder).collect()}
    assert near == {3: 1}
    dedup = {r.request_id: r.copies for r in request_jobs.dedupe_requests(spark, folder, out_dir=str(tmp_path / "d")).collect()}
    assert dedup[6] == 2 and dedup[1] == 1


def _evaluate_log(spark, folder):
    """Tick file p.csv and a made-up request log of evaluate calls against it; returns the tables folder."""
    from conftest import TICK_LINES_SCHEMA, stamp, tick_lines

    t = dt.datetime(2029, 1, 1)
    sin = {"function": "sin", "operands": [{"function": "var_0"}]}
    ev = lambda tree, method=None: json.dumps({"inputFile": "p.csv", "function": tree, **({"numdiff": method} if method else {})})
    # Key (p.csv, TREE, backward) is asked by requests 1, 2 and 5 (5 logged twice), request 3 uses
    # another method, 4 another formula, 6 names no known file and 7 is not an evaluate call.
    log = [
        (1, t, "/evaluate", ev(TREE), "c1"),
        (2, t + dt.timedelta(seconds=5), "/evaluate", ev(TREE), "c2"),
        (3, t, "/evaluate", ev(TREE, "central"), "c1"),
        (4, t, "/evaluate", ev(sin), "c1"),
        (5, t + dt.timedelta(seconds=5), "/evaluate", ev(TREE), "c1"),
        (5, t + dt.timedelta(seconds=5), "/evaluate", ev(TREE), "c1"),
        (6, t, "/evaluate", json.dumps({"inputFile": "q.csv", "function": TREE}), "c1"),
        (7, t, "/register", json.dumps({"inputFile": "p.csv"}), "c1"),
    ]
    text = [f"{stamp(i)},{1 + 0.1 * i:.2f},{2 - 0.05 * i:.2f}" for i in range(12)]
    return write_tables(
        spark,
        folder,
        api_requests=(log, REQUESTS_SCHEMA),
        tick_files=([tick_file(1, "p.csv")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, text), TICK_LINES_SCHEMA),
    )
