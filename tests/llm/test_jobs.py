"""The whole-table jobs against plain Python on random texts, urls and secrets. All texts, credentials and addresses are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

jobs = pytest.importorskip("slopefit.llm.jobs")

from conftest import write_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
BASE = {
    "assign": (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts(rng: random.Random) -> list[str | None]:
    """Prose with edited versions and copies in other case, texts made of pieces of secrets, and odd ones."""
    found: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "Ünï ünï", "a\u00a0b c", "\x1f \x0b x"]
    for _ in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 5, 40, 90]))]
        for _ in range(rng.randrange(1, 7)):
            found.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 4])):
                text[rng.randrange(len(text))] = rng.choice(["New", "w1", "é"])
        found += [found[-1].upper(), found[-1].replace(" ", "\n")]
    pieces = ["password", "Secret", "TOKEN", "api_key", "ApiKey", "passwd", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCDEF0123456789", "deadbeef", "0123456789abcdef", "x", "-", ".", "é", "\n", "Zz9/+_", "😀"]
    return found + ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(250)]


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    rng = random.Random(21)
    written = texts(rng)
    rows = {i * 7 - 30: t for i, t in enumerate(rng.sample(written, len(written)))}
    hosts = ["example.net", "a.example.net", "Example.COM", "x.example.com", "notexample.com", "fr.org", "org", "b.net", "shop.test", ""]
    urls = [None, "no scheme/en/", "http://", "https://example.net"] + [
        rng.choice(["http://", "x://", "//"]) + rng.choice(hosts) + rng.choice(["", "/", "/en/", "/de/", "/fr/a", "/EN/", "?en/", "#/de/"]) + rng.choice(["", "q", "?a=/de/", "#://b.net/"]) for _ in range(150)
    ]
    tables = write_tables(
        spark,
        tmp_path_factory.mktemp("jobs"),
        documents=([(i, t, None, ["a", "b", "é", None][i % 4], None) for i, t in rows.items()], DOCS),
        pages=(list(enumerate(urls)), "page_id long, url string"),
        labels=([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int"),
    )
    return tables, rows, urls


def test_near_duplicates_are_those_of_all_pairs(spark, case):
    tables, rows, _ = case
    sets = {}
    for i, text in rows.items():
        w = words(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in rows}

    def first(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in rows:
        for b in rows:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((first(a), first(b)))
                component[high] = low
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert found == {i: (len(sets[i]), first(i), first(i) == i) for i in rows}
    assert sum(first(i) != i for i in rows) > 20


def test_exact_duplicates(spark, case):
    tables, rows, _ = case
    groups = defaultdict(list)
    for i, text in rows.items():
        groups[lower(text)].append(i)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in jobs.exact_duplicate_documents(spark, tables).collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_plain_secrets(spark, case):
    tables, rows, _ = case
    seen = 0
    for r in jobs.document_secrets(spark, tables).collect():
        text, spans = rows[r["doc_id"]] or "", []
        for order, (kind, (pattern, group, least)) in enumerate(BASE.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        plain = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert [r[f"n_{kind}"] for kind in BASE] == [sum(s[2] == kind for s in spans) for kind in BASE], text
        assert r["base_sha256"] == hashlib.sha256(",".join(plain).encode()).hexdigest(), (text, plain, r["spans"])
        assert set(plain) <= set(r["spans"].split(","))
        seen += len(plain)
    assert seen > 200


def test_mix_takes_what_it_should(spark, case):
    tables, rows, _ = case
    found = {r["doc_id"]: r for r in jobs.mixed_sources(spark, tables).collect()}
    again = {r["doc_id"]: r["taken"] for r in jobs.mixed_sources(spark, tables).collect()}
    assert again == {i: r["taken"] for i, r in found.items()} and set(found) == set(rows)
    taken = defaultdict(int)
    for i, r in found.items():
        assert r["size"] == len(words(rows[i])) and 0 <= r["taken"] <= 2 * r["size"]
        taken[i % 4] += r["taken"]
    sizes = [sum(len(words(t)) for i, t in rows.items() if i % 4 == k) for k in range(4)]
    left, open_to, targets = 1.5 * sum(sizes), {0: 3, 1: 1, 2: 2, 3: 3}, {}  # sources a, b, é and null, in this order
    while open_to:
        shares = {k: left * w / sum(open_to.values()) for k, w in open_to.items()}
        full = [k for k in shares if shares[k] > 2 * sizes[k]]
        for k in full or shares:
            targets[k] = 2 * sizes[k] if full else shares[k]
            left -= targets[k] if full else 0
        open_to = {k: w for k, w in open_to.items() if full and k not in full}
    for i, r in found.items():
        assert r["source_size"] == sizes[i % 4] and r["target"] == pytest.approx(targets[i % 4])
    assert all(abs(taken[k] - targets[k]) <= 100 for k in range(4))  # about one document


def test_url_rules(spark, case):
    tables, _, urls = case
    found = {r["page_id"]: r for r in jobs.judged_pages(spark, tables).collect()}
    assert len(found) == len(urls)
    for page, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fitting = []
        for rule, verdict in {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}.items():
            site, start = rule.split("/", 1)
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fitting.append((len(rule), rule, verdict))
        rule, verdict = max(fitting)[1:] if fitting else (None, found[page]["verdict"])
        assert (found[page]["host"], found[page]["path"], found[page]["rule"], found[page]["verdict"]) == (host, path, rule, verdict), url
        assert verdict in ("allow", "block")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts(spark, case):
    import sentencepiece

    tables, rows, _ = case
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in jobs.document_token_counts(spark, tables).collect()}
    assert found == {i: (len((t or "").encode()), len(pieces.encode(t or "")), False) for i, t in rows.items()}


@pytest.mark.parametrize(("job", "label", "fold", "held_out", "least"), [("document_quality", "quality", 5, 0, 0.3), ("toxic_documents", "toxic", 3, 1, 0.7)])
def test_held_out_accuracy(spark, data_root, job, label, fold, held_out, least):
    tables = os.path.join(data_root, "sf0.1")  # smaller tables hold too few labels to learn from
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{tables}/labels.parquet").where(f"{label} is not null").collect()}
    found = getattr(jobs, job)(spark, tables).select("doc_id", "held_out", "score", "predicted").collect()
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count()
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % fold == held_out)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= least)
    tested = [r["predicted"] == labels[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in labels]
    assert len(tested) > 500 and sum(tested) / len(tested) > 0.95
