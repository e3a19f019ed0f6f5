"""The filter audit against playing all orders through. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pairwise.llm.filters import audit_filters, failure_counts


def make_rows(n=260):
    rng = random.Random(3)
    rows = []
    for k in range(n):
        pool = [rng.choice(["word", "Über", "tale", "NO", "so", "ß"]) + str(j) for j in range(rng.choice([20, 150, 400]))]
        words = rng.choices(pool, k=rng.choice([10, 199, 200, 320]))
        text = rng.choice([" ", "\n ", "\x0b"]).join(words) + rng.choice(["", "", " #", "|"])
        rows.append((k, text, rng.choice(["a", "b", None, ""]), k % 3))
    for k in range(n, 2 * n):  # a third of all rows are one text, others copy any earlier one
        rows.append((k, rows[5][1] if k % 2 else rng.choice(rows)[1], rng.choice(["a", "b"]), 0))
    rows += [(2 * n, None, "a", 0), (2 * n + 1, "", "c", 0), (2 * n + 2, " \t", "c", 0), (-1, rows[5][1], "late", 0)]
    rng.shuffle(rows)
    return rows


def played_through(rows, labels):
    first, failed = {}, []
    for doc, text, _, _ in rows:
        first[text or ""] = min(first.get(text or "", doc), doc)
    for doc, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc > first[text],
        }
        failed.append((source or "", {f for f, x in fails.items() if x}, *labels.get(doc, (0, 0))))
    out, shapley = {}, defaultdict(int)
    for part in {p for p, *_ in failed}:
        own = [x[1:] for x in failed if x[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                redundant = sum(f in x[0] for x in own) - len(gone)
                left = [x for x in left if f not in x[0]]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(x[0] == {f} for x in own), sum(x[1] for x in gone), sum(x[2] for x in gone)
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders_equal_playing_them_through(spark):
    rows = make_rows()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 400, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2 + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(failure_counts(docs, marks)).collect()}
    want = played_through(rows, labels)
    assert len(got) == len(want) == 600 * 5
    assert got == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
