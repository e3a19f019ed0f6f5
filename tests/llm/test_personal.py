"""Personal data against plain regular expressions. All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pairwise.llm.personal import FORMATS, as_text, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text: str) -> str:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def card(prefix: str) -> str:
    return next(prefix + str(d) for d in range(10) if luhn(prefix.replace(" ", "") + str(d)))


def test_formats_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "x@y", "@", ".", "..", "-", "+", "1.2.3.4", "256.1.1.1", "007.0.0.255", "é", "😀", " ", "\n", "a", "_%", "9", "12",
             "+1 (555) 010-2030", "+49", "(", ")", card("411111111111111"), card("4222 2222 2222 2"), "b.org", "0" * 20, "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    many = " ".join(f"u{k}@host{k}.test é {k}.1.2.3" for k in range(1200))
    texts += [None, "", "1" * 40000, "a" * 40000, "1." * 30000, "a@" + "b." * 30000 + "c", "1 " * 30000, "+1" + " " * 30000, many]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = dict(find_personal_data(docs).select("row.doc_id", as_text(F.col("base"))).collect())
    for k, text in enumerate(texts):
        assert got[k] == plain_spans(text or ""), (text or "")[:200]


def test_identifiers_are_discovered_by_their_context(spark):
    say = lambda k: f"note {chr(97 + k)}"
    texts = [f"{say(k)}. Please call me at +1 555 010 20{k:02d} today." for k in range(6)]
    texts += ["We met. Please call me at 0555-0102099 or later", "His desk phone 0555-0102099 rang"]  # found, then found again
    texts += [f"the desk phone 0555-01{k}7788 rang" for k in range(3)]
    texts += [f"order number {k}99887766 shipped to a{k}@b.test" for k in range(5)]  # no seed stands in that context
    texts += ["Please call me at +1 555 010 2000, or call me at x@y.test", None, ""] + texts[:1] * 9
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "kind long, text string, start string")
    got = {r.row.kind: r for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    new = {texts[k][m["start"]:m["end"]] for k, r in got.items() for m in r.discovered}
    assert new == {"0555-0102099"}
    assert [m["kind"] for m in got[7].discovered] == ["phone"]


def test_texts_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    assert [(r.base, r.discovered) for r in find_personal_data(docs).collect()] == [([], []), ([], [])]
    assert find_personal_data(docs.limit(0)).count() == 0
    assert list(FORMATS) == list(PLAIN)
