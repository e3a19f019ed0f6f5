"""Personal data in texts: fixed formats first, then what stands in the same contexts.

Four formats are found by pattern: e-mail and IP addresses, card numbers and
phone numbers. They are the seeds for finding identifiers that no pattern
knows. The two words before an identifier are its lexical context. A context in
which mostly seeds of one kind stand is reliable, and an unknown identifier in a
reliable context is taken to be of that kind. What has been found that way
vouches for further contexts, until nothing new turns up.

Contexts and identifiers form a graph whose edges are aggregated over the whole
corpus, each distinct pair once, so copied documents do not vote twice.

Everything is a column expression or a join. The patterns use possessive
repetition where nothing could be given back, which keeps them linear and within
the stack on very long runs; ``\\G`` lets a match begin where the last one ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwise.llm.stored import stored
from pairwise.operators.joins import broadcast_if_small

#: Kinds in the order in which their spans are listed, and their formats.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character holds none of the kind.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Anything that may be an identifier: letters, digits and marks without spaces, five digits at least.
IDENTIFIER = (
    r"(?<![\p{L}\p{N}])(?=(?:[A-Za-z._/@-]{0,40}[0-9]){5})[A-Za-z0-9]++(?:[._/@-][A-Za-z0-9]++)*+"
)
#: A context is reliable if so many identifiers of one kind stand in it, and they make up this share of all.
LEAST_KNOWN, LEAST_SHARE = 3, 0.6
_CHUNK = 256


def _running_total(sizes: Column) -> Column:
    """Sums of the first 1, 2, ... elements; worked out in chunks, so that long arrays take linear time."""
    none = F.array().cast("array<bigint>")

    def add(total: Column, size: Column) -> Column:
        upto = total["upto"] + size
        return F.struct(upto.alias("upto"), F.array_append(total["all"], upto).alias("all"))

    def chunk(k: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("upto"), none.alias("all"))
        return F.aggregate(F.slice(sizes, k * _CHUNK + 1, F.lit(_CHUNK)), start, add)

    def shift(total: Column, part: Column) -> Column:
        moved = F.transform(part["all"], lambda x: x + total["upto"])
        return F.struct((total["upto"] + part["upto"]).alias("upto"), F.array_append(total["all"], moved).alias("all"))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _CHUNK).cast("int")), chunk)
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.array().cast("array<array<bigint>>").alias("all"))
    return F.when(F.size(sizes) == 0, none).otherwise(F.flatten(F.aggregate(chunks, start, shift)["all"]))


def _context(before: Column) -> Column:
    """The last two words of the text between an identifier and the one before it; null if there are fewer."""
    words = F.filter(F.split(F.lower(F.right(before, F.lit(80))), r"[^\p{L}]+"), lambda w: w != "")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def _cut_up(text: Column, pattern: str, needs: str = "") -> Column:
    """All matches, and the pieces of text between them; ``needs`` is in every text with a match."""
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")
    )
    none = F.array().cast("array<string>")
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.struct(none.alias("found"), none.alias("between")))


def _matches(parts: str) -> Column:
    """Matches as ``(start, end, value, context)``, in code points; ``end`` is exclusive."""
    found = F.col(f"{parts}.found")
    between = F.slice(F.col(f"{parts}.between"), F.lit(1), F.size(found))
    ends = _running_total(F.zip_with(between, found, lambda a, b: (F.length(a) + F.length(b)).cast("bigint")))
    return F.transform(
        F.arrays_zip(found.alias("value"), between.alias("before"), ends.alias("end")),
        lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            _context(m["before"]).alias("context"),
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled and its digits added; the sum of all is a multiple of ten."""
    from_right = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(from_right, place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_matches(kind: str) -> Column:
    return F.filter(_matches(kind), lambda m: _is_valid(kind, m["value"]))


def _identity(value: Column) -> Column:
    """What different spellings of an identifier share."""
    return F.lower(F.regexp_replace(value, "[^A-Za-z0-9@]+", ""))


def discover(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """``(identifier, kind)`` of unknown identifiers that stand in reliable contexts.

    ``seeds`` has ``identifier``, ``context`` and ``kind``; ``others`` has
    ``identifier`` and ``context``. Contexts with fewer than ``LEAST_KNOWN``
    different identifiers can never become reliable, so they are left out first.
    """
    pairs = seeds.select("context", "identifier").union(others.select("context", "identifier"))
    pairs = pairs.filter("context is not null").distinct()
    size = pairs.groupBy("context").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_KNOWN)
    edges = stored(pairs.join(size, "context"), "contexts")
    known = seeds.groupBy("identifier").agg(F.min("kind").alias("kind"))
    known = stored(known.join(edges.select("identifier").distinct(), "identifier", "left_semi"), "known")
    found = []
    while True:
        labelled = edges.join(known, "identifier", "left")
        share = F.col("of_kind") / F.col("n")
        reliable = (
            labelled.filter("kind is not null")
            .groupBy("context", "n", "kind")
            .agg(F.count(F.lit(1)).alias("of_kind"))
            .filter((F.col("of_kind") >= LEAST_KNOWN) & (share >= LEAST_SHARE))
            .select("context", F.col("kind").alias("new_kind"), share.alias("share"))
        )
        best = F.max(F.struct("share", "new_kind"))["new_kind"]
        new = labelled.filter("kind is null").join(reliable, "context").groupBy("identifier").agg(best.alias("kind"))
        new = stored(new, "discovered")
        if new.isEmpty():
            break
        found.append(new)
        known = known.union(new)
    return reduce(DataFrame.union, found) if found else known.limit(0)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the columns but the text), ``base`` and ``discovered`` spans of every text.

    Both are arrays of ``(kind, start, end)``, ordered by kind and start, in
    code points with an exclusive end. ``base`` holds the matches of the four
    formats, ``discovered`` identifiers known by their context that overlap none
    of them. A null or empty text has no spans; repeated rows have the same ones.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    # Matches are cut out in a step of their own, so that each pattern runs twice and not once per use.
    parts = docs.select(row.alias("row"), text.alias("text")).select(
        "row",
        F.monotonically_increasing_id().alias("row_id"),
        *[_cut_up(F.col("text"), pattern, _NEEDS.get(kind, "")).alias(kind) for kind, pattern in FORMATS.items()],
        _cut_up(F.col("text"), IDENTIFIER).alias("other"),
    )
    found = stored(
        parts.select("row", "row_id", *[_valid_matches(k).alias(k) for k in FORMATS], _matches("other").alias("other")),
        "identifiers",
    )

    def each(column: str) -> DataFrame:
        spans = found.select("row_id", F.inline(column))
        return spans.withColumn("identifier", _identity(F.col("value")))

    seeds = reduce(DataFrame.union, [each(k).select("identifier", "context", F.lit(k).alias("kind")) for k in FORMATS])
    named = broadcast_if_small(discover(seeds, each("other")), 1_000_000)
    place = F.struct("kind", "start", "end")
    by_row = each("other").join(named, "identifier").groupBy("row_id").agg(F.collect_list(place).alias("new"))
    base = F.concat(*[_places(kind) for kind in FORMATS])
    joined = found.select("row_id", "row", base.alias("base")).join(by_row, "row_id", "left")
    apart = F.filter(
        "new", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return joined.select("row", "base", in_order(F.coalesce(apart, none)).alias("discovered"))


def _places(kind: str) -> Column:
    return F.transform(kind, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda m: m["kind"] == kind)


def in_order(spans: Column) -> Column:
    """Spans by kind, in the order of ``FORMATS``, then by start."""
    return F.concat(*[F.sort_array(of_kind(spans, kind)) for kind in FORMATS])


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
