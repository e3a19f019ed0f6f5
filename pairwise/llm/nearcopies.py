"""Groups of near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of distinct word shingles, 128 minima of hashes
   over the set, and 32 band keys of four minima each. Texts with equal sets
   are one node from here on, however many copies there are.
2. Nodes that share a band key are candidates. At a similarity of 0.8 two sets
   share none of the 32 keys with a probability of 5e-8.
3. Of the minima only the low four bits are kept, packed into 64 bytes. Equal
   bits are counted, corrected for chance matches, and give an estimated
   similarity for every pair in a band group. The groups are split into blocks
   of bounded size, and a block hands on no more than a spanning forest of its
   likely links.
4. Those links are confirmed on the full sets, which settles nearly all groups.
   Where likely links between unconnected texts remain, the full sets of the
   group are gathered, and each text outside its largest component is compared
   with all of them at once. So every link of the full graph is accounted for,
   although few of them are ever written down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.llm.stored import stored
from pairwise.llm.textbatch import Texts, hash_spans, hash_windows, lower_ascii, mix, slices, split_words, whole_windows
from pairwise.operators.graph import connected_components
from pairwise.operators.joins import broadcast_if_small

HASHES = 128
PER_BAND = 4
BITS = 4
#: Members of a band group that are compared with each other in one place.
BLOCK = 4096
#: Estimates may be off by this much (five standard deviations) without losing a link.
MARGIN = 0.2
_HASH_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_FACTORS = np.random.default_rng(11).integers(1 << 32, size=(2, HASHES), dtype=np.uint32) | np.uint32(1)


def shingles(texts: Texts, width: int) -> np.ndarray:
    """Distinct shingles as sorted ``text << 48 | hash``; for up to 65,536 texts.

    A text with fewer words than ``width`` has its whole sequence as the only
    shingle; one without words has none. A-Z count as lower case.
    """
    plain = Texts(lower_ascii(texts.data), texts.offsets)
    words = split_words(plain)
    h = hash_spans(plain.data, words.start, words.end)
    window = np.flatnonzero(whole_windows(words, width))
    text, found = [words.text_of()[window]], [hash_windows(h, width)[window]]
    for few in range(1, width):
        short = np.flatnonzero(words.counts == few)
        if len(short):
            text.append(short)
            found.append(mix(hash_windows(h, few)[words.first[short]] + np.uint64(few)))
    both = np.concatenate(text).astype(np.uint64) << _HASH_BITS | np.concatenate(found) >> np.uint64(16)
    return np.unique(both)


def signatures(sets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes, set keys, packed low bits of the minima, and band keys of ``n`` texts."""
    text = (sets >> _HASH_BITS).astype(np.int64)
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.bincount(text, minlength=n)
    filled = text[heads]
    spread = mix((sets & _LOW) * np.uint64(0x9E3779B97F4A7C15))
    key = np.zeros(n, np.uint64)
    minima = np.zeros((n, HASHES), np.uint32)
    if len(heads):
        key[filled] = np.add.reduceat(spread, heads)
        x = (spread >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            minima[filled, k] = np.minimum.reduceat(x * _FACTORS[0, k] + _FACTORS[1, k], heads)
    nibbles = (minima & 15).astype(np.uint8)
    packed = nibbles[:, ::2] | nibbles[:, 1::2] << 4
    pairs = np.ascontiguousarray(minima).view(np.uint64).reshape(n, -1, PER_BAND // 2)
    bands = np.arange(1, pairs.shape[1] + 1, dtype=np.uint64)[None, :]
    for k in range(pairs.shape[2]):
        bands = mix((bands ^ pairs[:, :, k]) * np.uint64(0x9E3779B97F4A7C15))
    return size, mix(key + size.astype(np.uint64)), packed, bands


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, from the share of equal low bits."""
    x = many ^ one
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _likely_links(rows: pa.Table, least: float) -> pa.RecordBatch:
    """A spanning forest of the best likely links in a group, grown node by node."""
    node, packed = _members(rows)
    m, links = len(node), []
    best, source, waiting = np.full(m, -1.0), np.zeros(m, np.int64), np.ones(m, bool)
    for _ in range(m):
        i = int(np.where(waiting, best, -2).argmax())
        if best[i] >= least:
            links.append((int(node[i]), int(node[source[i]])))
        waiting[i] = False
        likely = estimate(packed[i], packed)
        nearer = likely > best
        best[nearer], source[nearer] = likely[nearer], i
    return _pairs(links)


def _open_group(rows: pa.Table, least: float) -> pa.RecordBatch:
    """The group's key, if likely links between its components remain."""
    component = rows.column("component").to_numpy()
    outside = _outside_largest(component)
    if len(outside):
        _, packed = _members(rows)
        if any(((estimate(packed[i], packed) >= least) & (component != component[i])).any() for i in outside):
            return pa.record_batch([rows.column(c).slice(0, 1).combine_chunks() for c in ("key", "part")], ["key", "part"])
    return pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.int64())], ["key", "part"])


def _exact_links(rows: pa.Table, threshold: int) -> pa.RecordBatch:
    """Links between the components of a group, from the full sets of its members."""
    node, component = (rows.column(c).to_numpy() for c in ("node", "component"))
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("set").to_pylist()]
    size = np.array([len(x) for x in sets])
    heads = np.cumsum(size) - size
    distinct, which = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for i in _outside_largest(component):
        mine = np.zeros(len(distinct), np.int64)
        mine[which[heads[i] : heads[i] + size[i]]] = 1
        shared = np.add.reduceat(mine[which], heads)
        alike = (100 * shared >= threshold * (size + size[i] - shared)) & (component != component[i])
        for j in np.flatnonzero(alike)[np.unique(component[alike], return_index=True)[1]]:
            links.append((int(node[i]), int(node[j])))
            component = np.where(component == component[j], component[i], component)
    return _pairs(links)


def _members(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed = np.frombuffer(b"".join(rows.column("packed").to_pylist()), np.uint64)
    return rows.column("node").to_numpy(), packed.reshape(rows.num_rows, -1)


def _outside_largest(component: np.ndarray) -> np.ndarray:
    names, which, count = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(which != count.argmax()) if len(names) > 1 else np.zeros(0, np.int64)


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch([np.minimum(a, b), np.maximum(a, b)], ["item", "item2"])


def _by_group(members: DataFrame, look: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``look`` to the members of each block of each band group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("key", "part")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if held and tuple(keys[a]) != current:
                    yield look(pa.Table.from_batches(held))
                    held = []
                current = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield look(pa.Table.from_batches(held))

    return members.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(run, schema)


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    """``node`` and ``set``: the distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in slices(batch, "text"):
                sets = shingles(part, width)
                edges = np.searchsorted(sets, np.arange(len(part) + 1, dtype=np.uint64) << _HASH_BITS)
                own = [(sets[a:b] & _LOW).tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.record_batch([rows.column("node"), pa.array(own, pa.binary())], ["node", "set"])

    return texts.mapInArrow(run, "node bigint, set binary")


def _confirm(width: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                both = []
                for column in ("text", "text2"):
                    parts, done = [], 0
                    for part, texts in slices(rows, column):
                        parts.append(shingles(texts, width) + (np.uint64(done) << _HASH_BITS))
                        done += part.num_rows
                    both.append(np.concatenate(parts))
                count = lambda s: np.bincount((s >> _HASH_BITS).astype(np.int64), minlength=rows.num_rows)
                shared = count(np.intersect1d(*both, assume_unique=True))
                alike = 100 * shared >= threshold * (count(both[0]) + count(both[1]) - shared)
                yield pa.record_batch([rows.column("item"), rows.column("item2"), alike], ["item", "item2", "alike"])

    return run


def near_copy_groups(
    docs: DataFrame, width: int = 5, threshold: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row_key`` and ``first_row`` for every text.

    Two texts are linked if their shingle sets have at least ``threshold``
    percent of their union in common. ``component_id`` is the smallest id that
    links lead to, the text's own included; only that text is ``kept``. Null,
    empty and blank texts have no shingles and stand alone. Rows that repeat an
    id share its result. ``row_key`` is the hash of id and text; ``first_row``
    marks the one key of each group that stays where ids are not unique, and is
    true for texts that stand alone. A null id comes after all others.
    """
    spark = docs.sparkSession
    given = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("row_key")
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                size, key, packed, bands = signatures(shingles(texts, width), len(texts))
                ends = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
                yield pa.record_batch(
                    [
                        rows.column("doc_id"),
                        rows.column("row_key"),
                        size,
                        key.view(np.int64),
                        pa.array([p.tobytes() for p in packed], pa.binary()),
                        pa.ListArray.from_arrays(ends, bands.view(np.int64).ravel()),
                    ],
                    ["doc_id", "row_key", "n_shingles", "node", "packed", "bands"],
                )

    kind = given.schema["doc_id"].dataType.simpleString()
    signed = stored(
        given.mapInArrow(
            sign, f"doc_id {kind}, row_key bigint, n_shingles bigint, node bigint, packed binary, bands array<bigint>"
        ),
        "signatures",
    )
    filled = signed.filter("n_shingles > 0")
    nodes = stored(
        filled.groupBy("node").agg(F.min(F.struct("row_key", "packed", "bands")).alias("s")).select("node", "s.*"), "nodes"
    )
    keys = nodes.select("node", F.explode("bands").alias("key"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).filter("n > 1")
    # Groups of the same members need to be looked at once.
    groups = groups.groupBy("n", "members").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    members = (
        keys.join(groups, "key")
        .select("key", "node", own.alias("own"), blocks.alias("blocks"), other.alias("other"))
        .select("key", "node", (F.least("own", "other").cast("bigint") * F.col("blocks") + F.greatest("own", "other")).alias("part"))
    )
    members = stored(members, "band-groups").join(nodes.select("node", "packed"), "node")

    least = threshold / 100 - MARGIN

    def texts_of_nodes(some: DataFrame) -> DataFrame:
        rows = some.distinct().join(nodes.select("node", "row_key"), "node")
        rows = given.select("row_key", "text").join(broadcast_if_small(rows, 2_000_000), "row_key")
        return stored(rows.dropDuplicates(["node"]).select("node", "text"), "linked-texts")

    def label(links: DataFrame) -> DataFrame:
        found = connected_components(links).select(F.col("item").alias("node"), "component")
        return stored(found, "components")

    likely = stored(_by_group(members, lambda g: _likely_links(g, least), "item bigint, item2 bigint").distinct(), "likely-links")
    texts = texts_of_nodes(likely.select(F.col("item").alias("node")).union(likely.select("item2")))
    confirmed = stored(
        likely.join(texts.select(F.col("node").alias("item"), "text"), "item")
        .join(texts.select(F.col("node").alias("item2"), F.col("text").alias("text2")), "item2")
        .select("item", "item2", "text", "text2")
        .mapInArrow(_confirm(width, threshold), "item bigint, item2 bigint, alike boolean")
        .filter("alike")
        .drop("alike"),
        "confirmed-links",
    )
    labels = label(confirmed)
    state = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = stored(_by_group(state, lambda g: _open_group(g, least), "key bigint, part bigint"), "open-groups")
    if not open_groups.isEmpty():
        rest = state.drop("packed").join(open_groups, ["key", "part"])
        sets = _full_sets(texts_of_nodes(rest.select("node")), width)
        more = _by_group(rest.join(sets, "node"), lambda g: _exact_links(g, threshold), "item bigint, item2 bigint")
        labels = label(confirmed.union(stored(more, "exact-links")))

    found = signed.select("doc_id", "row_key", "n_shingles", "node").join(labels, "node", "left")
    found = found.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    smallest = (
        found.filter("group is not null")
        .groupBy("group")
        .agg(first.alias("first"))
        .select("group", F.col("first.doc_id").alias("smallest"), F.col("first.row_key").alias("first_key"))
    )
    return found.join(smallest, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("smallest", "doc_id")).alias("kept"),
        "row_key",
        (F.col("row_key") == F.coalesce("first_key", "row_key")).alias("first_row"),
    )
