"""Near-duplicate texts: a size-aware join of word n-gram sets.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold. Equal sets are joined first. Then sets of different sizes take
different ways to those that might be alike:

* A small set lists its subsets of the size that a partner must share with it;
  linked small sets have such a subset in common.
* A large set has too many subsets. It enters the inverted lists of its first
  shingles in an order that all sets share, rare ones first. Linked sets lack so
  few of each other's shingles that they meet in one of these lists.
* The largest are divided into parts by the hashes of their shingles, and each
  part is treated as such a set. If two sets reach the similarity, one of their
  parts does too, as otherwise too few shingles would be shared in total.

The boundary is where listing subsets would cost more than scanning lists.

In each list, sets are compared by their sizes and by sketches that bound from
below in how many shingles two sets differ, so no link is missed and few unlike
sets pass. Sets that chains of such possible links connect form a family. In a
family, each set scans the inverted lists of all its shingles, which counts its
overlap with every other set exactly. Lists and families too large for a task
are compared in blocks. Nothing lists all pairs: only the links that hold a
group together leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm.columns import free_name
from smichut.llm.components import components
from smichut.llm.words import mixed, shingles
from smichut.operators.sizing import saved, small_side

# Cost of an entry in an inverted list, which is scanned, in subsets listed.
SCAN_COST = 8

# Ranges of equal width into which the hashes of shingles are divided to count
# them. A shingle that many texts hold makes its whole range frequent.
RANGES = 1 << 16

# Bits in the sketch of a set.
SKETCH_BITS = 512

# Shingles in a part of a large set, up to twice as many.
PART = 400

# Sets in a list that one task compares.
BLOCK_SETS = 20_000

# Shingles of the sets that one task compares.
BLOCK_SHINGLES = 3_000_000

# Shingles of small families that a task compares at once.
STEP_SHINGLES = 200_000


def linked(common: np.ndarray | int, a: np.ndarray | int, b: int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared elements
    reach the similarity."""
    return 100 * common >= percent * (a + b - common)


class Signatures:
    """Keys of a shingle set such that linked sets share one.

    ``starts`` holds the first hashes of ranges, ascending, and ``counts`` how
    frequent the shingles in each range are."""

    def __init__(self, percent: int, starts: np.ndarray, counts: np.ndarray):
        self.percent, self.starts, self.counts = percent, starts, counts
        size = 1
        while self.subsets(size + 1) <= SCAN_COST * self.first(size + 1):
            size += 1
        self.small = size

    def first(self, size: int) -> int:
        """Number of lists that a set enters. A linked set shares ``percent`` of
        its shingles or more, so the first shared one is among these."""
        return size - -(-size * self.percent // 100) + 1

    def subset_sizes(self, size: int) -> set[int]:
        """Numbers of elements that a set of ``size`` must share with a linked
        one, over all sizes that one can have."""
        partners = range(-(-size * self.percent // 100), size * 100 // self.percent + 1)
        return {-(-self.percent * (size + other) // (100 + self.percent)) for other in partners}

    def subsets(self, size: int) -> int:
        return sum(math.comb(size, shared) for shared in self.subset_sizes(size))

    def divisions(self, size: int) -> set[int]:
        """Numbers of parts into which a set is divided: the one for its own
        size and those for smaller sets that it can be linked with."""
        smallest = -(-size * self.percent // 100)
        levels = range(max(1, smallest // PART).bit_length(), max(1, size // PART).bit_length() + 1)
        return {1 << (level - 1) for level in levels}

    def parts(self, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The parts of a set, given as distinct hashes in ascending order, and
        the keys of each."""
        for number in self.divisions(len(members)) if len(members) else ():
            # The sketches use other bits of the hashes.
            place = members >> np.uint64(32) & np.uint64(number - 1)
            order = np.argsort(place, kind="stable")
            for part in np.split(members[order], np.searchsorted(place[order], np.arange(1, number))):
                if len(part):
                    yield part, mixed(self.keys(part) + np.uint64(number))

    def keys(self, members: np.ndarray) -> np.ndarray:
        """Keys of a set or part, given as distinct hashes."""
        size, out = len(members), []
        if 0 < size <= self.small:
            total = members.sum(dtype=np.uint64, keepdims=True)
            for shared in self.subset_sizes(size):
                for left_out in combinations(range(size), size - shared):
                    out.append(total - members[list(left_out)].sum(dtype=np.uint64, keepdims=True))
        # Sets that a large one can be linked with enter lists as well.
        if 100 * size > self.percent * self.small:
            known = self.counts[np.searchsorted(self.starts, members, side="right") - 1]
            out.append(members[np.argsort(known, kind="stable")[: self.first(size)]])
        return mixed(np.unique(np.hstack(out))) if out else np.empty(0, np.uint64)


def sketch(members: np.ndarray) -> bytes:
    """Whether the number of elements in each of ``SKETCH_BITS`` bins is odd.
    Sets differ in at least as many elements as their sketches in bits."""
    bins = (members % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=SKETCH_BITS) & 1).tobytes()


def shingle_counts(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first hash of each range, ascending, and how often a text of ``docs``
    holds a shingle in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(RANGES, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                places = shingles(data or b"", size) // np.uint64((1 << 64) // RANGES)
                np.add.at(totals, places.astype(np.int64), 1)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "place bigint, n bigint")
    table = counted.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RANGES, np.int64)
    counts[table.column("place").to_numpy()] = table.column("n").to_numpy()
    return np.arange(RANGES, dtype=np.uint64) * np.uint64((1 << 64) // RANGES), counts


def set_id(members: np.ndarray) -> int:
    """A 64-bit hash that stands for a set."""
    return int(mixed(mixed(members).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, a hash of ``text``, and of its shingle set the number ``n``,
    the hash ``id`` and the ``parts``, each with its size ``n``, ``sketch`` and
    ``keys``; without words, ``id`` is null."""
    signatures = Signatures(percent, *shingle_counts(docs, size))

    def describe(texts: pa.Array) -> pa.Array:
        sizes, ids, parts, ends = [], [], [], [0]
        for data in texts.to_pylist():
            members = shingles(data or b"", size)
            sizes.append(len(members))
            ids.append(set_id(members) if len(members) else None)
            parts += [(len(part), sketch(part), keys) for part, keys in signatures.parts(members)]
            ends.append(len(parts))
        lengths, sketches, keys = zip(*parts) if parts else ((), (), ())
        values = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(values))
        described = pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.array(sketches, pa.binary()), listed], ["n", "sketch", "keys"]
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), described)],
            ["n", "id", "parts"],
        )

    part = "struct<n: bigint, sketch: binary, keys: array<bigint>>"
    describe_all = F.arrow_udf(describe, f"struct<n: bigint, id: bigint, parts: array<{part}>>")
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), describe_all(F.col("text").cast("binary")).alias("s")
    ).select("doc_id", "text_hash", "s.*")


def possible_links(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[tuple]:
    """Rows ``a, b`` of possible links that hold together all sets of a list
    which chains of them connect. Equal ``keys`` stand next to each other."""

    def possible(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        common = np.minimum(np.minimum(sizes[a], sizes[b]), (sizes[a] + sizes[b] - differ) // 2)
        return linked(common, sizes[a], sizes[b], percent)

    begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    lengths = np.diff(begins, append=len(keys))
    first = np.repeat(begins, lengths)
    every = np.arange(len(keys))
    near = np.empty(len(keys), bool)
    for at in range(0, len(keys), 1 << 16):
        near[at : at + (1 << 16)] = possible(first[at : at + (1 << 16)], every[at : at + (1 << 16)])
    yield first[near & (first != every)], every[near & (first != every)]
    # Most lists end here: all their sets are connected, or there were only two.
    left = np.add.reduceat(~near, begins, dtype=np.int64) if len(keys) else begins
    for begin, length in zip(begins[(left > 0) & (lengths > 2)], lengths[(left > 0) & (lengths > 2)]):
        own = every[begin : begin + length]
        queue, rest = list(own[near[own]][1:]), own[~near[own]]
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
                continue
            at = queue.pop()
            found = possible(at, rest)
            if found.any():
                yield np.full(found.sum(), at), rest[found]
                queue += list(rest[found])
                rest = rest[~found]


def block_pairs(rows: DataFrame, group: str, shared: int) -> DataFrame:
    """``rows`` once for each task that needs them: ``place``, ``low`` and
    ``high``. Groups of one of their ``blocks`` share ``shared`` places; of the
    others, each block meets every other and itself."""
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    place = F.when(F.col("blocks") > 1, F.col(group)).otherwise(F.pmod(F.xxhash64(group), F.lit(shared)))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    return rows.select("*", place.alias("place"), F.explode(pairs).alias("pair")).select(*rows.columns, "place", "pair.*")


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Possible links ``a, b`` between ``sets`` (``id`` and ``parts``) that hold
    together all sets which chains of them connect."""
    parts = sets.select("id", F.posexplode("parts").alias("part", "p")).select("id", "part", "p.*")
    keyed = parts.select("id", "part", F.explode("keys").alias("key"))
    counts = saved(keyed.groupBy("key").agg(F.count("*").alias("c")).filter("c > 1"))
    counts = counts.select("key", "c", F.ceil(F.col("c") / BLOCK_SETS).alias("blocks"))
    # The few long lists are found without bringing each to one task.
    long = small_side(counts.filter("blocks > 1").select("key", "blocks"))
    short = counts.filter("blocks = 1").select("key", "blocks")
    lists = keyed.join(long, "key").unionByName(keyed.join(long, "key", "left_anti").join(short, "key"))
    shared = 4 * (counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0] // BLOCK_SETS) + 1
    tasks = block_pairs(lists, "key", shared).drop("blocks").join(parts.select("id", "part", "n", "sketch"), ["id", "part"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        ids, sizes = table.column("id").to_numpy(), table.column("n").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        found = list(possible_links(table.column("key").to_numpy(), sizes, sketches, percent))
        a, b = (ids[np.concatenate(rows)] for rows in zip(*found))
        return pa.table({"a": a, "b": b})

    links = tasks.groupBy("place", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()


def scan_lists(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that hold together all sets which chains of links connect.

    Elements that the same sets hold, such as those of a shared passage, count
    as one with a weight. A set that is linked with another shares one of its
    rarest elements with it, as only few of them can be missing there; the lists
    of those elements give the candidates. If there are any that it is not
    connected with yet, all its lists are scanned to count the overlaps.
    """
    sizes = np.array([len(members) for members in sets])
    # From here to the entries, arrays are as long as all sets together, so none
    # is kept longer than needed.
    joined = np.concatenate(sets)
    order = np.argsort(joined)
    joined = joined[order]
    begin = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))
    del joined
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    held_by = np.add.reduceat(mixed(np.arange(1, len(sets) + 1, dtype=np.uint64))[owners], begin)
    _, merged, weights = np.unique(held_by, return_inverse=True, return_counts=True)
    entries = np.repeat(merged, np.diff(begin, append=len(owners)))
    del held_by, merged, begin
    entries += owners * np.int64(len(weights))
    del owners
    entries = np.unique(entries)
    owners, elements = np.divmod(entries, len(weights))
    lists = owners[np.argsort(elements, kind="stable")]
    counts = np.bincount(elements, minlength=len(weights))
    begin = np.cumsum(counts) - counts
    at = np.searchsorted(owners, np.arange(len(sets) + 1))
    group = np.arange(len(sets))

    def holders(wanted: np.ndarray) -> np.ndarray:
        """The lists of the ``wanted`` elements, one after the other."""
        lengths = counts[wanted]
        shift = np.repeat(begin[wanted] - np.cumsum(lengths) + lengths, lengths)
        return lists[shift + np.arange(lengths.sum())]

    for this in range(len(sets)):
        # Once all that are left are connected, every other pair has been seen.
        if this % 64 == 0 and (group[this:] == group[this]).all():
            return
        own = elements[at[this] : at[this + 1]]
        own = own[np.argsort(counts[own], kind="stable")]
        can_lack = sizes[this] * (100 - percent) // 100
        rare = own[: np.searchsorted(np.cumsum(weights[own]), can_lack, side="right") + 1]
        near = np.unique(holders(rare[counts[rare] > 1]))
        alike = linked(np.minimum(sizes[near], sizes[this]), sizes[near], sizes[this], percent)
        near = near[alike & (group[near] != group[this])]
        if not len(near):
            continue
        common = np.bincount(holders(own), np.repeat(weights[own], counts[own]), len(sets))[near]
        for other in near[linked(common, sizes[near], sizes[this], percent)]:
            if group[other] != group[this]:
                yield int(ids[this]), int(ids[other])
                group[group == group[other]] = group[this]


def scan_families(ids: np.ndarray, families: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """The links of :func:`scan_lists` within each of the ``families`` that the
    sets belong to. A few families are scanned at a time, so that the lists of
    all others take no memory."""
    order = np.argsort(families, kind="stable")
    families = families[order]
    begins = np.flatnonzero(np.append(True, families[1:] != families[:-1]))
    ends = np.cumsum([len(sets[at]) for at in order])
    steps = np.append(0, ends)[begins] // STEP_SHINGLES
    for rows in np.split(order, begins[1:][np.diff(steps) > 0]):
        yield from scan_lists(ids[rows], [sets[at] for at in rows], percent)


def family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets of each family. ``families`` has ``id``,
    ``family`` and the size ``n`` of each set, ``sets`` has ``id`` and
    ``members``, the set's packed hashes.

    Small families share tasks, large ones are spread over several blocks, each
    of which is compared with every other."""
    total = families.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    large = small_side(sizes.filter("blocks > 1"))
    placed = families.join(large, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    tasks = block_pairs(placed, "family", 4 * total // BLOCK_SHINGLES + 1).select("id", "family", "place", "low", "high")

    def compare(table: pa.Table) -> pa.Table:
        members = [np.frombuffer(data.as_buffer(), np.uint64) for data in table.column("members")]
        found = list(scan_families(table.column("id").to_numpy(), table.column("family").to_numpy(), members, percent))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.join(tasks, "id").groupBy("place", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def grouped(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``n_shingles``, ``component_id``, the smallest id among the
    documents that chains of links connect, and ``kept``, true for the document
    with that id.

    ``docs`` needs ``doc_id`` and ``text``. A text with fewer than ``size``
    words is one shingle. Null texts and texts without words are linked with
    nothing. Null ids are ignored in minima, unless a group has no others.
    """
    rows = saved(described(docs, size, percent))
    sets = rows.filter("id is not null").groupBy("id").agg(
        F.min("n").alias("n"), F.min("text_hash").alias("text_hash"), F.first("parts").alias("parts")
    )
    sets = saved(sets)
    families = components(saved(candidate_links(sets, percent))).select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = saved(families.join(sets.select("id", "n", "text_hash"), "id"))

    def members(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(data or b"", size).tobytes() for data in texts.to_pylist()], pa.binary())

    # One text stands for all that have the same set.
    wanted = small_side(families.select("id", "text_hash"))
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
    texts = texts.groupBy("id").agg(F.first("text").alias("text"))
    unpacked = texts.select("id", F.arrow_udf(members, "binary")(F.col("text").cast("binary")).alias("members"))
    links = components(saved(family_links(families.select("id", "family", "n"), unpacked, percent)))
    linked_sets = links.select(F.col("node").alias("id"), "component")
    labelled = rows.select("doc_id", "text_hash", "n", "id").join(linked_sets, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    smallest = labelled.filter("component is not null").groupBy("component").agg(F.min(order).alias("first"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(order == F.col("first"), F.lit(True)).alias("kept"),
    )


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    Documents without words all stay; of rows alike in id and text, one."""
    rows = saved(grouped(docs, size, percent).filter("kept").select("doc_id", "text_hash", "n_shingles"))
    keys = ["doc_id", "text_hash"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max("n_shingles").alias("size"))
    text_hash, key = free_name(docs, "hash"), free_name(docs, "key")
    repeated = (F.col("n") > 1) & (F.col("size") > 0)
    chosen = saved(counts.select(F.struct(*keys, repeated.alias("repeated")).alias(key)))
    found = docs.withColumn(text_hash, F.xxhash64("text"))
    same = found["doc_id"].eqNullSafe(F.col(f"{key}.doc_id")) & (found[text_hash] == F.col(f"{key}.text_hash"))
    once = found.join(chosen.filter(~F.col(f"{key}.repeated")), same, "left_semi")
    several = chosen.filter(f"{key}.repeated")
    if not several.isEmpty():
        once = once.union(found.join(several, same, "left_semi").dropDuplicates(["doc_id", text_hash]))
    return once.select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are 90% alike."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grouped(docs, size=3, percent=90).select("doc_id", "n_shingles", "component_id")
