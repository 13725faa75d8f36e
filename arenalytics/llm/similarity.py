"""Near copies among texts: an exact similarity join on word shingles by grouped prefixes.

Two sets of shingles can only be similar enough if they share one of the first
few in an order that holds for all sets. The order puts shingles of one text
first, which nothing can share, then those of few and those of many texts; so
most texts have no candidates at all, and the others few. Sets
with equal prefixes and sizes form one group; groups are filtered by size and
by where they first meet, and only then are their members compared.

To find what hangs together, not every pair matters. So every bucket first
compares its members with one of them, and a second round compares whatever is
then still apart. All links lie within the groups found so; to count them, the
sets of a group are compared block by block, and only counts leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import batches, documents
from arenalytics.llm.components import components
from arenalytics.llm.documents import stored
from arenalytics.llm.narrowing import split_by_slot
from arenalytics.session import work_path

#: Words of a shingle, and the similarity of linked texts in hundredths.
WORDS, SIMILAR = 5, 80

#: Texts whose shingles are counted in one group, and the slots of its part of the marks (both as powers of two).
COUNTED, SLOTS = 12, 21

#: A shingle is rarer than another if fewer of these numbers of texts are below its own.
LEVELS = (1, 4, 64)

#: At most so many slots are marked altogether, as a power of two; beyond it, shingles share slots, which costs time only.
MOST_SLOTS = 30

#: Sets in one of the blocks that a group of near copies is compared in, and shingles looked at together there.
BLOCK, COLUMNS = 1024, 4096

#: Parts that the marks come to the driver in, each by a job of its own.
FETCHED = 4

#: Shingles that a task gathers before it passes them on.
GATHERED = 1 << 21

_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread what differs anywhere in a number over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    Case of A-Z does not count and white space separates words. A text of fewer
    words is one shingle; one without words has none.
    """
    data, offsets = batches.byte_view(column)
    data = np.frombuffer(data.tobytes().translate(batches.LOWER), np.uint8)
    inside = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first | ~np.roll(inside, 1)))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    powers = lambda base: np.cumprod(np.append(np.ones(1, np.uint64), np.full(len(data), base, np.uint64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers(_BASE)[:-1], dtype=np.uint64)])
    hashes = _mixed((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64))[starts])
    bounds = np.searchsorted(starts, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _STEP + hashes[k:k + len(rolled)]
    rolled = _mixed(rolled)
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= words:
            yield np.unique(rolled[start:end - words + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for k in range(start, end):
                whole = whole * _STEP + hashes[k]
            yield _mixed(whole)
        else:
            yield np.zeros(0, np.uint64)


def shared_marks(docs: DataFrame, text: str, words: int) -> tuple[np.ndarray, int]:
    """How common each shingle is, as a level of two bits in the slot of its hash, and the bits of a slot's number.

    Shingles are dealt by hash to groups whose number grows with the texts, so
    that each fits a task. The number of slots is bounded; more shared shingles
    than slots only make the levels tell less.
    """
    parts = max(4, (docs.count() >> COUNTED).bit_length())
    bits = min(MOST_SLOTS, parts + SLOTS)

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(gathered or [np.zeros(0, np.uint64)]), return_counts=True)
            gathered.clear()
            places = np.searchsorted(found, np.arange(1 << parts, dtype=np.uint64) << np.uint64(64 - parts))
            short = (found >> np.uint64(32 - parts)).astype(np.uint32)
            counts = np.minimum(counts, 255).astype(np.uint8)
            cut = [slice(a, b) for a, b in zip(places, [*places[1:], len(found)])]
            return pa.RecordBatch.from_pydict({
                "part": pa.array(range(1 << parts), pa.int32()), "hashes": pa.array([short[own].tobytes() for own in cut], pa.binary()),
                "counts": pa.array([counts[own].tobytes() for own in cut], pa.binary())})

        n = 0
        for part in batches.pieces(rows, text):
            for own in shingle_sets(part.column(text), words):
                gathered.append(own)
                n += len(own)
                if n > GATHERED:
                    yield passed_on()
                    n = 0
        yield passed_on()

    def mark(table: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("hashes", np.uint32), ("counts", np.uint8)))
        order = np.argsort(hashes)
        hashes = hashes[order]
        firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        levels = np.searchsorted(LEVELS, np.add.reduceat(counts[order], firsts, dtype=np.int64)).astype(np.uint8)
        slots = np.zeros(1 << bits - parts, np.uint8)
        for level in range(1, len(LEVELS) + 1):  # where shingles share a slot, the most common one counts
            slots[hashes[firsts[levels == level]] >> np.uint32(32 - bits + parts)] = level
        packed = slots[0::4] | slots[1::4] << 2 | slots[2::4] << 4 | slots[3::4] << 6
        return pa.table({"part": table["part"][:1], "slots": pa.array([packed.tobytes()], pa.binary())})

    marked = docs.select(text).mapInArrow(deal, "part int, hashes binary, counts binary").where(
        "length(hashes) > 0").groupBy("part").applyInArrow(mark, "part int, slots binary").repartition(FETCHED)
    marks = np.zeros((1 << parts, 1 << bits - parts - 2), np.uint8)
    for row in marked.toLocalIterator():
        marks[row.part] = np.frombuffer(row.slots, np.uint8)
    return marks.ravel(), bits


def signatures(docs: DataFrame, marks: np.ndarray, bits: int, *, text: str, words: int, similar: int) -> DataFrame:
    """Give each row of ``docs`` (``doc_id`` and a text) its ``n`` shingles, their digest ``a``, ``b``, how many are its
    ``own`` and how many not among the most common (``rare``), and, if others can be similar, the shared ``tokens`` of its prefix and all ``shingles``."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    names = ("n", "a", "b", "own", "rare", "tokens", "shingles")

    def sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for part in batches.pieces(rows, text):
            out: list[list] = [[] for _ in names]
            for found in shingle_sets(part.column(text), words):
                slots = found >> np.uint64(64 - bits)
                levels = (marked[slots >> np.uint64(2)] >> ((slots & np.uint64(3)) * np.uint64(2)).astype(np.uint8)) & 3
                n, own, rare = len(found), int((levels == 0).sum()), int((levels < len(LEVELS)).sum())
                prefix = n - -(-similar * n // 100) + 1 if n else 0
                tokens = found[np.argsort(levels, kind="stable")[own:max(own, prefix)]].view(np.int64)
                digest = [int(_mixed(found + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
                for column, value in zip(out, (n, *digest, own, rare, tokens, found.view(np.int64) if len(tokens) else tokens)):
                    column.append(value)
            kinds = (*[pa.int64()] * 5, *[pa.list_(pa.int64())] * 2)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(out, kinds))], ["doc_id", *names])

    return docs.mapInArrow(sign, "doc_id long, n long, a long, b long, own long, rare long, tokens array<long>, shingles array<long>")


def _may_link(x: str, y: str, similar: int) -> Column:
    """Whether two prefixes that first meet at these places leave room for enough shared shingles."""
    n, m, i, j = (F.col(name) for name in (f"{x}.n", f"{y}.n", f"{x}.place", f"{y}.place"))
    return (100 * F.least(n, m) >= similar * F.greatest(n, m)) & ((100 + similar) * F.least(n - i, m - j) >= similar * (n + m))


def _linked(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs ``x``, ``y`` whose sets of ``shingles`` are similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("x"), "x").join(side("y"), "y")
    common, total = F.size(F.array_intersect("of_x", "of_y")), F.size("of_x") + F.size("of_y")
    return both.withColumn("common", common).where(100 * F.col("common") >= similar * (total - F.col("common"))).select("x", "y")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    values = np.concatenate([*left, *right])
    owners = np.repeat(np.arange(len(left) + len(right)), [len(own) for own in (*left, *right)])
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1  # others can't be in two sets
    columns, owners = (np.cumsum(shared) - 1)[columns[shared[columns]]], owners[shared[columns]]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(columns, (start, start + COLUMNS)))
        held = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        held[owners[own], columns[own] - start] = 1
        common += held[:len(left)] @ held[len(left):].T
    return common.astype(np.int64)


def link_counts(sets: DataFrame, n_sets: int, similar: int, block: int = BLOCK) -> DataFrame:
    """Return ``set_id`` and ``linked``, the documents whose sets are similar to it but not equal.

    ``sets`` has ``set_id``, ``component``, ``documents`` (how many have the set)
    and ``shingles``. Every pair within a component is compared. A large
    component is dealt to pairs of blocks; small ones share a task.
    """
    large = sets.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > block)
    dealt = sets.join(F.broadcast(large), "component", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("size") / block), F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "set_id", "component", "documents", "shingles", "block", (F.col("blocks") > 1).alias("large"), F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(n_sets // block + 1))).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)  # repeated rows are one set
        table = table.take(pa.array(first))
        groups, documents, blocks = (table[name].to_numpy() for name in ("component", "documents", "block"))
        shingles = [own.values.to_numpy() for own in table["shingles"]]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        linked = np.zeros(len(ids), np.int64)
        order = np.argsort(groups, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            x, y = (rows[blocks[rows] == low], rows[blocks[rows] == high]) if low < high else (rows, rows)
            if not len(x) or not len(y):
                continue
            n, m = (np.array([len(shingles[i]) for i in side]) for side in (x, y))
            common = common_shingles([shingles[i] for i in x], [shingles[i] for i in y])
            links = (100 * common >= similar * (n[:, None] + m - common)) & (x[:, None] != y)
            linked[x] += links @ documents[y]
            if low < high:
                linked[y] += documents[x] @ links
        return pa.table({"set_id": ids, "linked": linked})

    return dealt.groupBy("large", "part", "low", "high").applyInArrow(compare, "set_id long, linked long").groupBy("set_id").agg(F.sum("linked").alias("linked"))


def near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, similar: int = SIMILAR,
                count_links: bool = False, block: int = BLOCK) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row.

    Texts link if their distinct shingles of ``words`` words have a Jaccard
    similarity of ``similar`` hundredths or more. With ``count_links`` a column
    ``n_links`` tells how many other documents each links to. A null or empty text, or one without words, has no shingles and is
    alone. Rows with one id are one document. Ids are whole numbers.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    path = work_path(spark, "shingles")
    signatures(source, *shared_marks(source, "text", words), text="text", words=words, similar=similar).write.parquet(path)
    rows = spark.read.parquet(path)

    # Equal sets are one; the smallest id stands for it.
    classes = stored(rows.where("n > 0").groupBy("a", "b").agg(
        F.min("doc_id").alias("set_id"), F.count_distinct("doc_id").alias("documents")), "sets")
    sets = rows.where("size(tokens) > 0").select("doc_id", "n", "own", "rare", "tokens").join(
        classes.select(F.col("set_id").alias("doc_id")), "doc_id").distinct()
    grouped = stored(sets.withColumn("group", F.xxhash64("n", "own", "tokens")), "members")
    members = grouped.select("group", "doc_id")
    groups = stored(grouped.groupBy("group").agg(F.min("doc_id").alias("leader"), *(F.min(c).alias(c) for c in ("n", "own", "rare")), F.first("tokens").alias("tokens")), "groups")
    entries = groups.select("group", "leader", F.posexplode("tokens").alias("k", "token"), "n", "own", "rare").withColumn("place", F.col("own") + F.col("k"))

    # First round: in each bucket, everything against the group with the fewest rare shingles, which is nearest to the rest.
    hubs = entries.groupBy("token").agg(F.min(F.struct("rare", "group", "leader", "n", "place")).alias("hub"), F.count("*").alias("held")).where(
        "held > 1").select("token", "hub.*")
    near = entries.alias("e").join(hubs.alias("h"), "token").where((F.col("e.group") != F.col("h.group")) & _may_link("e", "h", similar)).select(
        F.col("e.group").alias("group"), F.col("h.leader").alias("y")).distinct()
    first = entries.where("k = 0")
    within = first.alias("e").where(_may_link("e", "e", similar)).select("group", F.col("leader").alias("y"))
    tried = stored(members.withColumnRenamed("doc_id", "x").join(near.union(within), "group").where("x <> y").select("x", "y").distinct(), "pairs")
    links = stored(_linked(tried, rows, similar), "links")
    labels = components(links)

    # Second round: pairs of groups that share a bucket and aren't all in one component; of their members, what is apart and was not compared.
    placed = stored(members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "members")
    spread = entries.join(placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")), "group")
    mixed = spread.groupBy("token").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most").select("token")
    apart = stored(spread.join(mixed, "token"), "entries")
    meet = apart.alias("s").join(apart.alias("o"), "token").where(
        (F.col("s.group") <= F.col("o.group")) & (F.least("s.low", "o.low") < F.greatest("s.high", "o.high")) & _may_link("s", "o", similar))
    pairs = meet.select(F.col("s.group").alias("group"), F.col("o.group").alias("other")).distinct()
    side = lambda group, name: placed.select(F.col("group").alias(group), F.col("doc_id").alias(name), F.col("component").alias(f"of_{name}"))
    left = pairs.join(side("group", "x"), "group").join(side("other", "y"), "other").where(
        (F.col("of_x") != F.col("of_y")) & ((F.col("group") != F.col("other")) | (F.col("x") < F.col("y")))).select("x", "y")
    untried = left.join(tried, ["x", "y"], "left_anti").join(tried.select(F.col("x").alias("y"), F.col("y").alias("x")), ["x", "y"], "left_anti")
    more = stored(_linked(untried, rows, similar), "links")
    if not more.isEmpty():
        labels = components(labels.select(F.col("id").alias("x"), F.col("component").alias("y")).union(more))
    named = classes.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "a", "b", "set_id", "documents", F.coalesce("component", "set_id").alias("component_id"))
    found = ["doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        likely, _ = split_by_slot(rows.where("size(tokens) > 0").select("doc_id", "a", "b", "shingles"), F.col("doc_id"), labels, F.col("id"))
        sets = likely.join(named.join(labels.select(F.col("id").alias("set_id")), "set_id").select(
            F.col("set_id").alias("doc_id"), "a", "b", "documents", F.col("component_id").alias("component")), ["doc_id", "a", "b"]).withColumnRenamed("doc_id", "set_id")
        named = named.join(link_counts(sets, labels.count(), similar, block), "set_id", "left")
        found.append(F.coalesce(F.col("documents") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"))
    return rows.select("doc_id", "n", "a", "b").join(named, ["a", "b"], "left").select(*found)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many of them it links to itself."""
    return near_copies(documents.read(spark, data_dir), count_links=True)
