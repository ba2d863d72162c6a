"""Near-copies of documents by a chosen-path similarity join on word shingles.

Documents are branched in several independent trees. At each level a document follows its
minwise shingle under that level's own hash function, so similar documents tend to stay
together. All documents are sorted by their paths, which puts every node of every level side by
side and lets Spark deal a crowded node to several tasks. A small node is compared
exhaustively. A larger one is branched further, and its members are also compared with its most
central one, which joins up a large group of near-copies without forming its pairs.

The trees are walked a few times for each document's likeliest partner outside its group, then
once for all pairs that would still join two groups. Sketches choose the candidates; a link counts only after the full
shingle sets have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.tables import Scratch, corpus
from cartwheel.llm.wordkeys import Texts, distinct, mixed, small_parts, window_keys, running

SHINGLE = 5
PERCENT = 75  # similarity from which documents are linked
TREES = 12
DEPTH = 6  # minwise shingles a tree branches by
NODE = 24  # neighbours in path order that a document is compared with: all others of a node of up to 25
STEPS = [6, 8, 10, 12, 14, 16]  # bytes of a path down to each level
ROUNDS = 2  # walks for likeliest partners; each joins most groups that are near-copies of others
CHUNK = 1 << 16  # rows that a task holds at once
BITMAP = 1 << 25  # bits, 4 MB, by which documents with likely partners are picked
#: A sketch of 72 minwise shingles estimates a similarity of 0.75 with a deviation of 0.051;
#: pairs estimated over four deviations lower are not looked at further.
ESTIMATE = 0.54
CERTAIN = 0.85  # estimate from which a document rather joins its node's central one than a closer partner
FACTORS = np.random.default_rng(11).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
#: For the last walk, sketches are lengthened to 512 shingles, with a deviation of 0.019.
FINE_ESTIMATE = 0.67
FINE_FACTORS = np.random.default_rng(12).integers(1, 2**63, 512 - len(FACTORS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle keys of each text, letters A-Z lower-cased."""
    texts = Texts(column, lower=True)
    texts.find_words()
    at, keys = texts.word_windows(SHINGLE)
    short = np.flatnonzero((np.diff(texts.first) > 0) & (np.diff(texts.first) < SHINGLE))
    whole = window_keys(running(texts.words), texts.first[short], texts.first[short + 1])
    edges = np.searchsorted(at, texts.first)
    sets = [distinct(keys[low:high]) for low, high in zip(edges[:-1], edges[1:])]
    for i, key in zip(short, whole):
        sets[i] = np.array([key])
    return sets


SKETCH = "id long, tie long, n long, key1 long, key2 long, paths binary, sketch binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, tree paths and sketch of each text's shingle set."""
    for batch in batches:
        for part in small_parts(batch, "text"):
            sets = shingle_sets(part["text"])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            key1, key2 = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
            paths, sketch = [b""] * len(sets), [b""] * len(sets)
            if len(full):
                shingles = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                key1[full] = np.add.reduceat(mixed(shingles, 1), starts).view(np.int64)
                key2[full] = np.add.reduceat(mixed(shingles, 2), starts).view(np.int64)
                least = mixed(np.stack([np.minimum.reduceat(shingles * f, starts) for f in FACTORS], axis=1))
                octets = least.view(np.uint8).reshape(len(full), TREES, DEPTH, 8)
                ways = np.concatenate([octets[:, :, 0, :STEPS[0]], octets[:, :, 1:, :2].reshape(len(full), TREES, -1)], axis=2)
                for i, way, row in zip(full, ways, octets[..., 7].reshape(len(full), -1)):
                    paths[i], sketch[i] = way.tobytes(), row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["tie"], pa.array(sizes, pa.int64()), pa.array(key1), pa.array(key2),
                 pa.array(paths, pa.binary()), pa.array(sketch, pa.binary())],
                names=["id", "tie", "n", "key1", "key2", "paths", "sketch"])


def _longer_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part that lengthens each text's sketch; every text has shingles."""
    for batch in batches:
        for part in small_parts(batch, "text"):
            sets = shingle_sets(part["text"])
            starts = np.cumsum([0, *map(len, sets[:-1])])
            shingles = np.concatenate(sets)
            least = np.stack([np.minimum.reduceat(shingles * f, starts) for f in FINE_FACTORS], axis=1)
            more = (mixed(least) >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([part["id"], part["tie"], pa.array([row.tobytes() for row in more], pa.binary())],
                                             names=["id", "tie", "more"])


class _Walk:
    """Rows of the trees in path order, and the comparisons that their nodes ask for."""

    def __init__(self, rows: pa.Table):
        def matrix(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8).reshape(len(rows), -1)
        self.id, self.tie, self.component = (rows[c].to_numpy() for c in ("id", "tie", "component"))
        self.sketch, path = matrix("sketch"), matrix("path")
        new = np.ones((len(rows), len(STEPS)), bool)
        for level, step in enumerate(STEPS):
            new[1:, level] = (path[1:, :step] != path[:-1, :step]).any(axis=1)
        self.node = np.cumsum(new, axis=0)  # of each row, by level

    def alike(self, i: np.ndarray, j: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """(places, likeness) of the pairs whose sketches are alike, by their first part and then in full."""
        short = len(FACTORS)
        likeness = (self.sketch[i, :short] == self.sketch[j, :short]).mean(axis=1)
        at = np.flatnonzero(likeness >= ESTIMATE)
        if self.sketch.shape[1] == short:
            return at, likeness[at]
        likeness = (self.sketch[i[at]] == self.sketch[j if np.isscalar(j) else j[at]]).mean(axis=1)
        return at[likeness >= FINE_ESTIMATE], likeness[likeness >= FINE_ESTIMATE]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, earlier rows, likeness) of alike rows of two components close together in a node."""
        for shift in range(1, NODE + 1):
            i = np.flatnonzero(self.node[shift:, 0] == self.node[:-shift, 0]) + shift
            if not len(i):
                return
            i = i[self.component[i] != self.component[i - shift]]
            at, likeness = self.alike(i, i - shift)
            yield i[at], i[at] - shift, likeness

    def large(self, level: int) -> Iterator[np.ndarray]:
        """Rows of each node of a level that holds more than close neighbours."""
        edges = np.flatnonzero(np.diff(self.node[:, level], prepend=0, append=-1))
        for k in np.flatnonzero(np.diff(edges) > NODE + 1):
            yield np.arange(edges[k], edges[k + 1])

    def centres(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """(rows, central row, likeness) of the rows of each large node like its most central one, in another component."""
        columns = 256 * np.arange(self.sketch.shape[1])
        for level in range(len(STEPS)):
            for rows in self.large(level):
                counts = np.bincount((self.sketch[rows] + columns).ravel(), minlength=256 * len(columns))
                usual = counts.reshape(-1, 256).argmax(axis=1)
                centre = rows[(self.sketch[rows] == usual).sum(axis=1).argmax()]
                rows = rows[self.component[rows] != self.component[centre]]
                at, likeness = self.alike(rows, centre)
                yield rows[at], centre, likeness


def _walking(found: Callable[[_Walk], pa.RecordBatch]):
    def walk(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= CHUNK:
                yield found(_Walk(pa.Table.from_batches(held)))
                held, count = [], 0
        if count:
            yield found(_Walk(pa.Table.from_batches(held)))
    return walk


PARTNER = "id long, tie long, likeness double, a long, a_tie long"


def _partners(walk: _Walk) -> pa.RecordBatch:
    """The likeliest partner of each row in another component, or itself where it only is the partner of others."""
    size = len(walk.id)
    best, partner, seen = np.zeros(size), np.arange(size), np.zeros(size, bool)
    for i, j, alike in walk.neighbours():
        seen[i] = seen[j] = True
        swap = (walk.id[i] < walk.id[j]) | (walk.id[i] == walk.id[j]) & (walk.tie[i] < walk.tie[j])
        later, earlier = np.where(swap, j, i), np.where(swap, i, j)
        for side in (swap, ~swap):  # no row is twice in one side
            better = side & (alike > best[later])
            best[later[better]], partner[later[better]] = alike[better], earlier[better]
    for rows, centre, alike in walk.centres():
        seen[rows] = seen[centre] = True
        score = alike + (alike >= CERTAIN)
        better = score > best[rows]
        best[rows[better]], partner[rows[better]] = score[better], centre
    for rows in walk.large(len(STEPS) - 1):
        seen[rows] = True  # the last walk compares all of them
    i = np.flatnonzero(seen)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (walk.id[i], walk.tie[i], best[i], walk.id[partner[i]], walk.tie[partner[i]])],
                                      names=["id", "tie", "likeness", "a", "a_tie"])


PAIR = "a long, a_tie long, b long, b_tie long"


def _joining(walk: _Walk) -> pa.RecordBatch:
    """Alike pairs of two components."""
    pairs = [(np.zeros(0, int), np.zeros(0, int)), *((i, j) for i, j, _ in walk.neighbours())]
    for rows, centre, _ in walk.centres():
        pairs.append((rows, np.full(len(rows), centre)))
    # Nodes that no level could make small are compared exhaustively. One side of a pair of two
    # components is always outside the node's largest component.
    for rows in walk.large(len(STEPS) - 1):
        kinds, which, counts = np.unique(walk.component[rows], return_inverse=True, return_counts=True)
        for i in rows[which != counts.argmax()]:
            others = rows[walk.component[rows] != walk.component[i]]
            others = others[walk.alike(others, i)[0]]
            pairs.append((others, np.full(len(others), i)))
    i, j = map(np.concatenate, zip(*pairs))
    swap = (walk.id[i] > walk.id[j]) | (walk.id[i] == walk.id[j]) & (walk.tie[i] > walk.tie[j])
    i, j = np.where(swap, j, i), np.where(swap, i, j)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (walk.id[i], walk.tie[i], walk.id[j], walk.tie[j])],
                                      names=["a", "a_tie", "b", "b_tie"])


def _in_path_order(classes: DataFrame) -> DataFrame:
    """A row for each document and tree, dealt and sorted by path; equal paths may go to several tasks."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    path = F.substring("paths", F.col("tree") * STEPS[-1] + 1, F.lit(STEPS[-1]))
    return (classes.withColumn("tree", tree).select(path.alias("path"), "id", "tie", "component", "sketch")
            .repartitionByRange("path", "id").sortWithinPartitions("path", "id"))


def _links(batches):
    """Pairs of texts whose full shingle sets are similar enough."""
    for batch in batches:
        for part in small_parts(batch, "text_b"):
            a, b = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
            either = np.array([len(x) + len(y) for x, y in zip(a, b)]) - both
            yield part.select(["a", "b"]).filter(pa.array(100 * both >= PERCENT * either))


def _confirmed(texts: DataFrame, pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, b): the given pairs that are similar enough on their full shingle sets."""
    left = texts.select(F.col("id").alias("a"), F.col("tie").alias("a_tie"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("tie").alias("b_tie"), F.col("text").alias("text_b"))
    return scratch.store(pairs.join(left, ["a", "a_tie"]).join(right, ["b", "b_tie"])
                         .select("a", "b", "text_a", "text_b").mapInArrow(_links, "a long, b long").distinct())


def _partner_table(near: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, tie, likeness, a, a_tie): the likeliest partner over all trees of each document that has or is one."""
    walk = _in_path_order(near).mapInArrow(_walking(_partners), PARTNER)
    return scratch.store(walk.groupBy("id", "tie").agg(F.max(F.struct("likeness", "a", "a_tie")).alias("p")).select("id", "tie", "p.*"))


def _of(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of the given distinct documents, both by id and tie.

    A bitmap of the documents' hashes goes to every task and drops nearly all other rows before the join moves
    them. It never grows: with a large share of its bits set, the join has more rows to drop itself.
    """
    bit = F.pmod(F.xxhash64("id", "tie"), F.lit(BITMAP))
    bitmap = documents.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    at = F.bitmap_bit_position(bit)
    octet = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (rows.withColumn("_part", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "_part")
              .filter(F.getbit(octet, F.pmod(at, F.lit(8)).cast("int")) == 1))
    # No semi-join: Spark would move it before the bitmap.
    return likely.select(rows.columns).join(documents, ["id", "tie"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least 0.75.

    Returns one row per input row: id, n_shingles (size of its set), component_id (smallest id
    reachable over links, its own included) and kept (it has that smallest id). Shingles are
    five lower-cased words; a text of fewer words is one shingle.

    A text that is null, empty or without words has no shingles and links with nothing. Rows
    that share an id are one document. Rows with a null id are grouped among themselves and
    with others under the smallest whole number, and their id stays null. Other columns are
    ignored, whatever their names.
    """
    texts = corpus(docs, id_col, text_col).withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(-2**63)))
    scratch = Scratch()
    sketches = scratch.store(texts.mapInArrow(_sketches, SKETCH))
    # Equal sets are one class with its smallest id; only classes take part in the join.
    full = sketches.filter("n > 0")
    classes = scratch.store(full.groupBy("key1", "key2").agg(F.min(F.struct("id", "tie", "paths", "sketch")).alias("c"))
                            .select("key1", "key2", "c.*"))
    near = classes.select("id", "tie", "paths", "sketch", F.col("id").alias("component"))
    links = None
    for _ in range(ROUNDS):
        partners = _partner_table(near, scratch)
        if links is None:  # documents that are like no other are left out from here on
            alike = scratch.store(partners.select("id", "tie"))
            near = scratch.store(_of(near.drop("component"), alike))
            some_texts = scratch.store(_of(texts, alike).dropDuplicates(["id", "tie"]))
        pairs = partners.filter("likeness > 0").select("a", "a_tie", F.col("id").alias("b"), F.col("tie").alias("b_tie"))
        found = _confirmed(some_texts, pairs, scratch)
        links = found if links is None else links.unionByName(found)
        near = (near.drop("component").join(components(links), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    longer = some_texts.mapInArrow(_longer_sketches, "id long, tie long, more binary")
    near = scratch.store(near.join(longer, ["id", "tie"]).withColumn("sketch", F.concat("sketch", "more")).drop("more"))
    pairs = scratch.store(_in_path_order(near).mapInArrow(_walking(_joining), PAIR).distinct())
    links = links.unionByName(_confirmed(some_texts, pairs, scratch))
    # Equal sets tie their documents together too, as do rows of one id.
    same = full.join(classes.select("key1", "key2", F.col("id").alias("a")), ["key1", "key2"]).select("a", F.col("id").alias("b"))
    groups = components(links.unionByName(same.filter("a <> b")))
    out = sketches.join(groups, "id", "left")
    component = F.coalesce("component", "id")
    null = F.col("id") == F.lit(-2**63)
    return out.select(F.when(~null, F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
                      F.when(component != F.lit(-2**63), component).alias("component_id"),
                      (component == F.col("id")).alias("kept"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of all documents, with the one document of each group to keep."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
