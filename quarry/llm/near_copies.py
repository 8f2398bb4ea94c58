"""Find near copies of documents with an LSH forest, and confirm them on full texts.

1. Every document gets the set of its word shingles and a MinHash signature. Documents
   with equal sets are one from here on, so a text copied a million times costs one row.
2. In an LSH forest, each tree sorts the documents by a different part of the signature.
   Documents that share a long beginning stand close together; where many share one, a
   longer beginning decides, so the depth adapts to each region. Documents are compared
   with those close by, and groups that may hold links are joined loosely.
3. The members of each loose group are compared on their full sets. Only links that join
   two parts are reported, not all pairs.

Where a region of a tree or a loose group is too large to be compared in one go, close
neighbours are joined first. Then whatever is outside the largest part found so far is
compared with the whole region or group, block against block, so that no pair is left out.
The trees are spread by range of the sorted signatures, so a passage in a third of all
documents does not gather them in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quarry.llm.graph import components
from quarry.llm.ordering import saved
from quarry.llm.shingles import mixed, shingle_numbers

TREES, DEPTH = 12, 6
#: Documents before one in a tree that it is compared with at first if they share a beginning.
NEIGHBOURS = 1024
#: Signatures of a larger region that are held at once to compare its other documents with.
BLOCK_SIGNATURES = 16_384
#: How far an estimate may fall below the threshold: four standard deviations at 0.8.
MARGIN = 0.19
#: Shingles of a loose group that are held at once. Larger groups are compared in blocks.
GROUP_SHINGLES = 4_000_000

_KEYS = mixed(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TREES * DEPTH`` hash functions, the least value over a set (32 bits)."""
    n = TREES * DEPTH
    factors, shifts = _KEYS[:n] | np.uint64(1), _KEYS[n:]
    least = np.full(n, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[at : at + 1024, None] * factors + shifts) >> np.uint64(32)).min(0))
    return least.astype(">u4")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, digest of the set, and signature of each document."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.unique(shingle_numbers(text.as_py(), width))
                rows.append((key, len(own), xxh3_128_digest(own.tobytes()), signature(own).tobytes()))
            yield _batch(rows, schema)

    return documents.mapInArrow(described, "id long, n_shingles long, digest binary, signature binary")


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links between rows, the first row that it can reach."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _loose_links(least: float, neighbours: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between neighbours in a tree whose signatures agree in a share of ``least``.

    Of the links in a run of neighbours, as many are given as join the same documents.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, first = np.zeros(0, np.int64), np.zeros(0, np.int64)
        signatures = np.zeros((0, TREES * DEPTH), np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, neighbours):
                part = batch.slice(at, neighbours)
                known = len(ids)
                ids = np.concatenate([ids, part.column("id").to_numpy()])
                new = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32)
                signatures = np.concatenate([signatures, new.reshape(part.num_rows, -1)])
                tree = part.column("tree").to_numpy().astype(np.int64)
                head = signatures[known:][np.arange(part.num_rows), tree * DEPTH].astype(np.int64)
                first = np.concatenate([first, tree << 32 | head])
                edges = np.concatenate([[0], np.flatnonzero(np.diff(first)) + 1, [len(first)]])
                out = []
                for start, end in zip(edges[:-1], edges[1:], strict=True):
                    if end - start < 2 or end <= known:
                        continue
                    own = signatures[start:end]
                    fresh = own[max(0, known - start) :]
                    agreeing = np.zeros((len(fresh), len(own)), np.uint8)
                    for place in range(TREES * DEPTH):
                        agreeing += fresh[:, place, None] == own[:, place]
                    linked = np.zeros((len(own), len(own)), bool)
                    linked[len(own) - len(fresh) :] = agreeing >= least * TREES * DEPTH
                    label = _joined(linked | linked.T)
                    moved = np.flatnonzero(label != np.arange(len(own)))
                    out += zip(ids[start:end][moved].tolist(), ids[start:end][label[moved]].tolist(), strict=True)
                if out:
                    yield _batch(out, schema)
                ids, first, signatures = ids[-neighbours:], first[-neighbours:], signatures[-neighbours:]

    return links


def confirmed(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the documents as all pairs with enough Jaccard similarity would.

    A document is compared with all others at once. The largest part found so far need not
    be: a link between two parts shows from either side.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.arange(len(ids))
    waiting = np.ones(len(ids), bool)
    has = np.zeros(len(values), np.int64)
    out = []
    while True:
        largest = np.bincount(label).argmax()
        rest = np.flatnonzero(waiting & (label != largest))
        if not len(rest):
            return out
        i = rest[0]
        waiting[i] = False
        own = places[starts[i] : starts[i] + sizes[i]]
        has[own] = 1
        shared = np.add.reduceat(has[places], starts)
        has[own] = 0
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)):
            if label[j] != label[i]:
                out.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]


def _exact_links(width: int, percent: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Confirm links among rows of equal (component, part), which follow each other.

    Parts beyond ``most`` shingles are compared in overlapping stretches of their order.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, held = None, [], [], 0

        def found() -> list[tuple[int, int]]:
            return confirmed(ids, sets, percent) if len(ids) > 1 else []

        for batch in batches:
            out = []
            for component, part, key, text in zip(*(batch.column(c) for c in ("component", "part", "id", "text")), strict=True):
                if group != (component, part):
                    out += found()
                    group, ids, sets, held = (component, part), [], [], 0
                elif held > most:
                    out += found()
                    half = len(ids) // 2
                    ids, sets = ids[half:], sets[half:]
                    held = sum(map(len, sets))
                ids.append(key.as_py())
                sets.append(np.unique(shingle_numbers(text.as_py(), width)))
                held += len(sets[-1])
            yield _batch(out, schema)
        yield _batch(found(), schema)

    return links


class SignatureBlock:
    """Signatures held at once; ``near`` finds those that agree with another in a share of ``least``."""

    def __init__(self, signatures: list[np.ndarray], least: float):
        self.places, self.least = np.stack(signatures, 1), least * TREES * DEPTH

    def near(self, own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        return np.flatnonzero(wanted & ((self.places == own[:, None]).sum(0, dtype=np.uint8) >= self.least))


class SetBlock:
    """Sets held at once; ``near`` finds those with enough Jaccard similarity to another.

    Shingles that many of the sets hold are kept as bits, the others as lists of their
    sets. The lists alone rule out most sets that share a template and little else.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.common = counts > max(1, len(sets) // 16)
        self.column = np.cumsum(self.common) - 1
        self.width = -(-int(self.common.sum()) // 64) * 64
        shared = self.common[places]
        bits = np.zeros((len(sets), self.width), bool)
        bits[owners[shared], self.column[places[shared]]] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        self.n_common = np.bincount(owners[shared], minlength=len(sets))
        self.owners = owners[~shared][np.argsort(places[~shared], kind="stable")]
        self.counts = np.where(self.common, 0, counts)
        self.ends = np.cumsum(self.counts)

    def near(self, own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.values, own), len(self.values) - 1)
        at = at[self.values[at] == own]
        counts = self.counts[at]
        listed = np.repeat(self.ends[at] - np.cumsum(counts), counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[listed], minlength=len(self.sizes))
        columns = self.column[at[self.common[at]]]
        total = self.sizes + len(own)
        most = shared + np.minimum(self.n_common, len(columns))
        some = np.flatnonzero(wanted & (100 * most >= self.percent * (total - most)))
        row = np.zeros(self.width, bool)
        row[columns] = True
        both = np.bitwise_count(self.bits[some] & np.packbits(row).view(np.uint64)).sum(1, dtype=np.int64)
        exact = shared[some] + both
        return some[100 * exact >= self.percent * (total[some] - exact)]


def _met(members: DataFrame, most: int) -> DataFrame:
    """Deal ``members`` (group, id, label, size) out so that all labels of a group meet.

    Those outside the group's largest label ask: each meets every member of the group in
    one of the parts (group, block, other). The asking members of a part have a total size
    of about ``most``; so have the others.
    """
    labels = members.groupBy("group", "label").agg(F.sum("size").alias("size"))
    groups = labels.groupBy("group").agg(
        F.max_by("label", F.struct("size", "label")).alias("largest"),
        F.ceil(F.sum("size") / most).cast("int").alias("others"),
        F.ceil((F.sum("size") - F.max("size")) / most).cast("int").alias("blocks"),
    )
    placed = members.join(groups.where("blocks > 0"), "group")

    def own(count: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def each(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asking = placed.where("label <> largest").select("group", own("blocks").alias("block"), each("others").alias("other"), F.lit(0).alias("turn"), "id", "label")
    return asking.union(placed.select("group", each("blocks").alias("block"), own("others"), F.lit(1), "id", "label"))


def _links_across(met: DataFrame, read: Callable, block: Callable) -> DataFrame:
    """Links (a, b) between different labels in each part of ``met``, which has a column ``content``.

    ``read`` turns a content into an array, and ``block`` makes a block of the asking ones.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, labels, contents, held, joined = None, [], [], [], None, {}
        for batch in batches:
            out = []
            known = zip(*(batch.column(c).to_pylist() for c in ("group", "block", "other", "turn", "id", "label")), strict=True)
            for (*place, turn, key, label), content in zip(known, batch.column("content"), strict=True):
                if part != place:
                    part, ids, labels, contents, held, joined = place, [], [], [], None, {}
                if turn == 0:
                    ids.append(key)
                    labels.append(label)
                    contents.append(read(content.as_py()))
                    continue
                if not ids:
                    continue
                if held is None:
                    held, labels, contents = block(contents), np.array(labels), []
                while label in joined:
                    label = joined[label]
                wanted = labels != label
                if not wanted.any():
                    continue
                for i in held.near(read(content.as_py()), wanted).tolist():
                    if labels[i] != label:
                        out.append((ids[i], key))
                        joined[int(labels[i])] = label
                        labels[labels == labels[i]] = label
            yield _batch(out, schema)

    by = ["group", "block", "other"]
    dealt = met.repartition(*by).sortWithinPartitions(*by, "turn", "id")
    return dealt.mapInArrow(links, "a long, b long")


def _labelled(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the component of each id in ``found`` as ``label``; others have their own id."""
    return rows.join(found.withColumnRenamed("component", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))


def near_copy_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100 are linked; ``component_id`` is the least key that links lead to, the
    document's own included. Whole texts count. A text with fewer words is one shingle; a
    null, empty or blank text has none and is linked with nothing. ``key`` is a whole
    number that tells rows apart; repeated rows have the same group. A row without a key
    joins the group of rows with equal shingles; if there are none, ``component_id`` is null.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = saved(_sets(documents, width), "shingle-sets")
    equal = sets.where("n_shingles > 0 and id is not null").groupBy("digest", "signature").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    distinct = saved(equal, "distinct-sets")

    trees = distinct.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    branch = F.substring("signature", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * DEPTH))
    trees = trees.withColumn("branch", branch).withColumn("head", F.substring("branch", 1, 4))
    crowded = trees.groupBy("tree", "head").count().where(F.col("count") > NEIGHBOURS)
    crowded = saved(crowded.select("tree", "head", F.lit(True).alias("crowded")), "crowded-regions")
    # Only crowded regions may be cut by the borders between tasks.
    region = F.when(F.col("crowded"), F.col("branch")).otherwise(F.col("head"))
    forest = trees.join(crowded, ["tree", "head"], "left").withColumn("region", region)
    forest = forest.repartitionByRange("tree", "region").sortWithinPartitions("tree", "branch", "id")
    least = percent / 100 - MARGIN
    loose = components(forest.select("id", "tree", "signature").mapInArrow(_loose_links(least, NEIGHBOURS), "a long, b long"))
    if not crowded.isEmpty():
        inside = trees.join(crowded, ["tree", "head"]).select("id", F.xxhash64("tree", "head").alias("group"), F.lit(1).alias("size"))
        met = _met(saved(_labelled(inside, loose), "crowded-members"), BLOCK_SIGNATURES)
        met = met.join(distinct.select("id", F.col("signature").alias("content")), "id")
        more = _links_across(met, lambda s: np.frombuffer(s, np.uint32), lambda held: SignatureBlock(held, least))
        loose = components(loose.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    members = saved(loose.join(distinct.select("id", "n_shingles", "signature"), "id"), "loose-groups")
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > GROUP_SHINGLES).select("component")
    large = saved(large, "large-groups")
    small = members.join(large, "component", "left_anti").select("id", "component", F.lit(0).cast("long").alias("part"), F.lit(b"").alias("branch"))
    # A large group is first spread over the regions of each tree, where most near copies meet.
    spread = members.join(large, "component", "left_semi").select(
        "id", "component", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    )
    spread = spread.withColumn("branch", branch).select(
        "id", "component", F.xxhash64("tree", F.substring("branch", 1, 4)).alias("part"), "branch"
    )
    placed = saved(small.union(spread), "groups-to-confirm").join(documents, "id")
    ranked = placed.repartition("component", "part").sortWithinPartitions("component", "part", "branch", "id")
    exact = components(ranked.select("component", "part", "id", "text").mapInArrow(_exact_links(width, percent, GROUP_SHINGLES), "a long, b long"))
    if not large.isEmpty():
        inside = members.join(large, "component").select("id", F.col("component").alias("group"), F.col("n_shingles").alias("size"))
        met = saved(_met(saved(_labelled(inside, exact), "large-members"), GROUP_SHINGLES), "blocks-to-confirm")
        met = met.join(documents.select("id", F.col("text").alias("content")), "id")
        more = _links_across(met, lambda t: np.unique(shingle_numbers(t, width)), lambda held: SetBlock(held, percent))
        exact = components(exact.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    first = distinct.select("digest", F.col("id").alias("first_id")).join(
        exact.select(F.col("id").alias("first_id"), "component"), "first_id", "left"
    )
    labels = saved(first.select("digest", F.coalesce("component", "first_id").alias("component")), "components")
    return (
        sets.select("id", "n_shingles", "digest")
        .join(labels, "digest", "left")
        .select(F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the least key.

    All columns stay as they are. Rows without words are all kept, and so are rows without a
    key. Of rows with the same key, one is kept.
    """
    groups = near_copy_groups(documents, key, text, width, percent)
    kept = groups.where(F.col(key) == F.col("component_id")).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_times"))
    found = documents.join(kept, documents[key] == kept["_key"], "left").where(F.col("_key").isNotNull() | F.col(key).isNull())
    if not kept.where("_times > 1").isEmpty():
        once = found.where(F.coalesce("_times", F.lit(1)) == 1)
        found = once.union(found.where("_times > 1").dropDuplicates([key]))
    return found.select(*documents.columns)
