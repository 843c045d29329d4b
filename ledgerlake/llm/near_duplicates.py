"""Near-duplicate documents by BagMinHash signatures of five-word shingle multisets.

A shingle that occurs w times covers the weights 0 to w. The weight axis is cut
into intervals of doubling width, each with a Poisson process of its own:
points arrive in time at a rate equal to the width, and each has a weight level
and a register. A point counts if its level lies below w; a register keeps its
earliest point. Two documents agree in a register with a chance equal to their
weighted Jaccard similarity. Once all registers of a document are filled, later
points cannot matter, which ends its processes early.

Registers are banded to find candidates. Each candidate is verified by the true
overlap of the multisets, and documents linked by verified pairs form a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import MIX, mix, run_hashes, word_hashes
from ledgerlake.llm.tables import map_columns, read_table, save_table, send_if_small

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 24, 5
PARITY_BITS = 256
MOST_SENT = 2_000_000
ROUNDING = 1e-6


def shingle_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    return np.unique(run_hashes(words, min(SHINGLE, len(words))), return_counts=True) if len(words) else (words, words.astype(np.int64))


def bag_min_hash(texts: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of registers for each multiset of (hashes, counts): the times of their earliest points."""
    sizes = [len(hashes) for hashes, _ in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    element = np.concatenate([hashes for hashes, _ in texts]) if texts else np.empty(0, np.uint64)
    weight = np.concatenate([counts for _, counts in texts]) if texts else np.empty(0, np.int64)

    # Weight intervals [0, 1), [1, 2), [2, 4), [4, 8), ... as far as each count reaches.
    reach = np.ceil(np.log2(weight)).astype(np.int64) + 1
    pick = np.repeat(np.arange(len(weight)), reach)
    level = np.arange(len(pick)) - np.repeat(np.cumsum(reach) - reach, reach)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    owner, weight = owner[pick], weight[pick]
    seed = mix(element[pick] + level.astype(np.uint64) * MIX[0])

    first = np.full(len(texts) * registers, np.inf)
    time, active = np.zeros(len(pick)), np.arange(len(pick))
    drawn, more = 0, 1
    while len(active):
        # Few elements need many points, so each turn draws twice as many of them as the last.
        number = np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64)
        draw = mix(seed[active, None] + number * MIX[0])
        waits = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width[active, None]
        times = time[active, None] + np.cumsum(waits, axis=1)
        time[active] = times[:, -1]
        draw = mix(draw)
        register = ((draw >> np.uint64(32)) % np.uint64(registers)).astype(np.int64)
        height = low[active, None] + width[active, None] * ((draw & np.uint64(0xFFFFFFFF)).astype(float) / 2**32)
        counts = height < weight[active, None]
        np.minimum.at(first, (owner[active, None] * registers + register)[counts], times[counts])
        latest = first.reshape(-1, registers).max(1)
        active = active[time[active] < latest[owner[active]]]
        drawn, more = drawn + more, min(2 * more, 64)
    return first.reshape(-1, registers)


def signatures(docs: DataFrame) -> DataFrame:
    """A hash of all words, and one hash per band, for every document that has words."""
    def work(ids: list, texts: list) -> dict:
        found = [(doc, word_hashes(text)) for doc, text in zip(ids, texts)]
        found = [(doc, own) for doc, own in found if len(own)]
        rows = bag_min_hash([shingle_counts(own) for _, own in found], BANDS * ROWS).view(np.uint64)
        bands = np.zeros((len(found), BANDS), np.uint64)
        for k in range(ROWS):
            bands = mix(bands * MIX[0] + rows[:, k::ROWS])
        bands += np.arange(BANDS, dtype=np.uint64)
        whole = [int(mix(np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64) * MIX[0]), keepdims=True))[0]) for _, own in found]
        return {"doc_id": [doc for doc, _ in found], "content": np.array(whole, np.uint64).view(np.int64), "bands": bands.view(np.int64).tolist()}

    return map_columns(docs, ["doc_id", "text"], work, "doc_id long, content long, bands array<long>")


def shingle_bags(docs: DataFrame) -> DataFrame:
    """The sorted shingles of each document as bytes, repeated as often as they occur."""
    def work(ids: list, texts: list) -> dict:
        bags = []
        for text in texts:
            own = word_hashes(text)
            bags.append(np.sort(run_hashes(own, min(SHINGLE, len(own))) if len(own) else own).tobytes())
        return {"node": ids, "bag": bags}

    return map_columns(docs, ["doc_id", "text"], work, "node long, bag binary")


def overlap(one: bytes, two: bytes) -> float:
    """Weighted Jaccard similarity of two sorted shingle lists."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    if min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return 0.0
    both = np.sort(np.concatenate([mark_copies(a), mark_copies(b)]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(a) + len(b) - common)


def mark_copies(values: np.ndarray) -> np.ndarray:
    """Sorted values made distinct by the number of equal ones before each."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    number = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    return mix(values + number.astype(np.uint64) * MIX[0])


def verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose multisets overlap by ``SIMILAR`` or more."""
    both = pairs.join(bags.toDF("a", "one"), "a").join(bags.toDF("b", "two"), "b")

    def work(a: list, b: list, one: list, two: list) -> dict:
        kept = [k for k in range(len(a)) if overlap(one[k], two[k]) >= SIMILAR]
        return {"a": [a[k] for k in kept], "b": [b[k] for k in kept]}

    return map_columns(both, ["a", "b", "one", "two"], work, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node, as (node, root).

    Every node takes the least root among itself and its neighbours, then the
    root of that root, until nothing changes; the second step halves the length
    of chains.
    """
    edges = save_table(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = save_table(edges.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("root")))
    while True:
        near = edges.join(roots.toDF("b", "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = step.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = save_table(step.join(jump, "root", "left").select("node", "old", F.least("root", "above").alias("root")))
        roots = new.drop("old")
        if new.where("old <> root").isEmpty():
            return roots


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (bucket, node, crowd, root, alone) of the buckets that hold texts of more than one group."""
    own = members.join(groups, "node", "left").select(
        "bucket", "node", "crowd", F.coalesce("root", "node").alias("root"), F.col("root").isNull().alias("alone")
    )
    mixed = own.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return save_table(own.join(mixed.select("bucket"), "bucket"))


def pivot_pairs(own: DataFrame) -> DataFrame:
    """Every text without a link, with the most crowded such text of each of its buckets.

    The text that meets most others is the one they were copied from, or close
    to it. The buckets of a group mostly name the same one, which is similar to
    nearly every text that is similar to any.
    """
    alone = own.where("alone")
    pivots = alone.groupBy("bucket").agg(F.max(F.struct("crowd", "node")).alias("pivot")).select("bucket", F.col("pivot.node").alias("other"))
    return alone.join(pivots, "bucket").where("node <> other").select("node", "other")


def rare_pairs(own: DataFrame, bags: DataFrame) -> DataFrame:
    """All pairs of texts of different groups that can be similar, found by their rarest shingles.

    Put the shingles of every text in one common order, rarest first. The first
    shingle that two similar texts share must leave enough shingles after it for
    the overlap they need: in the longer text it is among the first fifth, in the
    shorter one among the first ninth. Joining these few shingles therefore loses
    no similar pair, while what many texts share comes too late to bring them
    together.

    The pairs left must also agree in most of their parity bits: each shingle
    that only one of two texts has changes one bit, so the bits that differ are
    never more than the shingles that do.
    """
    def work(nodes: list, roots: list, found: list) -> dict:
        runs = [mark_copies(np.frombuffer(bag, np.uint64)) for bag in found]
        odd = [np.bincount((text % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2 for text in runs]
        return {
            "node": nodes, "root": roots, "size": [len(text) for text in runs], "runs": [text.view(np.int64) for text in runs],
            "parity": [np.packbits(bits.astype(bool)).view(np.int64) for bits in odd],
        }

    texts = own.select("node", "root").distinct().join(bags, "node")
    texts = save_table(map_columns(texts, ["node", "root", "bag"], work, "node long, root long, size long, runs array<long>, parity array<long>"))
    runs = texts.select("node", "root", "size", F.explode("runs").alias("run"))
    common = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    text = Window.partitionBy("node")
    # Shingles of one text only come first in the order; they are counted, not kept.
    after = F.count("*").over(text) - F.row_number().over(text.orderBy("n", "run")) + 1
    rare = runs.join(common, "run").withColumn("after", after).where(F.col("after") >= SIMILAR * F.col("size") - ROUNDING)
    early = F.col("after") >= 2 * SIMILAR / (1 + SIMILAR) * F.col("size") - ROUNDING
    rare = rare.select("run", "node", "root", "size", "after", early.alias("early"))
    rare = save_table(rare.join(texts.select("node", "parity"), "node"))

    # Texts of the largest group at a shingle meet only those of other groups, so no group is compared with itself.
    largest = rare.groupBy("run", "root").agg(F.count("*").alias("n"), F.max("early").alias("early")).groupBy("run").agg(
        F.max_by("root", "n").alias("largest"), F.count("*").alias("roots"), F.max("early").alias("early")
    ).where("roots > 1 AND early").select("run", "largest")
    rare = rare.join(largest, "run")
    short = rare.where("early").withColumn("side", F.explode(F.expr("IF(root = largest, array(0), array(1, 2))")))
    long = rare.withColumn("side", F.explode(F.expr("IF(root = largest, array(1), array(0, 2))")))
    long = long.select("run", "side", *(F.col(name).alias(f"other_{name}") for name in ("node", "root", "size", "after", "parity")))
    enough = SIMILAR * (F.col("size") + F.col("other_size")) <= (1 + SIMILAR) * F.least("after", "other_after") + ROUNDING
    differ = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_BITS // 64))
    close = (1 + SIMILAR) * differ <= (1 - SIMILAR) * (F.col("size") + F.col("other_size")) + ROUNDING
    pairs = short.join(long, ["run", "side"]).where(
        (F.col("root") != F.col("other_root")) & (F.col("size") <= F.col("other_size")) & enough & close
    )
    return pairs.select("node", F.col("other_node").alias("other"))


def group_texts(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Components of documents that share a bucket and are similar, as (node, root).

    Rounds of pivots join large groups with work that grows with the members and
    not with their pairs. Once no more than one in ten pivot pairs is similar, all
    pairs that can still be similar are compared, so no link is lost.
    """
    links, all_left = None, False
    groups = members.select("node", F.col("node").alias("root")).limit(0)
    while True:
        own = open_members(members, groups)
        if own.isEmpty():
            return groups
        pairs = rare_pairs(own, bags) if all_left else pivot_pairs(own)
        pairs = pairs.groupBy(F.least("node", "other"), F.greatest("node", "other")).agg(F.min(F.struct("node", "other")).alias("pair"))
        pairs = save_table(pairs.select(F.col("pair.node").alias("a"), F.col("pair.other").alias("b")))
        found = save_table(verified(pairs, bags))
        similar = found.count()
        if similar:
            links = found if links is None else links.union(found)
            groups = components(links)
        if all_left:
            return groups
        all_left = 10 * similar <= pairs.count()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document: ``doc_id`` and ``group_id``, the least doc_id of its near duplicates.

    One row per row of ``docs`` (doc_id, text). Texts with the same words are
    always together. Documents without words are groups of their own.
    """
    signed = save_table(signatures(docs))
    # Written, so that the join with all copies below can split a text that very many documents share.
    contents = save_table(signed.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    buckets = contents.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowd = F.sum("n").over(Window.partitionBy("node")).alias("crowd")
    members = save_table(buckets.join(shared, "bucket").select("bucket", "node", crowd))
    # Few texts have a bucket in common with others: their ids go to the documents, so that no other text is moved.
    nodes = send_if_small(save_table(members.select(F.col("node").alias("doc_id")).distinct()), MOST_SENT)
    bags = save_table(shingle_bags(docs.select("doc_id", "text").join(nodes, "doc_id")).dropDuplicates(["node"]))
    groups = group_texts(members, bags)
    copies = signed.select("doc_id", "content").join(contents.select("content", "node"), "content")
    found = copies.join(groups, "node", "left").select("doc_id", F.coalesce("root", "node").alias("group_id"))
    found = found.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
