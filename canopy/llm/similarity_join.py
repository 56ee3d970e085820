"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

A text is the set of its n-grams, rarest first.  Two similar sets share at least one
n-gram among the first few of each, their prefixes, so only texts whose prefixes meet are
compared.  Where a text's prefix holds frequent n-grams, the estimated number of
candidates is high; its prefix is then lengthened by one n-gram at a time, and candidates
must share one more n-gram for each before the whole sets are compared.

Texts with equal sets are one class, joined through its smallest key.  Texts meet where
they have an n-gram of their prefixes in common.  The smaller text of a similar pair has
the first common n-gram so early that it can lead there; without such a leader no pair is
similar, so pages that only share a template do not meet.  The group is named after the
leader with the smallest key.  It only looks for links between texts that nothing links
yet, so a large group of near copies costs about one comparison per text and never lists
its pairs.
A group larger than ``group_rows`` is split: its texts are first compared with the text
the group is named after.  Those without a link to it then meet all others in blocks of
half that size, each pair of blocks by itself.  A long text counts as several, so what a
task holds is bounded in bytes too.

Defined results for odd input: a null or empty text has no n-grams and links with
nothing; a text shorter than an n-gram is one n-gram; very long texts are read whole; an
empty table gives an empty table; extra columns are ignored.  ``key`` must be a whole
number.  Rows that share a key link as one; a row without a key belongs to the component
of equal texts that have one, else to none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm import exchange as X
from canopy.llm.components import smallest_reachable
from canopy.llm.staging import staged
from canopy.llm.words import HashCache, mix, spaced_words, utf8, window_hashes

SETS = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType())])
CANDIDATES = T.StructType([T.StructField("id", T.LongType()), T.StructField("size", T.LongType()), T.StructField("prefix", T.LongType()),
                           T.StructField("matches", T.LongType()), T.StructField("codes", T.BinaryType())])
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
#: Most n-grams that a prefix is lengthened by, and what comparing two sets costs against looking one n-gram up.
MOST_EXTRA, COMPARE_COST = 7, 50
#: Most texts that one text is compared with at once.
MOST_AT_ONCE = 64
#: N-grams up to which a text counts as one of its group; a longer text counts as several.
USUAL_SIZE = 2000
#: Tasks that a class of equal texts is spread over when its texts look up their class.
SPREAD = 16


def shingles(text: bytes | None, size: int, cache: HashCache) -> np.ndarray:
    """Different n-grams of a text as sorted hashes."""
    words = cache.hashes(spaced_words(text and text.lower()))
    with np.errstate(over="ignore"):
        return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def least_overlap(size: int, percent: int) -> int:
    """N-grams that any set must share with one of ``size`` to be similar."""
    return -(-percent * size // 100)


def extra_matches(costs: np.ndarray, prefix: int, most: int) -> int:
    """By how much to lengthen a prefix, given how many other texts hold each n-gram in order."""
    if prefix >= len(costs) or most <= 0:
        return 0
    looked_up = np.cumsum(costs)[prefix - 1: prefix + most]
    total = looked_up * (1 + COMPARE_COST / np.arange(1, len(looked_up) + 1))
    return int(total.argmin())


class Group:
    """Texts whose prefixes meet; finds links that join them into components.

    Where the rows are of two blocks, only texts of different blocks are compared.
    """

    def __init__(self, rows: list[dict], percent: int):
        rows.sort(key=lambda row: row["id"])
        self.rows, self.percent = rows, percent
        self.codes = [np.frombuffer(row["codes"], np.uint64) for row in rows]
        self.lengths = np.array([len(codes) for codes in self.codes])
        self.sizes = np.array([row["size"] for row in rows])
        self.blocks = np.array([row.get("block", 0) for row in rows])

    def enough(self, shared: np.ndarray, k: int, others: np.ndarray) -> np.ndarray:
        """Whether so many common n-grams make text ``k`` similar to each of the others."""
        return (100 + self.percent) * shared >= self.percent * (self.sizes[k] + self.sizes[others])

    def similar(self, k: int, others: np.ndarray) -> np.ndarray:
        own, codes = np.sort(self.codes[k]), np.concatenate([self.codes[other] for other in others])
        same = own[np.minimum(np.searchsorted(own, codes), len(own) - 1)] == codes
        lengths = self.lengths[others]
        return self.enough(np.add.reduceat(same, np.cumsum(lengths) - lengths, dtype=np.int64), k, others)

    def links(self) -> Iterator[tuple[int, int]]:
        prefixes = [codes[: row["prefix"] + MOST_EXTRA] for codes, row in zip(self.codes, self.rows)]
        lengths = np.array([len(p) for p in prefixes])
        codes, which = np.unique(np.concatenate(prefixes), return_inverse=True)
        owner = np.repeat(np.arange(len(prefixes)), lengths)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        extra = np.maximum(0, place - np.repeat([row["prefix"] for row in self.rows], lengths) + 1)
        order = np.lexsort((owner, which))
        starts = np.searchsorted(which[order], np.arange(len(codes) + 1))
        holders, needs = owner[order], extra[order]
        own = np.split(which, np.cumsum(lengths)[:-1])
        component, one_block = np.arange(len(self.rows)), len(set(self.blocks.tolist())) == 1
        for k, row in enumerate(self.rows):
            more = row["matches"] - 1
            lists = [slice(starts[c], starts[c + 1]) for c in own[k][: row["prefix"] + more]]
            met = np.concatenate([holders[s][needs[s] <= more] for s in lists]) if lists else np.empty(0, np.int64)
            shared = np.bincount(met, minlength=len(self.rows))
            near = np.flatnonzero((shared > more) & (component != component[k]) & (one_block | (self.blocks != self.blocks[k])))
            near = near[self.enough(np.minimum(self.lengths[k], self.lengths[near]), k, near)]
            near, step = near[np.argsort(-shared[near], kind="stable")], 1
            while len(near):
                tried, near = near[:step], near[step:]
                for other in tried[self.similar(k, tried)]:
                    if component[other] != component[k]:
                        component[component == component[other]] = component[k]
                        yield row["id"], self.rows[other]["id"]
                near, step = near[component[near] != component[k]], min(4 * step, MOST_AT_ONCE)


def join_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85, group_rows: int = 5000) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two documents link when their n-grams overlap by ``percent`` or more.
    """
    rows = X.in_chunks(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")), "id")
    slots = X.slots_of(documents)
    bits = X.enough_bits(40, slots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = HashCache()
        for batch in batches:
            sets = [shingles(data, size, cache) for data in utf8(batch.column("_text"))]
            with np.errstate(over="ignore"):
                digests = [np.array([s.sum(), mix(s + np.uint64(1)).sum()]).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())], names=SETS.names)

    sets = staged(rows.select("id", "_text").mapInArrow(describe, SETS), "sets")
    classes = sets.where("digest is not null").groupBy("digest", "n_shingles").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = X.in_chunks(classes.where("first is not null").select(F.col("first").alias("id")), "id")

    def load(table: pa.Table, chosen: set[int]) -> tuple[list[int], list[np.ndarray], np.ndarray, np.ndarray]:
        cache = HashCache()
        held = [(i, data or b"") for i, data in zip(table.column("id").to_pylist(), utf8(table.column("_text"))) if i in chosen]
        found = [(i, shingles(data, size, cache)) for i, data in sorted(held)]
        codes, which = np.unique(X.cut(np.concatenate([s for _, s in found] or [np.empty(0, np.uint64)]), bits), return_inverse=True)
        return [i for i, _ in found], [s for _, s in found], codes, which

    def ask(group: tuple, table: pa.Table, firsts: pa.Table) -> pa.Table:
        chosen = firsts.column("id").to_pylist()
        _, _, codes, which = load(table, set(chosen))
        often = np.bincount(which, minlength=len(codes)).astype(">u4")
        chunk = group[0].as_py()
        return X.to_table([(slot, chunk, X.pack_keys(codes[own], bits), often[own].tobytes()) for slot, own in X.by_slot(codes, slots)]
                          + [(-1 - chunk, chunk, None, np.array(chosen, np.int64).tobytes())], X.MESSAGE)

    def tell(group: tuple, table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        if group[0].as_py() < 0:
            return X.to_table([(m["chunk"], -1, m["notes"]) for m in asked], X.ANSWER)
        keys = [X.unpack_keys(m["keys"], bits) for m in asked]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate([np.frombuffer(m["notes"], ">u4") for m in asked]))[which]
        answers = np.split(np.minimum(totals, 2**32 - 1).astype(">u4"), np.cumsum([len(k) for k in keys])[:-1])
        return X.to_table([(m["chunk"], m["slot"], a.tobytes()) for m, a in zip(asked, answers)], X.ANSWER)

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        chosen, *told = X.answers_of(answers) or [b""]
        ids, sets, _, which = load(table, set(np.frombuffer(chosen, np.int64).tolist()))
        often = np.frombuffer(b"".join(told), ">u4").astype(np.int64)[which]
        out, at = [], 0
        for i, codes in zip(ids, sets):
            holders = often[at: at + len(codes)]
            at += len(codes)
            overlap = least_overlap(len(codes), percent)
            shared = np.flatnonzero(holders > 1)
            prefix = len(codes) - overlap + 1 - (len(codes) - len(shared))  # n-grams of a single text come first and meet nothing
            if len(shared) and prefix > 0:
                order = shared[np.lexsort((codes[shared], holders[shared]))]
                more = extra_matches(holders[order] - 1, prefix, min(MOST_EXTRA, overlap - 1))
                out.append((i, len(codes), prefix, 1 + more, codes[order].tobytes()))
        return X.to_table(out, CANDIDATES)

    def grouped():
        return rows.groupBy("_chunk")

    answers = grouped().cogroup(firsts.groupBy("_chunk")).applyInArrow(ask, X.MESSAGE).groupBy("slot").applyInArrow(tell, X.ANSWER)
    candidates = staged(grouped().cogroup(answers.groupBy("chunk")).applyInArrow(choose, CANDIDATES), "candidates")
    linked = smallest_reachable(_links(candidates, percent, group_rows)).withColumnRenamed("node", "first")

    # Only classes of several texts need looking up; a common one is spread over several tasks.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    shared = classes.where("n > 1").select("digest", "n_shingles", "first", spread.alias("_part"))
    named = sets.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(shared, ["digest", "n_shingles", "_part"], "left")
    named = named.withColumn("first", F.coalesce("first", "id")).join(linked, "first", "left")
    return named.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _links(candidates: DataFrame, percent: int, group_rows: int) -> DataFrame:
    """Links that join all similar candidates into components."""
    members = staged(_members(candidates, percent), "groups")
    weight = F.ceil(F.col("size") / USUAL_SIZE)
    sizes = members.join(candidates.select("id", "size"), "id").groupBy("name").agg(F.sum(weight).alias("n"))
    large = sizes.where(F.col("n") > group_rows).select("name", F.ceil(F.col("n") / group_rows).alias("parts"))
    filled = members.join(candidates, "id")

    def within(table: pa.Table) -> pa.Table:
        return X.to_table(list(Group(table.to_pylist(), percent).links()), LINKS)

    small = filled.join(large, "name", "left_anti").groupBy("name").applyInArrow(within, LINKS)
    if large.isEmpty():
        return small

    def with_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            near = [bool(Group([{"id": 0, "size": r["size"], "codes": r["codes"]}, {"id": 1, "size": r["named_size"], "codes": r["named_codes"]}], percent).similar(0, np.array([1]))[0]) for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(batch.columns) - 2], pa.array(near, pa.bool_())], names=[*batch.schema.names[:-2], "near"])

    named = large.join(candidates.select(F.col("id").alias("name"), F.col("size").alias("named_size"), F.col("codes").alias("named_codes")), "name")
    spread = filled.where("id <> name").join(large, "name").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    named = named.select("name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "named_size", "named_codes")
    compared = spread.join(named, ["name", "part"]).select("name", *CANDIDATES.names, "named_size", "named_codes")
    kept = T.StructType([f for f in compared.schema if not f.name.startswith("named_")])
    compared = staged(compared.mapInArrow(with_name, T.StructType([*kept, T.StructField("near", T.BooleanType())])), "compared")
    met = in_blocks(compared, max(1, group_rows // 2), weight).groupBy("name", "low", "high").applyInArrow(within, LINKS)
    return small.unionByName(met).unionByName(compared.where("near").select(F.col("id").alias("a"), F.col("name").alias("b")))


def _members(candidates: DataFrame, percent: int) -> DataFrame:
    """Groups of at least two texts as (name, id); every similar pair has one in common."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes = batch.column("prefix").to_numpy(), batch.column("size").to_numpy()
            codes = [np.frombuffer(c, np.int64) for c in batch.column("codes").to_pylist()]
            left = np.concatenate([len(c) - np.arange(n) for c, n in zip(codes, lengths)] or [np.empty(0, np.int64)])
            size = np.repeat(sizes, lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([c[:n] for c, n in zip(codes, lengths)] or [np.empty(0, np.int64)])), pa.array(np.repeat(batch.column("id").to_numpy(), lengths), pa.int64()),
                pa.array(size), pa.array((100 + percent) * left // percent - size)], names=["code", "id", "size", "largest"])

    # ``largest``: the size up to which a text can be similar if this is the first common n-gram.
    met = candidates.select("id", "size", "prefix", "codes").mapInArrow(prefixes, "code long, id long, size long, largest long")
    leads = F.col("largest") >= F.col("size")
    names = met.groupBy("code").agg(F.min(F.when(leads, F.col("id"))).alias("name"), F.min(F.when(leads, F.col("size"))).alias("least"), F.count(F.lit(1)).alias("n"))
    names = names.where("n > 1 and name is not null").select("code", "name", "least")
    others = met.select("code", "id", "largest").join(names, "code").where("id <> name and largest >= least").select("name", "id").distinct()
    return others.withColumn("id", F.explode(F.array("id", "name"))).distinct()


def in_blocks(compared: DataFrame, block_rows: int, weight: Column | None = None) -> DataFrame:
    """Deal texts into blocks and repeat them for each pair of blocks, ``low`` and ``high``, that must meet.

    ``near`` texts of a ``name`` are linked already and only need to meet the others.
    ``weight`` is the number of rows that a text counts as, one unless given.
    """
    weight = F.lit(1) if weight is None else weight
    blocks = [F.ceil(F.sum(F.when(which, weight).otherwise(0)) / block_rows).alias(name) for name, which in (("apart", ~F.col("near")), ("linked", F.col("near")))]
    counts = compared.groupBy("name").agg(*blocks).where("apart > 0")
    dealt = compared.join(F.broadcast(counts), "name").withColumn("block", F.when(
        F.col("near"), F.col("apart") + F.pmod(F.xxhash64("id"), F.greatest("linked", F.lit(1)))).otherwise(F.pmod(F.xxhash64("id"), "apart")))
    last = F.when(F.col("near"), F.col("apart") - 1).otherwise(F.col("apart") + F.col("linked") - 1)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.select(*compared.columns, "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
