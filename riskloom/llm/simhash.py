"""Near-duplicate groups from SimHash fingerprints.

A 64-bit fingerprint is eight bytes at fixed positions.  Fingerprints that differ in
at most four bits share at least four positional bytes, so every such pair meets in
an inverted index over byte positions.  Single bytes would make posting lists that
grow with the corpus; the index therefore keys on 20 triples of positions, chosen so
that any four positions contain one.  Inside a posting list the shared positional
bytes of each pair are tallied, pairs below the guaranteed count are dropped, and the
rest is verified bit by bit.  A list passes on only links that connect its groups,
never all pairs, and a long list is cut into blocks that meet two by two.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.arrow import add_columns
from riskloom.llm.components import component_roots
from riskloom.llm.words import spaced_words
from riskloom.session import fresh_path

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one posting list that a task compares at once (two blocks at most).
BLOCK = 2048
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; a bit is set if over half the shingle hashes set it."""
    words = spaced_words(text or b"")
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    counts, n = np.zeros(64, "int64"), len(starts)
    for at in range(0, n, 1 << 16):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + (1 << 16)], ends[width - 1 + at:].tolist())], ">u8")
        counts += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(0, dtype="int64")
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one.

    Positions fall into three classes; a triple counts if it lies in one class, or has
    two positions in a class and the third in the next one.
    """
    classes = [p % 3 for p in range(8)]
    chosen = []
    for triple in combinations(range(8), 3):
        kinds = [classes[p] for p in triple]
        if any(kinds.count(c) == 3 or kinds.count(c) == 2 and kinds.count((c + 1) % 3) == 1 for c in range(3)):
            chosen.append(triple)
    return chosen


def connecting_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect every group of ``prints``, one fewer than its members."""
    links, rest = [], np.unique(prints)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            apart = rest ^ here
            shared = (apart.view("uint8").reshape(-1, 8) == 0).sum(1)
            near = np.flatnonzero(shared >= 8 - max_bits)
            near = near[np.bitwise_count(apart[near].view("uint64")) <= max_bits]
            if len(near):
                links += [(int(here), int(other)) for other in rest[near]]
                queue += list(rest[near])
                rest = np.delete(rest, near)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``print``, distinct) within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees pairs of at most 4 differing bits")
    byte = lambda p: F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255))
    keys = [F.lit(n << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
            for n, (a, b, c) in enumerate(position_triples())]
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    long_lists = (postings.groupBy("key").count().where(F.col("count") > block)
                  .select("key", F.ceil(F.col("count") / block).alias("blocks")))
    mine = F.pmod(F.xxhash64("print"), F.col("blocks"))
    dealt = (postings.join(long_lists, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("key", "print", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    lists = (dealt.groupBy("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("prints"))
    found = add_columns(lists, "prints", "links array<struct<a: bigint, b: bigint>>", lambda: lambda rows: [
        ([{"a": a, "b": b} for a, b in connecting_links(np.array(r, "int64"), max_bits)],) for r in rows], [])
    return found.select(F.inline("links"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with fingerprint, group and the one row to keep of each group.

    Adds ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id that links
    of at most ``max_bits`` differing bits reach) and ``kept`` (true for one row of each
    group: its smallest id, among repeated rows any one).  Null and empty texts have
    fingerprint zero and link like any other.  A null id never represents a group that
    holds another id.
    """
    spark = docs.sparkSession
    kept_columns = [c for c in (docs.columns if keep is None else keep)
                    if c.lower() not in ("fingerprint", "component_id", "kept")]
    marked = add_columns(docs.withColumn("_id", F.col(id_col)), text_col, "_print bigint",
                         lambda: lambda texts: [(fingerprint(t, shingle_words),) for t in texts],
                         [*kept_columns, "_id"], as_bytes=True)
    marked = marked.withColumn("_row", F.monotonically_increasing_id())
    marked.write.parquet(path := fresh_path(spark, "fingerprints"))
    marked = spark.read.schema(marked.schema).parquet(path)
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    prints = marked.groupBy(F.col("_print").alias("print")).agg(first.alias("first"))
    roots = component_roots(spark, fingerprint_links(prints.select("print"), max_bits))
    prints = (prints.join(roots.withColumnRenamed("vertex", "print"), "print", "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    groups = prints.groupBy("root").agg(F.min("first").alias("group"))
    groups = prints.join(groups, "root").select(F.col("print").alias("_print"), "group")
    return (marked.join(groups, "_print").select(
        *kept_columns, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        F.col("group.id").alias("component_id"), (F.col("_row") == F.col("group.row")).alias("kept")))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_groups(docs, keep=["doc_id"]).select("doc_id", "fingerprint", "component_id")
