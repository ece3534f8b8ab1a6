"""Collocated phrases of a corpus, found by mining it in blocks and counting again exactly.

A phrase that is frequent in all texts of a language must be frequent, by a support
lowered to the block's share of words, in some block of them.  Each task mines its
blocks completely at that support; phrases whose reported occurrences can add up to the
full support become candidates.  Words and word pairs go first, then one length after the
other, since a phrase can only be frequent if both its shorter parts are.  A last pass
counts every candidate in every text.

Candidates are kept as a bit map of fixed size over their hashes.  It can let more
phrases through, never fewer, and the counts that decide are of the phrases themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import fresh_path

#: What ends a piece of text; phrases never reach across.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words that a task mines at once, about.
BLOCK_WORDS = 5_000_000
#: Bytes of a text taken at once, up to the next break.
PART_BYTES = 1 << 22
#: Bits of the candidate map, as a power of two.
MAP_BITS = 27
#: Languages whose size the tasks know; any other one is mined at a support of 1.
SIZED_LANGUAGES = 1000
#: Groups that each language's phrases are ranked in before the final ranking.
RANK_GROUPS = 64

_AS_BREAK = bytes(ord(".") if b in BREAKS else b for b in range(256))
_NEXT_BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")


class Block:
    """Texts of one language as word numbers; 0 is a break."""

    def __init__(self, language: str):
        self.seed = xxhash.xxh32_intdigest(language.encode())
        self.numbers: dict[bytes, int] = {b".": 0}
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        """Add a text and return how many words and breaks it has."""
        words = text.lower().translate(_AS_BREAK).replace(b".", b" . ").split()
        numbers = self.numbers
        self.texts.append(np.array([0, *[numbers.setdefault(word, len(numbers)) for word in words]], "int32"))
        return len(words)

    def starts(self, longest: int, candidates: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(length, positions, keys)`` of the phrases of each length whose shorter parts are all candidates."""
        words = self.joined()
        hashes = np.array([xxhash.xxh64_intdigest(word, self.seed) for word in self.numbers], "uint64")
        at = np.flatnonzero(words)
        key = hashes[words[at]]
        yield 1, at, key
        for length in range(2, longest + 1):
            if candidates is not None:
                found = has_bits(candidates, key)
                at, key = at[found], key[found]
            # A phrase starts where one part does and the other starts at the next word.
            pair = at[1:] == at[:-1] + 1
            at, key = at[:-1][pair], key[:-1][pair]
            key = key * np.uint64(0x9E3779B97F4A7C15) ^ key >> np.uint64(29) ^ hashes[words[at + length - 1]]
            yield length, at, key

    def joined(self) -> np.ndarray:
        """All texts in a row, with breaks around each."""
        if len(self.texts) > 1 or self.texts[0][-1]:
            self.texts = [np.concatenate([*self.texts, np.zeros(1, "int32")])]
        return self.texts[0]

    def counted(self, longest: int, candidates: np.ndarray) -> Iterator[tuple[int, list[str], np.ndarray]]:
        """``(length, phrases, counts)``: the exact occurrences of every candidate."""
        words, spellings = self.joined(), list(self.numbers)
        for length, at, key in self.starts(longest, candidates):
            found = has_bits(candidates, key)
            at, key = at[found], key[found]
            _, first, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            if any((words[at + i] != words[at[first] + i][group]).any() for i in range(length)):
                # Different phrases share a key: tell them apart by their words.
                _, first, counts = np.unique(words[at[:, None] + np.arange(length)], axis=0, return_index=True, return_counts=True)
            yield length, [b" ".join([spellings[n] for n in words[start:start + length].tolist()]).decode("utf-8", "replace")
                           for start in at[first].tolist()], counts


def has_bits(candidates: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a map of 2 ** n bits."""
    places = keys & np.uint64(len(candidates) * 8 - 1)
    return (candidates[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("uint8") & 1).astype(bool)


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > PART_BYTES:
        end = _NEXT_BREAK.search(text, start + PART_BYTES)
        if not end:
            break
        yield text[start:end.start()]
        start = end.end()
    yield text[start:]


def _blocks(batches, block_words: int) -> Iterator[tuple[str, Block]]:
    """The texts of a task, by language, in blocks of about ``block_words`` words."""
    held: dict[str, Block] = {}
    size = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for language, text in zip(batch.column("lang").to_pylist(), texts):
            for part in _parts(text.as_py() or b""):
                size += held.setdefault(language, Block(language)).add(part)
                if size >= block_words:
                    yield from held.items()
                    held, size = {}, 0
    yield from held.items()


def language_sizes(texts: DataFrame) -> DataFrame:
    """``lang, n``: all words of each language."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))
    return texts.groupBy("lang").agg(F.sum(F.coalesce(words, F.lit(0)).cast("bigint")).alias("n"))


def _candidate_map(spark: SparkSession, keys: DataFrame, known: np.ndarray | None, bits: int) -> np.ndarray:
    """A bit for each key; the rows that reach the driver are at most the map."""
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    rows = (keys.groupBy(F.shiftright(place, 15).alias("part"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")))
    made = np.zeros((1 << bits) // 8, "uint8") if known is None else known.copy()
    for row in rows.toLocalIterator():
        made[row["part"] * 4096:(row["part"] + 1) * 4096] |= np.frombuffer(row["bits"], "uint8")
    return made


def frequent_phrases(texts: DataFrame, sizes: DataFrame, support: int, longest: int = 5,
                     block_words: int = BLOCK_WORDS, map_bits: int = MAP_BITS) -> DataFrame:
    """``lang, phrase, words, f`` of every phrase of 1 to ``longest`` words that occurs ``support`` times.

    ``texts`` has ``lang`` and ``text``, ``sizes`` the words of each language.
    """
    spark = texts.sparkSession
    known_sizes = {r["lang"]: r["n"] for r in sizes.orderBy(F.desc("n")).limit(SIZED_LANGUAGES).collect()}
    # Blocks may keep back half of the support in all, so the other half must be reported.
    half = support // 2

    def miner(lengths: range, shared):
        def mine(batches):
            for language, block in _blocks(batches, block_words):
                total = known_sizes.get(language)
                least = half * int(np.count_nonzero(block.joined())) // total + 1 if total else 1
                for length, _, keys in block.starts(lengths[-1], shared and shared.value):
                    if length in lengths:
                        keys, counts = np.unique(keys, return_counts=True)
                        keys, counts = keys[counts >= least], counts[counts >= least]
                        yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view("int64")), "n": pa.array(counts, pa.int64())})
        return mine

    candidates, shared = None, None
    for lengths in [range(1, min(2, longest) + 1), *[range(n, n + 1) for n in range(3, longest + 1)]]:
        reported = texts.mapInArrow(miner(lengths, shared), "key bigint, n bigint")
        keys = reported.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= support - half)
        candidates = _candidate_map(spark, keys, candidates, map_bits)
        shared = spark.sparkContext.broadcast(candidates)

    def count(batches):
        for language, block in _blocks(batches, block_words):
            for length, found, counts in block.counted(longest, shared.value):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([language] * len(found), pa.string()), "phrase": pa.array(found, pa.string()),
                    "words": pa.array([length] * len(found), pa.int32()), "n": pa.array(counts, pa.int64())})

    return (texts.mapInArrow(count, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= support))


def _joined(start: str, length: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"


def weakest_cuts(frequent: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of two words and more, by the cut with the lowest score."""
    part = lambda name, size: frequent.select("lang", F.col("phrase").alias(name), F.col("f").cast("decimal(19,0)").alias(size))
    cuts = (frequent.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.expr("explode(sequence(1, words - 1))").alias("k"), "words")
            .select("lang", "phrase", "a", "k", F.expr(_joined("1", "k")).alias("first"), F.expr(_joined("k + 1", "words - k")).alias("rest")))
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
              .withColumn("score", F.expr("cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0)) div (l * r)")))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", F.col("cut.l").cast("bigint").alias("l"), F.col("cut.r").cast("bigint").alias("r"), "n", "cut.score"))


def absorbed(frequent: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of those that lie inside a longer one with at least ``percent`` of their occurrences."""
    inner = (frequent.where("words > 2").select("lang", "phrase", "words", F.col("f").alias("longer"),
                                                F.expr("explode(sequence(2, words - 1))").alias("size"))
             .withColumn("start", F.expr("explode(sequence(1, words - size + 1))"))
             .select("lang", "longer", F.expr(_joined("start", "size")).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (frequent.join(inner, ["lang", "phrase"])
            .where(F.col("longer") * 100 >= F.col("f") * percent).select("lang", "phrase"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 100, longest: int = 5,
                 percent: int = 100, top: int = 2000, block_words: int = BLOCK_WORDS, map_bits: int = MAP_BITS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Phrases have 2 to ``longest`` words within a piece of text and occur at least
    ``support`` times.  ``score`` is ``floor(1000 * a * n / (l * r))`` at the cut into two
    parts where it is lowest: how much more often the parts (``l`` and ``r`` times) meet
    than they would by chance among ``n`` words.  Phrases that nearly always (``percent``)
    stand inside a longer one are left out.  Equal scores go by occurrences, then by the
    phrase's bytes.

    Null texts are empty, a null language is ``und``, and repeated rows count each for
    itself.  A long text is taken in parts that end where a piece does.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def written(df: DataFrame, kind: str) -> DataFrame:
        df.write.parquet(path := fresh_path(spark, kind))
        return spark.read.schema(df.schema).parquet(path)

    sizes = written(language_sizes(texts), "language-sizes")
    frequent = written(frequent_phrases(texts, sizes, support, longest, block_words, map_bits), "frequent-phrases")
    scored = weakest_cuts(frequent, sizes).join(absorbed(frequent, percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
