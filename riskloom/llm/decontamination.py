"""Find and remove benchmark passages in documents.

The normalised word windows of the benchmark form a hash set that every task
holds; a document is scanned window by window, and a hash hit is verified word by
word.  A set above ``SET_BYTES`` is cut into slices of that size, and the documents
are scanned once for each slice, so no task ever holds more.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow import add_columns
from riskloom.llm.words import plain_words, _WORD_BYTES
from riskloom.session import fresh_path

#: Words in a window; a shorter benchmark text is one window of its own length.
WINDOW = 13
#: Most bytes of benchmark windows that a task holds at once.
SET_BYTES = 64 << 20
#: A document is contaminated if at least this share of its words is hit.
HIT_SHARE = 0.05

_BASE = np.uint64(0x9E3779B97F4A7C15)


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct ``words, item`` rows: the word windows of every benchmark text (null: none)."""

    def make():
        def windows(texts):
            for text in texts:
                words = plain_words(text or b"")
                yield ([b" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))]
                       if words else [],)
        return lambda texts: list(windows(texts))

    rows = add_columns(benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("body")), "body",
                       "windows array<binary>", make, keep=["item"], as_bytes=True)
    return rows.select("item", F.explode("windows").alias("words")).distinct()


class WindowSet:
    """Looks up word windows in texts."""

    def __init__(self, windows: list[tuple[bytes, list]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, list] = {}
        hashes: dict[int, list] = {}
        for joined, items in windows:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in joined.split()], "int64")
            self.items[ids.tobytes()] = items
            hashes.setdefault(len(ids), []).append(self._hashes(ids, np.zeros(1, "int64"), len(ids))[0])
        self.hashes = {n: np.unique(np.array(h, "uint64")) for n, h in hashes.items()}

    @staticmethod
    def _hashes(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros(len(starts), "uint64")
        for k in range(width):
            out = (out ^ ids[starts + k].astype("uint64")) * _BASE
            out ^= out >> np.uint64(29)
        return out

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a known window, and the items of those windows."""
        hit, found = np.zeros(len(words) + 1, "int64"), set()
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in words], "int64")
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for width, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(words) >= width else ()
            if not len(starts):
                continue
            mine = self._hashes(ids, starts, width)
            near = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
            for i in starts[hashes[near] == mine].tolist():
                if (items := self.items.get(ids[i:i + width].tobytes())) is not None:
                    hit[i] += 1
                    hit[i + width] -= 1
                    found.update(items)
        return np.cumsum(hit)[:-1] > 0, found


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype("int8"), [0]])))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist()]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open word ranges."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, set_bytes: int = SET_BYTES,
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with what of the benchmark every text holds.

    Adds ``n_words``, ``n_hit`` (words inside any benchmark window), ``items`` (the
    benchmark items with such windows) and ``hit_spans`` (half-open word ranges, by
    start).  Null and empty texts have no words and no hits; an empty benchmark hits
    nothing.  Repeated rows are scanned each for itself.
    """
    spark = docs.sparkSession
    windows = (benchmark_windows(benchmark, item_col, item_text_col, window)
               .groupBy("words").agg(F.collect_set("item").alias("items")))
    item_type = benchmark.schema[item_col].dataType.simpleString()
    new = f"n_words bigint, items array<{item_type}>, hit_spans array<struct<start: int, end: int>>"
    kept = docs.columns if keep is None else keep
    size = windows.agg(F.sum(F.length("words") + 24 * F.size("items") + 100)).first()[0] or 0
    slices = int(size // set_bytes) + 1
    out = docs
    for k in range(slices):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(slices)) == k).collect()
        shared = spark.sparkContext.broadcast([(bytes(r["words"]), r["items"]) for r in rows])

        def make(shared=shared):
            known = WindowSet(shared.value)

            def scan(texts):
                for text in texts:
                    words = plain_words(text or b"")
                    hit, items = known.find(words)
                    yield len(words), sorted(items), [{"start": a, "end": b} for a, b in _spans(hit)]
            return lambda texts: list(scan(texts))

        if k == 0:
            out = add_columns(docs, text_col, new, make, kept if slices == 1 else None, as_bytes=True)
        else:
            before = out.withColumnsRenamed({"items": "_items", "hit_spans": "_spans"})
            out = (add_columns(before, text_col, new, make, as_bytes=True)
                   .withColumn("items", F.array_union("items", "_items"))
                   .withColumn("hit_spans", F.concat("hit_spans", "_spans")).drop("_items", "_spans"))
        if slices > 1:
            out.write.parquet(path := fresh_path(spark, "contamination"))
            out = spark.read.schema(out.schema).parquet(path)
    if slices > 1:
        # Ranges of different slices can overlap: keep their union.
        out = add_columns(out, "hit_spans", "hit_spans array<struct<start: int, end: int>>",
                          lambda: lambda rows: [([{"start": a, "end": b} for a, b in _joined(
                              [(s["start"], s["end"]) for s in spans])],) for spans in rows],
                          [*(c for c in kept if c != "hit_spans"), "n_words", "items"])
    hits = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return out.withColumn("n_hit", hits)


def is_contaminated(share: float = HIT_SHARE) -> F.Column:
    """Whether enough words of a document that ``find_contamination`` returns are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") / F.col("n_words") >= share)


def without_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hit word ranges out of the texts that ``find_contamination`` returns."""

    def cut(text: str, spans) -> str:
        data = text.encode()
        at = [m.span() for m in re.finditer(rb"\S+", data.translate(_WORD_BYTES))]
        kept, last = [], 0
        for span in spans:
            kept.append(data[last:at[span["start"]][0]])
            last = at[span["end"] - 1][1]
        return b"".join([*kept, data[last:]]).decode()

    def make():
        return lambda rows: [(cut(r["body"], r["spans"]) if r["body"] and r["spans"] else r["body"],) for r in rows]

    both = docs.withColumn("_both", F.struct(F.col(text_col).alias("body"), F.col("hit_spans").alias("spans")))
    order = docs.columns
    return add_columns(both, "_both", f"`{text_col}` string", make, order).select(*order)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it the benchmark covers, from which items, and the verdict."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
