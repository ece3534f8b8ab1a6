"""Token counts of whole texts without materialising token ids.

A text is a bag of pre-tokens, and a pre-token always has the same number of tokens.
All documents' pre-tokens are counted first, and every distinct one is tokenized once.
Documents then join their pre-token frequencies to these counts: the most frequent
pre-tokens, a table of bounded size, are looked up in memory; all others are joined in
Spark, where no key is hot any more.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow import add_columns
from riskloom.llm.tokens import encoder, spaced_pieces, vocabulary_path
from riskloom.session import fresh_path

#: Pre-tokens whose counts every task holds.
COMMON = 200_000
#: Distinct pre-tokens a task gathers before it passes their counts on.
GATHERED = 200_000
#: Tokens a text may have before it counts as over the limit.
TOKEN_LIMIT = 1024


def pre_tokens(text: str | None, path: str) -> list[str]:
    """Pieces of a text that tokenize independently; special strings are pieces of their own."""
    found: list[str] = []
    split, special = encoder(path).special_split, encoder(path).special
    for part in [text or ""] if not split.search(text or "") else split.split(text):
        if part in special:
            found.append(part)
        elif part:
            first, *rest = spaced_pieces(part)
            found += [first] if first else []
            found += [" " + piece for piece in rest]
    return found


def pre_token_totals(docs: DataFrame, text_col: str, path: str) -> DataFrame:
    """``piece, n``: how often every pre-token occurs in all texts, partly summed in each task."""

    def count(batches):
        seen: Counter = Counter()

        def flush():
            rows = pa.RecordBatch.from_pydict({"piece": pa.array(list(seen), pa.string()),
                                               "n": pa.array(list(seen.values()), pa.int64())})
            seen.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py(), path))
                if len(seen) >= GATHERED:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def _least_common(counts: DataFrame, common: int) -> int:
    """The occurrences from which on there are at most ``common`` pre-tokens, to a power of 1.1."""
    step = F.ceil(F.log(1.1, "n"))
    sizes = {r["step"]: r["count"] for r in counts.groupBy(step.alias("step")).count().collect()}
    total, least = 0, max(sizes, default=0) + 1
    while sizes and least > min(sizes) and total + sizes.get(least - 1, 0) <= common:
        least -= 1
        total += sizes.get(least, 0)
    return int(1.1 ** (least - 1)) + 1 if least > 0 else 0


def count_tokens(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                 keep: list[str] | None = None, common: int = COMMON) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted each
    for itself.
    """
    spark, path = docs.sparkSession, vocabulary_path(vocabulary)
    totals = pre_token_totals(docs, text_col, path)
    counts = add_columns(totals, "piece", "tokens int", lambda: lambda pieces: [
        (len(encoder(path).encode_alone(piece)) // 4,) for piece in pieces])
    counts.write.parquet(counts_path := fresh_path(spark, "piece-counts"))
    counts = spark.read.schema(counts.schema).parquet(counts_path)
    top = counts.where(F.col("n") >= _least_common(counts, common)).select("piece", "tokens")
    known = spark.sparkContext.broadcast(dict(top.toPandas().itertuples(index=False, name=None)))

    def make():
        table = known.value

        def measure(texts):
            for text in texts:
                pieces = pre_tokens(text, path)
                found = list(map(table.get, pieces))
                rare = Counter([p for p, n in zip(pieces, found) if n is None]) if None in found else {}
                yield (len((text or "").encode()), sum(filter(None, found)),
                       [{"piece": p, "times": n} for p, n in rare.items()])
        return lambda texts: list(measure(texts))

    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_bytes", "n_tokens")]
    rows = add_columns(docs, text_col, "n_bytes bigint, _known bigint, _rare array<struct<piece: string, times: int>>",
                       make, kept).withColumn("_row", F.monotonically_increasing_id())
    rows.write.parquet(rows_path := fresh_path(spark, "document-pieces"))
    rows = spark.read.schema(rows.schema).parquet(rows_path)
    rare = (rows.select("_row", F.inline("_rare")).join(counts, "piece")
            .groupBy("_row").agg(F.sum(F.col("times") * F.col("tokens")).alias("_more")))
    return rows.join(rare, "_row", "left").select(
        *kept, "n_bytes", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
