"""Land a stored topic as files in broker order, so that it can be read as a stream again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A file is parsed by one task, so a batch has several to keep a cluster busy.
FILES_PER_BATCH = 32
MESSAGES_PER_FILE = 250_000
#: Batches that even a small topic is read in, and messages that a file of its own is worth.
LEAST_BATCHES = 4
LEAST_MESSAGES = 20_000
MINUTE_US = 60_000_000


def broker_spans(messages: DataFrame, files: int | None = None) -> list[tuple[int, int]]:
    """Spans ``[start, end)`` of broker time, in microseconds, with about equally many messages.

    Spans begin and end with a minute.  ``files`` defaults to :data:`FILES_PER_BATCH` for each
    batch of a topic, or fewer if the topic is small.  No messages give one empty span.
    """
    minute = F.floor(F.unix_micros("broker_ts") / MINUTE_US)
    if files is None:
        count = messages.count()
        batches = max(LEAST_BATCHES, -(-count // (MESSAGES_PER_FILE * FILES_PER_BATCH)))
        files = batches * max(1, min(FILES_PER_BATCH, count // batches // LEAST_MESSAGES))
    shares = [i / files for i in range(files + 1)]
    found = messages.agg(F.percentile_approx(minute, shares, 100 * files)).first()[0]
    if not found:
        return [(0, 0)]
    edges = sorted({found[0], *found[1:-1], found[-1] + 1})
    return [(start * MINUTE_US, end * MINUTE_US) for start, end in zip(edges, edges[1:])]


def files_per_batch(spans: list[tuple[int, int]]) -> int:
    """How many files a stream should take at once, so that it sees at least :data:`LEAST_BATCHES` batches."""
    return max(1, min(FILES_PER_BATCH, len(spans) // LEAST_BATCHES))


def land(messages: DataFrame, path: str, spans: list[tuple[int, int]], at_once: int = 1) -> None:
    """Write one file for each span, ``at_once`` of them side by side.

    File streams read files by age.  One that takes ``at_once`` files per batch gets the
    groups in broker order; within a group the order is open.  Every span must hold
    messages, as those of :func:`broker_spans` do.  The filter on broker time reaches the
    scan, which skips row groups of other spans.
    """
    for first in range(0, len(spans), at_once):
        group = spans[first:first + at_once]
        micros = F.unix_micros("broker_ts")
        starts = F.array(*[F.lit(start).cast("long") for start, _ in group])
        rows = (messages.where((F.col("broker_ts") >= F.timestamp_micros(F.lit(group[0][0])))
                               & (F.col("broker_ts") < F.timestamp_micros(F.lit(group[-1][1]))))
                .withColumn("from", F.array_max(F.filter(starts, lambda start: start <= micros))))
        # A span's messages meet in one task, which writes its only file.
        rows = rows.coalesce(1) if len(group) == 1 else rows.repartitionByRange(len(group), "from")
        rows.write.mode("append").partitionBy("from").parquet(path)
