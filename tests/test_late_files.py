"""Messages that land long after newer ones are kept; sessions keep the submitted master."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from riskloom.streaming import sources, topic


def test_topic_streams_keep_files_that_land_last(spark, scratch):
    # Made-up messages: four files an hour apart, the oldest landing last, each row landed twice.
    start = dt.datetime(2024, 3, 1)
    for k in (1, 2, 3, 0):
        rows = [(5 * k + i, 0, start + dt.timedelta(hours=k, seconds=i), "{broken" if i else '{"transaction_id": 1}')
                for i in range(5)]
        (spark.createDataFrame(rows * 2, "msg_offset long, msg_partition int, broker_ts timestamp, payload string")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    messages = sources.landed_messages(spark, f"{scratch}/in", files_per_batch=1)
    for name, start_job, expected in (("dead", topic.start_dead_letter_job, 16), ("raw", topic.start_raw_transaction_job, 4)):
        start_job(messages, f"{scratch}/{name}", f"{scratch}/{name}-state", trigger={"availableNow": True}).awaitTermination()
        assert spark.read.parquet(f"{scratch}/{name}").count() == expected


def test_session_keeps_the_submitted_master():
    code = ("from riskloom.session import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    submitted = {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=77 pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | submitted, capture_output=True, text=True)
    assert done.stdout.split() == ["local[2]", "77"]
