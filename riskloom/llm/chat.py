"""Format conversations as one training example per assistant reply.

The context of an example is everything said before its reply, and only the reply is
trainable.  Whole contexts grow with the square of a conversation, so examples are written
out from the conversation's turns row by row, after the only shuffle, and never sorted or
shuffled themselves.  Everything is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A turn is ``[INST]role[/INST]text</s>``; the same strings inside roles and texts are escaped.
TURN_PATTERN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
_MARKS = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where there are some already."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _MARKS, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _MARKS, "$1$2")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per assistant reply: ``conv_id, example, formatted, loss_start, loss_end, is_last``.

    ``formatted`` holds all turns up to and with the reply; the loss covers its code points
    from ``loss_start`` to ``loss_end``.  Turns after the last reply make one more row, without
    loss, so the row with ``is_last`` holds the whole conversation.  Null roles and texts are
    empty; turns go by number, role and text, null numbers first, and repeated turns stay.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = F.transform(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))), lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"), F.length(escape(t["text"])).alias("length"),
            F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"), escape(t["text"]), F.lit("</s>")).alias("turn")))
    whole = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(said.alias("said"))
    size = F.size("said")
    ends = F.filter(F.sequence(F.lit(1), size), lambda n: (n == size) | F.get("said", n - 1)["reply"])
    last = F.get("said", F.col("turns") - 1)
    examples = whole.select("conv_id", "said", F.posexplode(ends).alias("example", "turns")).select(
        "conv_id", F.col("example").cast("bigint").alias("example"),
        F.array_join(F.transform(F.slice("said", 1, F.col("turns")), lambda t: t["turn"]), "").alias("formatted"),
        F.when(last["reply"], last["length"]).alias("_reply"), (F.col("turns") == size).alias("is_last"))
    end = F.length("formatted") - F.when(F.col("_reply").isNotNull(), len("</s>")).otherwise(0)
    return examples.select("conv_id", "example", "formatted", (end - F.coalesce("_reply", F.lit(0))).alias("loss_start"),
                           end.alias("loss_end"), "is_last")


def full_examples(examples: DataFrame) -> DataFrame:
    """``conv_id, example, context, reply``: each reply apart from what was said before it."""
    context = F.substring("formatted", F.lit(1), F.col("loss_start"))
    return examples.where(F.col("loss_end") < F.length("formatted")).select(
        "conv_id", "example", context.alias("context"), _masked().alias("reply"))


def _masked() -> Column:
    return F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold when they are parsed and unescaped again."""
    by_example = lambda value: F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("example", value.alias("value")))), lambda e: e["value"]), "")
    read = chat_examples(turns).select("conv_id", "example", unescape(_masked()).alias("reply"),
                                       F.when(F.col("is_last"), F.col("formatted")).alias("whole"))
    whole = read.groupBy("conv_id").agg(F.max("whole").alias("whole"), by_example(F.col("reply")).alias("loss"))
    roles, texts = (F.regexp_extract_all("whole", F.lit(TURN_PATTERN), F.lit(n)) for n in (1, 2))
    said = F.zip_with(roles, texts, lambda role, text: F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n")))
    return whole.select("conv_id", F.size(roles).cast("bigint").alias("n_turns"),
                        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("whole").cast("bigint").alias("formatted_chars"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all formatted conversations."""
    return chat_digests(spark.read.parquet(f"{data_dir}/conversations.parquet"))
