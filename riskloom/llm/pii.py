"""Find and redact personal data with patterns, checks and a boosted-tree judge.

Strict patterns with checks (address parts, checksums, digit counts) give the certain
spans.  Generators with a high recall propose further candidates in what these leave:
national phone numbers, card numbers with unusual separators, disguised mail addresses.
Boosted trees score them by format and context.  They learn from the certain spans of the
corpus itself, rewritten: once disguised as people disguise them, once as the near miss
that looks alike (a wrong checksum, a part number, prose around an at sign).  Real near
misses join the latter.  A candidate is added from the score on at which, counted over
all documents outside the fit, its kind reaches the wanted precision.  Everything runs as
Spark expressions, in time that grows with a text's length, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import fresh_path

KINDS = ("email", "ip", "card", "phone")
#: Documents, taken by hash, whose candidates the trees learn from at most (about).
FIT_DOCUMENTS = 20_000
#: Share of personal data among the examples outside the fit that score above a threshold.
PRECISION = 0.95
#: Array elements summed at once; longer arrays are summed in runs of this size.
RUN = 256
#: Characters before a match that count as its context.
BEFORE = 24

# Possessive runs that start where a run of their characters starts: each pattern
# finds what its plain form finds from left to right, in linear time.
_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){13}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++ ?(?:@|\(at\)|\[at\]) ?{_HOST}++"
              rf"(?: ?(?:\.|\(dot\)|\[dot\]) ?{_HOST}++)++"),
    "card": r"(?<![0-9])(?<![0-9][ ./-])[0-9]{4}(?:[ ./-]{0,2}[0-9]{4}){2}[ ./-]{0,2}[0-9]{1,7}(?![ ./-]?[0-9])",
    "phone": r"(?:(?=\()|(?<![0-9+])(?<![0-9][ .-]))\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
}
#: What a text must hold before a pattern is tried.
HINTS = {"email": "@|[(\\[]at[)\\]]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{4}|(?:[0-9][ -]?){14}", "phone": r"\+[0-9]|[0-9]{3}"}
CONTEXT = r"(?i)\b(?:tel|phone|call|mail|contact|card|visa|pay|fax|mobile)"
#: Words before a number that is none of a person's.
OTHER_NUMBER = r"(?i)\b(?:part|item|order|invoice|ref|isbn|sku|serial|version|batch|no)\b[^A-Za-z]*$"
#: Starts a slice of UTF-32 text, so that a mark of the text's own is kept.
_BYTE_ORDER = bytearray(b"\0\0\xfe\xff")


@dataclass
class Judge:
    """Boosted trees as nested ``(feature, threshold, low, high)`` tuples, and a threshold per kind."""

    trees: list = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def margin(self, features: Column) -> Column:
        def node(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            number, split, low, high = tree
            return F.when(features[number] <= split, node(low)).otherwise(node(high))

        return sum((F.lit(weight) * node(tree) for weight, tree in self.trees), F.lit(0.0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums (or maxima) of an array of whole numbers from 0 on.

    Each step copies the results before it, so long arrays are summed in runs.
    """
    def scan(some: Column) -> Column:
        def add(seen: Column, value: Column) -> Column:
            total = combine(seen["at"], value)
            return F.struct(total.alias("at"), F.concat(seen["out"], F.array(total)).alias("out"))
        start = F.named_struct(F.lit("at"), F.lit(0), F.lit("out"), F.array().cast("array<int>"))
        return F.aggregate(some, start, add, lambda seen: seen["out"])

    def in_runs(all_values: Column) -> Column:
        last = F.floor(F.greatest(F.size(all_values) - 1, F.lit(0)) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda run: scan(F.slice(all_values, run * RUN + 1, F.lit(RUN))))

    def joined(runs: Column) -> Column:
        ends = scan(F.transform(runs, lambda run: F.coalesce(F.get(run, F.size(run) - 1), F.lit(0))))
        return _let(ends, lambda before: F.flatten(F.transform(runs, lambda run, i: F.transform(
            run, lambda value: combine(value, F.coalesce(F.get(before, i - 1), F.lit(0)))))))

    return _let(values, lambda all_values: _let(in_runs(all_values), joined))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """``start, end, body, before`` of a pattern's non-overlapping matches in code points, by start."""
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = F.zip_with(F.regexp_extract_all(text, whole, F.lit(1)), F.regexp_extract_all(text, whole, F.lit(2)),
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def place(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda part: F.length(part["gap"]) + F.length(part["hit"])),
                       lambda a, b: a + b)
        return F.zip_with(ends, parts, lambda end, part: F.struct(
            (end - F.length(part["hit"])).alias("start"), end.alias("end"), part["hit"].alias("body"),
            F.substring(part["gap"], -BEFORE, BEFORE).alias("before")))

    none = F.array().cast("array<struct<start: int, end: int, body: string, before: string>>")
    return F.coalesce(F.when(text.rlike(hint), _let(parts, place)), none)


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with each of the ``spans``, sorted by start, replaced by ``by(span)``.

    What overlaps an earlier span goes with that one.
    """
    def cut(units: Column, start: Column, end: Column) -> Column:
        slice_ = F.substring(units, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER), slice_), "UTF-32")

    def rebuild(units: Column, spans: Column, reach: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(cut(units, done, span["start"]), by(span))).otherwise("")
        rest = cut(units, F.get(reach, F.size(reach) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    # Slices of four bytes a character are found at once; UTF-8 is counted from the start each time.
    changed = _let(F.encode(text, "UTF-32"), lambda units: _let(spans, lambda s: _let(
        running(F.transform(s, lambda span: span["end"]), F.greatest), lambda reach: rebuild(units, s, reach))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def _span(start: Column, kind: Column, end: Column, **more: Column) -> Column:
    fields = {"start": start, "kind": kind, "end": end} | more
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda body: F.lit(True),
    "ip": lambda body: F.forall(F.split(body, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda body: F.when(F.length(_digits(body)).between(14, 19), _passes_luhn(_digits(body))).otherwise(False),
    "phone": lambda body: F.length(_digits(body)).between(10, 15),
}


def certain_matches(text: Column, kind: str) -> Column:
    """The strict matches of a kind that pass its check."""
    return F.filter(matches(text, STRICT[kind], HINTS[kind]), lambda m: CHECKS[kind](m["body"]))


def certain_spans(text: Column) -> Column:
    """``start, kind, end`` of all strict matches that pass their checks, by start, then kind."""
    def of(n: int, kind: str) -> Column:
        return F.transform(certain_matches(text, kind), lambda m: _span(m["start"], F.lit(n), m["end"]))

    return F.array_sort(F.concat(*[of(n, kind) for n, kind in enumerate(KINDS)]))


def _features(kind: str, body: Column, before: Column) -> Column:
    """What the trees see of a candidate: its kind, its format and the text before it.

    Names and hosts have any length, so of an address only the signs between them count.
    """
    zero, number = F.lit(0.0), kind != "email"
    has = lambda pattern: body.rlike(pattern).cast("double")
    count = lambda pattern: F.regexp_count(body, F.lit(pattern)).cast("double") if number else zero
    size = lambda pattern: F.length(F.regexp_extract(body, pattern, 0)).cast("double") if number else zero
    valid = _passes_luhn(_digits(body)).cast("double") if kind == "card" else zero
    return F.array(F.lit(float(KINDS.index(kind))), size(".+"), count("[0-9]"), count("[0-9]+"), count("[()]"),
                   count(" "), count("[.-]"), size("[0-9]+"), size("[0-9]+$"), has(r"[(\[](?:at|dot)[)\]]"),
                   has(r"@ |\. "), valid, before.rlike(CONTEXT).cast("double"), before.rlike(OTHER_NUMBER).cast("double"))


def candidate_spans(text: Column, certain: Column) -> Column:
    """``start, kind, end, features`` of all that the generators propose outside the ``certain`` spans."""
    def of(left: Column, kind: str) -> Column:
        return F.transform(matches(left, CANDIDATES[kind], HINTS[kind]), lambda m: _span(
            m["start"], F.lit(KINDS.index(kind)), m["end"], features=_features(kind, m["body"], m["before"])))

    # Line ends stand for the certain spans: no candidate runs across one, and all others keep their places.
    left = replace_spans(text, certain, lambda s: F.repeat(F.lit("\n"), s["end"] - s["start"]))
    return _let(left, lambda left: F.concat(*[of(left, kind) for kind in CANDIDATES]))


def _rewritten(kind: str, body: Column) -> tuple[list[Column], list[Column]]:
    """A certain match as people disguise it, and as near misses of the same shape."""
    digits = _digits(body)
    if kind == "email":
        say = lambda at, dot: F.regexp_replace(F.regexp_replace(body, r"\.(?=[^@]*$)", dot), "@", at)
        return [say(" (at) ", " (dot) "), say("[at]", "[dot]"), say("(at)", ".")], [say(" @ ", ". "), say(" @", ". ")]
    if kind == "card":
        parted = lambda number, by: F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{by}")
        wrong = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1),
                         ((F.substring(digits, -1, 1).cast("int") + 1) % 10).cast("string"))
        return [parted(digits, "."), parted(digits, "/")], [parted(wrong, "."), parted(wrong, " "), wrong]
    national = F.regexp_replace(body, r"^\+[0-9]+[ .-]*", "")
    bare = F.regexp_replace(F.regexp_replace(national, "[()]", ""), "[ .-]+", "-")
    # Part numbers, and amounts with their thousands set apart.
    grouped = lambda first, by: F.regexp_replace(
        digits, f"^([0-9]{{{first}}})([0-9]{{3}})([0-9]{{3}}).*$", f"$1{by}$2{by}$3")
    return [national, bare], [grouped(4, " "), grouped(4, "-"), grouped(2, " "), grouped(3, " ")]


def examples(text: Column, certain: Column) -> Column:
    """``kind, features, label`` of a text's rewritten certain matches and of its real near misses."""
    def example(kind: str, body: Column, before: Column, label: float) -> Column:
        return F.when(body.rlike(rf"\A(?:{CANDIDATES[kind]})\z"), F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), _features(kind, body, before).alias("features"),
            F.lit(label).alias("label")))

    def of(kind: str) -> Column:
        def both(m: Column) -> Column:
            good, bad = _rewritten(kind, m["body"])
            return F.array(*[example(kind, body, m["before"], 1.0) for body in good],
                           *[example(kind, body, m["before"], 0.0) for body in bad])
        return F.flatten(F.transform(certain_matches(text, kind), both))

    # A wrong checksum or a word such as "order" before the number tells a real near miss.
    wrong = lambda c: ((c["kind"] == KINDS.index("card")) & (c["features"][11] == 0)) | (c["features"][13] == 1)
    real = F.transform(F.filter(candidate_spans(text, certain), wrong), lambda c: F.struct(
        c["kind"].alias("kind"), c["features"].alias("features"), F.lit(0.0).alias("label")))
    return F.filter(F.concat(*[of(kind) for kind in CANDIDATES], real), lambda e: e.isNotNull())


def _read_trees(description: str) -> list:
    """The trees of a fitted model from its printed form."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]

    def node(at: int):
        if lines[at].startswith("Predict:"):
            return float(lines[at].split(":")[1]), at + 1
        _, number, _, split = lines[at][lines[at].index("("):].strip("()").split(" ")
        low, at = node(at + 1)
        high, at = node(at + 1)
        return (int(number), float(split), low, high), at

    return [(float(line.split("weight ")[1].rstrip("):")), node(i + 1)[0])
            for i, line in enumerate(lines) if line.startswith("Tree ")]


def fit_judge(docs: DataFrame, text_col: str = "text", fit_documents: int = FIT_DOCUMENTS,
              precision: float = PRECISION) -> Judge:
    """Fit the boosted trees on at most about ``fit_documents`` documents, and their thresholds on all others.

    The fit takes two thirds of the texts at most.  Repeated texts count once in it.  Fewer
    than 10 examples of either class give a judge that never adds anything, and a kind with
    fewer than 5 examples outside the fit gets no threshold: then only certain spans are found.
    """
    spark, total = docs.sparkSession, max(1, docs.count())
    text, place = F.col("body"), F.pmod(F.xxhash64("body"), F.lit(1_000_000))
    fitted = place < int(1_000_000 * min(2 / 3, fit_documents / total)) + 1
    texts = docs.select(F.col(text_col).alias("body")).where(text.isNotNull())

    def described(some: DataFrame) -> DataFrame:
        return (some.select("body", certain_spans(text).alias("certain"))
                .select(F.explode(examples(text, F.col("certain"))).alias("e")).select("e.*"))

    rows = described(texts.where(fitted).distinct())
    rows.write.parquet(path := fresh_path(spark, "candidates"))
    rows = spark.read.schema(rows.schema).parquet(path)
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2 or min(classes.values()) < 10:
        return Judge()
    boosted = GBTClassifier(maxIter=15, maxDepth=3, seed=42, featuresCol="vector")
    model = boosted.fit(rows.select(array_to_vector("features").alias("vector"), "label"))
    judge = Judge(_read_trees(model.toDebugString))
    # A few distinct scores for each kind: the trees have a bounded number of leaves.
    scored = (described(texts.where(~fitted)).groupBy("kind", F.round(judge.margin(F.col("features")), 2).alias("margin"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy(F.desc("margin")).collect())
    for n, kind in enumerate(KINDS):
        seen = good = 0
        for row in (r for r in scored if r["kind"] == n):
            seen, good = seen + row["n"], good + row["good"]
            if row["good"] and good >= precision * seen and seen >= 5:
                judge.thresholds[kind] = row["margin"] - 0.005
    return judge


def find_personal_data(docs: DataFrame, judge: Judge, text_col: str = "text") -> DataFrame:
    """``docs`` with ``certain`` and ``spans``: certain ones and all, as ``start, kind, end`` by start, then kind.

    ``kind`` is a position in ``KINDS``; offsets count code points.  Null and empty texts
    have no spans; very long texts are searched whole, and repeated rows each for itself.
    A column of ``docs`` named ``certain`` or ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("certain", certain_spans(text))
    if not judge.thresholds:
        return found.withColumn("spans", F.col("certain"))
    limits = F.array(*[F.lit(float(judge.thresholds.get(kind, 1e9))) for kind in KINDS])
    added = F.filter(candidate_spans(text, F.col("certain")), lambda c: judge.margin(c["features"]) >= limits[c["kind"]])
    added = F.transform(added, lambda c: _span(c["start"], c["kind"], c["end"]))
    return found.withColumn("spans", F.array_sort(F.concat("certain", added)))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the spans that ``find_personal_data`` returns by their kind in brackets."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    return docs.withColumn(text_col, replace_spans(F.col(text_col), F.col("spans"), lambda s: names[s["kind"]]))


def joined_spans(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs.select("doc_id", "text"), fit_judge(docs))
    count = lambda n: F.size(F.filter("certain", lambda s: s["kind"] == n)).cast("bigint")
    return found.select("doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
                        F.sha2(joined_spans("certain"), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))
