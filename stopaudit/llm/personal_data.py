"""Find personal data in texts: e-mail and network addresses, payment card and phone numbers, and secrets such as access tokens."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.llm.lookalikes import PATTERNS, planted

#: The kinds with a pattern whose checked matches are always taken, and all kinds.
CHECKED = ("email", "ip", "card", "phone")
KINDS = (*CHECKED, "secret")
#: Characters before and after a candidate that its features read.
CONTEXT = 24
#: Java's possessive form of the patterns: they match the same, without going back over long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Written so that machines do not read it: "name (at) host (dot) org".
HIDDEN_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| \. | ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++"
#: Long strings of letters and digits without blanks.
SECRET = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+"
#: All numbers lie in such runs.
NUMBERS = r"\(?[+0-9][0-9 .()+-]{6,}+"
IN_NUMBERS = {
    "ip": r"[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Candidates beyond the patterns above: whole digit groups with any of the usual separators.
LOOSE = {
    "card": r"(?<![0-9])[0-9]{4}(?:[ .-]{1,2}[0-9]{3,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-]{1,2}[0-9]{4}(?![0-9])|(?<![0-9][ .-]{0,2})\(?[0-9]{2,4}\)?(?:[ .-]{1,2}[0-9]{2,8}+){1,4}+(?![ .-]{0,2}[0-9])",
}
#: Words before a span that speak for its kind, and others that speak for a plain number or name.
CUES = {"email": r"mail|write|contact|address", "ip": r"\bip\b|host|server|address", "card": r"card|visa|pay|credit", "phone": r"call|phone|tel|fax|mobil",
        "secret": r"token|key|secret|passw|pwd|auth|bearer|credential"}
OTHERS = r"order|invoice|isbn|\bno\b|\bnr\b|number|version|page|date|from|since|until|commit|checksum|sha|md5|file|item|part|total|sum|id\b"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[ .-]{1,2}[01]?[0-9][ .-]{1,2}[0-3]?[0-9]|[0-3]?[0-9][ .-][0-3]?[0-9][ .-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}[ .-]{1,3}(?:19|20)[0-9]{2})(?![0-9])"
FEATURES = ("n_digits", "n_chars", "n_groups", "n_dots", "n_letters", "n_capitals", "n_others", "plus", "at", "bracket", "zero", "luhn", "parts_fit", "date", "cue", "other_cue", "letter_before", "letter_after", "kind_no")


@dataclass(frozen=True)
class PersonalDataParams:
    """All documents lend their words to train: to every planted pattern if they are few, and to fewer patterns each, but one at least,
    where ``planted`` items are reached so. ``precision`` is what a threshold must reach."""

    planted: int = 75_000
    trees: int = 10
    depth: int = 5
    step: float = 0.3
    precision: float = 0.97


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Sums of an array up to each entry, by adding neighbours 1, 2, 4, ... places away: long arrays take little more than their share."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int")), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.reduce(steps, numbers, lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))


def located(text: Column, pattern: str) -> Column:
    """The matches of a pattern with their start (in code points) and the text around them."""
    def spots(m: Column) -> Column:
        found, gaps = m["found"], m["gaps"]
        lengths = F.transform(found, lambda x, i: F.length(x) + F.length(F.get(gaps, i)))
        return bound(running_sums(lengths), lambda ends: F.transform(found, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x)).alias("start"), x.alias("text"), F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))))

    return bound(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")), spots)


def _checked(kind: Column, text: Column) -> Column:
    """Whether a match of a kind's own pattern also has its number of digits, its check digit or its range."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return (F.when(kind == "email", True).when(kind == "ip", _parts_fit(text))
            .when(kind == "card", F.length(digits).between(14, 19) & _luhn(digits)).otherwise(F.length(digits).between(10, 15)))


def _parts_fit(text: Column) -> Column:
    return ~text.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")


def _luhn(digits: Column) -> Column:
    return F.when(F.length(digits).between(1, 19), F.call_function("luhn_check", digits)).otherwise(False)


def candidates(docs: DataFrame) -> DataFrame:
    """All spans that may be personal data, overlaps included: id, version, kind, start, text, before, after, base.

    ``base`` is whether a span is a match of its kind's own pattern and passes its checks. Each text is read once and
    whole; the spans are small rows, so that no later step moves texts.
    """
    text = F.coalesce("text", F.lit(""))

    def spot(x: Column, kind: str, own: bool, start: Column, before: Column, after: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), x["text"].alias("text"), before.alias("before"), after.alias("after"), F.lit(own).alias("own"))

    def whole(pattern: str, kind: str, own: bool) -> Column:
        return F.transform(located(text, pattern), lambda x: spot(x, kind, own, x["start"], x["before"], x["after"]))

    def within(run: Column) -> Column:
        """Numbers of every kind in a run of numbers."""
        def numbers(kind: str, pattern: str, own: bool) -> Column:
            return F.transform(located(run["text"], pattern), lambda x: spot(
                x, kind, own, run["start"] + x["start"], F.right(F.concat(run["before"], x["before"]), F.lit(CONTEXT)), F.left(F.concat(x["after"], run["after"]), F.lit(CONTEXT))))

        return F.concat(*[numbers(*x, own) for own, patterns in ((True, IN_NUMBERS), (False, LOOSE)) for x in patterns.items()])

    hidden = F.contains(text, F.lit("(at)")) | F.contains(text, F.lit("[at]"))
    none = F.array().cast("array<struct<kind: string, start: int, text: string, before: string, after: string, own: boolean>>")
    spots = F.concat(F.when(F.contains(text, F.lit("@")), whole(EMAIL, "email", True)).otherwise(none), F.when(hidden, whole(HIDDEN_EMAIL, "email", False)).otherwise(none),
                     whole(SECRET, "secret", False), F.flatten(F.transform(located(text, NUMBERS), within)))
    found = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.explode(spots).alias("at")).select("id", "version", "at.*")
    return found.withColumn("base", F.col("own") & _checked(F.col("kind"), F.col("text"))).drop("own")


def _features(spots: DataFrame) -> DataFrame:
    text, digits = F.col("text"), F.regexp_replace("text", "[^0-9]", "")
    cue, number = F.lit(False), F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    for kind, words in CUES.items():
        cue |= (F.col("kind") == kind) & F.col("before").rlike(f"(?i){words}")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    values = (F.length(digits), F.length(text), count("[0-9]+"), count(r"\."), count("[A-Za-z]"), count("[A-Z]"), count("[^A-Za-z0-9]"), text.startswith("+"), text.rlike(r"@|[(\[]at[)\]]"),
              text.startswith("("), digits.startswith("0"), _luhn(digits), _parts_fit(text), text.rlike(DATE), cue, F.col("before").rlike(f"(?i)(?:{OTHERS})"),
              F.col("before").rlike(r"[\p{L}_=/#-]$"), F.col("after").rlike(r"^[\p{L}_=/#-]"), number)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spots.select("*", *[v.cast("double").alias(n) for n, v in zip(FEATURES, values)])).drop(*FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, for each kind, the least probability at which a span is taken."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def labelled_spots(docs: DataFrame, per_document: int = PATTERNS) -> DataFrame:
    """Candidates that cover the personal data (label 1) or the look-alikes (label 0) planted among the words of ``docs``, with their features."""
    texts = planted(docs, per_document)
    spots = candidates(texts).join(texts.select(F.col("doc_id").alias("id"), "label", "planted_kind", "planted_start", "planted_end"), "id")
    end = F.col("start") + F.length("text")
    right = (F.col("start") <= F.col("planted_start") + 1) & (end >= F.col("planted_end") - 1) & (F.col("kind") == F.col("planted_kind"))
    meets = (F.col("start") < F.col("planted_end")) & (end > F.col("planted_start"))
    return _features(spots.filter(meets)).withColumn("label", F.when(right, F.col("label")).otherwise(0))


def fit_span_model(docs: DataFrame, params: PersonalDataParams = PersonalDataParams()) -> SpanModel:
    """Train the trees to tell personal data from look-alikes by format and context.

    Both are made up and planted among the documents' own words; what they are is known from there, and not from any check.
    A fifth of them is held out to set each kind's threshold: the least probability, in steps of a hundredth, from which
    ``precision`` of the held-out spans are personal data. A kind that never reaches it is not added to, nor is any without documents.
    """
    per_document = min(PATTERNS, -(-params.planted // max(1, docs.count())))
    spots = labelled_spots(docs, per_document).select("id", "kind", "features", "label").checkpoint()
    held = F.pmod(F.xxhash64(F.lit(12), "id"), F.lit(5)) == 0
    learn = spots.filter(~held)
    if learn.select("label").distinct().count() < 2:
        return SpanModel(None, {})
    model = GBTClassifier(maxIter=params.trees, maxDepth=params.depth, stepSize=params.step, seed=1, cacheNodeIds=False).fit(learn)
    score = F.floor(100 * vector_to_array("probability")[1]).cast("int")
    bins = model.transform(spots.filter(held)).groupBy("kind", score.alias("score")).agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()
    thresholds = {}
    for kind in KINDS:
        n = good = 0
        for r in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["score"]):
            n, good = n + r["n"], good + r["good"]
            if good >= params.precision * n:
                thresholds[kind] = r["score"] / 100
    return SpanModel(model, thresholds)


def _free_of_base(spots: DataFrame) -> DataFrame:
    """Added spans that overlap no base span of their text."""
    spans = Window.partitionBy("id", "version").orderBy("start")
    last_end = F.max(F.when(F.col("base"), F.col("end"))).over(spans.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    from_end = Window.partitionBy("id", "version").orderBy(F.desc("start"))  # a frame that reaches to the end would be gone through anew for each row
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(from_end.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    covered = F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    return spots.withColumn("covered", covered).filter("not base and not covered").drop("covered")


def _apart(spots: DataFrame) -> DataFrame:
    """Of added spans that overlap each other, the first, and then each that begins where the last one taken has ended.

    Only rows of spans that hang together are gone through in order.
    """
    order = Window.partitionBy("id", "version").orderBy("start", "order", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = spots.withColumn("begins", F.when(before > F.col("start"), 0).otherwise(1)).withColumn("row", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = rows.groupBy("id", "version", "row").agg(F.sort_array(F.collect_set(F.struct("start", "order", "kind", "end", "base"))).alias("spans"))

    def keep(kept: Column, s: Column) -> Column:
        return F.when(s["start"] >= F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0)), F.concat(kept, F.array(s))).otherwise(kept)

    return grouped.select("id", "version", F.explode(F.reduce("spans", F.slice("spans", 1, 0), keep)).alias("span"))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The spans of personal data in the whole ``text`` of each document.

    Returns one row per input row: doc_id, ``version`` (hash of the text) and ``spans``, an array of (start,
    order, kind, end, base) sorted by start and kind, in code points with an exclusive end. Matches of a kind's own pattern
    that pass its checks are always there (``base``). Whatever else may be personal data is up to the model; what it adds
    overlaps none of those, nor an added span before it. Null and empty texts have no spans.
    """
    spots, added = candidates(docs), F.lit(False)
    if model.trees and model.thresholds:
        spots = model.trees.transform(_features(spots))
        for kind, least in model.thresholds.items():
            added |= (F.col("kind") == kind) & (vector_to_array("probability")[1] >= least)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    taken = spots.filter(F.col("base") | added).select("id", "version", "start", order.alias("order"), "kind", (F.col("start") + F.length("text")).alias("end"), "base")
    taken = taken.repartition("id", "version").checkpoint()  # few small rows, used twice below; else every text would be searched twice
    sure = taken.filter("base").select("id", "version", F.struct("start", "order", "kind", "end", "base").alias("span"))
    spans = sure.union(_apart(_free_of_base(taken))).groupBy("id", "version").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    spans = spans.withColumnsRenamed({"id": "span_id", "version": "span_version"})
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"))
    same = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("version") == F.col("span_version"))
    return rows.join(spans, same, "left").select("doc_id", "version", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first is written."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, s: Column) -> Column:
        new = F.concat(F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), F.when(s["start"] >= done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise(""))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], F.array(new)).alias("out"))

    return F.reduce(spans, start, step, lambda x: F.concat(F.array_join(x["out"], ""), F.substr(text, x["at"] + 1)))
