"""Personal data: e-mail and IP addresses, card and phone numbers, found with SQL functions alone.

Generators propose spans generously, also such as do not have the usual form ("name [at] host [dot]
org", a phone number without its country). Spans in the usual form are settled by rule: they are
personal data if their digits are right. From them, boosted trees learn what format and
surroundings such data has, and every other proposal counts if the trees are sure enough.

The trees need only the number of proposals with each combination of features. There are few
combinations whatever the size of the input, and Spark counts them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.shared import read_documents, stored, texts_of

KINDS = ["email", "ip", "card", "phone"]
#: Kind, whether it is the usual form, what a text with such a span must contain, and the pattern of the span.
#: Possessive quantifiers and look-behinds keep the matches of the plain patterns but take linear time on long runs.
GENERATORS = [
    ("email", True, "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, r"[0-9]\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?+[0-9])++"),
    ("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    ("email", False, r"[\[(](?:at|AT)[\])]",
     r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++"),
    ("phone", False, r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9A-Za-z+.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"),
]
#: Signs that are written out in addresses, with the spaces around them.
WRITTEN_OUT = [(r" ?[\[(](?:at|AT)[\])] ?", "@"), (r" ?[\[(](?:dot|DOT)[\])] ?", ".")]
#: What an address must be once its signs are put back: no spaces, and letters after the last dot.
ADDRESS = r"^[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}$"
#: Words just before a span that speak for each kind.
CUES = r"(?i)(mail|contact|write|address|host|server|card|visa|phone|tel|call|mobile|fax)[^A-Za-z0-9]*+$"
BEFORE = 24
FEATURES = ["kind", "digits", "groups", "letters", "before", "after", "cue"]
ROUNDS, RATE, LEAST_SURE = 20, 0.3, 0.95


def proposals(texts: DataFrame) -> DataFrame:
    """All proposed spans with their position in code points and what stands around them.

    A pattern cuts the text into the stretches between its matches, so lengths alone give positions.
    They are added up for each row by itself, as rows can repeat a ``doc_id``.
    """
    found = []
    for number, (_, _, sign, pattern) in enumerate(GENERATORS):
        # The pattern runs only over texts with the sign.
        between = F.split("text", pattern, -1)
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        spans = F.zip_with(between, matches, lambda gap, match: F.struct(
            F.lit(number).alias("generator"), match.alias("match"), F.length(gap).alias("gap"),
            F.right(gap, F.lit(BEFORE)).alias("before"), F.left(gap, F.lit(1)).alias("first")))
        found.append(F.when(F.col("text").rlike(sign), spans))
    none = F.array().cast("array<struct<generator:int,match:string,gap:int,before:string,first:string>>")
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    rows = texts.select("doc_id", "row", F.posexplode(F.concat(*(F.coalesce(spans, none) for spans in found))).alias("place", "span"))
    rows = rows.select("doc_id", "row", "place", "span.*")
    own = Window.partitionBy("doc_id", "row", "generator").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(own)
    # The last stretch of a text has no match after it.
    return rows.withColumn("end", end).withColumn("after", F.lead("first").over(own)).where("match is not null").select(
        "doc_id", "generator", "match", "before", "after", (F.col("end") - F.length("match")).alias("start"), "end")


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the card check sum."""
    value = lambda digit, place: F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    single = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    return F.aggregate(F.transform(single, value), F.lit(0), lambda total, digit: total + digit) % 10 == 0


def judge(number: int, match: Column, before: Column, after: Column) -> Column:
    """Whether a generator's proposal is ``settled`` by rule and ``right`` by it, and the ``features`` that the trees read."""
    kind, usual, _, _ = GENERATORS[number]
    digits = F.regexp_replace(match, "[^0-9]", "")
    plain, settled, right = match, F.lit(usual), F.lit(usual)
    if kind == "email" and not usual:
        plain = reduce(lambda text, sign: F.regexp_replace(text, sign[0], sign[1]), WRITTEN_OUT, match)
        settled = ~plain.rlike(ADDRESS)
    elif kind == "ip":
        small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255)
        right = F.forall(F.split(match, r"\."), small)
    elif kind == "card":
        right = F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    elif usual and kind == "phone":
        right = F.length(digits).between(9, 15)
    letter = lambda text: F.when(text.rlike("[A-Za-z0-9]"), 2).when(text.rlike(r"\S"), 1).otherwise(0)
    return F.struct(settled.alias("settled"), right.alias("right"), F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        F.least(F.length(digits), F.lit(20)).alias("digits"),
        F.least(F.size(F.split(plain, r"[^A-Za-z0-9]+")), F.lit(7)).alias("groups"),
        match.rlike("[A-Za-z]").cast("int").alias("letters"),
        letter(F.right(before, F.lit(1))).alias("before"),
        letter(F.coalesce(after, F.lit(""))).alias("after"),
        before.rlike(CUES).cast("int").alias("cue")).alias("features"))


def judged(found: DataFrame) -> DataFrame:
    """Proposals with their ``kind`` and what :func:`judge` says of them."""
    kind = F.element_at(F.array(*(F.lit(g[0]) for g in GENERATORS)), F.col("generator") + 1)
    verdicts = [F.when(F.col("generator") == number, judge(number, F.col("match"), F.col("before"), F.col("after"))) for number in range(len(GENERATORS))]
    return found.select("doc_id", "start", "end", kind.alias("kind"), F.coalesce(*verdicts).alias("verdict"))


@dataclass
class BoostedTrees:
    """Trees of two levels as (feature, limit, ((feature, limit, low, high), (feature, limit, low, high)))."""

    start: float
    trees: list[tuple]
    least_sure: dict[str, float]

    def log_odds(self, row: dict[str, int]) -> float:
        total = self.start
        for feature, limit, sides in self.trees:
            second, cut, low, high = sides[row[feature] > limit]
            total += high if row[second] > cut else low
        return total

    def accepts(self, kind: Column, verdict: Column) -> Column:
        """Whether a judged proposal is personal data: right by rule, or not settled and the trees are sure."""
        features = verdict["features"]
        leaf = lambda side: F.when(features[side[0]] > side[1], side[3]).otherwise(side[2])
        total = sum((F.when(features[feature] > limit, leaf(sides[1])).otherwise(leaf(sides[0])) for feature, limit, sides in self.trees), F.lit(self.start))
        sure = F.element_at(F.create_map(*(F.lit(x) for pair in self.least_sure.items() for x in pair)), kind)
        return verdict["right"] | (~verdict["settled"] & (total >= sure))


def best_split(rows: list[tuple[dict[str, int], float, float]]) -> tuple[float, str, int, float, float]:
    """Gain, feature, limit and the two values of the split that lowers the logistic loss most."""
    value = lambda slope, weight: RATE * slope / (weight + 1)
    slope, weight = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (0.0, FEATURES[0], 99, value(slope, weight), value(slope, weight))
    for feature in FEATURES:
        low_slope = low_weight = 0.0
        ordered = sorted(rows, key=lambda row: row[0][feature])
        for at, (row, s, w) in enumerate(ordered[:-1]):
            low_slope, low_weight = low_slope + s, low_weight + w
            if row[feature] < ordered[at + 1][0][feature]:
                high_slope, high_weight = slope - low_slope, weight - low_weight
                gain = low_slope ** 2 / (low_weight + 1) + high_slope ** 2 / (high_weight + 1) - slope ** 2 / (weight + 1)
                if gain > best[0] + 1e-9:
                    best = (gain, feature, row[feature], value(low_slope, low_weight), value(high_slope, high_weight))
    return best


def boost(counts: list[tuple[dict[str, int], int, int]]) -> BoostedTrees:
    """Trees from (features, proposals, right ones), and how sure they must be of each kind.

    A kind's threshold is the lowest at which 95 of 100 settled proposals above it were right, and
    never below a probability of one half.
    """
    total, right = sum(c[1] for c in counts), sum(c[2] for c in counts)
    model = BoostedTrees(math.log((right + 1) / (total - right + 1)), [], {})
    sums = [model.start] * len(counts)
    for _ in range(ROUNDS if counts else 0):
        chance = [1 / (1 + math.exp(-value)) for value in sums]
        rows = [(row, good - n * p, n * p * (1 - p)) for (row, n, good), p in zip(counts, chance)]
        _, feature, limit, *_ = best_split(rows)
        sides = [[row for row in rows if (row[0][feature] > limit) == high] for high in (False, True)]
        tree = (feature, limit, tuple(best_split(side)[1:] for side in sides))
        model.trees.append(tree)
        sums = [value + BoostedTrees(0.0, [tree], {}).log_odds(row) for value, (row, _, _) in zip(sums, counts)]
    for number, kind in enumerate(KINDS):
        seen = good = 0
        model.least_sure[kind] = 1e9
        for value, (row, n, hits) in sorted(zip(sums, counts), key=lambda pair: -pair[0]):
            if row["kind"] == number and value >= 0:
                seen, good = seen + n, good + hits
                if good >= LEAST_SURE * seen:
                    model.least_sure[kind] = value
    return model


def learn_formats(found: DataFrame) -> BoostedTrees:
    """Trees from the judged proposals that are settled by rule, of which only the number of each combination is read."""
    settled = found.where("verdict.settled").groupBy("verdict.features")
    counted = settled.agg(F.count(F.lit(1)).alias("n"), F.count_if("verdict.right").alias("good"))
    return boost([(row["features"].asDict(), row["n"], row["good"]) for row in counted.orderBy("features").collect()])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per span: ``doc_id``, ``kind``, ``start``, ``end`` (code points, end exclusive) and ``usual``.

    Spans in the usual form always count if their digits are right; others overlap none of them of
    the same kind and count if the trees are sure. A null or empty text has no span. Repeated rows give
    their spans once. Texts of any length are read whole.
    """
    found = stored(judged(proposals(texts_of(documents))), "proposals")
    kept = found.where(learn_formats(found).accepts(F.col("kind"), F.col("verdict"))).select("doc_id", "kind", "start", "end", F.col("verdict.right").alias("usual"))
    # A base span that began earlier and reaches into an unusual one, or begins within it.
    near = Window.partitionBy("doc_id", "kind").orderBy("start")
    reach = F.max(F.when(F.col("usual"), F.col("end"))).over(near.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.min(F.when(F.col("usual"), F.col("start"))).over(near.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(follows, F.col("end")) >= F.col("end"))
    return kept.withColumn("clear", clear).where("usual or clear").drop("clear").distinct()


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with all personal data replaced by its kind in brackets.

    The trees learn from the proposals in all documents first. Then every text is rewritten in its own row, one kind
    after the other, so no text moves. A null text stays null; repeated rows and other columns stay as they are.
    """
    model = learn_formats(judged(proposals(texts_of(documents))))
    clean = documents.select(F.struct(*documents.columns).alias("document"), "text")
    for number, (kind, _, sign, pattern) in enumerate(GENERATORS):
        found = F.col("text").rlike(sign)
        clean = clean.select("document", "text", F.when(found, F.split("text", pattern, -1)).alias("between"),
                             F.when(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("matches"))

        def written(match: Column, at: Column) -> Column:
            gap, following = F.get("between", at), F.get("between", at + 1)
            verdict = judge(number, match, F.right(gap, F.lit(BEFORE)), F.left(following, F.lit(1)))
            return F.concat(F.when(model.accepts(F.lit(kind), verdict), f"[{kind.upper()}]").otherwise(match), following)

        rewritten = F.concat(F.get("between", F.lit(0)), F.array_join(F.transform("matches", written), ""))
        clean = clean.select("document", F.coalesce(rewritten, "text").alias("text"))
    return clean.select(*(F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in documents.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the usual spans, and a list of all."""
    documents = read_documents(spark, tables_dir)
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_personal_data(documents).groupBy("doc_id").agg(
        *(F.count(F.when(F.col("usual") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS),
        F.sort_array(F.collect_list(F.struct(number.alias("order"), "start", "end", "kind", "usual"))).alias("found"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    return documents.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.filter(found, lambda s: s["usual"])), 256).alias("base_sha256"), listed(found).alias("spans"))
