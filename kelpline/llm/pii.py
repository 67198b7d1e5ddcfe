"""Finding personal data in texts, with DataFrame operations and boosted trees only.

Exact rules give the certain spans. Looser generators propose further, overlapping candidates:
numbers and addresses that are written in other ways. Gradient-boosted trees, trained anew on
the corpus, score the candidates by format and context; a candidate is taken if it scores like
the certain spans do.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import stored
from kelpline.sources.tables import read_table

# A match may begin where the last one ended or where a run of its first characters does; the
# possessive quantifiers never give back characters. Both keep long runs linear in time.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Candidates in other spellings: "name (at) host dot org", numbers in groups without a plus.
_AT, _DOT = r" ?(?:@|[\[(]at[\])]) ?", r"(?:\.| ?[\[(]dot[\])] ?)"
LOOSE = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])[0-9]{2,4}[ ./-][0-9]{3,5}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9])",
}
CONTEXT = 12  # characters looked at on either side
SAMPLE = 20_000  # different candidates the trees are trained on, at most
FEATURES = ("length", "digits", "letters", "groups", "longest", "points", "brackets", "digit_near", "letter_near", "quoted", "check_digit", "is_email", "is_phone")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


RULES = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, lambda m: F.forall(F.split(m, r"\."), lambda x: F.coalesce(x.try_cast("bigint") <= 255, F.lit(False)))),
    "card": (CARD, lambda m: F.when(F.length(_digits(m)).between(16, 19), _passes_luhn(_digits(m))).otherwise(False)),
    "phone": (PHONE, lambda m: F.length(_digits(m)).between(8, 15)),
}


def spans(text: Column, kind: str, pattern: str, valid) -> Column:
    """``kind, start, end`` (code points, end exclusive) and ``text`` of the valid matches."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,text:string>>")

    def step(seen: Column, pair: Column) -> Column:
        match = pair["match"]
        start = seen["at"] + pair["gap"]
        end = start + F.coalesce(F.length(match), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match.alias("text"))
        return F.struct(end.alias("at"), F.when(match.isNotNull() & valid(match), F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen["found"])


def _features(candidates: DataFrame) -> DataFrame:
    t, near = F.col("text"), F.concat("before", F.lit(" "), "after")
    count = lambda pattern, c=t: F.size(F.regexp_extract_all(c, F.lit(pattern), F.lit(0))).cast("double")
    return candidates.withColumns({
        "length": F.length(t).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "groups": count("[0-9]+"),
        "longest": F.array_max(F.transform(F.split(t, "[^0-9]+"), F.length)).cast("double"),
        "points": count(r"\."), "brackets": count(r"[()\[\]]"), "digit_near": count("[0-9]", near),
        "letter_near": F.rlike(F.concat(F.right("before", F.lit(1)), F.left("after", F.lit(1))), F.lit("[A-Za-z_]")).cast("double"),
        "quoted": count("[\"'=:#/]", near), "check_digit": F.when(F.length(_digits(t)).between(12, 19), _passes_luhn(_digits(t))).otherwise(False).cast("double"),
        "is_email": (F.col("kind") == "email").cast("double"), "is_phone": (F.col("kind") == "phone").cast("double"),
    })


def choose_candidates(candidates: DataFrame, sure: float = 0.9) -> DataFrame:
    """The candidates without ``certain`` that score as high as all but a tenth of the certain ones.

    The trees learn from at most ``SAMPLE`` different candidates, half of each sort, chosen by
    hash; a third of these is held out. All different certain candidates that the trees have not
    seen set the threshold, which is 0.5 at least. Without both sorts nothing is chosen.
    """
    rows = _features(candidates)
    order = F.xxhash64("kind", "text", "before", "after", "certain")
    different = stored(rows.select(*FEATURES, F.col("certain").cast("double").alias("label"), order.alias("order")).dropDuplicates(["order"]), "pii-candidates")
    held_out = F.pmod("order", F.lit(3)) == 0
    half = lambda label: different.where(F.col("label") == label).orderBy("order").limit(SAMPLE // 2)
    sample = stored(half(0).unionByName(half(1)).where(~held_out), "pii-sample")
    last = {r.label: r.last for r in sample.groupBy("label").agg(F.max("order").alias("last")).collect()}
    if len(last) < 2:
        return candidates.where("false")
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(vector.transform(sample))
    score = lambda df: trees.transform(vector.transform(df)).withColumn("score", vector_to_array("probability")[1])
    unseen = different.where((F.col("label") == 1) & (held_out | (F.col("order") > last[1])))
    level = score(unseen).agg(F.percentile_approx("score", 1 - sure)).first()[0]
    if level is None:
        return candidates.where("false")
    return score(rows.where("not certain")).where(F.col("score") >= max(level, 0.5)).select(*candidates.columns)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, certain, added``: arrays of spans (``kind, start, end``) of every text.

    ``certain`` has the exact rules' spans by kind and start. ``added`` has chosen candidates;
    they overlap no certain span, but may overlap each other. A null text is an empty one, and
    repeated rows are texts of their own.
    """
    text = F.col("text")
    certain = F.concat(*[F.when(F.contains(text, F.lit(mark)), spans(text, kind, *RULES[kind])).otherwise(F.array()) if mark else spans(text, kind, *RULES[kind])
                         for kind, mark in zip(KINDS, ("@", ".", "", "+"))])
    loose = F.concat(*[spans(text, kind, pattern, lambda m: F.lit(True)) for kind, pattern in LOOSE.items()])
    around = F.transform(loose, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
        F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))
    found = stored(documents.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), certain.alias("certain"), around.alias("loose")), "personal-data")
    overlaps = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    candidates = found.where(F.size("loose") > 0).select("row", F.col("certain").alias("spans"), F.inline("loose")).withColumn("certain", overlaps).drop("spans")
    added = choose_candidates(candidates).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    plain = F.transform("certain", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "row", "left").select("doc_id", plain.alias("certain"), F.coalesce("added", F.array()).alias("added"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    rank = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    both = F.array_sort(F.transform(F.concat("certain", "added"), rank))
    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(F.array_join(F.transform("certain", written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(both, written), ",").alias("spans"))
