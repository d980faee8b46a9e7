"""Personal data in texts, found and scored by column expressions alone.

Strict patterns with checks find e-mail and IP addresses, card and phone
numbers.  For what has no fixed format (passwords, keys, tokens, identity
numbers), broad patterns propose spans that may overlap, and boosted trees
score each by its format and by the words before it.  The trees are fitted on
examples that Spark makes up, and turned into one column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import columns_except, free_prefix, table

#: Quantifiers with a further + never step back, so time grows with the text alone.
#: A pattern's second item must occur in a text for the pattern to be tried.
BASE = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
PROPOSED = {
    "secret": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
        r"(?<=(?i:password|passwd|secret|token|key)[ ]{0,3}[=:][ ]{0,3}[\"']?)[^\s\"',;=]{6,}+",
    ),
    "identity": (
        r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    ),
    # Nine to twelve digits in groups, as national phone numbers are written.
    "phone": (
        r"(?<![0-9A-Za-z.,+/:-])(?<![0-9] )(?=\(?(?:[0-9]\)?[ ./-]{0,2}+){9,12}+(?![0-9]))\(?[0-9]++\)?(?:(?:[ ./-]{1,2}|(?<=\)))[0-9]++)*+(?![0-9A-Za-z:-])",
    ),
}
#: Texts without this have no candidate of the second secret pattern.
ASSIGNMENT = r"(?i)(?:password|passwd|secret|token|key) {0,3}[=:]"
CONTEXT_CHARS = 24
CONTEXT_WORDS = r"(?i)pass|secret|token|key|auth|login|ssn|social|tax|iban|account|identity"
CALL_WORDS = r"(?i)phone|\b(?:call|dial|tel|fax|cell|mobile|text|ring|contact)\b"
NUMBER_WORDS = r"(?i)\b(?:order|part|serial|isbn|item|ticket|invoice|iban|account|article|number of|no)\b"
#: An area code in brackets or a leading zero, or groups of three, three and four digits.
NATIONAL = r"^(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}$|^\(0[0-9]+\)|^0[1-9][0-9]{0,3}[ /-][0-9]{2,}(?: [0-9]{2,})*$"

FEATURES = ("length", "digits", "upper", "changes", "vowels", "marks", "context", "assigned", "call", "numbered", "national")
EXAMPLES = 8000
TREES = 10
#: A threshold lets through this share of wrong candidates among the accepted ones, at most.
FALSE_SHARE = 0.01

PLACES_IN_GROUP = 500

SPAN = "array<struct<kind:string,start:int,end:int>>"


def _locate(docs: DataFrame, source: Column, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Adds a column for each pattern: its leftmost matches that don't overlap, as ``start``, ``end`` and ``value``.

    A pattern is tried on texts that meet its condition.  Places are in code points.
    """
    none = F.array().cast("array<string>")
    matched = docs.withColumns({name: F.when(needs, F.regexp_extract_all(source, F.lit(pattern), F.lit(0))).otherwise(none)
                                for name, (pattern, needs) in patterns.items()})
    return matched.withColumns({name: _places(F.col(name), source, pattern) for name, (pattern, _) in patterns.items()})


def _places(matches: Column, source: Column, pattern: str) -> Column:
    """Start and end of each match, from its length and that of the text before it.

    Adding to an array copies it, so places are gathered in groups: time then
    stays near the number of matches even for texts with hundreds of thousands.
    """
    gaps = F.transform(F.split(source, pattern, -1), F.length)
    both = F.arrays_zip(matches.alias("value"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    no_groups = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        end = begin + F.length(m["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def add_group(done: Column, group: Column) -> Column:
        last = F.aggregate(group, F.struct(done["at"].alias("at"), none.alias("found")), add)
        return F.transform(F.array(last), lambda x: F.struct(
            x["at"].alias("at"), F.concat(done["found"], F.array(x["found"])).alias("found")))[0]

    def locate(all_matches: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(all_matches), F.lit(PLACES_IN_GROUP))
        groups = F.transform(first, lambda i: F.slice(all_matches, i, PLACES_IN_GROUP))
        return F.flatten(F.aggregate(groups, F.struct(F.lit(0).alias("at"), no_groups.alias("found")), add_group, lambda done: done["found"]))

    return F.when(F.size(matches) > 0, F.transform(F.array(both), locate)[0]).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.concat(F.lit("0"), F.substring(p, 1, 3)).cast("int") <= 255))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _checked(found: Column, kind: str) -> Column:
    return F.filter(found, lambda s: _valid(kind, s["value"]))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _features(value: Column, before: Column) -> Column:
    """Format of a candidate and its context: the characters before it."""
    length = F.length(value)
    share = lambda chars: F.length(F.regexp_replace(value, f"[^{chars}]", "")) / length
    return F.struct(
        length.cast("double").alias("length"), share("0-9").alias("digits"), share("A-Z").alias("upper"),
        (F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / length).alias("changes"),
        share("AEIOUaeiou").alias("vowels"), share("+/_ -").alias("marks"),
        before.rlike(CONTEXT_WORDS).cast("double").alias("context"),
        before.rlike("[=:] {0,3}[\"']?$").cast("double").alias("assigned"), before.rlike(CALL_WORDS).cast("double").alias("call"),
        before.rlike(NUMBER_WORDS).cast("double").alias("numbered"), value.rlike(NATIONAL).cast("double").alias("national"))


def _examples(spark: SparkSession) -> DataFrame:
    """Made-up candidates with the text before them: random keys and identity numbers, and harmless look-alikes."""
    def pick(options: list[str], salt: int) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    def digits(n: int, salt: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n)).cast("string"), n, "0")

    text = F.sha2(F.col("id").cast("string"), 256)
    coded = F.regexp_replace(F.base64(F.unhex(text)), "=", "")
    word = pick(["section", "chapter", "version", "summer", "release", "highway", "station", "report", "building", "season"], 1)
    other = pick(["overview", "final", "draft", "notes", "results", "schedule", "meeting", "minutes", "update"], 2)
    prose = pick(["as shown in ", "see the ", "and then ", "of the ", "called ", "file ", "in ", "", "page "], 3)
    secret_context = pick(["password=", "token = \"", "secret: ", "api_key=", "the key ", "", "of the ", "login ", "and "], 4)
    identity_context = pick(["SSN ", "social security ", "tax id ", "IBAN ", "account ", "her identity number is "], 5)
    call_context = pick(["call ", "phone: ", "Tel. ", "mobile ", "fax ", "reach us at ", "", "and ", "of the ", "or "], 30)
    number_context = pick(["order ", "part no. ", "serial ", "ISBN ", "ticket ", "invoice ", "item "], 31)
    area, exchange = (F.concat(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(8)).cast("int") + 2, digits(2, salt + 1)) for salt in (32, 34))
    mark = pick(["-", ".", " "], 37)
    american = [F.concat(F.lit("("), area, F.lit(") "), exchange, F.lit("-"), digits(4, 36)), F.concat(area, mark, exchange, mark, digits(4, 36))]
    european = F.concat(F.lit("0"), area, pick([" ", "/", "-"], 38), digits(7, 39))
    made = [
        *((1, call_context, number) for number in (*american, european)), (1, F.lit("call "), F.concat(area, exchange, digits(4, 36))),
        *((0, number_context, number) for number in (american[1], european)), (0, prose, F.concat(area, exchange, digits(4, 36))),
        (0, prose, F.concat_ws(" ", digits(3, 40), digits(3, 41), digits(3, 42))), (0, prose, F.concat_ws("-", F.concat(F.lit("20"), digits(2, 43)), digits(2, 44), digits(4, 45))),
        (0, number_context, F.concat_ws("-", F.lit("978"), digits(1, 46), digits(4, 47), digits(4, 48))), (0, F.lit("IBAN DE12 "), F.concat_ws(" ", digits(4, 49), digits(4, 50), digits(4, 51))),
        (1, pick(["Password: ", "DB_PASSWORD=", "Secret = "], 52), F.concat(F.initcap(word), digits(4, 53))), (1, pick(["PASSWORD=", "passwd: "], 54), F.concat(word, digits(2, 55))),
        (1, secret_context, F.substring(text, 1, 40)), (1, secret_context, F.substring(text, 1, 18)),
        (1, secret_context, F.concat(F.lit("AKIA"), F.upper(F.substring(coded, 1, 16)))), (1, secret_context, F.substring(coded, 1, 32)),
        (1, F.lit("password="), F.concat(word, digits(3, 6))),
        (1, identity_context, F.concat_ws("-", digits(3, 7), digits(2, 8), digits(4, 9))),
        (1, identity_context, F.concat(F.lit("DE"), digits(2, 10), F.lit(" "), digits(4, 11), F.lit(" "), digits(4, 12), F.lit(" "), digits(4, 13))),
        (0, prose, F.concat_ws("-", word, other, digits(4, 14))), (0, prose, F.concat_ws("_", word, digits(2, 15), other)),
        (0, prose, F.concat(word, other, digits(1, 16))), (0, prose, digits(16, 17)), (0, prose, digits(20 - 2, 18)),
        (0, prose, F.concat_ws("-", digits(4, 19), digits(2, 20), digits(2, 21), word)),
        (0, prose, F.concat_ws("/", word, other, digits(4, 22), digits(2, 23))), (0, prose, F.concat_ws("-", digits(3, 24), digits(2, 25), digits(4, 26))),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(made)))
    row = reduce(lambda rest, i: F.when(kind == i, F.struct(F.lit(made[i][0]).alias("label"), made[i][1].alias("before"), made[i][2].alias("value"))).otherwise(rest),
                 range(len(made)), F.lit(None))
    return spark.range(0, EXAMPLES, 1, 1).select("id", row.alias("r")).select(
        "id", F.col("r.label").cast("double").alias("label"), _features(F.col("r.value"), F.col("r.before")).alias("f")).select("id", "label", "f.*")


class CandidateModel:
    """Boosted trees as a column expression, with the score from which candidates are accepted."""

    def __init__(self, spark: SparkSession):
        rows = _examples(spark).cache()
        held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(~held))
        fitted = GBTClassifier(maxIter=TREES, maxDepth=3, seed=7).fit(vectors)
        self.trees = [(w, self._read(tree._call_java("rootNode"))) for w, tree in zip(fitted.treeWeights, fitted.trees)]
        scored = rows.where(held).select("label", (F.floor(10_000 * self.score(F.struct(*FEATURES))) / 10_000).alias("score"))
        counts = scored.groupBy("score").agg(F.sum("label"), F.count("*")).orderBy(F.desc("score")).collect()
        rows.unpersist()
        self.threshold, right, total = 1.0, 0.0, 0
        for score, good, n in counts:
            right, total = right + good, total + n
            if total - right <= FALSE_SHARE * total:
                self.threshold = score

    def _read(self, node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction(),)
        split = node.split()
        return FEATURES[split.featureIndex()], split.threshold(), self._read(node.leftChild()), self._read(node.rightChild())

    def score(self, features: Column) -> Column:
        """The probability that a candidate with these features is personal."""
        def value(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            name, threshold, low, high = node
            return F.when(features[name] <= threshold, value(low)).otherwise(value(high))

        return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, (w * value(tree) for w, tree in self.trees))))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``base_spans`` and ``spans``, arrays of ``kind``, ``start`` and ``end`` (exclusive) in code points.

    ``base_spans`` hold what the strict patterns find; ``spans`` also have the
    accepted candidates that don't overlap any of them.  Both go by kind, in the
    order of ``BASE`` and then ``PROPOSED``, and by start.
    Candidates of a kind that overlap each other become one span.  Both are
    empty for null and empty texts.  Other columns of ``docs`` are kept; one
    with a new name is replaced.
    """
    model = CandidateModel(docs.sparkSession)
    source = F.coalesce(F.col(text), F.lit(""))
    own = free_prefix(docs)
    found = _locate(docs, source, {own + kind: (pattern, source.contains(needs)) for kind, (pattern, needs) in BASE.items()})
    base = F.concat(*(_spans(_checked(F.col(own + kind), kind), kind) for kind in BASE))
    found = found.withColumn(f"{own}base", base).drop(*(own + kind for kind in BASE))
    names = [(kind, f"{own}{kind}{i}", pattern) for kind, patterns in PROPOSED.items() for i, pattern in enumerate(patterns)]
    found = _locate(found, source, {name: (pattern, source.rlike(ASSIGNMENT) if pattern.startswith("(?<=") else source.rlike("[0-9]"))
                                    for _, name, pattern in names})
    accepted = {}
    for kind in PROPOSED:
        spans = F.concat(*(F.col(name) for k, name, _ in names if k == kind))
        spans = F.filter(spans, lambda s: ~F.exists(f"{own}base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        scored = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _features(
            s["value"], F.substring(source, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS)))).alias("features")))
        kept = F.filter(scored, lambda s: model.score(s["features"]) >= model.threshold)
        accepted[kind] = _spans(_merged(F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))), kind)
    base_of = lambda kind: F.filter(f"{own}base", lambda s: s["kind"] == kind)
    spans = [F.array_sort(F.concat(base_of(kind), accepted[kind])) if kind in accepted else base_of(kind) for kind in BASE]
    spans += [found_spans for kind, found_spans in accepted.items() if kind not in BASE]
    return found.select(*columns_except(docs, "base_spans", "spans"), F.col(f"{own}base").alias("base_spans"),
                        F.concat(*spans).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted spans, where those that overlap are one."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > s["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``; of overlapping spans the first counts in full."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, mark).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(_listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
