"""Secret scanning: patterns propose candidates, a random forest drops false positives.

The forest is trained on labelled findings and then written as a SQL
expression, so documents are scanned, judged and redacted in one narrow pass.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Long runs of key characters with a digit, and values assigned to a telling name.
LONG_KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
ASSIGNED = (r"(?i)(?:passw(?:or)?d|pwd|secret|token|api[_-]?key|credential)s?[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
            r"([^\s\"',;]{5,}[^\s\"',;.])")
#: Keys that their issuers' prefixes give away, with or without a digit.
PREFIXED = (r"(?<![A-Za-z0-9])(?:A(?:KIA|SIA)[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|github_pat_\w{36,}|glpat-[\w-]{20}|"
            r"npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{34}|AIza[\w-]{35}|xox[abeoprs]-[A-Za-z0-9-]{10,}|"
            r"[rs]k_live_[A-Za-z0-9]{24,}|sk-[\w-]{20,})(?![A-Za-z0-9])")
#: Words that make up placeholders and identifiers rather than keys.
DICTIONARY = ("account address admin api change client code config data date default demo dummy error example file "
              "first foo bar get guest hello here image index insert item key last list local login main name number "
              "page password placeholder public release report sample secret server service set status string table "
              "temp test text time token type update user value version welcome word your").split()
SECRET_WORDS = r"(?i)passw|pwd|secret|token|key|credential|auth"
REFERENCE_WORDS = r"(?i)commit|revision|md5|sha\d*|checksum|digest|uuid|isbn|order|invoice|version|phone|card"
#: Whole folder or file names only: a path like ``latest/special.txt`` says nothing.
HARMLESS_PATH = r"(?i)(^|/)(tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?)(/|$)"
#: Characters of context on either side.
NEAR = 32
REDACTED = "[REDACTED]"


def finding_features(value: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """Numbers describing a candidate, its characters, its place and its neighbours."""
    size = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    plain = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "marks": share("[^A-Za-z0-9]"),
        "class_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "vowel_changes": share("(?<=[aeiouAEIOU])(?=[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])"),
        "dictionary": 1 - F.length(plain) / size,
        "harmless_path": flag(path, HARMLESS_PATH),
        "assigned": flag(before, r"[=:]\s*[\"']?$"),
        "secret_word": flag(before, SECRET_WORDS),
        "reference_word": flag(before, REFERENCE_WORDS),
        "quoted": flag(after, r"^[\"']"),
    }


def starter_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to train on until reviewed ones are at hand.

    All values are made up from hashes of the row number: keys and passwords of
    common forms as true findings; digests, identifiers, numbers and
    placeholders as false ones; and keys in test files, which count as false.
    """
    hexes = lambda salt, n: F.substring(F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256), 1, n)
    capitals = F.translate(F.upper(hexes("a", 16)), "0189", "QZKW")
    mixed = F.substring(F.base64(F.unhex(hexes("b", 60))), 1, 40)
    letters = F.translate(capitals, "234567", "GJMPTX")
    mixed_letters = F.translate(mixed, "0123456789+/", "qZkWgJmPtXhR")
    digits = F.lpad(F.conv(hexes("d", 12), 16, 10), 16, "4")
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))).cast("int") + 1)
    uuid = F.concat_ws("-", hexes("u", 8), hexes("v", 4), hexes("w", 4), hexes("x", 4), hexes("y", 12))
    kinds = [  # value, text before, text after, secret
        (F.concat(F.lit("AKIA"), capitals), "and then ", " of the", True),
        (hexes("p", 18), "with password=", " and", True),
        (F.substring(mixed, 1, 10), "password=", " in", True),
        (hexes("t", 40), "then token = \"", "\" in", True),
        (mixed, "client_secret: ", "\n", True),
        (F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), "as ", " for", True),
        (F.concat(capitals, F.substring(hexes("q", 8), 1, 8)), "api_key=", "", True),
        (F.concat(F.lit("AKIA"), letters), "and then ", " of the", True),
        (F.concat(F.lit("hf_"), F.substring(mixed_letters, 1, 34)), "as ", " for", True),
        (F.concat(F.lit("AKIA"), F.rpad(F.upper(F.concat(word, F.lit("example"))), 16, "X")), "and then ", " of the", False),
        (F.concat_ws("-", F.lit("sk"), word, F.lit("release"), F.lit("change"), F.lit("list")), "see ", " for", False),
        (hexes("c", 40), "fixed in commit ", ".", False),
        (hexes("m", 32), "file with md5 ", " is", False),
        (uuid, "request id ", " was", False),
        (digits, "and the ", " to", False),
        (F.concat_ws("_", F.lit("your"), word, F.lit("here1")), "password=", " in", False),
        (F.concat(word, F.initcap(word), F.lit("Value2")), "call ", "(", False),
        (F.concat_ws("-", word, F.lit("release"), F.lit("2024-01"), F.lit("15")), "see ", " for", False),
        (F.concat(word, F.lit("123")), "password: ", "\n", False),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds))).cast("int") + 1
    forms = F.array(*(F.struct(v.alias("value"), F.lit(b).alias("before"), F.lit(a).alias("after"),
                               F.lit(s).alias("is_secret")) for v, b, a, s in kinds))
    in_test = F.pmod(F.xxhash64("id", F.lit("path")), F.lit(8)) == 0
    return (spark.range(rows).select("id", F.element_at(forms, kind).alias("f"), in_test.alias("t"))
            .select("f.value", "f.before", "f.after", F.when(F.col("t"), "tests/fixtures/a").otherwise("src/a").alias("path"),
                    (F.col("f.is_secret") & ~F.col("t")).alias("is_secret")))


def train_forest(findings: DataFrame, trees: int = 30, depth: int = 6, seed: int = 42) -> RandomForestClassificationModel:
    """A forest over the features of labelled ``findings`` (``value``, ``before``, ``after``, ``path``, ``is_secret``)."""
    made = finding_features(*(F.col(c) for c in ("value", "before", "after", "path")))
    rows = findings.select(*(c.alias(n) for n, c in made.items()), F.col("is_secret").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=list(made), outputCol="features").transform(rows).select("features", "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def forest_votes(model: RandomForestClassificationModel, features: list[Column]) -> Column:
    """Share of the model's trees that vote for class 1, as a SQL expression."""
    votes = [_tree(iter(tree.toDebugString.splitlines()[1:]), features) for tree in model.trees]
    return sum(votes[1:], votes[0]) / F.lit(float(len(votes)))


def _tree(lines, features: list[Column]) -> Column:
    """The expression of the subtree that the printed ``lines`` begin with."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    index, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, features)
    next(lines)  # the matching Else
    return F.when(features[int(index)] <= float(bound), low).otherwise(_tree(lines, features))


def _starts(value: Column, body: Column) -> Column:
    """Positions, from 1, of all places of ``value`` in ``body``."""
    literal = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    gaps = F.transform(F.split(body, literal, -1), F.length)
    none = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(gaps, none, lambda a, gap: F.struct(
        (a["next"] + gap + F.length(value)).alias("next"), F.array_append(a["starts"], a["next"] + gap).alias("starts")),
        lambda a: F.slice(a["starts"], 1, F.size(a["starts"]) - 1))  # no value follows the last gap


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel, text: str = "text", path: str | None = None,
                 least_votes: float = 0.5) -> DataFrame:
    """``docs`` with ``n_candidates`` and ``secrets``: an array of ``value``,
    ``start`` (position, from 1) and ``votes``.

    Every place of a value is a candidate, judged with its own neighbours.  If
    one of them is judged a secret, all places of the value are returned, each
    with its own votes.  Places inside a longer word are returned too but say
    nothing about the value.  ``path`` is a column of file paths, not of source names.  NULL and empty texts have no candidates.  Repeated
    rows get equal results.  Input columns named like a result column are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    place = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    found = F.array_union(F.regexp_extract_all(body, F.lit(LONG_KEY), F.lit(0)),
                          F.regexp_extract_all(body, F.lit(ASSIGNED), F.lit(1)))
    found = F.array_union(found, F.regexp_extract_all(body, F.lit(PREFIXED), F.lit(0)))
    # Four bytes per character: neighbours are cut out without walking through the text.
    wide = F.when(F.size("_found") > 0, F.encode(body, "UTF-32"))

    def near(start: Column, end: Column) -> Column:
        return F.decode(F.substring(F.col("_wide"), 4 * start - 3, 4 * (end - start)), "UTF-32")

    def described(value: Column, at: Column) -> Column:
        before = near(F.greatest(at - NEAR, F.lit(1)), at)
        after = near(at + F.length(value), at + F.length(value) + NEAR)
        inside = (F.concat(F.right(before, F.lit(1)), F.left(value, F.lit(1))).rlike("^[A-Za-z0-9]{2}$")
                  | F.concat(F.right(value, F.lit(1)), F.left(after, F.lit(1))).rlike("^[A-Za-z0-9]{2}$"))
        made = finding_features(value, before, after, place)
        return F.struct(value.alias("value"), at.alias("start"), inside.alias("inside"), *(c.alias(n) for n, c in made.items()))

    names = list(finding_features(*[F.lit("")] * 4))

    def judged(x: Column) -> Column:
        return F.struct(x["value"].alias("value"), x["start"].alias("start"), x["inside"].alias("inside"),
                        forest_votes(model, [x[n] for n in names]).alias("votes"))

    places = F.transform("_found", lambda value: F.transform(
        F.transform(_starts(value, body), lambda at: described(value, at)), judged))
    secret = F.filter("_places", lambda p: F.exists(p, lambda s: ~s["inside"] & (s["votes"] >= least_votes)))
    return (docs.withColumn("_found", found).withColumn("_wide", wide)
            .withColumn("_places", F.when(F.size("_found") > 0, places))
            .withColumn("n_candidates", F.coalesce(F.size(F.flatten("_places")), F.lit(0)))
            .withColumn("secrets", F.coalesce(F.transform(F.flatten(secret), lambda s: s.dropFields("inside")),
                                              F.array().cast("array<struct<value:string,start:int,votes:double>>")))
            .drop("_found", "_wide", "_places"))


def redacted(text: str = "text", secrets: str = "secrets") -> Column:
    """The text with every found secret replaced by ``REDACTED``, longer ones first."""
    longest = F.array_sort(F.array_distinct(F.transform(
        secrets, lambda s: F.struct((-F.length(s["value"])).alias("n"), s["value"].alias("v")))))
    return F.when(F.size(secrets) > 0, F.aggregate(longest, F.col(text), lambda t, s: F.replace(t, s["v"], F.lit(REDACTED)))
                  ).otherwise(F.col(text))
