"""Find credentials in whole texts: a wide pattern, then a random forest against false alarms.

The pattern takes every long run of the characters keys are made of, which also hits
long words, paths and numbers, and whatever is assigned to a name of a credential or
stands as the password in an address.  The forest judges each candidate by its length, the
changes between kinds of characters, how much of it common word parts cover, whether
it stands in a path or address, and the words around it.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.rows import with_results
from shopstream.sinks.tables import stage

#: Characters kept from before and after a candidate.
CONTEXT = 40
#: Names that announce a credential.
NAMES = r"(?i)(passw|secret|token|api.?key|access.?key|auth|credential|private)"
#: A value after such a name and ``=`` or ``:``, in quotes or up to white space; the first lookbehind is the cheap one.
ASSIGNED = (r"(?<=[\s=:\"'])(?<=[=:]\s{0,3}[\"']?)(?<=" + NAMES.replace("(?i)(", "(?i:") + r"\w{0,20}[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
            r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"']*[^\s\"'.,;:)\]}])")
#: The password of ``user:password@host``.
IN_ADDRESS = r"(?<=[\w.%+-]:)(?<!mailto:)[^\s/@]+(?=@\w)"
CANDIDATE = f"{ASSIGNED}|{IN_ADDRESS}|[A-Za-z0-9+/_-]{{16,}}"
#: Credentials that their form gives away: prefixes of cloud, code host, chat and payment keys, and signed tokens.
KNOWN_FORMS = r"^(AKIA[0-9A-Z]{16}$|gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-|sk_live_|AIza[A-Za-z0-9_-]{30,}|eyJ[A-Za-z0-9_-]{10,})"
#: Parts of common words in English, French, German and Spanish.
WORD_PARTS = ("ing|tion|ent|the|and|her|ment|que|eur|les|our|ein|sch|ung|lich|keit|der|gen|ver|cion|ado|los|ara|con|est|"
              "ter|com|pro|per|ion|ate|ted|ers|all|ver|str|res|ant|end|ich")
FEATURES = ["size", "changes", "letter_changes", "digit_share", "upper_share", "word_share", "in_path", "named",
            "assigned", "quoted", "marks", "in_address", "known_form"]


def _share(of: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(of, pattern, "")) / F.length(of)


def find_candidates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of every text with its place and surroundings.

    Returns ``key``, ``text_hash`` (tells rows with one key apart), ``start`` (character),
    ``value``, ``before`` and ``after``.  A null text has none.
    """
    found = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = found.where(F.col("text").rlike(CANDIDATE)).select(
        "key", "text_hash", F.split("text", CANDIDATE, -1).alias("between"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    # Running length of all that stands before each candidate.
    steps = F.transform("values", lambda v, i: F.struct(
        F.length(F.get("between", i)).alias("gap"), F.length(v).alias("size")))
    starts = F.aggregate(steps, F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
                         lambda s, x: F.struct((s["end"] + x["gap"] + x["size"]).alias("end"),
                                               F.array_append(s["starts"], s["end"] + x["gap"]).alias("starts")))
    return (found.withColumn("starts", starts["starts"])
            .select("key", "text_hash", "between", "starts", F.posexplode("values").alias("at", "value"))
            .select("key", "text_hash", F.get("starts", "at").alias("start"), "value",
                    F.right(F.get("between", "at"), F.lit(CONTEXT)).alias("before"),
                    F.left(F.get("between", F.col("at") + 1), F.lit(CONTEXT)).alias("after")))


def with_features(candidates: DataFrame) -> DataFrame:
    """Numeric features of candidates, as columns named in ``FEATURES``."""
    value, before = F.col("value"), F.col("before")
    kinds = reduce(lambda v, x: F.regexp_replace(v, *x), [("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "1")], value)
    letters = F.regexp_replace(value, "[^A-Za-z]", "")
    number = {
        "size": F.length(value), "changes": F.length(kinds) / F.length(value),
        "letter_changes": (F.length(letters) - F.length(F.regexp_replace(letters, "(?<=[a-z])[A-Z]", ""))) / F.length(value),
        "digit_share": _share(value, "[0-9]"), "upper_share": _share(value, "[A-Z]"),
        "word_share": _share(F.lower(value), WORD_PARTS),
        "in_path": value.rlike("/.*/") | before.rlike(r"(://[^ ]*|[/\\.@])$"),
        "named": F.concat(before, F.lit(" "), "after").rlike(NAMES),
        "assigned": before.rlike(NAMES + r"\w*[\"']?\s*[=:]\s*[\"']?$"), "quoted": before.rlike("[\"']$"),
        "marks": _share(value, "[^A-Za-z0-9 ]"), "in_address": before.rlike(":$") & F.col("after").rlike("^@"),
        "known_form": value.rlike(KNOWN_FORMS)}
    return candidates.withColumns({name: c.cast("double") for name, c in number.items()})


def made_up_findings(each: int = 150) -> list[tuple[str, str, str, float]]:
    """Invented findings to learn from where no reviewed ones exist: value, before, after, label.

    Credentials are random keys and passwords, assigned to a name, in an address or of a
    known form.  The others are words, numbers, paths and names of things, in running
    text or after the same names.
    """
    rng = random.Random(42)
    run = lambda signs, low, high: "".join(rng.choice(signs) for _ in range(rng.randint(low, high)))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    letters = lower + lower.upper()
    word = lambda: "".join(rng.choice(WORD_PARTS.split("|")) for _ in range(rng.randint(1, 4)))
    prose = lambda: " ".join(word() for _ in range(6))
    found = []
    for _ in range(each):
        name = rng.choice(["password", "passwd", "secret", "secret_key", "token", "api_key", "access_key", "auth_token"])
        quote = rng.choice(["", "", "'", '"'])
        given = f"{prose()} {name}{rng.choice([' = ', '=', ': ', ':'])}{quote}"
        password = run(letters, 2, 8) + run(digits, 1, 4) + run("!$%#&*?.-_", 0, 2) + run(letters + digits, 1, 5)
        for value in (run("0123456789abcdef", 16, 64), run(letters + digits + "+/", 20, 64), password):
            found.append((value, given, f"{quote} {prose()}", 1.0))
        found.append((rng.choice([password, word() + run(digits, 0, 3)]), f"{prose()} {word()}://{word()}:", f"@{word()}.com/{word()}", 1.0))
        found.append((rng.choice(["AKIA" + run(lower.upper() + digits, 16, 16), "ghp_" + run(letters + digits, 36, 36),
                                  "sk_live_" + run(letters + digits, 24, 24)]), prose() + " ", " " + prose(), 1.0))
        long = "".join(word() for _ in range(4))
        for value in (long, long.capitalize(), long.upper(), run(digits, 16, 24), "/".join(["", word(), word(), word(), word()]),
                      "-".join(word() for _ in range(4)), "_".join(word() for _ in range(4)), "-" * rng.randint(16, 60)):
            found.append((value, prose() + " ", " " + prose(), 0.0))
        for value in (word(), word().capitalize(), run(digits, 1, 3)):
            found.append((value, f"{prose()} {name}: ", " " + prose(), 0.0))
    return [(v, b[-CONTEXT:], a[:CONTEXT], y) for v, b, a, y in found]


def scan_credentials(documents: DataFrame, findings: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                     most: int = 20_000, trees: int = 20) -> DataFrame:
    """Credentials in every whole text, with the forest's ``score`` (over 0.5).

    ``findings`` are reviewed ones: ``value``, ``before``, ``after`` and ``label`` (0 or 1);
    without them, or if they have one label only, the forest also learns from
    ``made_up_findings``, so that a verdict never depends on other documents.
    It is fitted on at most about ``most`` of each label.  Returns ``key``, ``text_hash``, ``start``, ``value`` and
    ``score``; repeated rows have their findings each, texts without any have no row.
    """
    candidates = stage(with_features(find_candidates(documents, key, text)), "credential-candidates")
    invented = with_features(documents.sparkSession.createDataFrame(
        made_up_findings(), "value string, before string, after string, label double")).select("value", "before", "label", *FEATURES)
    count = lambda rows: {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    known = invented if findings is None else with_features(findings).select(
        "value", "before", F.col("label").cast("double").alias("label"), *FEATURES)
    counts = count(known)
    if len(counts) < 2:
        known = known.union(invented)
        counts = count(known)
    chance = reduce(lambda rest, x: F.when(F.col("label") == x[0], min(1.0, most / x[1])).otherwise(rest),
                    counts.items(), F.lit(1.0))
    sample = stage(known.where(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)) < chance * (1 << 20))
                   .select("label", *FEATURES).coalesce(1).sortWithinPartitions("label", *FEATURES), "credential-sample")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=6, seed=42).fit(vectors.transform(sample))
    judged = forest.transform(vectors.transform(candidates)).withColumn("score", vector_to_array("probability")[1])
    return judged.where("score > 0.5").select("key", "text_hash", "start", "value", "score")


def mask_credentials(documents: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text",
                     mask: str = "[credential]") -> DataFrame:
    """``documents`` with every finding replaced at its place in the text; other rows stay as they are."""
    values = found.groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", F.length("value").alias("size"))), asc=False).alias("_values"))
    # From the last one to the first, so that places before it stay right.
    masked = F.aggregate("_values", F.col(text), lambda t, v: F.concat(
        F.left(t, v["start"]), F.lit(mask), F.substring(t, v["start"] + v["size"] + 1, F.length(t))))
    joined = documents.join(values, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left")
    return joined.select(*[F.when(F.col("_values").isNull(), F.col(text)).otherwise(masked).alias(c) if c == text
                           else F.col(f"`{c}`") for c in documents.columns])
