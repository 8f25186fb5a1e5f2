"""Secrets in text: candidate strings judged by a random forest.

Candidates are long runs of key characters, values given to a credential word
and passwords in web addresses. A forest looks at their length, how often letters, capitals and digits take turns, how much of
them is made of dictionary words, the path and the neighbouring words. It is
trained on labelled findings and removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.llm.rows import stored, text_key

SPACE = r"[\x20\x09-\x0D]+"
CANDIDATE = r"([A-Za-z0-9+/_\-]{16,}={0,2})"
# Signs listed one by one: Java looks them up in one table, which is faster than comparing with several ranges.
_KEY_SIGNS, _BLANKS = string.ascii_letters + string.digits + r"+/_\-", r"\x20\x09\x0A\x0B\x0C\x0D"
# Whether a text holds a candidate run, told by reading each sign once from the start.
HAS_LONG_RUN = rf"^(?:[{_KEY_SIGNS}]{{0,15}}+[^{_KEY_SIGNS}]++)*+[{_KEY_SIGNS}]{{16}}"
CREDENTIAL = r"token|secret|passw|pwd|api[_-]?key|(?<![A-Za-z])key\b|[_-]key\b|auth(?!or(?!i[sz]))|bearer|credential|private"
ADDRESS_USER = r"://[^\s:/@]*:"
CREDENTIAL_WORD = rf"(?i){CREDENTIAL}|{ADDRESS_USER}(?:\s|$)"
# A value in quotes, or else up to white space, the next setting or closing signs.
_VALUE = r"""(?:(")((?:[^"\\\n]|\\.)++)(")|(')((?:[^'\\\n]|\\.)++)(')|(["'`]?)((?:(?![;&,][\w .-]{0,40}[=:]|["'`;,)\]}]*(?:\s|$))\S)++))"""
# The signs that a credential word can begin with spare most places the search for each word.
ASSIGNED = rf"""(?i)(?=[tspakbc_\-])((?:{CREDENTIAL})[\w.-]*+["'`\]]{{0,2}}[ \t]*+(?::=|=>|={{1,3}}|:(?!//))[ \t]*+(?:(?:bearer|basic)[ \t]+)?)(?!["'`]?\w+://){_VALUE}"""
IN_ADDRESS = rf"({ADDRESS_USER})([^\s/]+)(?=@)"
# Noncharacters, which no text holds, stand around a value so that it stays one word.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
_MARKED = f"{OPEN}[^{CLOSE}]*+{CLOSE}"
# Words and blanks without a marked value or a run of 16 key characters.
_PLAIN_WORDS = rf"(?:(?:[{_KEY_SIGNS}]{{1,15}}+(?![{_KEY_SIGNS}])|[^{_KEY_SIGNS}{_BLANKS}{OPEN}])++(?![^{_BLANKS}{OPEN}])|[{_BLANKS}]++)++"
# A value that refers to a secret kept elsewhere, or none at all.
REFERENCE = r"(?i)^[$%]?[{(<\[].*[})>\]]?$|^\$\w+$|^[\w.]+[(\[].*$|^(?:none|null|nil|true|false|undefined)$"
IDENTIFIER_WORD = r"(?i)sha\d*|md5|checksum|digest|commit|revision|uuid|guid|etag|integrity|hash|build|serial|\bid\b"
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|your[_-]|placeholder|xxxx|0{6}|1234567|abcdef"
TEST_PATH = r"(?i)(?:^|[/_.-])(?:tests?|examples?|samples?|docs?|fixtures?|mocks?)(?=$|[/_.-])"
FEATURES = ["length", "turns", "digits", "variety", "dictionary", "hex", "credential", "identifier", "placeholder", "test_path", "reference", "signs", "lower"]
# A dictionary word is plain lower-case letters and stands in several texts.
DICTIONARY_WORD = r"^[a-z]{4,12}$"
DICTIONARY_TEXTS = 3
EXAMPLES = 9000
MIN_CHANCE = 0.5


def suspect(text: Column) -> Column:
    """Whether a text can hold a candidate; the plain searches for signs spare most texts the slower patterns."""
    given = (text.contains("=") | text.contains(":")) & text.rlike(ASSIGNED)
    return F.coalesce(text.rlike(HAS_LONG_RUN) | given | text.contains("://") & text.rlike(IN_ADDRESS), F.lit(False))


def near_candidates(marked: Column) -> Column:
    """A marked text without the words that stand too far from every candidate to be shown beside it.

    Of the words between two candidates the first two and the last three stay.
    """
    pieces = F.regexp_extract_all(marked, F.lit(f"{_MARKED}|{_PLAIN_WORDS}|[^{_BLANKS}{OPEN}]++"), F.lit(0))
    first = lambda part, n: F.regexp_extract(part, rf"^(?:[{_BLANKS}]*+[^{_BLANKS}]++){{0,{n}}}+", 0)

    def ends(piece: Column) -> Column:
        rest = F.substr(piece, F.length(first(piece, 2)) + 1)
        return F.concat(first(piece, 2), F.lit(" "), F.reverse(first(F.reverse(rest), 3)))

    return F.array_join(F.transform(pieces, lambda piece: F.when(piece.startswith(OPEN), piece).otherwise(ends(piece))), "")


def marked_words(text: Column) -> Column:
    """The words at and near the candidates of a text; a value given to a credential word is one word between ``OPEN`` and ``CLOSE``, blanks included."""
    replaced = F.regexp_replace(text, F.lit(f"{ASSIGNED}|{IN_ADDRESS}"), F.lit(f"$1$10 {OPEN}$3$6$9$11{CLOSE} "))
    marked = F.when(text.contains("=") | text.contains(":"), replaced).otherwise(text)
    return F.regexp_extract_all(near_candidates(marked), F.lit(rf"({_MARKED}|[^\x20\x09-\x0D{OPEN}]++)"))


def candidates(text: Column) -> Column:
    """Each candidate of a text's marked words with the three words ``before`` it and the two ``after`` it; a word's own rest counts as before."""
    return F.expr(f"""
        flatten(transform(
            filter(transform({text}, (w, i) -> struct(w, i)), x -> startswith(x.w, '{OPEN}') or length(x.w) >= 16 and x.w rlike r'{CANDIDATE}'),
            x -> transform(if(startswith(x.w, '{OPEN}'), array(translate(x.w, '{OPEN}{CLOSE}', '')), filter(regexp_extract_all(x.w, r'{CANDIDATE}', 1), c -> c rlike '[A-Za-z]')),
                 c -> struct(c as secret,
                             concat_ws(' ', slice({text}, greatest(x.i - 2, 1), least(x.i, 3)), if(startswith(x.w, '{OPEN}'), '', substring_index(x.w, c, 1))) as before,
                             translate(array_join(slice({text}, x.i + 2, 2), ' '), '{OPEN}{CLOSE}', '') as after))))""")


def found_candidates(docs: DataFrame, text: Column, path: Column) -> DataFrame:
    """The distinct candidates of all texts with the ``key`` of their text and its ``path``."""
    worded = docs.filter(suspect(text)).select(text_key(text).alias("key"), path.alias("path"), marked_words(text).alias("words"))
    # Exploded as they are found: of a named column Spark would also ask, by a second search, whether it is empty.
    return worded.select("key", "path", F.explode(candidates("words")).alias("found")).select("key", "path", "found.*").distinct()


def dictionary(docs: DataFrame, text_col: str, wanted: DataFrame, min_texts: int = DICTIONARY_TEXTS) -> DataFrame:
    """Those ``wanted`` words that stand in at least ``min_texts`` of all texts."""
    words = F.array_distinct(F.split(F.col(text_col), SPACE))
    spread = docs.select(F.explode(words).alias("word")).filter(F.length("word").between(4, 12) & F.col("word").rlike(DICTIONARY_WORD)).groupBy("word").count()
    return spread.filter(F.col("count") >= min_texts).join(wanted, "word", "left_semi").select("word")


def _with_features(findings: DataFrame) -> DataFrame:
    """``findings``: ``secret``, ``before``, ``after``, ``path`` and ``known`` (letters that belong to dictionary words)."""
    secret, size = F.col("secret"), F.length("secret")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    near = F.concat_ws(" ", "before", "after")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return findings.select(
        "*", size.cast("double").alias("length"), (F.length(kinds) / size).alias("turns"), (F.length(F.regexp_replace(secret, "[^0-9]", "")) / size).alias("digits"),
        (F.size(F.array_distinct(F.split(secret, ""))) / F.least(size, F.lit(40))).alias("variety"), (F.col("known") / size).alias("dictionary"),
        flag(secret.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")).alias("hex"), flag(F.col("before").rlike(CREDENTIAL_WORD)).alias("credential"), flag(near.rlike(IDENTIFIER_WORD)).alias("identifier"),
        flag(F.concat_ws(" ", near, secret).rlike(PLACEHOLDER)).alias("placeholder"), flag(F.col("path").rlike(TEST_PATH)).alias("test_path"),
        flag(secret.rlike(REFERENCE)).alias("reference"), (F.length(F.regexp_replace(secret, "[A-Za-z0-9]", "")) / size).alias("signs"), flag(secret.rlike("^[A-Z]?[a-z]+$")).alias("lower"))


def example_findings(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Labelled findings to start with: generated keys, hashes, ids, placeholders and names in their usual surroundings.

    None of them is a real credential. Replace or extend them by a team's own
    reviewed findings with the same columns and ``is_secret`` (0 or 1).
    """
    hexed, coded = "sha2(cast(id as string), 256)", "regexp_replace(base64(unhex(sha2(concat('k', id), 512))), '[+/=]', 'Z')"
    letters = f"translate({hexed}, '0123456789', 'ghiklmnoprs')"
    pick = lambda *values: f"element_at(array({', '.join(repr(v) for v in values)}), 1 + cast(pmod(xxhash64(id, 5), {len(values)}) as int))"
    credential = pick('token = "', "api_key:", "secret=", "Authorization: Bearer ", "password: ", "auth token ", "private key ", 'TOKEN = "')
    given = pick("password =", "passwd:", "db_password=", "secret:", "token =", "api_key =", "pwd=", "postgres://user:")
    identifier = pick("sha256:", "commit ", "md5 checksum ", "build id ", "uuid ", "etag: ", "revision ", "integrity ")
    plain = pick("see", "the file", "from", "called", "of the", "and")
    cases = [
        (f"substr({hexed}, 1, 32 + 8 * (id div 8 % 5))", credential, "0", 1),
        (f"substr({coded}, 1, 20 + id % 40)", credential, "0", 1),
        (f"concat('{'AK'}{'IA'}', upper(substr({hexed}, 1, 16)))", plain, "0", 1),
        (f"substr({hexed}, 1, 32 + 8 * (id div 8 % 5))", identifier, "0", 0),
        (f"concat_ws('-', substr({hexed}, 1, 8), substr({hexed}, 9, 4), substr({hexed}, 13, 4), substr({hexed}, 17, 12))", identifier, "0", 0),
        (f"concat('your-', {pick('token', 'secret', 'password', 'example')}, '-here-', id % 100)", credential, "12", 0),
        (f"concat({pick('quarterly', 'customer', 'partner', 'commission')}, '_report_', {pick('final', 'draft', 'summary')}, '_', 2000 + id % 30)", plain, "20", 0),
        (f"concat(repeat(cast(id % 10 as string), 12), {pick('abcdef', 'xxxx', 'test')})", credential, "0", 0),
        # Passwords, keys broken up by signs and long keys without a digit.
        (f"concat(initcap(substr({letters}, 1, 2 + id % 4)), id % 97, {pick('!', '$', '@', '.', '#', '%')}, substr({letters}, 9, 1 + id div 7 % 5))", given, "0", 1),
        (f"concat(substr({letters}, 1, 3 + id % 5), id % 977)", given, "0", 1),
        (f"concat_ws({pick('.', '$', '!', '@')}, substr({coded}, 1, 6 + id % 9), substr({coded}, 20, 5 + id % 7), substr({coded}, 40, 8))", given, "0", 1),
        (f"substr(translate({coded}, '0123456789', 'qWxRtYpLsD'), 1, 18 + id % 30)", given, "0", 1),
        # Plain words, numbers and references after a credential word, long words and paths anywhere.
        (f"{pick('required', 'optional', 'the', 'is', 'value', 'string', 'Optional', 'a', 'missing', 'invalid')}", given, "0", 0),
        ("cast(pmod(xxhash64(id), 5000) as string)", given, "0", 0),
        (f"concat({pick('os.environ[', 'getenv(', '${', 'config.get(', '<')}, substr({letters}, 1, 6), {pick(']', ')', '}', '>')})", given, "0", 0),
        (f"substr({letters}, 1, 16 + id % 14)", plain, "0", 0),
        (f"concat_ws({pick('/', '_', '-')}, substr({letters}, 1, 5 + id % 4), substr({letters}, 10, 7), substr({letters}, 20, 6))", plain, "0", 0),
        (f"concat(initcap(substr({letters}, 1, 7)), initcap(substr({letters}, 9, 6)), initcap(substr({letters}, 17, 7)))", plain, "0", 0),
    ]
    made = F.lit(None)
    for k, (secret, before, known, label) in enumerate(cases):
        row = F.expr(f"struct({secret} as secret, {before} as before, {known} as known, {label} as is_secret)")
        made = row if k == 0 else F.when(F.col("id") % len(cases) == k, row).otherwise(made)
    path = F.expr("if(id % 11 = 0, 'docs/example.md', 'src/settings.py')")
    return spark.range(rows).select(made.alias("made"), path.alias("path")).select(
        F.col("made.secret").alias("secret"), F.col("made.before").alias("before"), F.lit("").alias("after"), "path", F.col("made.known").cast("long").alias("known"), F.col("made.is_secret").cast("double").alias("is_secret"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """A random forest on labelled findings (``secret``, ``before``, ``after``, ``path``, ``known``, ``is_secret``)."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(findings)).select("features", "is_secret")
    return RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=11).fit(data)


def scan_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", findings: DataFrame | None = None, min_chance: float = MIN_CHANCE) -> DataFrame:
    """All candidates of all texts: ``key`` of the text, ``secret``, ``before``, ``after``, ``path``, ``chance`` and ``is_secret``.

    A candidate that recurs in the same text and surroundings is one row, and
    so are equal texts under the same path. Null and empty texts have none; a
    null path is no sign of a test. ``findings`` are labelled examples; by
    default generated ones.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    found = stored(found_candidates(docs, F.col(text_col), path))

    # Letter runs of the candidates, looked up in a dictionary that the texts themselves give.
    runs = stored(found.select("secret").distinct().select("secret", F.explode(F.regexp_extract_all(F.lower("secret"), F.lit("([a-z]{4,})"))).alias("word")))
    words = dictionary(docs, text_col, runs.select("word").distinct())
    known = runs.join(words, "word").groupBy("secret").agg(F.sum(F.length("word")).alias("known"))
    model = train_forest(example_findings(docs.sparkSession) if findings is None else findings)
    judged = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(found.join(known, "secret", "left").fillna(0, ["known"])))
    chance = vector_to_array("probability")[1]
    return model.transform(judged).select("key", "path", "secret", "before", "after", chance.alias("chance"), (chance >= min_chance).alias("is_secret"))


def without_secrets(text: Column, secrets: Column, mark: str) -> Column:
    """``text`` with ``mark`` in the place of each of its ``secrets``.

    The text is cut at the same places as in the search: values given to a
    credential word, runs of key characters and what lies between. Only a whole
    piece that is a secret goes, so neither part of a secret nor of another word is touched.
    """
    marked = F.regexp_replace(text, F.lit(f"{ASSIGNED}|{IN_ADDRESS}"), F.lit(f"$1$10$2$5$8{OPEN}$3$6$9$11{CLOSE}$4$7"))
    pieces = F.regexp_extract_all(marked, F.lit(rf"({OPEN}[^{CLOSE}]*+{CLOSE}|[A-Za-z0-9+/_\-]++={{0,2}}|[^{OPEN}A-Za-z0-9+/_\-]++)"))
    plain = lambda piece: F.translate(piece, OPEN + CLOSE, "")
    return F.array_join(F.transform(pieces, lambda piece: F.when(F.array_contains(secrets, plain(piece)), F.lit(mark)).otherwise(plain(piece))), "")


def redact_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", mark: str = "[removed]", **scan) -> DataFrame:
    """Replace every secret in the texts by ``mark``; all rows and other columns stay as they are."""
    secrets = (scan_secrets(docs, text_col, path_col, **scan).filter("is_secret").select("key", "secret").distinct()
               .groupBy("key").agg(F.collect_set("secret").alias("__secrets")).withColumnRenamed("key", "__key"))
    suspected = suspect(F.col(text_col))
    # Only texts with a candidate meet the findings; the others pass without a shuffle.
    clean = docs.filter(~suspected)
    joined = docs.filter(suspected).withColumn("__key", text_key(F.col(text_col))).join(secrets, "__key", "left")
    cut = F.when(F.col("__secrets").isNull(), F.col(text_col)).otherwise(without_secrets(F.col(text_col), F.col("__secrets"), mark))
    return clean.unionByName(joined.withColumn(text_col, cut).select(*docs.columns))
