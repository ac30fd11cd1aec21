"""Find credentials in text: candidates by pattern, false positives removed by a random forest.

Candidates are long runs of key-like characters with a digit, whatever is
assigned to a credential word, of any length and with any signs, and passwords
within addresses.  The forest judges them by their length, by how its characters change between kinds, by how
much of it everyday words cover, by whether it stands in a path and by the
words beside it.  It is trained from labelled findings and then written out as
one SQL expression, so scanning needs no join and no row leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.durable import durable

#: Names that credentials are kept under.
CREDENTIAL_NAME = r"(?:passw(?:or)?d|passwd|passphrase|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential)"
#: What follows the colon of user:password@host in an address.
ADDRESS_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]{3,}(?=@)"
#: A value after a credential word and a colon or an equals sign; the short look back spares the long one.
ASSIGNED = (r"(?<=[:=]\s{0,2}[\"']?)(?<![^\s\"':=])(?<=(?i:" + CREDENTIAL_NAME + r")\w{0,12}[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
            r"[^\s\"'<>,;:=][^\s\"'<>,;]{5,}")
KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,999}[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
CANDIDATE = f"{ADDRESS_PASSWORD}|{ASSIGNED}|{KEY_RUN}"
REPLACEMENT = "[secret removed]"
#: Words that names, paths and identifiers are made of and random keys are not.
EVERYDAY = ("about", "access", "account", "article", "backup", "build", "cache", "client", "config", "content", "data",
            "date", "default", "design", "document", "download", "error", "event", "example", "export", "file", "final",
            "group", "home", "image", "index", "info", "item", "language", "level", "list", "local", "login", "main",
            "message", "model", "name", "news", "number", "order", "page", "photo", "post", "product", "public", "query",
            "report", "request", "resource", "sample", "server", "service", "session", "status", "summary", "system",
            "table", "test", "time", "type", "update", "user", "version", "video", "view", "week", "work", "year")
#: Above every feature.
LARGE = 1e300
SECRET_WORDS = r"(?i)(?:token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential)"
HARMLESS_WORDS = r"(?i)(?:commit|revision|sha-?\d*|md5|checksum|digest|etag|uuid|order|card|account|isbn|phone|id)\W{0,4}$"


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


#: Each feature of a finding ``f`` with the fields value, before and after.
FEATURES = {
    "length": "length(f.value)",
    "changes": r"length(regexp_replace(regexp_replace(f.value, '[a-z]+|[A-Z]+|[0-9]+', '.'), '[^.]', ''))"
               " / length(f.value)",
    "digits": "length(regexp_replace(f.value, '[^0-9]', '')) / length(f.value)",
    "vowels": "length(regexp_replace(f.value, '(?i)[^aeiou]', '')) / length(f.value)",
    "covered": f"1 - length(regexp_replace(f.value, '(?i){'|'.join(EVERYDAY)}', '')) / length(f.value)",
    "path": r"length(regexp_replace(f.value, '[^/_-]', '')) / length(f.value)"
            r" + int(f.before rlike '[./:?&][^ ]*$') + int(f.after rlike '^[./?][A-Za-z]')",
    "secret_word": f"int(f.before rlike {_text(SECRET_WORDS)})",
    "harmless_word": f"int(f.before rlike {_text(HARMLESS_WORDS)})",
    # Beginnings that issuers give their keys, so that these can be found anywhere.
    "issued": "int(f.value rlike '^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|sk_live_|npm_)[A-Za-z0-9_-]{12,}$')",
    "address": "int(f.before rlike '://[^ /@]*:$' and f.after like '@%')",
    "assigned": r"""int(f.before rlike '[=:]\\s*["\\\']?$' and not f.before rlike '://[^ /]*$')""",
}


def starter_findings(spark: SparkSession, rows: int = 20_000) -> DataFrame:
    """``value, before, after, secret``: made-up labelled findings to train on until a team has its own.

    Half are random keys as settings, code and headers assign them; half are
    harmless look-alikes such as commit ids, checksums, card numbers, paths and
    file names.
    """
    sha = "sha2(concat('finding', id), 256)"
    mixed = f"substr(translate(base64(unhex({sha})), '+/=', 'xYz'), 1, 20 + id div 16 % 21)"
    hexed = f"substr({sha}, 1, element_at(array(32, 40, 64), int(id div 16 % 3) + 1))"
    word = "element_at(array({}), int(id div {} % {}) + 1)"
    words = ", ".join(f"'{w}'" for w in EVERYDAY)
    name = "concat_ws('{}', " + ", ".join(word.format(words, 7 ** n, len(EVERYDAY)) for n in range(1, 4)) + ", id % 997)"
    number = f"substr(translate({sha}, 'abcdef', '123456'), 1, 16)"
    kinds = [  # value, text before, text after, secret
        (hexed, "the token = \"", "\" and", 1), (mixed, "api_key: ", "\n", 1),
        (mixed, "password=", " ", 1), (hexed, "client_secret = '", "'", 1),
        (mixed, "Authorization: Bearer ", "\n", 1), (f"upper({hexed})", "SECRET_KEY=", "\n", 1),
        (mixed, "export AWS_SECRET_ACCESS_KEY=", "\n", 1), (hexed, "\"auth_token\": \"", "\",", 1),
        (hexed, "fixed in commit ", " by", 0), (hexed, "sha256: ", "\n", 0),
        (number, "paid by card ", " on", 0), (number, "and then ", " of the", 0),
        (name.format("-"), "https://www.example.com/", ".html", 0), (name.format("_"), "see the file ", ".txt", 0),
        (name.format("/"), "stored in ", " since", 0),
        (f"concat_ws('-', substr({sha}, 1, 8), substr({sha}, 9, 4), substr({sha}, 13, 4), substr({sha}, 17, 12))",
         "the uuid ", " is", 0),
        (mixed, "signing = \"", "\"", 1), (hexed, "dsn: '", "'", 1),
        (name.format("-"), "the auth token in ", " expires", 0), (name.format("_"), "password_field = \"", "\"", 0)]
    signed = f"concat(substr({mixed}, 1, 3), element_at(array('!', '$', '.', '%', '#'), int(id % 5) + 1), substr({mixed}, 4, 2 + id % 9))"
    letters = f"substr(translate({mixed}, '0123456789', 'ghkmpqrvwz'), 1, 8 + id div 16 % 24)"
    said = word.format(words, 5, len(EVERYDAY))
    syllables = ("ar", "ri", "ve", "be", "fo", "re", "lan", "ding", "to", "ma", "con", "ti", "us", "el")
    parts = ", ".join(f"'{x}'" for x in syllables)
    spoken = f"concat({word.format(parts, 3, len(syllables))}, {word.format(parts, 41, len(syllables))}, {word.format(parts, 577, len(syllables))})"
    kinds += [
        (spoken, "the secret: ", " it", 0), (spoken, "a token: ", " of", 0), (spoken, "your password: ", ", then", 0),
        (signed, "password = \"", "\"\n", 1), (signed, "db_password: ", "\n", 1), (letters, "api_key = '", "'", 1),
        (letters, "secret: ", " ", 1), (f"lower({letters})", "access_key = ", "\n", 1), (f"lower({letters})", "token=", " ", 1), (signed, "postgres://app:", "@db.example.com/main", 1),
        (letters, "https://user:", "@example.com", 1), (f"concat('AKIA', upper(substr({mixed}, 1, 16)))", "the key ", " is", 1),
        (f"concat('ghp_', {mixed})", "use ", " to log in", 1),
        (hexed, "built from ", " last", 0), (hexed, "and then ", ".", 0), (mixed, "a file named ", " in", 0),
        (f"concat(8000 + id % 999, '/', {name.format('/')})", "http://www.example.com:", " ", 0),
        (f"concat(8000 + id % 999, '/', {name.format('-')})", "https://example.com:", "?page", 0),
        (said, "password: ", "\n", 0), (f"concat({said}, '-', {said})", "token = ", " ", 0),
        (f"concat({said}, '.', {said}, '()')", "secret = ", "\n", 0), (f"concat({said}, 's.')", "the secret: ", " And", 0),
        (f"concat('$' || '{{', upper({said}), '_', upper({said}), '}}')", "password=", "\n", 0)]
    cases = [f"named_struct('value', {v}, 'before', {_text(b)}, 'after', {_text(a)}, 'secret', {s})"
             for v, b, a, s in kinds]
    picked = " ".join(f"when {i} then {case}" for i, case in enumerate(cases))
    return durable(spark.range(rows).select(F.expr(f"case id % {len(kinds)} {picked} end").alias("f"))).select("f.*")


def train_forest(findings: DataFrame, trees: int = 25, depth: int = 8) -> str:
    """A SQL expression over a finding's features ``x``: the share of trees that call it a secret.

    ``findings`` has ``value``, ``before``, ``after`` and the label ``secret``
    (0 or 1); rows with a NULL are left out.
    """
    rows = findings.select(F.struct("value", "before", "after").alias("f"), F.col("secret").cast("double")).where(
        "f.value is not null and f.before is not null and f.after is not null and secret is not null")
    features = durable(rows.select("secret", *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items())))
    model = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=7).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features))
    size = 2 ** (depth + 1) - 1
    tests, limits, votes = zip(*(node for tree in model.trees for node in _nodes(tree.toDebugString, size)))
    place = f"t * {size} + i"
    leaf = (f"aggregate(sequence(1, {depth}), 0, (i, level) -> 2 * i + 1 + "
            f"int(get(x, get({_numbers(tests, 'int')}, {place})) > get({_numbers(limits, 'double')}, {place})))")
    return (f"aggregate(sequence(0, {trees - 1}), 0D, (sum, t) -> "
            f"sum + get({_numbers(votes, 'double')}, t * {size} + {leaf})) / {trees}")


def _numbers(values: tuple, kind: str) -> str:
    return f"cast(split('{' '.join(map(str, values))}', ' ') as array<{kind}>)"


def _nodes(printed: str, size: int) -> list[tuple[int, float, float]]:
    """A printed tree as a full binary tree: (feature, limit, vote) of node i, whose children are 2i+1 and 2i+2."""
    nodes = [(0, LARGE, 0.0)] * size  # a leaf above the last level hands on to its left child
    lines = iter(printed.splitlines()[1:])

    def read(at: int) -> None:
        line = next(lines).strip()
        if line.startswith("Predict"):
            vote = float(line.split(":")[1])
            while at < size:
                nodes[at] = (0, LARGE, vote)
                at = 2 * at + 1
            return
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        nodes[at] = (int(feature), float(limit), 0.0)
        read(2 * at + 1)
        next(lines)  # Else
        read(2 * at + 2)

    read(0)
    return nodes


def scan(documents: DataFrame, forest: str, least: float = 0.5) -> DataFrame:
    """Add ``found`` (the secrets: value and score, in text order) and ``cleaned`` (the text without them).

    A NULL text has no secrets and stays NULL.  Every other column passes through,
    but for earlier ones called ``found`` or ``cleaned``, which are replaced.
    """
    pattern = F.lit(CANDIDATE)
    hit = F.col("text").rlike(CANDIDATE)
    features = ", ".join(f"double({e})" for e in FEATURES.values())
    return (documents
            .withColumn("_values", F.when(hit, F.regexp_extract_all("text", pattern, F.lit(0))))
            .withColumn("_gaps", F.when(F.col("_values").isNotNull(), F.split("text", CANDIDATE, -1)))
            .withColumn("_near", F.expr("transform(_values, (v, i) -> named_struct('value', v, "
                                        "'before', right(_gaps[i], 48), 'after', left(_gaps[i + 1], 16)))"))
            .withColumn("_seen", F.expr(f"transform(_near, f -> array({features}))"))
            .withColumn("_scores", F.expr(f"transform(_seen, x -> {forest})"))
            .withColumn("found", F.expr(
                f"coalesce(filter(transform(_values, (v, i) -> named_struct('value', v, 'score', _scores[i])), "
                f"s -> s.score >= {least}D), array())"))
            .withColumn("cleaned", F.when(F.size("found") == 0, F.col("text")).otherwise(F.expr(
                f"concat(array_join(transform(_values, (v, i) -> concat(_gaps[i], "
                f"if(_scores[i] >= {least}D, '{REPLACEMENT}', v))), ''), element_at(_gaps, -1))")))
            .drop("_values", "_gaps", "_near", "_seen", "_scores"))


def secrets(documents: DataFrame, forest: str, least: float = 0.5) -> DataFrame:
    """``doc_id, occurrence, n_chars, value_sha256, score`` of every secret, never the secret itself."""
    return (scan(documents.select("doc_id", "text"), forest, least)
            .select("doc_id", F.posexplode("found").alias("occurrence", "s"))
            .select("doc_id", "occurrence", F.length("s.value").alias("n_chars"),
                    F.sha2("s.value", 256).alias("value_sha256"), "s.score"))
