"""Labelled examples to bootstrap the secret scanner. All are synthetic, derived from row id hashes.

They cover the cases that regexes misclassify: secrets with no nearby keyword, and digests, names,
placeholders and plain words that are assigned to a credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common English words of six letters or more.
_WORDS = """
    account actually balance because between business careful certainly change client commitment
    communication community config consistency creative current customer default design different
    discipline education environment everything exercise experience family finally friendship
    gratitude handler health history honesty important information knowledge language learning
    listening manager material message moderation nothing number optional people planning practice
    preparation problem process provider quality question reading remember request research respect
    sensible service session settings simplicity something storage strength system teamwork
    thinking timing together training usually variety weather whether working writing
""".split()
_PASSWORD_NAMES = "password passwd pwd DB_PASSWORD adminPassword passphrase".split()
_KEY_NAMES = (
    "token secret api_key apiKey client_secret ACCESS_TOKEN SECRET_KEY auth key".split()
)
_ASSIGNMENT_TEMPLATES = [
    "%s=%s",
    "%s = %s",
    '%s = "%s"',
    "%s='%s'",
    "%s: %s",
    '"%s": "%s",',
]
_DIGEST_NAMES = "sha256 SHA-1 md5 checksum commit digest hash etag revision".split()
_PLACEHOLDERS = """
    YOUR_%s_HERE your-%s-key <%s> ${%s} {{%s}} example_%s dummy-%s changeme xxxxxxxxxxxx ********
    REPLACE_WITH_%s os.environ[%s] process.env.%s settings.%s get_%s()
""".split()
_PATHS = [
    "",
    "web",
    "notes.txt",
    "app/main.py",
    "deploy/.env",
    "tests/fixtures.py",
    "README.md",
]


class _RandomSampler:
    """Builds columns of independent pseudorandom values for each row of ``spark.range``."""

    def __init__(self, seed: int):
        self._salts = count(seed << 16)

    def number(self, min_value: int, max_value: int) -> Column:
        offset = F.pmod(
            F.xxhash64("id", F.lit(next(self._salts))), F.lit(max_value - min_value + 1)
        )
        return (min_value + offset).cast("int")

    def one_of(self, options: Sequence[Column]) -> Column:
        return F.get(F.array(*options), self.number(0, len(options) - 1))

    def word(self, options: Sequence[str]) -> Column:
        return F.get(
            F.split(F.lit("\t".join(options)), "\t"), self.number(0, len(options) - 1)
        )

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> Column:
        """Generate a random string of base64 characters in the regex character class ``alphabet``."""
        salted_id = F.concat_ws(":", "id", F.lit(next(self._salts)))
        digests = F.transform(
            F.sequence(F.lit(1), F.lit(6)),
            lambda index: F.sha2(F.concat_ws(":", salted_id, index), 512),
        )
        char_pool = F.regexp_replace(
            F.base64(F.unhex(F.array_join(digests, ""))), f"[^{alphabet}]", ""
        )
        return F.left(char_pool, self.number(min_length, max_length or min_length))


def generate_example_lines(
    spark: SparkSession, rows_per_template: int = 200, seed: int = 1
) -> DataFrame:
    """Generate lines of ``text`` with a ``doc_id``, a ``path`` and the embedded ``secret``, if any."""
    sampler = _RandomSampler(seed)

    def random_token(prefixes: str, alphabet: str, *length_bounds: int) -> Column:
        return F.concat(
            sampler.word(prefixes.split()), sampler.characters(alphabet, *length_bounds)
        )

    def random_words(max_words: int) -> Column:
        return F.slice(
            F.array(*(sampler.word(_WORDS) for _ in range(max_words))),
            1,
            sampler.number(2, max_words),
        )

    def format_assignment(names: Sequence[str], value: Column | str) -> Column:
        return F.printf(sampler.word(_ASSIGNMENT_TEMPLATES), sampler.word(names), value)

    alphanumeric = "A-Za-z0-9"
    jwt_segments = (
        random_token(prefix, alphanumeric, 20, 60) for prefix in ("eyJ", "eyJ", "S")
    )
    access_keys = [
        random_token("AKIA ASIA", "A-Z2-7", 16),
        random_token("ghp_ gho_ ghs_ github_pat_", alphanumeric, 36),
        random_token("glpat- xoxb-1024- sk_live_ sk- hf_ npm_", alphanumeric, 32, 48),
        random_token("AIza", alphanumeric, 35),
        F.concat_ws(".", *jwt_segments),
        F.printf(
            F.lit("-----BEGIN %1$s KEY-----\n%2$s\n-----END %1$s KEY-----"),
            sampler.word(["PRIVATE", "RSA PRIVATE"]),
            sampler.characters(f"{alphanumeric}+/", 60, 400),
        ),
    ]
    tokens = [
        sampler.characters(alphabet, 16, 48)
        for alphabet in (alphanumeric, "a-f0-9", f"{alphanumeric}+/")
    ]
    passwords = [
        sampler.characters(alphabet, 8, 20)
        for alphabet in ("a-z", "A-Za-z", "a-z0-9", alphanumeric)
    ]
    word = sampler.one_of([sampler.word(_WORDS), F.initcap(sampler.word(_WORDS))])
    passwords.append(
        F.concat(word, sampler.number(1, 9999), sampler.word(["", "!", "#", "@x"]))
    )
    snake_name = F.array_join(random_words(4), "_")
    names = [F.array_join(random_words(5), sep) for sep in ("", "-", "/")] + [
        snake_name,
        F.upper(snake_name),
    ]
    names.append(F.array_join(F.transform(random_words(5), lambda x: F.initcap(x)), ""))
    uuid = F.concat_ws(
        "-", *(sampler.characters("a-f0-9", length) for length in (8, 4, 4, 4, 12))
    )
    value_cols = {
        "access_key": sampler.one_of(access_keys),
        "token": sampler.one_of(tokens),
        "password": sampler.one_of(passwords),
        "name": sampler.one_of(names),
        "identifier": sampler.one_of([uuid, sampler.characters("0-9", 16, 24)]),
        "digest": sampler.characters("a-f0-9", 32, 64),
        "placeholder": F.printf(sampler.word(_PLACEHOLDERS), sampler.word(_KEY_NAMES)),
    }

    credential_names = [*_PASSWORD_NAMES, *_KEY_NAMES]
    positive_templates = [
        (F.col("access_key"), "access_key"),
        (format_assignment(_KEY_NAMES, "access_key"), "access_key"),
        (format_assignment(credential_names, "token"), "token"),
        (format_assignment(_PASSWORD_NAMES, "password"), "password"),
        (F.format_string("Authorization: Bearer %s", "token"), "token"),
        (
            F.format_string("db://%s:%s@host", sampler.word(_WORDS), "password"),
            "password",
        ),
    ]
    negative_templates = [
        sampler.one_of([F.col("name"), F.col("identifier"), F.col("digest")]),
        F.concat(
            sampler.word(_DIGEST_NAMES),
            sampler.word([" ", ": ", "=", ' = "', ":"]),
            "digest",
        ),
        format_assignment(
            ["id", "request", "uuid", "order", "class"],
            sampler.one_of(["identifier", "name"]),
        ),
        format_assignment(credential_names, "placeholder"),
        format_assignment(credential_names, "name"),
        F.format_string(
            "the %s: %s", sampler.word(["secret", "key", "token", "Key"]), word
        ),
    ]
    templates = [(text, F.col(secret)) for text, secret in positive_templates]
    templates += [(text, F.lit(None).cast("string")) for text in negative_templates]
    template_array = F.array(
        *(
            F.struct(text.alias("core"), secret.alias("secret"))
            for text, secret in templates
        )
    )
    before, after = (
        sampler.one_of(
            [
                F.lit(None),
                F.array_join(random_words(4), " "),
                sampler.word(["my key is", "and the"]),
            ]
        )
        for _ in range(2)
    )
    return (
        spark.range(rows_per_template * len(templates))
        .withColumns(value_cols)
        .select(
            "id",
            F.inline(
                F.slice(
                    template_array, (F.col("id") % len(templates) + 1).cast("int"), 1
                )
            ),
        )
        .select(
            F.col("id").alias("doc_id"),
            F.concat_ws(" ", before, "core", after).alias("text"),
            sampler.word(_PATHS).alias("path"),
            "secret",
        )
    )
