"""Column expressions that extract candidate secrets, compute features and label clear cases.

A candidate is a struct of its ``value``, the context immediately ``before`` and ``after`` it, and
the ``path`` of its document.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORD_LETTERS, MAX_WORD_LETTERS = 3, 8
_CONTEXT_CHARACTERS = 48

# Keywords that indicate a credential, and keywords that indicate a harmless random string.
_CREDENTIAL_KEYWORD = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|bearer)"
)
_NON_SECRET_KEYWORD = (
    r"(?i:sha-?\d+|md5|checksum|commit|digest|hash|etag|uuid|revision)"
)
_ASSIGNMENT_OPERATOR = r"""[=:]\x20{0,2}["']?"""
_CREDENTIAL_ASSIGNMENT = (
    rf"""{_CREDENTIAL_KEYWORD}["']?\x20{{0,2}}{_ASSIGNMENT_OPERATOR}"""
)
_URL_USER = r"://[^\s/:@]{1,32}:"

_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{1,31}-----"
)
_ASSIGNED_VALUE = (
    rf"""(?<={_ASSIGNMENT_OPERATOR})(?<={_CREDENTIAL_ASSIGNMENT})[^\s"',;]{{6,}}+"""
)
_URL_PASSWORD = rf"(?<=:)(?<={_URL_USER})[^\s/@]{{6,128}}+(?=@)"
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}+(?![\w\"']))?"
# The two leading lookarounds reject most positions before the costlier alternatives run.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?=\S{6})"
    rf"(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)

# The published prefixes of widely used access keys and tokens.
_KNOWN_FORMAT = (
    r"\A(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}"
    r"|xox[abprs]-[\w-]{10,}|[sr]k_live_\w{16,}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ[\w.-]+"
    r"|(?:sk-|hf_|npm_)[A-Za-z0-9]{32,})\z|\A-----BEGIN"
)
_PLACEHOLDER = (
    r"(?i)example|your[_-]|[_-]here\z|replace[_-]|changeme|placeholder|redacted|dummy|x{6}|\*{4}"
    r"|\A[$<{%\[]"
)
_CODE_REFERENCE = r"\A[a-z_]+(?:\.[A-Za-z_]+)+(?:\z|[\[(])|\A\w+\("
# The most frequent letter bigrams in English.
_COMMON_BIGRAMS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve "
    "co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur"
).split()
_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_SAMPLE_PATH = (
    r"(?i)test|spec|fixture|mock|example|sample|docs?/|readme|\.md\z|\.lock\z"
)
_CONFIG_PATH = (
    r"(?i)\.env|conf|settings|secret|credential|\.(?:ya?ml|ini|toml|properties|pem)\z"
)


def build_candidates(values: Column, gaps: Column, path: Column) -> Column:
    """Build candidate structs from the ``CANDIDATE_PATTERN`` matches and the text around them."""
    num_matches = F.size(values)
    matches = F.arrays_zip(
        values.alias("value"),
        F.slice(gaps, 1, num_matches).alias("before"),
        F.slice(gaps, 2, num_matches).alias("after"),
    )
    return F.transform(
        matches,
        lambda match, index: F.struct(
            match["value"].alias("value"),
            # A long variable name is both a candidate and the context of the value assigned to it.
            F.right(
                F.concat_ws("", F.get(values, index - 1), match["before"]),
                F.lit(_CONTEXT_CHARACTERS),
            ).alias("before"),
            F.left(match["after"], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            path.alias("path"),
        ),
    )


def features(candidate: Column, dictionary: Collection[str]) -> Column:
    """Compute a candidate's length, character, dictionary coverage, path and context features."""
    value, before, after, path = (
        F.coalesce(candidate[name], F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    feature_cols = [
        length,
        match_rate(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"\d"),
        match_rate(r"[A-Z]"),
        match_rate(r"(?i)[aeiouy](?=[a-z&&[^aeiouy]])"),
        match_rate(f"(?i)(?={'|'.join(_COMMON_BIGRAMS)})."),
        count_dictionary_characters(value, dictionary) / length,
        value.rlike(_KNOWN_FORMAT),
        value.rlike(f"{_CODE_REFERENCE}|{_PLACEHOLDER}"),
        value.rlike(_UUID),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        before.rlike(rf"{_CREDENTIAL_KEYWORD}\W{{0,6}}\z|{_URL_USER}\z"),
        before.rlike(rf"(?i:pass\w*|pwd)\W{{0,6}}\z|{_URL_USER}\z"),
        before.rlike(rf"{_ASSIGNMENT_OPERATOR}\z"),
        before.rlike(rf"{_NON_SECRET_KEYWORD}\W{{0,6}}\z"),
        F.regexp_count(F.concat_ws(" ", before, after), F.lit(_CREDENTIAL_KEYWORD)),
        F.regexp_count(F.concat_ws(" ", before, after), F.lit(_NON_SECRET_KEYWORD)),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


def count_dictionary_characters(value: Column, dictionary: Collection[str]) -> Column:
    """Count the characters of a value that are covered by a dictionary word, ignoring case."""
    lookaheads = F.regexp_extract_all(
        F.lower(value), F.lit(f"(?=([a-z]{{1,{MAX_WORD_LETTERS}}}))"), 1
    )
    word_lengths = F.sequence(F.lit(MIN_WORD_LETTERS), F.lit(MAX_WORD_LETTERS))

    def longest_match_length(letters: Column) -> Column:
        prefixes = F.transform(word_lengths, lambda length: F.left(letters, length))
        words = F.filter(prefixes, lambda prefix: prefix.isin(list(dictionary)))
        return F.coalesce(F.length(F.array_max(words)), F.lit(0))

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = F.greatest(acc["reach"] - 1, match_length)
        covered = acc["covered"] + (remaining > 0).cast("int")
        return F.struct(remaining.alias("reach"), covered.alias("covered"))

    initial_acc = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("covered"))
    return F.aggregate(
        F.transform(lookaheads, longest_match_length), initial_acc, update_coverage
    )["covered"]


def heuristic_label(value: Column, before: Column) -> Column:
    """Return whether a candidate is a secret based on pattern rules, or null if it is ambiguous."""
    is_assigned = before.rlike(rf"(?:{_CREDENTIAL_ASSIGNMENT}|{_URL_USER})\z")
    has_letters_and_digits = value.rlike("[A-Za-z]") & value.rlike(r"\d")
    is_benign = (
        ~has_letters_and_digits
        | value.rlike(_UUID)
        | before.rlike(rf"{_NON_SECRET_KEYWORD}\W{{0,6}}\z")
    )
    return (
        F.when(value.rlike(_PLACEHOLDER), False)
        .when(value.rlike(_KNOWN_FORMAT) | (is_assigned & has_letters_and_digits), True)
        .when(~is_assigned & is_benign, False)
    )
