"""Column expressions for parsing URLs and matching them against allow and block rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes, under which anyone can register a domain.
COMMON_PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(?:\d+\.\d+\.\d+\.\d+|\[.*\])\z"


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_domain_and_suffix(
    host: Column, public_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix, ignoring userinfo, port and a trailing dot.

    The suffix is the longest match in ``public_suffixes``, falling back to the last label. For an
    IP address, the domain is the address itself and the suffix is empty.
    """
    hostname = F.regexp_replace(host, r"(?s)\A.*@|\.?(?::\d*)?\z", "")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public_suffix = F.substring_index(hostname, ".", -n_labels).isin(
            *public_suffixes
        )
        n_suffix_labels = F.when(is_public_suffix, n_labels).otherwise(n_suffix_labels)

    def take_last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -n_labels)

    is_ip_address = hostname.rlike(_IP_ADDRESS_PATTERN)
    domain = F.when(is_ip_address, hostname).otherwise(
        take_last_labels(n_suffix_labels + 1)
    )
    return domain, F.when(is_ip_address, "").otherwise(
        take_last_labels(n_suffix_labels)
    )


def match_url_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the longest matching rule as a struct of ``rule`` and ``verdict``, or null if none.

    Block rules take precedence over allow rules of the same length.
    """
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        decision = F.struct(name.alias("rule"), verdict.alias("verdict"))
        best_match = F.when(
            host_matches & path.startswith(rule.path), decision
        ).otherwise(best_match)
    return best_match
