"""Column expressions for parsing URLs and matching them against manual allow/block rules."""

import re
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnotrend.llm.corpus import fold_case

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(\[.*\]|[0-9]+(\.[0-9]+){3})\z"
# Second-level labels under which many country-code TLDs register domains, as in example.co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return fold_case(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, since they do not identify a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_public_suffix(host: Column, suffixes: Iterable[str] = ()) -> Column:
    """Extract the public suffix of a host, or an empty string for an IP address.

    Uses the longest match in ``suffixes``, falling back to a common second-level domain under a
    country-code TLD, and then to the TLD alone.
    """
    known_suffixes = set(suffixes)
    depths = sorted({suffix.count(".") + 1 for suffix in known_suffixes}, reverse=True)
    candidates = [F.substring_index(host, ".", -depth) for depth in depths]
    last_two_labels = F.substring_index(host, ".", -2)
    is_cctld_suffix = last_two_labels.rlike(
        rf"\A({'|'.join(map(re.escape, SECOND_LEVEL_LABELS))})\.[a-z][a-z]\z"
    )
    return F.coalesce(
        F.when(host.rlike(_IP_ADDRESS_PATTERN), ""),
        *[
            F.when(candidate.isin(*known_suffixes), candidate)
            for candidate in candidates
        ],
        F.when(is_cctld_suffix, last_two_labels),
        F.substring_index(host, ".", -1),
    )


def extract_registered_domain(host: Column, suffix: Column) -> Column:
    """Extract the registered domain (the public suffix plus one label). IP addresses are returned unchanged."""
    n_labels = F.size(F.split(suffix, r"\.")) + 1
    return F.when(suffix == "", host).otherwise(
        F.call_function("substring_index", host, F.lit("."), -n_labels)
    )


def match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest matching rule, or null. Block wins ties."""
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(F.when(is_match, rule_struct))
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
