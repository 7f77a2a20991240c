"""Allow or block URLs by hierarchical host and path rules, using only built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains. One prefix match finds the rule hosts that cover each
URL, and a second finds the matching rule paths under each of those hosts. The rules table may be as large as the pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.errors import UsageError
from cohortforge.llm.prefix_sweep import match_prefixes
from cohortforge.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.*(:[0-9]*)?\z"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each row of ``pages``.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host and then by block over allow. If no rule matches,
    the verdict is ``default``. With ``bare_hosts``, any user info, port or trailing dot is stripped from the host so
    that it cannot be used to bypass a rule.

    A null URL or one without ``://`` has an empty host and path. In a rule, a null or empty host or path is a wildcard,
    and any verdict other than ``allow``, including null, blocks. Duplicate pages and null ids are preserved.
    Other columns are ignored, and either table may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise UsageError(f"The default verdict must be '{ALLOW}' or '{BLOCK}'.")
    normalised_rules = _normalise_rules(rules)
    urls = materialize(
        _parse_urls(pages, bare_hosts).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )

    hosts = normalised_rules.select(
        F.col("host_key").alias("prefix"), F.col("host_key").alias("value")
    ).distinct()
    host_matches = materialize(
        match_prefixes(urls.withColumn("key", _reversed_host_key(F.col("host"))), hosts)
    )

    path_key = F.concat_ws("/", "host_key", "path")
    probes = host_matches.withColumn("host_key", F.explode("stack")).select(
        *urls.columns, path_key.alias("key")
    )
    path_matches = match_prefixes(
        probes, normalised_rules.select(path_key.alias("prefix"), "value")
    )
    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("winner")
    )

    result = best_matches.unionByName(
        host_matches.filter(F.size("stack") == 0).drop("stack"),
        allowMissingColumns=True,
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return result.select("page_id", "host", "path", "winner.rule", verdict)


def _parse_urls(pages: DataFrame, bare_hosts: bool) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
    return pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. A rule with a greater ``value`` takes precedence."""
    host, path = (F.coalesce(name, F.lit("")) for name in ("host", "path"))
    is_allowed = F.bool_and(F.col("verdict").eqNullSafe(ALLOW))
    merged = rules.groupBy(_lower_ascii(host).alias("host"), path.alias("path")).agg(
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict")
    )
    name = F.concat("host", "path")
    value = F.struct(
        F.length(name).alias("size"),
        F.length("host").alias("host_size"),
        name.alias("rule"),
        "verdict",
    )
    return materialize(
        merged.select(
            _reversed_host_key(F.col("host")).alias("host_key"),
            "path",
            value.alias("value"),
        )
    )


def _reversed_host_key(host: Column) -> Column:
    """Reverse the host labels, e.g. to ``org.example.``. The trailing dot prevents matching ``org.examples.``."""
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
