"""Allow or block pages by matching their URLs against glob rules, in one pass without a shuffle.

A URL's canonical form is its host followed by its path. The host runs from the first `://` to the next `/`, `?` or
`#`, is ASCII-lowercased, and includes any port or user name. The path runs from there to `?` or `#`. A null
URL, or one without `://`, has an empty host and path. Each row is evaluated only on its full URL, regardless of
other columns or duplicates. With no rules, every URL gets the default verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, struct

from heliotrip.errors import SettingsError
from heliotrip.llm.arrays import make_struct_array
from heliotrip.llm.frames import ascii_lower
from heliotrip.llm.globs import GlobSet, escape
from heliotrip.llm.tasks import make_arrow_udf

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks canonical URLs matching any of its globs. The longest name takes precedence, then `BLOCK`."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> UrlRule:
        """Create a rule from a pattern such as `ads-*.example.com/**` or `**/*.exe`. See `globs` for the syntax."""
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule for URLs on `host` or its subdomains whose path starts with `path`."""
        if path[:1] not in ("", "/"):
            raise SettingsError(f"a path starts with a slash, unlike {path!r}")
        host_globs = (escape(host.lower()), f"*.{escape(host.lower())}")
        path_globs = (f"{escape(path)}**",) if path else ("", "/**")
        return cls(
            verdict,
            host.lower() + path,
            tuple(prefix + suffix for prefix in host_globs for suffix in path_globs),
        )


def evaluate_url_rules(
    url: Column, rules: Sequence[UrlRule], default: str = ALLOW
) -> Column:
    """Return a struct of the URL's `host`, `path`, best-matching `rule` name (or null) and `verdict` (or the default).

    The broadcast bitmasks use two bits per rule character for each distinct character in the rules.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise SettingsError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_per_glob = [rule for rule in sorted_rules for _ in rule.globs]
    outcomes = make_struct_array(
        rule=pa.array([None, *(rule.name for rule in rule_per_glob)], pa.string()),
        verdict=pa.array([default, *(rule.verdict for rule in rule_per_glob)]),
    )
    automaton = GlobSet([glob for rule in sorted_rules for glob in rule.globs])
    broadcast_rules = SparkSession.active().sparkContext.broadcast(
        (automaton, outcomes)
    )

    def match_urls(urls: pa.Array) -> pa.Array:
        automaton, outcomes = broadcast_rules.value
        return outcomes.take(automaton.first_match(urls.to_pylist()) + 1)

    text = coalesce(url.cast("string"), lit(""))
    host = ascii_lower(regexp_extract(text, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(text, _HOST_PATH_PATTERN, 2)
    outcome = make_arrow_udf(match_urls, "rule string, verdict string")(
        concat(host, path)
    )
    fields = {
        "host": host,
        "path": path,
        "rule": outcome.rule,
        "verdict": outcome.verdict,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def drop_blocked_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return the rows whose `url` is allowed, preserving all columns."""
    return pages.where(evaluate_url_rules(col("url"), rules, default).verdict == ALLOW)
