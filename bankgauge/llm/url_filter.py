"""Allow and block rules for URLs, looked up in a Bloom filter cascade.

A rule matches a URL if it consists of a suffix of the URL's host followed by a prefix of its path.
Each URL therefore generates a few candidate rules, one per rule shape in the rule table. The
candidates from the whole corpus form the universe of the cascade, which gives an exact membership
test against the rule table. The corpus is scanned twice and never shuffled.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from bankgauge.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    build_cascade,
)
from bankgauge.llm.expressions import ascii_lower
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a slash, query or fragment."""
    return ascii_lower(coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding any query or fragment."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return spark.range(1).select(
        inline(
            _struct_array_literal(records, "verdict string, host string, path string")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    largest_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``page_id`` and ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest match takes precedence; ties go to block rules,
    then to the rule that sorts last. With no match, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Ports and
    user names remain part of the host. Duplicate rows each get a verdict. A rule with a null path
    matches every path. Rules with no host, an unknown verdict or a path without a leading slash are
    ignored. ``largest_bytes`` limits the cascade, which is sent to every task; the default holds
    several million rules. Larger rule tables fall back to a join, with the same result.
    """
    valid_rules = _clean_rules(rules)
    url = col("url")
    parsed = pack_row(
        pages, id=col("page_id"), host=extract_host(url), path=extract_path(url)
    )
    shapes = _collect_rule_shapes(valid_rules)
    candidates = transform(
        _struct_array_literal(shapes, "verdict string, labels int, reach int"),
        _build_candidate_rule,
    )
    rule_keys = valid_rules.select(concat("verdict", "host", "path").alias("key"))
    universe = parsed.select(explode(transform(candidates, _rule_key)).alias("key"))
    try:
        cascade = build_cascade(
            rule_keys, universe, pages.count() * len(shapes), largest_bytes
        )
    except CascadeTooLarge:
        with_best_match = _match_rules_with_salted_join(parsed, candidates, rule_keys)
    else:
        matches = F.filter(
            candidates, lambda spelling: cascade.holds(_rule_key(spelling))
        )
        with_best_match = parsed.withColumn("winner", array_max(matches))
    verdicts = with_best_match.withColumns(
        {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return unpack_row(verdicts, "host", "path", "rule", "verdict")


def _match_rules_with_salted_join(
    pages: DataFrame, candidates: Column, rule_keys: DataFrame
) -> DataFrame:
    """Add the best match as ``winner`` via salted joins, for rule tables too large to broadcast."""
    urls = pages.select(
        "host", "path", concat("host", "path").alias("place")
    ).distinct()
    exploded = urls.withColumn("spelling", explode(candidates))
    keyed = exploded.withColumn("key", _rule_key(col("spelling")))
    matches = salted_join(keyed, rule_keys.distinct(), ["key"], spread_by="place")
    best_matches = matches.groupBy("host", "path").agg(
        F.max("spelling").alias("winner")
    )
    return salted_join(
        pages, best_matches, ["host", "path"], spread_by="id", how="left"
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    normalised = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    well_formed = col("host").rlike("^[^/]+$") & col("path").rlike("^(/|$)")
    return normalised.filter(col("verdict").isin(ALLOW, BLOCK) & well_formed)


def _collect_rule_shapes(rules: DataFrame) -> list[dict]:
    """Collect each distinct (verdict, host depth, path length); rule length bounds their count."""
    host_depth = size(split("host", r"\.")).alias("labels")
    shapes = rules.select(
        "verdict", host_depth, length("path").alias("reach")
    ).distinct()
    return [shape.asDict() for shape in shapes.collect()]


def _build_candidate_rule(shape: Column) -> Column:
    """Build the rule of this shape that would match the row, with fields in precedence order."""
    domain = call_function("substring_index", col("host"), lit("."), -shape["labels"])
    rule = concat(domain, left(col("path"), shape["reach"]))
    return struct(
        length(rule).alias("length"),
        shape["verdict"].alias("verdict"),
        rule.alias("rule"),
    )


def _rule_key(spelling: Column) -> Column:
    return concat(spelling["verdict"], spelling["rule"])


def _struct_array_literal(records: list[dict], schema: str) -> Column:
    return from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
