"""URL filtering against allowlists and blocklists of any size.

Testing every rule against every URL would require a cross join. Instead, each URL is expanded into
the few host-suffix/path-prefix expressions that could match a rule, which are looked up by hash.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.documents import ascii_lower
from farelens.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Load large lists from files."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and the ``verdict`` per row.

    A rule has a ``verdict``, a ``host`` and a ``path`` that is empty or starts with a slash. It
    matches pages on that host or its subdomains whose path starts with the rule's path. The
    longest match takes precedence; ties prefer block rules, then the rule that sorts last.
    Unmatched pages get the ``default`` verdict. Rules containing nulls are ignored, and the rest
    are deduplicated.

    The host is parsed after the first ``://`` in ``url``, includes any port, and is lowercased
    (ASCII only). A URL that is null or lacks ``://`` has an empty host and path. Rows with null
    IDs and duplicate rows are preserved, and each gets a verdict.
    """
    rule_lookup = Lookup(_build_rule_index(rules, prefix_bytes), ["prefix"])
    page = F.struct(
        "page_id",
        ascii_lower(F.regexp_extract("url", _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
    )
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    parsed = urls.select(page.alias("page"))

    exploded = parsed.select(
        "page",
        F.explode(_build_lookup_expressions(rule_lookup.table)).alias("expression"),
    )
    probes = exploded.select("page", _digest(F.col("expression")).alias("digest"))
    candidates = rule_lookup.attach(
        probes.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy("page")
        .agg(F.max(precedence).alias("won"))
    )

    return parsed.join(best_matches, "page", "left").select(
        "page.*", "won.rule", F.coalesce("won.verdict", F.lit(default)).alias("verdict")
    )


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _n_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rule = F.concat(ascii_lower(F.col("host")), "path")
    valid_rules = rules.select("verdict", "host", "path").dropna()
    return valid_rules.select(
        F.substring(_digest(rule), 1, prefix_bytes).alias("prefix"),
        _digest(rule).alias("rule_digest"),
        rule.alias("rule"),
        "verdict",
        F.array(_n_labels(F.col("host")), F.length("path")).alias("shape"),
    ).distinct()


def _build_lookup_expressions(rule_index: DataFrame) -> Column:
    """Build a page's host-suffix/path-prefix lookup keys, one per applicable rule shape.

    A shape is a (host label count, path length) pair, so even large rule lists have few of them.
    """
    shapes = [row.shape for row in rule_index.select("shape").distinct().collect()]
    host = F.col("page.host")
    path = F.col("page.path")
    applicable_shapes = F.filter(
        F.lit(shapes).cast("array<array<int>>"),
        lambda shape: (shape[1] <= F.length(path)) & (shape[0] <= _n_labels(host)),
    )

    def build_lookup_key(shape: Column) -> Column:
        suffix = F.array_join(F.slice(F.split(host, r"\."), -shape[0], shape[0]), ".")
        return F.concat(suffix, F.left(path, shape[1]))

    return F.transform(applicable_shapes, build_lookup_key)
