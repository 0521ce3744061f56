"""Allow or block web pages using URL rules, falling back to link-graph trust scores."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.corpus import salted_join, materialize_and_free_shuffles
from stintworks.llm.link_graph import propagate_trust

ALLOW, BLOCK = "allow", "block"

# Words that indicate a gambling, adult, pharma or spam site when they are a whole hostname token.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Subdomain prefixes that commonly mirror the main site.
MIRROR_LABELS = ("amp", "m", "mobile", "www")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                "a rule needs the verdict allow or block and a host in lower case"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path. The matching rule with the longest name takes precedence."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    seeds: DataFrame | None = None,
    blocked_words: Collection[str] = BLOCKED_WORDS,
    threshold: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign a verdict to each row of ``pages``, which has ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.
    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's distrust exceeds its trust by more than ``threshold``. Both scores are
    propagated over the link graph from ``seeds`` (``host``, ``signal``), which defaults to the
    output of ``build_default_seeds``. Hosts with the same ``normalize_host`` value are a single
    node and share their scores. ``rules`` compiles to one expression, so keep it short and put
    long host lists in ``seeds``.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null HTML yields no links. Duplicate rows and null IDs are preserved, extra columns
    are ignored, and empty input produces empty output.
    """
    host, path = F.col("host"), F.col("path")
    urls_df = pages.select("page_id", *split_url(F.col("url")))
    with_rule_df = urls_df.withColumns(
        {"site": normalize_host(host), "winner": _resolve_rule(rules, host, path)}
    )
    if seeds is None:
        verdicts_df = with_rule_df.select(F.col("site").alias("host"), "winner.verdict")
        seeds = build_default_seeds(verdicts_df, blocked_words)
    else:
        seeds = seeds.withColumn("host", normalize_host(_fold_case(host)))
    scores_df = propagate_trust(
        extract_host_links(pages), seeds, damping=damping, tolerance=tolerance
    )

    site_scores_df = materialize_and_free_shuffles(
        scores_df.withColumnRenamed("host", "site"), "sites"
    )
    scored_df = salted_join(
        with_rule_df, site_scores_df, ["site"], "left", by="page_id"
    )
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    graph_verdict = F.when(distrust - trust > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return _fold_case(host).alias("host"), path.alias("path")


def normalize_host(host: Column) -> Column:
    """Strip the user info, port, trailing dot and mirror prefix from a lowercase host.

    This stops pages and links from evading a blocked site's score by using a variant of its host.
    """
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*+)?\z", "")
    return F.regexp_replace(hostname, rf"^({'|'.join(MIRROR_LABELS)})\.(?=.+\.)", "")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract normalized ``source`` and ``target`` hosts from anchors, ignoring relative links."""
    host, _ = split_url(F.col("url"))
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    return (
        pages.select(
            normalize_host(host).alias("source"),
            F.explode_outer(targets).alias("target"),
        )
        .filter((F.col("source") != "") & F.col("target").isNotNull())
        .withColumn(
            "target", F.nullif(normalize_host(_fold_case(F.col("target"))), F.lit(""))
        )
    )


def build_default_seeds(
    verdicts_df: DataFrame, blocked_words: Collection[str]
) -> DataFrame:
    """Derive trust and distrust seeds from each page's ``host`` and rule ``verdict``.

    A host is distrusted if its name contains a blocked word or the rules block most of its pages.
    Otherwise, it is trusted if the rules allow most of its pages.
    """

    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocklist)
    signal = F.when(has_blocked_word | is_majority(BLOCK), "distrust").when(
        is_majority(ALLOW), "trust"
    )
    return (
        verdicts_df.filter(F.col("host") != "")
        .groupBy("host")
        .agg(signal.alias("signal"))
        .dropna()
    )


def _resolve_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _fold_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
