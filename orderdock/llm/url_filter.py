"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.llm.trees import (
    Boosting,
    Tree,
    probability_sql,
    collect_training_matrix,
    sample_training_rows,
)
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join, repartition_small_input
from orderdock.sources.scratch import materialize

# Words that are common in the host names of adult, gambling, drug, advertising and spam sites.
ABUSE_WORDS = (
    *("adult", "porn", "xxx", "bet", "bets", "casino", "poker", "pills", "viagra"),
    *("ads", "adserver", "tracker", "spam", "warez"),
)

# Captures the host, path and query after the first '://'.
_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)(?:[?]([^#]*))?'"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_URL = "coalesce(url, '')"
_HOST = f"translate(regexp_extract({_URL}, {_URL_PARTS_PATTERN}, 1), '{_UPPER}', '{_UPPER.lower()}')"
_PATH = f"regexp_extract({_URL}, {_URL_PARTS_PATTERN}, 2)"
_QUERY = f"regexp_extract({_URL}, {_URL_PARTS_PATTERN}, 3)"
_SUFFIX = "substring_index(substring_index(host, '.', -1), ':', 1)"

# Pseudocount used to smooth each suffix's block rate toward a prior of 0.5.
_PRIOR_URLS = 20


def _match_ratio(text: str, pattern: str) -> str:
    return f"regexp_count({text}, '{pattern}') / greatest(length({text}), 1)"


def _entropy(text: str) -> str:
    """Build SQL for the Shannon entropy of ``text``, in bits per character."""
    char_probs = "transform(array_distinct(split(t, '')), c -> 1 - length(replace(t, c)) / length(t))"
    entropy = (
        f"aggregate({char_probs}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"
    )
    return f"transform(array({text}), t -> IF(t = '', 0D, {entropy}))[0]"


FEATURES = {
    "url_length": f"length({_URL})",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": _match_ratio(_URL, "[0-9]"),
    "host_digit_ratio": _match_ratio("host", "[0-9]"),
    "entropy": _entropy(_URL),
    "host_entropy": _entropy("host"),
    "parameters": f"regexp_count({_QUERY}, '[^&]+')",
    "query_length": f"length({_QUERY})",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$', 1))",
    "suffix_length": "length(suffix)",
    "suffix_urls": "coalesce(suffix_urls, 0)",
    "suffix_block_rate": "coalesce(suffix_block_rate, 0.5)",
}


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the URL's ``host`` and ``path`` and the matching ``rule`` and ``verdict`` to every row.

    The longest matching rule takes precedence, and block rules win ties. If none matches, ``rule``
    and ``verdict`` are null. A null URL, or one without ``://``, has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        best_match = best_match.when(is_match, F.struct(*fields))
    return _with_url_parts(pages_df).withColumns(
        {name: best_match[name] for name in ("rule", "verdict")}
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted-tree URL classifier. ``suffixes`` holds materialized label statistics per TLD."""

    trees: Sequence[Tree]
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_training_rows: int = 20_000,
        boosting: Boosting = Boosting(trees=40, depth=4, min_leaf_rows=5),
    ) -> UrlClassifier:
        """Train on ``url`` and ``verdict``; rows whose verdict isn't allow or block are ignored.

        URLs are deduplicated and labelled as blocked if any of their rows is. Suffix statistics
        cover all labelled URLs, and the trees are fitted on at most ``max_training_rows`` of them.
        With only one class, the model always predicts it; with no labels, it allows every URL.
        """
        valid_df = labelled_df.where("verdict IN ('allow', 'block')")
        urls_df = aggregate(
            valid_df, [f"{_URL} AS url"], label="max(int(verdict = 'block'))"
        )
        urls_df = _with_url_parts(urls_df)
        suffix_stats_df = materialize(
            aggregate(
                urls_df,
                [f"{_SUFFIX} AS suffix"],
                suffix_urls="count(*)",
                suffix_block_rate=f"(sum(label) + {_PRIOR_URLS} / 2) / (count(*) + {_PRIOR_URLS})",
            )
        )
        sample_df = materialize(sample_training_rows(urls_df, "url", max_training_rows))
        training_data = collect_training_matrix(
            _with_suffix_stats(repartition_small_input(sample_df), suffix_stats_df),
            list(FEATURES.values()),
        )
        return cls(boosting.fit(*training_data), suffix_stats_df)

    def score(self, pages_df: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, the suffix statistics and ``block_score`` to every row."""
        features = F.array(*(F.expr(f"double({sql})") for sql in FEATURES.values()))
        feature_names = [f"block_score[{i}]" for i in range(len(FEATURES))]
        return (
            _with_suffix_stats(_with_url_parts(pages_df), self.suffixes)
            .withColumn("block_score", features)
            .withColumn(
                "block_score",
                F.expr(probability_sql([t.sql(feature_names) for t in self.trees])),
            )
        )


def label_by_host_words(
    pages_df: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels (``url``, ``verdict``) for use when no labelled URLs are available.

    A URL is labelled as blocked if its host contains one of ``keywords`` as a whole word. The
    classifier has no keyword features, so it learns the structure of such URLs from these labels.
    """
    host_words = F.split("host", "[^a-z]+")
    has_keyword = F.arrays_overlap(host_words, F.array(*map(F.lit, keywords)))
    verdict = F.when(has_keyword, "block").otherwise("allow")
    return _with_url_parts(pages_df.select("url")).select(
        "url", verdict.alias("verdict")
    )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Combine ``apply_rules`` and ``UrlClassifier.score`` to assign every row a ``verdict``.

    If no rule matches, a URL is blocked when its ``block_score`` exceeds 0.5. Rows are classified
    independently: duplicates and rows with a null id or URL are all preserved.
    """
    verdict = F.expr("coalesce(verdict, IF(block_score > 0.5, 'block', 'allow'))")
    return apply_rules(classifier.score(pages_df), rules).withColumn("verdict", verdict)


def _with_url_parts(pages_df: DataFrame) -> DataFrame:
    return pages_df.withColumns({"host": F.expr(_HOST), "path": F.expr(_PATH)})


def _with_suffix_stats(pages_df: DataFrame, suffix_stats_df: DataFrame) -> DataFrame:
    pages_df = pages_df.drop(*suffix_stats_df.columns).withColumn(
        "suffix", F.expr(_SUFFIX)
    )
    return skew_safe_join(pages_df, suffix_stats_df, ["suffix"], "left")
