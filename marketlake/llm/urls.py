"""Judge URLs by rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import ascii_lower

#: Host suffixes share this many rows of statistics, so the table stays small.
SUFFIX_BUCKETS = 4096

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "dots", "hyphens", "digit_ratio",
    "entropy", "parameters", "query_length", "fragment", "top_blocked", "site_blocked",
]


def url_host(url: Column) -> Column:
    rest = F.substring_index(url, "://", 1)
    after = F.substr(url, F.char_length(rest) + 4)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.when(F.contains(url, F.lit("://")), ascii_lower(host)).otherwise("")


def url_path(url: Column) -> Column:
    rest = F.substring_index(url, "://", 1)
    after = F.substr(url, F.char_length(rest) + 4)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), path).otherwise("")


def rule_fits(rule: str, host: Column, path: Column) -> Column:
    """A rule ``host/path`` fits its host and all subdomains, below its path."""
    site, slash, below = rule.partition("/")
    return ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + below))


def best_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or null; ties go by the alphabet."""
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    fits = [
        F.when(rule_fits(rule, host, path), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for rule, verdict in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters in bits; 0 for empty text."""
    n = F.char_length(text)
    chars = F.array_distinct(F.split(text, ""))
    share = F.transform(chars, lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n)
    bits = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.when(n > 0, bits).otherwise(0.0)


def suffix_bucket(host: Column, labels: int) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -labels)), F.lit(SUFFIX_BUCKETS))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what can be read off ``url``, ``host`` and ``path``."""
    u, query = F.coalesce("url", F.lit("")), F.regexp_extract(F.coalesce("url", F.lit("")), r"\?([^#]*)", 1)
    count = lambda text, char: (F.char_length(text) - F.char_length(F.replace(text, F.lit(char), F.lit("")))).cast("double")
    return urls.withColumns(
        {
            "url_length": F.char_length(u).cast("double"),
            "host_length": F.char_length("host").cast("double"),
            "path_length": F.char_length("path").cast("double"),
            "depth": count(F.col("path"), "/"),
            "dots": count(F.col("host"), "."),
            "hyphens": count(u, "-"),
            "digit_ratio": F.char_length(F.regexp_replace(u, r"[^0-9]", "")) / F.greatest(F.char_length(u), F.lit(1)),
            "entropy": entropy(u),
            "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1),
            "query_length": F.char_length(query).cast("double"),
            "fragment": F.contains(u, F.lit("#")).cast("double"),
            "top": suffix_bucket(F.col("host"), 1),
            "site": suffix_bucket(F.col("host"), 2),
        }
    )


def with_suffix_shares(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the smoothed share of blocked URLs per top-level domain and per site."""
    for key in ("top", "site"):
        share = (F.sum("label") + 1.0) / (F.count("*") + 2.0)
        shares = labelled.groupBy(key).agg(share.alias(f"{key}_blocked"))  # at most SUFFIX_BUCKETS rows
        rows = rows.join(F.broadcast(shares), key, "left").na.fill(0.5, [f"{key}_blocked"])
    return rows


def train(labelled: DataFrame, max_rows: int, seed: int = 7) -> PipelineModel | None:
    """Fit trees on at most about ``max_rows`` labelled rows, taken by a hash of the
    URL. None if the labels hold a single class."""
    n, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or blocked in (0, n):
        return None
    million = 1_000_000
    chosen = labelled.where(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(million)) < million * min(1.0, max_rows / n))
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    chosen = assembler.transform(chosen).select("features", "label").coalesce(8)
    return PipelineModel([assembler, trees.fit(chosen)])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Allow or block every URL: by its longest fitting rule, else by gradient-boosted
    trees over the URL's characters.

    ``labelled`` holds (url, verdict) rows to learn from; without it, the URLs that
    rules judge are the labelled ones. Returns ``id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``block_probability`` of the trees.

    A null URL, or one without ``://``, has empty host and path and is judged by the
    trees. If the labels hold one class only, every other URL gets that class; without
    any label, it is allowed. Repeated rows are judged alike.
    """

    def parts(urls: DataFrame) -> DataFrame:
        return urls.withColumns({"host": F.coalesce(url_host(F.col("url")), F.lit("")), "path": F.coalesce(url_path(F.col("url")), F.lit(""))})

    rows = parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rows = rows.withColumn("match", best_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        known = rows.where("match is not null").select("url", "host", "path", F.col("match.verdict").alias("verdict"))
    else:
        known = parts(labelled.select("url", "verdict"))
    known = lexical_features(known.where("verdict is not null")).withColumn("label", (F.col("verdict") == "block").cast("double"))

    model = train(with_suffix_shares(known, known), max_training_rows)
    if model is None:
        only = known.agg(F.coalesce(F.max("label"), F.lit(0.0))).first()[0]
        scored = rows.withColumn("block_probability", F.lit(only))
    else:
        scored = model.transform(with_suffix_shares(lexical_features(rows), known))
        scored = scored.withColumn("block_probability", vector_to_array("probability")[1])
    by_trees = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.select(
        "id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_trees).alias("verdict"), "block_probability",
    )
