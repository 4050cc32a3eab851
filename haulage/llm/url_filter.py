"""Block and allow verdicts for URLs, by written rules and by mined ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved

_VERDICT = "verdict="


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_items(url: str) -> Column:
    """What rules are mined from: a URL's scheme, host labels, words of its path, query keys and fragment.

    Each fact is one item. A site's name counts alike with and without a prefix
    such as www. Numbers are left out, as they name single pages.
    """
    host, path = host_and_path(url)
    text = F.coalesce(F.col(url), F.lit(""))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: (p != "") & ~p.rlike("[0-9]")), lambda p: F.concat(F.lit(f"{kind}="), p))

    return F.array_distinct(
        F.concat(
            F.array(F.concat(F.lit("scheme="), F.regexp_extract(text, r"^([^:/]*)://", 1))),
            named("label", F.split(host, r"\.")),
            named("path", F.split(path, "/")),
            F.transform(F.filter(F.split(query, "&"), lambda q: q != ""), lambda q: F.concat(F.lit("query="), F.split(q, "=")[0])),
            F.when(F.instr(F.col(url), "#") > 0, F.array(F.lit("fragment"))).otherwise(F.array().cast("array<string>")),
        )
    )


def mine_rules(
    labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.6, verdicts: Sequence[str] = ("allow", "block"),
    min_pages: int = 5,
) -> DataFrame:
    """Association rules from URL items to a verdict.

    ``labelled`` has ``url`` and ``verdict``. A rule must hold for ``min_pages``
    labelled URLs, and for a share of ``min_support`` of them. Returns ``rule``
    (its number), ``items``, ``verdict``, ``confidence``, ``support`` and
    ``key``, the item that the fewest rules need. Without labelled URLs there
    are no rules.

    A rule is dropped if another one needs only some of its items for the same
    verdict and is at least as sure, as that one decides wherever it could.
    """
    baskets = labelled.where(F.col("url").isNotNull() & F.col("verdict").isin(*verdicts)).select(
        F.concat(url_items("url"), F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items")
    )
    share = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets)
    mined = saved(
        model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT)).select(
            F.xxhash64("antecedent", "consequent").alias("rule"),
            F.array_sort("antecedent").alias("items"),
            F.substr(F.col("consequent")[0], F.lit(len(_VERDICT) + 1)).alias("verdict"),
            "confidence",
            "support",
        ),
        "url-rules",
    )
    keyed = _with_key(mined)
    shorter = keyed.select("key", "verdict", F.col("items").alias("fewer"), F.col("confidence").alias("sure"))
    implied = (
        mined.select("rule", "items", "verdict", "confidence", F.explode("items").alias("key"))
        .join(shorter, ["key", "verdict"])
        .where((F.size("fewer") < F.size("items")) & (F.col("sure") >= F.col("confidence")) & _holds("items", "fewer"))
    )
    return saved(_with_key(mined.join(implied.select("rule").distinct(), "rule", "left_anti")), "url-rules")


def _with_key(rules: DataFrame) -> DataFrame:
    """Add to each rule the one of its items that the fewest rules need."""
    needed = rules.select("rule", F.explode("items").alias("item"))
    uses = needed.groupBy("item").agg(F.count("*").alias("n"))
    return rules.join(needed.join(uses, "item").groupBy("rule").agg(F.min_by("item", F.struct("n", "item")).alias("key")), "rule")


def _holds(items: str, needed: str) -> Column:
    return F.size(F.array_except(needed, items)) == 0


def judge_urls(urls: DataFrame, written: Sequence[tuple[str, str, str]], mined: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls`` (column ``url``).

    ``written`` has (verdict, host, path) rules. Such a rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest that
    fits decides. Other URLs get the verdict of the surest of ``mined`` (see
    :func:`mine_rules`) whose items they all hold, equally sure ones the verdict
    that is last by name, or else ``default``. Null URLs have an empty host and
    path. Rows that repeat an id are judged each by itself; columns that have
    the names of the results are replaced.

    Mined rules are matched by an inverted index from each rule's key, once for
    every distinct set of items.
    """
    host, path = host_and_path("url")
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    known = urls.select(*own).withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    fits = [
        F.when(
            ((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(written, key=lambda r: -len(r[1] + r[2]))
    ]
    known = known.withColumn("_written", F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>"))
    decided = known.where("_written is not null").select(*own, "host", "path", "_written.rule", "_written.verdict")
    open_urls = known.where("_written is null").withColumn("_items", F.array_sort(url_items("url")))

    rules = mined.select("key", "confidence", F.col("items").alias("needed"), F.col("verdict").alias("mined"))
    kinds = open_urls.select("_items").distinct()
    best = (
        kinds.select("_items", F.explode("_items").alias("key"))
        .join(rules, "key")
        .where(_holds("_items", "needed"))
        .groupBy("_items")
        .agg(F.max(F.struct("confidence", "mined")).alias("_best"))
    )
    return decided.unionByName(
        open_urls.join(best, "_items", "left").select(
            *own, "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("_best.mined", F.lit(default)).alias("verdict")
        )
    )
