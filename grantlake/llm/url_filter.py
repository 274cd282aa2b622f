"""Allow or block web pages by their address.

Explicit rules come first: a rule names a host and the beginning of a path, fits
the host and its subdomains, and the longest fitting rule decides; of two equally
long ones, the one that allows.  Most addresses have no rule.  For them, combinations of address
parts that nearly always lead to a block are mined with FP-growth.  Pages without a rule count as
not blocked there: a rule for two folders of a domain must not spread to all of it.  A
combination must be frequent and confident enough, and is dropped if a shorter one already implies it.  Address parts lead to the combinations that hold them (an
inverted index); a combination applies when all of its parts are found.

Everything is a DataFrame expression or one of Spark's own algorithms.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``(verdict, host, path)``
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Pages to learn from, at most.
SAMPLE = 100_000
#: Least share of pages that hold a combination, and of these that are blocked.
SUPPORT, CONFIDENCE = 0.01, 0.9
_BLOCKED = "verdict=block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty where there is no ``://``; the path ends before ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct ``verdict, rule``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fitting = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")),
        )
        for verdict, name, start in ordered
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<verdict: string, rule: string>"))


def address_parts(host: Column, path: Column) -> Column:
    """The distinct names in a host (by place from the end) and the folders of a path."""
    names = F.reverse(F.split(host, r"\."))
    placed = F.transform(names, lambda name, place: F.concat(F.lit("host"), place.cast("string"), F.lit("="), name))
    folders = F.split(F.regexp_extract(path, r"^/?(.*)/", 1), "/")
    return F.array_distinct(F.concat(placed, F.transform(folders, lambda f: F.concat(F.lit("path="), f))))


def mine_combinations(seen: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``combination, part, size``: an index from address parts to the combinations that lead to a block.

    ``seen``: columns ``parts`` and ``verdict``, which is null where no rule decides.
    """
    marked = seen.select(
        F.when(F.col("verdict") == "block", F.concat("parts", F.array(F.lit(_BLOCKED)))).otherwise(F.col("parts")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(marked)
    strong = model.associationRules.where(F.array_contains("consequent", _BLOCKED)).select(
        F.array_sort("antecedent").alias("combination"), F.size("antecedent").alias("size")
    )
    # A combination that contains another one adds nothing.
    parts = strong.select("combination", "size", F.explode("combination").alias("part"))
    inner = parts.select(F.col("combination").alias("shorter"), F.col("size").alias("shorter_size"), "part")
    implied = (
        parts.join(inner, "part").where("shorter_size < size").groupBy("combination", "shorter", "shorter_size")
        .agg(F.count(F.lit(1)).alias("shared")).where("shared = shorter_size").select("combination").distinct()
    )
    return parts.join(implied, "combination", "left_anti")


def judge_pages(
    pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, url: str = "url", sample: int = SAMPLE
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, in place of columns with these names.

    ``rule`` is null where no rule fits; the mined combinations then decide, and
    what none of them covers is allowed.  A url that is null or has no ``://`` has an
    empty host and path and is allowed, unless a rule or combination says otherwise.
    """
    rules = RULES if rules is None else rules
    # The page's own columns stay in a struct, apart from those of the work.
    columns = [F.col(f"`{c}`") for c in pages.columns]
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.struct(*columns).alias("page"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumns({
        "decided": deciding_rule(F.col("host"), F.col("path"), rules),
        "parts": F.array_sort(address_parts(F.col("host"), F.col("path"))),
    })
    seen = judged.select("parts", "decided.verdict", "url").orderBy(F.xxhash64("url"), "url").limit(sample)
    index = mine_combinations(seen)
    # Pages share few sets of address parts that matter, so each set is looked up once.
    telling = F.broadcast(index.agg(F.collect_set("part").alias("telling")))
    judged = judged.join(telling).withColumn("key", F.array_intersect("parts", "telling"))
    found = (
        judged.where("decided IS NULL").select("key").distinct().select("key", F.explode("key").alias("part"))
        .join(index, "part").groupBy("key", "combination", "size").agg(F.count(F.lit(1)).alias("present"))
        .where("present = size").select("key").distinct().withColumn("blocked", F.lit(True))
    )
    added = {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("decided.rule"),
        "verdict": F.coalesce("decided.verdict", F.when(F.col("blocked"), "block").otherwise("allow")),
    }
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() not in added]
    return judged.join(found, "key", "left").select(*kept, *(c.alias(n) for n, c in added.items()))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page is allowed, and the rule behind it if there is one."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
