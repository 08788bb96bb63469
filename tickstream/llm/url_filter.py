"""Allow or block web addresses, by written rules and by rules mined from labelled addresses.

A written rule such as ``block example.org/es/`` fits a host with all its
subdomains and every path that starts like the rule's; the longest one wins.
Addresses without one are judged by association rules: Spark's FP-growth finds
the token combinations that are frequent among labelled addresses, and those that
nearly always carry the same verdict become rules.

Both kinds are matched by inverted index: a small constant map from a host, or from
a rule's rarest token, to the rules behind it.  Each address looks up its own hosts
and tokens only, in the scan's own stage, so no address is shuffled and a host
with a third of all pages makes no hot task.  The size of the mined index depends
on the least support, not on the number of addresses.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Part of the labelled addresses that must hold a token combination with its verdict.
MIN_SUPPORT = 0.005
#: Part of the labelled addresses with a combination that must carry the same verdict.
MIN_CONFIDENCE = 0.9
#: The written rules of the page filter: verdict, then host and start of the path.
PAGE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

_WRITTEN = "map<string, array<struct<length: int, rule: string, path: string, verdict: string>>>"
_MINED = "map<string, array<struct<confidence: double, size: int, support: double, verdict: string, tokens: array<string>>>>"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    parts = (F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path)
    return tuple(F.coalesce(part, F.lit("")) for part in parts)


def address_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host (``h:``) and path (``p:``); a number counts as ``#``, whatever its value."""

    def words(text: Column, kind: str) -> Column:
        found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.transform(found, lambda w: F.concat(F.lit(kind), F.when(w.rlike(r"^\p{N}+$"), "#").otherwise(w)))

    return F.array_distinct(F.concat(words(host, "h:"), words(path, "p:")))


def _constant(index: dict[str, list[dict]], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(index)), schema)


def _look_up(index: Column, keys: Column) -> Column:
    """All entries that a constant index holds under any of ``keys``."""
    found = F.transform(keys, lambda k: F.try_element_at(index, k))
    return F.flatten(F.filter(found, lambda entries: entries.isNotNull()))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits: a struct (length, rule, path, verdict), or null.

    ``rules`` are pairs of a verdict and a host followed by the start of a path, like ``("allow", "org/")``.
    """
    index: dict[str, list[dict]] = {}
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        index.setdefault(rule_host, []).append({"length": len(rule), "rule": rule, "path": slash + rule_path, "verdict": verdict})
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.array_max(F.filter(_look_up(_constant(index, _WRITTEN), domains), lambda r: F.startswith(path, r["path"])))


def mine_rules(
    labelled: DataFrame, url_col: str = "url", verdict_col: str = "verdict", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Association rules from token combinations to verdicts, mined with FP-growth.

    Returns ``tokens``, ``verdict``, ``confidence`` and ``support``.  A rule is left out
    if a part of its tokens gives the same verdict with no less confidence.  Rows with
    a null verdict are ignored, repeated rows count each time, and an empty table has no rules.
    """
    host, path = address_parts(labelled[url_col])
    labels = labelled.where(labelled[verdict_col].isin(ALLOW, BLOCK))
    items = labels.select(F.array_append(address_tokens(host, path), F.concat(F.lit("="), labelled[verdict_col])).alias("items"))
    if items.isEmpty():
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = mined.where(F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda t: t.startswith("="))).select(
        F.array_sort("antecedent").alias("tokens"), F.substr(F.col("consequent")[0], F.lit(2)).alias("verdict"), "confidence", "support"
    )
    # Every part of a frequent combination is frequent too, so comparing with the parts one token shorter is enough in turn.
    shorter = rules.select(F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part"), "*")
    same = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("of_part"))
    beaten = shorter.join(same, ["part", "verdict"]).where("of_part >= confidence").select("tokens", "verdict")
    return rules.join(beaten, ["tokens", "verdict"], "left_anti")


def mined_rule(tokens: Column, rules: DataFrame) -> Column:
    """The mined rule that judges a token set: the surest one whose tokens it all holds, or null.

    Ties go to the rule with more tokens, then more support, then to blocking.
    """
    found = rules.collect()
    common: dict[str, float] = {}
    for r in found:
        for token in r.tokens:
            common[token] = common.get(token, 0) + r.support
    index: dict[str, list[dict]] = {}
    for r in found:
        rarest = min(r.tokens, key=lambda t: (common[t], t))
        index.setdefault(rarest, []).append(r.asDict() | {"size": len(r.tokens)})
    fits = F.filter(_look_up(_constant(index, _MINED), tokens), lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0)
    return F.array_max(fits)


def judge_addresses(
    pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", **mining: float
) -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``surety``.

    ``rule`` is the written rule that decided, else null; ``surety`` is the confidence of
    the mined rule that decided, else null.  Without either, the verdict is the one that
    most labelled addresses have, or ``allow`` if there are none.  ``labelled`` has the
    columns ``url`` and ``verdict``; by default the written rules label the pages that they
    fit.  Null and broken addresses have no tokens, and so get the common verdict; repeated
    rows are judged alike; other columns are ignored.
    """
    host, path = address_parts(pages[url_col])
    parts = pages.select(pages[id_col].alias(id_col), pages[url_col].alias("url"), host.alias("host"), path.alias("path"))
    listed = parts.withColumn("written", written_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = listed.where("written is not null").select("url", F.col("written.verdict").alias("verdict"))
    counts = dict(labelled.groupBy("verdict").count().where(F.col("verdict").isin(ALLOW, BLOCK)).collect())
    usual = BLOCK if counts.get(BLOCK, 0) > counts.get(ALLOW, 0) else ALLOW
    mined = mined_rule(address_tokens(F.col("host"), F.col("path")), mine_rules(labelled, **mining))
    judged = listed.withColumn("mined", F.when(F.col("written").isNull(), mined))
    verdict = F.coalesce("written.verdict", "mined.verdict", F.lit(usual))
    return judged.select(id_col, "host", "path", F.col("written.rule").alias("rule"), verdict.alias("verdict"), F.col("mined.confidence").alias("surety"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the folder's pages may be used, by the written page rules and what FP-growth learns from them."""
    return judge_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
