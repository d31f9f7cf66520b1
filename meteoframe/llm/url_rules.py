"""Judge URLs by block and allow rules.

Each rule is indexed by one literal token, the one that the fewest URLs hold.  A
URL looks up its own tokens in that index, and only the rules it finds there run
their regular expressions on it.  So the work per URL depends on its tokens, not
on the number of rules.  All of it is joins, aggregates and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.columns import ascii_lower, free_name

#: Host words of sites without text worth training on.
SPAM_HOST_WORDS = ["pills", "casino", "bets", "adult", "ads", "spam"]


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The part after the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(text: Column) -> Column:
    """The distinct runs of characters other than `.`, `/`, `-`, `:` and `@`."""
    return F.array_remove(F.array_distinct(F.split(text, r"[./:@-]+")), "")


def site_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from pairs of verdict and site, such as ("block", "example.com/de/").

    The text before the first `/` is a host, which stands for its subdomains
    too; the rest is the start of a path.  Longer rules take precedence.
    """
    site = F.split("rule", "/", 2)
    # \Q...\E quotes the texts, which therefore must not hold \E themselves.
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), ascii_lower(site[0]), F.lit(r"\E\Q/"), site[1], F.lit(r"\E"))
    return (spark.createDataFrame(rules, "verdict string, rule string")
            .select("rule", "verdict", F.length("rule").alias("precedence"), pattern.alias("pattern"),
                    tokens_of(F.concat(ascii_lower(site[0]), F.lit("/"), F.regexp_replace(site[1], "[^/]*$", ""))).alias("tokens")))


def host_word_rules(spark: SparkSession, words: list[str]) -> DataFrame:
    """Rules that block hosts holding one of the words between dots or hyphens; any site rule precedes them."""
    return (spark.createDataFrame([(w,) for w in words], "word string")
            .select(F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"), F.lit(0).alias("precedence"),
                    F.concat(F.lit(r"^(?:[^/]*[.-])?\Q"), "word", F.lit(r"\E[.:/-]")).alias("pattern"), F.array("word").alias("tokens")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row.

    Of the rules that fit a URL, the one of highest precedence decides (ties: the
    smaller pattern).  `rule` is its name, null for rules without one.  A URL that
    no rule fits is allowed, and so is a null URL or one without `://`.  Columns of
    those four names are replaced; all other columns and repeated rows are kept.
    """
    site = F.concat(host_of(F.col(url)), path_of(F.col(url)))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    own_site, decision_of = free_name(pages, "_site"), free_name(pages, "_decision")
    urls = pages.select(site.alias("_site")).where("_site != ''").distinct()
    tokens = urls.select("_site", F.explode(tokens_of(F.col("_site"))).alias("token"))

    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    frequency = tokens.join(wanted, "token").groupBy("token").count()
    index = (rules.select("*", F.explode("tokens").alias("token")).join(frequency, "token", "left")
             .groupBy("pattern", "rule", "verdict", "precedence")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), F.col("token"))).alias("token")))

    decision = F.struct("precedence", "pattern", "rule", "verdict")
    decided = (tokens.join(index, "token").where(F.expr("_site rlike pattern"))
               .groupBy("_site").agg(F.min_by(decision, F.struct(-F.col("precedence"), F.col("pattern"))).alias("_decision")))
    return (pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), site.alias(own_site))
            .join(decided.select(F.col("_site").alias(own_site), F.col("_decision").alias(decision_of)), own_site, "left")
            .select(*kept, "host", "path", F.col(f"{decision_of}.rule").alias("rule"),
                    F.coalesce(f"{decision_of}.verdict", F.lit("allow")).alias("verdict")))
