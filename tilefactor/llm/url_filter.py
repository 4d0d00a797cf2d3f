"""Judge URLs by listed rules and, where none fits, by token combinations mined from judged URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.sources.tables import read_table

#: host and path of a rule, and its verdict
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts with the rule's."""
    fits = []
    for rule in sorted({r for r, _ in rules}, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Every label of the host, counted from its end, every folder or name of the path, and the file ending."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, k: F.concat(F.lit("host"), k + 1, F.lit(":"), x))
    names = F.transform(F.split(path, "/"), lambda x, k: F.concat(F.lit("path"), k, F.lit(":"), x))
    ending = F.regexp_extract(path, r"\.([A-Za-z]{1,8})$", 1)
    return F.array_sort(F.array_distinct(F.filter(
        F.concat(labels, names, F.array(F.concat(F.lit("ending:"), F.lower(ending)))), lambda x: ~x.endswith(":"))))


def _items(sets: DataFrame, min_support: float) -> DataFrame:
    """Replace the tokens of URLs (tokens, ruled, urls) by `items`: frequent tokens, those always seen together as one.

    Long URLs share many tokens, and each added token would double the combinations. Tokens
    that stand in exactly the same judged URLs can't tell verdicts apart, so one name is
    enough for them. There are at most as many items as `min_support` leaves room for.
    """
    judged = sets.where("ruled is not null")
    least = max(2, min_support * (judged.agg(F.sum("urls")).first()[0] or 0))  # what one URL holds foretells nothing
    where = F.sum(F.col("urls") * F.xxhash64("tokens", "ruled").cast("decimal(20,0)"))
    names = (judged.select("tokens", "ruled", "urls", F.explode("tokens").alias("token")).groupBy("token")
             .agg(F.sum("urls").alias("urls"), where.alias("where")).where(F.col("urls") >= least)
             .groupBy("urls", "where").agg(F.collect_list("token").alias("token"))
             .select(F.array_min("token").alias("item"), F.explode("token").alias("token")))
    return (sets.select("tokens", "ruled", "urls", F.explode_outer("tokens").alias("token")).join(F.broadcast(names), "token", "left")
            .groupBy("tokens", "ruled", "urls").agg(F.array_sort(F.collect_set("item")).alias("items")))


def mine_rules(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that foretell a verdict, from rows of tokens (items of `_items`) and verdict.

    Returns tokens, verdict, confidence, support and post: the rarest of the tokens, under
    which an inverted index lists the combination.
    """
    spark = judged.sparkSession
    baskets = judged.select(F.array_union("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    if baskets.isEmpty():
        return spark.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double, post string")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.element_at("consequent", 1).startswith("="))
             .select(F.col("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 2, 99).alias("verdict"),
                     "confidence", "support"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("post"), "freq")
    return (rules.withColumn("post", F.explode("tokens")).join(single, "post").groupBy("tokens", "verdict")
            .agg(F.first("confidence").alias("confidence"), F.first("support").alias("support"),
                 F.min(F.struct("freq", "post")).alias("rarest"))
            .select("tokens", "verdict", "confidence", "support", F.col("rarest.post").alias("post")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """A verdict, allow or block, for every row of page_id and url.

    The longest listed rule decides. Its verdicts are also the labels from which FP-growth
    mines token combinations from whole URLs, over all pages; they decide where no rule fits: the surest
    one whose tokens all occur, then the most frequent, then the longest. Without any, a
    URL is allowed. A null url, or one without `://`, has an empty host and path.

    Returns page_id, host, path, rule (null if none fits), verdict and confidence (null
    for rules and for pages nothing was mined for).
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = parted.select("*", listed_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules), F.lit(None).cast("string"))
    known = known.withColumn("ruled", verdict)
    # equal token sets are judged once
    sets = _items(known.groupBy("tokens", "ruled").agg(F.count(F.lit(1)).alias("urls")).checkpoint(), min_support).checkpoint()
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("urls")))
    mined = mine_rules(sets.where("ruled is not null").select(F.col("items").alias("tokens"), F.col("ruled").alias("verdict"), each),
                       min_support, min_confidence)
    index = mined.select("post", F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    judged = (sets.where("ruled is null").select("tokens", "items", F.explode("items").alias("post")).join(index, "post")
              .where(F.size(F.array_except("needed", "items")) == 0).groupBy("tokens")
              .agg(F.max(F.struct("confidence", "support", F.size("needed"), "verdict")).alias("best")))
    return (known.join(judged, (known.tokens == judged.tokens) & known.rule.isNull(), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", "best.verdict", F.lit("allow")).alias("verdict"),
                    F.col("best.confidence").alias("confidence")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
